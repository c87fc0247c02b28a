"""Warehouse path: from landed raw JSON to the served profile table.

    search_raw  -> organic_results -> discovered_profiles -> profile_catalogue
                                                          -> profile_search_terms
    profile_raw -> profile_details_history (+ quarantine of failed casts)
    term_seed_versions -> search_term_snapshot (type-2 history)
    all of the above -> profiles_with_latest_details

Staging steps stay lazy (views); marts are full builds here and incremental
in :mod:`vitrine.plans.incremental`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import payloads as P
from vitrine.functions.casts import relaxed_int, strict_int
from vitrine.functions.keys import surrogate_key, timestamp_text
from vitrine.functions.urls import positional_username, profile_url
from vitrine.operators.changes import new_keys_only
from vitrine.operators.history import open_versions
from vitrine.operators.latest import latest_per_key
from vitrine.plans.settings import PROFILE_HOST_NEEDLE, PROFILE_URL_PREFIX
from vitrine.sources.tables import dedupe_documents, read_table

SEED_COLUMNS = ["category", "search_term", "search_term_en", "country"]

# ------------------------------------------------------------------ staging views


def stage_search_results(raw: DataFrame) -> DataFrame:
    """Staged searches: the landing columns, the load id named ``search_result_id``."""
    return raw.select(F.col("id").alias("search_result_id"), "search_term_id", "country_code",
                      "data", "loaded_at")


def stage_profile_payloads(raw: DataFrame) -> DataFrame:
    """Staged scrapes: the landing columns, the load id named ``raw_profile_id``."""
    return raw.select(F.col("id").alias("raw_profile_id"), "profile_id", "data", "loaded_at")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing rows (staging stays lazy)."""
    df.createOrReplaceTempView(name)
    return df


# ------------------------------------------------------------------ search results


def search_elements(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per element of each search's ``organicResults`` array, with its
    0-based ``position`` and the element as a VARIANT. Repeated deliveries of a
    search id count once; searches without an array give no row."""
    searches = dedupe_documents(raw, "id") if dedupe else raw
    arr = P.variant_array(P.variant_field(P.parse_document("data"), "organicResults"))
    return searches.select(
        F.col("id").alias("search_result_id"), "search_term_id", "country_code", "loaded_at",
        F.posexplode(arr).alias("position", "element"))


def flatten_organic_results(raw: DataFrame, needle: str = PROFILE_HOST_NEEDLE,
                            dedupe: bool = True) -> DataFrame:
    """Organic results whose URL contains ``needle`` (case-sensitive, anywhere).

    Elements that are not objects or lack a URL give no row; equal elements of
    one array stay separate rows.
    """
    el = F.col("element")
    url = P.variant_text(el, "url")
    return (search_elements(raw, dedupe)
            .select("search_result_id", "search_term_id", "country_code",
                    url.alias("url"), P.variant_text(el, "title").alias("title"),
                    P.variant_text(el, "description").alias("description"), "loaded_at")
            .where(F.col("url").contains(needle)))


def find_search_payload_rejects(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Searches whose ``organicResults`` is present but not a JSON array."""
    value = P.variant_field(P.parse_document("data"), "organicResults")
    rejects = (raw.select(F.col("id").alias("search_result_id"),
                          P.json_type(value).alias("json_type"))
               .where(F.col("json_type").isNotNull() & (F.col("json_type") != "array")))
    return rejects.dropDuplicates(["search_result_id"]) if dedupe else rejects


def discover_profiles(organic: DataFrame) -> DataFrame:
    """Distinct (username, search_term_id, country_code) by the positional rule."""
    return (organic
            .select(positional_username("url").alias("username"), "search_term_id", "country_code")
            .where(F.col("username").isNotNull())
            .distinct())


def build_catalogue(discoveries: DataFrame, prefix: str = PROFILE_URL_PREFIX) -> DataFrame:
    """Profile dimension: one row per case-sensitive username, with its MD5 key."""
    return (discoveries.select("username").distinct()
            .select(surrogate_key("username").alias("id"), "username",
                    profile_url(prefix, "username").alias("profile_url")))


def build_search_term_bridge(discoveries: DataFrame) -> DataFrame:
    """Profile-to-term bridge, one row per (profile_id, search_term_id).

    The catalogue key is a pure function of the username, so the profile key is
    derived here directly instead of joining the catalogue back in.
    """
    pairs = discoveries.select(surrogate_key("username").alias("profile_id"),
                               "search_term_id").distinct()
    return pairs.select(surrogate_key("profile_id", "search_term_id").alias("profile_search_term_id"),
                        "profile_id", "search_term_id")


# ------------------------------------------------------------------ profile payloads

HISTORY_COLUMNS = ["id", "profile_id", "raw_profile_id"] + [c for _, c, _ in P.PROFILE_FIELDS] \
    + ["created_at"]


def type_profile_payloads(raw: DataFrame, dedupe: bool = True, int_cast=None) -> DataFrame:
    """Typed scrape rows plus ``_failures`` (the payload values whose cast failed).

    ``int_cast`` replaces the integer cast rule (default: strict digits)."""
    int_cast = int_cast or strict_int
    rows = ((dedupe_documents(raw, "id") if dedupe else raw)
            .select(F.col("id").alias("raw_profile_id"), "profile_id",
                    F.col("loaded_at").alias("created_at"), "data"))
    return (P.with_parsed(rows, P.parse_profile_payload("data", check=True), "_p")
            .select(surrogate_key("profile_id", timestamp_text("created_at")).alias("id"),
                    "profile_id", "raw_profile_id", *P.typed_profile_columns(F.col("_p"), int_cast),
                    "created_at",
                    F.when(F.col("_p").isNull() & F.col("data").isNotNull(),
                           F.array(F.struct(F.lit(None).cast("string").alias("json_key"),
                                            F.col("data").alias("value"))))
                    .otherwise(P.profile_cast_failures(F.col("_p"), int_cast)).alias("_failures")))


def build_details_history(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Scrape history: rows whose payload is a JSON object and whose casts all succeed."""
    return type_profile_payloads(raw, dedupe).where(F.size("_failures") == 0).select(*HISTORY_COLUMNS)


def payload_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: one row per (raw row, payload key) whose value fails its cast, and one
    with a NULL key and the whole document for each payload that is no JSON object.

    Copies of a raw id are identical, so they are dropped after each row has
    been reduced to its failures: the shuffle carries ids and a (mostly empty)
    failure list rather than the landed document.
    """
    return failed_values(type_profile_payloads(raw, dedupe=False)
                         .select("raw_profile_id", "profile_id", "_failures")
                         .dropDuplicates(["raw_profile_id"]))


def failed_values(typed: DataFrame) -> DataFrame:
    """The quarantined values of typed scrapes, one row each."""
    return (typed.select("raw_profile_id", "profile_id", F.explode("_failures").alias("f"))
            .select("raw_profile_id", "profile_id", "f.json_key", "f.value"))


# ------------------------------------------------------------------ search-term history


def seed_runs(seed_versions: DataFrame) -> DataFrame:
    """Each seed version with ``now``, the snapshot time most of its rows carry (ties: the
    earliest)."""
    times = seed_versions.groupBy("seed_version", "snapshot_at").agg(F.count(F.lit(1)).alias("n"))
    return times.groupBy("seed_version").agg(
        F.min(F.struct(-F.col("n"), "snapshot_at"))["snapshot_at"].alias("now"))


def _seed_row_order() -> Column:
    """Order of the rows that share a key: by their columns, NULL last."""
    return F.struct(*[part for c in SEED_COLUMNS
                      for part in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))])


def keyed_seed_rows(seed_versions: DataFrame) -> DataFrame:
    """One row per seed version and term key. Of different rows with one key the first
    counts, by category, term, English term and country; :func:`seed_rejects` lists the rest."""
    return (seed_versions
            .groupBy("seed_version", surrogate_key("search_term", "country").alias("search_term_id"))
            .agg(F.min(_seed_row_order()).alias("row"))
            .select("seed_version", *[F.col(f"row.{c}") for c in SEED_COLUMNS], "search_term_id"))


def seed_rejects(seed_versions: DataFrame) -> DataFrame:
    """Seed rows left out because another row of their version has the same key and comes first."""
    rows = (seed_versions.select("seed_version", *SEED_COLUMNS).distinct()
            .withColumn("search_term_id", surrogate_key("search_term", "country")))
    return rows.exceptAll(keyed_seed_rows(seed_versions))


def seed_snapshot(seed_versions: DataFrame, version: int) -> DataFrame:
    """One seed version, keyed, ready for :func:`apply_snapshot`."""
    return (keyed_seed_rows(seed_versions.where(F.col("seed_version") == version))
            .select(*SEED_COLUMNS, "search_term_id"))


def replay_seed_versions(seed_versions: DataFrame) -> DataFrame:
    """Type-2 history after applying every seed version in order, each at its
    own snapshot time, computed in one pass.

    Applying versions one by one (:func:`apply_snapshot`) opens a version
    exactly where a key first appears or its row differs from the key's
    previous appearance (a missing key keeps its open version), and closes it
    when the next one opens. So the whole replay is a window over each key's
    appearances ordered by version: no driver loop and no join per version.
    """
    rows = keyed_seed_rows(seed_versions).join(seed_runs(seed_versions), "seed_version")
    by_key = Window.partitionBy("search_term_id").orderBy("seed_version")
    row = F.struct(*SEED_COLUMNS)
    opened = (rows.withColumn("_prev", F.lag(row).over(by_key))
              .where(~F.coalesce(F.col("_prev").eqNullSafe(row), F.lit(False))))
    return opened.select(
        *SEED_COLUMNS, "search_term_id",
        surrogate_key(F.col("search_term_id"), timestamp_text("now")).alias("version_id"),
        F.col("now").alias("updated_at"), F.col("now").alias("valid_from"),
        F.lead("now").over(by_key).alias("valid_to"))


# ------------------------------------------------------------------ served table


def latest_details_per_username(history: DataFrame) -> DataFrame:
    """Newest history row per payload username: greatest created_at with NULL
    counting as newest, ties to the greatest raw id. The whole row wins."""
    return latest_per_key(history.where(F.col("username").isNotNull()), ["username"],
                          [F.col("created_at").desc_nulls_first(), F.col("raw_profile_id").desc()])


def country_per_username(discoveries: DataFrame) -> DataFrame:
    """Country of the discovery with the greatest search_term_id (NULL greatest),
    ties to the greatest country_code (NULL last)."""
    return latest_per_key(discoveries, ["username"],
                          [F.col("search_term_id").desc_nulls_first(),
                           F.col("country_code").desc_nulls_last()])


def terms_per_profile(bridge: DataFrame, current_terms: DataFrame) -> DataFrame:
    """Sorted distinct English terms per profile; an unresolved term or NULL
    text contributes one NULL element, sorted last."""
    text = current_terms.select("search_term_id", "search_term_en")
    return (bridge.join(text, "search_term_id", "left")
            .groupBy("profile_id")
            .agg(F.array_sort(F.transform(F.collect_set(F.struct(F.col("search_term_en").alias("t"))),
                                          lambda s: s["t"])).alias("search_terms"),
                 F.count(F.lit(1)).alias("terms")))


def serve_profiles(catalogue: DataFrame, history: DataFrame, bridge: DataFrame,
                   term_history: DataFrame, discoveries: DataFrame) -> DataFrame:
    """One row per catalogued profile with its latest scrape (joined on the
    payload username), its current search terms and a chosen country."""
    details = latest_details_per_username(history)
    terms = terms_per_profile(bridge, open_versions(term_history)).drop("terms")
    country = country_per_username(discoveries).select("username",
                                                       F.col("country_code").alias("country"))
    no_links = F.array(F.lit(None).cast("string"))
    return (catalogue
            .join(terms, catalogue["id"] == terms["profile_id"], "left").drop("profile_id")
            .join(details.select("username", "full_name", "biography", "followers_count",
                                 "posts_count", "is_private", "is_verified", "external_url",
                                 F.col("created_at").alias("last_scraped_at")), "username", "left")
            .join(country, "username", "left")
            .select(F.col("id").alias("profile_id"), "username", "profile_url", "full_name",
                    "biography", "followers_count", "posts_count", "is_private", "is_verified",
                    "external_url", "last_scraped_at",
                    F.coalesce("search_terms", no_links).alias("search_terms"), "country"))


def serve_from_discoveries(discoveries: DataFrame, history: DataFrame, term_history: DataFrame,
                           prefix: str = PROFILE_URL_PREFIX) -> DataFrame:
    """The served table of a full build in one pass over the discoveries.

    In a full build the catalogue holds exactly the discovered usernames and
    the bridge exactly their (profile, term) pairs, so catalogue, search terms
    and country all come from one aggregation of the discoveries by username
    (the search JSON is parsed once), joined to the latest scrape by username.
    """
    text = open_versions(term_history).select("search_term_id", "search_term_en")
    per_user = (discoveries.join(text, "search_term_id", "left")
                .groupBy("username")
                .agg(F.array_sort(F.transform(
                    F.collect_set(F.struct(F.col("search_term_en").alias("t"))),
                    lambda s: s["t"])).alias("search_terms"),
                     F.max(F.struct(F.col("search_term_id").isNull().alias("k0"),
                                    F.col("search_term_id").alias("k1"),
                                    F.col("country_code").isNotNull().alias("k2"),
                                    F.col("country_code").alias("country"))).alias("c")))
    details = latest_details_per_username(history)
    return (per_user.join(details.select("username", "full_name", "biography", "followers_count",
                                         "posts_count", "is_private", "is_verified",
                                         "external_url",
                                         F.col("created_at").alias("last_scraped_at")),
                          "username", "left")
            .select(surrogate_key("username").alias("profile_id"), "username",
                    profile_url(prefix, "username").alias("profile_url"), "full_name",
                    "biography", "followers_count", "posts_count", "is_private", "is_verified",
                    "external_url", "last_scraped_at", "search_terms",
                    F.col("c.country").alias("country")))


# ------------------------------------------------------------------ jobs over a folder


def organic_results(spark: SparkSession, base: str) -> DataFrame:
    """Organic results pointing at the profile host, one row per result (a lazy view)."""
    return flatten_organic_results(read_table(spark, base, "search_raw"))


def search_payload_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Landed searches whose result list is present but not a JSON array, with its JSON type."""
    return find_search_payload_rejects(read_table(spark, base, "search_raw"))


def discovered_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (username, search term, country) discoveries by the positional URL rule."""
    # the distinct drops what repeated deliveries add, so the documents needn't be shuffled
    return discover_profiles(flatten_organic_results(read_table(spark, base, "search_raw"),
                                                     dedupe=False))


def profile_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The profile dimension: one row per case-sensitive discovered username with its key and URL."""
    return build_catalogue(discovered_profiles(spark, base))


def profile_search_terms(spark: SparkSession, base: str) -> DataFrame:
    """The profile-to-term bridge with a hash key per pair."""
    return build_search_term_bridge(discovered_profiles(spark, base))


def profile_details_history(spark: SparkSession, base: str) -> DataFrame:
    """Typed scrape history of every landed payload whose values all cast."""
    return build_details_history(read_table(spark, base, "profile_raw"))


def profile_payload_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine: every payload value that fails its boolean or integer cast."""
    return payload_rejects(read_table(spark, base, "profile_raw"))


def search_term_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of the search-term seed after replaying every version."""
    return replay_seed_versions(read_table(spark, base, "term_seed_versions"))


def latest_details_by_username(spark: SparkSession, base: str) -> DataFrame:
    """The newest typed scrape per payload username, NULL times counting as newest."""
    history = build_details_history(read_table(spark, base, "profile_raw"), dedupe=False)
    return latest_details_per_username(history).select(
        "username", "raw_profile_id", "profile_id", "created_at", "full_name", "biography",
        "followers_count", "posts_count", "is_private", "is_verified", "external_url")


def latest_country_by_username(spark: SparkSession, base: str) -> DataFrame:
    """One country per discovered username: the discovery with the greatest search-term key."""
    return country_per_username(discovered_profiles(spark, base))


def search_terms_per_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogued profile, its sorted current English search terms and its number of links."""
    discoveries = discovered_profiles(spark, base)
    catalogue = build_catalogue(discoveries)
    terms = terms_per_profile(build_search_term_bridge(discoveries),
                              open_versions(search_term_snapshot(spark, base)))
    no_links = F.array(F.lit(None).cast("string"))
    return (catalogue.join(terms, catalogue["id"] == terms["profile_id"], "left")
            .select(catalogue["id"].alias("profile_id"), "username",
                    F.coalesce("search_terms", no_links).alias("search_terms"),
                    F.coalesce("terms", F.lit(0)).alias("terms")))


def profiles_with_latest_details(spark: SparkSession, base: str) -> DataFrame:
    """The served table: latest scrape, current search terms and a country per catalogued profile."""
    return serve_from_discoveries(discovered_profiles(spark, base),
                                  build_details_history(read_table(spark, base, "profile_raw"),
                                                        dedupe=False),
                                  search_term_snapshot(spark, base))


def replay_quarantine(history: DataFrame, quarantine: DataFrame, raw: DataFrame,
                      int_cast) -> DataFrame:
    """History after re-typing quarantined payloads under a changed integer
    cast rule: rows that now cast cleanly are merged in (insert-only by raw
    id); rows that still fail stay in quarantine."""
    pending = raw.join(quarantine.select(F.col("raw_profile_id").alias("id")).distinct(), "id",
                       "left_semi")
    retyped = type_profile_payloads(pending, int_cast=int_cast)
    recovered = retyped.where(F.size("_failures") == 0).select(*HISTORY_COLUMNS)
    return history.unionByName(new_keys_only(history, recovered, ["raw_profile_id"]))


def quarantine_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay the quarantine with abbreviated and integral-decimal counts accepted."""
    raw = read_table(spark, base, "profile_raw")
    return replay_quarantine(build_details_history(raw), payload_rejects(raw), raw, relaxed_int)

"""Operational path: keywords, landed workflow responses and the profile store.

A discovery run sends one search request per keyword, lands the responses,
pairs each response with its keyword by the stored request position, extracts
usernames by the path rule, upserts profiles and links them to keywords. A
details run requests each active profile and appends the returned details.

Runs are applied in order of run time (the run's latest landing time, ties by
run id). Because a run only inserts unseen keys and stamps times, the state
after all runs has a closed form: a username's creation time is the first run
that found it and its update time the last one. The jobs compute that form
with joins and aggregations instead of looping over runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import payloads as P
from vitrine.functions.text import decode_uri_component
from vitrine.functions.times import utc_literal
from vitrine.operators.changes import delete_cascade, delete_restrict, insert_ignore_conflicts
from vitrine.functions.urls import operational_username, path_segments, profile_url
from vitrine.operators.ids import assign_ids, stored_max
from vitrine.operators.latest import latest_per_key
from vitrine.operators.ranking import global_position
from vitrine.plans import settings as S
from vitrine.sources.tables import dedupe_deliveries, read_table
from vitrine.sources.versions import commit_tables

PROFILE_COLUMNS = ["id", "username", "country", "status", "notes", "created_at", "updated_at"]
DETAIL_COLUMNS = ["id", "run_id", "ordinal", "profile_id", "full_name", "biography",
                  "external_url", "followers_count", "following_count", "posts_count",
                  "created_at"]

# ------------------------------------------------------------------ landed responses


def landed_of_kind(landed: DataFrame, kind: str) -> DataFrame:
    """Landed responses of one kind; re-landed copies of (run_id, ordinal) count once."""
    return dedupe_deliveries(landed.where(F.col("kind") == kind), "run_id", "ordinal")


def split_landed_items(landed: DataFrame) -> DataFrame:
    """One row per payload item of each landed response body (a JSON array)."""
    items = P.variant_array(F.try_parse_json("body"))
    return (dedupe_deliveries(landed, "run_id", "ordinal")
            .select("run_id", "kind", "ordinal", F.posexplode(items).alias("item_index", "_item"),
                    "loaded_at")
            .select("run_id", "kind", "ordinal", F.col("item_index").cast("int"),
                    F.to_json("_item").alias("item"), "loaded_at"))


def run_times(landed: DataFrame) -> DataFrame:
    """Run time of each run: its greatest landing time."""
    return landed.groupBy("run_id").agg(F.max("loaded_at").alias("run_time"))


# ------------------------------------------------------------------ requests


def keyword_positions(keywords: DataFrame) -> DataFrame:
    """Keywords with ``ordinal`` = 0-based position when ordered by id."""
    return global_position(keywords, [F.col("id")], out="ordinal")


def build_search_requests(keywords: DataFrame, prefix: str = S.SEARCH_QUERY_PREFIX,
                          pages: int = S.SEARCH_PAGES,
                          per_page: int = S.SEARCH_RESULTS_PER_PAGE,
                          country: str = S.SEARCH_COUNTRY,
                          language: str = S.SEARCH_LANGUAGE) -> DataFrame:
    """One search request per keyword, with the decoded query text."""
    return keyword_positions(keywords).select(
        "ordinal", F.col("id").alias("keyword_id"),
        F.concat(F.lit(prefix), decode_uri_component(F.col("search_term"))).alias("query"),
        F.lit(pages).cast("int").alias("num_pages"),
        F.lit(per_page).cast("int").alias("results_per_page"),
        F.lit(country).alias("country_code"), F.lit(language).alias("language_code"))


def active_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("status") == "active").select("id", "username")


def build_detail_requests(profiles: DataFrame, prefix: str = S.PROFILE_URL_PREFIX,
                          results_type: str = S.DETAIL_RESULTS_TYPE) -> DataFrame:
    """One detail request per active profile, its URL with a trailing slash."""
    ranked = global_position(active_profiles(profiles), [F.col("id")], out="ordinal")
    return ranked.select(
        "ordinal", F.col("id").alias("profile_id"), "username",
        F.array(profile_url(prefix, "username", trailing_slash=True)).alias("direct_urls"),
        F.lit(results_type).alias("results_type"))


# ------------------------------------------------------------------ discovery


def pair_by_position(landed: DataFrame, keywords: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each landed search response with the keyword at its stored position. Without
    ``dedupe``, repeated deliveries stay, for callers that drop repeats later."""
    searches = landed_of_kind(landed, "search") if dedupe else landed.where(F.col("kind") == "search")
    kw = keyword_positions(keywords).select(
        "ordinal", F.col("id").alias("keyword_id"), "search_term", "country", "category",
        "keyword_en")
    return (searches.join(kw, "ordinal")
            .select("run_id", "ordinal", "keyword_id", "search_term", "country", "category",
                    "keyword_en", "body", "loaded_at"))


def extract_usernames(pairs: DataFrame, needle: str = S.PROFILE_HOST_NEEDLE,
                      profiles: bool = True, posts: bool = True, reels: bool = True) -> DataFrame:
    """Distinct (run_id, keyword_id, username) from paired search responses."""
    payloads = P.variant_array(F.try_parse_json("body"))
    results = (pairs.where(F.col("keyword_id").isNotNull() & (F.col("keyword_id") != 0))
               .select("run_id", "keyword_id", F.explode(payloads).alias("payload"))
               .select("run_id", "keyword_id",
                       F.explode(P.variant_array(P.variant_field(F.col("payload"),
                                                                 "organicResults")))
                       .alias("result")))
    url = P.variant_text(F.col("result"), "url")
    return (results
            .where(P.variant_is_string(F.col("result"), "url") & url.contains(needle))
            .select("run_id", "keyword_id",
                    operational_username(path_segments(url), profiles, posts, reels)
                    .alias("username"))
            .where(F.col("username").isNotNull())
            .distinct())


def found_usernames(landed: DataFrame, keywords: DataFrame, **flags) -> DataFrame:
    """(run_id, run_time, keyword_id, username) for every run's extracted pairs."""
    searches = landed.where(F.col("kind") == "search")
    pairs = extract_usernames(pair_by_position(searches, keywords, dedupe=False), **flags)
    return pairs.join(run_times(searches), "run_id")


def finding_runs(found: DataFrame) -> DataFrame:
    """The first and the last run that found each username."""
    return (found.groupBy("username")
            .agg(F.min(F.struct("run_time", "run_id")).alias("first"),
                 F.max(F.struct("run_time", "run_id")).alias("last")))


def touch_profiles(profiles: DataFrame, seen: DataFrame) -> DataFrame:
    """Stored profiles, with the last finding run's time as ``updated_at`` of those found again.
    Other fields never change."""
    return profiles.join(seen, "username", "left").select(
        "id", "username", "country", "status", "notes", "created_at",
        F.coalesce(F.col("last.run_time"), F.col("updated_at")).alias("updated_at"))


def insert_profiles(profiles: DataFrame, seen: DataFrame) -> DataFrame:
    """A profile for each username that is not stored: active, with the first finding run's time,
    and ids above every stored id in order of first finding."""
    new = seen.join(profiles.select("username"), "username", "left_anti")
    new = assign_ids(new, "id", [F.col("first.run_time"), F.col("first.run_id"),
                                 F.col("username")], stored_max(profiles))
    return new.select("id", "username", F.lit(None).cast("string").alias("country"),
                      F.lit("active").alias("status"), F.lit(None).cast("string").alias("notes"),
                      F.col("first.run_time").alias("created_at"),
                      F.col("last.run_time").alias("updated_at"))


def apply_discovery_runs(profiles: DataFrame, found: DataFrame) -> DataFrame:
    """Profile table after applying every discovery run in run order."""
    seen = finding_runs(found)
    return touch_profiles(profiles, seen).unionByName(insert_profiles(profiles, seen))


def apply_discovery_links(links: DataFrame, profiles: DataFrame, found: DataFrame) -> DataFrame:
    """Link table after every run, with usernames in place of profile ids.

    A (username, keyword) pair becomes a link at the time of the first run that
    found it, unless the link is already stored; stored links keep their time.
    """
    stored = (links.join(profiles.select(F.col("id").alias("profile_id"), "username"),
                         "profile_id", "left")
              .select("username", "keyword_id", "created_at"))
    first = (found.groupBy("username", "keyword_id")
             .agg(F.min(F.struct("run_time", "run_id")).getField("run_time").alias("created_at")))
    new = first.join(stored.where(F.col("username").isNotNull()), ["username", "keyword_id"],
                     "left_anti")
    return stored.unionByName(new)


# ------------------------------------------------------------------ details


# payload key of each count and its column
DETAIL_COUNTS = {"followersCount": "followers_count", "followsCount": "following_count",
                 "postsCount": "posts_count"}


def detail_payload_rows(landed: DataFrame) -> DataFrame:
    """One row per payload of each landed details response, with its place in the body and
    ``failures``, the counts that fail their cast."""
    payloads = P.variant_array(F.try_parse_json("body"))
    p = F.col("payload")
    failures = F.array(*[
        F.when(P.variant_text(p, key).isNotNull() & P.variant_count(p, key).isNull(),
               F.struct(F.lit(key).alias("json_key"), P.variant_text(p, key).alias("value")))
        for key in DETAIL_COUNTS])
    return (landed_of_kind(landed, "details")
            .select("run_id", "ordinal", "loaded_at",
                    F.posexplode(payloads).alias("item_index", "payload"))
            .select("run_id", "ordinal", "loaded_at", "item_index",
                    P.variant_text(p, "username").alias("username"),
                    P.variant_text(p, "fullName").alias("full_name"),
                    P.variant_text(p, "biography").alias("biography"),
                    P.variant_text(p, "externalUrl").alias("external_url"),
                    *[P.variant_count(p, key).alias(name) for key, name in DETAIL_COUNTS.items()],
                    F.filter(failures, lambda f: f.isNotNull()).alias("failures")))


def detail_count_rejects(landed: DataFrame) -> DataFrame:
    """Counts of landed details payloads that fail their cast; such payloads append no detail."""
    return (detail_payload_rows(landed)
            .select("run_id", "ordinal", "item_index", "username", F.explode("failures").alias("f"))
            .select("run_id", "ordinal", "item_index", "username", "f.json_key", "f.value"))


def apply_details_runs(landed: DataFrame, profiles: DataFrame, details: DataFrame) -> DataFrame:
    """New detail rows: one per landed payload whose username is an active
    profile's username. Nothing is deduplicated against stored details."""
    active = active_profiles(profiles).select(F.col("id").alias("profile_id"), "username")
    rows = detail_payload_rows(landed).where(F.size("failures") == 0).join(active, "username")
    with_ids = assign_ids(rows, "id", [F.col("loaded_at"), F.col("run_id"), F.col("ordinal"),
                                       F.col("item_index"), F.col("profile_id")],
                          stored_max(details))
    return with_ids.select(*[F.col(c) if c != "created_at" else F.col("loaded_at").alias(c)
                             for c in DETAIL_COLUMNS])


# ------------------------------------------------------------------ review view


def latest_detail_per_profile(details: DataFrame) -> DataFrame:
    """Newest detail per profile id (greatest created_at, then greatest id) and
    the profile's scrape count, in one partially aggregated pass."""
    fields = ["created_at", "id", "full_name", "biography", "external_url", "followers_count",
              "following_count", "posts_count"]
    return (details.groupBy("profile_id")
            .agg(F.max(F.struct(*fields)).alias("d"), F.count(F.lit(1)).alias("scrapes"))
            .select("profile_id", "scrapes", *[F.col(f"d.{c}").alias(c) for c in fields]))


def latest_link_per_profile(links: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keyword of each profile's newest link (ties to the greatest keyword id)."""
    latest = latest_per_key(links, ["profile_id"],
                            [F.col("created_at").desc(), F.col("keyword_id").desc()])
    kw = keywords.select(F.col("id").alias("keyword_id"), "search_term", "keyword_en", "category",
                         F.col("country").alias("keyword_country"))
    return latest.join(kw, "keyword_id", "left").withColumnRenamed("created_at", "linked_at")


def review_view(profiles: DataFrame, details: DataFrame, links: DataFrame, keywords: DataFrame,
                prefix: str = S.PROFILE_URL_PREFIX) -> DataFrame:
    """One row per profile of any status, with its latest scrape and the keyword
    of its newest link."""
    d = latest_detail_per_profile(details).select(
        F.col("profile_id").alias("id"), F.col("created_at").alias("last_scraped_at"),
        "full_name", "biography", "followers_count", "posts_count", "external_url")
    k = latest_link_per_profile(links, keywords).select(
        F.col("profile_id").alias("id"), "search_term", "keyword_en", "category",
        "keyword_country")
    return (profiles.join(d, "id", "left").join(k, "id", "left")
            .select("id", "username", "country", "status", "notes", "updated_at", "full_name",
                    "biography", "followers_count", "posts_count", "external_url",
                    "last_scraped_at", profile_url(prefix, "username").alias("profile_url"), "search_term",
                    F.col("keyword_en").alias("search_term_en"), "category", "keyword_country"))


# ------------------------------------------------------------------ jobs over a folder


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def pair_responses_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Each landed search response with the keyword at its stored request position."""
    landed, keywords = _tables(spark, base, "landed_responses", "keyword_table")
    return pair_by_position(landed, keywords)


def extract_keyword_usernames(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (run, keyword, username) extracted by the path-parsing URL rule from paired
    search responses."""
    landed, keywords = _tables(spark, base, "landed_responses", "keyword_table")
    return extract_usernames(pair_by_position(landed, keywords, dedupe=False))


def discovery_workflow(spark: SparkSession, base: str) -> DataFrame:
    """The operational profile table after applying every landed discovery run in run order."""
    landed, keywords, profiles = _tables(spark, base, "landed_responses", "keyword_table",
                                         "op_profiles")
    return apply_discovery_runs(profiles, found_usernames(landed, keywords))


def discovery_workflow_links(spark: SparkSession, base: str) -> DataFrame:
    """The profile-keyword links after every landed discovery run, with usernames in place of
    profile ids."""
    landed, keywords, profiles, links = _tables(spark, base, "landed_responses", "keyword_table",
                                                "op_profiles", "profile_keyword_links")
    # stored links only reference stored profiles, whose ids never change, so
    # the stored table maps them to usernames; new profiles have no stored links
    return apply_discovery_links(links, profiles, found_usernames(landed, keywords))


def details_workflow(spark: SparkSession, base: str) -> DataFrame:
    """Detail rows appended by the landed details runs for active profiles, with new ids above
    the stored ones."""
    landed, profiles, details = _tables(spark, base, "landed_responses", "op_profiles",
                                        "op_profile_details")
    return apply_details_runs(landed, profiles, details)


def profile_review_view(spark: SparkSession, base: str) -> DataFrame:
    """One row per operational profile with its latest scrape and the keyword of its newest link."""
    return review_view(*_tables(spark, base, "op_profiles", "op_profile_details",
                                "profile_keyword_links", "keyword_table"))


def latest_details_by_profile_id(spark: SparkSession, base: str) -> DataFrame:
    """The newest operational scrape of every profile (NULLs when never scraped) and its scrape
    count."""
    profiles, details = _tables(spark, base, "op_profiles", "op_profile_details")
    d = latest_detail_per_profile(details)
    return (profiles.select(F.col("id").alias("profile_id"), "username").join(d, "profile_id", "left")
            .select("profile_id", "username", F.col("id").alias("detail_id"), "created_at",
                    "full_name", "biography", "external_url", "followers_count",
                    "following_count", "posts_count",
                    F.coalesce("scrapes", F.lit(0)).alias("scrapes")))


def latest_keyword_per_profile(spark: SparkSession, base: str) -> DataFrame:
    """The keyword of each profile's newest link."""
    links, keywords = _tables(spark, base, "profile_keyword_links", "keyword_table")
    return latest_link_per_profile(links, keywords).select(
        "profile_id", "keyword_id", "linked_at", "search_term",
        F.col("keyword_country").alias("country"))


def search_request_build(spark: SparkSession, base: str) -> DataFrame:
    """One search request per keyword, positioned by id, with the decoded query text."""
    return build_search_requests(read_table(spark, base, "keyword_table"))


def detail_request_build(spark: SparkSession, base: str) -> DataFrame:
    """One profile-detail request per active profile, positioned by id, for the outside fetcher."""
    return build_detail_requests(read_table(spark, base, "op_profiles"))


def landed_response_items(spark: SparkSession, base: str) -> DataFrame:
    """One row per payload item of each landed response, with its run, request position and
    item position."""
    return split_landed_items(read_table(spark, base, "landed_responses"))


# ------------------------------------------------------------------ keyed changes


def purge_removed(profiles: DataFrame, links: DataFrame, details: DataFrame,
                  status: str = "removed") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Next (profiles, links, details) after deleting profiles with ``status``
    together with everything that references them."""
    doomed = profiles.where(F.col("status") == status).select("id")
    nxt, children = delete_cascade(profiles, {"links": (links, "profile_id"),
                                              "details": (details, "profile_id")}, doomed)
    return nxt, children["links"], children["details"]


def purge_removed_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Rows before, deleted and after when removed profiles are purged with their links and scrapes."""
    profiles, links, details = _tables(spark, base, "op_profiles", "profile_keyword_links",
                                       "op_profile_details")
    after = purge_removed(profiles, links, details)
    rows = [(name, before, nxt) for name, before, nxt in
            zip(["op_profiles", "profile_keyword_links", "op_profile_details"],
                [profiles, links, details], after)]
    counts = [nxt.agg(F.count(F.lit(1)).alias("a"))
              .withColumn("b", before.select(F.count(F.lit(1))).scalar())
              .select(F.lit(name).alias("table_name"), F.col("b").alias("rows_before"),
                      (F.col("b") - F.col("a")).alias("rows_deleted"),
                      F.col("a").alias("rows_after"))
              for name, before, nxt in rows]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def keywords_without_category(keywords: DataFrame) -> DataFrame:
    return keywords.where(F.col("category").isNull()).select("id")


def delete_keywords_restrict(spark: SparkSession, base: str) -> DataFrame:
    """Keywords without a category that are still linked (each blocks the whole delete), with
    their link counts."""
    keywords, links = _tables(spark, base, "keyword_table", "profile_keyword_links")
    blockers, _ = delete_restrict(keywords, keywords_without_category(keywords), links,
                                  "keyword_id")
    return blockers.select("keyword_id", F.col("links").cast("long"))


KEYWORD_KEY = ["search_term", "category", "keyword_en", "country"]


def bulk_load_keywords(keywords: DataFrame, inserts: DataFrame,
                       now: Column) -> tuple[DataFrame, DataFrame]:
    """Keyword table after loading ``inserts`` batch by batch, ignoring rows that
    conflict on the four-column key, and the rejected rows (no country or term)."""
    valid = F.col("country").isNotNull() & F.col("search_term").isNotNull()
    rejected = inserts.where(~valid)
    batch = inserts.where(valid)
    new = insert_ignore_conflicts(keywords, batch, KEYWORD_KEY, [F.col("load_batch")], now)
    cols = ["id", "search_term", "country", "category", "keyword_en", "created_at"]
    return keywords.select(*cols).unionByName(new.select(*cols)), rejected


def append_keyword_load(spark: SparkSession, base: str, table_path: str,
                        rejects_path: str, now: str = "2026-01-01 00:00:00") -> None:
    """Append only the inserted keyword rows to the stored keyword table at
    ``table_path`` and write the rejected rows (no country or term) beside it."""
    keywords, inserts = _tables(spark, base, "keyword_table", "keyword_inserts")
    table, rejected = bulk_load_keywords(keywords, inserts, utc_literal(now))
    table.join(keywords.select("id"), "id", "left_anti").select(*table.columns) \
        .write.mode("append").parquet(table_path)
    rejected.write.mode("overwrite").parquet(rejects_path)


def keyword_bulk_load(spark: SparkSession, base: str,
                      now: str = "2026-01-01 00:00:00") -> DataFrame:
    """The keyword table after loading the offered rows, ignoring rows that conflict on the
    four-column key."""
    keywords, inserts = _tables(spark, base, "keyword_table", "keyword_inserts")
    table, _ = bulk_load_keywords(keywords, inserts, utc_literal(now))
    return table


def commit_keyword_delete(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Delete keywords without a category unless one is still linked; the next
    keyword table is committed only when there is no blocker. Returns the blockers."""
    keywords, links = _tables(spark, base, "keyword_table", "profile_keyword_links")
    blockers, nxt = delete_restrict(keywords, keywords_without_category(keywords), links,
                                    "keyword_id")
    if blockers.isEmpty():
        commit_tables(spark, root, {"keyword_table": nxt})
    return blockers

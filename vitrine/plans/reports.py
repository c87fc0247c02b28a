"""Monitoring and analysis reports over the catalogue and the operational store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import payloads as P
from vitrine.functions.times import utc_date, utc_format, utc_literal
from vitrine.functions.urls import (first_path_segment, operational_username, path_segments,
                                    positional_username, url_host)
from vitrine.operators.history import open_versions, version_as_of
from vitrine.operators.series import previous_values
from vitrine.plans import operational as O
from vitrine.plans import warehouse as W
from vitrine.plans.settings import PROFILE_HOST_NEEDLE
from vitrine.sources.tables import dedupe_deliveries, read_table

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _sorted_distinct_keep_null(c: str) -> Column:
    """Distinct values, sorted in binary order with one NULL element last when present."""
    return F.array_sort(F.transform(F.collect_set(F.struct(F.col(c).alias("v"))), lambda s: s["v"]))


# ------------------------------------------------------------------ catalogue reports


def discoveries_per_term(spark: SparkSession, base: str) -> DataFrame:
    """Distinct usernames and countries found per search term, with the term's current text and
    category."""
    discoveries = W.discovered_profiles(spark, base)
    current = open_versions(W.search_term_snapshot(spark, base)).select(
        "search_term_id", "search_term_en", "category")
    counts = discoveries.groupBy("search_term_id").agg(
        F.count_distinct("username").alias("usernames"),
        F.count_distinct("country_code").alias("countries"))
    return counts.join(current, "search_term_id", "left")


def catalogue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Names (folded to lower case) on which the catalogue and the operational profiles
    disagree: missing on one side or split by case."""
    catalogue = W.profile_catalogue(spark, base)
    ops = read_table(spark, base, "op_profiles")
    wh = catalogue.groupBy(F.lower("username").alias("folded")).agg(
        F.count(F.lit(1)).alias("warehouse_usernames"))
    op = ops.groupBy(F.lower("username").alias("folded")).agg(
        F.min(F.struct("id", "status")).alias("o"))
    both = wh.join(op, "folded", "full")
    n = F.coalesce(F.col("warehouse_usernames"), F.lit(0))
    return (both.where((n == 0) | F.col("o").isNull() | (n >= 2))
            .select("folded", n.cast("long").alias("warehouse_usernames"),
                    F.col("o.id").alias("operational_id"),
                    F.col("o.status").alias("operational_status")))


def country_mix(spark: SparkSession, base: str) -> DataFrame:
    """Served profiles per chosen country, with scraped, private and verified counts and total
    followers."""
    served = W.profiles_with_latest_details(spark, base)
    return served.groupBy("country").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count("last_scraped_at").alias("scraped"),
        F.count_if(F.col("is_private")).alias("private"),
        F.count_if(F.col("is_verified")).alias("verified"),
        F.sum(F.col("followers_count").cast("long")).alias("followers"))


def url_path_segments(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased, non-empty path segments of every organic result URL."""
    el = F.col("element")
    url = P.variant_text(el, "url")
    return (W.search_elements(read_table(spark, base, "search_raw"))
            .where(P.variant_is_string(el, "url"))
            .select("search_result_id", F.col("position").cast("int"), url.alias("url"),
                    path_segments(url).alias("segments")))


def extractor_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Result URLs on which the positional and the path-parsing username rules disagree."""
    urls = W.organic_results(spark, base).select("url").distinct()
    out = urls.select("url", positional_username("url").alias("warehouse_username"),
                      operational_username(path_segments("url")).alias("operational_username"))
    return out.where(~F.col("warehouse_username").eqNullSafe(F.col("operational_username")))


def case_split_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue usernames that are equal apart from letter case, grouped by their lower-case form."""
    catalogue = W.profile_catalogue(spark, base)
    return (catalogue.groupBy(F.lower("username").alias("folded"))
            .agg(F.array_sort(F.collect_list("username")).alias("usernames"),
                 F.count(F.lit(1)).alias("profiles"))
            .where(F.col("profiles") >= 2))


def profile_search_positions(spark: SparkSession, base: str) -> DataFrame:
    """How prominently searches surface each profile: per (username, search
    term), the number of results naming it, its best and average rank, and the
    first and last load times. The rank is the result's ``position`` field when
    it is a whole number, else its 1-based place in the result list."""
    el = F.col("element")
    url = P.variant_text(el, "url")
    given = P.variant_field(el, "position")
    stated = F.when(F.schema_of_variant(given) == "BIGINT", F.variant_get(given, "$", "bigint"))
    rows = (W.search_elements(read_table(spark, base, "search_raw"))
            .where(url.contains(PROFILE_HOST_NEEDLE))
            .select(positional_username(url).alias("username"), "search_term_id", "loaded_at",
                    F.coalesce(stated, F.col("position") + 1).alias("rank"))
            .where(F.col("username").isNotNull()))
    return rows.groupBy("username", "search_term_id").agg(
        F.count(F.lit(1)).alias("results"), F.min("rank").alias("best_rank"),
        F.avg("rank").alias("avg_rank"), F.min("loaded_at").alias("first_seen"),
        F.max("loaded_at").alias("last_seen"))


def discovery_country_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """(username, search term) pairs discovered under more than one country."""
    return (W.discovered_profiles(spark, base).groupBy("username", "search_term_id")
            .agg(F.count(F.lit(1)).alias("discoveries"),
                 _sorted_distinct_keep_null("country_code").alias("countries"))
            .where(F.col("discoveries") >= 2))


def new_profiles_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue profiles by the month a landed search first found them, with a running total."""
    organic = W.organic_results(spark, base)
    first_seen = (organic.select(positional_username("url").alias("username"), "loaded_at")
                  .where(F.col("username").isNotNull())
                  .groupBy("username").agg(F.min("loaded_at").alias("first_seen")))
    months = (first_seen.groupBy(utc_format("first_seen", "yyyy-MM").alias("month"))
              .agg(F.count(F.lit(1)).alias("new_profiles")))
    # one row per calendar month: a small table, so the running total needs no key
    running = F.sum("new_profiles").over(
        Window.orderBy(F.col("month").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select("month", "new_profiles",
                         F.when(F.col("month").isNull(), F.col("new_profiles"))
                         .otherwise(running).cast("long").alias("cumulative"))


def terms_as_of_search(spark: SparkSession, base: str) -> DataFrame:
    """Each landed search with the version of its search term valid at its load time."""
    searches = dedupe_deliveries(read_table(spark, base, "search_raw"), "id").select(
        F.col("id").alias("search_result_id"), "search_term_id", "loaded_at")
    history = W.search_term_snapshot(spark, base).select(
        "search_term_id", "category", "search_term", "search_term_en", "valid_from", "valid_to")
    joined = version_as_of(searches, history, "search_term_id", "loaded_at", prefix="v_")
    return joined.select("search_result_id", "search_term_id", "loaded_at",
                         F.col("v_category").alias("category"),
                         F.col("v_search_term").alias("search_term"),
                         F.col("v_search_term_en").alias("search_term_en"),
                         F.col("v_valid_from").alias("valid_from"))


def term_version_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each seed snapshot run did, classified from the seed versions
    directly: a key present in a run is new, changed or unchanged against its
    latest earlier row (which is its open version); a key seen before but not
    present stays open and counts as absent."""
    seeds = read_table(spark, base, "term_seed_versions")
    runs = W.seed_runs(seeds).withColumnRenamed("now", "snapshot_at")
    rows = W.keyed_seed_rows(seeds).withColumn("row", F.struct(*W.SEED_COLUMNS))
    w = Window.partitionBy("search_term_id").orderBy("seed_version")
    classified = rows.withColumn("prev", F.lag("row").over(w)).withColumn(
        "kind", F.when(F.col("prev").isNull(), "new")
        .when(F.col("prev").eqNullSafe(F.col("row")), "unchanged").otherwise("changed"))
    per_run = classified.groupBy("seed_version").agg(
        F.count_if(F.col("kind") == "new").alias("new_keys"),
        F.count_if(F.col("kind") == "changed").alias("changed_keys"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged_keys"))
    firsts = rows.groupBy("search_term_id").agg(F.min("seed_version").alias("first_version"))
    seen = firsts.groupBy("first_version").agg(F.count(F.lit(1)).alias("opened"))
    # one row per snapshot run: cumulative keys seen before each run
    before = (runs.join(seen, runs["seed_version"] == seen["first_version"], "left")
              .select("seed_version", F.coalesce("opened", F.lit(0)).alias("opened"))
              .withColumn("seen_before", F.coalesce(F.sum("opened").over(
                  Window.orderBy("seed_version").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    out = runs.join(per_run, "seed_version", "left").join(before.drop("opened"), "seed_version")
    present_old = F.coalesce("changed_keys", F.lit(0)) + F.coalesce("unchanged_keys", F.lit(0))
    return out.select(
        F.col("seed_version").cast("int"), "snapshot_at",
        F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys"),
        F.coalesce("changed_keys", F.lit(0)).cast("long").alias("changed_keys"),
        F.coalesce("unchanged_keys", F.lit(0)).cast("long").alias("unchanged_keys"),
        (F.col("seen_before") - present_old).cast("long").alias("absent_keys"))


def scd2_problems(history: DataFrame, key: str = "search_term_id") -> DataFrame:
    """Integrity problems of a type-2 history: open-version count per key not 1,
    empty intervals, and overlaps or gaps between consecutive versions."""
    opens = (history.groupBy(key).agg(F.count_if(F.col("valid_to").isNull()).alias("n"))
             .where(F.col("n") != 1)
             .select(key, F.lit("open_count").alias("problem"),
                     F.lit(None).cast("timestamp").alias("valid_from")))
    empty = (history.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
             .select(key, F.lit("empty_interval").alias("problem"), "valid_from"))
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = history.withColumn("next_from", F.lead("valid_from").over(w))
    closed = nxt.where(F.col("valid_to").isNotNull() & F.col("next_from").isNotNull())
    overlap = closed.where(F.col("valid_to") > F.col("next_from")).select(
        key, F.lit("overlap").alias("problem"), "valid_from")
    gap = closed.where(F.col("valid_to") < F.col("next_from")).select(
        key, F.lit("gap").alias("problem"), "valid_from")
    return opens.unionByName(empty).unionByName(overlap).unionByName(gap)


def scd2_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Integrity problems of the search-term history (open-version counts, empty intervals,
    overlaps, gaps)."""
    return scd2_problems(W.search_term_snapshot(spark, base))


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """The typed history's high-water mark, row counts, rows without a time and rows a rerun
    would add."""
    history = W.profile_details_history(spark, base)
    mark = history.select(F.max("created_at")).scalar()
    return history.agg(F.max("created_at").alias("mark"), F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("created_at").isNull()).alias("null_times"),
                       F.count_if(F.col("created_at") > mark).alias("pending"))


# ------------------------------------------------------------------ scrape reports


def daily_scrape_volume(spark: SparkSession, base: str) -> DataFrame:
    """Landed scrapes per UTC day: rows, distinct profiles, error payloads and the greatest load id."""
    raw = read_table(spark, base, "profile_raw")
    username = F.from_json("data", "username string").getField("username")
    # repeats are dropped after the payload is reduced to one flag
    scrapes = dedupe_deliveries(raw.select("id", "profile_id", "loaded_at",
                                           username.isNull().alias("error")), "id")
    return (scrapes.groupBy(utc_date("loaded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("scrapes"),
                 F.count_distinct("profile_id").alias("profiles"),
                 F.count_if("error").alias("errors"),
                 F.max("id").alias("max_id")))


def renamed_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Scrapes whose returned username differs from the requested handle, and whether only the
    case differs."""
    raw = read_table(spark, base, "profile_raw")
    parsed = P.with_parsed(raw, F.from_json("data", "inputUrl string, username string"), "p")
    out = dedupe_deliveries(
        parsed.select(F.col("id").alias("raw_profile_id"), "profile_id",
                      first_path_segment(F.col("p.inputUrl")).alias("requested"),
                      F.col("p.username").alias("returned")), "raw_profile_id")
    return (out.where(F.col("requested").isNotNull() & F.col("returned").isNotNull()
                      & (F.col("requested") != F.col("returned")))
            .withColumn("case_only", F.lower("requested") == F.lower("returned")))


def follower_change_series(spark: SparkSession, base: str) -> DataFrame:
    """Changes between consecutive scrapes of each profile. The series is
    lagged in chunks of similar size (see :mod:`vitrine.operators.series`), so a
    heavily scraped profile is spread over many tasks."""
    details = read_table(spark, base, "op_profile_details")
    lagged = previous_values(details, ["profile_id"], ["created_at", "id"],
                             ["followers_count", "posts_count", "created_at"])
    return lagged.select(
        F.col("id").alias("detail_id"), "profile_id", "created_at", "followers_count",
        F.col("prev_followers_count").alias("prev_followers"),
        (F.col("followers_count").cast("long") - F.col("prev_followers_count")).alias("follower_change"),
        (F.col("posts_count").cast("long") - F.col("prev_posts_count")).alias("post_change"),
        ((F.unix_micros("created_at") - F.unix_micros("prev_created_at")) / MICROS_PER_SECOND)
        .cast("long").alias("gap_seconds"))


def stale_active_profiles(spark: SparkSession, base: str, as_of: str = "2026-01-01 00:00:00",
                          limit_days: int = 30) -> DataFrame:
    """Active profiles never scraped or last scraped before the freshness limit."""
    profiles = read_table(spark, base, "op_profiles")
    details = read_table(spark, base, "op_profile_details")
    latest = details.groupBy("profile_id").agg(F.max("created_at").alias("last_scraped_at"))
    now = utc_literal(as_of)
    age = F.floor((F.unix_micros(now) - F.unix_micros("last_scraped_at")) / MICROS_PER_DAY)
    return (O.active_profiles(profiles).withColumnRenamed("id", "profile_id")
            .join(latest, "profile_id", "left")
            .where(F.col("last_scraped_at").isNull()
                   | (F.col("last_scraped_at") < now - F.expr(f"INTERVAL {limit_days} DAYS")))
            .select("profile_id", "username", "last_scraped_at", age.cast("long").alias("age_days")))


def external_link_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Profiles grouped by the host of their latest external link, with a sample username."""
    latest = O.latest_details_by_profile_id(spark, base).where(F.col("external_url").isNotNull())
    return (latest.groupBy(url_host("external_url").alias("host"))
            .agg(F.count(F.lit(1)).alias("profiles"), F.min("username").alias("sample")))


# ------------------------------------------------------------------ operational reports


def keyword_yield(spark: SparkSession, base: str) -> DataFrame:
    """Per keyword: links, how many linked profiles are active or rejected, and the first and
    last link times."""
    keywords = read_table(spark, base, "keyword_table")
    links = read_table(spark, base, "profile_keyword_links")
    status = read_table(spark, base, "op_profiles").select(F.col("id").alias("profile_id"), "status")
    per_kw = (links.join(status, "profile_id", "left").groupBy("keyword_id")
              .agg(F.count(F.lit(1)).alias("links"),
                   F.count_if(F.col("status") == "active").alias("active"),
                   F.count_if(F.col("status").isin("flagged_for_removal", "removed")).alias("rejected"),
                   F.min("created_at").alias("first_link_at"),
                   F.max("created_at").alias("last_link_at")))
    return (keywords.select(F.col("id").alias("keyword_id"), "search_term", "country")
            .join(per_kw, "keyword_id", "left")
            .select("keyword_id", "search_term", "country",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["links", "active", "rejected"]],
                    "first_link_at", "last_link_at"))


def review_queue_export(spark: SparkSession, base: str) -> DataFrame:
    """The reviewers' work queue (awaiting review or flagged), in id order."""
    view = O.profile_review_view(spark, base)
    return (view.where(F.col("status").isin("pending_review", "flagged_for_removal"))
            .select("id", "username", "status", "notes", "followers_count", "last_scraped_at",
                    "profile_url", "search_term")
            .orderBy("id"))

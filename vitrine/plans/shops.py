"""Reports that follow shops over time and across both catalogues, and that
show which searches and keywords still pay off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.times import utc_date
from vitrine.functions.urls import positional_username
from vitrine.operators.ranking import global_position
from vitrine.operators.series import previous_values
from vitrine.plans import operational as O
from vitrine.plans import warehouse as W
from vitrine.sources.tables import dedupe_deliveries, read_table, read_tables

PRESENTATION = ["full_name", "biography", "external_url"]
SCRAPED = ["full_name", "biography", "followers_count", "posts_count", "external_url",
           "last_scraped_at"]


def overlap_of_keywords(links: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pairs of keywords with the number of profiles both found.

    Profiles found by the same set of keywords are counted together first, so
    pairs are formed once per distinct set, not once per profile.
    """
    known = (links.select("profile_id", "keyword_id").distinct()
             .join(keywords.select(F.col("id").alias("keyword_id")), "keyword_id", "left_semi"))
    totals = known.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("profiles"))
    sets = (known.groupBy("profile_id").agg(F.array_sort(F.collect_set("keyword_id")).alias("found_by"))
            .where(F.size("found_by") > 1)
            .groupBy("found_by").agg(F.count(F.lit(1)).alias("profiles")))
    pairs = (sets.select("profiles", "found_by", F.explode("found_by").alias("keyword_a"))
             .select("profiles", "keyword_a", F.explode("found_by").alias("keyword_b"))
             .where(F.col("keyword_a") < F.col("keyword_b"))
             .groupBy("keyword_a", "keyword_b").agg(F.sum("profiles").alias("shared")))
    for side in "ab":
        pairs = pairs.join(totals.select(F.col("keyword_id").alias(f"keyword_{side}"),
                                         F.col("profiles").alias(f"profiles_{side}")),
                           f"keyword_{side}")
    return pairs.select("keyword_a", "keyword_b", "shared", "profiles_a", "profiles_b")


def keyword_discovery_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many profiles each pair of keywords found in common, to spot redundant keywords."""
    return overlap_of_keywords(*read_tables(spark, base, "profile_keyword_links", "keyword_table"))


def search_term_saturation(spark: SparkSession, base: str) -> DataFrame:
    """Per search term: its searches, the profiles it found first, its last search that found a
    new one and the searches since, to decide what to keep searching."""
    raw = read_table(spark, base, "search_raw")
    when = F.struct(F.col("loaded_at").isNull().alias("undated"), "loaded_at", "id")
    searches = dedupe_deliveries(raw.select("id", "search_term_id", "loaded_at"), "id")
    found = (W.flatten_organic_results(raw, dedupe=False)
             .select(positional_username("url").alias("username"), "loaded_at",
                     F.col("search_result_id").alias("id"))
             .where(F.col("username").isNotNull()))
    finds = (found.groupBy("username").agg(F.min(when)["id"].alias("id"))
             .groupBy("id").agg(F.count(F.lit(1)).alias("finds")))
    counted = searches.join(finds, "id", "left").withColumn("when", when)
    terms = counted.groupBy("search_term_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.coalesce(F.sum("finds"), F.lit(0)).alias("first_finds"),
        F.max(F.when(F.col("finds").isNotNull(), F.col("when"))).alias("last"))
    since = (counted.select(F.col("search_term_id").alias("term"), "when")
             .join(terms.select("search_term_id", "last"),
                   F.col("term").eqNullSafe(F.col("search_term_id")))
             .where(F.col("last").isNull() | (F.col("when") > F.col("last")))
             .groupBy("term").agg(F.count(F.lit(1)).alias("since")))
    return (terms.join(since, F.col("search_term_id").eqNullSafe(F.col("term")), "left")
            .select("search_term_id", "searches", "first_finds",
                    F.col("last.loaded_at").alias("last_find_at"),
                    F.coalesce("since", F.lit(0)).cast("long").alias("searches_since")))


def presentation_periods(details: DataFrame, attributes: list[str]) -> DataFrame:
    """Periods in which a profile kept the value of an attribute, for each of ``attributes``.

    A row whose value differs from the one before starts a period. Each start
    closes the period before it, and a profile's last start stays open.
    """
    keys, order = ["profile_id", "attribute"], ["created_at", "id"]
    placed = global_position(details.select("profile_id", *order, *attributes),
                             [F.col(c) for c in ["profile_id", *order]])
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                                 for a in attributes]))
    rows = (placed.select("profile_id", *order, "position", values.alias("v"))
            .select("profile_id", *order, "position", "v.*"))
    starts = (previous_values(rows, keys, order, ["id", "value"])
              .where(F.col("prev_id").isNull() | ~F.col("prev_value").eqNullSafe(F.col("value")))
              .drop("prev_id", "prev_value"))
    followed = previous_values(starts, keys, order, ["id", "value", "created_at", "position"])
    closed = followed.where(F.col("prev_id").isNotNull()).select(
        *keys, F.col("prev_id").alias("first_detail_id"), F.col("prev_value").alias("value"),
        F.col("prev_created_at").alias("valid_from"), F.col("created_at").alias("valid_to"),
        (F.col("position") - F.col("prev_position")).alias("scrapes"))
    ends = placed.groupBy("profile_id").agg((F.max("position") + 1).alias("end"))
    last = (followed.groupBy(*keys)
            .agg(F.max(F.struct(*order, "value", "position")).alias("s")).join(ends, "profile_id"))
    return closed.unionByName(last.select(
        *keys, F.col("s.id").alias("first_detail_id"), "s.value",
        F.col("s.created_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        (F.col("end") - F.col("s.position")).alias("scrapes")))


def profile_presentation_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which each shop kept its name, biography or link, to see when shops rebrand."""
    return presentation_periods(read_table(spark, base, "op_profile_details"), PRESENTATION)


def merge_catalogues(warehouse: DataFrame, operational: DataFrame) -> DataFrame:
    """One row per username of either catalogue, letter case aside, with the newest scrape of
    either; names with a removed operational profile are left out."""
    name = F.lower("username").alias("name")
    no_id, no_text = F.lit(None).cast("long"), F.lit(None).cast("string")
    rows = (operational.select(name, "username", "id", "status", *SCRAPED,
                               F.array("search_term_en").alias("terms"))
            .unionByName(warehouse.select(name, "username", no_id.alias("id"),
                                          no_text.alias("status"), *SCRAPED,
                                          F.col("search_terms").alias("terms"))))
    newest_first = F.struct(F.col("last_scraped_at").isNull(), -F.unix_micros("last_scraped_at"),
                            F.col("id").isNull(), "id", "username", F.struct(*SCRAPED).alias("scrape"))
    terms = F.array_distinct(F.flatten(F.collect_set("terms")))
    merged = rows.groupBy("name").agg(
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "status"))).alias("profile"),
        F.min(newest_first)["scrape"].alias("scrape"),
        F.array_sort(F.filter(terms, lambda t: t.isNotNull())).alias("search_terms"),
        F.coalesce(F.bool_or(F.col("status") == "removed"), F.lit(False)).alias("removed"))
    return merged.where(~F.col("removed")).select(
        F.col("name").alias("username"), F.col("profile.id").alias("operational_id"),
        F.col("profile.status").alias("status"), "scrape.*", "search_terms")


def unified_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse and operational catalogues as one list of shops, without removed ones."""
    return merge_catalogues(W.profiles_with_latest_details(spark, base),
                            O.profile_review_view(spark, base))


def growth_of_categories(profiles: DataFrame, links: DataFrame, details: DataFrame,
                         keywords: DataFrame) -> DataFrame:
    """Active shops and their followers for each keyword category and month.

    A shop belongs to a category from its earliest link to one of the category's
    keywords on. Every figure is a running total of monthly changes: a scrape
    changes its shop's followers by the difference to the shop's scrape before
    it, from the month in which the shop belongs to the category. So no state of
    a month is ever built row by row.
    """
    def month(column: str):
        return F.trunc(utc_date(column), "month")

    active = profiles.where(F.col("status") == "active").select(F.col("id").alias("profile_id"))
    joined = (links.join(active, "profile_id", "left_semi")
              .join(keywords.select(F.col("id").alias("keyword_id"), "category"), "keyword_id")
              .groupBy("profile_id", "category").agg(F.min("created_at").alias("joined"),
                                                     F.max("created_at").alias("last")))
    newest = F.max(F.struct("created_at", "id", "followers_count"))["followers_count"]
    by_profile = Window.partitionBy("profile_id").orderBy("month")  # one row for each month
    scraped = (details.join(active, "profile_id", "left_semi")
               .groupBy("profile_id", month("created_at").alias("month"))
               .agg(F.coalesce(newest, F.lit(0)).cast("long").alias("followers"))
               .select("profile_id", "month",
                       F.lag("month").over(by_profile).isNull().cast("long").alias("scraped"),
                       (F.col("followers") - F.lag("followers", 1, 0).over(by_profile)).alias("followers")))
    none = F.lit(0).cast("long")
    changes = (joined.select("category", month("joined").alias("month"), F.lit(1).cast("long").alias("new_shops"),
                             none.alias("scraped"), none.alias("followers"))
               .unionByName(joined.join(scraped, "profile_id").select(
                   "category", F.greatest(month("joined"), "month").alias("month"), none.alias("new_shops"),
                   "scraped", "followers"))
               .groupBy("category", "month").agg(*[F.sum(c).alias(c) for c in ("new_shops", "scraped", "followers")]))
    end = joined.select(month("last").alias("month")).unionByName(scraped.select("month")).agg(F.max("month")).scalar()
    months = changes.groupBy("category").agg(F.min("month").alias("first")).select(
        "category", F.explode(F.sequence("first", end, F.expr("interval 1 month"))).alias("month"),
        *[none.alias(c) for c in ("new_shops", "scraped", "followers")])
    so_far = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.unionByName(months).groupBy("category", "month")
            .agg(*[F.sum(c).alias(c) for c in ("new_shops", "scraped", "followers")])
            .select("category", "month", F.sum("new_shops").over(so_far).alias("shops"), "new_shops",
                    F.sum("scraped").over(so_far).alias("scraped"),
                    F.sum("followers").over(so_far).alias("followers")))


def category_growth(spark: SparkSession, base: str) -> DataFrame:
    """Month by month, how many active shops each keyword category has and how many followers they reach."""
    return growth_of_categories(*read_tables(spark, base, "op_profiles", "profile_keyword_links",
                                             "op_profile_details", "keyword_table"))

"""Scale-oriented analytics: sketches, account graphs and near-duplicate shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.payloads import with_parsed
from vitrine.functions.text import words
from vitrine.functions.urls import first_path_segment, positional_username
from vitrine.operators.graph import connected_components
from vitrine.operators.similarity import similar_pairs
from vitrine.plans import operational as O
from vitrine.plans import warehouse as W
from vitrine.session import work_dir
from vitrine.sources.tables import dedupe_deliveries, read_table


def approx_distinct_profiles_per_term(spark: SparkSession, base: str,
                                      relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct usernames per search term: a fixed-size
    sketch per group, merged map-side, whatever the search history's size."""
    # a sketch ignores repeats, so neither deliveries nor discoveries are made distinct first
    organic = W.flatten_organic_results(read_table(spark, base, "search_raw"), dedupe=False)
    found = organic.select("search_term_id", positional_username("url").alias("username"))
    return (found.where(F.col("username").isNotNull()).groupBy("search_term_id")
            .agg(F.approx_count_distinct("username", relative_error).cast("double")
                 .alias("approx_usernames")))


def approx_follower_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 follower counts of served profiles per country, from
    a quantile summary with rank error at most n / ``accuracy``."""
    served = W.profiles_with_latest_details(spark, base).where(F.col("followers_count").isNotNull())
    q = F.percentile_approx("followers_count", [0.5, 0.9, 0.99], accuracy)
    return (served.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("country", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def heavy_hitter_handles(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` handles found in the most organic results. Counts are combined
    map-side before the shuffle and the top-k is taken per partition before the
    final merge, so the reported counts are exact."""
    handles = (W.organic_results(spark, base)
               .select(positional_username("url").alias("username"))
               .where(F.col("username").isNotNull()))
    return (handles.groupBy("username").agg(F.count(F.lit(1)).alias("approx_count"))
            .orderBy(F.col("approx_count").desc(), F.col("username")).limit(k))


def account_identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Handles of one account: requested and returned handles of a scrape are
    linked, and so are usernames whose payloads carry the same account id."""
    work_dir(spark)
    raw = read_table(spark, base, "profile_raw")
    parsed = with_parsed(raw, F.from_json("data", "id string, inputUrl string, username string"),
                         "p")
    scrapes = dedupe_deliveries(
        parsed.select("id", first_path_segment(F.col("p.inputUrl")).alias("requested"),
                      F.col("p.username").alias("returned"),
                      F.col("p.id").alias("account_id")), "id").checkpoint()  # read several times below
    nodes = (scrapes.select(F.col("returned").alias("node"))
             .unionByName(scrapes.select(F.col("requested").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    renames = (scrapes.where(F.col("requested").isNotNull() & F.col("returned").isNotNull())
               .select(F.col("requested").alias("a"), F.col("returned").alias("b")))
    # usernames sharing an account id are tied to the group's least username
    # (a star), which links them without listing every pair
    by_account = scrapes.where(F.col("account_id").isNotNull() & F.col("returned").isNotNull())
    hubs = by_account.groupBy("account_id").agg(F.min("returned").alias("hub"))
    shared = by_account.join(hubs, "account_id").select(F.col("returned").alias("a"),
                                                        F.col("hub").alias("b"))
    labels = connected_components(nodes, renames.unionByName(shared))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("handle"), "component",
                                                  "size")


def near_duplicate_biographies(spark: SparkSession, base: str, threshold: float = 0.8,
                               min_words: int = 5) -> DataFrame:
    """Pairs of profiles whose latest biographies share at least ``threshold``
    of their distinct words (Jaccard)."""
    latest = O.latest_details_by_profile_id(spark, base)
    items = (latest.select(F.col("profile_id").alias("item"), words(F.col("biography")).alias("words"))
             .where(F.col("words").isNotNull() & (F.size("words") >= min_words)))
    return similar_pairs(items, threshold).select(
        F.col("item_a").alias("profile_a"), F.col("item_b").alias("profile_b"), "similarity")

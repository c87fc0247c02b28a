"""Groups of shops that one seller is likely to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import words
from vitrine.operators.graph import connected_components
from vitrine.operators.similarity import similar_links
from vitrine.plans.analytics import account_identity_components
from vitrine.plans.shops import unified_catalogue
from vitrine.session import work_dir

SHOP, LINK, BIOGRAPHY, ACCOUNT = range(4)


def _node(kind: int, name: str | Column) -> Column:
    """A node of the graph of shops and what they share. Shops sort before everything else."""
    return F.struct(F.lit(kind).alias("kind"), (F.col(name) if isinstance(name, str) else name).alias("name"))


def link_target(url: str) -> Column:
    """A link without query, fragment and closing slashes; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.regexp_replace(url, r"(?s)[?#].*", ""), r"/+\z", ""), F.lit(""))


def group_by_seller(shops: DataFrame, accounts: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """username, seller and shops for every shop of ``shops`` (username, external_url, biography).

    Shops belong together if they link to the same page, if their biographies
    share ``threshold`` of their distinct words, or if their names belong to one
    account of ``accounts`` (handle, component), letter case aside. Each shop is
    tied to what it has, not to the other shops that have it too, so a link that
    thousands share costs one row for each. ``seller`` is the least username of
    the group and ``shops`` its size. Biographies under ``min_words`` words link nothing.
    """
    work_dir(shops.sparkSession)
    described = (shops.select("username", F.array_sort(words(F.col("biography"))).alias("words"))
                 .where(F.size("words") >= min_words)
                 .withColumn("set_id", F.sha2(F.array_join("words", "\n"), 256)).checkpoint())
    alike = similar_links(described.select("set_id", "words").dropDuplicates(["set_id"]), threshold)
    shop = _node(SHOP, "username").alias("a")
    ties = (shops.select(shop, link_target("external_url").alias("url")).where(F.col("url").isNotNull())
            .select("a", _node(LINK, "url").alias("b"))
            .unionByName(described.select(shop, _node(BIOGRAPHY, "set_id").alias("b")))
            .unionByName(alike.select(_node(BIOGRAPHY, "a").alias("a"), _node(BIOGRAPHY, "b").alias("b")))
            .unionByName(accounts.select(F.lower("handle").alias("username"), "component")
                         .join(shops.select("username"), "username", "left_semi")
                         .select(shop, _node(ACCOUNT, "component").alias("b"))))
    found = connected_components(shops.select(_node(SHOP, "username").alias("node")), ties).select(
        F.col("node.name").alias("username"), F.col("component.name").alias("seller")).checkpoint()
    return found.join(found.groupBy("seller").agg(F.count(F.lit(1)).alias("shops")), "seller").select(
        "username", "seller", "shops")


def seller_groups(spark: SparkSession, base: str) -> DataFrame:
    """The shops of both catalogues by the seller behind them, to see how many sellers there are."""
    work_dir(spark)
    shops = unified_catalogue(spark, base).select("username", "external_url", "biography").checkpoint()
    return group_by_seller(shops, account_identity_components(spark, base))

"""Loading landed workflow responses into the raw tables of the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import payloads as P
from vitrine.functions.keys import surrogate_key
from vitrine.functions.text import decode_uri_component
from vitrine.functions.urls import first_path_segment
from vitrine.operators.ids import assign_ids, stored_max
from vitrine.operators.latest import latest_per_key
from vitrine.plans.operational import DETAIL_COUNTS, keyword_positions
from vitrine.session import run_folder
from vitrine.sources.files import append_rows
from vitrine.sources.tables import dedupe_documents, read_tables
from vitrine.sources.versions import NextVersion, read_committed

ENTRY_KEY = ["table_name", "entity_key", "country_code", "loaded_at"]
DELIVERY = ["run_id", "ordinal", "item_index"]


def landed_entries(landed: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each element of the landed bodies as a candidate raw row, with ``reason`` naming why it
    can't be loaded (NULL if it can). A body that is no array gives one rejected row.

    Elements keep the text they were written with, so that ``12.0`` stays ``12.0``.
    """
    values = P.variant_array(F.try_parse_json("body"))
    texts = F.from_json("body", "array<string>")
    items = F.arrays_zip(F.transform(values, P.json_type).alias("type"), texts.alias("data"))
    positions = keyword_positions(keywords).select(
        "ordinal", F.col("country").alias("keyword_country"), F.col("id").alias("keyword_id"),
        surrogate_key(decode_uri_component(F.col("search_term")), "country").alias("term_key"))
    rows = (landed.select("run_id", "kind", "ordinal", "loaded_at", "body",
                          F.posexplode_outer(items).alias("item_index", "item"))
            .join(positions, "ordinal", "left"))
    handle = first_path_segment(F.get_json_object("item.data", "$.inputUrl"))
    search = F.col("kind") == "search"
    reason = (F.when(F.col("item").isNull(), "not an array, or empty")
              .when(~F.col("item.type").eqNullSafe(F.lit("object")), "not an object")
              .when(search & F.col("keyword_id").isNull(), "no keyword at this position")
              .when(~search & handle.isNull(), "no requested handle"))
    return rows.select(
        F.when(search, "search_raw").otherwise("profile_raw").alias("table_name"),
        F.when(search, F.col("term_key")).otherwise(surrogate_key(handle)).alias("entity_key"),
        F.when(search, F.col("keyword_country")).alias("country_code"),
        F.coalesce("item.data", "body").alias("data"), "loaded_at", *DELIVERY,
        reason.alias("reason"))


def landing_rejects(landed: DataFrame, keywords: DataFrame) -> DataFrame:
    """Landed payloads that can't become raw rows, with the reason."""
    return (landed_entries(landed, keywords).where(F.col("reason").isNotNull())
            .select("table_name", *DELIVERY, "reason", "data").dropDuplicates(DELIVERY))


def new_raw_rows(landed: DataFrame, keywords: DataFrame, search_raw: DataFrame,
                 profile_raw: DataFrame) -> DataFrame:
    """Raw rows to add: the first payload of each key that is not stored yet."""
    stored = (search_raw.select(F.lit("search_raw").alias("table_name"),
                                F.col("search_term_id").alias("entity_key"), "country_code",
                                "loaded_at")
              .unionByName(profile_raw.select(
                  F.lit("profile_raw").alias("table_name"), F.col("profile_id").alias("entity_key"),
                  F.lit(None).cast("string").alias("country_code"), "loaded_at")))
    entries = landed_entries(landed, keywords).where(F.col("reason").isNull()).drop("reason")
    e, s = entries.alias("e"), stored.alias("s")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ENTRY_KEY]
    return latest_per_key(e.join(s, same, "left_anti"), ENTRY_KEY, [F.col(c) for c in DELIVERY])


def with_raw_ids(new: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """The new rows of one raw table, with ids above the stored ones in order of delivery."""
    key = "search_term_id" if table == "search_raw" else "profile_id"
    rows = assign_ids(new.where(F.col("table_name") == table), "id", [F.col(c) for c in DELIVERY], stored_max(stored))
    return rows.withColumnRenamed("entity_key", key).select(*stored.columns)


def append_landed(spark: SparkSession, base: str, search_path: str, profile_path: str,
                  rejects_path: str) -> None:
    """Append the new raw rows to the stored raw tables at ``search_path`` and
    ``profile_path``, with ids above the stored ones, and write the rejected payloads."""
    landed, keywords = read_tables(spark, base, "landed_responses", "keyword_table")
    search_raw, profile_raw = spark.read.parquet(search_path), spark.read.parquet(profile_path)
    new = new_raw_rows(landed, keywords, search_raw, profile_raw)
    # ids are assigned, and so the rows stored, before either table changes
    searches = with_raw_ids(new, search_raw, "search_raw")
    profiles = with_raw_ids(new, profile_raw, "profile_raw")
    landing_rejects(landed, keywords).write.mode("overwrite").parquet(rejects_path)
    append_rows(searches, search_path)
    append_rows(profiles, profile_path)


def raw_landing_load(spark: SparkSession, base: str) -> DataFrame:
    """The raw rows that the landed workflow responses add to the warehouse's raw tables."""
    tables = read_tables(spark, base, "landed_responses", "keyword_table", "search_raw", "profile_raw")
    return new_raw_rows(*tables).select("table_name", "entity_key", "country_code", "data", "loaded_at")


def classify_landed_items(landed: DataFrame) -> DataFrame:
    """Each payload of the landed responses, with the ``reason`` why no workflow can use it (NULL
    if one can): ``not_object``; ``bad_results``, a search whose result list is no array;
    ``no_username``; or ``bad_count``, a details payload with a count that is no integer.

    A body that is no JSON (``not_json``) or no array (``not_array``) is one row
    without an ``item_index``. Responses landed again count once.
    """
    body = F.try_parse_json("body")
    item = F.col("item")
    results = P.json_type(P.variant_field(item, "organicResults"))
    bad_count = reduce(Column.__or__, [P.variant_text(item, key).isNotNull() & P.variant_count(item, key).isNull()
                                       for key in DETAIL_COUNTS])
    whole = F.when(F.col("parsed").isNull(), "not_json").when(F.col("items").isNull(), "not_array")
    reason = (F.when(F.col("whole").isNotNull(), F.col("whole"))
              .when(~P.json_type(item).eqNullSafe(F.lit("object")), "not_object")
              .when((F.col("kind") == "search") & (results != "array"), "bad_results")
              .when((F.col("kind") == "details") & P.variant_text(item, "username").isNull(), "no_username")
              .when((F.col("kind") == "details") & bad_count, "bad_count"))
    rows = (dedupe_documents(landed, "run_id", "ordinal")
            .select("run_id", "kind", "ordinal", "loaded_at", "body", body.alias("parsed"))
            .withColumn("items", P.variant_array(F.col("parsed"))).withColumn("whole", whole)
            .select("run_id", "kind", "ordinal", "loaded_at", "whole", "body",
                    F.posexplode_outer("items").alias("item_index", "item"))
            .where(F.col("item_index").isNotNull() | F.col("whole").isNotNull()))
    return rows.select("run_id", "kind", "ordinal", F.col("item_index").cast("int"), reason.alias("reason"),
                       F.when(F.col("whole").isNotNull(), F.col("body")).otherwise(F.to_json("item")).alias("payload"),
                       "loaded_at")


def sort_landed_items(run: NextVersion, landed: DataFrame) -> None:
    """Add the payloads of ``landed`` to ``landed_items`` or, with the reason, to ``landed_rejects``."""
    items = classify_landed_items(landed).persist(StorageLevel.DISK_ONLY)  # parsed once for both tables
    run.append("landed_items", items.where(F.col("reason").isNull()).drop("reason"))
    run.append("landed_rejects", items.where(F.col("reason").isNotNull()))
    items.unpersist()


def landed_payload_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every landed response or payload that no workflow can use, with the reason."""
    root = run_folder(spark, "landed_payload_rejects")
    run = NextVersion(spark, root)
    sort_landed_items(run, read_tables(spark, base, "landed_responses")[0])
    run.commit()
    return read_committed(spark, root, "landed_rejects")

"""Landed files and request files exchanged with the outside fetchers, and the
search-term seed file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.tables import SCHEMAS

# the search-term seed file: a quoted UTF-8 CSV with a header
SEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True)
                            for c in ["category", "search_term", "search_term_en", "country"]])


def load_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a search-term seed CSV with its declared schema."""
    return (spark.read.schema(SEED_SCHEMA).option("header", True).option("quote", '"')
            .option("escape", '"').option("encoding", "UTF-8").option("mode", "FAILFAST")
            .csv(path))


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed workflow responses (JSON lines with ``run_id, kind,
    ordinal, body, loaded_at``) with a declared schema; malformed lines fail."""
    return spark.read.schema(SCHEMAS["landed_responses"]).option("mode", "FAILFAST").json(path)


def write_requests(requests: DataFrame, path: str) -> None:
    """Write request rows for the outside fetcher as JSON lines, ordered by
    ``ordinal`` so the fetcher can pair responses back by position."""
    requests.orderBy("ordinal").write.mode("overwrite").json(path)


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows to a stored table (insert-only history or link tables)."""
    rows.write.mode("append").parquet(path)


def keyword_rows(spark: SparkSession, rows: list[tuple], country: str) -> DataFrame:
    """Literal (category, search_term, keyword_en) rows for a bulk keyword
    load, with the caller's country."""
    schema = "category string, search_term string, keyword_en string"
    return spark.createDataFrame(rows, schema).withColumn("country", F.lit(country))


def write_sorted_export(df: DataFrame, path: str, key: str, fmt: str = "csv", files: int | None = None) -> None:
    """Write an export ordered by ``key``, in files whose names follow the order.

    Rows are dealt by ranges of the key, so every task writes one range, and
    reading the files by name gives all rows in order. Without ``files`` their
    number follows the size of the export; a small one is a single file.
    """
    ordered = df.repartitionByRange(files, key).sortWithinPartitions(key) if files else df.orderBy(key)
    ordered.write.mode("overwrite").option("header", True).format(fmt).save(path)

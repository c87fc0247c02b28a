"""Declared schemas of the landing and operational tables, and their readers.

Tables are read with a declared schema rather than an inferred one, so a file
with a drifted schema fails loudly instead of silently changing types. Each
table lives at ``<base>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # one landed web search: the raw JSON response and its search term key
    "search_raw": _schema(("id", _L), ("search_term_id", _S), ("country_code", _S),
                          ("data", _S), ("loaded_at", _TS)),
    # one landed profile scrape: the raw JSON payload and the requested handle's key
    "profile_raw": _schema(("id", _L), ("profile_id", _S), ("data", _S), ("loaded_at", _TS)),
    # the search-term seed list as of each snapshot run
    "term_seed_versions": _schema(("seed_version", _I), ("category", _S), ("search_term", _S),
                                  ("search_term_en", _S), ("country", _S), ("snapshot_at", _TS)),
    # operational keyword list
    "keyword_table": _schema(("id", _L), ("search_term", _S), ("country", _S), ("category", _S),
                             ("keyword_en", _S), ("created_at", _TS)),
    # literal keyword rows offered for bulk insert
    "keyword_inserts": _schema(("search_term", _S), ("category", _S), ("keyword_en", _S),
                               ("country", _S), ("load_batch", _I)),
    # operational profile table
    "op_profiles": _schema(("id", _L), ("username", _S), ("country", _S), ("status", _S),
                           ("notes", _S), ("created_at", _TS), ("updated_at", _TS)),
    # which keyword found which profile
    "profile_keyword_links": _schema(("profile_id", _L), ("keyword_id", _L), ("created_at", _TS)),
    # operational scrape history
    "op_profile_details": _schema(("id", _L), ("profile_id", _L), ("full_name", _S),
                                  ("biography", _S), ("external_url", _S),
                                  ("followers_count", _I), ("following_count", _I),
                                  ("posts_count", _I), ("created_at", _TS)),
    # workflow responses landed as files: a JSON array of payloads per request
    "landed_responses": _schema(("run_id", _L), ("kind", _S), ("ordinal", _L), ("body", _S),
                                ("loaded_at", _TS)),
    # users of the review API
    "app_users": _schema(("id", _S), ("email", _S), ("raw_app_meta_data", _S)),
    # requested role grants and removals
    "permission_changes": _schema(("change_id", _L), ("user_id", _S), ("role", _S),
                                  ("action", _S), ("changed_at", _TS)),
    # calls to the data API by reviewers
    "api_requests": _schema(("request_id", _L), ("user_id", _S), ("claims", _S), ("method", _S),
                            ("target_table", _S), ("profile_id", _L), ("body", _S),
                            ("requested_at", _TS)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, name) for name in names]


def dedupe_deliveries(df: DataFrame, *key: str) -> DataFrame:
    """Keep one row per delivery key; landed copies of a key are identical."""
    return df.dropDuplicates(list(key))


#: positions of repeated rows that are sent to every worker, at about 100 bytes each
MAX_REPEATS = 2_000_000


def dedupe_documents(landed: DataFrame, *key: str) -> DataFrame:
    """Keep one row per delivery key of a landing table without moving its documents.

    A first pass reads the key columns only and finds the repeated rows by their
    position in the files. They are few and are sent to the scan, which skips
    them. Beyond ``MAX_REPEATS``, and for rows that don't come straight from
    files, whole rows are compared by key instead. So is a table that fewer
    tasks scan than there are cores: moving it is cheap and deals its parsing
    over all of them. Rows without a key are kept once.
    """
    if landed.select(*key).rdd.getNumPartitions() < landed.sparkSession.sparkContext.defaultParallelism:
        return dedupe_deliveries(landed, *key)
    try:
        placed = landed.select(F.struct(*key).alias("_key"), F.xxhash64("_metadata.file_path").alias("_file"),
                               F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return dedupe_deliveries(landed, *key)
    first = (placed.groupBy(F.col("_key").alias("_same"))
             .agg(F.count(F.lit(1)).alias("_copies"), F.min(F.struct("_file", "_row")).alias("_first"))
             .where(F.col("_copies") > 1))
    repeats = (placed.join(first, F.col("_key").eqNullSafe(F.col("_same")))
               .where(F.struct("_file", "_row") != F.col("_first")).select("_file", "_row"))
    found = repeats.count()
    if found > MAX_REPEATS:
        return dedupe_deliveries(landed, *key)
    if not found:
        return landed
    here = ((F.xxhash64(landed["_metadata.file_path"]) == F.col("_file"))
            & (landed["_metadata.row_index"] == F.col("_row")))
    return landed.join(F.broadcast(repeats), here, "left_anti")

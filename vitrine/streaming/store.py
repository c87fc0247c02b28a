"""Landing-folder stream sources and batch-partitioned result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.tables import SCHEMAS, table_path

BATCH_COLUMN = "batch_id"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing table with its declared schema: a folder of part files
    at ``<base>/<name>.parquet``, or a single file of that name in ``base``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=N`` (replaces a replay)."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    if not _is_dir(spark, folder):
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("int"))
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.IntegerType())])
    return spark.read.schema(with_batch).parquet(folder)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key of an upsert log (the greatest batch id wins)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", BATCH_COLUMN)


def compact(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str],
            out: str) -> DataFrame:
    """Rewrite an upsert log as one row per key (the newest) into ``out``.

    Readers switch to ``out`` once it is written; the log itself is left in
    place for its owner to retire, since the running query keeps appending.
    """
    latest_rows(read_batches(spark, folder, schema), keys).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

"""Previous-row values within a key, without putting a hot key in one task.

A plain ``lag`` over ``partitionBy(key)`` sorts every row of a key in a
single task, so a key holding a large share of the rows becomes the whole
job's critical path. Here the rows are range-partitioned by key and order, and
each range is a chunk, so chunks are of similar size however the rows are
spread over keys: rows are lagged within their chunk in parallel, each chunk's
last row is found by a partially aggregated maximum, and the first row of a
chunk takes the last row of the key's previous chunk. The chunk-level window
holds one row per (key, chunk), so it stays small. The result equals a plain
lag over the whole key.

The chunked rows are checkpointed, since recomputing a range partitioning may
draw other boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import work_dir


def previous_values(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                    partitions: int | None = None) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value on the previous row
    of the same key under ``order`` (ascending, a total order within a key)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_dir(spark)
    d = (df.repartitionByRange(n, *keys, *order).withColumn("_chunk", F.spark_partition_id())
         .checkpoint(eager=True))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    d = d.withColumn("_first", F.row_number().over(within) == 1)
    for v in values:
        d = d.withColumn(f"_lag_{v}", F.lag(v).over(within))
    last = (d.groupBy(*keys, "_chunk")
            .agg(F.max(F.struct(*[F.col(c) for c in order],
                                *[F.col(v).alias(f"_v_{v}") for v in values])).alias("_last")))
    chunks = Window.partitionBy(*keys).orderBy("_chunk")
    carried = last.select(*keys, "_chunk", F.lag("_last").over(chunks).alias("_before"))
    d = d.join(carried, [*keys, "_chunk"], "left")
    for v in values:
        d = d.withColumn(f"prev_{v}", F.when(F.col("_first"), F.col("_before").getField(f"_v_{v}"))
                         .otherwise(F.col(f"_lag_{v}")))
    return d.drop("_chunk", "_first", "_before", *[f"_lag_{v}" for v in values])

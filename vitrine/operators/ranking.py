"""Global positions ("the n-th row when ordered by ...") without a single-partition sort.

The rows are range-partitioned on the order key and sorted within each range
partition, so every row of partition i sorts before every row of partition
i+1 and rows inside a partition are in order. A row's index inside its
partition comes from ``monotonically_increasing_id``, which is the partition
index shifted left by 33 bits plus the row's index in the partition: after
the explicit range partitioning and sort, that index is exactly the row's
rank within its range. A partition's offset is the number of rows in the
partitions before it; the offset table has one row per partition, a size
fixed by configuration. The data itself is shuffled once.

The numbered rows are checkpointed to the shared checkpoint folder before
they are counted. A range partitioner samples its input with a seed tied to
the plan that uses it, so recomputing the partitioning for the count could
draw different boundaries than the numbering used; reading both from one
stored copy keeps them consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import work_dir

_PARTITION_SHIFT = 33


def global_position(df: DataFrame, order: list[Column], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 0-based position of each row under ``order`` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_index", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)))
    work_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per range partition: a small, configuration-bounded table
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_index")).cast("long"))
            .drop("_part", "_offset", "_index"))

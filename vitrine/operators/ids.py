"""Allocation of new integer ids above the stored maximum.

New rows are ranked by a caller-chosen total order (so ids follow, for
example, the order in which rows were first seen) and numbered from the
stored maximum + 1. The stored maximum is a scalar subquery, evaluated once by
Spark; the ranking never puts all rows in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ranking import global_position


def stored_max(table: DataFrame, id_col: str = "id") -> Column:
    """Scalar column: the greatest ``id_col`` of ``table``, 0 when empty."""
    return table.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def assign_ids(df: DataFrame, id_col: str, order: list[Column], base: Column | int) -> DataFrame:
    """Add ``id_col`` = ``base`` + 1-based rank of each row under ``order``."""
    base_col = base if isinstance(base, Column) else F.lit(base)
    ranked = global_position(df, order, out="_pos")
    return ranked.withColumn(id_col, (base_col + F.col("_pos") + 1).cast("long")).drop("_pos")

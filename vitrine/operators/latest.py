"""Top-1 per key ("the latest row of each group").

Implemented as ``row_number() == 1`` over a window partitioned by the key.
Catalyst turns the filter into a partial ``WindowGroupLimit`` that keeps one
row per key in each input partition *before* the shuffle, so a key holding a
large share of the rows does not ship them all to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (give descending
    sort expressions for "greatest first"). ``order`` must be a total order
    within a key for the result to be deterministic."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

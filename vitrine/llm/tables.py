"""Intermediate tables in the shared work folder, and joins that broadcast only what is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import run_folder

#: rows of a few numbers each that one executor can hold several times over
BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result is computed once however often it is used, and a lost executor
    takes nothing with it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is."""
    return F.broadcast(df) if df.count() <= rows else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has, letter case aside."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

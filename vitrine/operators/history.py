"""Type-2 history (slowly changing dimension) of a keyed list.

A version row carries ``valid_from`` / ``valid_to`` (NULL while open) and
``updated_at``. Applying a new snapshot of the list at time ``now``:

- a key not yet in history opens a version;
- a key whose open version differs in any tracked column (NULL equal to NULL)
  has that version closed at ``now`` and a new one opened;
- a key missing from the snapshot stays open (deletions are not tracked);
- unchanged keys are untouched, so re-applying a snapshot changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.keys import surrogate_key, timestamp_text

VERSION_COLUMNS = ["version_id", "updated_at", "valid_from", "valid_to"]


def _differs(tracked: list[str]) -> Column:
    return reduce(lambda a, b: a | b,
                  [~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in tracked])


def apply_snapshot(history: DataFrame | None, snapshot: DataFrame, key: str,
                   tracked: list[str], now: Column) -> DataFrame:
    """History after applying ``snapshot`` (one row per key) at ``now``.

    ``history`` is None for the first run. Output columns: the snapshot's
    columns, then ``version_id, updated_at, valid_from, valid_to``.
    """
    cols = snapshot.columns
    opened = (snapshot
              .withColumn("updated_at", now)
              .withColumn("valid_from", now)
              .withColumn("valid_to", F.lit(None).cast("timestamp")))
    opened = opened.withColumn("version_id", surrogate_key(F.col(key), timestamp_text("valid_from")))
    opened = opened.select(*cols, *VERSION_COLUMNS)
    if history is None:
        return opened

    open_versions = history.where(F.col("valid_to").isNull())
    closed_versions = history.where(F.col("valid_to").isNotNull())
    o, n = open_versions.alias("o"), opened.alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    has_old, has_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    changed = has_old & has_new & _differs(tracked)

    # open versions that stay open: absent from the snapshot, or unchanged
    kept = joined.where(has_old & (~has_new | ~changed)).select("o.*")
    # open versions closed by a change
    closed_now = joined.where(changed).select("o.*").withColumn("valid_to", now)
    # new versions: first sight of a key, or the changed value
    new_versions = joined.where(has_new & (~has_old | changed)).select("n.*")
    return (closed_versions.unionByName(kept).unionByName(closed_now)
            .unionByName(new_versions))


def open_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("valid_to").isNull())


def version_as_of(facts: DataFrame, history: DataFrame, key: str, ts: str,
                  prefix: str = "") -> DataFrame:
    """Attach to each fact the version of its key valid at ``facts[ts]``:
    ``valid_from <= ts < valid_to`` (open versions have no end). At a boundary
    the newer version wins. Facts without a matching version keep NULLs.

    An equi-join on the key followed by the interval test: a key has few
    versions, so the join fans out by the version count only.
    """
    h = history.select(*[F.col(c).alias(prefix + c) for c in history.columns])
    cond = ((F.col(key) == F.col(prefix + key))
            & (F.col(prefix + "valid_from") <= F.col(ts))
            & (F.col(prefix + "valid_to").isNull() | (F.col(ts) < F.col(prefix + "valid_to"))))
    return facts.join(h, cond, "left")

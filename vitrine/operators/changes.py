"""Keyed table changes without MERGE: each change returns the next state of
the tables it touches, to be written to new paths (or appended where the
change only adds rows)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ids import assign_ids, stored_max
from vitrine.session import work_dir


def delete_cascade(parents: DataFrame, children: dict[str, tuple[DataFrame, str]],
                   doomed: DataFrame, key: str = "id") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete ``doomed`` parent keys and every child row referencing them.

    ``children`` maps a name to (table, referencing column). Returns the next
    parent table and the next child tables.
    """
    ids = doomed.select(key).distinct()
    next_parents = parents.join(ids, key, "left_anti")
    next_children = {name: table.join(ids.withColumnRenamed(key, col), col, "left_anti")
                     for name, (table, col) in children.items()}
    return next_parents, next_children


def delete_restrict(parents: DataFrame, doomed: DataFrame, child: DataFrame, ref: str,
                    key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Delete ``doomed`` keys unless a child row still references one of them.

    Returns (blockers, next parent table): blockers has one row per referenced
    key with its reference count; when it is not empty nothing is deleted.
    """
    ids = doomed.select(key).distinct()
    blockers = (child.join(ids.withColumnRenamed(key, ref), ref, "left_semi")
                .groupBy(ref).agg(F.count(F.lit(1)).alias("links")))
    # scalar subquery: whether any blocker exists
    blocked = blockers.select(F.count(F.lit(1)) > 0).scalar()
    flagged = parents.join(ids.withColumn("_doomed", F.lit(True)), key, "left")
    keep = ~F.coalesce("_doomed", F.lit(False)) | blocked
    return blockers, flagged.where(keep).drop("_doomed")


def insert_ignore_conflicts(target: DataFrame, batch: DataFrame, key: list[str],
                            order: list[Column], now: Column, id_col: str = "id",
                            created_col: str = "created_at") -> DataFrame:
    """Rows of ``batch`` to insert under ``ON CONFLICT DO NOTHING`` on ``key``.

    Only a key with every part non-NULL can conflict (with a stored row or an
    earlier batch row); rows with a NULL part are always inserted. New rows get
    ids above the stored maximum (in ``order``) and ``created_at = now``.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    keyed = batch.where(complete)
    stored = target.where(complete).select(*key).distinct()
    first_of_key = (keyed.join(stored, key, "left_anti")
                    .groupBy(*key).agg(F.min(F.struct(*order)).alias("_first"))
                    .select(*key, "_first.*"))
    loose = batch.where(~complete)
    new = first_of_key.unionByName(loose.select(*first_of_key.columns))
    with_ids = assign_ids(new, id_col, order + [F.col(c) for c in key], stored_max(target, id_col))
    return with_ids.withColumn(created_col, now)


def new_keys_only(target: DataFrame | None, batch: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored in ``target`` yet; NULL equals NULL."""
    if target is None:
        return batch
    stored = target.select(*(F.col(c).alias(f"_stored_{c}") for c in key)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in key]
    return batch.join(stored, same, "left_anti").select(*batch.columns)


#: rows of a few numbers each that are sent to every worker
MAX_SENT_IDS = 5_000_000


def sent_if_few(rows: DataFrame) -> DataFrame:
    """``rows`` marked to be sent to every worker if they are few, so that what they are joined
    with isn't shuffled; beyond that, as they are."""
    return F.broadcast(rows) if rows.count() <= MAX_SENT_IDS else rows


def rows_with_new_ids(landed: DataFrame, known: DataFrame | None, *key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a landing table whose ``key`` is not in ``known``, and their distinct keys.

    Keys are compared in a pass over their columns alone. The range of the new
    ones then prunes the scan, so documents read before are not read again.
    With no ``known`` keys every row is new.
    """
    ids = landed.select(*key).distinct()
    if known is None:
        return landed, ids
    work_dir(landed.sparkSession)
    ids = ids.join(known.select(*key), list(key), "left_anti").checkpoint()
    span = ids.agg(F.count(F.lit(1)).alias("n"), F.min(key[0]).alias("least"), F.max(key[0]).alias("greatest")).first()
    if not span["n"]:
        return landed.where(F.lit(False)), ids
    near = landed.where(F.col(key[0]).between(span["least"], span["greatest"]))
    return near.join(F.broadcast(ids) if span["n"] <= MAX_SENT_IDS else ids, list(key), "left_semi"), ids

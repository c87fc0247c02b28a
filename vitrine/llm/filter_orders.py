"""What each filter removes under every order of applying the filters.

A document's failures are a row of zeros (fails) and infinities (passes). An
order is the row of its filters' positions. The min-plus product of the two
gives the step at which that order removes the document: the least position
among the filters that it fails. Documents are counted by their failures first,
so the product has at most 2^filters rows however many documents there are.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import text_slices

FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def removal_steps(fails: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Step (from 0) by failure pattern and order; infinite for patterns without a failure.

    ``fails`` is boolean by pattern and filter, ``position`` by order and filter.
    """
    masks = np.where(fails, 0.0, np.inf)
    return (masks[:, None, :] + position[None, :, :]).min(axis=2)


def order_counts(fails: np.ndarray, n: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """The COUNTS by order (in lexical order) and step, from the documents of each failure pattern."""
    filters = fails.shape[1]
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1)  # the inverse permutations
    steps = removal_steps(fails, position)
    pattern, order = np.nonzero(np.isfinite(steps))
    at = steps[pattern, order].astype(int)

    def scattered(weights: np.ndarray) -> np.ndarray:
        counts = np.zeros(orders.shape, np.int64)
        np.add.at(counts, (order, at), weights[pattern])
        return counts

    removed = scattered(n)
    failing = (fails * n[:, None]).sum(axis=0)
    alone = (fails * (n * (fails.sum(axis=1) == 1))[:, None]).sum(axis=0)
    by_filter = np.zeros(filters, np.int64)
    np.add.at(by_filter, orders, removed)
    return {"kept": n.sum() - removed.cumsum(axis=1), "removed": removed,
            "redundant": failing[orders] - removed,  # a failing document goes here or went earlier
            "unique_fails": alone[orders], "good_lost": scattered(good), "toxic_lost": scattered(toxic),
            "shapley": by_filter[orders]}


def audit_orders(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """part, filter_order, step and the COUNTS for every order of ``filters`` in every part.

    ``failures`` has a string ``part``, ``failed`` (bit k says that a document
    fails the k-th filter) and the numbers ``n``, ``good`` and ``toxic`` of
    documents that a row stands for. Each part yields all orders and steps; an
    empty table yields none.
    """
    counted = (failures.groupBy("part", "failed")
               .agg(*(F.sum(name).cast("long").alias(name) for name in ("n", "good", "toxic"))))
    names = ["".join(order) for order in permutations(filters)]

    def audit(patterns: pa.Table) -> pa.Table:
        failed = np.asarray(patterns["failed"])
        found = order_counts((failed[:, None] >> np.arange(len(filters)) & 1).astype(bool),
                             *(np.asarray(patterns[name]) for name in ("n", "good", "toxic")))
        rows = len(names) * len(filters)
        return pa.table({"part": pa.array([patterns["part"][0].as_py()] * rows, pa.string()),
                         "filter_order": pa.array(np.repeat(names, len(filters)).tolist()),
                         "step": pa.array(np.tile(np.arange(1, len(filters) + 1), len(names)), pa.int32()),
                         **{name: pa.array(found[name].ravel()) for name in COUNTS}})

    return counted.groupBy("part").applyInArrow(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))


def _word_counts(text: Column) -> Column:
    @F.arrow_udf("words long, distinct long, capitals long")
    def count(texts: pa.Array) -> pa.Array:
        found: list[list[int]] = [[], [], []]
        for part in text_slices(texts):
            hashes = part.hashes()
            capitals = np.concatenate([[0], np.cumsum((part.data >= 65) & (part.data <= 90))])
            found[0] += np.diff(part.of).tolist()
            found[1] += [len(np.unique(hashes[a:b])) for a, b in zip(part.of, part.of[1:])]
            found[2] += (capitals[part.at[1:]] - capitals[part.at[:-1]]).tolist()
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in found],
                                          ["words", "distinct", "capitals"])
    return count(text)


def text_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their lang) and ``failed``, for ``audit_orders``.

    The filters are: A, fewer than 200 words; B, fewer than half of the words
    distinct; C, over 3% capitals; D, a character of #$%&*|; E, the same text as
    a document with a smaller doc_id. A null text is empty and a null lang an
    empty string. Rows without a doc_id pass E and make no other row fail it,
    and rows that share a doc_id are no copies of one another. ``good`` and
    ``toxic`` count documents with a label row of quality 1 or toxic 1.

    Copies are counted by text before they are compared, so that a text shared
    by many documents is one row and not one task.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.char_length(text).alias("chars"),
        text.rlike("[#$%&*|]").alias("marked"), _word_counts(text).alias("m"))
    tests = (F.col("m.words") < 200, 100 * F.col("m.distinct") < 50 * F.col("m.words"),
             100 * F.col("m.capitals") > 3 * F.col("chars"), F.col("marked"))
    failed = sum(test.cast("long") * (1 << k) for k, test in enumerate(tests))
    known = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(column) == 1, F.lit(False))).alias(name)
                                           for column, name in (("quality", "good"), ("toxic", "toxic"))))
    alike = ["digest", "part", "failed", "good", "toxic"]
    groups = (measured.select("doc_id", "part", "digest", failed.alias("failed")).join(known, "doc_id", "left")
              .fillna(False, ["good", "toxic"]).groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(F.col("doc_id").isNull().alias("unnamed"), *alike)
              .agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")))
    first = F.min("first.doc_id").over(Window.partitionBy("digest"))
    unique = (F.when(F.col("unnamed"), F.col("n")).when(F.col("first.doc_id") == first, F.col("first.n"))
              .otherwise(0))
    halves = F.explode(F.array(F.struct(F.col("failed"), F.col("unique").alias("n")),
                               F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("unique")).alias("n"))))
    return (groups.withColumn("unique", unique).select("part", "good", "toxic", halves.alias("h"))
            .select("part", "h.failed", "h.n", *((F.col("h.n") * F.col(name).cast("long")).alias(name)
                                                 for name in ("good", "toxic")))
            .where(F.col("n") > 0))

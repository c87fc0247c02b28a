"""Near-duplicate groups of documents: MinHash with tensored banding.

Documents link when their sets of word shingles reach a given Jaccard
similarity. Candidates come from hash tables, but the table keys are not drawn
one by one: two small collections of MinHash tuples are computed, and every
pair of a left and a right tuple forms one key. 2 x 10 tuples thus give 100
tables, for a fifth of the MinHash values that 100 separate keys would take.

Documents with equal sets are collapsed first. The documents under a table key
are compared with one leader by short sketches of their MinHash values. Those too
far from it look for another leader among themselves, so that a key shared by
chance joins nobody. What is left connects documents into families; within a
family all full sets are compared, in blocks, so that no link between family
members is lost, and each block returns no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import if_small, stored, unused_name
from vitrine.llm.word_tokens import forget_kept
from vitrine.llm.words import TextSlice, mix, text_slices, window_hashes
from vitrine.operators.graph import connected_components

#: tuples in each collection, and MinHash values in a tuple: a pair at similarity 0.8 shares no key
#: with a probability of 0.0015, one at 0.9 of 0.000004
TUPLES, VALUES = 10, 3
#: Equal values, of all 60, from which a document may belong to its leader's family, and from which it needs no
#: other leader. Unequal values add up at most, so a document that needs none and a document similar to it are both in
#: the family, unless those two differ in 25 values or more; at similarity 0.8, 11 are expected.
FAMILY, SETTLED = 24, 48
#: leaders tried under one key before the rest is taken for one family
LEADERS = 6
#: MinHash values in one number of a sketch, at 4 bits each
PER_LONG = 15
#: shingles in one block of a family
BLOCK_SHINGLES = 100_000
STRIP = 8192


def _shingle_sets(part: TextSlice, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than ``size`` words are one shingle."""
    hashes = part.hashes()
    for row in range(part.count):
        words = hashes[part.of[row]:part.of[row + 1]]
        yield np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def _minhash_values(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), STRIP):
        values = shingles[None, first:first + STRIP] * factors[:, None] + offsets[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def window_hashes_by_row(values: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix, different between places."""
    total = mix(np.arange(1, len(values) + 1, dtype=np.uint64))
    for column in values.T:
        total = mix(total + column)
    return total


def _short_sketch(values: np.ndarray) -> np.ndarray:
    """4 bits of each MinHash value."""
    bits = mix(values).reshape(-1, PER_LONG) & np.uint64(15)
    return (bits << np.arange(0, 4 * PER_LONG, 4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _equal_values(one: str, other: str) -> Column:
    """How many MinHash values two short sketches have in common."""
    unequal = F.lit(0)
    for k in range(2 * TUPLES * VALUES // PER_LONG):
        bits = F.col(one)[k].bitwiseXOR(F.col(other)[k])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        unequal += F.bit_count(bits.bitwiseAND(F.lit(int("1" * PER_LONG, 16))))
    return F.lit(2 * TUPLES * VALUES) - unequal


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_hash, the left and right MinHash tuples and a short sketch of every document.

    Texts without words have no shingles and a ``set_hash`` that no other row shares.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        draw = np.random.Generator(np.random.PCG64(7))
        factors = draw.integers(0, 2**64, 2 * TUPLES * VALUES, np.uint64) | np.uint64(1)
        offsets = draw.integers(0, 2**64, 2 * TUPLES * VALUES, np.uint64)
        width = 2 * TUPLES + len(factors) // PER_LONG
        for batch in batches:
            counts, hashes, tuples = [], [], []
            for part in text_slices(batch.column("text"), lower=True):
                for shingles in _shingle_sets(part, size):
                    counts.append(len(shingles))
                    hashes.append(mix(shingles + np.uint64(1)).sum(dtype=np.uint64))
                    values = _minhash_values(shingles, factors, offsets)
                    tuples.append(np.append(window_hashes_by_row(values.reshape(-1, VALUES)), _short_sketch(values)))
            flat = pa.array(np.concatenate([np.zeros(0, np.uint64), *tuples]).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()),
                pa.array(np.array(hashes, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width, dtype=np.int32)), flat),
            ], ["doc_id", "n_shingles", "set_hash", "tuples"])

    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash long, tuples array<long>")
    return found.select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.xxhash64("doc_id", F.monotonically_increasing_id()))
        .otherwise(F.col("set_hash")).alias("set_hash"),
        F.slice("tuples", 1, TUPLES).alias("left"), F.slice("tuples", TUPLES + 1, TUPLES).alias("right"),
        F.slice("tuples", 2 * TUPLES + 1, 2 * TUPLES * VALUES // PER_LONG).alias("sketch"))


def _with_leaders(keys: DataFrame) -> DataFrame:
    """(key, a, b): each document b of a shared key with the key's least document a."""
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
              .where(F.col("a") < F.col("last")).select("key", "a"))
    return (keys.join(shared.hint("shuffle_hash"), "key").where(F.col("doc_id") != F.col("a"))
            .select("key", "a", F.col("doc_id").alias("b")))


def _without_leader(keys: DataFrame, rated: DataFrame) -> DataFrame:
    """(key, doc_id) of documents that need another leader, under keys where some are too far from the first."""
    unsettled = rated.where(F.col("equal") < SETTLED)
    ends = unsettled.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    left = stored(_with_leaders(keys.join(ends, "doc_id", "left_semi")).join(unsettled, ["a", "b"])
                  .select("key", F.col("b").alias("doc_id"), "equal"), "near_duplicates")
    mixed = left.where(F.col("equal") < FAMILY).select("key").distinct()
    return left.join(mixed, "key", "left_semi").select("key", "doc_id")


def candidate_links(sketched: DataFrame) -> DataFrame:
    """(a, b) links that put documents which may be similar, and share a table key, into one family."""
    keys = sketched.select("doc_id", F.explode(F.flatten(F.transform(
        "left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))).alias("key"))
    links = None
    for _ in range(LEADERS):
        rated = stored(_with_leaders(keys).select("a", "b").distinct()
                       .join(sketched.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                       .join(sketched.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
                       .select("a", "b", _equal_values("sketch_a", "sketch_b").alias("equal")), "near_duplicates")
        near = rated.where(F.col("equal") >= FAMILY).select("a", "b")
        links = near if links is None else links.unionByName(near)
        if rated.where(F.col("equal") < FAMILY).isEmpty():
            return links.distinct()
        keys = stored(_without_leader(keys, rated), "near_duplicates")
    return links.unionByName(_with_leaders(keys).select("a", "b")).distinct()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of 0/1 matrices over the shingles that both sides have."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(shared), STRIP):
        strip = shared[first:first + STRIP]
        sides = []
        for sets in (left, right):
            rows = np.zeros((len(sets), len(strip)), np.float32)
            for row, values in enumerate(sets):
                inside = values[np.searchsorted(values, strip[0]):np.searchsorted(values, strip[-1], "right")]
                at = np.searchsorted(strip, inside)
                rows[row, at[strip[at] == inside]] = 1
            sides.append(rows)
        total += sides[0] @ sides[1].T
    return total.astype(np.int64)


def _spanning_links(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked row with the first row that it can reach."""
    first = np.full(len(ids), -1)
    for root in range(len(ids)):
        if first[root] >= 0:
            continue
        first[root] = root
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (first < 0))
            first[front] = root
    joined = np.flatnonzero(first != np.arange(len(ids)))
    return ids[first[joined]], ids[joined]


def compare_blocks(members: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that connect what is similar among ``members`` (family, doc_id, block, other, shingles)."""
    def compare(block: pa.Table) -> pa.Table:
        ids, side = np.asarray(block["doc_id"]), np.asarray(block["block"])
        sets = [np.asarray(values.values) for values in block["shingles"]]
        order = np.lexsort((ids, side))
        ids, side, sets = ids[order], side[order], [sets[k] for k in order]
        n = np.array([len(values) for values in sets])
        linked = np.zeros((len(ids), len(ids)), bool)
        cut = int(np.count_nonzero(side == side[0]))
        one, two = (slice(0, cut), slice(cut, None)) if cut < len(ids) else (slice(None),) * 2
        same = _overlaps(sets[one], sets[two])
        linked[one, two] = 100 * same >= percent * (n[one, None] + n[None, two] - same)
        a, b = _spanning_links(ids, linked | linked.T)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    lower, upper = F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")
    return members.groupBy("family", lower, upper).applyInArrow(compare, "a long, b long")


def verified_links(documents: DataFrame, sketched: DataFrame, candidates: DataFrame, size: int,
                   percent: int) -> DataFrame:
    """(a, b) links between documents of one candidate family whose full sets are similar enough."""
    ends = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    families = (connected_components(ends, candidates)
                .select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
                .join(sketched.select("doc_id", "n_shingles"), "doc_id"))
    blocks = families.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    families = stored(families.join(blocks, "family").select(
        "doc_id", "family", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"))
        .distinct(), "near_duplicates")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        for batch in batches:
            first = 0
            for part in text_slices(batch.column("text"), lower=True):  # a slice at a time, to bound memory
                sets = [np.sort(found.view(np.int64)) for found in _shingle_sets(part, size)]
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                rows = batch.slice(first, part.count)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(name) for name in ("doc_id", "family", "block", "blocks")),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
                    ["doc_id", "family", "block", "blocks", "shingles"])
                first += part.count

    members = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .join(if_small(families), "doc_id").select("doc_id", "family", "block", "blocks", "text")
               .mapInArrow(shingle, "doc_id long, family long, block int, blocks int, shingles array<long>")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return compare_blocks(members, percent)


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    A document's set holds its distinct runs of ``size`` words, in lower case
    for A to Z; a shorter text is one shingle, and a text without words is
    linked with nothing. Two documents link at a Jaccard similarity of
    ``percent`` or more. ``component_id`` is the least doc_id that a document
    reaches over links, and ``kept`` marks the document that has this id.
    Repeated rows stay repeated. A row without doc_id is kept only if no
    document with an id has its set.
    """
    sketched = stored(sketches(documents, size), "near_duplicates")
    classes = stored(sketched.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("class_id")),
                     "near_duplicates")
    first = (sketched.where("n_shingles > 0")
             .join(classes.select("set_hash", "n_shingles", F.col("class_id").alias("doc_id")),
                   ["set_hash", "n_shingles", "doc_id"], "left_semi"))
    candidates = stored(candidate_links(first), "near_duplicates")
    links = stored(verified_links(documents, first, candidates, size, percent), "near_duplicates")
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    reached = connected_components(ends, links).withColumnRenamed("node", "class_id")
    component = classes.join(reached, "class_id", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "set_hash").join(component, ["set_hash", "n_shingles"])
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group, with all its columns unchanged.

    It is a row with the least doc_id of the group, or one without doc_id if
    the group has none. Rows are told apart by a key of their own, so repeated
    rows leave one, and different texts may share a doc_id.
    """
    row = unused_name(documents, "row")
    keyed = stored(documents.withColumn(row, F.monotonically_increasing_id()), "near_duplicates")
    groups = near_duplicate_groups(keyed.select(F.col(row).alias("doc_id"), "text"), size, percent)
    members = stored(groups.select(F.col("doc_id").alias("row"), "component_id")
                     .join(keyed.select(F.col(row).alias("row"), "doc_id"), "row"), "near_duplicates")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    dropped = stored(members.select("row").join(first.select("first.row"), "row", "left_anti"), "near_duplicates")
    return keyed.join(if_small(dropped.select(F.col("row").alias(row))), row, "left_anti").drop(row)

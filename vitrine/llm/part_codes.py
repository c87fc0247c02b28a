"""Vector codes: each vector is cut into parts, and each part becomes the number of its nearest codebook entry.

The nearest entry is found by equal-average search. Entries are sorted by the
sum of their components. For d components, the squared distance of two parts is
at least the squared gap of their sums over d, so a search starts at the part's
own sum and moves outwards until that bound strictly exceeds the best distance.
All arithmetic is on integers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import if_small, stored

#: integer steps in a unit of a component
STEPS = 256
#: larger levels count as this one, which keeps sums of squares within 64 bits for parts of up to 64 components
MAX_LEVEL = 1 << 24


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry, the lower one in a tie, and the squared distance to it."""
    width = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    ranked = entries[order]
    sums, own = ranked.sum(axis=1), parts.sum(axis=1)
    start = np.searchsorted(sums, own)
    best = np.full(len(parts), np.iinfo(np.int64).max // width)
    found = np.zeros(len(parts), np.int64)
    upwards = downwards = np.arange(len(parts))

    def look(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Compare each row with one entry; returns the rows whose search goes on that way."""
        inside = (at >= 0) & (at < len(sums))
        rows, at = rows[inside], at[inside]
        near = (sums[at] - own[rows])**2 <= best[rows] * width
        rows, at = rows[near], at[near]
        distance = ((parts[rows] - ranked[at])**2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], order[at[better]]
        return rows

    for step in range(len(entries)):
        upwards = look(upwards, start[upwards] + step)
        downwards = look(downwards, start[downwards] - 1 - step)
        if not len(upwards) and not len(downwards):
            break
    return found, best


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows with a vector of finite components, which is cast to doubles.

    Left out are null vectors, those with a null or non-finite component, and
    those of another length than most: they can't share a codebook.
    """
    found = (vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
             .where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)
                    & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))))
    length = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("embedding") == (length.length if length else 0))


def _levels(embeddings: pa.Array, parts: int) -> np.ndarray:
    """Integer components by row, part and place; the last part is filled up with zeros if need be."""
    rows = np.asarray(embeddings.flatten()).reshape(len(embeddings), -1)
    levels = np.clip(np.floor(rows * STEPS), -MAX_LEVEL, MAX_LEVEL).astype(np.int64)
    levels = np.pad(levels, ((0, 0), (0, -levels.shape[1] % parts)))
    return levels.reshape(len(levels), parts, -1)


def fit_codebooks(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks by part, entry and place, fitted on all ``vectors`` (of ``usable_vectors``).

    They start as the parts of the ``size`` rows with the smallest vec_id, nulls
    last; rows that share an id are taken in the order of their components. In
    each round every part goes to its nearest entry, and an entry becomes the
    mean of its parts, rounded down. Entries without parts stay. Only sums by
    part and entry come to the driver. Without vectors the codebooks are empty.
    """
    first = (vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(size)
             .select("embedding").toPandas()["embedding"].tolist())
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    books = _levels(pa.array(first), parts).transpose(1, 0, 2).copy()
    width = books.shape[2]

    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = shared.value
            totals = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                levels = _levels(batch.column("embedding"), parts)
                for part, entries in enumerate(books):
                    found, _ = nearest_entries(levels[:, part], entries)
                    np.add.at(totals[part, :, :width], found, levels[:, part])
                    totals[part, :, width] += np.bincount(found, minlength=len(entries))
            part, entry = np.nonzero(totals[:, :, width])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))],
                ["part", "entry", "total"])

        sums = (vectors.select("embedding").mapInArrow(tally, "part long, entry long, total array<long>")
                .groupBy("part", "entry").agg(F.array(*(F.sum(F.col("total")[k]) for k in range(width + 1))).alias("total")))
        for row in sums.collect():
            books[row.part, row.entry] = np.array(row.total[:width]) // row.total[width]
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode_vector(vector: Column, books: np.ndarray) -> Column:
    """A struct with the ``code`` of a vector, two hex digits for each part, and its squared ``error``."""
    @F.arrow_udf("code string, error long")
    def encode(embeddings: pa.Array) -> pa.Array:
        levels = _levels(embeddings, len(books))
        found = [nearest_entries(levels[:, part], entries) for part, entries in enumerate(books)]
        digits = np.stack([numbers for numbers, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes().hex() for row in digits], pa.string()),
             pa.array(sum(distance for _, distance in found), pa.int64())], ["code", "error"])
    return encode(vector)


def decode_vector(code: Column, books: np.ndarray) -> Column:
    """The vector that a code stands for; its length is a multiple of the number of parts."""
    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        part = np.arange(len(books))
        return pa.array([None if code is None else (books[part, list(bytes.fromhex(code))].ravel() / STEPS).tolist()
                         for code in codes.to_pylist()], pa.list_(pa.float64()))
    return decode(code)


def compress_vectors(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable row.

    ``vectors`` has vec_id, embedding and label; other columns are not read.
    ``size`` is at most 256. ``label_error`` sums the errors of all rows with
    the same label, those without one together. Repeated rows stay repeated.
    """
    usable = usable_vectors(vectors.select("vec_id", "embedding", "label"))
    books = fit_codebooks(usable, parts, size, rounds)
    coded = stored(usable.select("vec_id", "label", encode_vector(F.col("embedding"), books).alias("c"))
                   .select("vec_id", "label", "c.code", "c.error"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(if_small(by_label), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")))

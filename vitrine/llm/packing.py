"""Pack documents into fixed-length training sequences.

Shortest-pack-first packing over the length histogram: instead of placing
documents, it places lengths, longest first, each on the pack that has the most
room left, and keeps only how many packs share a pattern. The histogram has at
most as many entries as a sequence has tokens, whatever the number of
documents. Documents then take their places by their rank among the pieces of
equal length.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import unused_name
from vitrine.llm.word_tokens import ChunkIds, kept_by_worker, read_vocabulary
from vitrine.session import work_dir

#: places of one length in one pattern: ranks from ``first`` on take ``each`` places in every sequence
PLACES = "length long, first long, last long, each long, sequence long, offset long"


def token_pieces(spark: SparkSession, documents: DataFrame, capacity: int = 2048, end_id: int = 1,
                 vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Returns doc_id, start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit integers) and doc_tokens. Each document ends
    with ``end_id``, so a null or empty text gives one piece of one id.
    """
    shared = spark.sparkContext.broadcast(vocabulary or read_vocabulary("word_bpe_49k.json"))
    end = np.array([end_id], "<u4").tobytes()
    job = uuid.uuid4().hex

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(job, lambda: ChunkIds(shared.value))
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(text.as_py()) + end for text in part.column("text")]
                at = [(row, start) for row, found in enumerate(ids) for start in range(0, len(found), 4 * capacity)]
                pieces = [ids[row][start:start + 4 * capacity] for row, start in at]
                rows = np.array([row for row, _ in at], np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(rows)),
                    pa.array(np.array([start for _, start in at], np.int64) // 4),
                    pa.array(np.array([len(piece) // 4 for piece in pieces], np.int64)),
                    pa.array(pieces, pa.binary()),
                    pa.array(np.array([len(found) // 4 for found in ids], np.int64)[rows]),
                ], ["doc_id", "start", "length", "ids", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence's pieces, number of such sequences), for a length histogram.

    The result is what placing the pieces one by one would give, but pieces of
    one length go to all packs with equal room in one step.
    """
    packs: dict[int, Counter] = defaultdict(Counter)  # room left -> pattern -> number of packs
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, found in packs.items() if found and r >= length), default=0)
            if not room:  # no pack has room: open new ones and fill each as far as it goes
                each = capacity // length
                for pattern, count in (((length,) * each, left // each), ((length,) * (left % each), left % each > 0)):
                    if count:
                        packs[capacity - length * len(pattern)][pattern] += int(count)
                break
            pattern, count = packs[room].popitem()
            moved = min(count, left)
            if count > moved:
                packs[room][pattern] = count - moved
            packs[room - length][pattern + (length,)] += moved
            left -= moved
    return [(pattern, count) for found in packs.values() for pattern, count in found.items()]


def pattern_places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, ...]]:
    """Rows of PLACES: which ranks of each length belong to which sequences."""
    places, taken, sequence = [], Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, each in Counter(pattern).items():
            first = taken[length]
            taken[length] += each * count
            places.append((length, first, taken[length] - 1, each, sequence, offset))
            offset += each * length
        sequence += count
    return places


def _number(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Add each row's partition and its rank among the partition's rows of equal length."""
    seen: Counter = Counter()
    block = TaskContext.get().partitionId()
    for batch in batches:
        lengths = np.asarray(batch.column("length"))
        order = np.argsort(lengths, kind="stable")
        found, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths)) - np.repeat(first, count) + np.repeat([seen[k] for k in found.tolist()], count)
        seen.update(dict(zip(found.tolist(), count.tolist())))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(batch), block, np.int64)), pa.array(rank.astype(np.int64))],
            [*batch.schema.names, *names])


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a ``length`` from 1 to ``capacity``.

    All other columns are kept, so real token ids can travel along. Offsets in
    a sequence are gapless from 0. The numbered pieces are checkpointed once,
    so that counting and placing see the same rows after a lost executor.
    """
    spark = pieces.sparkSession
    work_dir(spark)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    block, rank, before = (unused_name(pieces, name) for name in ("block", "rank", "before"))
    numbered = pieces.mapInArrow(partial(_number, names=[block, rank]),
                                 f"{schema}, {block} long, {rank} long").checkpoint()
    earlier = Window.partitionBy("length").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (numbered.groupBy("length", block).agg(F.count(F.lit(1)).alias("n"))
              .withColumn(before, F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    histogram = {row.length: row.n for row in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(pattern_places(packing_patterns(histogram, capacity)), PLACES)
    ranked = (numbered.join(blocks.select("length", block, before), ["length", block])
              .withColumn(rank, F.col(rank) + F.col(before)).alias("p"))
    # the places are bounded by the capacity, not by the number of pieces
    placed = ranked.join(F.broadcast(places).alias("q"), (F.col("p.length") == F.col("q.length"))
                         & F.col(f"p.{rank}").between(F.col("q.first"), F.col("q.last")))
    nth = F.col(f"p.{rank}") - F.col("q.first")
    return placed.select(
        *(F.col(f"p.`{name}`") for name in pieces.columns),
        (F.col("q.sequence") + F.floor(nth / F.col("q.each"))).cast("long").alias("sequence_id"),
        (F.col("q.offset") + nth % F.col("q.each") * F.col("p.length")).alias("offset"))

"""Bigram language model in log-frequency Bloom filters.

A filter holds no counts, only the fact that an n-gram reached a level, where
level q stands for a count of 2^(q-1) or more. Asking for level 1, 2, ... until
one is missing gives the n-gram's count within a factor of two. There are two
such filters, one for words and one for pairs of words, and all probabilities
come from probing them. Both grow with the n-grams that they hold. While they
are small, every worker gets them whole. In a larger corpus texts are packed
into units, each of which sends its distinct n-grams to the segments of the
filters once. A segment counts those of training texts, sets its bits, probes
them for every unit that asks and sends the levels back.

The exact add-one score of a text, by word counts of the whole corpus, is
computed beside the model's. With small filters, frequent words come from a
broadcast table and all others from a join; else the segments send exact counts
of words along with their levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.words import TextSlice, mix, text_slices

#: stands for the end of a text, which also precedes the first word of the next
END = np.uint64(0x5851F42D4C957F2D)
#: bits for each level that a word or a pair reached: a filter takes a word or pair that it
#: does not hold for one that it does with a probability of 0.0007 or 0.005
WORD_BITS, PAIR_BITS = 32, 16
#: bytes of text for which filters are built whole, and bytes of both that are sent to every worker
SMALL_CORPUS, MAX_SENT = 2**28, 2**27
#: bytes of text whose n-grams are looked up together in larger filters
UNIT_BYTES = 2**23
#: bytes of a pair's hash that are kept, from the first on
PAIR_BYTES = 6
PROBES = 3
LEVELS = 64
#: n-grams that one task merges
SEGMENT_GRAMS = 2**20
#: words whose counts every worker holds
FREQUENT_WORDS = 2**17


def _tokens(part: TextSlice) -> np.ndarray:
    """Word hashes of all texts of a slice, with END after each text."""
    return np.insert(part.hashes(), part.of[1:], END)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    before = np.concatenate([[END], tokens[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _reached(bits: np.ndarray, keys: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The level that each key reached in its ``size`` bits from ``first`` on."""
    found, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
    for level in range(1, LEVELS):
        for probe in range(PROBES):
            at = first[alive] + _places(keys[alive], level, probe, size[alive])
            alive = alive[bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1]
        if not len(alive):
            break
        found[alive] = level
    return found


@dataclass
class LevelFilter:
    """Bloom filter cut into 2^``cut`` segments by the first bits of a key.

    ``ends`` has the bit where each segment begins and the last one ends, and
    ``counts`` the mean count of the n-grams at each level; at level 0 it is 0.
    """
    cut: int
    ends: np.ndarray
    bits: np.ndarray
    counts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level that each key reached."""
        segment = _segment(keys, self.cut).astype(np.int64)
        return _reached(self.bits, keys, self.ends[segment], self.ends[segment + 1] - self.ends[segment])

    def mean_counts(self, keys: np.ndarray) -> np.ndarray:
        return self.counts[self.levels(keys)]


@dataclass
class StoredFilter:
    """The same filter as a table with one row for each segment; ``size`` is in bytes."""
    cut: int
    segments: DataFrame
    size: int
    counts: np.ndarray

    def loaded(self) -> LevelFilter:
        parts = [b"\0"] * (1 << self.cut)
        for row in self.segments.select("segment", "bits").toLocalIterator():
            parts[row.segment] = row.bits
        ends = np.cumsum([0, *map(len, parts)]).astype(np.uint64) * np.uint64(8)
        return LevelFilter(self.cut, ends, np.frombuffer(b"".join(parts), np.uint8), self.counts)


def _segment(keys: np.ndarray, cut: int) -> np.ndarray:
    return keys >> np.uint64(64 - cut) if cut else np.zeros(len(keys), np.uint64)


def _by_segment(keys: np.ndarray, cut: int) -> tuple[np.ndarray, list[slice]]:
    """The segments of sorted keys, and where the keys of each are."""
    segments, first = np.unique(_segment(keys, cut), return_index=True)
    return segments.astype(np.int64), [slice(a, b) for a, b in pairwise([*first, len(keys)])]


def _places(keys: np.ndarray, level: int, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    return mix(keys + np.uint64(level * PROBES + probe + 1)) % size


def _packed(keys: np.ndarray, n: np.ndarray, cut: int) -> pa.RecordBatch:
    """One row for each segment: its keys and their counts, as bytes."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order].astype("<i8")
    segments, places = _by_segment(keys, cut)
    return pa.RecordBatch.from_arrays([
        pa.array(segments), pa.array([keys[place].tobytes() for place in places], pa.binary()),
        pa.array([n[place].tobytes() for place in places], pa.binary())], ["segment", "keys", "n"])


def _power(least: float) -> int:
    return max(0, int(np.ceil(np.log2(max(1, least)))))


def _level_bits(keys: np.ndarray, n: np.ndarray, bits: int, min_count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bits of a segment that holds the keys counted ``min_count`` times or more, and the
    number and summed counts of those keys by level."""
    keys, n = keys[n >= min_count], n[n >= min_count]
    level = np.frexp(n.astype(float))[1].astype(np.int64)
    own = np.zeros(8 + bits * int(level.sum()) // 8 * 8, bool)
    for reached in range(1, level.max(initial=0) + 1):
        for probe in range(PROBES):
            own[_places(keys[level >= reached], reached, probe, np.uint64(len(own)))] = True
    return own, np.bincount(level, minlength=LEVELS), np.bincount(level, n, LEVELS)


def build_filter(packed: DataFrame, cut: int, bits: int, min_count: int) -> StoredFilter:
    """Merge the keys of each segment and set the bits of those that reach ``min_count``.

    A segment has ``bits`` bits for each level that one of its keys reached.
    """
    def merge(segment: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(segment["keys"].to_pylist()), np.uint64)
        n = np.frombuffer(b"".join(segment["n"].to_pylist()), np.int64)
        order = np.argsort(keys)
        first = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
        keys, n = keys[order][first], np.add.reduceat(n[order], first)
        own, grams, total = _level_bits(keys, n, bits, min_count)
        return pa.table({
            "segment": segment["segment"][:1], "size": pa.array([len(own) // 8], pa.int64()),
            "bits": pa.array([np.packbits(own, bitorder="little").tobytes()], pa.binary()),
            "grams": pa.array([grams.tolist()], pa.list_(pa.int64())),
            "total": pa.array([total.tolist()], pa.list_(pa.float64()))})

    segments = stored(packed.groupBy("segment").applyInArrow(
        merge, "segment long, size long, bits binary, grams array<long>, total array<double>"), "bloom_lm")
    counts = np.zeros(LEVELS)
    for row in (segments.select(F.posexplode(F.arrays_zip("grams", "total"))).groupBy("pos")
                .agg(F.sum("col.grams").alias("grams"), F.sum("col.total").alias("total")).collect()):
        counts[row.pos] = row.total / max(row.grams, 1)
    return StoredFilter(cut, segments, segments.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], counts)


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): hash and number of every word, and of text ends, in lower case for A to Z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [_tokens(part) for part in text_slices(batch.column("text"), lower=True)]
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *tokens]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])
    return (documents.select("text").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _pair_filter(documents: DataFrame, train_tokens: int, min_count: int) -> StoredFilter:
    cut = _power(train_tokens / SEGMENT_GRAMS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [_pairs(_tokens(part)) for part in text_slices(batch.column("text"), lower=True)]
            yield _packed(*np.unique(np.concatenate([np.zeros(0, np.uint64), *pairs]), return_counts=True), cut)
    return build_filter(documents.select("text").mapInArrow(pack, "segment long, keys binary, n binary"),
                        cut, PAIR_BITS, min_count)


def _word_filter(words: DataFrame, distinct: int) -> StoredFilter:
    cut = _power(distinct / SEGMENT_GRAMS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed(np.asarray(batch.column("word")).view(np.uint64), np.asarray(batch.column("n")), cut)
    return build_filter(words.select("word", "n").mapInArrow(pack, "segment long, keys binary, n binary"),
                        cut, WORD_BITS, 1)


def _frequent(words: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """A count that at most FREQUENT_WORDS words reach, and those words with their counts."""
    steps = words.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(F.count(F.lit(1)).alias("words"),
                                                                      F.min("n").alias("n")).collect()
    least, taken = np.iinfo(np.int64).max, 0
    for step in sorted(steps, key=lambda s: -s.step):
        taken += step.words
        if taken > FREQUENT_WORDS:
            break
        least = step.n
    found = words.where(F.col("n") >= int(least)).toPandas()
    keys = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return int(least), keys[order], found["n"].to_numpy(np.int64)[order]


def _score_by_sent(documents: DataFrame, min_pair_count: int, score: Callable[..., pa.RecordBatch],
                   columns: str) -> tuple[DataFrame, int, int] | None:
    """Scores of all documents with both filters in every worker, and the numbers of tokens and
    distinct words in training texts; nothing if the filters are too large to be sent."""
    training = documents.where(~F.col("held_out"))
    words = stored(count_words(training), "bloom_lm")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    by_word, by_pair = _word_filter(words, size.distinct), _pair_filter(training, size.tokens, min_pair_count)
    if by_word.size + by_pair.size > MAX_SENT:
        return None
    least, frequent, frequent_n = _frequent(words)
    chance = _chance(size.tokens, size.distinct)
    shared = documents.sparkSession.sparkContext.broadcast((by_word.loaded(), by_pair.loaded(), frequent, frequent_n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, by_pair, keys, counts = shared.value

        def exact(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if not len(keys):
                return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
            at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
            return np.where(keys[at] == asked, counts[at], 0), keys[at] == asked
        for batch in batches:
            yield score(batch, chance, exact, by_word.mean_counts, lambda tokens: by_pair.mean_counts(_pairs(tokens)))

    scored = stored(documents.mapInArrow(run, columns).withColumn("row", F.monotonically_increasing_id()), "bloom_lm")
    # words outside the broadcast table; those never seen in training add log10(0 + 1) = 0
    others = (scored.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") < least), "word")
              .groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    whole = (scored.join(others, "row", "left")
             .withColumn("known", F.col("known") + F.coalesce("more_known", F.lit(0)))
             .withColumn("base", F.col("base") + F.coalesce("more", F.lit(0.0))))
    return whole, size.tokens, size.distinct


def _squeezed(values: np.ndarray, planes: int) -> bytes:
    """The first ``planes`` bytes of each number, one byte position after the other, compressed.
    Sorted numbers and small ones shrink well."""
    kept = values.astype(">u8").view(np.uint8).reshape(-1, 8)
    return pa.compress(np.ascontiguousarray(kept[:, :planes].T).tobytes(), "zstd", asbytes=True)


def _expanded(data: bytes, size: int, planes: int) -> np.ndarray:
    found = np.frombuffer(pa.decompress(data, size * planes, "zstd", asbytes=True), np.uint8).reshape(planes, size)
    return np.pad(found.T, ((0, 0), (0, 8 - planes))).copy().view(">u8").ravel().astype(np.uint64)


def _unit_grams(unit: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sorted distinct words and pairs of a unit, and how often each occurs in training texts."""
    grams, counted = ([], []), []
    for batch in unit.to_batches():
        held_out, first = np.asarray(batch.column("held_out")), 0
        for part in text_slices(batch.column("text"), lower=True):
            tokens = _tokens(part)
            grams[0].append(tokens)
            grams[1].append(_short_pairs(tokens))
            counted.append(np.repeat(~held_out[first:first + part.count], np.diff(part.of) + 1))
            first += part.count
    found = []
    for kind in grams:
        keys, which = np.unique(np.concatenate(kind), return_inverse=True)
        found.append((keys, np.bincount(which, np.concatenate(counted), len(keys)).astype(np.uint64)))
    return found


def _short_pairs(tokens: np.ndarray) -> np.ndarray:
    return _pairs(tokens) & ~np.uint64(2**(64 - 8 * PAIR_BYTES) - 1)


def _packed_units(documents: DataFrame) -> DataFrame:
    """(unit, documents): consecutive documents as one compressed value, stored so that a unit is
    the same whenever it is read."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pc.binary_length(batch.column("text")).fill_null(0), np.int64)
            unit = np.cumsum(lengths) // UNIT_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(unit)) + 1), len(batch)]
            for a, b in pairwise(cuts):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["documents"])
    return stored(documents.mapInArrow(pack, "documents binary")
                  .withColumn("unit", F.monotonically_increasing_id()), "bloom_lm")


def _score_by_segments(documents: DataFrame, text_bytes: int, min_pair_count: int,
                       score: Callable[..., pa.RecordBatch], columns: str) -> tuple[DataFrame, int, int]:
    """Scores of all documents, and the numbers of tokens and distinct words in training texts."""
    units = _packed_units(documents)
    cut = _power(text_bytes / 8 / SEGMENT_GRAMS)
    planes, bits, least = (8, PAIR_BYTES), (WORD_BITS, PAIR_BITS), (1, min_pair_count)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, packed in zip(batch.column("unit").to_pylist(), batch.column("documents")):
                for kind, (keys, n) in enumerate(_unit_grams(pa.ipc.open_stream(packed.as_buffer()).read_all())):
                    segments, places = _by_segment(keys, cut)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind] * len(segments), pa.int32()), pa.array(segments),
                         pa.array([unit] * len(segments), pa.int64()),
                         pa.array([place.stop - place.start for place in places], pa.int64()),
                         pa.array([_squeezed(keys[place], planes[kind]) for place in places], pa.binary()),
                         pa.array([_squeezed(n[place], 8) for place in places], pa.binary())],
                        ["kind", "segment", "unit", "size", "keys", "n"])

    def answer(asked: pa.Table) -> pa.Table:
        kind, sizes = asked["kind"][0].as_py(), asked["size"].to_pylist()
        keys, which = np.unique(np.concatenate([_expanded(data, size, planes[kind]) for data, size in
                                                zip(asked["keys"].to_pylist(), sizes)]), return_inverse=True)
        n = np.bincount(which, np.concatenate([_expanded(data, size, 8) for data, size in
                                               zip(asked["n"].to_pylist(), sizes)])).astype(np.int64)
        own, grams, total = _level_bits(keys, n, bits[kind], least[kind])
        filled = np.packbits(own, bitorder="little")
        levels = _reached(filled, keys, np.zeros(len(keys), np.uint64), np.full(len(keys), len(own), np.uint64))
        ends = np.cumsum([0, *sizes])
        own_rows = [which[a:b] for a, b in pairwise(ends)]
        answers = pa.table({
            "kind": asked["kind"], "segment": asked["segment"], "unit": asked["unit"], "size": asked["size"],
            "levels": pa.array([_squeezed(levels[rows].astype(np.uint64), 8) for rows in own_rows], pa.binary()),
            "counts": pa.array([_squeezed(n[rows].astype(np.uint64), 8) if kind == 0 else None for rows in own_rows],
                               pa.binary()),
            "grams": pa.nulls(len(sizes), pa.list_(pa.int64())), "total": pa.nulls(len(sizes), pa.list_(pa.float64()))})
        summary = pa.table({name: pa.array([value], answers.schema.field(name).type) for name, value in {
            "kind": kind, "segment": asked["segment"][0].as_py(), "unit": None, "size": int(np.count_nonzero(n)),
            "levels": None, "counts": None, "grams": grams.tolist(), "total": total.tolist()}.items()})
        return pa.concat_tables([answers, summary])

    answers = stored(
        units.mapInArrow(ask, "kind int, segment long, unit long, size long, keys binary, n binary")
        .groupBy("kind", "segment").applyInArrow(answer, "kind int, segment long, unit long, size long, levels binary, "
                                                 "counts binary, grams array<long>, total array<double>"), "bloom_lm")
    summaries = answers.where(F.col("unit").isNull())
    mean, tokens = np.zeros((2, LEVELS)), 0.0
    for row in (summaries.select("kind", F.posexplode(F.arrays_zip("grams", "total"))).groupBy("kind", "pos")
                .agg(F.sum("col.grams").alias("grams"), F.sum("col.total").alias("total")).collect()):
        mean[row.kind, row.pos] = row.total / max(row.grams, 1)
        tokens += row.total if row.kind == 0 else 0
    distinct = summaries.where("kind = 0").agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    chance = _chance(int(tokens), distinct)

    def run(unit: pa.Table, answers: pa.Table) -> pa.Table:
        documents = pa.ipc.open_stream(unit["documents"][0].as_buffer()).read_all()
        found = []
        answers = answers.sort_by([("kind", "ascending"), ("segment", "ascending")]).to_pylist()
        for kind, (keys, _) in enumerate(_unit_grams(documents)):
            own = [row for row in answers if row["kind"] == kind]
            levels = np.concatenate([_expanded(row["levels"], row["size"], 8) for row in own]).astype(np.int64)
            counts = np.concatenate([_expanded(row["counts"], row["size"], 8) for row in own]) if kind == 0 else None
            found.append((keys, mean[kind][levels], counts))
        (words, seen, exact), (pairs, together, _) = found
        return pa.Table.from_batches([score(
            batch, chance, lambda asked: (exact[np.searchsorted(words, asked)].astype(np.int64), np.ones(len(asked), bool)),
            lambda asked: seen[np.searchsorted(words, asked)],
            lambda tokens: together[np.searchsorted(pairs, _short_pairs(tokens))]) for batch in documents.to_batches()])

    asked = answers.where(F.col("unit").isNotNull()).select("unit", "kind", "segment", "size", "levels", "counts")
    return units.groupBy("unit").cogroup(asked.groupBy("unit")).applyInArrow(run, columns), int(tokens), distinct


def _chance(tokens: int, distinct: int) -> float:
    """Minus log10 of the add-one chance of a word never seen."""
    return float(np.log10(tokens + distinct + 1))


def score_documents(spark: SparkSession, documents: DataFrame, held_out: Column, pair_weight: float = 0.05,
                    min_pair_count: int = 1) -> DataFrame:
    """Score every document by a model of those that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score, both as log10 probabilities of the whole text and its end.
    ``base_score`` is the exact add-one estimate by single words. ``score`` mixes
    the same estimate from the word filter with the share that a word has after
    the one before it, which counts for ``pair_weight``; pairs seen fewer than
    ``min_pair_count`` times have no share. A null or empty text is scored for
    its end alone. Repeated rows stay repeated.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                 F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def score(batch: pa.RecordBatch, chance: float, exact_counts: Callable, word_counts: Callable,
              pair_counts: Callable) -> pa.RecordBatch:
        n_tokens, n_known, base, model, rare = [], [], [], [], []
        for part in text_slices(batch.column("text"), lower=True):
            tokens = _tokens(part)
            first = part.of[:-1] + np.arange(part.count)
            distinct, which = np.unique(tokens, return_inverse=True)
            seen = word_counts(distinct)
            before = np.concatenate([[np.searchsorted(distinct, END)], which[:-1]])
            share = np.minimum(pair_counts(tokens) / np.maximum(seen[before], 1), 1)
            chances = (1 - pair_weight) * (seen[which] + 1) * 10**-chance + pair_weight * share
            exact, settled = exact_counts(distinct)
            n_tokens.append(np.diff([*first, len(tokens)]))
            n_known.append(np.add.reduceat((exact > 0)[which].astype(np.int64), first))
            base.append(np.add.reduceat(np.log10(exact + 1.0)[which], first))
            model.append(np.add.reduceat(np.log10(chances), first))
            others = np.flatnonzero(~settled[which])
            cuts = np.searchsorted(others, [*first, len(tokens)])
            rare += [tokens[others[a:b]].view(np.int64) for a, b in zip(cuts, cuts[1:])]
        columns = [np.concatenate(found) if found else np.zeros(0, kind) for found, kind in
                   ((n_tokens, np.int64), (n_known, np.int64), (base, float), (model, float))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), *map(pa.array, columns),
             pa.array(rare, pa.list_(pa.int64()))],
            ["doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"])

    columns = "doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rare array<long>"
    text_bytes = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    found = _score_by_sent(documents, min_pair_count, score, columns) if text_bytes <= SMALL_CORPUS else None
    scored, tokens, distinct = found or _score_by_segments(documents, text_bytes, min_pair_count, score, columns)
    return scored.select(
        "doc_id", "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * _chance(tokens, distinct)).alias("base_score"), "score")

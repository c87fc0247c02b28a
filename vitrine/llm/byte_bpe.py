"""Byte-level BPE: encode texts by ranked merges, and decode token ids.

A rank file lists byte strings by the order in which merges made them. Each
word of a text starts as single bytes, and the adjacent pair with the least
rank is merged until no pair has a rank. A worker folds each distinct word
once. Decoding is plain Spark SQL: the pieces of the ids are concatenated.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.word_tokens import MAX_CACHED, kept_by_worker

#: how the rank files' vocabularies cut a text into words
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: no word runs from a visible character into white space, so a text may be cut there first; Python
#: takes four control characters for white space that the patterns treat as visible
CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Byte string -> rank, from a file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: always merge the pair with the least rank, the first of equals."""
    if word in ranks:
        return [ranks[word]]
    parts: list[bytes] = [word[k:k + 1] for k in range(len(word))]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    pairs = [(ranks[pair], k, pair) for k in range(len(word) - 1) if (pair := word[k:k + 2]) in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, k, merged = heapq.heappop(pairs)
        right = after[k]
        if not parts[k] or right >= len(parts) or parts[k] + parts[right] != merged:
            continue  # one of the two has been merged with another neighbour since
        parts[k], parts[right], after[k] = merged, b"", after[right]
        if after[k] < len(parts):
            before[after[k]] = k
        for left in (before[k], k):
            if left >= 0 and after[left] < len(parts):
                pair = parts[left] + parts[after[left]]
                if pair in ranks:
                    heapq.heappush(pairs, (ranks[pair], left, pair))
    return [ranks[part] for part in parts if part]


class ChunkMerges(dict):
    """chunk of a text -> its token ids as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], words: str):
        super().__init__()
        self.ranks = ranks
        # white space as Unicode defines it
        self.words = regex.compile(words.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                                   .replace(r"\s", r"\p{White_Space}"))

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(list(chain.from_iterable(
            merge_word(word.encode(), self.ranks) for word in self.words.findall(chunk))), "<i4").tobytes()
        if len(self) < MAX_CACHED and len(chunk) < 100:
            self[chunk] = ids
        return ids


def encode_text(spark: SparkSession, text: Column, ranks: dict[bytes, int], words: str = WORDS) -> Column:
    """Token ids of a text as array<int>; special strings are ordinary text, and null gives no ids.

    ``ranks`` must hold all 256 single bytes, so every text has an encoding.
    """
    shared = spark.sparkContext.broadcast(ranks)
    job = uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = kept_by_worker(job, lambda: ChunkMerges(shared.value, words))
        for texts in batches:
            found = [b"".join(map(merges.__getitem__, CHUNKS.findall(text.as_py() or ""))) for text in texts]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return encode(text)


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; ids outside the vocabulary give none."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda token: F.get(table, token)), ""))

"""Token counts by the whole-token shortcut.

Most words of a text are themselves entries of the vocabulary. Once, before
the job, each entry that ends a word is encoded alone to prove that it gives
one token. A pre-token among the proven entries then counts as one without any
merging, and only the other pre-tokens go through the merges.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from vitrine.llm.word_tokens import MAX_CACHED, chunks, kept_by_worker, read_vocabulary


def whole_tokens(vocabulary: str) -> frozenset[str]:
    """The pre-tokens, in the vocabulary's byte letters, that are proven to be one token."""
    tokenizer = Tokenizer.from_str(vocabulary)
    suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix") or ""
    ends = [entry.removesuffix(suffix) for entry in tokenizer.get_vocab(with_added_tokens=False)
            if entry.endswith(suffix) and entry != suffix]
    texts = [decoders.ByteLevel().decode([entry]) for entry in ends]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    # an entry may decode to part of a character, or to text that is normalised or cut differently
    return frozenset(entry for entry, text, found in zip(ends, texts, encoded)
                     if found.tokens == [entry + suffix]
                     and [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] == [entry])


class ChunkCounts(dict):
    """chunk of a text -> its number of tokens."""

    def __init__(self, vocabulary: str, whole: frozenset[str]):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.whole = whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, chunk: str) -> int:
        if any(special in chunk for special in self.special):
            count = len(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        else:
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(
                self.tokenizer.normalizer.normalize_str(chunk))
            count = sum(1 if piece in self.whole else len(self.tokenizer.model.tokenize(piece))
                        for piece, _ in pieces)
        if len(self) < MAX_CACHED and len(chunk) < 100:
            self[chunk] = count
        return count

    def of(self, text: str | None) -> int:
        return sum(map(self.__getitem__, chunks(text or "")))


def count_tokens(spark: SparkSession, documents: DataFrame, limit: int = 2048,
                 vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) of every document.

    ``vocabulary`` is the text of a tokenizer file whose pre-tokens never span
    white space. Begin and end tokens aren't added; special strings inside a
    text are one token each. A null text counts as an empty one. Only doc_id
    and text are read, and repeated rows stay repeated.
    """
    vocabulary = vocabulary or read_vocabulary("word_bpe_49k.json")
    shared = spark.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))
    job = uuid.uuid4().hex

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = kept_by_worker(job, lambda: ChunkCounts(*shared.value))
        for texts in batches:
            yield pa.array(np.fromiter((counts.of(text.as_py()) for text in texts), np.int64, len(texts)))

    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                               .alias("n_bytes"), tokens(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

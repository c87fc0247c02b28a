"""Language identification with string kernels.

The blended-spectrum presence kernel of two texts is the number of different
character sequences, of several lengths, that occur in both, divided by the
root of the numbers that occur in each. One-versus-rest kernel ridge regression
learns from it with Nyström landmarks: a text is described by its kernels with
a few training texts only. As the kernel is a product of presence vectors, the
landmarks and their weights multiply out to one matrix of sequences by
languages, and a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

#: lengths of the sequences, in bytes of UTF-8
LENGTHS = (2, 3, 4, 5)
#: sequences are told apart by 16 bits of their hash
SLOTS = 1 << 16
CHUNK_BYTES = 1 << 20
BATCH_ROWS = 64
MAX_LANDMARKS = 400
MAX_TRAINING = 6000
UNKNOWN = "und"

#: white space, digits, marks and control characters all part words alike
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[:65] = _SPACED[91:97] = _SPACED[123:128] = 32


def mark_sequences(text: bytes, present: np.ndarray) -> None:
    """Set the slot of every sequence in a lower-case text to 1."""
    data = _SPACED[np.frombuffer(b" " + text + b" ", np.uint8)]
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])].astype(np.uint32)
    for first in range(0, len(data), CHUNK_BYTES):
        chunk = data[first:first + CHUNK_BYTES + max(LENGTHS) - 1]
        sequences = chunk
        for length in range(2, max(LENGTHS) + 1):
            sequences = sequences[:-1] * np.uint32(0x01000193) + chunk[length - 1:]
            if length in LENGTHS:
                present[(sequences ^ np.uint32(length)) * np.uint32(0x9E3779B1) >> np.uint32(16)] = 1


def presence(texts: pa.Array) -> np.ndarray:
    """A row of length 1 for each lower-case text, with equal weights for all sequences in it."""
    rows = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(rows, texts):
        mark_sequences((text.as_py() or "").encode(), row)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None]


def unpacked(bits: np.ndarray) -> np.ndarray:
    """Rows of length 1 from the packed presence of texts, a 32nd of their size."""
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None]


@dataclass
class LanguageModel:
    """Language names and one weight for each sequence and language."""
    languages: list[str]
    weights: np.ndarray


def ridge_weights(landmarks: np.ndarray, kernels: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of the sequences by class, from the kernels of training texts with the landmarks."""
    among = (landmarks @ landmarks.T).astype(float)
    kernels = kernels.astype(float)
    dual = np.linalg.lstsq(kernels.T @ kernels + penalty * among, kernels.T @ targets, rcond=1e-10)[0]
    return (landmarks.T @ dual).astype(np.float32)


def fit_languages(documents: DataFrame, max_landmarks: int = MAX_LANDMARKS, max_training: int = MAX_TRAINING,
                  penalty: float = 0.1) -> LanguageModel:
    """Learn the values of ``lang`` from at most ``max_training`` of the documents.

    ``documents`` has doc_id, text and lang. The sample takes equally many
    documents of each language, as far as there are any, chosen by hashes of
    their doc_id in many groups for each language; the first ``max_landmarks`` of it are the landmarks.
    Only landmarks' presence and kernels come to the driver, never texts. Rows
    without a text, lang or doc_id are not learnt from.
    """
    spark = documents.sparkSession
    order = Window.partitionBy("lang", F.pmod("h", F.lit(64))).orderBy("h", "doc_id")
    chosen = (documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= max_training)
              .orderBy("place", "h", "lang").limit(max_training).select("doc_id", "lang", "place", "h"))
    sample = stored(documents.select("doc_id", "lang", F.lower("text").alias("text"))
                    .join(F.broadcast(chosen), ["doc_id", "lang"]), "language_sample")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                rows = presence(batch.column("text").slice(first, BATCH_ROWS)) > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.tobytes() for row in np.packbits(rows, axis=1)], pa.binary())], ["present"])

    first = (sample.orderBy("place", "h", "lang", "text").limit(max_landmarks).select("text")
             .repartition(8).mapInArrow(packed, "present binary").orderBy("present").collect())
    if not first:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    bits = np.frombuffer(b"".join(row.present for row in first), np.uint8).reshape(len(first), -1)
    shared = spark.sparkContext.broadcast(bits)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = unpacked(shared.value).T
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                kernels = presence(part.column("text")) @ landmarks
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([row.tobytes() for row in kernels], pa.binary())],
                    ["lang", "kernels"])

    rows = (sample.select("lang", "text").repartition(16).mapInArrow(compare, "lang string, kernels binary")
            .orderBy("lang", "kernels").limit(2 * max_training).collect())
    languages = sorted({row.lang for row in rows})
    kernels = np.frombuffer(b"".join(row.kernels for row in rows), np.float32).reshape(len(rows), -1)
    targets = np.array([row.lang for row in rows])[:, None] == np.array(languages)[None, :]
    return LanguageModel(languages, ridge_weights(unpacked(bits), kernels, targets.astype(float), penalty))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct with ``lang_pred``, the language of a text, and its ``score`` from 0 to 1.

    The score is the regression's estimate that the text has this language.
    Ties go to the first name in alphabetical order. A null text, one without
    letters and every text under a model without languages is ``und`` with score 0.
    """
    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for first in range(0, len(texts), BATCH_ROWS):
            found = presence(texts.slice(first, BATCH_ROWS)) @ model.weights
            best = found.argmax(axis=1)
            names += [model.languages[k] for k in best]
            scores.append(found[np.arange(len(found)), best])
        scores = np.clip(np.concatenate(scores) if scores else np.zeros(0), 0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(F.lower(text))).otherwise(unknown)

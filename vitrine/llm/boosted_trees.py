"""Quality classifier: histogram gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents whose statistics
Spark has computed, then flattened into three arrays. Scoring walks all rows of
an Arrow batch through a tree at once, one numpy step for each level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.quality_rules import measure_text
from vitrine.llm.statistics import STATISTICS, text_statistics

MAX_LABELLED = 20_000


def feature_matrix(found: dict[str, np.ndarray]) -> np.ndarray:
    """Ratios that don't depend on a text's length, and its length on a log scale."""
    words = np.maximum(found["n_words"], 1)
    letters = np.maximum(found["n_upper"] + found["n_lower"], 1)
    per_word = ("word_chars", "n_symbols", "n_repeat_words", "n_echo_words", "n_distinct_words",
                "n_digits", "n_marks", "n_sentence_ends", "n_wide_chars")
    columns = [found[name] / words for name in per_word]
    columns += [found["n_upper"] / letters, found["n_dup_lines"] / np.maximum(found["n_lines"], 1),
                np.log1p(found["n_words"])]
    return np.stack(columns, axis=1).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees: ``feature`` and ``threshold`` by tree and inner node, ``leaf`` by leaf."""
    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total, rows = np.full(len(x), self.bias), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, bins: int = 64,
              rate: float = 0.25, penalty: float = 5.0) -> Trees:
    """Boost ``rounds`` trees on the logistic loss.

    Features are cut into ``bins`` quantile bins once; each node is split where
    the histograms of gradients and curvatures gain most. Without rows, or
    with one class only, every score is the smoothed share of class 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    inner, width = 2**depth - 1, x.shape[1]
    feature = np.zeros((rounds, inner), np.int64)
    threshold = np.full((rounds, inner), np.inf, np.float32)
    leaf = np.zeros((rounds, inner + 1))
    model = Trees(float(np.log(share / (1 - share))), feature, threshold, leaf)
    if len(np.unique(y)) < 2:
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(width)], axis=1)
    margin = np.full(len(y), model.bias)
    for tree in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            gains = np.empty((nodes, width, bins))
            for f in range(width):
                slot = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(slot, w, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                        for w in (gradient, curvature))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gains[:, f] = (g**2 / (h + penalty) + rest_g**2 / (rest_h + penalty)
                               - g[:, -1:]**2 / (h[:, -1:] + penalty))
            gains[:, :, -1] = 0  # everything to the left: no split
            best = gains.reshape(nodes, -1).argmax(axis=1)
            split = gains.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
            at, cut = best // bins, best % bins
            feature[tree, first:first + nodes] = at
            threshold[tree, first:first + nodes] = np.where(
                split, edges[np.minimum(cut, bins - 2), at], np.inf)
            here = node - first
            node = 2 * node + 1 + (x[np.arange(len(y)), at[here]] > threshold[tree, node])
        place = node - inner
        g, h = (np.bincount(place, w, inner + 1) for w in (gradient, curvature))
        leaf[tree] = rate * g / (h + penalty)
        margin += leaf[tree][place]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> Trees:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1; other values are ignored). Where
    there are more, those with the least hashes are taken. Only statistics of
    the sample come to the driver.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.xxhash64("doc_id", "text").alias("h"), "quality",
                      measure_text(F.col("text")).alias("m"))
              .select("h", "quality", "m.*").orderBy("h", "quality").limit(max_rows).toPandas())
    found = {name: sample[name].to_numpy(np.int64) for name in STATISTICS}
    return fit_trees(feature_matrix(found), sample["quality"].to_numpy(float))


def quality_score(text: Column, model: Trees) -> Column:
    """Probability that a text is good; an empty or null text gets that of an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(feature_matrix(text_statistics(texts))))
    return score(text)


def keep_good(documents: DataFrame, model: Trees, least: float = 0.5) -> DataFrame:
    """The documents scored ``least`` or more, with all their columns unchanged."""
    return documents.where(quality_score(documents["text"], model) >= least)

"""Near-duplicate search over word sets with MinHash and banding (LSH).

Exact duplicates are collapsed first, so a text shared by many records is
hashed and compared once. Each distinct set gets ``bands * rows`` MinHash
values, computed with built-in hash functions inside the JVM; two sets become
a candidate when all hashes of some band agree, and every candidate is then
checked with its exact Jaccard similarity, so no returned pair is wrong. With
the default 30 bands of 6 rows, a pair at similarity 0.8 is missed with
probability about 1e-4, while a pair at 0.3 becomes a candidate with
probability about 2%. Among many texts that draw on few words, that is far more
than the similar pairs, so each set carries a short sketch of its words that
tells most of these candidates apart where they meet, before they are passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_LONGS = 4


def minhash_signature(words: Column, num_hashes: int) -> Column:
    """Array of ``num_hashes`` minimum hashes of a non-empty word array."""
    return F.transform(F.sequence(F.lit(0), F.lit(num_hashes - 1)),
                       lambda i: F.array_min(F.transform(words, lambda w: F.xxhash64(w, i))))


def jaccard(a: Column, b: Column) -> Column:
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def word_sketch(words: Column) -> list[Column]:
    """``SKETCH_LONGS`` longs, bits0 and so on, in which each word flips one bit."""
    places = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(64 * SKETCH_LONGS)).cast("int"))

    def bits(part: int) -> Column:
        inside = F.filter(places, lambda p: F.floor(p / 64) == part)
        return F.aggregate(inside, F.lit(0).cast("long"), lambda found, p: found.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), p % 64)))
    return [bits(part).alias(f"bits{part}") for part in range(SKETCH_LONGS)]


def highest_jaccard(a: str, b: str) -> Column:
    """The highest similarity that the sizes and sketches of two sets allow.

    Sets with s words in all, d of them in one set only, have the similarity
    (s - d) / (s + d), and each bit that differs stands for at least one of the d.
    """
    differing = F.lit(0)
    for part in range(SKETCH_LONGS):
        differing += F.bit_count(F.col(f"{a}.bits{part}").bitwiseXOR(F.col(f"{b}.bits{part}")))
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    return (total - differing) / (total + differing)


def candidate_pairs(sets: DataFrame, threshold: float, bands: int = 30, rows: int = 6) -> DataFrame:
    """Pairs (s1 < s2) of ``sets(set_id, words)`` that share a bucket and may reach ``threshold``."""
    sig = sets.select("set_id", F.size("words").alias("n"), *word_sketch(F.col("words")),
                      minhash_signature(F.col("words"), bands * rows).alias("sig"))
    banded = sig.select(
        "set_id", "n", *(f"bits{part}" for part in range(SKETCH_LONGS)),
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows))))
        .alias("band", "bucket"))
    left, right = banded.alias("l"), banded.alias("r")
    # Jaccard >= t needs the smaller set to hold at least t times the larger
    # one's words. Both this and the sketches' bound are exact: they prune pairs
    # inside crowded buckets and lose no similar one
    return (left.join(right, (F.col("l.band") == F.col("r.band"))
                      & (F.col("l.bucket") == F.col("r.bucket"))
                      & (F.col("l.set_id") < F.col("r.set_id"))
                      & (F.col("l.n") >= F.lit(threshold) * F.col("r.n"))
                      & (F.col("r.n") >= F.lit(threshold) * F.col("l.n"))
                      & (highest_jaccard("l", "r") >= threshold))
            .select(F.col("l.set_id").alias("s1"), F.col("r.set_id").alias("s2"))
            .distinct())


def similar_pairs(items: DataFrame, threshold: float, bands: int = 30,
                  rows: int = 6) -> DataFrame:
    """Pairs (item_a < item_b) of ``items(item, words)`` with Jaccard >= threshold.

    ``words`` must be a distinct word array; ``item`` a comparable id.
    """
    keyed = items.withColumn("words", F.array_sort("words")) \
        .withColumn("set_id", F.md5(F.array_join("words", "\u0001")))
    sets = keyed.select("set_id", "words").dropDuplicates(["set_id"])
    candidates = candidate_pairs(sets, threshold, bands, rows)
    words = sets.select("set_id", "words")
    scored = (candidates
              .join(words.select(F.col("set_id").alias("s1"), F.col("words").alias("w1")), "s1")
              .join(words.select(F.col("set_id").alias("s2"), F.col("words").alias("w2")), "s2")
              .select("s1", "s2", jaccard(F.col("w1"), F.col("w2")).alias("similarity"))
              .where(F.col("similarity") >= threshold))
    members = keyed.select("set_id", "item")
    # records sharing one exact word set are identical (similarity 1)
    same = (members.alias("x").join(members.alias("y"), "set_id")
            .where(F.col("x.item") < F.col("y.item"))
            .select(F.col("x.item").alias("item_a"), F.col("y.item").alias("item_b"),
                    F.lit(1.0).alias("similarity")))
    across = (scored
              .join(members.select(F.col("set_id").alias("s1"), F.col("item").alias("i1")), "s1")
              .join(members.select(F.col("set_id").alias("s2"), F.col("item").alias("i2")), "s2")
              .select(F.least("i1", "i2").alias("item_a"), F.greatest("i1", "i2").alias("item_b"),
                      "similarity"))
    return same.unionByName(across)


def similar_links(sets: DataFrame, threshold: float, bands: int = 30, rows: int = 6) -> DataFrame:
    """Links (a, b) that join similar word sets of ``sets(set_id, words)`` into groups.

    ``set_id`` must be unique. Within a bucket every set is compared with two
    leaders only, drawn anew for each band, so work grows with the number of
    sets and not with the pairs of a crowded bucket. Every link is checked with
    the exact Jaccard similarity. Sets that are similar without a common leader
    meet in another band or over a third set; few are missed.
    """
    signed = sets.select("set_id", minhash_signature(F.col("words"), bands * rows).alias("sig"))
    banded = signed.select("set_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows))))
        .alias("band", "bucket"))
    drawn = F.struct(F.xxhash64("set_id", "band"), "set_id")
    leaders = (banded.groupBy("band", "bucket").agg(F.min(drawn)["set_id"].alias("one"), F.max(drawn)["set_id"].alias("two"))
               .where(F.col("one") != F.col("two")))
    candidates = (banded.join(leaders, ["band", "bucket"])
                  .select("set_id", F.explode(F.array("one", "two")).alias("leader"))
                  .where(F.col("set_id") != F.col("leader"))
                  .select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct())
    return (candidates.join(sets.select(F.col("set_id").alias("a"), F.col("words").alias("words_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("words").alias("words_b")), "b")
            .where(jaccard(F.col("words_a"), F.col("words_b")) >= threshold).select("a", "b"))

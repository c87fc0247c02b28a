"""Text operators on small made-up documents, against plain versions and the tokenizer libraries."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import bloom_lm, boosted_trees, byte_bpe, near_duplicates, packing, quality_rules, token_counts
from vitrine.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept boolean, n_words long, `set hash` string"


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["The", "of", "red", "blé", "über", "it's", "stone,", "tree.", "12", "and", "wa\nter"])
                    + draw.choice(["", "", "x", "yz", "é"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    long = _prose(1, 400)
    return [None, "", " \n\t ", "one", "One", long, long, long.replace("stone,", "STONE,"), long + " tail",
            _prose(2, 30000), "漢字 😀  <|endoftext|> \x1c a b", "x" * 5000, "a$ b# c* " * 40,
            "same line here\n" * 60, _prose(3, 120), _prose(4, 120), "EVERY WORD SHOUTS " + " ".join(_prose(5, 90).upper().split())]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts, with columns whose names clash with results, and one repeated row."""
    rows = [(k, text, None, 7, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _measured(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    inside = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_quality_ledger_matches_plain_counts(documents, texts, empty):
    rows = quality_rules.apply_policy(quality_rules.quality_ledger(documents)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _measured(texts[row.doc_id])
        assert row.kept == (row.failed_rules == 0)
    kept = {row.doc_id for row in rows if row.kept}
    assert {5, 14, 15} <= kept and not kept & {0, 1, 2, 3, 12, 13, 16}
    assert quality_rules.quality_ledger(empty).count() == 0


def test_policies_and_ablations_come_from_the_bits(documents):
    ledger = quality_rules.quality_ledger(documents)
    bits = [row.failed_rules for row in ledger.collect()]
    mask = quality_rules.rule_mask(quality_rules.STANDARD.rules)
    for row in quality_rules.ablation_report(ledger).collect():
        bit = quality_rules.rule_mask([row.rule])
        assert (row.failed, row.rejected_by_it_alone) == (sum(b & bit > 0 for b in bits), sum(b & mask == bit for b in bits))
    lenient = quality_rules.apply_policy(ledger, quality_rules.LENGTH_ONLY).where("kept").count()
    assert lenient >= quality_rules.keep_good(documents).count()
    assert quality_rules.keep_good(documents).schema == documents.schema


def _shingles(text, size):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_match_all_pairs(spark, size):
    draw = random.Random(size)
    rows = [None, "", "word", "Word", "other word"]
    for group in range(12):
        words = _prose(100 + group, 80).split()
        for _ in range(draw.randint(1, 9)):
            copy = list(words)
            for _ in range(draw.randint(0, 9)):
                copy[draw.randrange(len(copy))] = f"new{draw.random()}"
            rows.append(" ".join(copy))
    sets = [_shingles(text, size) for text in rows]
    group = list(range(len(rows)))
    for _ in rows:  # the least id spreads over links until nothing changes
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    group[a] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (k, len(sets[k]), group[k], group[k] == k) for k in range(len(rows))}


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    words = _prose(9, 60).split()
    rows = [(k, " ".join([*words[:k % 50], f"mark{k}", *words[k % 50:]])) for k in range(60)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert {row.component_id for row in found.collect()} == {0}


def test_dropping_near_duplicates_keeps_the_columns(documents, empty):
    left = near_duplicates.drop_near_duplicates(documents)
    assert left.schema == documents.schema
    ids = {row.doc_id for row in left.collect()}
    assert {0, 1, 2, 3, 5} <= ids and not ids & {4, 6, 7, 8}
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_keys_shared_by_chance_join_no_families(spark, monkeypatch):
    """Documents with a common passage share table keys, yet only true near copies become candidates."""
    monkeypatch.setattr(near_duplicates, "VALUES", 2)  # keys of four MinHash values collide often
    monkeypatch.setattr(near_duplicates, "TUPLES", 15)
    monkeypatch.setattr(near_duplicates, "LEADERS", 20)
    passage = _prose(1, 30)
    rows = []
    for k in range(0, 120, 2):
        own = f"{passage} {_prose(500 + k, 120)}"
        rows += [(k, own), (k + 1, f"{own} mark{k}")]
    sketched = near_duplicates.sketches(spark.createDataFrame(rows, "doc_id long, text string"), 2).cache()
    links = {(row.a, row.b) for row in near_duplicates.candidate_links(sketched).collect()}
    by_tuple = near_duplicates._with_leaders(sketched.select("doc_id", F.explode("left").alias("key")))
    assert by_tuple.where("b - a > 1").count() > 60
    assert {(k, k + 1) for k in range(0, 120, 2)} <= links and len(links) < 70


def test_columns_may_have_any_name(spark):
    rows = [(k, _prose(k % 3, 50), k, k, k, k) for k in range(6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row long, _row long, component_id long, key long")
    left = near_duplicates.drop_near_duplicates(documents)
    assert left.schema == documents.schema and sorted(map(tuple, left.collect())) == rows[:3]
    pieces = documents.select("doc_id", F.lit(900).cast("long").alias("length"), F.col("row").alias("rank"),
                              F.col("row").alias("_rank"), F.col("row").alias("Block"), F.col("row").alias("before"))
    packed = packing.pack(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert all(row["_rank"] == row["Block"] == row.doc_id for row in packed.collect()) and packed.count() == 6


def test_one_row_of_each_near_duplicate_group_is_left(spark):
    one, two, three, four = (_prose(seed, 90) for seed in range(20, 24))
    rows = [(1, one), (1, one), (None, two), (None, two), (5, three), (7, three), (7, four), (None, one)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, one), (None, two), (5, three), (7, four)], key=str)


def test_packing_covers_every_token_once(spark, documents, texts, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
    rows = packing.pack(packing.token_pieces(spark, documents)).collect()
    used, tokens = {}, Counter()
    for row in rows:
        piece = np.frombuffer(row.ids, "<u4").tolist()
        assert piece == ids[row.doc_id][row.start:row.start + row.length] and row.doc_tokens == len(ids[row.doc_id])
        tokens[row.doc_id] += row.length
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert tokens == {k: len(found) * (2 if k == 5 else 1) for k, found in enumerate(ids)}
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(packing.token_pieces(spark, empty)).count() == 0


def test_patterns_place_every_length_with_little_padding():
    draw = random.Random(3)
    histogram = Counter(min(64, int(draw.expovariate(0.08)) + 1) for _ in range(5000))
    patterns = packing.packing_patterns(histogram, 64)
    placed = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= 64
        for length in pattern:
            placed[length] += count
    assert placed == histogram
    assert sum(count for _, count in patterns) <= 1.02 * sum(k * n for k, n in histogram.items()) / 64 + 1


def test_byte_bpe_equals_tiktoken_and_round_trips(spark, documents, texts, empty):
    ranks = byte_bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.WORDS, mergeable_ranks=ranks, special_tokens={})
    encoded = documents.select("doc_id", byte_bpe.encode_text(spark, F.col("text"), ranks).alias("ids"))
    for row in encoded.withColumn("bytes", byte_bpe.decode_ids(F.col("ids"), ranks)).collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.bytes) == (texts[row.doc_id] or "").encode()
    assert empty.select(byte_bpe.encode_text(spark, F.col("text"), ranks)).count() == 0


def test_token_counts_equal_the_library(spark, documents, texts, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in token_counts.count_tokens(spark, documents).collect():
        text = texts[row.doc_id] or ""
        count = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 2048)
    assert token_counts.count_tokens(spark, empty).count() == 0


def test_language_model_scores(spark, documents, texts, empty):
    held_out = F.col("doc_id") % 3 == 2
    rows = bloom_lm.score_documents(spark, documents, held_out).collect()
    tokens = [[*WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")), None] for text in texts]
    counts = Counter(word for k, found in enumerate(tokens) if k % 3 != 2 for word in found)
    counts.update(tokens[5] if 5 % 3 != 2 else [])
    total = sum(counts.values())
    for row in rows:
        found = tokens[row.doc_id]
        exact = sum(np.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(counts[w] > 0 for w in found), total)
        assert row.base_score == pytest.approx(exact) and -12 * len(found) < row.score <= 0
    assert bloom_lm.score_documents(spark, empty, held_out).count() == 0


def test_pairs_seen_once_have_a_share(spark):
    rows = [(0, "red stone"), (1, "red stone"), (2, "stone red")]
    found = {row.doc_id: row for row in bloom_lm.score_documents(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 0).collect()}
    assert found[1].base_score == pytest.approx(found[2].base_score)
    assert found[1].score > found[2].score + 0.1


def test_filter_levels_follow_the_counts(spark):
    keys, others = mix(np.arange(8000, dtype=np.uint64)).reshape(2, -1)
    words = spark.createDataFrame([(int(key), 1 + k % 9) for k, key in enumerate(keys.view(np.int64))], "word long, n long")
    found = bloom_lm._word_filter(words, 4000).loaded()
    assert (found.levels(keys) >= [(1 + k % 9).bit_length() for k in range(4000)]).all()
    assert np.count_nonzero(found.levels(others)) < 200


def test_filters_grow_with_what_they_hold(spark, documents, monkeypatch):
    sizes = [bloom_lm._word_filter(spark.range(n).select(F.xxhash64("id").alias("word"), F.lit(1).alias("n")), n).size
             for n in (1000, 16000)]
    assert sizes[1] > 15 * sizes[0]
    held_out = F.col("doc_id") % 3 == 2
    sent = bloom_lm.score_documents(spark, documents, held_out).collect()
    for name, value in (("MAX_SENT", 0), ("SEGMENT_GRAMS", 1000), ("UNIT_BYTES", 3000)):
        monkeypatch.setattr(bloom_lm, name, value)
    probed = bloom_lm.score_documents(spark, documents, held_out).collect()
    assert [r[:5] for r in sorted(probed)] == [r[:5] for r in sorted(sent)]
    for name in ("base_score", "score"):
        assert [r[name] for r in sorted(probed)] == pytest.approx([r[name] for r in sorted(sent)],
                                                                  rel=0.02 if name == "score" else 1e-9)
    monkeypatch.setattr(bloom_lm, "SMALL_CORPUS", -1)
    assert bloom_lm.score_documents(spark, documents.limit(0), held_out).count() == 0


@pytest.mark.parametrize("small_corpus", [2**28, 0])
def test_scores_follow_exact_counts_by_level(spark, monkeypatch, small_corpus):
    """The mixture of shares, from exact counts rounded to the mean count of their level."""
    monkeypatch.setattr(bloom_lm, "SMALL_CORPUS", small_corpus)
    monkeypatch.setattr(bloom_lm, "UNIT_BYTES", 2000)
    draw = np.random.default_rng(2)
    tokens = [[f"w{x}" for x in draw.zipf(1.5, int(draw.integers(0, 60))) % 300] + [None] for _ in range(400)]
    words, pairs = Counter(), Counter()
    for k, found in enumerate(tokens):
        if k % 5:
            words.update(found)
            pairs.update(zip([None, *found], found))

    def rounded(counts):
        levels = {}
        for n in counts.values():
            levels.setdefault(n.bit_length(), []).append(n)
        return {gram: np.mean(levels[n.bit_length()]) for gram, n in counts.items()}
    seen, together, total = rounded(words), rounded(pairs), sum(words.values()) + len(words) + 1
    rows = [(k, " ".join(found[:-1])) for k, found in enumerate(tokens)]
    scores = bloom_lm.score_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0)
    close = 0
    for row in scores.collect():
        found = tokens[row.doc_id]
        plain = sum(np.log10(0.95 * (seen.get(word, 0) + 1) / total
                             + 0.05 * min(1, together.get((before, word), 0) / max(1, seen.get(before, 0))))
                    for before, word in zip([None, *found], found))
        close += abs(row.score - plain) < 1e-6
    assert close >= 0.9 * len(tokens)  # the rest met a false positive of a filter


def test_trees_separate_held_out_rows():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(4000, 4)).astype(np.float32)
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0)).astype(float)
    model = boosted_trees.fit_trees(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.95
    assert boosted_trees.fit_trees(x[:5], np.ones(5)).score(x[:2]).min() > 0.5


def test_classifier_on_held_out_documents(spark, sf001, documents):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    model = boosted_trees.fit_quality(docs, labels.where(part != 1))
    rows = (docs.where(part == 1).join(labels, "doc_id")
            .select("quality", boosted_trees.quality_score(F.col("text"), model).alias("score")).collect())
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    assert boosted_trees.keep_good(documents, model).schema == documents.schema
    scores = documents.select(boosted_trees.quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= row.s <= 1 for row in scores)

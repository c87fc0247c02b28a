"""Vector codes, language identification and filter orders against plain versions on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import filter_orders, part_codes, queries, string_kernel


def _plain_codes(vectors: dict, labels: dict, parts: int = 16, size: int = 64) -> dict:
    levels = {k: [math.floor(256 * x) for x in v] for k, v in vectors.items()}
    width = len(next(iter(levels.values()))) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in levels.items()}
    books = [[cut[k][p] for k in sorted(cut)[:size]] for p in range(parts)]

    def nearest(part, entries):
        return min((sum((a - b)**2 for a, b in zip(part, entry)), n) for n, entry in enumerate(entries))

    for _ in range(2):
        for p in range(parts):
            taken = defaultdict(list)
            for part in (row[p] for row in cut.values()):
                taken[nearest(part, books[p])[1]].append(part)
            for n, rows in taken.items():
                books[p][n] = [sum(column) // len(rows) for column in zip(*rows)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    best = {k: [nearest(part, books[p]) for p, part in enumerate(row)] for k, row in cut.items()}
    errors = {k: sum(d for d, _ in row) for k, row in best.items()}
    by_label = Counter()
    for k, error in errors.items():
        by_label[labels[k]] += error
    return {k: ("".join(f"{n:02x}" for _, n in row), errors[k], by_label[labels[k]], digest) for k, row in best.items()}


def test_vector_codes_against_plain_version(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = {k: (draw.integers(-6, 7, 32) / 64).tolist() for k in range(7, 307)}  # few levels: many ties
    vectors |= {k: vectors[20] for k in range(400, 420)} | {500: [1e9] + [0.0] * 31}
    labels = {k: None if k % 5 == 0 else k % 3 for k in vectors}
    rows = [(vectors[k], k, labels[k], "x") for k in vectors]
    rows += [(None, 1, 1, "x"), ([math.nan] * 32, 2, 1, "x"), ([None] * 32, 3, 1, "x"), ([math.inf] * 32, 4, None, "x"),
             ([0.5], 5, 1, "x"), ([], 6, 1, "x")]
    spark.createDataFrame(rows, "embedding array<double>, vec_id long, label int, code string").repartition(5) \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {row.vec_id: tuple(row)[1:] for row in queries.vector_codes(spark, str(tmp_path)).collect()}
    vectors[500][0] = part_codes.MAX_LEVEL / 256
    assert found == _plain_codes(vectors, labels)


def test_equal_average_search_is_exhaustive_search():
    draw = np.random.default_rng(8)
    for width in (1, 3, 8):
        parts, entries = draw.integers(-9, 10, (500, width)), draw.integers(-9, 10, (40, width))
        entries[7] = entries[3]
        distance = ((parts[:, None] - entries[None])**2).sum(axis=2)
        found, best = part_codes.nearest_entries(parts, entries)
        assert (found == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_codes_of_few_repeated_or_no_vectors(spark):
    def codes(rows):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        return sorted(part_codes.compress_vectors(table, parts=2).drop("codebooks_sha256").collect())
    assert codes([]) == [] and codes([(1, None, 1)]) == []
    assert [tuple(row) for row in codes([(1, [0.5, 0.25, 1.0], 1)] * 2)] == [(1, "0000", 0, 0)] * 2
    books = np.array([[[256, 128]], [[64, 0]]])
    decoded = spark.createDataFrame([("0000",), (None,)], "code string").select(part_codes.decode_vector(F.col("code"), books))
    assert [row[0] for row in decoded.collect()] == [[1.0, 0.5, 0.25, 0.0], None]


WORDS = {"aa": "ka lomi tuna reko pala simo", "bb": "schrund greift kolb struck wernd zapf", "cc": "été où çela garçu fênil ruçon"}


def _sentence(draw, lang, words):
    return " ".join(draw.choice(WORDS[lang].split(), words)).capitalize() + "."


def test_languages_of_held_out_texts(spark, tmp_path):
    draw = np.random.default_rng(4)
    langs = {k: ["aa", "aa", "aa", "bb", "cc"][k % 5] for k in range(400)}
    rows = [(_sentence(draw, lang, int(draw.integers(3, 40))), k, lang, "s") for k, lang in langs.items()]
    odd = [(None, 1000, "aa", "s"), ("", 1001, "bb", "s"), ("12 + 3!", 1002, None, "s"),
           (_sentence(draw, "bb", 200_000), 1003, None, None), (_sentence(draw, "cc", 9), None, "cc", "s")]
    odd += [rows[0]] * 3
    spark.createDataFrame(rows + odd, "text string, doc_id long, lang string, lang_pred string").repartition(3) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= row.score <= 1 for row in found)
    by_id = {row.doc_id: row for row in found}
    held_out = [k for k in langs if zlib.crc32(str(k).encode()) % 4 == 2]
    assert [k for k in langs if by_id[k].held_out] == held_out
    assert np.mean([by_id[k].lang_pred == langs[k] for k in held_out]) > 0.97
    assert [by_id[k].lang_pred for k in (1000, 1001, 1002, 1003, None)] == ["und"] * 3 + ["bb", "cc"]


def test_held_out_languages_are_not_learnt(spark, tmp_path):
    held_out = [k for k in range(200) if zlib.crc32(str(k).encode()) % 4 == 2]
    rows = [(k, "Ka lomi tuna", "zz" if k in held_out else "aa") for k in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.lang_pred for row in queries.document_languages(spark, str(tmp_path)).collect()} == {"aa"}


def test_nothing_to_learn_languages_from(spark):
    table = spark.createDataFrame([(1, "Some text", None)], "doc_id long, text string, lang string")
    for rows, expected in ((table, [("und", 0.0)]), (table.limit(0), [])):
        model = string_kernel.fit_languages(rows)
        found = rows.select(string_kernel.identify_language(F.col("text"), model).alias("f")).select("f.*")
        assert [tuple(row) for row in found.collect()] == expected


def test_presence_counts_each_sequence_once():
    one, many = np.zeros(string_kernel.SLOTS), np.zeros(string_kernel.SLOTS)
    string_kernel.mark_sequences(b"ab", one)
    string_kernel.mark_sequences(b"ab, ab 12 ab\n" * 100_000, many)
    assert one.sum() == 6  # " a", "ab", "b ", " ab", "ab ", " ab "
    assert (many >= one).all() and many.sum() < 20


def _plain_audit(rows, labels):
    fails, first = {}, {}
    for doc_id, text, _ in sorted(rows):
        first.setdefault(text or "", doc_id)
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = (lang or "", "".join(name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id}.items() if failed))
    out = {}
    for part in {lang for lang, _ in fails.values()}:
        documents = {k: failed for k, (lang, failed) in fails.items() if lang == part}
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(documents)
            for step, name in enumerate(order, 1):
                failing = {k for k, failed in documents.items() if name in failed}
                gone = failing & left
                left = left - gone
                shapley[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), len(failing - gone),
                                          sum(documents[k] == name for k in failing),
                                          sum(labels.get(k, (0, 0))[0] == 1 for k in gone),
                                          sum(labels.get(k, (0, 0))[1] == 1 for k in gone)]
        for (of, order, step), counts in out.items():
            if of == part:
                counts.append(shapley[order[step - 1]])
    return {key: tuple(counts) for key, counts in out.items()}


def test_filter_orders_against_one_by_one_removal(spark, tmp_path):
    draw = np.random.default_rng(6)
    rows = []
    for k in range(300):
        n = int(draw.choice([3, 150, 260]))
        words = [f"w{x}" for x in draw.integers(0, int(draw.choice([20, 10_000])), n)]
        text = " ".join(words).upper() if draw.random() < 0.2 else "\n".join(words)
        rows.append((k, text + " #" * (draw.random() < 0.2), str(draw.choice(["en", "de"]))))
    rows += [(1000 + k, rows[k % 7][1], "fr" if k % 2 else "en") for k in range(200)]
    rows += [(2000, None, None), (2001, "", "en"), (2002, None, ""), (2003, "É" * 40, "en"), (2004, "z " * 300_000, "de")]
    labels = {k: (int(draw.integers(0, 2)), int(draw.integers(0, 2))) for k, *_ in rows if k % 3} | {7777: (1, 1)}
    spark.createDataFrame([row + (1,) for row in rows], "doc_id long, text string, lang string, failed int").repartition(6) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    found = {tuple(row)[:3]: tuple(row)[3:] for row in queries.filter_order_audit(spark, str(tmp_path)).collect()}
    assert found == _plain_audit(rows, labels)


def test_repeated_and_missing_ids_are_no_copies(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(2, "a", "x"), (2, "a", "x"), (5, "a", "y"), (None, "a", "x"), (None, "b", "x"), (9, "b", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    counted = filter_orders.text_failures(documents, labels).groupBy("part", "failed").agg(F.sum("n")).collect()
    assert {tuple(row) for row in counted} == {("x", 1, 5), ("y", 17, 1)}
    assert filter_orders.audit_orders(filter_orders.text_failures(documents.limit(0), labels)).collect() == []

"""Column functions: URL rules, hash keys, casts, percent-decoding, words."""

import pytest
from pyspark.sql import functions as F

from vitrine.functions.casts import lenient_boolean, relaxed_int, strict_int
from vitrine.functions.keys import surrogate_key, timestamp_text
from vitrine.functions.text import decode_uri_component, words
from vitrine.functions.urls import (first_path_segment, operational_username, path_segments,
                                    positional_username, url_host)

B = "https://www.picshelf.example"

# (url, positional rule, path rule): every URL shape the two rules treat differently
URL_CASES = [
    (f"{B}/alice/", "alice", "alice"),
    (f"{B}/Alice/?hl=en", "Alice", "alice"),
    (f"{B}/alice/p/X1/", "alice", "alice"),
    (f"{B}/alice/reel/X1", "alice", "alice"),
    (f"{B}/alice/tagged/", "alice", None),
    (f"{B}/p/X1/", None, None),
    (f"{B}/P/X1/", "P", None),
    (f"{B}/explore/tags/x/", None, None),
    (f"{B}/reels/X1/", "reels", None),
    (f"{B}/", None, None),
    (f"{B}//alice", "", "alice"),
    (f"{B}/alice///", "alice", "alice"),
    (f"{B}/alice#top", "alice#top", "alice"),
    (f"{B}/alice;x", "alice;x", "alice"),
    (f"{B}/a b", "a b", "a b"),
    ("picshelf.example/alice", None, None),
    ("picshelf.example/alice/p/X1", "X1", None),
    ("picshelf.example/p/X1", None, "picshelf.example"),
    ("https://example.com/blog?u=picshelf.example", "blog", "blog"),
    (None, None, None),
]


def test_username_rules(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URL_CASES], "url string")
    got = df.select(positional_username("url").alias("w"),
                    operational_username(path_segments("url")).alias("o")).collect()
    assert [(r.w, r.o) for r in got] == [(w, o) for _, w, o in URL_CASES]


def test_operational_flags(spark):
    df = spark.createDataFrame([(f"{B}/alice/",), (f"{B}/bob/p/1",), (f"{B}/cy/reel/2",)], "url string")
    segs = path_segments("url")
    rows = df.select(operational_username(segs, profiles=False).alias("a"),
                     operational_username(segs, posts=False).alias("b"),
                     operational_username(segs, reels=False).alias("c")).collect()
    assert [tuple(r) for r in rows] == [(None, "alice", "alice"), ("bob", None, "bob"),
                                        ("cy", "cy", None)]


def test_hosts_and_first_segment(spark):
    df = spark.createDataFrame([("https://Shop.Example:8080/x",), ("shop.example/x",),
                                ("https:///x",), ("http://a.b?q",)], "u string")
    assert [r[0] for r in df.select(url_host("u")).collect()] == ["shop.example", None, None, "a.b"]
    df2 = spark.createDataFrame([(f"{B}/Alice/",), (f"{B}/bob?x",), (f"{B}/",), (None,)], "u string")
    assert [r[0] for r in df2.select(first_path_segment("u")).collect()] == ["Alice", "bob", None, None]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("alice", None)], "u string, n string").select(
        surrogate_key("u").alias("one"), surrogate_key(F.col("n")).alias("null_one"),
        surrogate_key(F.lit("vitamin shop"), F.lit("sg")).alias("two"),
        surrogate_key(F.lit("alice"), F.col("n")).alias("with_null"))
    row = df.first()
    assert row.one == "6384e2b2184bcbf58eccf10ca7a6563c"
    assert row.null_one is None
    assert row.two == "ec9faa098a8f3bb69997bb1cd148fb11"
    assert row.with_null == __import__("hashlib").md5(
        b"alice-_dbt_utils_surrogate_key_null_").hexdigest()


def test_timestamp_key_text(spark):
    df = spark.sql("select timestamp'2025-01-10 10:20:30.120' t, timestamp'2025-01-10 10:20:30' u")
    row = df.select(timestamp_text("t").alias("a"), timestamp_text("u").alias("b")).first()
    assert (row.a, row.b) == ("2025-01-10 10:20:30.12+00", "2025-01-10 10:20:30+00")


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("+5", 5), ("-7", -7), ("007", 7), ("12.0", None), ("1.5", None), ("1.2k", None),
    ("2147483647", 2147483647), ("2147483648", None), ("", None), (" 1", None), ("true", None)])
def test_strict_int(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(strict_int(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("12.0", 12), ("1.5", None), ("1.2k", 1200), ("3M", 3000000), ("0.0k", 0),
    ("152.6k", 152600), ("abc", None), ("9999999999", None)])
def test_relaxed_int(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(relaxed_int(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("text,value", [
    ("true", True), ("T", True), ("Yes", True), ("on", True), ("1", True), ("y", True),
    ("false", False), ("F", False), ("no", False), ("OFF", False), ("0", False), ("n", False),
    ("tru", None), ("2", None), ("", None)])
def test_lenient_boolean(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_boolean(F.col("t"))).first()[0] is value


@pytest.mark.parametrize("text,value", [
    ("ginseng%20chiang%20mai", "ginseng chiang mai"), ("a+b", "a+b"), ("50%", "50%"),
    ("%E0%B8%A1", "ม"), ("%zz", "%zz"), ("%FF", "%FF"), ("plain", "plain")])
def test_decode_uri_component(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(decode_uri_component(F.col("t"))).first()[0] == value


def test_words(spark):
    df = spark.createDataFrame([("Shop  shop\nBEST　deal ",)], "t string")
    assert sorted(df.select(words(F.col("t"))).first()[0]) == ["best", "deal", "shop"]


def test_staging_views_and_lookups(spark):
    from vitrine.operators.quality import key_conflicts
    from vitrine.plans import access, warehouse
    raw = spark.createDataFrame([(1, "k", "th", "{}", None)],
                                "id long, search_term_id string, country_code string, data string, "
                                "loaded_at timestamp")
    staged = warehouse.materialize_view(warehouse.stage_search_results(raw), "staged_search")
    assert staged.columns[0] == "search_result_id"
    assert spark.table("staged_search").count() == 1
    # made-up users and metadata for the test
    users = spark.createDataFrame([("a", "a@x", '{"permissions": ["admin"]}'), ("b", None, None)],
                                  "id string, email string, raw_app_meta_data string")
    chosen = access.lookup_permissions(users, spark.createDataFrame([("a",)], "x string"))
    assert [tuple(r) for r in chosen.collect()] == [("a", "a@x", ["admin"])]
    stored = spark.createDataFrame([(1, "x"), (2, None)], "id long, name string")
    incoming = spark.createDataFrame([(2, "y"), (3, None), (3, None)], "id long, name string")
    assert sorted(r.id for r in key_conflicts(stored, incoming, ["id"]).collect()) == [2, 3]
    assert key_conflicts(stored, incoming, ["name"]).count() == 0


def test_repeated_json_keys_keep_the_last_value(spark):
    from vitrine.functions import payloads as P
    df = spark.createDataFrame([('{"organicResults": [{"url": "a", "url": "b"}]}',)], "data string")
    arr = P.variant_array(P.variant_field(P.parse_document("data"), "organicResults"))
    got = df.select(F.explode(arr).alias("e")).select(P.variant_text(F.col("e"), "url")).first()[0]
    assert got == "b"

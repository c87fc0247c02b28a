"""Property tests: the column rules against plain-Python versions of the same
rules, on generated inputs (each example is a batch evaluated in one job)."""

import re
from urllib.parse import unquote_to_bytes

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions.casts import lenient_boolean, strict_int
from vitrine.functions.text import decode_uri_component
from vitrine.functions.urls import operational_username, path_segments, positional_username

RESERVED = {"p", "reel", "tv", "explore", "stories", "directory"}
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

piece = st.one_of(st.sampled_from(["p", "reel", "reels", "tv", "explore", "stories", "directory",
                                   "P", "Reel", "alice", "Bob", "a.b", "x_1", "ร้าน", ""]),
                  st.text(alphabet="abcXYZ09._-", min_size=1, max_size=6))
suffix = st.sampled_from(["", "/", "//", "?hl=en", "/?x=1", "#top", ";param", "/#f", "?a=b/c"])
prefix = st.sampled_from(["https://www.picshelf.example", "http://picshelf.example",
                          "picshelf.example", "www.picshelf.example", "https://other.example",
                          "//picshelf.example", "https:", ""])


@st.composite
def urls(draw):
    parts = draw(st.lists(piece, min_size=0, max_size=4))
    return draw(prefix) + "".join("/" + p for p in parts) + draw(suffix)


def positional(url):
    parts = url.split("?", 1)[0].rstrip("/").split("/")
    return parts[3] if len(parts) >= 4 and parts[3] not in RESERVED else None


def operational(url):
    base = url.split("?", 1)[0].rstrip("/")
    path = re.match(r"^(?:[A-Za-z]+:)?(?://[^/#]*)?([^#]*)", base).group(1)
    path = re.sub(r";[^/]*\Z", "", path)
    segs = [s.lower() for s in path.split("/") if s]
    if len(segs) == 1 and segs[0] not in RESERVED:
        return segs[0]
    if len(segs) >= 2 and segs[0] not in RESERVED and segs[1] in ("p", "reel"):
        return segs[0]
    return None


@SETTINGS
@given(st.lists(urls(), min_size=50, max_size=200))
def test_username_rules_match_python(spark, batch):
    df = spark.createDataFrame([(u,) for u in batch], "url string")
    got = df.select("url", positional_username("url").alias("w"),
                    operational_username(path_segments("url")).alias("o")).collect()
    for r in got:
        assert (r.w, r.o) == (positional(r.url), operational(r.url)), r.url


def decode(term):
    if re.search(r"%(?![0-9A-Fa-f]{2})", term):
        return term
    try:
        return unquote_to_bytes(term).decode("utf-8")
    except UnicodeDecodeError:
        return term


terms = st.lists(st.sampled_from(["a", " ", "+", "%", "%20", "%2B", "%E0%B8%A1", "%E0", "%zz",
                                  "%C3%A9", "%ff", "ม", "x%4", "%41"]),
                 min_size=1, max_size=6).map("".join)


@SETTINGS
@given(st.lists(terms, min_size=50, max_size=200))
def test_decode_matches_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    for r in df.select("t", decode_uri_component(F.col("t")).alias("d")).collect():
        assert r.d == decode(r.t), r.t


def as_int(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    n = int(text)
    return n if -2**31 <= n < 2**31 else None


def as_bool(text):
    word = text.lower()
    if word in ("true", "t", "yes", "y", "on", "1"):
        return True
    if word in ("false", "f", "no", "n", "off", "0"):
        return False
    return None


cast_texts = st.one_of(st.integers(-2**33, 2**33).map(str),
                       st.sampled_from(["+7", "007", "-0", "1.0", "1e3", " 5", "5 ", "", "TRUE",
                                        "Yes", "oN", "f", "2", "tru", "1.2k"]),
                       st.text(alphabet="0123456789+-.kKtrueYESno ", max_size=6))


@SETTINGS
@given(st.lists(cast_texts, min_size=50, max_size=200))
def test_casts_match_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    rows = df.select("t", strict_int(F.col("t")).alias("i"),
                     lenient_boolean(F.col("t")).alias("b")).collect()
    for r in rows:
        assert (r.i, r.b) == (as_int(r.t), as_bool(r.t)), r.t

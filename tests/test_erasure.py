"""Erasing removed shops from stored tables and landed data."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from vitrine.functions.urls import operational_username, path_segments, positional_username
from vitrine.plans import erasure, refresh, traces, warehouse
from vitrine.sources.tables import SCHEMAS, read_table
from vitrine.sources.versions import read_committed

SITE = "https://www.picshelf.example/"


def test_receipts_and_remaining_data_on_a_worked_example(spark, tmp_path):
    """Made-up tables: the shop Bob was removed, Ann stays."""
    base, root = str(tmp_path / "tables"), str(tmp_path / "store")
    urls = [f"{SITE}Bob/", f"{SITE}ann/", f"{SITE}bob/p/1", f"{SITE}p/bob", f"{SITE}bob/tagged/", "https://x.example/y/bob", None]
    search = {"n": 1.50, "organicResults": [{"url": url} for url in urls] + [{"url": f"{SITE}ann/"}, 7]}
    rows = {
        "op_profiles": [(1, "bob", None, "removed", None, None, None), (2, "BOB", None, "active", None, None, None),
                        (3, "ann", None, "active", None, None, None)],
        "profile_keyword_links": [(1, 1, None), (2, 1, None), (3, 1, None)],
        "op_profile_details": [(k, 1 + k % 3, None, None, None, None, None, None, None) for k in range(9)],
        "search_raw": [(1, "t", "th", json.dumps(search), None)] * 2 + [(2, "t", "th", '{"organicResults": null}', None)],
        "profile_raw": [(1, "h", '{"username": "bob"}', None)] * 2
        + [(2, "h", json.dumps({"username": "new", "inputUrl": f"{SITE}Bob/"}), None), (3, "h", '{"username": "ann"}', None),
           (4, "h", "broken", None)],
        "landed_responses": [(1, "search", 0, json.dumps([search, "text", {}]), None), (3, "details", 1, "no json", None),
                             (2, "details", 0, '[{"username": "bob"}, {"username": "ann", "postsCount": 12.0}, "bob", null]', None)],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    receipts = erasure.commit_erasure(spark, base, root)
    assert receipts.columns == ["username", "profiles", "links", "details", "scrapes", "results"]
    # three results lead to bob, in one raw search and one landed payload
    assert [tuple(r) for r in receipts.collect()] == [("bob", 2, 2, 6, 3, 6)]

    left = {name: read_committed(spark, root, name).collect() for name in rows}
    assert [r.id for r in left["op_profiles"]] == [3] and [r.profile_id for r in left["profile_keyword_links"]] == [3]
    assert sorted(r.id for r in left["op_profile_details"]) == [2, 5, 8]
    assert sorted(r.id for r in left["profile_raw"]) == [3, 4]
    kept = search | {"organicResults": [r for k, r in enumerate(search["organicResults"]) if k not in (0, 2, 4)]}
    assert [json.loads(r.data) for r in left["search_raw"] if r.id == 1] == [kept] * 2
    bodies = {r.run_id: r.body for r in left["landed_responses"]}
    assert json.loads(bodies[1]) == [kept, "text", {}] and bodies[3] == "no json"
    assert bodies[2] == '[{"username":"ann","postsCount":12.0},"bob",null]'
    assert erasure.commit_erasure(spark, base, root).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_erased_shop_is_found_again(spark, scale, tmp_path):
    base, root, cleaned = data_dir(scale), str(tmp_path / "store"), str(tmp_path / "cleaned")
    receipts = erasure.commit_erasure(spark, base, root)
    names = {r.username for r in receipts.collect()}
    assert names
    for name in [*erasure.LANDED, *refresh.TABLES]:
        read_committed(spark, root, name).write.parquet(f"{cleaned}/{name}.parquet")
    for name in ["keyword_table", "term_seed_versions"]:
        read_table(spark, base, name).write.parquet(f"{cleaned}/{name}.parquet")
    # a URL such as https://host//name#top leads to different names by the two rules
    gone = [F.coalesce(F.lower(rule).isin(*names), F.lit(False))
            for rule in (positional_username("url"), operational_username(path_segments("url")))]
    others = warehouse.discover_profiles(warehouse.organic_results(spark, base).where(~gone[0] & ~gone[1]))
    found = rows_of_spark(warehouse.discovered_profiles(spark, cleaned))
    assert_same_rows(found, rows_of_spark(others), "discoveries")
    assert not names & {row[0].lower() for row in found}
    assert not names & {r.username.lower() for r in refresh.operational_refresh(spark, cleaned).collect()}


def test_documents_without_a_trace_keep_their_text(spark):
    names = spark.createDataFrame([("bob",)], "name string")
    raw = read_table(spark, data_dir("sf0.001"), "search_raw")
    assert_same_rows(rows_of_spark(traces.clean_searches(raw, traces.result_traces(raw, names))), rows_of_spark(raw))

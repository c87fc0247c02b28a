"""The nightly run, the sorting of landed payloads and the report on workflow runs."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from vitrine.plans import catalogue, incremental, landing, operational, refresh, shops, warehouse
from vitrine.sources.tables import SCHEMAS, read_table, read_tables
from vitrine.sources.versions import latest_version, read_committed

PROFILE = "https://www.picshelf.example/"


def landed(spark, rows):
    """Landed responses made up for the test, one second apart; equal run_id and ordinal are copies."""
    return (spark.createDataFrame(rows, "run_id long, kind string, ordinal long, body string")
            .withColumn("loaded_at", F.timestamp_seconds(F.col("run_id") * 100 + F.col("ordinal")))
            .select(*SCHEMAS["landed_responses"].names))


def test_nightly_run_equals_its_steps(spark, tmp_path):
    base, root = data_dir("sf0.001"), str(tmp_path / "store")
    catalogue.refresh_catalogue(spark, base, root)
    once = rows_of_spark(read_committed(spark, root, "shops"))

    # the warehouse is what a full build makes of the extended raw tables
    raw = {name: read_committed(spark, root, name) for name in catalogue.RAW_TABLES}
    added = sum(rows.count() for rows in raw.values()) - sum(read_table(spark, base, n).count() for n in raw)
    assert added == landing.raw_landing_load(spark, base).count() > 0
    for name, rows in raw.items():
        assert rows.where(F.col("id").isNull()).isEmpty()
        rows.write.parquet(str(tmp_path / "extended" / f"{name}.parquet"))
    read_table(spark, base, "term_seed_versions").write.parquet(str(tmp_path / "extended/term_seed_versions.parquet"))
    served = warehouse.profiles_with_latest_details(spark, str(tmp_path / "extended"))
    assert_same_rows(rows_of_spark(read_committed(spark, root, incremental.SERVED)), rows_of_spark(served), "served")
    reviewed = refresh.operational_refresh(spark, base)
    assert_same_rows(once, rows_of_spark(shops.merge_catalogues(served, reviewed)), "shops")
    assert {r.username for r in shops.unified_catalogue(spark, base).collect()} <= {row[0] for row in once}

    # a second run over the same responses changes nothing
    details = read_committed(spark, root, "op_profile_details").count()
    catalogue.refresh_catalogue(spark, base, root)
    assert_same_rows(rows_of_spark(read_committed(spark, root, "shops")), once, "second run")
    assert read_committed(spark, root, "op_profile_details").count() == details
    assert read_committed(spark, root, "data_quality_tests").count() == 30


def test_a_stopped_nightly_run_publishes_nothing(spark, tmp_path, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt
    monkeypatch.setattr(catalogue, "merge_catalogues", stop)
    with pytest.raises(KeyboardInterrupt):
        catalogue.refresh_catalogue(spark, data_dir("sf0.001"), str(tmp_path))
    assert latest_version(spark, str(tmp_path)).folders == {}


def test_payloads_are_sorted_by_what_is_wrong_with_them(spark):
    good = {"username": "a", "followersCount": "12", "postsCount": None}
    items = [good, 5, None, {"error": "gone"}, {"username": None}, good | {"followsCount": 1.5}, good | {"postsCount": "1k"}]
    searches = [{}, {"organicResults": []}, {"organicResults": None}, {"organicResults": {}}, "text"]
    rows = [(1, "details", 0, json.dumps(items)), (1, "details", 0, json.dumps(items)), (1, "details", 1, "[]"),
            (2, "search", 0, json.dumps(searches)), (2, "search", 1, "oops ["), (2, "search", 2, '{"a": 1}')]
    found = landing.classify_landed_items(landed(spark, rows)).collect()
    assert {(r.run_id, r.ordinal, r.item_index): r.reason for r in found} == {
        (1, 0, 0): None, (1, 0, 1): "not_object", (1, 0, 2): "not_object", (1, 0, 3): "no_username", (1, 0, 4): "no_username",
        (1, 0, 5): "bad_count", (1, 0, 6): "bad_count",
        (2, 0, 0): None, (2, 0, 1): None, (2, 0, 2): "bad_results", (2, 0, 3): "bad_results", (2, 0, 4): "not_object",
        (2, 1, None): "not_json", (2, 2, None): "not_array"}
    assert len(found) == 14
    texts = {(r.run_id, r.ordinal, r.item_index): r.payload for r in found}
    assert texts[2, 1, None] == "oops [" and json.loads(texts[1, 0, 6]) == items[6]


@pytest.mark.parametrize(("scale", "error_payloads"), [("odd", False), ("sf0.1", True)])
def test_every_payload_is_kept_or_rejected(spark, scale, error_payloads):
    base = data_dir(scale)
    items = landing.classify_landed_items(read_table(spark, base, "landed_responses"))
    split = operational.landed_response_items(spark, base)
    assert items.where("item_index is not null").count() == split.count()
    rejects = landing.landed_payload_rejects(spark, base)
    assert rejects.count() == items.where("reason is not null").count()
    assert rejects.isEmpty() != error_payloads
    assert rejects.schema.names == ["run_id", "kind", "ordinal", "item_index", "reason", "payload", "loaded_at"]


def test_run_report_on_a_worked_example(spark):
    def results(*names):
        return json.dumps([{"organicResults": [{"url": f"{PROFILE}{name}/"} for name in names]}])
    rows = [(1, "search", 0, results("old", "ann")), (1, "search", 0, results("old", "ann")), (1, "search", 1, results("ann", "bob")),
            (2, "details", 0, '[{"username": "ann"}, {"username": "eve"}, {"username": "cid"}, {"error": "x"}]'),
            (3, "search", 0, results("ann", "cid")), (4, "search", 1, "[]"),
            (5, "details", 0, '[{"username": "cid"}, {"username": "cid"}, {"username": "gone"}]'), (5, "details", 1, "no")]
    keywords = spark.createDataFrame([(10, "tea", "th", None, None, None), (11, "cup", "th", None, None, None)],
                                     SCHEMAS["keyword_table"])
    profiles = spark.createDataFrame([(1, "old", None, "active", None, None, None), (2, "gone", None, "removed", None, None, None)],
                                     SCHEMAS["op_profiles"])
    links = spark.createDataFrame([(1, 10, None)], SCHEMAS["profile_keyword_links"])
    report = {r.run_id: tuple(r)[1:2] + tuple(r)[4:] for r in
              refresh.run_report(landed(spark, rows), keywords, profiles, links).collect()}
    # kind, responses, payloads, rejected, new profiles, new links, new details, unmatched
    assert report == {1: ("search", 2, 2, 0, 2, 3, 0, 0), 2: ("details", 1, 4, 1, 0, 0, 1, 2), 3: ("search", 1, 1, 0, 1, 1, 0, 0),
                      4: ("search", 1, 0, 0, 0, 0, 0, 0), 5: ("details", 2, 3, 1, 0, 0, 2, 1)}


def test_run_report_adds_up_to_the_stored_tables(spark, tmp_path):
    base = data_dir("sf0.01")
    report = refresh.landed_run_report(spark, base)
    total = report.agg(F.sum("new_profiles"), F.sum("new_links"), F.sum("new_details")).first()
    refresh.commit_refresh(spark, base, str(tmp_path))
    grown = [read_committed(spark, str(tmp_path), name).count() - read_table(spark, base, name).count()
             for name in refresh.TABLES]
    assert list(total) == grown
    runs = read_table(spark, base, "landed_responses").select("run_id", "kind").distinct().count()
    assert report.count() == runs


def test_a_purge_rewrites_only_touched_parts(spark, tmp_path):
    """Made-up tables of 2000 profiles, of which one was removed."""
    base, root = str(tmp_path / "tables"), str(tmp_path / "store")
    now = F.timestamp_seconds(F.lit(0))
    ids = spark.range(2000)
    ids.select("id", F.concat(F.lit("u"), "id").alias("username"), F.lit(None).cast("string").alias("country"),
               F.when(F.col("id") == 77, "removed").otherwise("active").alias("status"), F.lit("").alias("notes"),
               now.alias("created_at"), now.alias("updated_at")).write.parquet(f"{base}/op_profiles.parquet")
    ids.select(F.col("id").alias("profile_id"), F.lit(1).cast("long").alias("keyword_id"), now.alias("created_at")) \
        .write.parquet(f"{base}/profile_keyword_links.parquet")
    spark.createDataFrame([], SCHEMAS["op_profile_details"]).write.parquet(f"{base}/op_profile_details.parquet")
    run = refresh.NextVersion(spark, root)
    refresh.open_store(run, base)
    run.commit()
    before = latest_version(spark, root).folders
    refresh.commit_purge(spark, base, root)
    after = latest_version(spark, root).folders
    for name in ["op_profiles", "profile_keyword_links"]:
        assert sum(after[name][part] != before[name][part] for part in before[name]) == 1 < len(before[name])
    assert read_committed(spark, root, "op_profiles").where("id = 77").isEmpty()
    assert read_committed(spark, root, "profile_keyword_links").where("profile_id = 77").isEmpty()
    assert read_committed(spark, root, "op_profiles").count() == read_committed(spark, root, "profile_keyword_links").count() == 1999
    assert read_committed(spark, root, "op_profile_details").count() == 0

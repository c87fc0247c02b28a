"""Stored tables: nothing that lands is lost, and repeating a run adds nothing."""

import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from vitrine.operators.series import previous_values
from vitrine.plans import incremental, landing, operational, refresh, warehouse
from vitrine.sources.tables import read_table, read_tables
from vitrine.sources.versions import latest_version, read_committed


def scrapes(spark, docs):
    """Landed scrapes made up for the test, one a day."""
    return (spark.createDataFrame(list(enumerate(docs, 1)), "id long, data string")
            .select("id", F.lit("p").alias("profile_id"), "data",
                    F.timestamp_seconds(F.col("id") * 86400).alias("loaded_at")))


def test_every_scrape_is_kept_or_quarantined(spark):
    docs = ['{"username": "a"}', "not json", "[1,2]", '{"username": "b"', "", '"text"',
            '{"postsCount": 12.0}', '{"error": "gone"}', None]
    raw = scrapes(spark, docs)
    kept = {r.raw_profile_id for r in warehouse.build_details_history(raw).collect()}
    rejects = warehouse.payload_rejects(raw).collect()
    assert kept == {1, 8, 9}
    assert {(r.raw_profile_id, r.json_key) for r in rejects} == {
        (2, None), (3, None), (4, None), (5, None), (6, None), (7, "postsCount")}


def test_incremental_run_quarantines_once_and_filters_at_the_scan(spark, tmp_path):
    base = data_dir("sf0.001")
    search, seeds = read_tables(spark, base, "search_raw", "term_seed_versions")
    out = tempfile.mkdtemp(prefix="inc-")
    scrapes(spark, ['{"username": "a"}', "{}", "broken", '{"username": "c"}', "broken too"]).write.parquet(
        f"{tmp_path}/profile_raw.parquet")
    raw = read_table(spark, str(tmp_path), "profile_raw")
    incremental.update_warehouse(spark, search, raw.where("id <= 2"), seeds, out)
    for _ in range(2):
        incremental.update_warehouse(spark, search, raw, seeds, out)
    history = read_committed(spark, out, "profile_details_history")
    assert sorted(r.raw_profile_id for r in history.collect()) == [1, 2, 4]
    rejects = read_committed(spark, out, "profile_payload_rejects")
    assert sorted(r.raw_profile_id for r in rejects.collect()) == [3, 5]
    mark = latest_version(spark, out).figures["profile_details_history"]["mark"]
    assert mark == 4 * 86_400_000_000
    plan = incremental.newer_than_mark(raw, 3, mark)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(loaded_at" in plan


def test_details_with_a_bad_count_are_reported(spark):
    # made-up response
    body = ('[{"username": "a", "followersCount": 12.0}, {"username": "a", "postsCount": "1.2k"},'
            ' {"username": "a", "followersCount": "12", "postsCount": null}]')
    landed = spark.createDataFrame([(1, "details", 0, body)], "run_id long, kind string, ordinal long, body string")
    landed = landed.withColumn("loaded_at", F.timestamp_seconds(F.lit(0)))
    profiles = spark.createDataFrame([(7, "a", "active")], "id long, username string, status string")
    details = read_table(spark, data_dir("sf0.001"), "op_profile_details")
    added = operational.apply_details_runs(landed, profiles, details).collect()
    assert [(r.profile_id, r.followers_count, r.posts_count) for r in added] == [(7, 12, None)]
    rejects = operational.detail_count_rejects(landed).collect()
    assert {(r.item_index, r.json_key) for r in rejects} == {(0, "followersCount"), (1, "postsCount")}


def test_replaying_runs_adds_no_profile_and_no_link(spark):
    base, root = data_dir("sf0.01"), tempfile.mkdtemp(prefix="refresh-")
    landed, keywords, *stored = read_tables(spark, base, "landed_responses", "keyword_table", *refresh.TABLES)
    refresh.commit_refresh(spark, base, root)
    once = [read_committed(spark, root, name) for name in refresh.TABLES]
    again = refresh.replay_runs(landed, keywords, *once)
    assert once[0].count() > stored[0].count()
    for table, name in zip(once[:2], refresh.TABLES):
        assert_same_rows(rows_of_spark(again[name]), rows_of_spark(table), name)
    kept = stored[0].join(once[0], ["id", "username", "status"], "left_semi")
    assert kept.count() == stored[0].count()
    found_first = rows_of_spark(operational.discovery_workflow(spark, base).select("username", "updated_at"))
    assert_same_rows(rows_of_spark(once[0].select("username", "updated_at")), found_first, "profiles")


def test_landed_responses_load_once(spark):
    base, out = data_dir("sf0.01"), tempfile.mkdtemp(prefix="raw-")
    tables = {name: f"{out}/{name}" for name in ["search_raw", "profile_raw"]}
    for name, path in tables.items():
        read_table(spark, base, name).write.parquet(path)
    sizes = []
    for _ in range(3):
        sizes.append(sum(spark.read.parquet(p).count() for p in tables.values()))
        landing.append_landed(spark, base, *tables.values(), f"{out}/rejects")
    assert sizes[1] == sizes[2] == sizes[0] + landing.raw_landing_load(spark, base).count()


def test_landing_names_what_it_rejects(spark):
    # made-up responses
    rows = [(1, "search", 0, '[{"a": 12.0}, 5]'), (1, "search", 9, "[{}]"), (2, "details", 0, '[{"error": "x"}]'),
            (2, "details", 1, "oops"), (2, "details", 2, '[{"inputUrl": "https://h.example/Bob/"}]')]
    landed = spark.createDataFrame(rows, "run_id long, kind string, ordinal long, body string").withColumn(
        "loaded_at", F.timestamp_seconds(F.lit(0)))
    keywords = spark.createDataFrame([(4, "tea", "th")], "id long, search_term string, country string")
    entries = landing.landed_entries(landed, keywords).collect()
    assert {(r.run_id, r.ordinal, r.item_index): r.reason for r in entries} == {
        (1, 0, 0): None, (1, 0, 1): "not an object", (1, 9, 0): "no keyword at this position",
        (2, 0, 0): "no requested handle", (2, 1, None): "not an array, or empty", (2, 2, 0): None}
    assert [r.data for r in entries if r.run_id == 1 and r.item_index == 0 and r.ordinal == 0] == ['{"a":12.0}']


def test_a_hot_series_is_cut_into_chunks(spark):
    # one profile holds half the rows, all at almost the same time
    rows = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id", (F.col("id") * 7 % 5).alias("v"))
    lagged = previous_values(rows, ["k"], ["id"], ["v"], partitions=8)
    hot = {r.id: r.prev_v for r in lagged.where("k = 0").collect()}
    assert hot == {i: (None if i == 0 else (i - 2) * 7 % 5) for i in range(0, 4000, 2)}
    assert lagged.where("k <> 0 and prev_v is not null").isEmpty()

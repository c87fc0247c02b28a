"""Reports on a seed with clashing rows, and permission arrays that hold a null."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.plans import access, warehouse
from vitrine.sources.tables import read_table
from vitrine.sources.versions import read_committed


def test_first_of_clashing_seed_rows_counts(spark):
    # made-up seed rows
    seeds = spark.createDataFrame(
        [(1, "b", "t", "x", "TH", 2), (1, "a", "t", "y", "TH", 1), (1, "a", "t", "y", "TH", 1),
         (1, None, "t", "w", "TH", 2), (1, "c", "u", "z", None, 3)],
        "seed_version int, category string, search_term string, search_term_en string, "
        "country string, day int").withColumn("snapshot_at", F.timestamp_seconds("day"))
    rows = warehouse.keyed_seed_rows(seeds).collect()
    assert sorted(r.search_term_en for r in rows) == ["y", "z"]
    assert sorted(r.search_term_en for r in warehouse.seed_rejects(seeds).collect()) == ["w", "x"]
    # two days are equally common: the earlier one is the snapshot's time
    assert warehouse.seed_runs(seeds).select(F.unix_seconds("now")).first()[0] == 1


def test_replay_keeps_a_null_permission(spark, tmp_path):
    # made-up user and change
    spark.createDataFrame([("u1", None, '{"permissions": ["a", null, "b"]}')],
                          "id string, email string, raw_app_meta_data string").write.parquet(f"{tmp_path}/app_users.parquet")
    spark.createDataFrame([(1, "u1", "a", "remove")], "change_id long, user_id string, role string, action string").withColumn(
        "changed_at", F.lit("2025-01-01").cast("timestamp")).write.parquet(f"{tmp_path}/permission_changes.parquet")
    row = access.apply_permission_changes(spark, str(tmp_path)).first()
    assert row.permissions == [None, "b"]


def test_a_patch_must_name_columns_in_an_object(spark):
    # made-up requests
    rows = [(1, '["username"]'), (2, '{"status": "active"}'), (3, None), (4, "oops"), (5, '{"username": "x"}')]
    requests = (spark.createDataFrame(rows, "request_id long, body string")
                .withColumns({"claims": F.lit('{"app_metadata": {"permissions": ["admin"]}}'),
                              "method": F.lit("PATCH"), "target_table": F.lit("profiles")}))
    allowed = {r.request_id for r in access.check_write_policy(requests).collect() if r.allowed}
    assert allowed == {2, 3}


def test_a_grant_writes_the_next_users_table(spark, tmp_path):
    base = data_dir("sf0.001")
    granted = access.add_permission(spark, base)
    access.commit_role_change(spark, base, granted, str(tmp_path))
    users = read_committed(spark, str(tmp_path), "app_users")
    assert users.count() == granted.count()
    assert users.exceptAll(read_table(spark, base, "app_users")).count() == granted.where("changed").count() > 0

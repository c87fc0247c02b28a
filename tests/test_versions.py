"""Committed table versions: all tables of a change appear together or not at all."""

import csv
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.plans import access, operational, refresh, reports
from vitrine.sources.files import write_sorted_export
from vitrine.sources.versions import (NextVersion, commit_tables, committed_versions, find_committed, latest_version,
                                      read_committed)


def test_purge_commits_three_tables_together(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="store-")
    refresh.commit_purge(spark, base, root)
    profiles = read_committed(spark, root, "op_profiles")
    links = read_committed(spark, root, "profile_keyword_links")
    details = read_committed(spark, root, "op_profile_details")
    assert profiles.where(F.col("status") == "removed").count() == 0
    ids = profiles.select(F.col("id").alias("profile_id"))
    assert links.join(ids, "profile_id", "left_anti").count() == 0
    assert details.join(ids, "profile_id", "left_anti").count() == 0
    counts = {r.table_name: r.rows_after for r in
              operational.purge_removed_profiles(spark, base).collect()}
    assert counts == {"op_profiles": profiles.count(), "profile_keyword_links": links.count(),
                      "op_profile_details": details.count()}


def test_failed_change_leaves_previous_version(spark):
    root = tempfile.mkdtemp(prefix="store-")
    first = spark.createDataFrame([(1,)], "x int")
    commit_tables(spark, root, {"a": first, "b": first}, version=1)
    # made-up failing change: the second table's plan raises while writing
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("x"))
    with pytest.raises(Exception):
        commit_tables(spark, root, {"a": spark.createDataFrame([(2,)], "x int"), "b": bad},
                      version=2)
    assert committed_versions(spark, root) == [1]
    assert read_committed(spark, root, "a").first().x == 1


def test_blocked_keyword_delete_commits_nothing(spark):
    root = tempfile.mkdtemp(prefix="store-")
    blockers = operational.commit_keyword_delete(spark, data_dir("sf0.01"), root)
    assert blockers.count() > 0
    assert committed_versions(spark, root) == []


def test_committed_edits_and_permissions(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="store-")
    access.commit_review_edits(spark, base, root)
    access.commit_permission_changes(spark, base, root + "/users")
    assert read_committed(spark, root, "op_profiles").count() == \
        access.review_edits_apply(spark, base).count()
    assert read_committed(spark, root + "/users", "app_users").count() == 400


@pytest.mark.parametrize("files", [None, 5])
def test_sorted_export(spark, tmp_path, files):
    queue = reports.review_queue_export(spark, data_dir("sf0.01"))
    write_sorted_export(queue, str(tmp_path / "queue"), "id", files=files)
    written = sorted((tmp_path / "queue").glob("*.csv"))
    assert len(written) == (files or 1)
    ids = [int(row["id"]) for path in written for row in csv.DictReader(path.open(encoding="utf-8"))]
    assert ids == sorted(ids) and len(ids) == queue.count()


def test_keyword_append(spark):
    base = data_dir("sf0.01")
    table = tempfile.mkdtemp(prefix="kw-") + "/keyword_table"
    operational.read_table(spark, base, "keyword_table").write.parquet(table)
    operational.append_keyword_load(spark, base, table, table + "_rejects")
    assert spark.read.parquet(table).count() == operational.keyword_bulk_load(spark, base).count()


def test_overtaken_and_unfinished_versions(spark, tmp_path):
    root, rows = str(tmp_path), spark.range(3)
    slow = NextVersion(spark, root)
    slow.write("a", rows)
    assert find_committed(spark, root, "a") is None
    commit_tables(spark, root, {"b": rows})
    with pytest.raises(RuntimeError, match="was committed while"):
        slow.commit()
    again = NextVersion(spark, root)
    again.append("b", spark.range(3, 5), figures={"greatest": F.max("id")})
    again.append("b", rows.where("id > 9"))
    again.write("empty", rows.limit(0))
    again.commit()
    assert sorted(r.id for r in read_committed(spark, root, "b").collect()) == [0, 1, 2, 3, 4]
    assert read_committed(spark, root, "empty").dtypes == rows.dtypes
    assert latest_version(spark, root).figures["b"]["rows"] == 5

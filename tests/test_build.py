"""Full builds are repeatable; incremental runs only append; the test report
fails the build only when asked."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from vitrine.plans import incremental, quality, warehouse
from vitrine.sources.tables import read_table
from vitrine.sources.versions import latest_version, read_committed


def tables(spark, base):
    return (read_table(spark, base, "search_raw"), read_table(spark, base, "profile_raw"),
            read_table(spark, base, "term_seed_versions"))


def test_rebuild_leaves_tables_equal(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="build-")
    first = incremental.full_build(spark, *tables(spark, base), out)
    served = rows_of_spark(read_committed(spark, out, "profiles_with_latest_details"))
    second = incremental.full_build(spark, *tables(spark, base), out)
    assert first == second
    assert_same_rows(rows_of_spark(read_committed(spark, out, "profiles_with_latest_details")),
                     served, "served")
    assert_same_rows(served, rows_of_spark(warehouse.profiles_with_latest_details(spark, base)),
                     "served equals the one-pass job")
    assert read_committed(spark, out, "data_quality_tests").count() == 30


def test_failing_tests_fail_the_build_only_when_asked(spark):
    base = data_dir("sf0.01")
    with pytest.raises(RuntimeError, match="declared tests failed"):
        incremental.full_build(spark, *tables(spark, base), tempfile.mkdtemp(prefix="build-"),
                               fail_on_test_failures=True)


def test_incremental_rerun_adds_nothing(spark):
    base = data_dir("sf0.01")
    search_raw, profile_raw, seeds = tables(spark, base)
    out = tempfile.mkdtemp(prefix="inc-")
    half = profile_raw.where(F.col("id") <= 700)
    incremental.update_warehouse(spark, search_raw.where(F.col("id") <= 80), half, seeds, out)
    incremental.update_warehouse(spark, search_raw, profile_raw, seeds, out)
    again = incremental.update_warehouse(spark, search_raw, profile_raw, seeds, out)
    assert again == {"discovered_profiles": 0, "profile_catalogue": 0, "profile_search_terms": 0,
                     "profile_details_history": 0}
    for name in ["discovered_profiles", "profile_catalogue", "profile_search_terms"]:
        assert_same_rows(rows_of_spark(read_committed(spark, out, name)),
                         rows_of_spark(getattr(warehouse, name)(spark, base)), f"{name} ends equal to a full build")


def test_incremental_run_rebuilds_the_served_table(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="inc-")
    incremental.update_warehouse(spark, *tables(spark, base), out)
    assert_same_rows(rows_of_spark(read_committed(spark, out, "profiles_with_latest_details")),
                     rows_of_spark(warehouse.profiles_with_latest_details(spark, base)),
                     "a first incremental run serves what a full build serves")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_rows_are_kept_on_request(spark, scale):
    """Rows arrive in an order unrelated to their ids and times."""
    base = data_dir(scale)
    search_raw, profile_raw, seeds = tables(spark, base)
    early = F.col("id") % 3 == 1
    out, whole = tempfile.mkdtemp(prefix="inc-"), tempfile.mkdtemp(prefix="build-")
    incremental.update_warehouse(spark, search_raw.where(early), profile_raw.where(early), seeds, out)
    incremental.update_warehouse(spark, search_raw, profile_raw, seeds, out, late_scrapes=True)
    incremental.full_build(spark, search_raw, profile_raw, seeds, whole)
    for name in latest_version(spark, whole).folders:
        assert_same_rows(rows_of_spark(read_committed(spark, out, name)),
                         rows_of_spark(read_committed(spark, whole, name)), name)
    assert_same_rows(rows_of_spark(read_committed(spark, out, "data_quality_tests")),
                     rows_of_spark(quality.declared_tests(quality.warehouse_relations(spark, base))), "report")


def test_a_second_run_parses_only_new_searches(spark, tmp_path):
    base = data_dir("sf0.01")
    search_raw, profile_raw, seeds = tables(spark, base)
    out = str(tmp_path / "warehouse")
    incremental.update_warehouse(spark, search_raw.where("id <> 40"), profile_raw, seeds, out)
    # the documents parsed before are replaced by text that would find another profile
    changed = search_raw.withColumn("data", F.when(F.col("id") == 40, F.col("data")).otherwise(
        '{"organicResults": [{"url": "https://www.picshelf.example/never_parsed/"}]}'))
    changed.write.parquet(str(tmp_path / "search_raw.parquet"))
    incremental.update_warehouse(spark, read_table(spark, str(tmp_path), "search_raw"), profile_raw, seeds, out)
    assert_same_rows(rows_of_spark(read_committed(spark, out, "discovered_profiles")),
                     rows_of_spark(warehouse.discovered_profiles(spark, base)), "discoveries")


@pytest.mark.parametrize("rebuild", [True, False])
def test_a_stopped_run_is_not_seen_and_can_be_repeated(spark, monkeypatch, rebuild):
    base = data_dir("sf0.01")
    search_raw, profile_raw, seeds = tables(spark, base)
    out = tempfile.mkdtemp(prefix="stop-")
    incremental.update_warehouse(spark, search_raw.where("id <= 80"), profile_raw.where("id <= 700"), seeds, out)
    names = list(latest_version(spark, out).folders)
    before = {name: rows_of_spark(read_committed(spark, out, name)) for name in names}

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:  # all marts but the served one are written by then
        patched.setattr(warehouse, "serve_profiles", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.store_run(spark, search_raw, profile_raw, seeds, out, rebuild=rebuild)
    for name in names:
        assert_same_rows(rows_of_spark(read_committed(spark, out, name)), before[name], name)
    incremental.store_run(spark, search_raw, profile_raw, seeds, out, rebuild=rebuild, late_scrapes=True)
    for name in ["discovered_profiles", "profile_catalogue", "profile_details_history", "profiles_with_latest_details"]:
        assert_same_rows(rows_of_spark(read_committed(spark, out, name)),
                         rows_of_spark(getattr(warehouse, name)(spark, base)), name)


def test_failing_tests_leave_the_published_tables(spark):
    base = data_dir("sf0.01")
    search_raw, profile_raw, seeds = tables(spark, base)
    out = tempfile.mkdtemp(prefix="gate-")
    incremental.full_build(spark, search_raw.where("id <= 80"), profile_raw, seeds, out)
    served = rows_of_spark(read_committed(spark, out, "profiles_with_latest_details"))
    with pytest.raises(RuntimeError, match="declared tests failed"):
        incremental.update_warehouse(spark, search_raw, profile_raw, seeds, out, fail_on_test_failures=True)
    assert_same_rows(rows_of_spark(read_committed(spark, out, "profiles_with_latest_details")), served, "served")
    assert read_committed(spark, out, "data_quality_tests").where("failures > 0").count() > 0

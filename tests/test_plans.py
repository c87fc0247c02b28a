"""The core jobs plan as pure JVM work that partitions: no Python evaluation,
no Cartesian product or nested-loop join, no single-partition exchange, and
column pruning at the scans."""

import contextlib
import io

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from vitrine.plans import operational, warehouse
from vitrine.sources.tables import read_table

CORE = [warehouse.organic_results, warehouse.discovered_profiles, warehouse.profile_catalogue,
        warehouse.profile_search_terms, warehouse.profile_details_history,
        warehouse.search_term_snapshot, warehouse.profiles_with_latest_details,
        operational.profile_review_view]

FORBIDDEN = ["EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_core_plans_stay_in_the_jvm_and_partition(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__}: {word}"


def test_scans_read_only_used_columns(spark):
    plan = plan_of(warehouse.profile_catalogue(spark, data_dir("sf0.01")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("loaded_at" not in s for s in schemas)


def test_top_one_per_key_limits_before_the_shuffle(spark):
    plan = plan_of(warehouse.latest_details_by_username(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


@pytest.fixture(scope="module")
def landed_in_many_files(spark, tmp_path_factory):
    """The raw tables with some rows repeated, in more files than there are cores."""
    base = str(tmp_path_factory.mktemp("landed"))
    for name in ["search_raw", "profile_raw", "term_seed_versions"]:
        rows = read_table(spark, data_dir("sf0.01"), name)
        repeated = rows.where("id % 9 = 0") if "id" in rows.columns else rows.limit(0)
        rows.unionByName(repeated).repartition(12).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", [warehouse.organic_results, warehouse.profile_details_history],
                         ids=lambda job: job.__name__)
def test_repeated_documents_are_skipped_in_the_scan(spark, job, landed_in_many_files):
    assert_same_rows(rows_of_spark(job(spark, landed_in_many_files)), rows_of_spark(job(spark, data_dir("sf0.01"))))


@pytest.mark.parametrize("job", [warehouse.discovered_profiles, warehouse.profile_catalogue,
                                 warehouse.profile_search_terms, warehouse.latest_details_by_username,
                                 warehouse.profiles_with_latest_details, warehouse.organic_results,
                                 warehouse.profile_details_history], ids=lambda job: job.__name__)
def test_landed_documents_are_not_shuffled(spark, job, landed_in_many_files):
    plan = plan_of(job(spark, landed_in_many_files))
    moved = [part for part in plan.split("\n\n") if part.startswith("(") and "Exchange" in part.splitlines()[0]]
    assert moved and all(" data#" not in part and "[data#" not in part for part in moved)

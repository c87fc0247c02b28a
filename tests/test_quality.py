"""The fused declared-test report equals running the tests one by one."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from vitrine.operators import quality as Q
from vitrine.plans import quality
from vitrine.plans.settings import PROFILE_HOST_NEEDLE


def one_by_one(relations, needle=PROFILE_HOST_NEEDLE):
    """The report with one aggregation for each test."""
    r = relations
    t = [
        Q.test_unique(r["search_raw"], "search_raw", "id"),
        *[Q.test_not_null(r["search_raw"], "search_raw", c) for c in ["id", "search_term_id", "data"]],
        Q.test_unique(r["profile_raw"], "profile_raw", "id"),
        *[Q.test_not_null(r["profile_raw"], "profile_raw", c) for c in ["id", "profile_id", "data"]],
        Q.test_unique(r["staged_search"], "staged_search", "id"),
        *[Q.test_not_null(r["staged_search"], "staged_search", c) for c in ["id", "search_term_id"]],
        Q.test_not_null(r["organic_results"], "organic_results", "url"),
        Q.test_expression(r["organic_results"], "organic_results", "url",
                          F.col("url").contains(needle)),
        Q.test_unique(r["staged_profiles"], "staged_profiles", "id"),
        *[Q.test_not_null(r["staged_profiles"], "staged_profiles", c) for c in ["id", "profile_id"]],
        Q.test_unique(r["profile_catalogue"], "profile_catalogue", "id"),
        *[Q.test_not_null(r["profile_catalogue"], "profile_catalogue", c) for c in ["id", "username"]],
        *[Q.test_not_null(r["discovered_profiles"], "discovered_profiles", c)
          for c in ["username", "search_term_id"]],
        Q.test_unique_combination(r["discovered_profiles"], "discovered_profiles",
                                  ["username", "search_term_id"]),
        Q.test_unique(r["profile_details_history"], "profile_details_history", "id"),
        *[Q.test_not_null(r["profile_details_history"], "profile_details_history", c)
          for c in ["id", "profile_id", "created_at"]],
        *[Q.test_not_null(r["profile_search_terms"], "profile_search_terms", c)
          for c in ["profile_id", "search_term_id"]],
        Q.test_unique(r["profiles_with_latest_details"], "profiles_with_latest_details", "profile_id"),
        Q.test_not_null(r["profiles_with_latest_details"], "profiles_with_latest_details",
                        "profile_id"),
    ]
    return Q.union_all(t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fused_report_equals_one_by_one(spark, scale):
    # the odd seed repeats a term key with different rows, which fails the
    # snapshot, so the odd tables are tested with the sf0.01 seed
    relations = quality.warehouse_relations(spark, data_dir(scale), seed_base=data_dir("sf0.01"))
    fused = quality.declared_tests(relations)
    single = one_by_one(relations)
    rows = rows_of_spark(fused)
    assert len(rows) == 30
    assert_same_rows(rows, rows_of_spark(single), "declared tests")

"""Keys, days, months and as-of literals are UTC whatever the session time zone."""

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from vitrine.plans import operational, reports, warehouse

JOBS = [warehouse.profile_details_history, reports.daily_scrape_volume,
        reports.new_profiles_per_month, reports.stale_active_profiles,
        operational.keyword_bulk_load, warehouse.search_term_snapshot]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_the_session_zone(spark, job):
    base = data_dir("sf0.01")
    utc = rows_of_spark(job(spark, base))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        shifted = rows_of_spark(job(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(shifted, utc, job.__name__)

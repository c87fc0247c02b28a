"""The nightly run: everything that landed is taken in, and all tables are published at once.

One store holds the raw tables, the operational tables, the warehouse and the
merged list of shops. The raw tables stay where they land; rows that the
workflows fetched are added beside them. Every table that a run writes becomes
visible with the same commit, so readers never meet a new warehouse beside old
operational tables. A run that was stopped left no trace and is started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import incremental, landing, refresh
from vitrine.plans.operational import review_view
from vitrine.plans.shops import merge_catalogues
from vitrine.session import run_folder
from vitrine.sources.tables import SCHEMAS, read_tables, table_path
from vitrine.sources.versions import NextVersion, read_committed

RAW_TABLES = ["search_raw", "profile_raw"]


def add_raw_rows(run: NextVersion, landed: DataFrame, keywords: DataFrame) -> None:
    """Add the payloads of ``landed`` to the stored raw tables, each key once."""
    stored = {name: run.table(name) for name in RAW_TABLES}
    new = landing.new_raw_rows(landed, keywords, *stored.values()).persist()
    for name, table in stored.items():
        run.append(name, landing.with_raw_ids(new, table, name))
    new.unpersist()


def refresh_catalogue(spark: SparkSession, base: str, root: str) -> int:
    """Bring the store under ``root`` up to date with the tables under ``base`` and publish it.

    The first run takes the tables under ``base`` as its start. From then on
    rows come in through landed responses, late ones included, and only those
    not applied before are read. The merged
    list of shops is the table ``shops``; payloads that can't be used are in
    ``landed_rejects`` and ``profile_payload_rejects``, and the results of the
    declared tests in ``data_quality_tests``. Returns the published version.
    """
    run = NextVersion(spark, root)
    landed, keywords, seeds = read_tables(spark, base, "landed_responses", "keyword_table", "term_seed_versions")
    refresh.open_store(run, base)
    for name in RAW_TABLES:
        if name not in run.folders:
            run.adopt(name, table_path(base, name), SCHEMAS[name])
    fresh = refresh.take_in_landed(run, landed)
    add_raw_rows(run, fresh, keywords)
    refresh.apply_landed(run, fresh, keywords)
    incremental.fill_warehouse(run, *(run.table(name) for name in RAW_TABLES), seeds, late_scrapes=True)
    profiles, links, details = (run.table(name) for name in refresh.TABLES)
    run.write("shops", merge_catalogues(run.table(incremental.SERVED), review_view(profiles, details, links, keywords)),
              "username")
    return run.commit()


def catalogue_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The merged list of shops after one nightly run over everything that landed."""
    root = run_folder(spark, "catalogue_refresh")
    refresh_catalogue(spark, base, root)
    return read_committed(spark, root, "shops").drop("operational_id")

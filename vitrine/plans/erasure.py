"""Erasing the shops that reviewers removed, from the stored tables and from all landed data.

The cleaned tables are published together. The names are kept, and landed
responses are cleaned of them before they are applied, so an erased shop does
not come back. Files of earlier versions, and the landing folders themselves,
are deleted by their owner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.changes import delete_cascade, new_keys_only
from vitrine.plans import traces as T
from vitrine.plans.refresh import TABLES, open_store, touched_parts
from vitrine.session import run_folder, work_dir
from vitrine.sources.tables import SCHEMAS, table_path
from vitrine.sources.versions import NextVersion

LANDED = ["search_raw", "profile_raw", "landed_responses"]


def erase_removed(run: NextVersion, base: str, status: str = "removed") -> DataFrame:
    """Erase every name with a profile of ``status`` from the tables of ``run``.

    Tables not stored yet start as those under ``base``. Returns a receipt for
    each name: how many profiles, links, details, scrapes and search results
    were deleted. A row delivered several times is counted once and deleted in
    every copy.
    """
    work_dir(run.spark)
    open_store(run, base)
    for name in LANDED:
        if name not in run.folders:
            run.adopt(name, table_path(base, name), SCHEMAS[name])
    searches, scrapes, landed = (run.table(name) for name in LANDED)
    profiles = run.table("op_profiles").select("id", F.lower("username").alias("name"), "status")
    names = profiles.where(F.col("status") == status).select("name").distinct().checkpoint()
    doomed = profiles.join(names, "name", "left_semi").select("id", "name").distinct().checkpoint()

    in_results = T.result_traces(searches, names).checkpoint()
    in_scrapes = T.scrape_traces(scrapes, names).checkpoint()
    in_landed = T.landed_traces(landed, names).checkpoint()
    by_id = doomed.withColumnRenamed("id", "profile_id")
    found = {
        "profiles": doomed,
        "links": run.table("profile_keyword_links").select("profile_id", "keyword_id").distinct().join(by_id, "profile_id"),
        "details": run.table("op_profile_details").select("id", "profile_id").distinct().join(by_id, "profile_id"),
        "scrapes": in_scrapes.select("name").unionByName(in_landed.where("position is null").select("name")),
        "results": in_results.select("name").unionByName(in_landed.where("position is not null").select("name")),
    }
    receipts = reduce(lambda table, kind: table.join(
        found[kind].groupBy("name").agg(F.count(F.lit(1)).alias(kind)), "name", "left"), found, names)
    run.append("erasure_receipts", receipts.fillna(0).withColumnRenamed("name", "username"))

    touched = touched_parts(doomed, "id")
    parents, *children = (run.table(name, touched) for name in TABLES)
    after, cleaned = delete_cascade(parents, {name: (rows, TABLES[name]) for name, rows in
                                              zip(list(TABLES)[1:], children)}, doomed)
    for name, rows in {"op_profiles": after, **cleaned}.items():
        run.replace_parts(name, rows, TABLES[name], touched)
    for name, rows, hits in [("search_raw", T.clean_searches(searches, in_results), in_results),
                             ("profile_raw", T.clean_scrapes(scrapes, in_scrapes), in_scrapes),
                             ("landed_responses", T.clean_landed(landed, in_landed), in_landed)]:
        if not hits.isEmpty():
            run.write(name, rows)
    run.append("erased_names", new_keys_only(run.table("erased_names"), names, ["name"]))
    return run.added("erasure_receipts")


def commit_erasure(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Erase removed shops from the store under ``root`` and publish its tables. Returns the receipts."""
    run = NextVersion(spark, root)
    receipts = erase_removed(run, base)
    run.commit()
    return receipts


def erase_removed_shops(spark: SparkSession, base: str) -> DataFrame:
    """A receipt for every removed shop that was erased from all tables and landed data."""
    return commit_erasure(spark, base, run_folder(spark, "erase_removed_shops"))

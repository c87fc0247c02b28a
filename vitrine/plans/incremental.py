"""A stored warehouse: full builds and incremental runs, published in one switch.

Every run writes what is new beside the stored tables and publishes all of them
together (:mod:`vitrine.sources.versions`). Readers see the state before or
after a run, and a run that was stopped is started again as if it had not been.

A full build makes every mart from all raw rows. An incremental run adds to them:

- searches are parsed once: the ids of parsed searches are kept, and only
  others are read. Discoveries, the catalogue and the profile-term bridge gain
  the rows not stored yet, so they end equal to a full build, late searches
  included;
- the details history gains typed rows strictly newer than its greatest
  ``created_at``. Late scrapes, and those without a time after the first run,
  are skipped; a full refresh recovers them. With ``late_scrapes`` every scrape
  whose id is not stored yet is typed instead, so none is lost;
- payloads among those rows that fail a cast are added to the quarantine.

The high-water mark, row counts and NULL counts are taken while tables are
written and kept with the version, so no run reads a history to find them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.changes import new_keys_only, rows_with_new_ids
from vitrine.operators.history import apply_snapshot
from vitrine.plans import quality as Q
from vitrine.plans import warehouse as W
from vitrine.session import run_folder, work_dir
from vitrine.sources.tables import read_table
from vitrine.sources.versions import NextVersion, commit_tables, read_committed

#: relations whose row counts a build reports
RELATIONS = ["search_term_snapshot", "organic_results", "discovered_profiles", "profile_catalogue",
             "profile_search_terms", "profile_details_history", "profiles_with_latest_details"]
SERVED = "profiles_with_latest_details"
#: the URLs of the organic results, the stored part of that view
ORGANIC_LINKS = "organic_links"


def newer_than_mark(raw: DataFrame, stored_rows: int, mark: int | None) -> DataFrame:
    """Raw rows landed strictly after ``mark`` (microseconds), all of them while nothing is stored.

    The mark is compared as a literal, so the filter reaches the scan and older
    documents are never read."""
    if stored_rows == 0:
        return raw
    return raw.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark).cast("long")))


def _add(run: NextVersion, name: str, rows: DataFrame, sort_key: str | None, rebuild: bool,
         relation: str | None = None, figures: dict[str, Column] | None = None) -> dict:
    """Write ``rows`` as the whole mart or as further rows of it, with the failure counts of its
    declared row tests, which add up over runs."""
    tests = Q.row_test_figures(relation or name)
    before = None if rebuild else run.figures.get(name)
    seen = (run.write if before is None else run.append)(name, rows, sort_key, tests | (figures or {}))
    if before is not None:
        run.figures[name] |= {test: before[test] + seen[test] for test in tests}
    return seen


def add_seed_versions(run: NextVersion, seed_versions: DataFrame) -> DataFrame:
    """Apply the seed versions that the stored search-term history has not seen, one at a time,
    as the snapshot runs do, and return the history.

    Each version starts from the stored result of the one before, so the plan
    never grows with their number. Rows left out for sharing a key are kept in
    ``search_term_rejects``.
    """
    work_dir(run.spark)
    history = run.table("search_term_snapshot")
    applied = run.figures.get("search_term_snapshot", {}).get("seed_version")
    runs = (W.seed_runs(seed_versions).select("seed_version", F.unix_micros("now").alias("now"))
            .orderBy("seed_version").collect())  # one row for each snapshot run
    runs = [r for r in runs if applied is None or r["seed_version"] > applied]
    for seed in runs:
        history = apply_snapshot(history, W.seed_snapshot(seed_versions, seed["seed_version"]), "search_term_id",
                                 W.SEED_COLUMNS, F.timestamp_micros(F.lit(seed["now"]).cast("long"))).checkpoint()
    if history is None:
        history = W.replay_seed_versions(seed_versions)  # empty, with its columns
    if runs or applied is None:
        run.write("search_term_snapshot", history)
        run.figures["search_term_snapshot"]["seed_version"] = runs[-1]["seed_version"] if runs else None
        run.write("search_term_rejects", W.seed_rejects(seed_versions))
    return run.table("search_term_snapshot")


def add_searches(run: NextVersion, search_raw: DataFrame, rebuild: bool) -> dict[str, int]:
    """Parse the searches not parsed yet and add what they found to the discoveries, the
    catalogue and the bridge. Returns the rows added to each."""
    searches, ids = rows_with_new_ids(search_raw, None if rebuild else run.table("parsed_searches"), "id")
    (run.write if rebuild else run.append)("parsed_searches", ids)
    # stored before anything is derived from it, so that a document is parsed once in its lifetime
    links = W.flatten_organic_results(searches).select("search_result_id", "search_term_id", "country_code", "url")
    _add(run, ORGANIC_LINKS, links, None, rebuild, "organic_results")
    new = W.discover_profiles(run.added(ORGANIC_LINKS))
    added = {}
    for name, rows, key, sort_key in [
        ("discovered_profiles", new, ["username", "search_term_id", "country_code"], "username"),
        ("profile_catalogue", W.build_catalogue(new), ["username"], "username"),
        ("profile_search_terms", W.build_search_term_bridge(new), ["profile_search_term_id"], "profile_id"),
    ]:
        rows = new_keys_only(None if rebuild else run.table(name), rows, key)
        added[name] = _add(run, name, rows, sort_key, rebuild)["rows"]
    return added


def add_scrapes(run: NextVersion, profile_raw: DataFrame, rebuild: bool, late_scrapes: bool) -> dict[str, int]:
    """Type the scrapes that a run lets in and add them to the history or the quarantine."""
    history, rejects = "profile_details_history", "profile_payload_rejects"
    before = run.figures.get(history, {"rows": 0, "mark": None})
    if rebuild or history not in run.folders:
        landed = profile_raw
    elif late_scrapes:
        known = [run.table(name).select(F.col("raw_profile_id").alias("id")) for name in (history, rejects)]
        landed, _ = rows_with_new_ids(profile_raw, known[0].unionByName(known[1]), "id")
    else:
        landed = newer_than_mark(profile_raw, before["rows"], before["mark"])
    typed = W.type_profile_payloads(landed).persist(StorageLevel.DISK_ONLY)  # parsed once for both tables
    seen = _add(run, history, typed.where(F.size("_failures") == 0).select(*W.HISTORY_COLUMNS), "username", rebuild,
                figures={"mark": F.unix_micros(F.max("created_at"))})
    marks = [mark for mark in (None if rebuild else before["mark"], seen["mark"]) if mark is not None]
    run.figures[history]["mark"] = max(marks, default=None)
    failed = new_keys_only(None if rebuild else run.table(rejects), W.failed_values(typed), ["raw_profile_id"])
    _add(run, rejects, failed, "raw_profile_id", rebuild)
    typed.unpersist()
    return {history: seen["rows"]}


def fill_warehouse(run: NextVersion, search_raw: DataFrame, profile_raw: DataFrame, seed_versions: DataFrame,
                   rebuild: bool = False, late_scrapes: bool = False) -> dict[str, int]:
    """Bring the marts, the served table and the test report of ``run`` up to date. Returns the
    rows added to each mart."""
    terms = add_seed_versions(run, seed_versions)
    added = add_searches(run, search_raw, rebuild) | add_scrapes(run, profile_raw, rebuild, late_scrapes)
    served = W.serve_profiles(*(run.table(name) for name in ("profile_catalogue", "profile_details_history",
                                                             "profile_search_terms")),
                              terms, run.table("discovered_profiles"))
    _add(run, SERVED, served, "username", rebuild=True)
    run.write("data_quality_tests", _report(run.spark, search_raw, profile_raw, run))
    return added


def store_run(spark: SparkSession, search_raw: DataFrame, profile_raw: DataFrame, seed_versions: DataFrame,
              out: str, rebuild: bool = False, late_scrapes: bool = False,
              fail_on_test_failures: bool = False) -> tuple[dict[str, int], dict[str, int]]:
    """One run over the warehouse stored under ``out``, published when all of it is done.

    Returns the rows added to each mart, and the rows of each relation after it.
    With ``fail_on_test_failures``, a run whose declared tests fail publishes
    its test report only: readers keep the tables they had.
    """
    run = NextVersion(spark, out)
    added = fill_warehouse(run, search_raw, profile_raw, seed_versions, rebuild, late_scrapes)
    if fail_on_test_failures:
        _stop_on_failures(spark, run.table("data_quality_tests"), out)
    run.commit()
    return added, {name: run.figures[ORGANIC_LINKS if name == "organic_results" else name]["rows"]
                   for name in RELATIONS}


def _report(spark: SparkSession, search_raw: DataFrame, profile_raw: DataFrame, state: NextVersion) -> DataFrame:
    marts = {name: state.table(name) for name in RELATIONS if name in state.folders}
    counted = {name: state.figures[name] for name in marts if name in Q.DECLARED_TESTS}
    return Q.tests_of_stored(spark, {"search_raw": search_raw, "profile_raw": profile_raw, **marts},
                             counted | {"organic_results": state.figures[ORGANIC_LINKS]})


def _stop_on_failures(spark: SparkSession, report: DataFrame, out: str) -> None:
    failed = report.where(F.col("failures") > 0).collect()
    if failed:
        commit_tables(spark, out, {"data_quality_tests": report})
        raise RuntimeError("declared tests failed: " + ", ".join(
            f"{r.relation}.{r.test}({r.columns})={r.failures}" for r in failed))


def full_build(spark: SparkSession, search_raw: DataFrame, profile_raw: DataFrame,
               seed_versions: DataFrame, out: str, fail_on_test_failures: bool = False) -> dict[str, int]:
    """Rebuild every mart from all raw rows and keep the search-term history, which only gains
    versions not applied yet. Returns the row count of each relation."""
    return store_run(spark, search_raw, profile_raw, seed_versions, out, rebuild=True,
                     fail_on_test_failures=fail_on_test_failures)[1]


def update_warehouse(spark: SparkSession, search_raw: DataFrame, profile_raw: DataFrame, seed_versions: DataFrame,
                     out: str, late_scrapes: bool = False, fail_on_test_failures: bool = False) -> dict[str, int]:
    """One incremental run: apply new seed versions, add what landed and serve it. Returns the
    rows added to each mart. On an empty folder it is a first build."""
    return store_run(spark, search_raw, profile_raw, seed_versions, out, late_scrapes=late_scrapes,
                     fail_on_test_failures=fail_on_test_failures)[0]


def check_warehouse(search_raw: DataFrame, profile_raw: DataFrame, out: str,
                    fail_on_test_failures: bool = False) -> DataFrame:
    """Run the declared tests over the raw rows and the stored marts, store their report and return it."""
    spark = search_raw.sparkSession
    report = _report(spark, search_raw, profile_raw, NextVersion(spark, out))
    if fail_on_test_failures:
        _stop_on_failures(spark, report, out)
    commit_tables(spark, out, {"data_quality_tests": report})
    return read_committed(spark, out, "data_quality_tests")


def warehouse_build(spark: SparkSession, base: str) -> DataFrame:
    """Full build of the warehouse into a fresh folder of the shared work area."""
    counts = full_build(spark, read_table(spark, base, "search_raw"), read_table(spark, base, "profile_raw"),
                        read_table(spark, base, "term_seed_versions"), run_folder(spark, "warehouse_build"))
    return spark.createDataFrame([(name, int(counts[name])) for name in RELATIONS], "relation string, rows bigint")


def loss_report(full: DataFrame, incremental: DataFrame, mark: Column) -> DataFrame:
    """Rows a full build keeps but the incremental table lacks, with why they
    were lost: ``null_time`` (no created_at) or ``late`` (not after the mark)."""
    lost = full.join(incremental.select("raw_profile_id"), "raw_profile_id", "left_anti")
    return lost.select("raw_profile_id", "profile_id", "created_at", mark.alias("mark"),
                       F.when(F.col("created_at").isNull(), "null_time").otherwise("late")
                       .alias("reason"))

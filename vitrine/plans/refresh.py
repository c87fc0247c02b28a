"""Replay of landed workflow runs over the stored operational tables.

Runs apply in order of their greatest landing time, then run id, a search run
before a details run. A search run adds profiles and links; a details run adds
a scrape for each profile active by then. The tables are kept in parts by
profile, so that a change rewrites the parts it touches, and are published
together. A response is applied once, however often it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.changes import delete_cascade, rows_with_new_ids
from vitrine.operators.ids import assign_ids, stored_max
from vitrine.plans import operational as O
from vitrine.plans.landing import classify_landed_items, sort_landed_items
from vitrine.plans.traces import clean_landed, landed_traces
from vitrine.session import run_folder, work_dir
from vitrine.sources.tables import read_tables
from vitrine.sources.versions import NextVersion, part_of, read_committed

#: the stored tables and the column that holds the profile's id
TABLES = {"op_profiles": "id", "profile_keyword_links": "profile_id", "op_profile_details": "profile_id"}


def new_links(links: DataFrame, profiles: DataFrame, found: DataFrame) -> DataFrame:
    """Links that the search runs add, each with the ``run_id`` of the first run that found it."""
    first = (found.groupBy("username", "keyword_id").agg(F.min(F.struct("run_time", "run_id")).alias("first"))
             .join(profiles.select(F.col("id").alias("profile_id"), "username"), "username")
             .join(links, ["profile_id", "keyword_id"], "left_anti"))
    return first.select("profile_id", "keyword_id", F.col("first.run_time").alias("created_at"), "first.run_id")


def matched_details(landed: DataFrame, stored_profiles: DataFrame, profiles: DataFrame, found: DataFrame) -> DataFrame:
    """Usable payloads of the details runs with the profile that was active when the run applied."""
    first = (found.groupBy("username").agg(F.min(F.struct("run_time", "run_id")).alias("since"))
             .join(stored_profiles.select("username"), "username", "left_anti"))
    active = (O.active_profiles(profiles).withColumnRenamed("id", "profile_id")
              .join(first, "username", "left"))
    runs = O.run_times(landed.where(F.col("kind") == "details"))
    return (O.detail_payload_rows(landed).where(F.size("failures") == 0)
            .join(runs, "run_id").join(active, "username")
            .where(F.col("since").isNull() | (F.col("since") <= F.struct("run_time", "run_id"))))


def new_details(matched: DataFrame, details: DataFrame) -> DataFrame:
    """Scrapes that the matched payloads add, with ids above the stored ones in order of the runs."""
    order = [F.col(c) for c in ["run_time", "run_id", "ordinal", "item_index", "profile_id"]]
    return (assign_ids(matched, "id", order, stored_max(details))
            .withColumnRenamed("loaded_at", "created_at").select(*details.columns))


def replay_runs(landed: DataFrame, keywords: DataFrame, profiles: DataFrame, links: DataFrame,
                details: DataFrame) -> dict[str, DataFrame]:
    """The operational tables after every landed run, by name."""
    work_dir(landed.sparkSession)
    found = O.found_usernames(landed, keywords).checkpoint()
    after = O.apply_discovery_runs(profiles, found)
    added = new_details(matched_details(landed, profiles, after, found), details)
    return dict(zip(TABLES, [after, links.unionByName(new_links(links, after, found).select(*links.columns)),
                             details.unionByName(added)]))


def open_store(run: NextVersion, base: str) -> None:
    """Take in the operational tables under ``base`` that are not stored yet, in parts by profile."""
    for name, key in TABLES.items():
        if name not in run.folders:
            run.write_parts(name, read_tables(run.spark, base, name)[0], key)


def touched_parts(ids: DataFrame, key: str) -> list[int]:
    """Parts of the stored tables that hold a key of ``ids``; at most as many as there are parts."""
    return [row.part for row in ids.select(part_of(key).alias("part")).distinct().collect()]


def apply_landed(run: NextVersion, landed: DataFrame, keywords: DataFrame) -> None:
    """Apply landed responses that were not applied before to the stored operational tables.

    Of the profiles only the parts with one found again are rewritten. New
    profiles, links and scrapes are added beside the stored ones.
    """
    profiles, links, details = (run.table(name) for name in TABLES)
    found = O.found_usernames(landed, keywords).checkpoint()
    seen = O.finding_runs(found).checkpoint()
    touched = touched_parts(profiles.select("id", "username").join(seen, "username", "left_semi"), "id")
    inserted = O.insert_profiles(profiles, seen).checkpoint()
    run.replace_parts("op_profiles", O.touch_profiles(run.table("op_profiles", touched), seen), "id", touched)
    run.append_parts("op_profiles", inserted, "id")
    after = run.table("op_profiles")
    run.append_parts("profile_keyword_links", new_links(links, after, found).select(*links.columns), "profile_id")
    matched = matched_details(landed, profiles, after, found)
    run.append_parts("op_profile_details", new_details(matched, details), "profile_id")


def take_in_landed(run: NextVersion, landed: DataFrame) -> DataFrame:
    """The landed responses that the store has not seen, which are then marked as seen. Their
    payloads are sorted into usable ones and rejects. What they hold about erased shops is left out."""
    work_dir(run.spark)
    fresh, ids = rows_with_new_ids(landed, run.table("applied_responses"), "run_id", "ordinal")
    run.append("applied_responses", ids)
    erased = run.table("erased_names")
    if erased is not None and not erased.isEmpty():
        fresh = clean_landed(fresh, landed_traces(fresh, erased).checkpoint()).checkpoint()
    sort_landed_items(run, fresh)
    return fresh


def commit_refresh(spark: SparkSession, base: str, root: str) -> int:
    """Apply the landed runs under ``base`` to the tables stored under ``root``, which start as
    those under ``base``, and publish all of them together."""
    landed, keywords = read_tables(spark, base, "landed_responses", "keyword_table")
    run = NextVersion(spark, root)
    open_store(run, base)
    apply_landed(run, take_in_landed(run, landed), keywords)
    return run.commit()


def commit_purge(spark: SparkSession, base: str, root: str, status: str = "removed") -> int:
    """Delete the stored profiles with ``status``, with their links and scrapes, and publish the
    three tables together. Parts without such a profile are not rewritten."""
    run = NextVersion(spark, root)
    open_store(run, base)
    doomed = run.table("op_profiles").where(F.col("status") == status).select("id")
    touched = touched_parts(doomed, "id")
    parents, *children = (run.table(name, touched) for name in TABLES)
    after, cleaned = delete_cascade(parents, {name: (rows, TABLES[name]) for name, rows in
                                              zip(list(TABLES)[1:], children)}, doomed)
    for name, rows in {"op_profiles": after, **cleaned}.items():
        run.replace_parts(name, rows, TABLES[name], touched)
    return run.commit()


def operational_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The reviewers' view after replaying every landed search and details run."""
    root = run_folder(spark, "operational_refresh")
    commit_refresh(spark, base, root)
    profiles, links, details = [read_committed(spark, root, name) for name in TABLES]
    keywords, = read_tables(spark, base, "keyword_table")
    return O.review_view(profiles, details, links, keywords)


def run_report(landed: DataFrame, keywords: DataFrame, profiles: DataFrame, links: DataFrame) -> DataFrame:
    """What each landed run brought, what of it was unusable and what it changed in the tables."""
    work_dir(landed.sparkSession)
    found = O.found_usernames(landed, keywords).checkpoint()
    after = O.apply_discovery_runs(profiles, found).checkpoint()
    matched = matched_details(landed, profiles, after, found)
    run, rows = ["run_id", "kind"], F.count(F.lit(1))
    responses = (landed.groupBy(*run, "ordinal").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
                 .groupBy(*run).agg(F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"),
                                    rows.alias("responses")))
    payloads = classify_landed_items(landed).groupBy(*run).agg(
        F.count("item_index").alias("payloads"), F.count("reason").alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("usable"))
    changes = {"search": [O.finding_runs(found).join(profiles, "username", "left_anti").groupBy("first.run_id")
                          .agg(rows.alias("new_profiles")),
                          new_links(links, after, found).groupBy("run_id").agg(rows.alias("new_links"))],
               "details": [matched.groupBy("run_id", "ordinal", "item_index").agg(rows.alias("n")).groupBy("run_id")
                           .agg(F.sum("n").alias("new_details"), rows.alias("matched"))]}
    report = responses.join(payloads, run, "left")
    for kind, counts in changes.items():
        for count in counts:
            report = report.join(count.withColumn("kind", F.lit(kind)), run, "left")
    unmatched = F.when(F.col("kind") == "details", F.col("usable") - F.col("matched")).otherwise(0)
    return report.fillna(0).select(*run, "first_loaded_at", "last_loaded_at", "responses", "payloads", "rejected",
                                   "new_profiles", "new_links", "new_details", unmatched.alias("unmatched"))


def landed_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Per workflow run: what came back, what could not be used and what it changed."""
    return run_report(*read_tables(spark, base, "landed_responses", "keyword_table", "op_profiles",
                                   "profile_keyword_links"))

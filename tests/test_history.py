"""The one-pass seed replay equals applying the versions one at a time."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from vitrine.operators.history import apply_snapshot
from vitrine.plans import reports, warehouse
from vitrine.sources.tables import read_table


def fold_versions(seeds):
    runs = seeds.groupBy("seed_version").agg(F.min("snapshot_at").alias("now")) \
        .orderBy("seed_version").collect()
    history = None
    for run in runs:
        snap = warehouse.seed_snapshot(seeds, run["seed_version"])
        history = apply_snapshot(history, snap, "search_term_id", warehouse.SEED_COLUMNS,
                                 F.lit(run["now"]).cast("timestamp"))
    return history


def test_replay_equals_fold(spark):
    seeds = read_table(spark, data_dir("sf0.01"), "term_seed_versions")
    one_pass = warehouse.replay_seed_versions(seeds)
    folded = fold_versions(seeds)
    assert_same_rows(rows_of_spark(one_pass), rows_of_spark(folded.select(*one_pass.columns)),
                     "snapshot")
    assert reports.scd2_problems(one_pass).count() == 0


def test_reapplying_a_version_changes_nothing(spark):
    seeds = read_table(spark, data_dir("sf0.01"), "term_seed_versions")
    history = fold_versions(seeds)
    last = seeds.agg(F.max("seed_version")).first()[0]
    now = seeds.where(F.col("seed_version") == last).agg(F.min("snapshot_at")).first()[0]
    again = apply_snapshot(history, warehouse.seed_snapshot(seeds, last), "search_term_id",
                           warehouse.SEED_COLUMNS, F.lit(now).cast("timestamp"))
    assert_same_rows(rows_of_spark(again), rows_of_spark(history), "reapply")


def test_one_pass_served_table_equals_mart_form(spark):
    base = data_dir("sf0.01")
    disc = warehouse.discovered_profiles(spark, base)
    history = warehouse.profile_details_history(spark, base)
    terms = warehouse.search_term_snapshot(spark, base)
    marts = warehouse.serve_profiles(warehouse.build_catalogue(disc), history,
                                     warehouse.build_search_term_bridge(disc), terms, disc)
    one_pass = warehouse.serve_from_discoveries(disc, history, terms)
    assert_same_rows(rows_of_spark(one_pass), rows_of_spark(marts.select(*one_pass.columns)),
                     "served")

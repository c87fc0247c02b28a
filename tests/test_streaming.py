"""Streaming jobs fed in several micro-batches, with a restart in between,
end with exactly the batch jobs' results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from vitrine.plans import access, operational, warehouse
from vitrine.sources.tables import SCHEMAS, read_table
from vitrine.streaming import jobs as S
from vitrine.streaming.store import latest_rows, read_batches, stream_table


def land_in_parts(spark, base, name, parts, order_col):
    """Copy a table into a landing folder as ``parts`` files, shuffled so that
    late rows and repeated deliveries arrive in different files."""
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    df = read_table(spark, base, name).withColumn("_part", F.abs(F.xxhash64(order_col)) % parts)
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet", f"p{p}"))
    return folder


def run_twice(spark, folder, name, start, out, **extra):
    """Start the stream on the first half of the files, stop, then resume."""
    src = os.path.join(folder, f"{name}.parquet")
    files = sorted(os.path.join(src, d, f) for d in os.listdir(src)
                   for f in os.listdir(os.path.join(src, d)) if f.endswith(".parquet"))
    live = tempfile.mkdtemp(prefix="live-")
    os.makedirs(os.path.join(live, f"{name}.parquet"))
    for i, batch in enumerate([files[: len(files) // 2], files[len(files) // 2:]]):
        for n, f in enumerate(batch):
            os.symlink(f, os.path.join(live, f"{name}.parquet", f"part-{i}-{n}.parquet"))
        stream = stream_table(spark, live, name, max_files_per_trigger=1)
        queries = start(stream, out=out, **extra)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_stream_profile_details(spark, base):
    folder = land_in_parts(spark, base, "profile_raw", 4, "id")
    out = tempfile.mkdtemp(prefix="out-")
    run_twice(spark, folder, "profile_raw", S.start_profile_details, out)
    expected = warehouse.profile_details_history(spark, base)
    got = read_batches(spark, f"{out}/history", expected.schema).drop("batch_id")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected), "history")


def test_stream_latest_details(spark, base):
    folder = land_in_parts(spark, base, "profile_raw", 4, "loaded_at")
    out = tempfile.mkdtemp(prefix="out-")
    run_twice(spark, folder, "profile_raw", S.start_latest_details, out)
    expected = warehouse.latest_details_by_username(spark, base)
    got = latest_rows(read_batches(spark, f"{out}/latest", expected.schema), ["username"])
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected), "latest")


def test_stream_discoveries(spark, base):
    folder = land_in_parts(spark, base, "search_raw", 4, "loaded_at")
    out = tempfile.mkdtemp(prefix="out-")
    run_twice(spark, folder, "search_raw", S.start_discoveries, out)
    disc = warehouse.discovered_profiles(spark, base)
    organic = warehouse.organic_results(spark, base)
    from vitrine.functions.urls import positional_username
    firsts = (organic.select(positional_username("url").alias("username"), "search_term_id",
                             "country_code", "search_result_id")
              .where(F.col("username").isNotNull())
              .groupBy("username", "search_term_id", "country_code")
              .agg(F.min("search_result_id").alias("first_search_id")))
    assert firsts.count() == disc.count()
    schema = firsts.schema
    got = latest_rows(read_batches(spark, f"{out}/discoveries", schema),
                      ["username", "search_term_id", "country_code"])
    assert_same_rows(rows_of_spark(got), rows_of_spark(firsts), "discoveries")


def test_stream_review_edits(spark, base):
    folder = land_in_parts(spark, base, "api_requests", 4, "request_id")
    out = tempfile.mkdtemp(prefix="out-")
    profiles = read_table(spark, base, "op_profiles")
    run_twice(spark, folder, "api_requests", S.start_review_edits, out, profiles=profiles)
    expected = access.review_edits_apply(spark, base)
    got = S.profile_table(spark, profiles, out)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected), "edits")


def test_stream_landed_details(spark, base):
    folder = land_in_parts(spark, base, "landed_responses", 3, "run_id")
    out = tempfile.mkdtemp(prefix="out-")
    profiles = read_table(spark, base, "op_profiles")
    details = read_table(spark, base, "op_profile_details")
    run_twice(spark, folder, "landed_responses", S.start_landed_details, out,
              profiles=profiles, details=details)
    expected = operational.details_workflow(spark, base)
    got = read_batches(spark, f"{out}/details", expected.schema).drop("batch_id")
    keyless = [c for c in expected.columns if c != "id"]
    assert_same_rows(rows_of_spark(got.select(*keyless)), rows_of_spark(expected.select(*keyless)),
                     "details")
    ids = [r[0] for r in got.select("id").collect()]
    top = details.agg(F.max("id")).first()[0]
    assert len(ids) == len(set(ids)) and all(i > top for i in ids)


def test_stream_table_reads_a_single_file(spark, base):
    df = stream_table(spark, base, "app_users")
    assert df.isStreaming and df.schema == SCHEMAS["app_users"]


def test_compacted_log_holds_the_newest_row_per_key(spark):
    from vitrine.streaming.store import compact, write_batch
    folder = tempfile.mkdtemp(prefix="log-")
    schema = "k string, v long"
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), folder, 0)
    write_batch(spark.createDataFrame([("a", 2)], schema), folder, 1)
    write_batch(spark.createDataFrame([("c", 3), ("b", 5)], schema), folder, 2)
    out = compact(spark, folder, spark.createDataFrame([], schema).schema, ["k"],
                  tempfile.mkdtemp(prefix="compact-") + "/t")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2), ("b", 5), ("c", 3)]

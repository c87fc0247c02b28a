"""The streaming jobs. Each ``start_*`` function starts a query from a stream
DataFrame into an output folder and returns it; each job function taking
``(spark, base)`` streams the landed table under ``base`` to completion
(``availableNow``) into a fresh folder of the shared work area and returns
the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.urls import positional_username
from vitrine.operators.ids import assign_ids, stored_max
from vitrine.plans import access as A
from vitrine.plans import operational as O
from vitrine.plans import warehouse as W
from vitrine.session import run_folder
from vitrine.sources.tables import read_table
from vitrine.streaming.store import latest_rows, read_batches, stream_table, write_batch


def _start(df: DataFrame, out: str, handler, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def _schema_of(df: DataFrame) -> T.StructType:
    return T.StructType.fromJson(df.schema.jsonValue())


# ------------------------------------------------------------------ typed history


def start_profile_details(raw: DataFrame, out: str, **kw) -> StreamingQuery:
    """Type each landed scrape exactly once: repeated ids are dropped by stream
    state, rows failing casts go to ``out/quarantine``, the rest to ``out/history``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = W.type_profile_payloads(batch, dedupe=False).persist()
        write_batch(typed.where(F.size("_failures") == 0).select(*W.HISTORY_COLUMNS),
                    f"{out}/history", batch_id)
        write_batch(typed.where(F.size("_failures") > 0)
                    .select("raw_profile_id", "profile_id", F.explode("_failures").alias("f"))
                    .select("raw_profile_id", "profile_id", "f.json_key", "f.value"),
                    f"{out}/quarantine", batch_id)
        typed.unpersist()
    return _start(raw.dropDuplicates(["id"]), out, handle, **kw)


def stream_profile_details(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed scrapes; the typed history appended once per raw id."""
    out = run_folder(spark, "stream_profile_details")
    raw = stream_table(spark, base, "profile_raw")
    start_profile_details(raw, out).awaitTermination()
    empty = W.build_details_history(spark.createDataFrame([], raw.schema))
    return read_batches(spark, f"{out}/history", _schema_of(empty)).drop("batch_id")


# ------------------------------------------------------------------ discoveries


def start_discoveries(raw: DataFrame, out: str, **kw) -> list[StreamingQuery]:
    """First (least) search id of every discovery, kept as running minima in
    stream state and upserted per batch into ``out/discoveries``; searches whose
    result list is not an array are appended to ``out/rejects``."""
    found = (W.flatten_organic_results(raw, dedupe=False)
             .select(positional_username("url").alias("username"), "search_term_id",
                     "country_code", "search_result_id")
             .where(F.col("username").isNotNull())
             .groupBy("username", "search_term_id", "country_code")
             .agg(F.min("search_result_id").alias("first_search_id")))
    rejects = W.find_search_payload_rejects(raw, dedupe=False)

    def keep(folder):
        return lambda batch, batch_id: write_batch(batch, folder, batch_id)
    return [_start(found, f"{out}/d", keep(f"{out}/discoveries"), "update", **kw),
            _start(rejects, f"{out}/r", keep(f"{out}/rejects"), "append", **kw)]


def stream_discoveries(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed searches; every discovery with the least search id that revealed it."""
    out = run_folder(spark, "stream_discoveries")
    for q in start_discoveries(stream_table(spark, base, "search_raw"), out):
        q.awaitTermination()
    schema = T.StructType([T.StructField("username", T.StringType()),
                           T.StructField("search_term_id", T.StringType()),
                           T.StructField("country_code", T.StringType()),
                           T.StructField("first_search_id", T.LongType())])
    return latest_rows(read_batches(spark, f"{out}/discoveries", schema),
                       ["username", "search_term_id", "country_code"])


# ------------------------------------------------------------------ latest details


LATEST_FIELDS = ["raw_profile_id", "profile_id", "created_at", "full_name", "biography",
                 "followers_count", "posts_count", "is_private", "is_verified", "external_url"]


def start_latest_details(raw: DataFrame, out: str, **kw) -> StreamingQuery:
    """Latest typed scrape per payload username as a running maximum of
    (created_at with NULL highest, raw id), upserted per batch."""
    typed = (W.type_profile_payloads(raw, dedupe=False)
             .where((F.size("_failures") == 0) & F.col("username").isNotNull()))
    rank = F.struct(F.col("created_at").isNull().alias("k0"), F.col("created_at").alias("k1"),
                    F.col("raw_profile_id").alias("k2"), *[F.col(c) for c in LATEST_FIELDS])
    latest = typed.groupBy("username").agg(F.max(rank).alias("r")).select(
        "username", *[F.col(f"r.{c}").alias(c) for c in LATEST_FIELDS])
    return _start(latest, out, lambda b, i: write_batch(b, f"{out}/latest", i), "update", **kw)


def stream_latest_details(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed scrapes; the latest typed scrape per username, kept as an upserted table."""
    out = run_folder(spark, "stream_latest_details")
    raw = stream_table(spark, base, "profile_raw")
    start_latest_details(raw, out).awaitTermination()
    schema = _schema_of(W.latest_details_per_username(
        W.build_details_history(spark.createDataFrame([], raw.schema)))
        .select("username", *LATEST_FIELDS))
    return latest_rows(read_batches(spark, f"{out}/latest", schema), ["username"])


# ------------------------------------------------------------------ landed details


def start_landed_details(landed: DataFrame, profiles: DataFrame, details: DataFrame,
                         out: str, **kw) -> StreamingQuery:
    """Append detail rows per landed details response, once per (run_id,
    ordinal): re-landed responses are dropped by stream state. Ids continue
    above the stored details and every earlier batch, whose greatest id is kept
    in ``out/last_id``. Counts that fail their cast go to ``out/quarantine``."""
    spark = landed.sparkSession
    responses = landed.where(F.col("kind") == "details").dropDuplicates(["run_id", "ordinal"])
    schema = _schema_of(O.apply_details_runs(spark.createDataFrame([], landed.schema),
                                             profiles, details))
    id_schema = T.StructType([T.StructField("id", T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = read_batches(spark, f"{out}/last_id", id_schema).where(F.col("batch_id") == batch_id - 1)
        base = F.greatest(stored_max(details), stored_max(last))
        active = O.active_profiles(profiles).select(F.col("id").alias("profile_id"), "username")
        rows = (O.detail_payload_rows(batch).where(F.size("failures") == 0)
                .join(active, "username"))
        with_ids = assign_ids(rows, "id", [F.col("loaded_at"), F.col("run_id"), F.col("ordinal"),
                                           F.col("item_index"), F.col("profile_id")], base)
        write_batch(with_ids.select(*[F.col(c) if c != "created_at" else
                                      F.col("loaded_at").alias(c) for c in O.DETAIL_COLUMNS]),
                    f"{out}/details", batch_id)
        write_batch(O.detail_count_rejects(batch), f"{out}/quarantine", batch_id)
        written = read_batches(spark, f"{out}/details", schema).where(F.col("batch_id") == batch_id)
        write_batch(written.select(F.greatest(F.coalesce(F.max("id"), F.lit(0)), base).alias("id")),
                    f"{out}/last_id", batch_id)
    return _start(responses, out, handle, **kw)


def stream_landed_details(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed detail responses; the detail rows appended once per response."""
    out = run_folder(spark, "stream_landed_details")
    profiles = read_table(spark, base, "op_profiles")
    details = read_table(spark, base, "op_profile_details")
    landed = stream_table(spark, base, "landed_responses")
    start_landed_details(landed, profiles, details, out).awaitTermination()
    schema = _schema_of(O.apply_details_runs(spark.createDataFrame([], landed.schema),
                                             profiles, details))
    return read_batches(spark, f"{out}/details", schema).drop("batch_id")


# ------------------------------------------------------------------ review edits


def start_review_edits(requests: DataFrame, profiles: DataFrame, out: str, **kw) -> StreamingQuery:
    """Per-profile edit state (latest allowed status, notes and edit time by
    request time) kept as running maxima, so late-arriving earlier edits never
    overwrite later ones. Each batch upserts the changed profiles' rows into
    the profile table's upsert log ``out/profiles``."""
    state = A.edit_state(A.review_edits(requests))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = profiles.join(batch.select("id"), "id", "left_semi")
        write_batch(A.apply_edit_state(changed, batch), f"{out}/profiles", batch_id)
    return _start(state, out, handle, "update", **kw)


def profile_table(spark: SparkSession, profiles: DataFrame, out: str) -> DataFrame:
    """The profile table: stored rows overlaid by the newest upserted rows."""
    upserts = latest_rows(read_batches(spark, f"{out}/profiles", _schema_of(profiles)), ["id"])
    return profiles.join(upserts.select("id"), "id", "left_anti").unionByName(upserts)


def stream_review_edits(spark: SparkSession, base: str) -> DataFrame:
    """Stream the API log; the profile table with permitted edits applied,
    whatever the arrival order."""
    out = run_folder(spark, "stream_review_edits")
    requests = stream_table(spark, base, "api_requests")
    profiles = read_table(spark, base, "op_profiles")
    start_review_edits(requests, profiles, out).awaitTermination()
    return profile_table(spark, profiles, out)

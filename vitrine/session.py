"""Session helpers: a sensibly configured SparkSession and a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "vitrine",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the catalogue jobs.

    Timestamps are UTC throughout, adaptive execution re-plans joins and
    partition counts at run time, and skewed joins are split automatically.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # a JSON object that repeats a key keeps its last value, as from_json does
        "spark.sql.variant.allowDuplicateKeys": "true",
        # keyed stream state (seen ids, latest rows) grows with the data: keep it
        # in RocksDB on local disk instead of the JVM heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, stream state and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Without one, it is the
    context's checkpoint folder if a caller registered one; only when neither
    exists is a folder under the session's warehouse directory registered as
    the checkpoint folder, and only in a local run: a cluster must name a
    folder that all its machines share.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    path = warehouse.rstrip("/") + "/_vitrine_work"
    sc.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"

"""Turn a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, base)``, where ``base`` is the folder of the
input tables, and returns a DataFrame. ``run`` writes what a stage returns and
reads it back for the next one, so a stage never repeats its predecessor's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import boosted_trees, near_duplicates, packing, quality_rules
from vitrine.llm.tables import stored


#: rows passed to Python at once; texts are long, and Spark's default of 10,000 takes much memory outside the heap
ROWS_PER_BATCH = 1000


def pass_fewer_rows(spark: SparkSession) -> None:
    """Bound the memory of a batch of texts, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def reject_by_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    pass_fewer_rows(spark)
    return quality_rules.keep_good(docs)


def reject_by_classifier(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled documents, takes for bad."""
    pass_fewer_rows(spark)
    model = boosted_trees.fit_quality(spark.read.parquet(f"{base}/documents.parquet"),
                                      spark.read.parquet(f"{base}/labels.parquet"))
    return boosted_trees.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    pass_fewer_rows(spark)
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of the documents with their places in sequences of 2048 tokens."""
    pass_fewer_rows(spark)
    return packing.pack(packing.token_pieces(spark, docs))


STAGES = [
    ("quality_rules", reject_by_rules),
    ("quality_classifier", reject_by_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline_{name}")
    return docs

"""The corpus operators applied to whole tables under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (bloom_lm, boosted_trees, byte_bpe, filter_orders, near_duplicates, packing, part_codes,
                         projection_forest, quality_rules, site_templates, string_kernel, token_counts, url_filter)

#: sections of the example sites that may or may not be crawled
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the standard policy."""
    ledger = quality_rules.apply_policy(quality_rules.quality_ledger(_documents(spark, base)))
    base_failed = F.col("failed_rules").bitwiseAND(F.lit(quality_rules.BASE_MASK).cast("long")) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), "kept", "failed_rules", "policy")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document, over two-word shingles."""
    return near_duplicates.near_duplicate_groups(_documents(spark, base), size=2)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    pieces = packing.token_pieces(spark, _documents(spark, base))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    encoded = _documents(spark, base).select("doc_id", byte_bpe.encode_text(spark, F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of the URL rules on every page, with the rule that decided."""
    judged = url_filter.judge_url(spark, F.col("url"), URL_RULES)
    return spark.read.parquet(f"{base}/pages.parquet").select("page_id", judged.alias("found")).select("page_id", "found.*")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return site_templates.extract_main_text(spark.read.parquet(f"{base}/pages.parquet"))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of all ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return bloom_lm.score_documents(spark, _documents(spark, base), held_out)


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, among all vectors."""
    return projection_forest.nearest_neighbours(spark, spark.read.parquet(f"{base}/embeddings.parquet"),
                                                F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones of two thirds of all ids."""
    documents = _documents(spark, base)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out)
    score = boosted_trees.quality_score(F.col("text"), boosted_trees.fit_quality(documents, labels))
    return (documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(spark, _documents(spark, base))


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen-byte codes of all vectors, with the errors of every vector and label."""
    return part_codes.compress_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learnt from three quarters of all ids."""
    documents = _documents(spark, base)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = string_kernel.fit_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             string_kernel.identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def filter_order_audit(spark: SparkSession, base: str) -> DataFrame:
    """What five filters remove from each language, under every order of applying them."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    return filter_orders.audit_orders(filter_orders.text_failures(_documents(spark, base), labels))

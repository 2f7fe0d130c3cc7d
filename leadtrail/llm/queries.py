"""Predefined corpus queries that run each operator with production settings on a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic)
and ``benchmark`` (item_id, text) as ``NAME.parquet``. Large outputs such as token ids and span lists
are returned as digests, so that two runs over a large corpus can be compared cheaply.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.llm import (
    bpe,
    decontamination,
    licenses,
    passages,
    pii,
    quality,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from leadtrail.llm.columns import format_spans, filter_spans_by_kind, text_or_empty
from leadtrail.llm.pii_patterns import PATTERN_KINDS
from leadtrail.session import new_temp_path
from leadtrail.sources.files import child, escape_glob

SHARDS = 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(escape_glob(child(data, f"{table_name}.parquet")))


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_rank_file(
        child(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def is_held_out() -> Column:
    """Return true for the 20% of ids held out for evaluation, and false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels_df = read_table(spark, data, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data), train_labels_df)


def personal_data_spans(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's pattern span counts and digest, plus all spans including the tagger's."""
    docs = read_table(spark, data).select("doc_id", "text")
    pii_df = pii.find_personal_data(docs, pii.fit_tagger(docs))
    return pii_df.select(
        *_span_report_columns(F.col("pattern_spans"), PATTERN_KINDS, F.col("spans"))
    )


def shard_manifest(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding one more.

    Sixteen shards fill two regions, so the new shard starts a third and rows move only to it.
    """
    text = text_or_empty()
    manifest_df = read_table(spark, data).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded_df = sharding.place(manifest_df, sharding.build_balanced_tree(SHARDS)).drop(
        "region", "rack"
    )
    scaled_assignment = sharding.assign_shard(
        F.col("doc_id").cast("long"), sharding.build_balanced_tree(SHARDS + 1)
    )
    return sharding.with_slots(sharded_df, SHARDS).select(
        *manifest_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_assignment["shard"].alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = load_multilingual_tokenizer()
    encoded_df = bpe.encode(read_table(spark, data).select("doc_id", "text"), tokenizer)
    return bpe.decode(encoded_df, tokenizer).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for round-tripped rows."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    docs = read_table(spark, data).select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "log_ratio",
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_table(spark, data))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's word and item overlap with the benchmark, and a contamination flag."""
    docs = read_table(spark, data).select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, data, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce("longest_match.words", F.lit(0)).alias("longest_match_words"),
        F.col("longest_match.start").alias("longest_match_start"),
        F.col("longest_match.item_id").alias("longest_match_item"),
    )


def secret_spans(
    spark: SparkSession, data: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's generic secret counts and digest, plus all secret spans.

    Pass the ``ledger`` directory from a previous run to scan only new texts.
    """
    secrets_df = secrets.SecretScanLedger(spark, ledger or new_temp_path(spark)).scan(
        read_table(spark, data)
    )
    kinds = [rule.kind for rule in secrets.GENERIC_RULES]
    spans = F.col("secrets")
    return secrets_df.select(
        *_span_report_columns(filter_spans_by_kind(spans, kinds), kinds, spans)
    )


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality metrics, filter result and outlier signals."""
    return quality.evaluate_quality(read_table(spark, data)).select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def license_labels(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's license phrase positions and its phrase and template labels."""
    return licenses.scan_licenses(read_table(spark, data)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").cast("long").alias("first_word"),
        F.array_max("phrases.word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Return passages repeated from earlier documents, with both word ranges and their identity."""
    return passages.find_passages(read_table(spark, data))


def _span_report_columns(
    base_spans: Column, kinds: Sequence[str], all_spans: Column
) -> list[Column]:
    counts = [
        F.size(filter_spans_by_kind(base_spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [F.col("doc_id"), *counts, digest, format_spans(all_spans).alias("spans")]

"""Five-stage pipeline from raw documents to training tokens, materialized after each stage.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark. All but the last preserve their input columns, including extra columns of
any name. Every stage handles nulls in any column, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.llm import bpe, decontamination, pii, queries, simhash, toxicity
from leadtrail.session import Scratch, materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the corpus labels. Keep texts without words."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping each cluster's lowest id. Texts without words are one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Keep texts without words."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. Null text stays null."""
    masked = pii.mask_personal_data(docs, pii.fit_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and the decoded text.

    Null or empty text produces no tokens.
    """
    tokenizer = queries.load_multilingual_tokenizer()
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer)
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id", *queries.token_digests(), "lang", "source", "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final Parquet output is retained."""
    docs = queries.read_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for stage_index, (_, stage) in enumerate(cleaning_stages):
            docs, previous_docs = scratch.store(stage(spark, docs, sf_dir)), docs
            if stage_index:
                scratch.release(previous_docs)
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))

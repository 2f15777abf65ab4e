"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, whose
labelled documents are used to train the two classifiers. Every stage but the last returns
``DOCUMENT_COLUMNS``. Null text is treated as empty, extra columns are dropped, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from arealens.llm import queries
from arealens.llm.near_duplicates import drop_near_duplicates
from arealens.llm.packing import pack_with_splitting
from arealens.llm.quality_classifier import score_quality
from arealens.llm.secret_scans import redact_secrets
from arealens.llm.toxicity import score_toxicity
from arealens.runtime.storage import stage
from arealens.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Each row is scored independently."""
    scored_df = score_quality(docs, queries.quality_model(spark, sf_dir))
    return scored_df.where("predicted = 1").select(DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the classifier chain. Documents with no words are kept."""
    scored_df = score_toxicity(docs, queries.toxicity_chain(spark, sf_dir))
    return scored_df.where("NOT toxic").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID.

    Exact duplicate rows are kept once. Documents with no words or a null ID are never grouped.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows without secrets are unchanged."""
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, with its token IDs, to a position in a training sequence.

    ``arealens.llm.packing.assemble_sequences`` turns the result into padded rows for training.
    """

    def with_checksums(chunks_df: DataFrame) -> DataFrame:
        return chunks_df.withColumn("ids_crc32", crc32("ids"))

    return pack_with_splitting(
        queries.token_pieces(docs), queries.SEQUENCE_TOKENS, finish=with_checksums
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs

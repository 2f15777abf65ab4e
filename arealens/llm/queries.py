"""Queries that run the corpus operators with production settings on a data directory.

The directory holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet. Where an
operator's output is large, such as token ids, the query returns a digest of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
    when,
)

from arealens.llm import packing, secret_scans, sentence_pieces, toxicity, url_filters
from arealens.llm.byte_pairs import BytePairEncoder
from arealens.llm.minhash import MinHash
from arealens.llm.near_duplicates import find_near_duplicates
from arealens.llm.neighbours import find_nearest_neighbours
from arealens.llm.pivot_search import build_index, quantize
from arealens.llm.quality_classifier import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
)
from arealens.llm.quality_rules import apply_quality_rules, fit_ngram_model
from arealens.llm.segments import resolve_tokenizer_path
from arealens.llm.sharding import shard_records
from arealens.runtime.storage import new_temp_path
from arealens.sources.tables import read_table

SEQUENCE_TOKENS = 2_048
END_ID = 1
N_SHARDS = 40
N_NEIGHBOURS = 20
N_EXACT_MATCHES = 10
QUANTIZATION_SCALE = 1_024
# The only label is "toxic", so these categories are inferred from toxic rows, most frequent first.
TOXICITY_CATEGORIES = ("kind_1", "kind_2", "kind_3", "kind_4")

# Hold out a quarter of the documents; the quality classifier is never trained on their labels.
HOLDOUT_PREDICATE = "crc32(cast(string(doc_id) AS binary)) % 4 = 2"

# Site rules as (verdict, host, path prefix).
SITES = (
    (url_filters.ALLOW, "org", "/"),
    (url_filters.BLOCK, "example.org", "/es/"),
    (url_filters.BLOCK, "example.org", "/en/1"),
    (url_filters.ALLOW, "com", "/fr/"),
    (url_filters.BLOCK, "com", "/de/"),
)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and its quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_ngram_model(docs, read_table(spark, data_dir, "labels"))
    verdicts = apply_quality_rules(docs, model)
    return verdicts.selectExpr("* EXCEPT (text, probability)", "probability")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 80% of their word bigrams."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    model = sentence_pieces.load_vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.round_trip(docs, model, add_eos=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall score and per-category scores."""
    docs = read_table(spark, data_dir, "documents")
    score_exprs = [
        f"category_scores.{name} AS {name}_score" for name in TOXICITY_CATEGORIES
    ]
    scored = toxicity.score_toxicity(docs, toxicity_chain(spark, data_dir))
    return scored.selectExpr("doc_id", "toxic", "score", *score_exprs)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the inner-product nearest neighbours of every twentieth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), N_NEIGHBOURS
    )


def exact_embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for every hundredth one's exact top k by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    embeddings = embeddings.withColumn(
        "embedding", quantize("embedding", QUANTIZATION_SCALE)
    )
    return build_index(embeddings).top_k(
        embeddings.where("vec_id % 100 = 0"), N_EXACT_MATCHES
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        entries = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    kinds = [pattern.kind for pattern in secret_scans.SECRET_PATTERNS]
    docs = read_table(spark, data_dir, "documents")
    return secret_scans.find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, slot_map_dir: str | None = None
) -> DataFrame:
    """Assign each document a position (``slot``) in one of 40 shards balanced by byte size."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "text_crc32", expr("crc32(cast(coalesce(text, '') AS binary))")
    )
    return shard_records(
        docs, N_SHARDS, slot_map_dir or new_temp_path(spark, "slot-map")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without negative labels."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to low-value URL patterns."""
    site_rules = url_filters.build_site_rules(SITES, as_written=True)
    rules = [*site_rules, *url_filters.LOW_VALUE_RULES]
    classified = url_filters.classify_urls(
        read_table(spark, data_dir, "pages"), rules, bare_hosts=False
    )
    site_rule = when(col("rule").isin([rule.name for rule in site_rules]), col("rule"))
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        col("rule").alias("reason"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""

    def summarize_chunks(chunks: DataFrame) -> DataFrame:
        checksum = crc32("ids").alias("ids_crc32")
        return chunks.select("doc_id", "start", "length", checksum, "doc_tokens")

    chunks = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack_with_splitting(chunks, SEQUENCE_TOKENS, finish=summarize_chunks)


def quality_model(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier with documents labelled good as positives, excluding holdouts."""
    docs, labels = (
        read_table(spark, data_dir, name).where(f"NOT ({HOLDOUT_PREDICATE})")
        for name in ("documents", "labels")
    )
    return fit_quality_classifier(docs, labels.where("quality = 1"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain over the inferred categories, followed by the ``toxic`` label."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_chain(docs, labels, ["toxic"], TOXICITY_CATEGORIES)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into chunks of token ids that fit in a training sequence."""
    encoder = BytePairEncoder(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return packing.chunk_documents(docs, encoder, SEQUENCE_TOKENS, END_ID)

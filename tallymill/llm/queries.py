"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallymill.llm import language, mixing, secret_scan, toxicity, urls
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.embeddings import cluster_embeddings
from tallymill.llm.jaccard import cluster_by_jaccard
from tallymill.llm.tokens import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)
# Hostname keywords that mark a host as a blocked seed for reputation scoring.
BLOCKED_HOST_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents contaminated by a benchmark item, with the item and its containment score."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.9 on three-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the regex-based findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    docs = read_table(spark, folder, "documents")
    return secret_scan.scan_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_findings(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 1_024
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length `limit`."""
    tokenizer_path = tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, with source weights cycling through 3, 1, 2."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_production_mix(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    pages = read_table(spark, folder, "pages")
    return urls.classify_urls(
        pages, URL_RULES, urls.compute_host_seeds(pages, URL_RULES, BLOCKED_HOST_WORDS)
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at cosine similarity >= 0.93."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), threshold=0.93)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% marked `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted
    )

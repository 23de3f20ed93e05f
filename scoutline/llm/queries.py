"""Queries that run each corpus operator on its full input table with default settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm import pii
from scoutline.llm.batches import limit_batch_bytes
from scoutline.llm.embedding_dedup import deduplicate_embeddings
from scoutline.llm.html_text import extract_main_text
from scoutline.llm.jaccard import jaccard_join
from scoutline.llm.language import fit_language_model
from scoutline.llm.licenses import scan_licenses
from scoutline.llm.mixing import build_sampling_schedule
from scoutline.llm.piece_vocabulary import PieceVocabulary
from scoutline.llm.pieces import encode_documents
from scoutline.llm.quality import evaluate_quality
from scoutline.llm.secret_scan import BASE_KINDS, secret_spans
from scoutline.llm.spans import format_spans
from scoutline.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table without enforcing a schema."""
    limit_batch_bytes(spark)
    return spark.read.parquet(table_path(data_dir, name))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its direct match count."""
    return jaccard_join(read_corpus_table(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, tokens and keys in each document."""
    spans = secret_spans(F.col("text")).alias("spans")
    spans_df = read_corpus_table(spark, data_dir).select("doc_id", spans)
    base_spans = F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))
    return _span_report(spans_df, base_spans, BASE_KINDS)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded_df = encode_documents(
        read_corpus_table(spark, data_dir), PieceVocabulary.load()
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "round_trip")


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling schedule (documents, repeats and order) that downweights large sources."""
    return build_sampling_schedule(read_corpus_table(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    spans_df = pii.find_personal_data(read_corpus_table(spark, data_dir))
    return _span_report(
        spans_df, F.filter("spans", lambda span: span["is_base"]), pii.BASE_KINDS
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = fit_language_model(docs.where(~held_out)).identify(F.col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and whether it is the one to keep."""
    return deduplicate_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes; ``score`` is the highest coverage."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    matches = F.concat("phrases", "notices")
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
        F.to_json("notices").alias("notices"),
    )


def _span_report(
    spans_df: DataFrame, base_spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return base span counts by kind, a base span digest for comparing runs, and all spans."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return spans_df.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

"""Build a deduplicated, redacted, rebalanced and tokenized training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutline.llm.batches import limit_batch_bytes
from scoutline.llm.jaccard import drop_near_duplicates
from scoutline.llm.language import fit_language_model, filter_by_language_score
from scoutline.llm.mixing import mix_sources
from scoutline.llm.piece_vocabulary import PieceVocabulary
from scoutline.llm.pieces import encode_documents
from scoutline.llm.queries import read_corpus_table
from scoutline.llm.secret_scan import redact_secrets
from scoutline.sources.scratch import job_scratch, scratch_path, write_and_read_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages."""
    limit_batch_bytes(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, tokens and keys, preserving the surrounding text."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total word count."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs, with a round-trip decoding check."""
    limit_batch_bytes(spark)
    encoded = encode_documents(docs, PieceVocabulary.load())
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("language_id", identify_language),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scan", remove_secrets),
    ("temperature_mixture", mix),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with job_scratch(spark):
            docs = write_and_read_parquet(stage(spark, docs, sf_dir), path)
    return docs

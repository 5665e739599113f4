"""Jobs over a folder of tables: each reads what it needs and applies one operator with production settings.

Tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.llm.exact_dedup import exact_duplicates
from tickguard.llm.filter_audit import audit_filters
from tickguard.llm.language_spans import identify_languages
from tickguard.llm.mixing import mix_sources
from tickguard.llm.ngram_join import similar_documents
from tickguard.llm.piece_codec import encode_texts
from tickguard.llm.quality_classifier import score_quality
from tickguard.llm.quality_rules import quality_rules
from tickguard.llm.toxicity import score_toxicity
from tickguard.llm.url_filter import UrlRule, url_filter
from tickguard.llm.vector_codes import vector_codes
from tickguard.llm.warc import read_warc, write_warc
from tickguard.session import run_folder

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def piece_model() -> bytes:
    """The merge-type model in the folder that the environment variable TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic."""
    return score_toxicity(spark, table(spark, base, "documents"), table(spark, base, "labels"))


def warc_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages as WARC files, read them back, and tell per page how it was stored."""
    folder = run_folder(spark, "warc")
    write_warc(spark, table(spark, base, "pages"), folder)
    return read_warc(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def ngram_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return similar_documents(spark, table(spark, base, "documents"), words=4, percent=85)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix_sources(spark, table(spark, base, "documents"))


def piece_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Length and digests of each document's token ids and of the text they decode to."""
    return encode_texts(spark, table(spark, base, "documents"), piece_model(), with_ids=False)


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Which documents pass the quality rules, with what was counted."""
    return quality_rules(table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages the url filter allows."""
    return url_filter(spark, table(spark, base, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which of several equal documents stays."""
    return exact_duplicates(spark, table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is of good quality."""
    return score_quality(spark, table(spark, base, "documents"), table(spark, base, "labels"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding as eight bytes, with the error that leaves."""
    return vector_codes(spark, table(spark, base, "embeddings"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, and of each stretch of it."""
    return identify_languages(spark, table(spark, base, "documents"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five document filters remove per language, in every order."""
    return audit_filters(spark, table(spark, base, "documents"), table(spark, base, "labels"))

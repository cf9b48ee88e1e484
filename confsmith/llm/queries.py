"""The operators applied to a folder of tables with their usual settings.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``embeddings.parquet``, and returns one row per row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.llm.language_model import score_texts
from confsmith.llm.near_duplicates import link_near_duplicates
from confsmith.llm.near_vectors import link_near_vectors
from confsmith.llm.personal_data import find_personal_data, span_text
from confsmith.llm.quality_rules import judge_quality
from confsmith.llm.repeated_passages import remove_repeated_passages
from confsmith.llm.sentence_pieces import encode_texts
from confsmith.llm.source_mix import mix_sources
from confsmith.llm.token_counts import count_tokens
from confsmith.llm.url_rules import DEFAULT_RULES, SiteRule, filter_urls
from confsmith.llm.web_archives import archived_pages, write_archives
from confsmith.session import scratch_dir

#: Which sites to take and to leave; the longest entry that fits a URL decides.
SITES = (SiteRule("allow", "com/"), SiteRule("block", "example.com/en/"), SiteRule("allow", "www.example.com/en/"),
         SiteRule("block", "net/es/"), SiteRule("block", "net/fr/"))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and whether each document is fit for training."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang", "source")
    return judge_quality(docs, with_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, [*SITES, *DEFAULT_RULES]).select("page_id", "host", "path", "rule", "verdict", "pattern")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in a training order that mixes the sources."""
    return mix_sources(_documents(spark, folder)).select("doc_id", "source", "slot", "place")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 percent of their three-word shingles, by component."""
    return link_near_duplicates(_documents(spark, folder), size=3, percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more, by component."""
    return link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out of training."""
    docs = _documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), docs.filter(~held_out))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as SentencePiece ids, with a digest of what these decode to and whether it is the document."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return encode_texts(docs, tokenizer_path("piece_bpe_32k.model"), decode=True)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurred earlier, with a digest of what stays."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 2048 tokens."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("word_bpe_49k.json"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts, a digest of the plain matches, and all spans."""
    found = find_personal_data(_documents(spark, folder).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(span_text(F.col("base_spans")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages to web archives and returns what these hold: the record of each page and its full payload's digest."""
    pages, target = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), scratch_dir(spark, "web-archives")
    write_archives(pages, target)
    return archived_pages(spark, target)

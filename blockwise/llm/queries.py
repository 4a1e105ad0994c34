"""The text operators applied to the tables of a folder.

Each function takes (spark, folder) and reads ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality,
toxic) from ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm import (collocations, decontamination, language_id, licences, line_dedup, quality_classifier, quality_rules, segmentation, simhash,
                           toxicity, url_filter)
from blockwise.llm.rows import crc_remainder
from blockwise.session import table


def vocabulary(folder: str | None = None) -> segmentation.Vocabulary:
    """The SentencePiece vocabulary in ``folder``, by default that named by TOKENIZER_DIR."""
    return segmentation.load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different segmentations of every document, for training with varied tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return segmentation.encode(docs, vocabulary()).drop("text")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of line runs of more than 50 words."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that lie in passages of benchmark items, and whether they are
    enough to call it contaminated."""
    docs, items = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    found = decontamination.find_contamination(docs, items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"), "hit_offsets")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability per toxicity category, and whether it is toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, table(spark, folder, "labels")).drop("text")


def quality_rules_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether it passes the quality rules."""
    return quality_rules.apply_rules(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality between 0 and 1; a quarter of the ids is never learned from."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    scored = quality_classifier.score_quality(docs, labels, train_where=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


URL_RULES = [
    url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule if one fits."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "log_ratio")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence or licence notice."""
    return licences.find_licences(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a fifth of the ids is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    found = language_id.identify_language(docs, train_where=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's firmest phrases of two to four words."""
    return collocations.collocations(table(spark, folder, "documents").select("text", "lang"))

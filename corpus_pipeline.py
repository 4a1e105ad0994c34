"""A text corpus made ready for training, in five stages.

``STAGES`` lists (name, function).  Each function takes (spark, docs, folder), where ``docs`` holds
what the stage before kept and ``folder`` holds the tables, and returns a DataFrame that is written
and read again for the next stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm import decontamination, line_dedup, queries, segmentation, simhash, toxicity
from blockwise.llm.rows import written
from blockwise.session import table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier chain calls toxic; it learns from all labelled
    documents of the folder."""
    labels, source = table(spark, folder, "labels"), table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, labels, source).where("not is_toxic").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of line runs of more than 50 words.  A document of which nothing is left
    goes; ``n_chars`` follows the text."""
    cut = line_dedup.drop_repeated_lines(docs)
    changed = F.col("n_lines_cut") > 0
    cut = cut.where(~changed | F.col("text").rlike(r"[^ \t-\r]"))
    length = F.when(changed, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=4, radius=4)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with at least a twentieth of their words inside benchmark items."""
    found = decontamination.find_contamination(docs, table(spark, folder, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of each document, as piece ids."""
    return segmentation.encode(docs.select("doc_id", "text", "lang", "source"), queries.vocabulary()).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

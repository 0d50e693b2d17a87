"""Prepare a text corpus for training: from raw documents to tokens.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)`` and
returns a DataFrame, which :func:`run` writes to the cluster's shared folder and
reads again as the next step's ``docs``, so a lost executor never costs more than
one step.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.llm.benchmark_leaks import without_leaks
from farelane.llm.byte_bpe import encode_documents
from farelane.llm.exact_copies import without_copies
from farelane.llm.language_id import with_known_language
from farelane.llm.near_copies import without_near_copies
from farelane.llm.work_tables import saved
from farelane.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters or sense go."""
    return with_known_language(docs)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id."""
    return without_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents that near copies connect, the one with the smallest id."""
    return without_near_copies(docs)


def no_benchmark_questions(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark, whatever its numbers and names."""
    return without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The ids of each document's byte-level BPE tokens."""
    return encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_near_copies),
    ("benchmark leaks", no_benchmark_questions),
    ("tokens", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

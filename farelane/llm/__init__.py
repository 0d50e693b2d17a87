"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents or web pages, as
functions over DataFrames, and a job of ``(spark, source_dir)`` that applies it
to the whole table found there.  ``corpus_pipeline`` at the top of the
repository chains five of them.
"""

"""Rank all documents for each of a set of query texts, exactly, by shared words.

A document scores for each distinct term of a query that it holds: the term's
weight (rare terms weigh more) times its impact in the document (frequent terms
count more, in long documents less).  Weights and impacts are whole numbers.

The texts are read once: each document shrinks to the counts of the terms that
any query asks for.  Queries then go in tiles, each with a compact vocabulary of
its own terms, and documents in tiles as they are read.  A tile of documents is a
dense matrix of impacts, a tile of queries one of weights, and BLAS multiplies
the two in float64.  Vocabularies are cut so that no sum within a tile can reach
2**53, up to which float64 holds every whole number; sums of several tiles are
added as 64-bit integers.  So scores are exact, ties are true ties, and each
task passes on only its best documents per query.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.work_tables import saved
from farelane.operators.ordinal import number_in_order
from farelane.sources.tables import read_table

#: Documents that a query returns.
BEST = 50
#: Runs of digits, ASCII letters and everything beyond ASCII, in UTF-8 with A-Z in lower case.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")

#: An impact is IMPACT * tf DIV (SATURATION * tf + LENGTH_FACTOR * m), so below IMPACT / SATURATION,
#: where m is the document's length in percent of the mean, halfway to the mean.
IMPACT, SATURATION, LENGTH_FACTOR = 1_000_000_000, 1_000, 20
#: Weights are in thousandths.
WEIGHT = 1_000

#: Queries that one pass over the counts ranks, and of them those that are multiplied at once.
QUERY_BLOCK, QUERY_TILE = 2_048, 64
#: Documents that are multiplied at once.
DOCUMENT_TILE = 512
#: Float64 holds all whole numbers below this bound.
EXACT = 1 << 53
#: Groups that the best documents of a query are first ranked in.
RANK_GROUPS = 256


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return TERM.findall(text.lower()) if text else []


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(WEIGHT * math.log((2 * documents + 2) / (2 * holding + 1)))


def _counted(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, the number of ``words``, and which ``terms`` of the vocabulary a text holds how many ``times``."""
    numbers = {term: k for k, term in enumerate(vocabulary)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends, terms, times = [], [0], [], []
            for text in batch["text"].cast(pa.large_binary()):
                own = terms_of(text.as_py())
                found = Counter(map(numbers.get, own))
                found.pop(None, None)
                words.append(len(own))
                terms.extend(found.keys())
                times.extend(found.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, t)) for v, t in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.int64()), *lists], ["doc_id", "words", "terms", "times"])

    return docs.mapInArrow(counted, "doc_id long, words long, terms array<int>, times array<long>")


class QueryTile:
    """The weights of a few queries over the terms they use.

    ``queries`` gives each query's distinct terms as numbers, ``weights`` the
    weight of every number."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray):
        used = np.unique(np.concatenate([*queries, np.empty(0, np.int64)])).astype(np.int64)
        self.column = np.full(len(weights), -1, np.int32)
        self.column[used] = np.arange(len(used))
        self.matrix = np.zeros((len(used), len(queries)))
        for k, terms in enumerate(queries):
            self.matrix[self.column[terms], k] = weights[terms]
        # Terms per multiplication, so that their sum stays exact whatever the documents.
        most = max(int(self.matrix.max(initial=0)), 1) * (IMPACT // SATURATION)
        self.step = max((EXACT - 1) // most, 1)

    def scores(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, documents: int) -> np.ndarray:
        """Scores (documents x queries) of a tile of documents, given by their entries."""
        columns = self.column[terms]
        known = columns >= 0
        dense = np.zeros((documents, len(self.matrix)))
        dense[rows[known], columns[known]] = impacts[known]
        total = np.zeros((documents, self.matrix.shape[1]), np.int64)
        for lo in range(0, len(self.matrix), self.step):
            total += (dense[:, lo : lo + self.step] @ self.matrix[lo : lo + self.step]).astype(np.int64)
        return total


class BestDocuments:
    """The ``best`` highest scores per query seen so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, best: int):
        self._best, self._floor = best, np.ones(queries, np.int64)
        self._held = [np.empty(0, np.int64)] * 3

    def add(self, scores: np.ndarray, doc_ids: np.ndarray, first: int) -> None:
        """Take in the scores (documents x queries) of the queries from ``first`` on."""
        row, query = np.nonzero(scores >= self._floor[first : first + scores.shape[1]])
        new = (query + first, scores[row, query], doc_ids[row])
        self._held = [np.concatenate(pair) for pair in zip(self._held, new, strict=True)]
        if len(self._held[0]) > 4 * self._best * len(self._floor):
            self._prune()

    def _prune(self) -> None:
        query, score, doc_id = self._held
        order = np.lexsort((doc_id, -score, query))
        query, score, doc_id = query[order], score[order], doc_id[order]
        starts = np.searchsorted(query, np.arange(len(self._floor)))
        place = np.arange(len(query)) - starts[query]
        last = place == self._best - 1
        # A later document with the same score may still have a smaller id.
        self._floor[query[last]] = score[last]
        self._held = [x[place < self._best] for x in (query, score, doc_id)]

    def rows(self) -> list[np.ndarray]:
        self._prune()
        return self._held


def _impacts(times: np.ndarray, words: np.ndarray, documents: int, all_words: int) -> np.ndarray:
    length = 50 + (50 * words * documents) // max(all_words, 1)
    return (IMPACT * times) // (SATURATION * times + LENGTH_FACTOR * length)


def _ranked(counts: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, all_words: int, best: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of each task for each query."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [(lo, QueryTile(queries[lo : lo + QUERY_TILE], weights)) for lo in range(0, len(queries), QUERY_TILE)]
        found = BestDocuments(len(queries), best)
        for batch in batches:
            for lo in range(0, batch.num_rows, DOCUMENT_TILE):
                part = batch.slice(lo, DOCUMENT_TILE)
                ends = part["terms"].offsets.to_numpy()
                rows = np.repeat(np.arange(part.num_rows), np.diff(ends))
                terms, times = part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy()
                impacts = _impacts(times, part["words"].to_numpy()[rows], documents, all_words)
                for first, tile in tiles:
                    found.add(tile.scores(rows, terms, impacts, part.num_rows), part["doc_id"].to_numpy(), first)
        query, score, doc_id = found.rows()
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(doc_id), pa.array(score)], ["query", "doc_id", "score"])

    return counts.mapInArrow(ranked, "query long, doc_id long, score long")


def _first_ranks(rows: DataFrame, best: int) -> DataFrame:
    """The ``best`` rows of each query with their ``rank``, ranked in groups first so that no task gets all."""
    order = [F.desc("score"), "doc_id"]
    grouped = Window.partitionBy("query", F.pmod("doc_id", F.lit(RANK_GROUPS))).orderBy(*order)
    some = rows.withColumn("rank", F.row_number().over(grouped)).filter(F.col("rank") <= best)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= best)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each row of ``items`` its ``best`` documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are not read.  Null and empty texts hold no term: such an item finds
    nothing, such a document is not found and doesn't count as one.  Only scores
    above 0 count, and equal ones are ranked by ``doc_id``.  Documents without an id
    count for the weights but can't be returned.  A repeated item has its rows
    repeated.  Without documents or items there are no rows."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = saved(number_in_order(items.select("item_id", "text"), ["item_id", "text"], "n"), "queries")
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # A block of queries is all that is ever held in one place.
    for lo in range(0, asked.count(), QUERY_BLOCK):
        block = asked.filter(F.col("n").between(lo + 1, lo + QUERY_BLOCK)).orderBy("n").collect()
        own = [sorted(set(terms_of((row.text or "").encode()))) for row in block]
        vocabulary = sorted(set().union(*own))
        counts = saved(_counted(texts, vocabulary), "term-counts")
        totals = counts.filter("words > 0").agg(F.count(F.lit(1)), F.sum("words")).first()
        holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        documents, all_words = totals[0], totals[1] or 0
        weights = np.zeros(len(vocabulary), np.int64)
        for term, n in holding:
            weights[term] = term_weight(documents, n)
        numbers = {term: k for k, term in enumerate(vocabulary)}
        queries = [np.array([numbers[t] for t in terms], np.int64) for terms in own]
        listed = counts.filter("doc_id IS NOT NULL AND size(terms) > 0")
        best_rows = _first_ranks(_ranked(listed, queries, weights, documents, all_words, best), best)
        names = asked.select(F.col("item_id").cast("long").alias("item_id"), (F.col("n") - 1 - lo).alias("query"))
        found = found.unionByName(names.join(best_rows, "query").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))

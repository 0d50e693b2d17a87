"""Ranked search against scoring every pair in plain integers, on rows made up by the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from farelane.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def expected(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    counts = {d: Counter(terms(t)) for d, t, *_ in docs}
    n = {d: sum(c.values()) for d, c in counts.items() if c}
    total, words = len(n), sum(n.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item_id, text, *_ in items:
        scores = []
        for d in n:
            m = 100 - 50 + (50 * n[d] * total) // words
            score = 0
            for t in set(terms(text)) & set(counts[d]):
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                score += w * ((1000000000 * counts[d][t]) // (1000 * counts[d][t] + 20 * m))
            scores += [(-score, d)] if score > 0 else []
        rows += [(item_id, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:best])]
    return sorted(rows)


def corpus(luck: random.Random) -> list[tuple]:
    words = ["Ab", "AB", "c1", "é", "É", "日本", "x", "it's", "a-b", "q r", *(f"w{k}" for k in range(60))]
    texts = [" ".join(luck.choices(words, k=luck.choice([1, 5, 40, 300]))) for _ in range(700)]
    texts[100:230] = ["one copy of w1 and w2"] * 130  # more ties than a query returns
    return [(7 * k % 1009, t, "x", 1) for k, t in enumerate([None, "", " .,; ", "w3 " * 20_000, *texts])]


DOCS, ITEMS = "doc_id long, text string, terms string, words int", "item_id long, text string, query string"


def test_ranks_equal_those_of_plain_integers(spark):
    luck = random.Random(8)
    docs = corpus(luck)
    items = [(5, "w1 W2 copy", ""), (6, None, ""), (7, "unknown", ""), (8, "日本 É é ab", ""), (9, docs[9][1], ""), (3, " ".join(f"w{k}" for k in range(60)), "")]
    items += [(100 + k, " ".join(luck.choices(docs[40][1].split() + ["w5"], k=6)), "") for k in range(70)]
    table = spark.createDataFrame(docs, DOCS).repartition(5)
    found = lexical_search.rank_documents(table, spark.createDataFrame(items, ITEMS))
    assert sorted(tuple(r) for r in found.collect()) == expected(docs, items, 50)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_queries_go_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 2)
    docs = corpus(random.Random(9))[:60]
    items = [(k, f"w{k} w{k + 1} x", "") for k in range(5)]
    found = lexical_search.rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), best=3)
    assert sorted(tuple(r) for r in found.collect()) == expected(docs, items, 3)


def test_long_vocabularies_are_summed_in_exact_steps():
    luck = np.random.default_rng(1)
    weights = luck.integers(1, 1 << 33, 500)
    queries = [np.sort(luck.choice(500, 200, replace=False)) for _ in range(4)]
    tile = lexical_search.QueryTile(queries, weights)
    assert tile.step < 20
    rows, columns = np.repeat(np.arange(3), 500), np.tile(np.arange(500), 3)
    impacts = luck.integers(999_000, 1_000_000, 1500)
    found = tile.scores(rows, columns, impacts, 3)
    for d in range(3):
        for q, own in enumerate(queries):
            assert found[d, q] == sum(int(weights[t]) * int(impacts[500 * d + t]) for t in own)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 1)], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    # A lone document holds every term, which still weighs a little: floor(1000 ln(4/3)).
    assert lexical_search.rank_documents(docs, items).first().score == 287 * (10**9 // (1000 + 20 * 100))

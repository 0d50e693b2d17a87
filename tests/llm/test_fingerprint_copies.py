"""Fingerprints and their groups against plain versions, on rows that the test makes up."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from farelane.llm import fingerprint_copies as copies

SCHEMA = "doc_id long, text string, print string, key long"


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int]) -> list[int]:
    """Components by comparing every pair."""
    component = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    return component


def test_three_wrong_bits_always_leave_a_common_key():
    luck = np.random.default_rng(2)
    prints = luck.integers(0, 1 << 64, 40, np.uint64, endpoint=False)
    errors = [0, *(sum(1 << b for b in bits) for n in (1, 2) for bits in combinations(range(64), n))]
    errors += [sum(1 << int(b) for b in luck.choice(64, 3, replace=False)) for _ in range(4000)]
    for own in prints:
        others = np.concatenate([[own], own ^ np.array(errors, np.uint64)])
        keys, rows = copies.bucket_keys(others)
        shared = np.isin(keys, keys[rows == 0])
        assert len(np.unique(rows[shared])) == len(others)


def test_words_one_bit_apart_share_a_codeword():
    words = np.random.default_rng(3).integers(0, 1 << 23, 20_000)
    own = copies.near_codewords(words)
    for bit in range(23):
        other = copies.near_codewords(words ^ (1 << bit))
        both = (own[:, :, None] == other[:, None, :]) & (own[:, :, None] >= 0)
        assert both.any(axis=(1, 2)).all()


def corpus() -> list[str | None]:
    luck = random.Random(6)
    texts = [None, "", " \n ", "One two", "one TWO", "a\x0bb c\x1cd é É", "word " * 70_000]
    for _ in range(25):
        base = [luck.choice("abcdefghij") + str(luck.randint(0, 60)) for _ in range(150)]
        for _ in range(9):
            own = list(base)
            for k in luck.sample(range(len(own)), luck.randint(0, 3)):
                own[k] = "new"
            texts.append(" ".join(own))
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = corpus()
    prints = [plain_fingerprint(t) for t in texts]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    found = sorted(copies.fingerprint_groups(docs).collect())
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in found] == plain_groups(prints)
    assert len(set(prints)) > len({r.component_id for r in found}) > 20


def test_full_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(copies, "BUCKET", 4)
    luck = random.Random(7)
    prints = []
    for _ in range(6):
        # Chains that leave their first fingerprint behind, and strangers that share most of its bits.
        own = luck.getrandbits(64)
        for _ in range(40):
            own ^= sum(1 << b for b in luck.sample(range(64), 3))
            prints.append(own)
        prints += [own ^ sum(1 << b for b in luck.sample(range(22), luck.randint(1, 8))) for _ in range(40)]
    prints = sorted(set(prints), key=lambda p: p - (1 << 64) if p >> 63 else p)
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    roots = {r.node: r.root for r in copies._clusters(rows).collect()}
    signed = [r.print for r in rows.collect()]
    assert [roots.get(p, p) for p in signed] == [signed[c] for c in plain_groups(prints)]


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", "", 0), (4, "a b", "", 0), (2, "a b", "", 0), (None, "c", "", 0)], SCHEMA)
    found = copies.fingerprint_groups(docs).collect()
    assert sorted((r.component_id or 0 for r in found)) == [0, 2, 2, 2]
    assert copies.fingerprint_groups(docs.limit(0)).count() == 0

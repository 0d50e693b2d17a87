"""The manifest against one built leaf by leaf, on rows that the test makes up."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from farelane.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, hash string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and the siblings before and after each on its way up."""
    proofs: list[list] = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for n in below[k]:
                    proofs[n].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, below = [h(*[nodes[k] for k in run]) for run in runs], [[n for k in run for n in below[k]] for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict[int, tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(r for r in rows if r[3] == s) for s in sources}
    leaves = {s: [leaf(r[0], s, r[2], r[4], r[1]) for r in own] for s, own in trees.items()}
    built = {s: climb(own) for s, own in leaves.items()}
    root, tops = climb([built[s][0] for s in sources])
    out = {}
    for s, top in zip(sources, tops, strict=True):
        for r, own, proof in zip(trees[s], leaves[s], built[s][1], strict=True):
            proof = proof + top
            touched = zlib.crc32(str(r[0]).encode()) % 2 == 0 and r[1] is not None
            folded = leaf(r[0], s, r[2], r[4], r[1].replace("\n", "")) if touched else own
            for before, after in proof:
                folded = h(before, folded, after)
            out[r[0]] = (own, built[s][0], root, h(*[b + a for b, a in proof]), folded, folded == root)
    return out


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, tmp_path, levels):
    # Few levels make trees of many blocks and tiers out of few rows.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 2, "é": 3, "web": 31, "Z": 4, "a": 10, "wiki": 28}
    rows, doc_id = [], 50
    for source, n in sizes.items():
        for k in range(n):
            doc_id += 1 + k % 3
            text = [None, "", "one\ntwo\n", "tail é \U0001f600", "same"][doc_id % 5]
            rows.append((doc_id, text, None if k % 4 else "en", source, None if k % 7 == 3 else k, "t", "h"))
    spark.createDataFrame(rows[::-1], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows)
    assert len(found) == len(rows) and 0 < sum(not r.verified for r in found)


def test_repeated_ids_and_empty_tables(spark):
    # Rows made up for the test; the first two are copies, and one has no id.
    rows = [(1, "a", "en", "s", 1, "t", "h")] * 2 + [(1, "b", "en", "s", 1, "t", "h"), (None, None, None, "s", None, "t", "h")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.build_manifest(docs)
    checked = found.select(manifest.folded_root(found.leaf, found.proof) == found.root).collect()
    assert [r[0] for r in checked] == [True] * 4
    assert found.select("leaf").distinct().count() == 3
    assert manifest.build_manifest(docs.limit(0)).count() == 0

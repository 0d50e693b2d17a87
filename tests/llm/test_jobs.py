"""The jobs over whole tables, compared with plain Python on the smallest ones."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from farelane.llm import byte_bpe, exact_copies, main_text, near_copies, size_shards, token_files, url_filter, web_archive

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(spark, sf_small) -> dict[int, str]:
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def pages(spark, sf_small) -> dict:
    return {r.page_id: r for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_document_tokens(spark, sf_small, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    start, expected = 0, []
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, token_files.END_OF_DOCUMENT]
        expected.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    found = token_files.document_tokens(spark, sf_small).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(tuple(r) for r in found) == expected


def test_document_round_trips(spark, sf_small, texts):
    found = byte_bpe.document_round_trips(spark, sf_small).collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {i: sha256(t) for i, t in texts.items()}
    assert len(found) == len(texts) and all((r.n_tokens > 0) == bool(texts[r.doc_id]) for r in found)


def test_document_copies(spark, sf_small, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    expected = {(i, max(g), len(g), i == max(g), sha256(t)) for t, g in groups.items() for i in g}
    found = exact_copies.document_copies(spark, sf_small).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(texts) and {tuple(r) for r in found} == expected


def test_document_near_copies(spark, sf_small, texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(A_TO_Z))
        shingles[doc_id] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and (both := len(shingles[a] & shingles[b])) and 100 * both >= 75 * len(shingles[a] | shingles[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = near_copies.document_near_copies(spark, sf_small).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(tuple(r) for r in found) == [(i, len(shingles[i]), find(i), find(i) == i) for i in ids]


def test_document_shards(spark, sf_small, texts):
    found = size_shards.document_shards(spark, sf_small).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert len(found) == len(texts) and {(r.law, r.grown_shard) for r in found} == {("bytes", None)}
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(0 <= shard < 40 and sorted(own) == list(range(len(own))) for shard, own in slots.items())


def test_page_verdicts(spark, sf_small, pages):
    found = url_filter.page_verdicts(spark, sf_small).collect()
    assert len(found) == len(pages)
    for r in found:
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", pages[r.page_id].url or "").groups("")
        host = host.translate(A_TO_Z)
        fits = [
            (rule, verdict) for rule, verdict in url_filter.PAGE_RULES
            if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
        ]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *max(fits, key=lambda f: len(f[0]), default=(None, "allow")))


def test_page_texts(spark, sf_small, pages):
    found = main_text.page_texts(spark, sf_small).collect()
    assert {r.page_id: r.url for r in found} == {i: p.url for i, p in pages.items()} and len(found) == len(pages)
    assert all(r.n_chars == len(r.text) and r.text == " ".join(r.text.split()) for r in found)
    assert not any(re.search(r"</?(?:p|div|script|style)\b", r.text) for r in found)


def test_page_captures(spark, sf_small, pages):
    payloads = {i: (p.html or "").encode() for i, p in pages.items()}
    first: dict[bytes, int] = {}
    for page_id in sorted(payloads):
        first.setdefault(payloads[page_id], page_id)
    expected = []
    for page_id, payload in sorted(payloads.items()):
        again = len(payload) >= 100 and first[payload] != page_id
        expected.append((page_id, len(payload), sha256(payload), "revisit" if again else "response", first[payload] if again else None))
    found = web_archive.page_captures(spark, sf_small)
    found = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[0]) == expected


def test_pipeline(spark, sf_small, texts):
    found = [r.doc_id for r in corpus_pipeline.run(spark, sf_small).select("doc_id").collect()]
    assert found and len(found) == len(set(found)) and set(found) <= set(texts)
    assert max(Counter(texts[i] for i in found).values()) == 1
    items = [r.text for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect() if r.text]
    assert not [i for i in found for item in items if item in texts[i]]
    # Most of the different texts are clean and stay.
    assert len(found) > len(set(texts.values())) / 2

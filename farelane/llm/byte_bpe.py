"""Byte-level BPE by replaying the merges over all new words at once.

A table of ranks says which byte strings are tokens and in which order they were
learned.  The words of a batch of texts lie in one array of tokens, first single
bytes.  An inverted index leads from each rank to the positions of the pairs
that make that token.  The lowest rank is taken next, all its pairs are merged
together, and only the pairs on either side of a merge are looked up anew.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.pieces import PieceEncoder, gather, in_blocks
from farelane.llm.work_tables import expect_texts
from farelane.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = np.int64(1 << 40)
#: Bytes of text whose new words are merged together.
_BATCH_BYTES = 5 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with a base64 token and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _distinct(positions: np.ndarray) -> np.ndarray:
    positions = np.sort(positions)
    return positions[np.concatenate([[True], positions[1:] != positions[:-1]])] if len(positions) else positions


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._words = regex.compile(pattern)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way to make a token of two others, as left << 32 | right.
        made = sorted(
            (ranks[t[:k]] << 32 | ranks[t[k:]], rank)
            for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
        )
        self._pairs = np.array([p for p, _ in made] + [1 << 62], np.int64)
        self._made = np.array([r for _, r in made] + [_NEVER], np.int64)
        opens = np.zeros(max(self.tokens) + 1, bool)
        opens[[rank for rank, token in self.tokens.items() if token.startswith(b" ")]] = True
        self._encoder = PieceEncoder(self._encode_words, opens)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._made[at], _NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in one array, and where each word's ids end.  No word is empty."""
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        token = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        size = len(token)
        follows, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        follows[ends - 1] = -1
        before[ends[:-1]] = -1
        # For each position, the rank of the token that it makes with the next one.
        rank = np.full(size + 1, _NEVER)
        inside = np.flatnonzero(follows >= 0)
        rank[inside] = self._rank(token[inside], token[follows[inside]])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def post(positions: np.ndarray) -> None:
            ranks = rank[positions]
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
                if lo < hi and (r := int(ranks[lo])) < _NEVER:
                    if r not in index:
                        index[r] = []
                        heapq.heappush(queue, r)
                    index[r].append(positions[lo:hi])

        post(inside)
        while queue:
            r = heapq.heappop(queue)
            at = np.concatenate(index.pop(r))
            at = _distinct(at[rank[at] == r])  # others have lost a side to an earlier merge
            if not len(at):
                continue
            # Of pairs that overlap, as in a run of one letter, every second is merged.
            step = np.arange(len(at))
            starts = np.concatenate([[True], follows[at[:-1]] != at[1:]])
            at = at[(step - np.maximum.accumulate(np.where(starts, step, 0))) % 2 == 0]
            gone = follows[at]
            after = follows[gone]
            token[at], token[gone], rank[gone] = r, -1, _NEVER
            follows[at] = after
            more = after >= 0
            before[after[more]] = at[more]
            rank[at] = _NEVER
            left = before[at]
            changed = _distinct(np.concatenate([at[more], left[left >= 0]]))
            rank[changed] = self._rank(token[changed], token[follows[changed]])
            post(changed)
        kept = np.flatnonzero(token >= 0)
        return token[kept].astype(np.uint32), np.searchsorted(kept, ends)

    def _encode_words(self, texts: list[str]) -> Iterator[np.ndarray]:
        words = [self._words.findall(t) for t in texts]
        coded = pa.array([w for own in words for w in own], pa.string()).dictionary_encode()
        ids, ends = self.merge([w.encode() for w in coded.dictionary.to_pylist()])
        starts, lengths = np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0)
        numbers = coded.indices.to_numpy()
        for own in np.split(numbers, np.cumsum([len(w) for w in words[:-1]], dtype=int)) if words else ():
            yield gather(ids, starts[own], lengths[own])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none may be null."""
        return self._encoder.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _coder(ranks_dir: str | None) -> ByteBpe:
    return ByteBpe(read_ranks(os.path.join(ranks_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def encode_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", ranks_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``tokens`` of every row, from its whole text.

    Null and empty texts have an empty list; repeated rows repeat; other columns
    are not read.  ``ranks_dir`` defaults to the environment variable TOKENIZER_DIR."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_dir)
        for part, ids in _encoded_parts(coder, batches):
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], tokens], ["doc_id", "tokens"])

    return _rows(docs, doc_id, text).mapInArrow(encoded, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, ranks_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``tokens``; bytes that are not UTF-8 become U+FFFD."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_dir)
        for batch in batches:
            texts = [coder.decode(np.asarray(ids, np.uint32)).decode(errors="replace") for ids in batch["tokens"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(decoded, "doc_id long, text string")


def round_trip(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", ranks_dir: str | None = None) -> DataFrame:
    """Encode each whole text and decode its ids again, in one pass.

    Per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded bytes).  Null counts as empty."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_dir)
        for part, ids in _encoded_parts(coder, batches):
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x.astype("<u4", copy=False)).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(coder.decode(x)).hexdigest() for x in ids], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return _rows(docs, doc_id, text).mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    expect_texts(docs)
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))


def _encoded_parts(coder: ByteBpe, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for lo, hi in in_blocks(pc.binary_length(batch["text"]).to_pylist(), _BATCH_BYTES):
            part = batch.slice(lo, hi - lo)
            yield part, list(coder.encode(part["text"]))


def document_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return round_trip(read_table(spark, source_dir, "documents"))

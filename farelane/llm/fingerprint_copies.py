"""Group documents whose SimHash fingerprints differ in at most three of 64 bits.

A fingerprint is cut into six blocks.  However three wrong bits fall, one of ten
ways to pick two pairs of blocks (PAIRS) leaves the one pair without an error and
the other with one at most.  The pair without errors is a key as it is.  The other
is read as a word of the binary Golay code, in which every word of 23 bits is
within three bits of exactly one codeword.  Words that differ in one bit mostly
have the same nearest codeword; where they don't, each is three or four bits away
from that of the other.  So a word of even weight is keyed by its nearest codeword
and one of odd weight by all within four bits, up to six, and any two words one
bit apart meet.

Fingerprints with a key in common are candidates.  They are not compared in
pairs: a search starts at one, takes all that are near enough out of the rest,
and goes on from those, so a dense cluster is used up after a few looks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.work_tables import broadcast_if_small, saved
from farelane.operators.components import component_roots
from farelane.sources.tables import read_table

SHINGLE_WORDS = 3
#: Linked fingerprints differ in at most this many bits.
DISTANCE = 3
HASH_SEED = 42

#: First bit and width of each block, from the lowest bit on.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: The pair of blocks that may hold one error, and the pair that holds none.
PAIRS = (
    ((1, 4), (0, 5)), ((0, 3), (2, 4)), ((2, 3), (1, 5)), ((2, 4), (0, 3)), ((1, 5), (2, 4)),
    ((1, 5), (0, 3)), ((1, 3), (4, 5)), ((0, 3), (1, 4)), ((1, 5), (2, 3)), ((1, 5), (0, 2)),
)

#: The generator of the cyclic Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS = 23, 11

#: Fingerprints with a common key that one task looks at together; larger buckets are dealt into parts.
BUCKET = 8_192
_SHINGLES = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """The 64-bit SimHash of a text in UTF-8 over its shingles, repeats included; 0 without words.

    A-Z count as lower case and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(SHINGLE_WORDS, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, ends = [0, *ends], ends[width - 1 :]
    counts = np.zeros(64, np.int64)
    for lo in range(0, len(ends), _SHINGLES):
        spans = zip(starts[lo : lo + _SHINGLES], ends[lo : lo + _SHINGLES], strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(line[a : b - 1], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame) -> DataFrame:
    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py()) for text in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    return docs.mapInArrow(printed, "doc_id long, print long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """What is left of each word after division by the code's generator; 0 for codewords."""
    for shift in range(WORD_BITS - CHECK_BITS - 1, -1, -1):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (GENERATOR << shift)
    return words


@cache
def _errors() -> np.ndarray:
    """For each remainder, up to six patterns of errors that lead from a word to a codeword.

    The first has at most three bits; where it has three, the others are all that
    have four.  Missing ones are -1."""
    light = np.array([sum(1 << k for k in bits) for n in range(4) for bits in combinations(range(WORD_BITS), n)])
    messages = np.arange(1 << (WORD_BITS - CHECK_BITS)) << CHECK_BITS
    codewords = messages ^ _remainder(messages)
    sevens = codewords[np.bitwise_count(codewords) == 7]
    table = np.full((1 << CHECK_BITS, 6), -1)
    table[_remainder(light), 0] = light
    for pattern in light[np.bitwise_count(light) == 3]:
        table[_remainder(pattern), 1:] = pattern ^ sevens[sevens & pattern == pattern]
    return table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Up to six numbers of codewords for each word, so that equal words and those one bit apart share one; -1 elsewhere."""
    errors = _errors()[_remainder(words)].copy()
    errors[np.bitwise_count(words) % 2 == 0, 1:] = -1
    return np.where(errors >= 0, (words[:, None] ^ errors) >> CHECK_BITS, -1)


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints, and which row each belongs to.

    Fingerprints that differ in up to DISTANCE bits have a key in common."""
    blocks = [((prints >> np.uint64(lo)) & np.uint64((1 << n) - 1)).astype(np.int64) for lo, n in BLOCKS]

    def joined(pair: tuple[int, int]) -> np.ndarray:
        return (blocks[pair[0]] << BLOCKS[pair[1]][1]) | blocks[pair[1]]

    keys, rows = [], []
    for k, (tolerant, exact) in enumerate(PAIRS):
        codewords = near_codewords(joined(tolerant))
        row, column = np.nonzero(codewords >= 0)
        keys.append((k << 34 | joined(exact)[row] << 12) | codewords[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _posted(prints: DataFrame) -> DataFrame:
    """``key, print`` for every key of every fingerprint."""

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy()
            keys, rows = bucket_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "print"])

    return prints.select("print").mapInArrow(posted, "key long, print long")


def _near(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= DISTANCE


def tied(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.int64]]:
    """Links that connect all of ``prints`` that chains of near ones connect: some, and the one they are near to."""
    while len(prints):
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            own = reached.pop()
            near = _near(prints, own)
            if near.any():
                yield prints[near], own
                reached.extend(prints[near])
                prints = prints[~near]


def _bucket_links(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Links (2 x n) within runs of equal ``keys``."""
    start = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
    starts = np.flatnonzero(start)
    lead = prints[starts][np.cumsum(start) - 1]
    near = ~start & _near(prints, lead)
    links = [np.stack([prints[near], lead[near]])]
    # What is near to the first of its bucket needs no search.
    open_buckets = np.flatnonzero(np.add.reduceat(~start & ~near, starts))
    ends = np.append(starts[1:], len(prints))
    for k in open_buckets.tolist():
        for some, own in tied(prints[starts[k] : ends[k]]):
            links.append(np.stack([some, np.full(len(some), own)]))
    return np.concatenate(links, axis=1)


def _by_bucket(rows: DataFrame, bucket: list[str], values: list[str], linked: Callable[..., np.ndarray]) -> DataFrame:
    """Distinct links ``a, b`` that ``linked`` finds in whole buckets of ``rows``."""
    columns = [*bucket, *values]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, len(columns)), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([batch[c].to_numpy() for c in columns], axis=1)])
            if not len(held):
                continue
            # The last bucket may go on in the next batch.
            last = (held[:, : len(bucket)] == held[-1, : len(bucket)]).all(axis=1)
            cut = len(held) if batch is None else int(np.argmax(last))
            whole, held = held[:cut], held[cut:]
            if len(whole):
                a, b = linked(whole[:, : len(bucket)], *whole[:, len(bucket) :].T.copy())
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.select(*columns).repartition(*bucket).sortWithinPartitions(*columns).mapInArrow(found, "a long, b long").distinct()


def _parts(rows: str) -> Column:
    return F.ceil(F.col(rows) / BUCKET).cast("int")


def _place(*columns: str, of: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.col(of)).cast("int")


def _links_across(posted: DataFrame, full: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between fingerprints that share a ``full`` bucket and that ``roots`` does not connect.

    Most of a full bucket is one cluster, which is known by now.  Only what is not in
    its largest one is compared with every part of the bucket."""
    members = posted.join(broadcast_if_small(full), "key").join(roots.withColumnRenamed("node", "print"), "print", "left")
    members = members.withColumn("root", F.coalesce("root", "print"))
    clusters = members.groupBy("key", "root").count().groupBy("key")
    clusters = clusters.agg(F.max_by("root", "count").alias("main"), (F.sum("count") - F.max("count")).alias("others"))
    mixed = saved(clusters.filter("others > 0").withColumn("sides", _parts("others")), "mixed-buckets")
    rows = members.join(broadcast_if_small(mixed), "key").withColumns({"part": _place("key", "print", of="parts"), "side": _place("print", of="sides")})
    every = rows.withColumn("side", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))).withColumn("other", F.lit(0))
    others = rows.filter("root != main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("other", F.lit(1))
    return _by_bucket(every.unionByName(others), ["key", "part", "side"], ["other", "print", "root"], _cluster_links)


def _cluster_links(keys: np.ndarray, other: np.ndarray, prints: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Links between clusters: each row marked ``other`` is compared with the unmarked ones of its bucket."""
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    links = [np.empty((2, 0), np.int64)]
    for lo, hi in zip(starts, np.append(starts[1:], len(keys)), strict=True):
        split = lo + int(np.searchsorted(other[lo:hi], 1))
        for row in range(split, hi):
            near = np.unique(roots[lo:split][_near(prints[lo:split], prints[row])])
            near = near[near != roots[row]]
            links.append(np.stack([near, np.full(len(near), roots[row])]))
    return np.concatenate(links, axis=1)


def _clusters(prints: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every fingerprint that chains of near ones connect with a smaller one."""
    posted = _posted(prints)
    full = posted.groupBy("key").count().filter(F.col("count") > BUCKET).select("key", _parts("count").alias("parts"))
    full = saved(full, "full-buckets")
    dealt = posted.join(broadcast_if_small(full), "key", "left").fillna(1, ["parts"])
    dealt = dealt.withColumn("part", _place("key", "print", of="parts"))
    links = saved(_by_bucket(dealt, ["key", "part"], ["print"], _bucket_links), "fingerprint-links")
    roots = component_roots(links)
    if full.isEmpty():
        return roots
    more = saved(_links_across(posted, full, roots), "cluster-links")
    return roots if more.isEmpty() else component_roots(links.unionByName(more))


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Texts are linked
    if their fingerprints differ in at most DISTANCE bits; ``component_id`` is the
    smallest id that links connect a row with.  Texts without words (null, empty,
    blank) have fingerprint zero and are linked like any other.  A row without an id
    gets its component's, which is null if no row there has one."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = saved(_fingerprints(texts), "fingerprints")
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("rows")), "distinct-fingerprints")
    rooted = prints.join(_clusters(prints).withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    # Most fingerprints stand alone and need no entry.
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.sum("rows").alias("rows")).filter("rows > 1").drop("rows")
    named = saved(rooted.join(names, "root").select("print", "component_id"), "fingerprint-groups")
    found = rows.join(broadcast_if_small(named), "print", "left")
    shown = F.lpad(F.lower(F.hex("print")), 16, "0")
    return found.select("doc_id", shown.alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the group that it belongs to."""
    return fingerprint_groups(read_table(spark, source_dir, "documents"))

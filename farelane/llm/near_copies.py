"""Group documents that share most of their five-word shingles.

A text's set of shingles is summed up by 16 MinHash coordinates.  Each value of
a coordinate is a posting list of the texts that have it, and two similar texts
meet in many lists.  Pairs count if they meet in at least MATCHES of them, which
needs no look at every list: a text is posted only under its rarest values, as
two texts with so many lists in common share one of those (prefix), and the
longest lists are left to the count (skip).

Groups of thousands of similar texts would still give millions of pairs.  So a
first round compares each text with a bounded number of others in a list, takes
the best partner, and links those whose full sets confirm it.  A second round
takes every pair between texts that are not connected yet, and only those: the
texts of a large group meet the few strangers in a list, not each other.  Texts
with equal sets are one text throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.pieces import in_blocks
from farelane.llm.work_tables import broadcast_if_small, expect_texts, saved
from farelane.operators.components import component_roots
from farelane.sources.tables import read_table

SHINGLE_WORDS = 5
#: Linked texts have at least this percentage of their joint shingles in common.
SIMILAR_PERCENT = 75

#: Coordinates with posting lists, and how many two texts must share.  Texts at
#: the limit of similarity share fewer with a probability of 0.00004.
COORDINATES, MATCHES = 16, 5
#: Further coordinates that only estimate similarity, and how many must agree
#: (0.00003 of the pairs at the limit have fewer).
SKETCH, SKETCH_MATCHES = 128, 76
#: Texts of a posting list that are compared at once; longer lists are dealt into blocks.
BLOCK = 1_000
#: How often a long list is dealt in the first round.  Each time others meet, so
#: that a group of similar texts grows together across blocks.
DEALS = 2

_BATCH_BYTES = 3 << 20
_PAIRS = 1 << 17
_RANDOM = np.random.default_rng(20)
_POST_FACTORS = _RANDOM.integers(1, 1 << 63, (COORDINATES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_POST_MASKS = _RANDOM.integers(0, 1 << 63, (COORDINATES, 1), np.uint64)
_SKETCH_FACTORS = _RANDOM.integers(0, 1 << 31, (SKETCH, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCH_MASKS = _RANDOM.integers(0, 1 << 32, (SKETCH, 1), np.uint32)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles.

    A-Z count as lower case, words end at ASCII white space.  A text of fewer
    than five words is one shingle, one without words has none."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    of_word = hashes[coded.indices.to_numpy()]
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    rolled = np.zeros(max(len(of_word) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * _FACTOR + of_word[k : k + len(rolled)]
    rolled = _mixed(rolled)
    empty = (pc.binary_length(texts).to_numpy() == 0).tolist()
    sets = []
    for lo, hi, none in zip(ends[:-1].tolist(), ends[1:].tolist(), empty, strict=True):
        if none:
            sets.append(np.empty(0, np.uint64))
        elif hi - lo < SHINGLE_WORDS:
            whole = xxhash.xxh64_intdigest(of_word[lo:hi].tobytes())
            sets.append(np.array([whole], np.uint64))
        else:
            own = np.sort(rolled[lo : hi - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
    return sets


def _signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Keys of the posting lists, and the estimating coordinates at 16 bits each."""
    lists = ((shingles ^ _POST_MASKS) * _POST_FACTORS).min(axis=1) ^ _POST_MASKS[:, 0]
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    sketch = ((short ^ _SKETCH_MASKS) * _SKETCH_FACTORS).min(axis=1)
    return lists, (sketch ^ (sketch >> np.uint32(16))).astype(np.uint16).tobytes()


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for lo, hi in in_blocks(pc.binary_length(batch["text"]).to_pylist(), _BATCH_BYTES):
            part = batch.slice(lo, hi - lo)
            yield part, shingle_sets(part["text"])


def _longs(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in arrays])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))


def _set_id(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signed(rows: DataFrame) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _in_parts(batches):
            signatures = [_signature(s) if len(s) else (np.empty(0, np.uint64), b"") for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary()),
                    _longs([lists for lists, _ in signatures]),
                    pa.array([sketch for _, sketch in signatures], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "lists", "sketch"],
            )

    return rows.mapInArrow(signed, "doc_id long, n_shingles long, set_id binary, lists array<long>, sketch binary")


def _posted(texts: DataFrame) -> DataFrame:
    """A row for each text and posting list that it is looked up in.

    ``sizes`` are the lengths of its 16 lists.  Lists of one text are of no use;
    of the others, a text needs all but the MATCHES - 1 longest."""
    entries = texts.select("node", F.posexplode("lists").alias("k", "list"))
    sizes = entries.groupBy("list").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = entries.join(broadcast_if_small(saved(sizes, "posting-lists")), "list")
    # At most 16 entries per text.
    ranked = shared.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("size", "list", "k"))).alias("_shared"))
    ranked = ranked.filter(F.size("_shared") >= MATCHES)
    size_of = F.transform(
        F.sequence(F.lit(0), F.lit(COORDINATES - 1)),
        lambda k: F.coalesce(F.get(F.filter("_shared", lambda s: s["k"] == k), F.lit(0))["size"], F.lit(1)),
    )
    prefix = F.slice("_shared", 1, F.size("_shared") - (MATCHES - 1))
    posted = ranked.join(texts, "node").select(
        "node", "n_shingles", "lists", "sketch", size_of.alias("sizes"), F.explode(prefix).alias("_entry")
    )
    return posted.select(F.col("_entry.list").alias("list"), F.col("_entry.size").alias("size"), "node", "n_shingles", "lists", "sizes", "sketch")


def _pairs_with_earlier(first: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of each row with the ``count`` rows from ``first`` on, a bounded number at a time."""
    for lo, hi in in_blocks(count.tolist(), _PAIRS):
        n = count[lo:hi]
        start = np.repeat(first[lo:hi] - np.cumsum(n) + n, n)
        yield np.repeat(np.arange(lo, hi), n), start + np.arange(len(start))


#: What a comparison of posting lists gives: pairs of nodes, or members of lists.
_PAIR, _MEMBER = "a long, b long", "list long, node long"


def _best_pairs(table: pa.Table, later: np.ndarray, earlier: np.ndarray, agree: np.ndarray) -> list[np.ndarray]:
    """Each text with the most similar of those before it in the list."""
    if len(later):
        order = np.lexsort((-agree, later))
        chosen = order[np.concatenate([[True], later[order][1:] != later[order][:-1]])]
        later, earlier = later[chosen], earlier[chosen]
    node = table["node"].to_numpy()
    return [node[later], node[earlier]]


def _members(table: pa.Table, later: np.ndarray, earlier: np.ndarray, agree: np.ndarray) -> list[np.ndarray]:
    """Every text of a pair, with the list."""
    rows = np.unique(np.concatenate([later, earlier]))
    return [table["list"].to_numpy()[rows], table["node"].to_numpy()[rows]]


def _true_links(table: pa.Table, later: np.ndarray, earlier: np.ndarray, agree: np.ndarray) -> list[np.ndarray]:
    """The pairs whose full sets of shingles are similar enough."""
    sets = table["shingles"].combine_chunks()
    ends, values = sets.offsets.to_numpy(), sets.values.to_numpy()
    links = []
    for a, b in zip(later.tolist(), earlier.tolist(), strict=True):
        both = np.sort(np.concatenate([values[ends[a] : ends[a + 1]], values[ends[b] : ends[b + 1]]]))
        common = int((both[1:] == both[:-1]).sum())
        if common * 100 >= (len(both) - common) * SIMILAR_PERCENT:
            links.append((a, b))
    node = table["node"].to_numpy()
    return [node[[link[k] for link in links]] if links else node[:0] for k in range(2)]


def _dealt_at_random(posted: DataFrame) -> DataFrame:
    """The rows of each list in blocks ``_i``, long lists DEALS times over.

    A text meets at most about DEALS * BLOCK others of a list, however long it is."""
    blocks = F.ceil(F.col("size") / BLOCK)
    deals = F.when(blocks > 1, F.sequence(F.lit(0), F.lit(DEALS - 1))).otherwise(F.array(F.lit(0)))
    dealt = posted.withColumn("_deal", F.explode(deals))
    block = F.col("_deal") * blocks + F.pmod(F.xxhash64("node", "_deal"), blocks)
    return dealt.select("*", block.alias("_i"), block.alias("_j"), block.alias("_own")).drop("_deal")


def _mixed_lists(rooted: DataFrame) -> DataFrame:
    """Lists with more than one ``root``, and the number of blocks that each is dealt into.

    In a long list the texts of the largest component have ``_inner`` blocks of
    their own; all others go to ``_outer`` blocks."""
    of_root = rooted.groupBy("list", "root").agg(F.count(F.lit(1)).alias("_n"))
    lists = of_root.groupBy("list").agg(F.max(F.struct("_n", "root")).alias("_top"), F.sum("_n").alias("_all"), F.count(F.lit(1)).alias("_roots"))
    long = F.col("_all") > BLOCK
    inner = F.when(long, F.col("_top._n")).otherwise(0)
    return lists.filter("_roots > 1").select(
        "list",
        F.when(long, F.col("_top.root")).alias("_largest"),
        F.ceil(inner / BLOCK).alias("_inner"),
        F.ceil((F.col("_all") - inner) / BLOCK).alias("_outer"),
    )


def _dealt_across(rooted: DataFrame, lists: DataFrame) -> DataFrame:
    """The rows of the given mixed lists in cells ``_i``, ``_j``, so that any two with another ``root`` meet in one.

    The blocks of a list's largest component meet only those of the others: with
    few others, every row is copied a few times, whatever the length of the list."""
    rows = rooted.join(lists, "list")
    inside = F.coalesce(F.col("root") == F.col("_largest"), F.lit(False))
    node, others = F.xxhash64("node"), F.when(inside, F.col("_outer")).otherwise(F.col("_outer") + F.col("_inner"))
    rows = rows.select(
        *rooted.columns,
        F.when(inside, F.col("_outer") + F.pmod(node, F.col("_inner"))).otherwise(F.pmod(node, F.col("_outer"))).alias("_own"),
        F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("_other"),
    )
    return rows.select("*", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j")).drop("_other")


def _compared(dealt: DataFrame, result: Callable[..., list[np.ndarray]], schema: str) -> DataFrame:
    """Distinct rows that ``result`` makes of the similar pairs within each dealt block of a list.

    A column ``root`` names the components found so far; pairs within one are left out."""
    key = ["list", "_i", "_j"]
    runs = [*key, "root"] if "root" in dealt.columns else key
    ordered = dealt.repartition(*key).sortWithinPartitions(*runs, "node")
    names = [c.split()[0] for c in schema.split(", ")]

    def starts(table: pa.Table, columns: list[str]) -> np.ndarray:
        """For each row, the first one with the same values."""
        values = np.stack([table[c].to_numpy() for c in columns])
        new = np.concatenate([[True], (values[:, 1:] != values[:, :-1]).any(axis=0)])
        return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, key):
            first = starts(table, key)
            until = starts(table, runs) if runs != key else np.arange(len(first))
            columns = result(table, *_similar(table, first, until - first))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return ordered.mapInArrow(compared, schema).distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Tables of the same rows that never end within a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, bool)
        for c in key:
            values = batch[c].to_numpy()
            last &= values == values[-1]
        cut = int(np.argmin(last[::-1])) if not last.all() else batch.num_rows
        start = batch.num_rows - cut
        if held and any(held[-1][c][-1] != batch[c][0] for c in key):
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks()
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _similar(table: pa.Table, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a row with one of the ``count`` from ``first`` on that meet the
    thresholds, and how many sketch coordinates agree."""
    column = {c: table[c].to_numpy() for c in ("list", "_i", "_j", "_own", "size", "n_shingles")}
    lists, sizes = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]).reshape(-1, COORDINATES) for name in ("lists", "sizes"))
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, SKETCH)
    # A pair counts in the shortest list that it shares, and so only once.
    own_size, own_list = column["size"][:, None], column["list"][:, None]
    before = (sizes < own_size) | ((sizes == own_size) & (lists < own_list))
    found = []
    for later, earlier in _pairs_with_earlier(first, count):
        n, m = column["n_shingles"][later], column["n_shingles"][earlier]
        fits = 100 * np.minimum(n, m) >= SIMILAR_PERCENT * np.maximum(n, m)
        across = column["_i"][later] != column["_j"][later]
        fits &= ~across | (column["_own"][later] != column["_own"][earlier])
        later, earlier = later[fits], earlier[fits]
        same = lists[later] == lists[earlier]
        fits = (same.sum(axis=1) >= MATCHES) & ~(same & before[later]).any(axis=1)
        later, earlier = later[fits], earlier[fits]
        for k in range(0, len(later), _PAIRS // 8):
            a, b = later[k : k + _PAIRS // 8], earlier[k : k + _PAIRS // 8]
            agree = (sketch[a] == sketch[b]).sum(axis=1)
            near = agree >= SKETCH_MATCHES
            found.append((a[near], b[near], agree[near]))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(3))


def _full_sets(nodes: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the given nodes; only their texts are read again."""
    wanted = saved(texts.join(nodes, "node", "left_semi").select("node", "doc_id", "set_id"), "candidates")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _in_parts(batches):
            sets = [s for s in sets if len(s)]
            if sets:
                yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.binary()), _longs(sets)], ["set_id", "shingles"])

    again = rows.join(broadcast_if_small(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
    sets = again.mapInArrow(read, "set_id binary, shingles array<long>").join(wanted.select("set_id", "node"), "set_id")
    return saved(sets.select("node", "shingles").dropDuplicates(["node"]), "shingle-sets")


def _best_links(posted: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Links between texts and their best partners, confirmed on the full sets."""
    pairs = saved(_compared(_dealt_at_random(posted), _best_pairs, _PAIR), "best-pairs")
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), texts, rows)
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("_x")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("_y")), "b")
    common = F.size(F.array_intersect("_x", "_y"))
    similar = common * 100 >= (F.size("_x") + F.size("_y") - common) * SIMILAR_PERCENT
    return saved(both.filter(similar).select("a", "b"), "links")


def _other_links(posted: DataFrame, roots: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Links between texts that ``roots`` does not connect.

    Their pairs can be many and few of them hold, so they are confirmed where
    they are found, in lists that carry the sets of the texts in question."""
    rooted = posted.join(broadcast_if_small(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    lists = broadcast_if_small(saved(_mixed_lists(rooted), "mixed-lists"))
    members = saved(_compared(_dealt_across(rooted, lists), _members, _MEMBER), "list-members")
    sets = _full_sets(members.select("node").distinct(), texts, rows)
    members = rooted.join(members, ["list", "node"], "left_semi")
    return saved(_compared(_dealt_across(members, lists).join(sets, "node"), _true_links, _PAIR), "other-links")


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Texts are linked if they share at least SIMILAR_PERCENT of their shingles; a
    component is what links connect, and its smallest ``doc_id`` names it and
    stays.  Null, empty and blank texts have no shingles and stand alone.  Rows
    without an id are never linked.  Rows that repeat an id are all kept or all
    dropped.  Other columns are not read."""
    expect_texts(docs)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    signed = saved(_signed(rows).withColumn("row", F.monotonically_increasing_id()), "signatures")

    # One text stands for all with its set of shingles.
    sets = signed.filter("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
    sets = saved(sets.agg(F.min("row").alias("node"), F.min("doc_id").alias("_least"), F.count(F.lit(1)).alias("_n")), "shingle-set-ids")
    texts = signed.withColumnRenamed("row", "node").join(sets.select("node"), "node", "left_semi")
    texts = saved(texts, "distinct-texts")
    posted = saved(_posted(texts), "postings")

    links = _best_links(posted, texts, rows)
    roots = component_roots(links)
    more = _other_links(posted, roots, texts, rows)
    if not more.isEmpty():
        roots = component_roots(links.unionByName(more))

    # Name each component by its smallest document; most texts are alone and need no entry.
    named = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("_least").alias("component_id"), F.sum("_n").alias("_n")).filter("_n > 1")
    named = saved(named.join(names.drop("_n"), "root").select("set_id", "component_id"), "components")
    result = signed.join(broadcast_if_small(named), "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`near_copy_groups` keeps, with all their columns."""
    dropped = saved(near_copy_groups(docs, doc_id, text).filter("NOT kept").select(F.col("doc_id").alias(doc_id)).distinct(), "near-copies")
    return docs.join(broadcast_if_small(dropped), doc_id, "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(read_table(spark, source_dir, "documents"))

"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Each document is a leaf.  The leaves of a source, in order of ``doc_id``, form a
tree in which every three neighbours have one parent; the roots of the sources
form the top tree in the same way.  Whoever knows the root can check a document
with the siblings on its way up, without the rest of the dataset.

A leaf's place in its tree, written in base three, says where it hangs.  The
leaves are dealt into blocks of neighbours, and within a block the digits are
grouped away one after the other, from the last to the first: each step nests
up to three structs in their parent's, so that a block ends as one row which
holds its whole subtree.  The blocks' roots are the leaves of the next tier.
Once the root is known, one transform per block carries the siblings down to
the leaves and ``explode`` turns them into rows; only blocks, never documents,
are joined with what lies above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.work_tables import broadcast_if_small, saved
from farelane.operators.ordinal import number_in_order
from farelane.sources.tables import read_table

#: Nodes that share a parent.
ARITY = 3
#: Levels of a tree within a block; a block holds up to ARITY ** LEVELS leaves.
LEVELS = 6

#: What a document's leaf vouches for, in order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF_TYPE = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' texts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: list[Column]) -> Column:
    """The digest of a document: each value with its length in bytes before it, null as ``-``."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return digest(*fields)


def _joined(kids: Column) -> Column:
    return F.array_join(F.transform(kids, lambda kid: kid["node"]["hash"]), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """A row per tree and block: ``tree, place, leaves, size, hash, kids``.

    ``nodes`` has ``tree``, ``place`` (from 0), ``size`` (nodes in the tree), ``hash`` and
    ``item``, which is carried along.  ``leaves`` repeats their ``size``; the new one counts
    the tree's blocks."""
    digits = [F.expr(f"place DIV {ARITY**k} % {ARITY}").alias(f"digit{k}") for k in range(LEVELS)]
    block = F.expr(f"place DIV {ARITY**LEVELS}").alias("block")
    rows = nodes.select("tree", block, "size", *digits, F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for k in range(LEVELS):
        rest = ["tree", "block", "size", *[f"digit{j}" for j in range(k + 1, LEVELS)]]
        kids = F.array_sort(F.collect_list(F.struct(F.col(f"digit{k}").alias("digit"), "node")))
        grouped = rows.groupBy(*rest).agg(kids.alias("kids"))
        # A node that is the last one left in its tree gets no parent.
        own = F.when(F.col("size") > ARITY**k, digest(_joined(F.col("kids")))).otherwise(F.col("kids")[0]["node"]["hash"])
        rows = grouped.select(*rest, F.struct(own.alias("hash"), "kids").alias("node"))
    size = F.expr(f"(size + {ARITY**LEVELS - 1}) DIV {ARITY**LEVELS}").alias("blocks")
    rows = rows.select("tree", F.col("block").alias("place"), F.col("size").alias("leaves"), size, "node.*")
    return rows.withColumnRenamed("blocks", "size")


def _leaves(kids: Column, level: int, leaves: Column, above: Column) -> Column:
    """The leaves below a node, each with its siblings' digests from the leaf upwards."""

    def down(kid: Column, place: Column) -> Column:
        before, after = F.slice(kids, F.lit(1), place), F.slice(kids, place + 2, F.lit(ARITY))
        step = F.array(F.struct(_joined(before).alias("before"), _joined(after).alias("after")))
        path = F.concat(F.when(leaves > ARITY**level, step).otherwise(F.array().cast(PROOF_TYPE)), above)
        if level == 0:
            return F.array(F.struct(kid["node"]["hash"].alias("leaf"), kid["node"]["item"].alias("item"), path.alias("proof")))
        return _leaves(kid["node"]["kids"], level - 1, leaves, path)

    return F.flatten(F.transform(kids, down))


def _proven(nodes: DataFrame, top: bool = False) -> DataFrame:
    """``leaf, item, proof, subroot, root`` of every node of all trees.

    The roots of the trees are the leaves of the ``top`` tree, ordered by the trees' names."""
    blocks = saved(_blocks(nodes), "manifest-blocks")
    if not blocks.filter("size > 1").isEmpty():
        higher = _proven(blocks.select("tree", "place", "size", "hash", F.struct("tree", "place").alias("item")), top)
        above = higher.select("item.*", "proof", "subroot", "root")
    elif not top:
        trees = number_in_order(blocks.select("tree", "hash"), ["tree"], "n")
        roots = trees.select(
            F.lit(None).cast("string").alias("tree"), (F.col("n") - 1).alias("place"), F.lit(blocks.count()).cast("long").alias("size"),
            "hash", F.struct("tree").alias("item"),
        )
        above = _proven(roots, top=True).select("item.tree", F.lit(0).alias("place"), "proof", F.col("leaf").alias("subroot"), "root")
    else:
        above = blocks.select("tree", "place", F.array().cast(PROOF_TYPE).alias("proof"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    above = broadcast_if_small(saved(above, "manifest-tops").toDF("_tree", "_place", "_above", "subroot", "root"))
    joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("place") == F.col("_place")))
    leaves = F.explode(_leaves(F.col("kids"), LEVELS - 1, F.col("leaves"), F.col("_above"))).alias("_leaf")
    return joined.select(leaves, "subroot", "root").select("_leaf.*", "subroot", "root")


def build_manifest(docs: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, leaf, proof, subroot, root`` and the columns ``carry`` of every row.

    ``docs`` has LEAF_COLUMNS; others are not read.  ``proof`` lists, from the leaf
    upwards, the digests ``before`` and ``after`` the own one among its siblings;
    :func:`folded_root` computes the root from it.  A null source is a source of
    its own and comes first.  Rows without an id come first in their source, and
    rows that share one are ordered by their digests.  An empty table has no rows
    and no root."""
    carried = {"doc_id": F.col("doc_id").cast("long"), **(carry or {})}
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"), leaf_digest([F.col(c) for c in LEAF_COLUMNS]).alias("hash"),
        F.struct(*[value.alias(name) for name, value in carried.items()]).alias("item"),
    )
    leaves = saved(leaves.withColumn("id", F.col("item.doc_id")), "manifest-leaves")
    sizes = broadcast_if_small(saved(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "manifest-sources"))
    placed = number_in_order(leaves, ["id", "hash"], "n", ["tree"], keep=lambda rows: saved(rows, "manifest-order"))
    nodes = placed.join(sizes.withColumnRenamed("tree", "_tree"), F.col("tree").eqNullSafe(F.col("_tree")))
    proven = _proven(nodes.select("tree", (F.col("n") - 1).alias("place"), "size", "hash", "item"))
    return proven.select("item.doc_id", "leaf", "proof", "subroot", "root", *[F.col("item")[name].alias(name) for name in carry or {}])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda own, step: digest(step["before"], own, step["after"]))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings on the way up, left to right on each level."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, tried on a copy in which every second document lost its line breaks.

    The copy's documents are those whose id has an even CRC-32; ``verified`` says
    whether a document, as it is in the copy, still leads to the root."""
    docs = read_table(spark, source_dir, "documents")
    altered = [F.replace("text", F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in LEAF_COLUMNS]
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = build_manifest(docs, {"copy": F.when(touched & F.col("text").contains("\n"), leaf_digest(altered))})
    folded = found.withColumn("folded_root", folded_root(F.coalesce("copy", "leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

"""Find documents with identical texts by progressive refinement.

Texts can only be equal if their lengths are, then the hashes of their first
characters, then the hashes of the whole.  Each step looks only at rows that the
one before could not tell apart; no text is ever shuffled, only lengths and
hashes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.work_tables import BROADCAST_ROWS, broadcast_if_small, saved
from farelane.sources.tables import read_table

#: Characters that the second step compares.
PREFIX_CHARS = 256


#: Bits of the filter that marks possible copies where they are too many to send to every task.
FILTER_BITS = 1 << 30


def _alike(sized: DataFrame) -> DataFrame:
    """Pairs of length and prefix hash that more than one row has."""
    lengths = saved(sized.groupBy("_bytes").count().filter("count > 1").select("_bytes"), "repeated-lengths")
    prefixes = sized.join(broadcast_if_small(lengths), "_bytes", "left_semi").groupBy("_bytes", "_prefix").count()
    return prefixes.filter("count > 1").select("_bytes", "_prefix")


def _marked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_alike``: whether another row may have the same text, by ``_bytes`` and ``_prefix``.

    Texts are marked where they are read.  Few pairs are sent there as they are; many
    as a filter of fixed size, which also marks a few texts that have no copy, but
    misses none."""
    alike = saved(_alike(rows.select("_bytes", "_prefix")), "alike-texts")
    if alike.count() <= BROADCAST_ROWS:
        known = alike.withColumn("_alike", F.lit(True))
        return rows.join(F.broadcast(known), ["_bytes", "_prefix"], "left").withColumn("_alike", F.coalesce("_alike", F.lit(False)))
    bit = F.pmod(F.xxhash64("_bytes", "_prefix"), F.lit(FILTER_BITS))
    place = F.bitmap_bit_position(bit)
    pages = alike.groupBy(F.bitmap_bucket_number(bit).alias("_page")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    placed = rows.withColumn("_page", F.bitmap_bucket_number(bit)).join(F.broadcast(saved(pages, "copy-filter")), "_page", "left")
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    alike_bit = F.getbit(byte, (place % 8).cast("int")) == 1
    return placed.withColumn("_alike", F.coalesce(alike_bit, F.lit(False))).drop("_page", "_bits")


def _grouped(marked: DataFrame, carry: list[str]) -> DataFrame:
    """The result of :func:`copy_groups` for rows with ``doc_id``, ``_hash`` (null if alone) and ``carry``."""
    hashed = saved(marked.select("doc_id", *carry, F.monotonically_increasing_id().alias("_row"), "_hash"), "text-hashes")
    groups = hashed.filter("_hash IS NOT NULL").groupBy("_hash").agg(
        F.max(F.struct("doc_id", "_row")).alias("_keep"), F.count(F.lit(1)).alias("_size")
    )
    groups = broadcast_if_small(saved(groups.filter("_size > 1"), "copy-groups"))
    alone = F.col("_size").isNull()
    return hashed.join(groups, "_hash", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("_keep.doc_id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_row") == F.col("_keep._row"))).alias("kept"),
        *carry,
    )


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """For each row ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the columns ``carry``.

    Rows with equal texts form a group; the one with the largest ``doc_id``
    stays.  Null counts as an empty text.  If a row repeats with its id, one of
    the repeats stays.  A null id loses to any other.  ``carry`` may hold none of
    the names of this result."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("_text"), *(carry or []))
    rows = rows.withColumns(
        {"_bytes": F.octet_length("_text"), "_prefix": F.xxhash64(F.substring("_text", 1, PREFIX_CHARS))}
    )
    digest = F.when(F.col("_alike"), F.unhex(F.sha2("_text", 256)))
    return _grouped(_marked(rows).select("doc_id", *(carry or []), digest.alias("_hash")), carry or [])


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`copy_groups` keeps, with all their columns, whatever their names.

    Rows with a null id are kept unless another row has their text."""
    rows = docs.select(F.struct("*").alias("_row"))
    body = F.coalesce(F.col("_row")[text], F.lit(""))
    rows = rows.withColumns({"_bytes": F.octet_length(body), "_prefix": F.xxhash64(F.substring(body, 1, PREFIX_CHARS))})
    # Only texts that may have copies are hashed whole; length and prefix tell the others apart.
    whole = F.when(F.col("_alike"), F.sha2(body, 256)).otherwise(F.concat_ws(":", "_bytes", "_prefix"))
    marked = _marked(rows).withColumn("_whole", whole).withColumn("_id", F.col("_row")[doc_id])
    hashed = marked.select(F.col("_id").alias("doc_id"), "_whole", F.when(F.col("_alike"), F.col("_whole")).alias("_hash"))
    groups = saved(_grouped(hashed, ["_whole"]).filter("group_size > 1"), "copies")
    # A group is known by its text; of it, only rows with the id that stays pass.
    keepers = groups.filter("kept").select(F.col("_whole"), F.col("doc_id").alias("_keep_id"), F.lit(True).alias("_grouped"))
    passed = marked.join(broadcast_if_small(keepers), "_whole", "left")
    passed = passed.filter(F.col("_grouped").isNull() | F.col("_id").eqNullSafe(F.col("_keep_id")))
    repeated = groups.groupBy("_whole", "doc_id", "keep_id").count().filter("count > 1 AND doc_id <=> keep_id")
    if not repeated.isEmpty():
        again = broadcast_if_small(saved(repeated.select("_whole"), "repeated-rows"))
        once = passed.join(again, "_whole", "left_semi").dropDuplicates(["_whole"])
        passed = passed.join(again, "_whole", "left_anti").unionByName(once)
    return passed.select("_row.*")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The copy group of every document, with the SHA-256 of its text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return copy_groups(docs.withColumn("text_sha256", digest), carry=["text_sha256"])

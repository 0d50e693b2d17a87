"""Deal documents into shards of near equal size by sampled splitters.

Documents are ordered by the hash of their text, then by id, so that copies lie
together.  A sample of the keys, in which a document's weight is its size, gives
quantiles that cut this order into ranges of about equal size.  A range with more
rows than one task should sort, as many short texts make it, is cut again at
quantiles of its own sample, until no range is overfull.  The exact size of each
range then says where every shard begins: a range that would overfill its shard is
cut at the document where the shard is full, and the rest goes to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.work_tables import broadcast_if_small, saved
from farelane.sources.tables import read_table

#: Expected number of sampled keys, the most that the driver receives but for chance.
SAMPLE_KEYS = 10_000
RANGES_PER_SHARD = 4
#: Most rows of a range, which one task sorts.
RANGE_ROWS = 1_000_000
#: Parts that an overfull range is cut into at once, and the expected number of keys sampled for that.
PARTS, PART_KEYS = 32, 1_024
#: Counted for each document besides its text.
ROW_BYTES = 16


def sample_splitters(keys: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Up to ``ranges - 1`` keys ``(_hash, doc_id)`` that cut ``keys`` into parts of similar size.

    A row is drawn for each multiple of ``total / SAMPLE_KEYS`` in its size, and
    once more with a chance equal to the rest, which a hash of its key decides."""
    luck = F.pmod(F.xxhash64("_hash", "doc_id"), F.lit(1 << 20)) / (1 << 20)
    drawn = keys.withColumn("_draws", F.floor(F.col("size") * SAMPLE_KEYS / max(total, 1) + luck))
    sample = sorted(drawn.filter("_draws > 0").select("_hash", F.coalesce("doc_id", F.lit(0)), "_draws").collect())
    step, seen, splitters = sum(r[2] for r in sample) / ranges, 0.0, []
    for text_hash, doc_id, draws in sample:
        if seen >= step * (len(splitters) + 1):
            splitters.append((text_hash, doc_id))
        seen += draws
    return splitters


def _range_number(splitters: list[tuple[int, int]], first: int = 0) -> str:
    """A binary search over the splitters as one SQL expression."""
    if not splitters:
        return str(first)
    middle = len(splitters) // 2
    text_hash, doc_id = splitters[middle]
    low, high = _range_number(splitters[:middle], first), _range_number(splitters[middle + 1 :], first + middle + 1)
    # Written as a difference, as the smallest bigint has no literal.
    at = f"({text_hash + 1} - 1L)" if text_hash < 0 else f"{text_hash}L"
    return f"IF(_hash < {at} OR (_hash = {at} AND coalesce(doc_id, 0) < {doc_id}), {low}, {high})"


def _range_sizes(ranged: DataFrame) -> DataFrame:
    sizes = ranged.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    return saved(sizes, "range-sizes")


def subdivide(ranged: DataFrame, most_rows: int) -> tuple[DataFrame, DataFrame]:
    """``ranged`` with its ranges cut until none has more than ``most_rows`` rows, and the size of each range.

    The numbers in ``_range`` keep the order of the keys ``(_hash, doc_id, _row)``."""
    key = F.struct("_hash", "doc_id", "_row")
    sizes = _range_sizes(ranged)
    while not (overfull := sizes.filter(F.col("_rows") > most_rows)).isEmpty():
        # A range with few rows is sampled whole, so every pass cuts it.
        drawn = F.pmod(F.xxhash64("_row", "_range"), F.lit(1 << 30)) / (1 << 30) * F.col("_rows") < PART_KEYS
        sample = ranged.join(broadcast_if_small(overfull.select("_range", "_rows")), "_range").filter(drawn)
        keys = sample.groupBy("_range").agg(F.sort_array(F.collect_list(key)).alias("_keys"))
        quantile = f"k -> _keys[CAST(k * size(_keys) DIV {PARTS} AS INT)]"
        cuts = saved(keys.select("_range", F.expr(f"transform(sequence(1, {PARTS - 1}), {quantile})").alias("_cuts")), "range-cuts")
        part = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda cut: cut <= key)))
        cut = ranged.join(broadcast_if_small(cuts), "_range", "left")
        ranged = cut.withColumn("_range", F.col("_range") * PARTS + part).drop("_cuts")
        sizes = _range_sizes(ranged)
    return ranged, sizes


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", range_rows: int = RANGE_ROWS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Shards differ in size by about one document.  Slots count from 0 in each
    shard, without gaps.  Null text counts as empty; repeated rows are placed one
    by one; other columns are not read.  One task sorts at most ``range_rows`` rows."""
    content = F.coalesce(text, F.lit(""))
    keys = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("_hash"),
        F.monotonically_increasing_id().alias("_row"),
    )
    keys = saved(keys, "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters = sample_splitters(keys, total, shards * RANGES_PER_SHARD)
    ranged, sizes = subdivide(keys.withColumn("_range", F.expr(_range_number(splitters)).cast("long")), range_rows)

    # One row per range: what lies before it.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_range",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
    )
    inside = Window.partitionBy("_range").orderBy("_hash", "doc_id", "_row").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.select(
        "*", F.sum("size").over(inside).alias("_bytes_to"), F.count(F.lit(1)).over(inside).alias("_rows_to")
    ).join(broadcast_if_small(starts), "_range")
    middle = F.col("_bytes_before") + F.col("_bytes_to") - F.col("size") / 2
    placed = placed.select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_rows_to") - 1).alias("_place"),
    )
    placed = saved(placed, "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_place") - F.col("_first")).alias("slot")
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of near equal size."""
    dealt = assign_shards(read_table(spark, source_dir, "documents"), 40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

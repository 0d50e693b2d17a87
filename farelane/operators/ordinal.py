"""Numbering rows in order within a group without gathering the group.

``row_number()`` over ``partitionBy(group)`` sends a whole group to one task.
When one group can hold a large share of all rows (one huge landed file), the
rows are instead cut into fixed-width chunks of the order key: each chunk is
counted (a map-side-combined aggregate), prefix sums over the few chunk counts
give each chunk's offset, and rows are numbered inside their chunk only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.session import broadcast_if_small, materialize

DEFAULT_CHUNK = 1 << 16

#: ``monotonically_increasing_id`` holds a row's position in its partition in this many low bits.
POSITION_BITS = 33


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    out_col: str,
    chunk: int = DEFAULT_CHUNK,
    extra: DataFrame | None = None,
    copies: bool = False,
    first: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within its group in
    ascending ``order_col`` (an integral, unique-within-group key).

    ``extra`` is an optional per-group table joined to the chunk offsets, so its
    columns reach every row through the same (group, chunk) join.  With ``copies``,
    rows may repeat, and one row of each position is kept.  ``first`` keeps the
    first rows of each group; chunks that start beyond them are never numbered."""
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    if copies:
        # Dealt by chunk, so that removing copies and numbering share one exchange.
        chunked = chunked.repartition(*group_cols, "_chunk").dropDuplicates([*group_cols, "_chunk", order_col])
    counts = chunked.groupBy(*group_cols, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if first is not None:
        offsets = offsets.filter(F.col("_offset") < first)
    if extra is not None:
        offsets = offsets.join(extra, group_cols, "left")
    joined = chunked.join(offsets, [*group_cols, "_chunk"], "inner")
    inside = Window.partitionBy(*group_cols, "_chunk").orderBy(order_col)
    numbered = joined.withColumn(out_col, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
    if first is not None:
        numbered = numbered.filter(F.col(out_col) <= first)
    return numbered.drop("_chunk", "_offset")


def number_runs(placed: DataFrame, run_cols: list[str], order_col: str, out_col: str, group_cols: list[str]) -> DataFrame:
    """Add ``out_col`` = 1-based position within its group to rows that lie in runs.

    A run (``run_cols``, part of one group) is a piece of the group whose rows have
    consecutive values of ``_place``.  Runs follow each other by ``order_col``.  Only
    their lengths are summed up, so no group is gathered.  ``placed`` is stored, and
    null is a group like any other."""
    keys = [*group_cols, *run_cols]
    runs = placed.groupBy(*keys).agg(F.min("_place").alias("_start"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_start") + 1
    offsets = materialize(runs.select(*[F.col(c).alias(f"_run_{c}") for c in keys], offset.alias("_offset")))
    same = [F.col(c).eqNullSafe(F.col(f"_run_{c}")) for c in keys]
    numbered = placed.join(broadcast_if_small(offsets), same)
    return numbered.select(*[c for c in placed.columns if c not in ("_place", *run_cols)], (F.col("_offset") + F.col("_place")).alias(out_col))


def number_in_order(
    df: DataFrame,
    order_cols: list[str],
    out_col: str,
    group_cols: list[str] | None = None,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ascending order of
    ``order_cols``, within its group if ``group_cols`` are given.

    Equals ``row_number()`` over the same order (nulls first), for any number of
    rows and any size of group: the rows are sorted by ranges of their keys, and a
    range's offset is the number of rows in those before it.  Tied rows get
    different numbers in any order.  ``keep`` stores the sorted rows once."""
    groups = list(group_cols or [])
    keys = [*groups, *order_cols]
    ranges = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = keep(ranges.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_place", POSITION_BITS))
    return number_runs(placed, ["_range"], "_range", out_col, groups)

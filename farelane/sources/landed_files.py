"""Landed CSV files as they lie in a folder: their lines, checks before a load, and scans.

A folder may hold many files of any size.  Large ones are read in several splits,
so no task reads a whole file and the order of lines has to be restored: the scan
notes each line's split and its place there, and the splits' lengths, summed up,
turn these into line numbers.  What :mod:`farelane.sources.feed_lines` does with a
table of lines then works on the folder as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.config import DROPOFF, FEED_COLUMNS, PICKUP
from farelane.functions.times import parse_feed_time
from farelane.functions.values import DECIMAL_TEXT, INFINITIES, WHOLE_TEXT, is_missing_token, to_decimal
from farelane.operators.ordinal import number_runs
from farelane.session import broadcast_if_small, materialize, setting, stored
from farelane.sources.feed_lines import (
    feed_records, field_count, fields_of, file_headers, given_text, is_blank, occurrences, text_records, typed_texts, unique_lines,
)


class UnreadableFile(ValueError):
    """Raised before a load when a landed file can't be read as CSV."""


#: Most tasks that list the folders of landed files; Spark would start one for each folder.
LISTING_TASKS = 64


def read_landed_lines(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """``file_name, line_no, line, landed_at`` for every line of the files under ``path``.

    Lines are numbered from 1, blank ones included; ``landed_at`` is the time the file
    was last written.  Names are those of the files, or, where folders such as
    ``name_column=...`` hold one file each, the folders'."""
    name = F.col(name_column).cast("string") if name_column else F.col("_metadata.file_name")
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS):
        files = spark.read.text(path)
    lines = files.select(
        name.alias("file_name"), F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
    )
    numbered = number_runs(stored(lines, "landed-lines"), ["_split"], "_split", "line_no", ["_file"])
    return numbered.select("file_name", "line_no", "line", "landed_at")


def _open_quote(line: Column) -> Column:
    """Whether a quoted field of the line never closes."""
    return occurrences(line, '"') % 2 == 1


def _judged_lines(lines: DataFrame) -> DataFrame:
    """The non-blank lines with ``fields``, those of their file's header in ``wanted``, and whether a quote stays open."""
    headers = materialize(file_headers(lines)).select("file_name", "_header_no", field_count(F.col("_header")).alias("wanted"))
    filled = lines.filter(~is_blank(F.col("line"))).join(broadcast_if_small(headers), "file_name")
    return filled.withColumns({"fields": field_count(F.col("line")), "open": _open_quote(F.col("line"))})


def check_files(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name, verdict, records, short_records, long_records``.

    A file is ``empty`` without a non-blank line, ``unreadable`` if a quoted field
    never closes on its line, and ``readable`` otherwise.  Records are the non-blank
    lines after the header; short and long ones have fewer or more fields than it.
    Only line numbers and counts are exchanged, not the text."""
    judged = _judged_lines(lines.select("file_name", "line_no", "line"))
    judged = unique_lines(judged.select("file_name", "line_no", "_header_no", "fields", "wanted", "open"))
    record = F.col("line_no") > F.col("_header_no")
    counts = judged.groupBy("file_name").agg(
        F.max("open").alias("_open"),
        F.count_if(record).alias("records"),
        F.count_if(record & (F.col("fields") < F.col("wanted"))).alias("short_records"),
        F.count_if(record & (F.col("fields") > F.col("wanted"))).alias("long_records"),
    )
    verdict = F.when(F.col("_open").isNull(), "empty").when(F.col("_open"), "unreadable").otherwise("readable")
    checked = lines.select("file_name").distinct().join(counts, "file_name", "left").withColumn("verdict", verdict)
    return checked.select("file_name", "verdict", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "short_records", "long_records")])


def damaged_records(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of every record with fewer or more fields than its file's header."""
    judged = _judged_lines(lines.select("file_name", "line_no", "line")).filter("line_no > _header_no AND fields != wanted")
    return unique_lines(judged.select("file_name", "line_no", "line"))


def require_readable(checks: DataFrame) -> None:
    """Raise :class:`UnreadableFile` with the names of the files that :func:`check_files` found unreadable."""
    unreadable = checks.filter("verdict = 'unreadable'")
    # An error lists a few names; the table of checks has them all.
    names = [r.file_name for r in unreadable.orderBy("file_name").limit(21).collect()]
    if names:
        more = ", ..." if len(names) > 20 else ""
        raise UnreadableFile(f"can't be read as CSV, a quoted field never closes: {', '.join(names[:20])}{more}")


def check_landed_files(lines: DataFrame, root: str) -> DataFrame:
    """Check files before a load: writes ``file_checks`` and ``damaged_records`` under ``root``
    and returns the checks as stored."""
    spark = lines.sparkSession
    check_files(lines).write.mode("overwrite").parquet(f"{root}/file_checks")
    damaged_records(lines).write.mode("overwrite").parquet(f"{root}/damaged_records")
    return spark.read.parquet(f"{root}/file_checks")


def load_records(lines: DataFrame, first: int | None = None) -> DataFrame:
    """The typed records of landed files of any source, with parsed times.

    Columns are found by their names in any case, so files may order them
    differently or lack some.  An unreadable file is an error before any record is
    read.  ``first`` keeps each file's first records."""
    require_readable(materialize(check_files(lines)))
    records = feed_records(lines, FEED_COLUMNS, first, ignore_case=True)
    return records.withColumns({c: parse_feed_time(c) for c in (PICKUP, DROPOFF)})


def read_first_column(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """``file_name, line_no, value``: the first field's text of every record under ``path``.

    The cheapest full read of a folder, to count its rows or to see that it can be
    read: no other field is made.  An unreadable file is an error."""
    lines = read_landed_lines(spark, path, name_column)
    require_readable(materialize(check_files(lines)))
    headers = materialize(file_headers(lines)).select("file_name", "_header_no")
    records = lines.join(broadcast_if_small(headers), "file_name").filter((F.col("line_no") > F.col("_header_no")) & ~is_blank(F.col("line")))
    return records.select("file_name", "line_no", fields_of(F.col("line"), 1)[0].alias("value"))


#: What a column's values can be, as bits: a column's type follows from those of all its values.
_WHOLE, _DECIMAL, _TIME, _TEXT = 1, 2, 4, 8


def _kind(text: Column) -> Column:
    whole = text.rlike(WHOLE_TEXT) & text.try_cast("bigint").isNotNull()
    return (
        F.when(is_missing_token(text), F.lit(None).cast("int"))
        .when(whole, _WHOLE)
        .when(text.rlike(DECIMAL_TEXT) | text.isin(*INFINITIES), _DECIMAL)
        .when(parse_feed_time(text).isNotNull(), _TIME)
        .otherwise(_TEXT)
    )


def _whole(text: Column) -> Column:
    return given_text(text).try_cast("bigint")


#: How the texts of a column are typed, by the kinds of its values; others stay text.
_TYPES = {_WHOLE: _whole, _DECIMAL: to_decimal, _WHOLE | _DECIMAL: to_decimal, _TIME: parse_feed_time}


def infer_records(lines: DataFrame) -> DataFrame:
    """``file_name, record_no`` and every column that any file's header names, typed by its values.

    A column is bigint, double or timestamp if all its values are (times in either
    spelling of the feed), else text; missing-value tokens are null and don't count.
    All types come from one aggregate.  A column that is itself named ``file_name`` or
    ``record_no`` gets ``_`` put before its name."""
    records, columns = text_records(lines)
    if not columns:
        return records.drop("_texts")
    records = stored(records, "csv-records")
    kinds = F.transform("_texts", _kind)
    seen = records.select(kinds.alias("_kinds")).agg(*[F.bit_or(F.col("_kinds")[k]) for k in range(len(columns))]).first()
    names = [f"_{c}" if c in ("file_name", "record_no") else c for c in columns]
    return typed_texts(records, names, [_TYPES.get(kinds, given_text) for kinds in seen])

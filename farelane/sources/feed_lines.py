"""Landed CSV export files, given as one row per physical line.

A landed file is the table of its lines (``file_name, line_no, line``).  The
jobs here parse those lines on the executors with Spark's CSV parser
(``from_csv``): blank lines are skipped, the first non-blank line of a file is
its header, every later non-blank line is one record, and fields bind to the
header names by position.  A file delivered twice is read once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.config import (
    DOUBLE_FEED_COLUMNS,
    FEED_COLUMNS,
    INTEGER_FEED_COLUMNS,
    DEFAULT_SAMPLE,
)
from farelane.functions.values import is_missing_token, to_decimal, to_integral
from farelane.operators.ordinal import number_within_groups
from farelane.operators.quality import with_columns_once
from farelane.session import broadcast_if_small, materialize

# Parser options: RFC 4180 quoting (a quote inside a quoted field is doubled),
# and no whitespace trimming, so field text stays as delivered.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RECORD_COLUMNS: tuple[str, ...] = ("file_name", "record_no", *FEED_COLUMNS)


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a file delivered twice is read once."""
    return lines.dropDuplicates(["file_name", "line_no"])


def is_blank(line: Column) -> Column:
    return F.trim(line) == F.lit("")


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file, the first non-blank line (the header) and its line number."""
    return (
        lines.filter(~is_blank(F.col("line")))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("_header_no"), F.min_by("line", "line_no").alias("_header"))
    )


def _field_schema(width: int) -> str:
    return ", ".join(f"f{i} string" for i in range(width))


def fields_of(text: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line as an array of texts; missing ones are null.

    The parsed line stands in the expression once, so it is parsed once and not for every field."""
    parsed = F.array(F.from_csv(text, _field_schema(width), CSV_OPTIONS))
    return F.transform(parsed, lambda row: F.array(*[row[f"f{i}"] for i in range(width)]))[0]


def header_width(headers: DataFrame) -> int:
    """Number of names in the widest header (one scalar)."""
    width = headers.agg(F.max(field_count(F.col("_header")))).first()[0]
    return max(int(width or 0), len(FEED_COLUMNS))


def given_text(raw: Column) -> Column:
    """The text itself; missing tokens are null."""
    return F.when(~is_missing_token(raw), raw)


def feed_type(name: str) -> Callable[[Column], Column]:
    """The function that types a field's text as the feed column ``name``; missing tokens become null."""
    if name in INTEGER_FEED_COLUMNS:
        return to_integral
    return to_decimal if name in DOUBLE_FEED_COLUMNS else given_text


def typed_texts(records: DataFrame, names: Sequence[str], types: Sequence[Callable[[Column], Column]]) -> DataFrame:
    """``file_name, record_no`` and the texts of :func:`text_records` as columns ``names``, typed by ``types``.

    The columns of one type are typed together, as an array.  With an expression for each
    column the method that Spark generates is too large for the JVM to compile and runs slowly."""
    alike: dict[Callable[[Column], Column], list[int]] = {}
    for k, to_type in enumerate(types):
        alike.setdefault(to_type, []).append(k)
    arrays, columns = [], {}
    for n, (to_type, places) in enumerate(alike.items()):
        arrays.append(F.transform(F.array(*[F.col("_texts")[k] for k in places]), to_type).alias(f"_typed_{n}"))
        columns |= {k: F.col(f"_typed_{n}")[at].alias(names[k]) for at, k in enumerate(places)}
    key = ("file_name", "record_no")
    return records.select(*key, *arrays).select(*key, *[columns[k] for k in range(len(names))])


def header_names(headers: DataFrame, width: int) -> Column:
    """The names of a header; a field without one is named by its position, ``_c0`` being the first."""
    given = fields_of(F.col("_header"), width)
    names = F.transform(given, lambda name, i: F.coalesce(F.nullif(name, F.lit("")), F.concat(F.lit("_c"), i.cast("string"))))
    return F.slice(names, F.lit(1), field_count(F.col("_header")))


def field_count(line: Column) -> Column:
    """Fields of a line: they split at commas outside double quotes, and an open quote lasts to the end."""
    return occurrences(F.regexp_replace(line, '"[^"]*("|$)', ""), ",") + 1


def occurrences(text: Column, char: str) -> Column:
    """How often ``char`` stands in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def text_records(
    lines: DataFrame, columns: tuple[str, ...] | None = None, first: int | None = None, ignore_case: bool = False
) -> tuple[DataFrame, tuple[str, ...]]:
    """The records of every landed file as text, and the names of their columns.

    Rows are ``file_name, record_no, _texts``, with a text for each of ``columns``;
    without them, for every name in any header, in the order of files and headers.
    A field belongs to the column that its own file's header names, with
    ``ignore_case`` in any case; a column that the file lacks is null.  ``record_no``
    numbers a file's records from 1 in line order, and ``first`` keeps its first ones.

    Headers need no removal of repeated lines, so they come from one aggregate and
    are broadcast if few; the text of the lines is exchanged once."""
    raw = lines.select("file_name", "line_no", "line")
    headers = materialize(file_headers(raw))
    width = header_width(headers)
    headers = with_columns_once(headers, {"_names": header_names(headers, width)})
    names = F.col("_names")
    if columns is None:
        # One row per distinct name.
        listed = headers.select("file_name", F.posexplode(names).alias("_at", "name")).groupBy("name").agg(F.min(F.struct("file_name", "_at")).alias("_first"))
        columns = tuple(r.name for r in listed.orderBy("_first").collect())
    wanted = [c.lower() if ignore_case else c for c in columns]
    known = F.transform(names, F.lower) if ignore_case else names
    # Per file, once: where each wanted column sits in the header (0 = absent).
    positions = headers.select("file_name", F.array(*[F.array_position(known, name).cast("int") for name in wanted]).alias("_positions"))
    starts = broadcast_if_small(headers.select("file_name", "_header_no"))
    records = raw.join(starts, "file_name").filter(
        (F.col("line_no") > F.col("_header_no")) & ~is_blank(F.col("line"))
    )
    numbered = number_within_groups(
        records.drop("_header_no"), ["file_name"], "line_no", "record_no", extra=positions, copies=True, first=first
    )
    # Once per line: as a plain column the split would be repeated for each wanted column.
    split = with_columns_once(numbered, {"_fields": fields_of(F.col("line"), width)})
    texts = F.transform("_positions", lambda at: F.when(at > 0, F.try_element_at(F.col("_fields"), at)))
    return split.select("file_name", "record_no", texts.alias("_texts")), columns


def feed_records(
    lines: DataFrame, columns: tuple[str, ...] = FEED_COLUMNS, first: int | None = None, ignore_case: bool = False
) -> DataFrame:
    """Typed records of every landed file: ``file_name, record_no`` and the feed
    columns, as :func:`text_records` binds them."""
    records, _ = text_records(lines, columns, first, ignore_case)
    return typed_texts(records, columns, [feed_type(c) for c in columns])


def file_row_counts(
    lines: DataFrame, min_rows: int = DEFAULT_SAMPLE.min_rows, max_rows: int | None = DEFAULT_SAMPLE.max_rows
) -> DataFrame:
    """Per distinct file: ``data_rows`` (non-blank lines after the header) and
    whether it lies between ``min_rows`` and ``max_rows`` (None: no upper limit).
    Only line numbers and a flag are exchanged, not the text."""
    flags = lines.select("file_name", "line_no", is_blank(F.col("line")).alias("_blank"))
    per_file = unique_lines(flags).groupBy("file_name").agg(F.count_if(~F.col("_blank")).alias("_non_blank"))
    data_rows = F.greatest(F.col("_non_blank") - 1, F.lit(0)).cast("bigint")
    passed = data_rows >= min_rows if max_rows is None else data_rows.between(min_rows, max_rows)
    return per_file.select("file_name", data_rows.alias("data_rows"), passed.alias("passed"))


def head_records(lines: DataFrame, limit: int = DEFAULT_SAMPLE.row_limit) -> DataFrame:
    """The first ``limit`` records of each file, before any cleaning."""
    return feed_records(lines, first=limit)


def gated_records(records: DataFrame, counts: DataFrame) -> DataFrame:
    """Records of the files that passed the row-count gate; failing files load nothing."""
    passing = counts.filter(F.col("passed")).select("file_name")
    return records.join(passing, "file_name", "left_semi")

"""Headered CSV files: scan with declared or inferred types, and export.

Exports keep values exact on read-back: doubles are written in their shortest
round-trip spelling, timestamps to the second, booleans as ``true``/``false``,
null as an empty field and empty text as ``""``.  Whitespace is never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions.times import parse_feed_time
from farelane.sources.landed_files import infer_records, read_landed_lines

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
}


#: Most rows of one part: text with line breaks can't be split, so a part is read by one task.
PART_ROWS = 500_000


def write_csv(df: DataFrame, path: str, part_rows: int = PART_ROWS) -> None:
    """Write ``df`` as headered CSV parts of at most ``part_rows`` rows under ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=part_rows).csv(path)


# Quoted empty fields are read as this marker and turned back into empty text,
# because the reader would otherwise make them null like unquoted empty fields.
EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV with the declared ``schema`` (columns bound by header name).

    An unquoted empty field is null; a quoted empty field (``""``) is empty text.
    Times without a zone are read in either spelling of the feed; other text there is null."""
    # Text may hold line breaks, so a file is read as a whole; an export has many.
    reader = spark.read.options(**READ_OPTIONS, enforceSchema="false", emptyValue=EMPTY_MARK, multiLine="true")
    times = {f.name for f in schema or [] if isinstance(f.dataType, T.TimestampNTZType)}
    as_text = [T.StructField(f.name, T.StringType()) if f.name in times else f for f in schema or []]
    df = reader.schema(T.StructType(as_text)).csv(path) if schema is not None else reader.csv(path)

    def restored(field: T.StructField) -> Column:
        text = F.col(field.name)
        if field.name in times:
            return parse_feed_time(text).alias(field.name)
        if isinstance(field.dataType, T.StringType):
            return F.when(text == EMPTY_MARK, F.lit("")).otherwise(text).alias(field.name)
        return text

    return df.select(*[restored(field) for field in df.schema.fields])


def read_csv_inferred(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """Read headered CSV files without a schema, each column's type inferred from its values.

    Columns are bound by each file's own header, so files may order them differently;
    see :func:`farelane.sources.landed_files.infer_records`."""
    return infer_records(read_landed_lines(spark, path, name_column)).drop("file_name", "record_no")

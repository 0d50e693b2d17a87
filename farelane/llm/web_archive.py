"""Write pages as WARC files, read them back, and find captures by URL.

Spark's text writer and reader carry the records, so archives can lie in any
file system that Spark reaches and large files are read in splits.  Every record
opens with the id of its archive, a random string that no page holds, which is
where the reader cuts.

The index has two levels.  Its entries are sorted by the URL with the host
reversed (``org,example,www)/path``) and packed into compressed blocks; a sparse
directory holds the first key of each block.  A lookup searches the directory,
opens the one or few blocks that can hold the key, and then reads only the bytes
of the wanted record.
"""

from __future__ import annotations

import bisect
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.work_tables import broadcast_if_small, new_path, saved
from farelane.sources.tables import read_table

#: Payloads of at least so many bytes are stored once.
REVISIT_BYTES = 100
#: Captures in an index block.
BLOCK_ENTRIES = 3_000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_END = "\r\n\r\n"
_RECORD = "urn:page:"
_ENTRY = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_CAPTURE = f"url_key string, {_ENTRY}, file string, offset long, length long"


class Archive(NamedTuple):
    """Where an archive's files lie, and the id that opens each of its records."""

    path: str
    archive_id: str

    @property
    def opening(self) -> str:
        return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{self.archive_id}>\r\n"


def write_archive(pages: DataFrame, path: str) -> Archive:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` under ``path``.

    Of records with equal payloads of at least REVISIT_BYTES bytes, the one with
    the smallest ``page_id`` holds the payload and the others refer to it.  Null
    html is an empty payload; a null url gives a record without one."""
    archive = Archive(path, str(uuid.uuid4()))
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"))
    rows = rows.withColumns({"_bytes": F.octet_length("html"), "_digest": F.sha2("html", 256)})
    shared = rows.filter(F.col("_bytes") >= REVISIT_BYTES).groupBy("_digest")
    shared = shared.agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    rows = rows.join(broadcast_if_small(saved(shared.drop("_n"), "shared-payloads")), "_digest", "left")

    revisit = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    body = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "html"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(archive.opening),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD}"), F.col("page_id").cast("string"), F.lit(">"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{_RECORD}"), F.col("_first").cast("string"), F.lit(">")))),
        field("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "_digest")),
        field("Payload-Length", F.col("_bytes").cast("string")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
    )
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)
    return archive


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Each record's ``page_id``, ``url``, ``payload``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to``, and its ``file``,
    ``block_start`` (of the split), ``row`` (rising within a split) and ``length`` in bytes.

    Length and digest of a response are those of the payload that was read; a
    record shorter than it says fails.  A revisit has no payload here and tells
    those of the record it refers to."""
    lines = spark.read.option("lineSep", _END + archive.opening).text(archive.path)
    opening, end = len(archive.opening), len(_END)
    # The first record of a file keeps its opening, the last one its end.
    text = F.when(F.startswith("value", F.lit(archive.opening)), F.expr(f"substring(value, {opening + 1})")).otherwise(F.col("value"))
    rows = lines.select(
        text.alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"), F.monotonically_increasing_id().alias("row"),
    )
    rows = rows.withColumn("_head", F.substring_index("value", _END, 1))
    rows = rows.withColumn("_body", F.expr(f"substring(value, length(_head) + {end + 1})"))

    def field(name: str, value: str = r"([^\r]*)") -> Column:
        found = F.regexp_extract("_head", rf"(?:^|\n){name}: {value}", 1)
        return F.when(found != "", found)

    size = field("Content-Length").cast("long")
    read = F.octet_length("_body")
    body = F.when(read == size, F.col("_body")).when(
        read == size + end, F.expr(f"left(_body, length(_body) - {end})")
    ).otherwise(F.raise_error(F.lit("a record's length is not the one it states")).cast("string"))
    rows = rows.withColumn("_whole", body)
    rows = rows.withColumn("payload", F.expr(f"substring(_whole, {len(_HTTP) + 1})"))
    response = field("WARC-Type") == "response"
    return rows.select(
        field("WARC-Record-ID", rf"<{_RECORD}([^>]*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        F.when(response, F.col("payload")).alias("payload"),
        F.when(response, F.octet_length("payload")).otherwise(field("Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(field("WARC-Payload-Digest", r"sha256:(\w+)")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", rf"<{_RECORD}([^>]*)>").cast("long").alias("refers_to"),
        "file", "block_start", "row",
        (F.octet_length("_head") + F.lit(opening + 2 * end) + size).alias("length"),
    )


def url_key(url: Column) -> Column:
    """The URL without scheme and with its host reversed: ``org,example,www)/path``; empty for null."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)", 1))


def write_index(records: DataFrame, path: str) -> None:
    """Write the index blocks of records from :func:`read_archive` under ``path``."""
    before = Window.partitionBy("file").orderBy("block_start", "row").rowsBetween(Window.unboundedPreceding, -1)
    entries = records.select(
        url_key(F.col("url")).alias("url_key"), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length",
    )

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), BLOCK_ENTRIES):
                part = frame.iloc[k : k + BLOCK_ENTRIES]
                lines = part.to_json(orient="records", lines=True, double_precision=0).encode()
                yield pd.DataFrame(
                    {"first_key": [part.url_key.iloc[0]], "last_key": [part.url_key.iloc[-1]], "block": [zlib.compress(lines)]}
                )

    ordered = entries.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    # Whole numbers stay exact in JSON as text; null ids would turn the column into floats.
    as_text = ordered.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    as_text.mapInPandas(packed, "first_key string, last_key string, block binary").write.parquet(path)


def read_captures(blocks: DataFrame) -> DataFrame:
    """The entries of index blocks, one row per capture."""
    names = [c.split()[0] for c in _CAPTURE.split(", ")]

    def unpacked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame.block:
                rows = [json.loads(line) for line in zlib.decompress(block).splitlines() if line]
                table = pd.DataFrame(rows, columns=names)
                for name in ("page_id", "refers_to"):
                    table[name] = pd.array([None if v is None else int(v) for v in table[name]], "Int64")
                yield table

    return blocks.select("block").mapInPandas(unpacked, _CAPTURE)


def find_captures(spark: SparkSession, index_path: str, url: str) -> DataFrame:
    """The captures of one URL: the sparse directory names the blocks that can hold it."""
    key = spark.range(1).select(url_key(F.lit(url))).first()[0]
    blocks = spark.read.parquet(index_path)
    directory = sorted(tuple(r) for r in blocks.select("first_key", "last_key").collect())
    low = bisect.bisect_left([last for _, last in sorted(directory, key=lambda r: r[1])], key)
    high = bisect.bisect_right([first for first, _ in directory], key)
    firsts = [first for first, _ in directory[low:high]]
    return read_captures(blocks.filter(F.col("first_key").isin(firsts))).filter(F.col("url_key") == key)


def read_record(spark: SparkSession, file: str, offset: int, length: int) -> bytes:
    """The bytes of one record, without reading the rest of its file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
    stream = place.getFileSystem(spark._jsc.hadoopConfiguration()).open(place)
    try:
        stream.seek(offset)
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()


def page_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, index the archive as read back, and list the captures."""
    archive = write_archive(read_table(spark, source_dir, "pages"), new_path(spark, "archive"))
    index_path = new_path(spark, "archive-index")
    write_index(read_archive(spark, archive), index_path)
    return read_captures(spark.read.parquet(index_path)).select(*(c.split()[0] for c in _ENTRY.split(", ")))

"""Streaming ingest of landed CSV export files (given as their lines).

Each micro-batch: drop files already processed, parse and gate the rest, write
the records of passing files and the counts of failing ones into partitions of
this batch, then add the files to the processed list.  A batch replayed after
a stop rewrites its own partitions, and a file delivered again later is
skipped, so every file is ingested exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.session import materialize
from farelane.sources.feed_lines import feed_records, file_row_counts, gated_records, unique_lines
from farelane.streaming.trip_streams import _write_batch_partition, launch, read_before


def _ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    processed_path = f"{root}/processed_files"
    done = read_before(spark, processed_path, "file_name string", batch_id)
    lines = batch.select("file_name", "line_no", "line").join(done, "file_name", "left_anti")
    lines = materialize(unique_lines(lines))
    counts = materialize(file_row_counts(lines))
    _write_batch_partition(gated_records(feed_records(lines), counts), f"{root}/records", batch_id)
    _write_batch_partition(counts.filter(~F.col("passed")), f"{root}/rejected_files", batch_id)
    _write_batch_partition(counts.select("file_name"), processed_path, batch_id)


def start_feed_ingest(stream: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Ingest landing export files into ``root``: ``records`` (typed records of
    files that pass the 100-1,000 row gate), ``rejected_files`` (failing files
    with their record counts) and ``processed_files``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _ingest_batch(batch, batch_id, root)
    )
    return launch(writer, available_now)


def read_ingested_records(spark: SparkSession, root: str) -> DataFrame:
    from farelane.sources.feed_lines import RECORD_COLUMNS

    return spark.read.parquet(f"{root}/records").select(*RECORD_COLUMNS)

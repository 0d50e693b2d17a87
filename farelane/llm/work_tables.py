"""Tables and files that a job writes for itself in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.session import shared_dir

#: Most rows of a few narrow columns that are sent to every executor.
BROADCAST_ROWS = 500_000


#: Rows that Python gets at once where they hold whole texts.
TEXT_ROWS = "1000"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def expect_texts(df: DataFrame) -> None:
    """Have Spark hand rows to Python in small batches, as whole texts fill the
    memory of many; a number that the session has set itself stays."""
    if df.sparkSession.conf.get(_BATCH_ROWS) == "10000":  # Spark's default
        df.sparkSession.conf.set(_BATCH_ROWS, TEXT_ROWS)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many ``_`` before it as make it differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later uses neither repeat the work behind ``df`` nor depend on the executor
    that did it."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast where a count finds at most ``rows`` rows;
    a larger one joins by a shuffle.  ``df`` should be saved and narrow."""
    return F.broadcast(df) if df.count() <= rows else df

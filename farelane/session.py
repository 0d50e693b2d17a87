"""Session helpers: the shared folder for materialized intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest table, in rows, that is shipped to every executor instead of shuffling the other side.
BROADCAST_ROW_LIMIT = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and work tables.

    It is read from ``spark.checkpoint.dir``; the library never invents a
    machine-local folder, so a session without the setting is an error.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the configured shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used for small intermediates that several outputs read (so the input is
    scanned once) and that must survive the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table of its own in the shared folder and read it from there.

    For large intermediates: unlike a checkpoint the table is columnar and compressed,
    and later reads take only the columns they need."""
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``table``, marked for a broadcast join if a count finds at most ``limit`` rows.

    Pass a materialized or stored table, as it is counted here and read again by the join."""
    return F.broadcast(table) if table.count() <= limit else table


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Run a block with the session setting ``name`` at ``value``, then put the earlier one back."""
    earlier = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if earlier is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, earlier)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs publish (Spark's ``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")

"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finloom.session import ensure_checkpoint_dir, job_path

#: Rows of a few columns that may be sent to every executor (some tens of megabytes at most).
BROADCAST_ROWS = 500_000


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from that copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table of its own in the shared output folder and continue from that.

    Loops of joins need this rather than ``saved``: a checkpoint inherits the estimated size of its plan,
    which each join multiplies, until the estimates alone fill the driver. A table has its true size.
    """
    path = job_path(df.sparkSession, "text", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, Python workers get at most ``rows`` rows at a time: for rows that hold whole texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sized(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark an already computed, narrow frame for broadcast if it has at most ``max_rows`` rows.

    A larger one is left to the shuffle join that Spark then plans.
    """
    few = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if few else df

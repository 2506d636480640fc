"""Keep one current row per key in a stored table while batches of changes land.

The table is cut into buckets by a hash of the key. A batch rewrites only the buckets that it touches, into a folder
of its own (``batch=<number>``), and a bucket's current rows are those of the last batch that wrote it. So a batch that
is replayed after a failure replaces nothing but its own earlier attempt. Since the row that stays is the greatest by a
fixed order, batches may land in any order, be cut anywhere and land again: the table ends up the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET, BATCH = "bucket", "batch"


def greatest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by the columns of ``order``, in which null ranks lowest. ``rows`` holds no others."""
    return rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("__row")).select(*keys, "__row.*")


def current_rows(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    """The stored table with its ``bucket`` column, as it stood before a batch if one is given; None if nothing is stored."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before_batch is not None:
        stored = stored.where(F.col(BATCH) < before_batch)
    last = stored.groupBy(BUCKET).agg(F.max(BATCH).alias(BATCH))  # one row per bucket
    return stored.join(F.broadcast(last), [BUCKET, BATCH], "left_semi").drop(BATCH)


def merge_batch(rows: DataFrame, path: str, batch: int, keys: Sequence[str], order: Sequence[str], buckets: int = 64) -> None:
    """Merge a batch into the table at ``path``. Number batches upwards; keep ``buckets`` as it was when the table began."""
    names = [*keys, *order]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias(BUCKET)
    incoming = greatest_rows(rows.select(*names), keys, order).select("*", bucket)
    current = current_rows(rows.sparkSession, path, before_batch=batch)
    if current is not None:
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]  # at most ``buckets`` numbers
        both = current.where(F.col(BUCKET).isin(touched)).select(*names).unionByName(incoming.select(*names))
        incoming = greatest_rows(both, keys, order).select("*", bucket)
    incoming.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/{BATCH}={batch}")

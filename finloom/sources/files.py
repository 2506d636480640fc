"""Readers and writers for the file formats the jobs exchange.

Everything goes through Spark's own data sources, so any Hadoop filesystem URI works and the
executors, not the driver, read and write the data. Writers refuse an existing destination unless
the caller passes ``mode="overwrite"`` (or ``"append"``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from finloom.functions.columns import col

# File suffixes understood by read_auto, and the Spark source each maps to.
SUFFIX_FORMATS = {
    ".json": "json", ".jsonl": "json", ".ndjson": "json",
    ".parquet": "parquet", ".orc": "orc", ".csv": "csv",
}

# Stands for a quoted empty cell while a CSV file is read, since Spark takes empty text for null.
EMPTY_CELL = "\x00empty\x00"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             infer_types: bool = False, multi_line: bool = True, keep_empty: bool = False) -> DataFrame:
    """Header CSV; all cells text unless a schema is given or type inference is asked for.

    Quoted cells may hold line breaks, so one task reads a whole file. Where none does, ``multi_line=False``
    lets large files be split over tasks. Quoted empty cells are read as null, or with ``keep_empty`` as empty text.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", True)
    if not keep_empty:
        return reader.csv(path)
    df = reader.option("emptyValue", EMPTY_CELL).csv(path)
    return df.select(*(F.when(col(f.name) == EMPTY_CELL, "").otherwise(col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
                       else col(f.name) for f in df.schema))


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A file holding one JSON array of records (parallel across files, not within one)."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def is_json_array(spark: SparkSession, path: str) -> bool:
    """True when the JSON at ``path`` is laid out as arrays of records (first non-blank line)."""
    head = spark.read.text(path).where(F.trim("value") != "").limit(1).collect()
    return bool(head) and head[0][0].lstrip().startswith("[")


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON records either as lines or as one array per file, told apart by the first character."""
    if is_json_array(spark, path):
        return read_json_array(spark, path, schema)
    return read_json_lines(spark, path, schema)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def format_of(path: str, allowed: Sequence[str] | None = None) -> str:
    """The data source a path's suffix names; raises for an unknown or disallowed suffix."""
    lowered = path.rstrip("/").lower()
    fmt = next((f for s, f in SUFFIX_FORMATS.items() if lowered.endswith(s)), None)
    if fmt is None or (allowed is not None and fmt not in allowed):
        raise ValueError(f"Unsupported input format for {path!r}; expected one of "
                         f"{sorted(set(allowed or SUFFIX_FORMATS.values()))}")
    return fmt


def read_auto(spark: SparkSession, path: str, allowed: Sequence[str] | None = None,
              schema: StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read by path suffix (``.json``, ``.parquet``, ``.orc``, ``.csv``), refusing anything else.

    ``multi_line`` is that of ``read_csv``.
    """
    fmt = format_of(path, allowed)
    if fmt == "json":
        return read_json(spark, path, schema)
    if fmt == "csv":
        return read_csv(spark, path, schema, multi_line=multi_line)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.format(fmt).load(path)


def read_table(spark: SparkSession, name: str, fallback_csv: str | None = None,
               multi_line: bool = True, schema: StructType | None = None) -> DataFrame:
    """A catalog table by name, or a header CSV file (see ``read_csv``) when the table is not defined. Without ``schema``
    the file's types are guessed; with it, null and empty text stay apart."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    if fallback_csv is None:
        raise ValueError(f"Table {name!r} does not exist and no fallback file was given")
    return read_csv(spark, fallback_csv, schema, infer_types=True, multi_line=multi_line, keep_empty=schema is not None)


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines with null fields written out, so every record carries every column."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  single_file: bool = False) -> None:
    """Snappy Parquet. ``single_file`` funnels all rows through one task; use only for small outputs."""
    (df.coalesce(1) if single_file else df).write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Header CSV in a fixed column order."""
    out = df.select(*columns) if columns else df
    (out.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).orc(path)


_WRITERS = {"parquet": write_parquet, "orc": write_orc, "json": write_json, "csv": write_csv}


def write_multi(df: DataFrame, targets: Sequence[tuple[str, str]], mode: str = "errorifexists") -> None:
    """Write one read of ``df`` to several (format, path) targets.

    The input is persisted (memory, spilling to disk) for the duration, so it is scanned once.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for fmt, path in targets:
            if fmt not in _WRITERS:
                raise ValueError(f"Unsupported output format {fmt!r}")
            _WRITERS[fmt](cached, path, mode=mode)
    finally:
        cached.unpersist()


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], mode: str = "errorifexists",
                      fmt: str = "parquet", slices: int | None = None) -> None:
    """Write one folder per distinct value of ``keys``.

    Rows are range-partitioned on the keys plus a row hash: each task writes files for only a few
    contiguous key values, and a key holding a large share of the rows is spread over several
    tasks instead of one.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    laid_out = df.repartitionByRange(n, *[F.col(k) for k in keys], spread)
    laid_out.write.mode(mode).format(fmt).partitionBy(*keys).save(path)

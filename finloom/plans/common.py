"""Helpers shared by the jobs: where a job writes, and stage hand-off through written files."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from finloom.operators.profile import write_document
from finloom.session import job_path
from finloom.sources.files import write_json


def run_id(spark: SparkSession) -> str:
    """This run's id: the Spark application id, safe as a folder name."""
    return re.sub(r"[^A-Za-z0-9_-]", "_", spark.sparkContext.applicationId)


def run_folder(spark: SparkSession, job: str, base_dir: str, *parts: str) -> str:
    """Output folder of ``job`` for the input folder ``base_dir`` in this run.

    Keyed by a digest of the input path and by the run, so jobs over different inputs never touch
    each other's output and a run only ever replaces what it wrote itself; outputs of earlier
    runs are left as they are.
    """
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_path(spark, job, digest, run_id(spark), *parts)


def lasting_folder(spark: SparkSession, job: str, base_dir: str, *parts: str) -> str:
    """Folder of ``job`` for the input folder ``base_dir`` that later runs find again, for a stream's table
    and checkpoint."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_path(spark, job, digest, "lasting", *parts)


def hand_off_json(df: DataFrame, path: str) -> DataFrame:
    """Write records as JSON lines into a new folder below ``path`` and continue from them (same schema).

    Stages hand over through storage as the pipeline's stages always have; it also cuts the
    lineage, so later actions do not recompute the upstream stages. A later call writes elsewhere,
    so frames returned before stay readable.
    """
    path = f"{path}/{uuid.uuid4().hex}"
    write_json(df, path)
    return df.sparkSession.read.schema(df.schema).json(path)


def save_document(spark: SparkSession, doc: dict, path: str) -> None:
    """Write a job's report into its own run folder (replacing it when rerun in the same run)."""
    write_document(spark, doc, path, mode="overwrite")


def hand_off_parquet(df: DataFrame, path: str) -> DataFrame:
    """As ``hand_off_json``, but as Parquet (columnar and typed, the cheaper hand-off where no text
    format is asked for)."""
    path = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

"""Profile a raw table: shape, voted types, missing cells, duplicates, personal data, statistics.

The whole profile costs two passes however many columns there are: one aggregate computes every
per-column figure at once (a single-row result), and one grouped count finds repeated whole rows
(copies combine map-side). Only the per-column summary reaches the driver.
"""

from __future__ import annotations

import datetime
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.functions.columns import (
    INTEGRAL_TYPES, classify_text, col, fields, is_missing, name_has_any, number_of,
)

# Lower-cased column-name fragments that mark a column as personal data.
PII_NAME_WORDS = ("id", "name", "email", "phone", "address", "ssn", "account", "trader",
                  "customer", "user")
# The trade profile also flags these fragments.
PII_NAME_WORDS_EXTENDED = PII_NAME_WORDS + ("patient", "person")
# Vote classes in tie-break order: on equal counts the earlier class wins.
TYPE_TIE_ORDER = ("string", "double", "integer", "null")
PROFILE_COLUMNS = ("column_name", "inferred_type", "row_count", "duplicate_rows", "missing", "pii",
                   "min", "max", "mean", "stddev")
PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("inferred_type", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("duplicate_rows", T.LongType()),
    T.StructField("missing", T.LongType()), T.StructField("pii", T.BooleanType()),
    T.StructField("min", T.DoubleType()), T.StructField("max", T.DoubleType()),
    T.StructField("mean", T.DoubleType()), T.StructField("stddev", T.DoubleType()),
])


@dataclass
class Profile:
    """A table's profile: one summary per column plus table-level counts."""

    row_count: int
    duplicate_rows: int
    columns: list[dict]
    outlier_columns: list[str] = field(default_factory=list)

    @property
    def pii_columns(self) -> list[str]:
        return [c["column_name"] for c in self.columns if c["pii"]]

    @property
    def any_missing(self) -> bool:
        return any(c["missing"] for c in self.columns)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [Row(**{k: c[k] for k in PROFILE_COLUMNS}) for c in self.columns]
        return spark.createDataFrame(rows, PROFILE_SCHEMA)


def duplicate_row_count(df: DataFrame, columns=None) -> int:
    """Rows minus distinct rows over ``columns`` (default all); nulls compare equal.

    A grouped count of its own: copies combine map-side, and the wide per-column aggregates never
    ride along with every distinct row through the shuffle.
    """
    counted = df.groupBy(*[col(c) for c in (columns or df.columns)]).agg(
        F.count(F.lit(1)).alias("__n"))
    return int(counted.agg(F.sum(F.col("__n") - F.lit(1))).first()[0] or 0)


def _type_of(dtype: T.DataType) -> str | None:
    if isinstance(dtype, INTEGRAL_TYPES):
        return "integer"
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.ArrayType):
        return "array"
    if isinstance(dtype, T.StringType):
        return None
    return "string"


def profile(df: DataFrame, pii_words: tuple[str, ...] = PII_NAME_WORDS,
            content_pii: bool = False, outlier_sigma: float | None = None,
            nan_is_missing: bool = True) -> Profile:
    """Profile every column of ``df`` over all of its rows.

    * type: fixed by the Spark type; text columns vote each cell null/integer/double/string and the
      most frequent class wins, ties resolved in ``TYPE_TIE_ORDER``;
    * missing: null, ``''`` in text, NaN in floating point;
    * pii: the name contains one of ``pii_words``; with ``content_pii`` also any column holding a
      value over 20 characters with a letter;
    * min, max, mean and population standard deviation of the numeric values, for numeric types;
    * with ``outlier_sigma``, the columns holding values beyond that many population deviations.
    """
    types = fields(df)
    # Parse and classify every cell once, in one projection; the aggregate reads the results.
    prepared = []
    for i, (name, dtype) in enumerate(types.items()):
        c = col(name)
        num = number_of(c, dtype)
        prepared += [num.alias(f"__x{i}"), is_missing(c, dtype, nan_is_missing).alias(f"__m{i}")]
        if isinstance(dtype, T.StringType):
            prepared.append(classify_text(c, num).alias(f"__k{i}"))
        if content_pii:
            text = c.cast("string")
            prepared.append(((F.length(text) > 20) & text.rlike(r"\p{L}")).alias(f"__l{i}"))
    cells = df.select(*prepared)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (name, dtype) in enumerate(types.items()):
        x = F.col(f"__x{i}")
        aggs += [F.count_if(F.col(f"__m{i}")).alias(f"m{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"mu{i}"),
                 F.stddev_pop(x).alias(f"sd{i}"), F.count(x).alias(f"n{i}")]
        if isinstance(dtype, T.StringType):
            aggs += [F.count_if(F.col(f"__k{i}") == F.lit(k)).alias(f"{k}{i}")
                     for k in TYPE_TIE_ORDER]
        if content_pii:
            aggs.append(F.max(F.col(f"__l{i}")).alias(f"long{i}"))
    stats = cells.agg(*aggs).first().asDict()
    rows = int(stats["__rows"])
    dups = duplicate_row_count(df)

    columns = []
    for i, (name, dtype) in enumerate(types.items()):
        inferred = _type_of(dtype)
        if inferred is None:
            votes = {k: int(stats[f"{k}{i}"]) for k in TYPE_TIE_ORDER}
            best = max(votes.values()) if votes else 0
            inferred = next(k for k in TYPE_TIE_ORDER if votes[k] == best)
        numeric = inferred in ("integer", "double") and stats[f"n{i}"]
        pii = name_has_any(name, pii_words) or bool(content_pii and stats.get(f"long{i}"))
        columns.append({
            "column_name": name, "inferred_type": inferred, "row_count": rows,
            "duplicate_rows": dups, "missing": int(stats[f"m{i}"]), "pii": bool(pii),
            "min": float(stats[f"lo{i}"]) if numeric else None,
            "max": float(stats[f"hi{i}"]) if numeric else None,
            "mean": float(stats[f"mu{i}"]) if numeric else None,
            "stddev": float(stats[f"sd{i}"]) if numeric and stats[f"sd{i}"] is not None else None,
        })

    outliers = []
    if outlier_sigma is not None:
        checks = []
        for i, c in enumerate(columns):
            if c["mean"] is not None and c["stddev"] and stats[f"n{i}"] > 10:
                num = number_of(col(c["column_name"]), types[c["column_name"]])
                far = F.abs(num - F.lit(c["mean"])) > F.lit(outlier_sigma * c["stddev"])
                checks.append(F.count_if(far).alias(c["column_name"]))
        if checks:
            found = df.agg(*checks).first().asDict()
            outliers = [k for k, v in found.items() if v]
    return Profile(rows, dups, columns, outliers)


def profile_id(source_path: str) -> str:
    """``trade_orders.json`` gives ``Tradeorders_Profile_001``."""
    stem = source_path.rstrip("/").split("/")[-1].split(".")[0]
    return stem.replace("_", "").title() + "_Profile_001"


def _reasons(p: Profile) -> dict[str, str]:
    """What the profile says for or against each step."""
    personal = ", ".join(p.pii_columns)
    return {
        "PROFILING": f"{len(p.columns)} columns measured",
        "DEDUPLICATION": f"{p.duplicate_rows} rows repeat another" if p.duplicate_rows else "every row is different",
        "ETL_TRANSFORM": "later steps need numbers and per-bar columns",
        "PII_MASKING": f"personal data in {personal}" if personal else "no column looks like personal data",
        "QUALITY_CHECK": "repairs follow from the checks that fail",
        "FINAL_PROCESSING": "repairs and publishes the table",
    }


def recommend_fixed(p: Profile) -> list[dict]:
    """The six market steps; deduplication and masking are required only when needed."""
    optional = {"DEDUPLICATION": p.duplicate_rows > 0, "PII_MASKING": bool(p.pii_columns)}
    return [{"priority": i, "process": step, "required": optional.get(step, True), "reason": why}
            for i, (step, why) in enumerate(_reasons(p).items(), 1)]


def recommend_adaptive(p: Profile) -> list[dict]:
    """Steps chosen from what the profile found; priorities are consecutive."""
    why = _reasons(p)
    steps = [("PROFILING", True, why["PROFILING"]), ("DEDUPLICATION", p.duplicate_rows > 0, why["DEDUPLICATION"])]
    null_typed = [c["column_name"] for c in p.columns if c["inferred_type"] == "null"]
    if p.any_missing or null_typed:
        steps.append(("ETL_CLEAN", True, "some cells are empty"))
    time_named = [c["column_name"] for c in p.columns
                  if name_has_any(c["column_name"], ("date", "time"))]
    if p.outlier_columns or len(p.columns) > 5 or time_named:
        reason = (f"far-off values in {', '.join(p.outlier_columns)}" if p.outlier_columns
                  else "numbers can be put on one scale")
        steps.append(("ETL_TRANSFORM", True, reason))
    if p.pii_columns:
        steps.append(("PII_MASKING", True, why["PII_MASKING"]))
    steps += [(step, True, why[step]) for step in ("QUALITY_CHECK", "FINAL_PROCESSING")]
    return [{"priority": i + 1, "process": s, "required": bool(r), "reason": why}
            for i, (s, r, why) in enumerate(steps)]


def profile_document(p: Profile, source_path: str, fmt: str, schema: T.StructType,
                     recommendations: list[dict]) -> dict:
    return {
        "profileId": profile_id(source_path),
        "timestamp": datetime.datetime.now(datetime.timezone.utc).isoformat(),
        "source": {"path": source_path, "format": fmt},
        "dataProfile": {
            "rowCount": p.row_count,
            "columnCount": len(p.columns),
            "columns": [c["column_name"] for c in p.columns],
            "schema": {f.name: f.dataType.simpleString() for f in schema.fields},
            "inferredTypes": {c["column_name"]: c["inferred_type"] for c in p.columns},
            "nullCounts": {c["column_name"]: c["missing"] for c in p.columns},
            "duplicateCount": p.duplicate_rows,
            "piiColumns": p.pii_columns,
            "numericStats": {c["column_name"]: {"min": c["min"], "max": c["max"],
                                                "avg": c["mean"], "stddev": c["stddev"]}
                             for c in p.columns if c["mean"] is not None},
            "outlierColumns": p.outlier_columns,
        },
        "recommendations": recommendations,
    }


def write_document(spark: SparkSession, doc: dict, path: str, mode: str = "errorifexists") -> None:
    """Write a small JSON document (a report) as one text file under ``path``."""
    text = json.dumps(doc, indent=2, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(mode).text(path)


def read_document(spark: SparkSession, path: str) -> dict:
    text = spark.read.text(path, wholetext=True).first()[0]
    return json.loads(text)


JSON_TYPES_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("inferred_type", T.StringType()),
    T.StructField("values", T.LongType()),
])
# Vote classes of JSON values in tie-break order.
JSON_TYPE_TIE_ORDER = ("string", "array", "boolean", "double", "integer", "null")


def _json_class(value):
    """null, boolean, integer, double, string or array for one JSON value (objects count as
    string, as any object-valued cell is kept as text)."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == F.lit("VOID")), F.lit("null"))
            .when(kind == F.lit("BOOLEAN"), F.lit("boolean"))
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("double"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("string")))


def json_types(records: DataFrame, text_col: str = "value", arrays: bool = False) -> DataFrame:
    """Vote the type of every key of raw JSON records: each value is classed null, boolean,
    integer, double, string or array, the most frequent class wins and ties go in
    ``JSON_TYPE_TIE_ORDER``. ``records`` holds one JSON object per row, or with ``arrays`` one
    JSON array of objects per row (a whole file). Unparseable text is skipped. A key missing from
    a record counts as a null value of that record."""
    parsed = records.select(F.try_parse_json(F.col(text_col)).alias("doc")).where("doc IS NOT NULL")
    if arrays:
        items = F.try_variant_get(F.col("doc"), "$", "array<variant>")
        parsed = parsed.select(F.explode(items).alias("doc"))
    objects = parsed.select(F.try_variant_get(F.col("doc"), "$", "map<string,variant>").alias("obj"))
    objects = objects.where(F.col("obj").isNotNull())
    cells = objects.select(F.explode("obj").alias("column_name", "value")).select(
        "column_name", _json_class(F.col("value")).alias("cls"))
    records_n = objects.count()
    votes = cells.groupBy("column_name", "cls").agg(F.count(F.lit(1)).alias("n"))
    present = votes.groupBy("column_name").agg(F.sum("n").alias("present"))
    absent = present.select("column_name", F.lit("null").alias("cls"),
                            (F.lit(records_n) - F.col("present")).alias("n")).where("n > 0")
    all_votes = votes.unionByName(absent).groupBy("column_name", "cls").agg(F.sum("n").alias("n"))
    tie = F.array_position(F.array(*[F.lit(k) for k in JSON_TYPE_TIE_ORDER]), F.col("cls"))
    best = all_votes.groupBy("column_name").agg(
        F.min_by(F.col("cls"), F.struct(-F.col("n"), tie)).alias("inferred_type"),
        F.sum("n").alias("values"))
    return best.select("column_name", "inferred_type", F.col("values").cast("long"))

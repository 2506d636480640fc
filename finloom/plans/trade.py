"""The trade-order job: profile, deduplicate, number, mask, clean and scale, check, repair, publish.

Each stage is a job of its own over a landing folder (``base_dir/trade_orders.parquet``);
``trade_curation`` runs them in order in one session. The profile describes the raw input and
steers the later stages; its statistics (taken before deduplication) drive imputation, fences and
scaling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.functions.columns import col, fields, is_numeric_type, name_has_any, number_of
from finloom.operators import repair
from finloom.operators.clean import (
    cap_iqr, cast_to_types, dedup_exact, iqr_fences, impute_missing, mask_columns,
    standardize_strings,
)
from finloom.operators.derive import add_row_id, bin_by_mean, scale_minmax, scale_zscore
from finloom.operators.profile import (
    PII_NAME_WORDS_EXTENDED, Profile, duplicate_row_count, json_types, profile, profile_document,
    recommend_adaptive,
)
from finloom.operators.quality import TRADE_NUMERIC, QualityReport, trade_checks
from finloom.plans.common import hand_off_parquet, run_folder, save_document
from finloom.sources.files import format_of, is_json_array, read_auto
from finloom.sources.tables import table_path

JOB = "trade"
# The numeric type each order column must have.
EXPECTED_TYPES = {"quantity": "bigint", "order_price": "double", "execution_price": "double",
                  "executed_quantity": "bigint", "volume": "bigint"}
# Rank accuracy of the approximate quantiles used for imputation and fences.
QUANTILE_ACCURACY = 10_000
REPAIR_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("violations_before", T.LongType()),
    T.StructField("violations_after", T.LongType()), T.StructField("passed_after", T.BooleanType()),
    T.StructField("score_before", T.DoubleType()), T.StructField("score_after", T.DoubleType()),
])


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders, read by the path's suffix (JSON or Parquet only)."""
    return read_auto(spark, table_path(base_dir, "trade_orders"), allowed=("json", "parquet"))


def numeric_statistics(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> dict[str, dict]:
    """Mean, population deviation, min, max and approximate quartiles of every numeric column,
    from one aggregate."""
    types = fields(df)
    numeric = [c for c in types if is_numeric_type(types[c])]
    aggs = []
    for i, c in enumerate(numeric):
        x = number_of(col(c), types[c])
        aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_pop(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    if not aggs:
        return {}
    row = df.agg(*aggs).first()
    stats = {}
    for i, c in enumerate(numeric):
        q = row[f"q{i}"] or [None, None, None]
        stats[c] = {"mean": row[f"mean{i}"], "stddev": row[f"sd{i}"], "min": row[f"min{i}"],
                    "max": row[f"max{i}"], "q1": q[0], "median": q[1], "q3": q[2]}
    return stats


def profile_orders(spark: SparkSession, path: str) -> tuple[Profile, DataFrame]:
    """Profile landed orders at ``path`` (JSON or Parquet). For JSON the type of each column is
    voted over the raw JSON values, since the reader widens mixed types instead of voting."""
    raw = read_auto(spark, path, allowed=("json", "parquet"))
    p = profile(raw, pii_words=PII_NAME_WORDS_EXTENDED, content_pii=True, outlier_sigma=3.0)
    if format_of(path) == "json":
        arrays = is_json_array(spark, path)
        records = spark.read.text(path, wholetext=arrays)
        votes = {r.column_name: r.inferred_type
                 for r in json_types(records, arrays=arrays).collect()}
        for c in p.columns:
            c["inferred_type"] = votes.get(c["column_name"], c["inferred_type"])
    return p, raw


def run_profile(spark: SparkSession, base_dir: str) -> Profile:
    path = table_path(base_dir, "trade_orders")
    p, raw = profile_orders(spark, path)
    doc = profile_document(p, path, format_of(path), raw.schema, recommend_adaptive(p))
    save_document(spark, doc, run_folder(spark, JOB, base_dir, "profile"))
    return p


def trade_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: type, missing cells (NaN included), personal-data flag by name or long text,
    statistics; the profile document with adaptive step recommendations is written."""
    return run_profile(spark, base_dir).to_frame(spark)


def _deduplicated(spark: SparkSession, raw: DataFrame, duplicates: int, base_dir: str) -> DataFrame:
    out = raw if duplicates == 0 else dedup_exact(raw)
    return hand_off_parquet(out, run_folder(spark, JOB, base_dir, "deduplicated"))


def trade_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated whole rows removed (skipped when none are counted); the records are written."""
    raw = _orders(spark, base_dir)
    return _deduplicated(spark, raw, duplicate_row_count(raw), base_dir)


TRADE_DEDUP_SQL = "SELECT DISTINCT * FROM trade_orders"


def personal_columns(df: DataFrame) -> list[str]:
    """Columns named like personal data, plus columns holding a value over 20 characters with a
    letter (free text), found in one aggregate."""
    by_name = [c for c in df.columns if name_has_any(c, PII_NAME_WORDS_EXTENDED)]
    others = [c for c in df.columns if c not in by_name]
    if not others:
        return by_name
    text = {c: col(c).cast("string") for c in others}
    found = df.agg(*[F.max((F.length(t) > 20) & t.rlike(r"\p{L}")).alias(c)
                     for c, t in text.items()]).first().asDict()
    return by_name + [c for c in others if found[c]]


def trade_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated orders with personal-data columns masked; the masked records are written."""
    deduplicated = dedup_exact(_orders(spark, base_dir))
    masked = mask_columns(deduplicated, personal_columns(deduplicated))
    return hand_off_parquet(masked, run_folder(spark, JOB, base_dir, "masked"))


TRADE_MASK_SQL = """
SELECT CASE WHEN order_id IS NULL THEN NULL ELSE left(order_id, length(order_id) // 2)
            || repeat('*', length(order_id) - length(order_id) // 2) END AS order_id,
       symbol, timestamp, order_type,
       CASE WHEN side IS NULL THEN NULL ELSE left(side, length(side) // 2)
            || repeat('*', length(side) - length(side) // 2) END AS side,
       quantity, order_price, execution_price, executed_quantity, order_status, exchange,
       order_time, execution_time,
       CASE WHEN trader_id IS NULL THEN NULL ELSE left(trader_id, length(trader_id) // 2)
            || repeat('*', length(trader_id) - length(trader_id) // 2) END AS trader_id,
       volume
FROM (SELECT DISTINCT * FROM trade_orders)
"""


def clean_and_scale(df: DataFrame, stats: dict[str, dict], clean: bool = True,
                    transform: bool = True) -> DataFrame:
    """Impute, cast, trim and cap (clean), then add z-score, min-max and level columns (transform).

    ``stats`` are the raw input's statistics (see ``numeric_statistics``).
    """
    out = df
    numeric = [c for c in stats if c in df.columns]
    if clean:
        out = impute_missing(out, stats)
        out = cast_to_types(out, {c: t for c, t in EXPECTED_TYPES.items() if c in numeric})
        out = standardize_strings(out)
        fences = {c: iqr_fences(stats[c]["q1"], stats[c]["q3"]) for c in numeric}
        out = cap_iqr(out, fences)
    return add_scales(out, {c: stats[c] for c in numeric}) if transform else out


def add_scales(df: DataFrame, stats: dict[str, dict]) -> DataFrame:
    """Z-score, min-max and level columns, in place of those that are there already."""
    old = [f"{c}_{kind}" for c in stats for kind in ("zscore", "minmax", "category")]
    return bin_by_mean(scale_minmax(scale_zscore(df.drop(*old), stats), stats), stats)


def trade_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated orders imputed, cast, trimmed and capped, with scaled and level columns and a
    consecutive row id; the result is written."""
    raw = _orders(spark, base_dir)
    stats = numeric_statistics(raw)
    cleaned = clean_and_scale(dedup_exact(raw), stats)
    numbered = add_row_id(cleaned, order_by=[c for c in raw.columns])
    return hand_off_parquet(numbered, run_folder(spark, JOB, base_dir, "transformed"))


def _check(spark: SparkSession, df: DataFrame, base_dir: str, name: str) -> QualityReport:
    report = trade_checks(df)
    save_document(spark, report.document(), run_folder(spark, JOB, base_dir, name))
    return report


def trade_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight trade checks on deduplicated orders, with the score; the report is written."""
    deduplicated = dedup_exact(_orders(spark, base_dir))
    return _check(spark, deduplicated, base_dir, "quality_report").to_frame(spark)


def repair_orders(df: DataFrame, report: QualityReport, log: list) -> DataFrame:
    """Apply the repair of every failed check that has one, in the fixed order."""
    if report.failed("data_types"):
        df = repair.repair_types(df, log, EXPECTED_TYPES)
    if report.failed("outliers"):
        named = [c for c in report.details.get("outliers", {}) if c in TRADE_NUMERIC] or list(TRADE_NUMERIC)
        df = repair.cap_sigma(df, log, columns=named)
    if report.failed("referential_integrity"):
        df = repair.repair_fill_quantity(df, log)
        df = repair.repair_price_band(df, log)
    return df


def _repair_and_publish(spark: SparkSession, current: DataFrame, before: QualityReport,
                        base_dir: str, scaled: bool = False) -> tuple[DataFrame, DataFrame]:
    """Publish the repaired orders; with ``scaled``, their scale columns follow from the published numbers."""
    log: list = []
    repaired = repair_orders(current, before, log)
    if scaled:
        repaired = add_scales(repaired, numeric_statistics(repaired.select(*TRADE_NUMERIC)))
    published = hand_off_parquet(repaired, run_folder(spark, JOB, base_dir, "final"))
    after = _check(spark, published, base_dir, "final_quality_report")
    doc = {
        "originalQualityScore": f"{before.score}%", "finalQualityScore": f"{after.score}%",
        "improvement": f"{round(after.score - before.score, 1)}%",
        "totalRecords": before.total_records,
        "recordsRemoved": before.total_records - after.total_records,
        "fixesApplied": len(log), "fixes": log, "status": "COMPLETED",
    }
    save_document(spark, doc, run_folder(spark, JOB, base_dir, "repair_report"))
    rows = [(k, int(before.violations[k]), int(after.violations.get(k, 0)),
             after.violations.get(k, 0) == 0, before.score, after.score) for k in before.violations]
    return published, spark.createDataFrame(rows, REPAIR_SCHEMA)


def trade_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair deduplicated orders for failed checks (types, sigma caps, fill quantity, price
    band), publish Parquet, re-check, and return the before/after comparison per check."""
    deduplicated = hand_off_parquet(dedup_exact(_orders(spark, base_dir)),
                                 run_folder(spark, JOB, base_dir, "deduplicated"))
    before = _check(spark, deduplicated, base_dir, "quality_report")
    return _repair_and_publish(spark, deduplicated, before, base_dir)[1]


def trade_curation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job on raw orders; returns the published table.

    Rows are numbered before masking, so masked ids never make distinct orders look alike.
    """
    p = run_profile(spark, base_dir)
    steps = {r["process"] for r in recommend_adaptive(p) if r["required"]}
    raw = _orders(spark, base_dir)
    current = _deduplicated(spark, raw, p.duplicate_rows, base_dir)
    current = add_row_id(current, order_by=raw.columns)
    if "PII_MASKING" in steps:
        current = mask_columns(current, p.pii_columns)
    stats = numeric_statistics(raw)
    current = clean_and_scale(current, stats, clean="ETL_CLEAN" in steps,
                              transform="ETL_TRANSFORM" in steps)
    current = hand_off_parquet(current, run_folder(spark, JOB, base_dir, "transformed"))
    before = _check(spark, current, base_dir, "quality_report")
    return _repair_and_publish(spark, current, before, base_dir, scaled="ETL_TRANSFORM" in steps)[0]


def _x(c: str) -> str:
    """Numeric value with NaN read as null."""
    return f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"


_ORDER_COLUMNS = ("order_id", "symbol", "timestamp", "order_type", "side", "quantity", "order_price",
                  "execution_price", "executed_quantity", "order_status", "exchange", "order_time",
                  "execution_time", "trader_id", "volume")
_DOUBLES = ("order_price", "execution_price")
TRADE_QUALITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM trade_orders),
s AS (SELECT {", ".join(f"avg({_x(c)}) AS m_{c}, stddev_samp({_x(c)}) AS s_{c}" for c in TRADE_NUMERIC)}
      FROM d),
v AS (
  SELECT
    {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in _DOUBLES else "") + ")"
                for c in _ORDER_COLUMNS)} AS completeness,
    0 AS data_types,
    count(*) FILTER (WHERE quantity < 0) + count(*) FILTER (WHERE order_price <= 0)
      + count(*) FILTER (WHERE execution_price < 0) AS business_rules,
    count(*) FILTER (WHERE order_status IS NOT NULL
                     AND order_status NOT IN ('FILLED', 'PARTIAL', 'CANCELLED', 'PENDING'))
      + count(*) FILTER (WHERE order_type IS NOT NULL
                         AND order_type NOT IN ('LIMIT', 'MARKET', 'STOP')) AS consistency,
    {" + ".join(f"count(*) FILTER (WHERE abs({_x(c)} - m_{c}) > 3 * s_{c})" for c in TRADE_NUMERIC)}
      AS outliers,
    count(*) FILTER (WHERE executed_quantity > quantity AND order_status IS NOT NULL
                     AND order_status <> 'CANCELLED')
      + count(*) FILTER (WHERE order_price > 0 AND execution_price > order_price * 1.05)
      AS referential_integrity,
    count(*) AS n
  FROM d, s),
dist AS (SELECT max(k) AS top FROM (SELECT count(*) AS k FROM d GROUP BY order_status)),
checks AS (
  SELECT 'completeness' AS "check", completeness AS violations FROM v
  UNION ALL SELECT 'data_types', data_types FROM v
  UNION ALL SELECT 'business_rules', business_rules FROM v
  UNION ALL SELECT 'duplicates', (SELECT count(*) FROM d) - (SELECT count(*) FROM (SELECT DISTINCT * FROM d))
  UNION ALL SELECT 'consistency', consistency FROM v
  UNION ALL SELECT 'outliers', outliers FROM v
  UNION ALL SELECT 'referential_integrity', referential_integrity FROM v
  UNION ALL SELECT 'distribution', CASE WHEN top > 0.8 * n THEN 1 ELSE 0 END FROM v, dist)
SELECT "check", violations::BIGINT AS violations, violations = 0 AS passed,
       round(100.0 * count(*) FILTER (WHERE violations = 0) OVER () / 8, 1) AS score
FROM checks
"""

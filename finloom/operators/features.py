"""Model features for the execution-price model: time parts, categorical codes, a stable split,
and a correlation screen against the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.functions.columns import col, fields, parse_time_text
from finloom.operators.explore import pearson

TIME_COLUMNS = ("timestamp", "order_time", "execution_time")
CATEGORICAL_COLUMNS = ("exchange", "order_status", "order_type", "side", "symbol")
NUMERIC_FEATURES = ("quantity", "executed_quantity", "volume")
TIME_FEATURES = tuple(f"{c}_{p}" for c in TIME_COLUMNS for p in ("hour", "day", "month"))
TARGET = "execution_price"
# Columns that carry the target's value (leaks) or row identity, never used as features.
LEAKING_COLUMNS = ("order_price", "row_id", "_rescued_data")
# Text used for a missing category, so it gets a code of its own.
MISSING_CATEGORY = "None"
SPLIT_SHARES = (("train", 0.70), ("validation", 0.15), ("test", 0.15))
SEED = 42
FEATURE_VERSION = "1.0"


def with_time_parts(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Add ``<c>_hour``, ``<c>_day`` (weekday, Monday = 0) and ``<c>_month`` of zone-less time texts.

    Each text is parsed once, in a projection of its own, and its parts are taken from the result.
    """
    parsed = df.withColumns({f"__time_{c}": parse_time_text(col(c)) for c in columns})
    parts = {}
    for c in columns:
        ts = F.col(f"__time_{c}")
        parts |= {f"{c}_hour": F.hour(ts), f"{c}_day": F.weekday(ts), f"{c}_month": F.month(ts)}
    return parsed.withColumns({k: v.cast("int") for k, v in parts.items()}).drop(*[f"__time_{c}" for c in columns])


def time_features(df: DataFrame, keep: Sequence[str] = ("symbol", "order_id")) -> DataFrame:
    return with_time_parts(df).select(*[col(k) for k in keep], *TIME_FEATURES)


def fit_codes(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> StringIndexerModel:
    """Code tables: each text's 0-based position among the sorted distinct texts of its column
    (null as the text ``None``); texts unseen at fit time get the reserved code (table size)."""
    filled = df.select(*[F.coalesce(col(c), F.lit(MISSING_CATEGORY)).alias(c) for c in columns])
    indexer = StringIndexer(inputCols=list(columns), outputCols=[f"{c}_encoded" for c in columns],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    return indexer.fit(filled)


def apply_codes(df: DataFrame, model: StringIndexerModel) -> DataFrame:
    """Add ``<c>_encoded`` INT columns; the input's own columns are unchanged."""
    inputs = list(model.getInputCols())
    staged = df.withColumns({f"__code_{c}": F.coalesce(col(c), F.lit(MISSING_CATEGORY))
                             for c in inputs})
    model = model.copy()
    model.setInputCols([f"__code_{c}" for c in inputs])
    coded = model.transform(staged)
    return coded.withColumns({f"{c}_encoded": F.col(f"{c}_encoded").cast("int") for c in inputs}) \
        .drop(*[f"__code_{c}" for c in inputs])


def code_table(model: StringIndexerModel) -> list[tuple[str, str, int]]:
    """(column, text, code) rows of a fitted code table (small: one row per distinct text)."""
    rows = []
    for c, labels in zip(model.getInputCols(), model.labelsArray):
        rows += [(c, label, i) for i, label in enumerate(labels)]
    return rows


def label_encode(df: DataFrame, model: StringIndexerModel | None = None,
                 keep: Sequence[str] = ("symbol", "order_id")) -> tuple[DataFrame, StringIndexerModel]:
    model = model or fit_codes(df)
    coded = apply_codes(df, model)
    return coded.select(*[col(k) for k in keep],
                        *[f"{c}_encoded" for c in model.getInputCols()]), model


FEATURE_COLUMNS = [*NUMERIC_FEATURES, *TIME_FEATURES, *(f"{c}_encoded" for c in CATEGORICAL_COLUMNS)]


def model_table(df: DataFrame, model: StringIndexerModel) -> DataFrame:
    """symbol, order_id, the target and the 17 features; leaking columns are not carried. Time parts
    that ``df`` has already are taken as they are."""
    timed = df if set(TIME_FEATURES) <= set(df.columns) else with_time_parts(df)
    return apply_codes(timed, model).select("symbol", "order_id", TARGET, *FEATURE_COLUMNS)


def split_assignment(keys: Sequence[str] = ("symbol", "order_id"), seed: int = SEED) -> Column:
    """train / validation / test from a hash of the key and seed: stable under any partitioning
    and identical on every run (the first 8 hex digits of an MD5 as a fraction of 2^32)."""
    text = F.concat_ws("|", *[col(k).cast("string") for k in keys], F.lit(str(seed)))
    u = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))
    train, validation = SPLIT_SHARES[0][1], SPLIT_SHARES[0][1] + SPLIT_SHARES[1][1]
    return (F.when(u < F.lit(train), F.lit("train"))
            .when(u < F.lit(validation), F.lit("validation")).otherwise(F.lit("test")))


def fold_assignment(keys: Sequence[str] = ("symbol", "order_id"), folds: int = 3,
                    seed: int = SEED) -> Column:
    """A fold number 0..folds-1 from a hash of the key and seed (independent of the split)."""
    text = F.concat_ws("|", F.lit("fold"), *[col(k).cast("string") for k in keys], F.lit(str(seed)))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(folds)).cast("int")


def leakage_screen(train: DataFrame, features: Sequence[str], target: str = TARGET,
                   limit: float = 0.95, top: int = 10) -> DataFrame:
    """Absolute correlation of each feature with the target, ranked; drop those above ``limit``."""
    one = train.agg(*[F.abs(pearson(col(f).cast("double"), col(target))).alias(f"c{i}")
                      for i, f in enumerate(features)])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"c{i}").alias("abs_corr"))
                     for i, f in enumerate(features)])
    ranked = one.select(F.inline(rows))
    order = Window.orderBy(F.desc_nulls_last("abs_corr"), "feature")
    ranked = ranked.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("feature", "abs_corr", "rank",
                         (F.col("rank") <= F.lit(top)).alias("top10"),
                         F.coalesce(F.col("abs_corr") > F.lit(limit), F.lit(False)).alias("dropped"))


def feature_metadata(df: DataFrame, features: Sequence[str]) -> list[tuple[str, str, str]]:
    types = fields(df)
    return [(f, types[f].simpleString(), FEATURE_VERSION) for f in features]


FEATURE_METADATA_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("data_type", T.StringType()),
    T.StructField("version", T.StringType()),
])

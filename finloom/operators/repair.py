"""Repairs for failed quality checks, each a lazy projection or aggregation, with a fix log.

A repair runs only when its check failed. Statistics a repair needs (a column's minimum, mean or
deviation) come from one aggregate over the frame being repaired; the values are small literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.functions.columns import (
    INTEGRAL_TYPES, col, fields, is_numeric_type, name_has_any, number_of, parse_number,
)
from finloom.functions.roles import bar_roles
from finloom.operators.clean import clamp, dedup_by_key, key_columns

# Text columns the numeric-text repair leaves alone.
TEXT_KEEP = ("symbol", "date", "day_of_week")
# Name fragments of columns that keep their sign (never split into positive and negative parts).
SIGNED_KEEP_WORDS = ("year", "month", "day", "volume", "open", "high", "low", "close")
# Time text layouts tried, in order, when repairing date columns.
DATE_LAYOUTS = ("yyyy-M-d", "yyyy-M-d H:m:s", "yyyy/M/d", "d/M/yyyy", "M/d/yyyy",
                "yyyy-M-d'T'H:m:s")


def repair_numeric_text(df: DataFrame, log: list) -> DataFrame:
    """Text columns that mostly parse become numbers (bad cells 0; volume names integers)."""
    types = fields(df)
    exprs = {}
    candidates = [c for c in types if c not in TEXT_KEEP and not name_has_any(c, ("category",))]
    text = [c for c in candidates if isinstance(types[c], T.StringType)]
    if text:
        votes = df.agg(*[F.count_if(parse_number(col(c)).isNotNull()).alias(f"ok{i}")
                         for i, c in enumerate(text)],
                       *[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(text)]).first()
        for i, c in enumerate(text):
            if votes[f"n{i}"] and votes[f"ok{i}"] * 2 > votes[f"n{i}"]:
                value = F.coalesce(parse_number(col(c)), F.lit(0.0))
                exprs[c] = value.cast("bigint") if name_has_any(c, ("volume",)) else value
                log.append({"step": "repair_numeric_text", "column": c, "detail": "converted"})
    return df.withColumns(exprs) if exprs else df


def repair_high_low(df: DataFrame, log: list) -> DataFrame:
    """Swap high and low where high < low."""
    role = bar_roles(df.columns)
    high, low = role["high"], role["low"]
    if not (high and low):
        return df
    swap = col(high) < col(low)
    log.append({"step": "repair_high_low", "column": f"{high},{low}", "detail": "swapped"})
    return df.withColumns({high: F.when(swap, col(low)).otherwise(col(high)),
                           low: F.when(swap, col(high)).otherwise(col(low))})


def repair_close(df: DataFrame, log: list) -> DataFrame:
    """Clamp close into [low, high]; nulls stay null."""
    role = bar_roles(df.columns)
    high, low, close = role["high"], role["low"], role["close"]
    if not (high and low and close):
        return df
    c = col(close)
    value = (F.when(c > col(high), col(high)).when(c < col(low), col(low)).otherwise(c))
    log.append({"step": "repair_close", "column": close, "detail": "clamped into [low, high]"})
    return df.withColumn(close, value)


def split_signed(df: DataFrame, log: list) -> DataFrame:
    """Replace each numeric column holding a negative with a flag, its positive part and the
    magnitude of its negative part (skipping calendar, volume and OHLC names)."""
    types = fields(df)
    cols = [c for c in types if is_numeric_type(types[c]) and not name_has_any(c, SIGNED_KEEP_WORDS)]
    if not cols:
        return df
    mins = df.agg(*[F.min(col(c)).alias(c) for c in cols]).first().asDict()
    signed = [c for c in cols if mins[c] is not None and mins[c] < 0]
    if not signed:
        return df
    exprs = {}
    for c in signed:
        x = col(c)
        exprs[f"is_positive_{c}"] = F.when(x.isNull(), None).otherwise((x >= 0).cast("int"))
        exprs[f"positive_value_{c}"] = F.when(x >= 0, x).when(x.isNotNull(), F.lit(0).cast(types[c]))
        exprs[f"neg_value_{c}"] = F.when(x < 0, F.abs(x)).when(x.isNotNull(), F.lit(0).cast(types[c]))
        log.append({"step": "split_signed", "column": c, "detail": "split by sign"})
    return df.withColumns(exprs).drop(*signed)


def cap_sigma(df: DataFrame, log: list, columns: Sequence[str] | None = None,
              sigmas: float = 3.0, ddof: int = 1) -> DataFrame:
    """Clamp to mean +- ``sigmas`` deviations (sample by default, ``ddof=0`` for population),
    once, where the deviation is positive. Whole-number columns stay whole: their limits are rounded inwards."""
    types = fields(df)
    cols = [c for c in (columns or types) if c in types and is_numeric_type(types[c])]
    if not cols:
        return df
    aggs = []
    for c in cols:
        x = number_of(col(c), types[c])
        sd = F.stddev_samp(x) if ddof else F.stddev_pop(x)
        aggs += [F.avg(x).alias(f"m{c}"), sd.alias(f"s{c}")]
    stats = df.agg(*aggs).first().asDict()
    exprs = {}
    for c in cols:
        mean, sd = stats[f"m{c}"], stats[f"s{c}"]
        if mean is None or not sd or sd <= 0:
            continue
        lo, hi = mean - sigmas * sd, mean + sigmas * sd
        if isinstance(types[c], INTEGRAL_TYPES):
            lo, hi = math.ceil(lo), math.floor(hi)
            exprs[c] = F.least(F.greatest(col(c), F.lit(lo)), F.lit(hi)).cast(types[c]) if lo <= hi else col(c)
            exprs[c] = F.when(col(c).isNotNull(), exprs[c])
        else:
            exprs[c] = clamp(number_of(col(c), types[c]), lo, hi)
        log.append({"step": "cap_sigma", "column": c,
                    "detail": f"clamped to [{lo:.6g}, {hi:.6g}]"})
    return df.withColumns(exprs) if exprs else df


def repair_dates(df: DataFrame, log: list) -> DataFrame:
    """Parse each date-named column with the known layouts, drop rows that fail, and rewrite the
    date as ``yyyy-MM-dd``. Time-only columns are left as they are."""
    date_cols = [c for c in df.columns if name_has_any(c, ("date",))]
    out = df
    for c in date_cols:
        text = F.trim(col(c).cast("string"))
        parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in DATE_LAYOUTS])
        out = (out.withColumn("__parsed", parsed).where(F.col("__parsed").isNotNull())
               .withColumn(c, F.date_format(F.col("__parsed"), "yyyy-MM-dd")).drop("__parsed"))
        log.append({"step": "repair_dates", "column": c, "detail": "parsed; unparseable rows dropped"})
    return out


def repair_key_duplicates(df: DataFrame, log: list) -> DataFrame:
    keys = key_columns(df.columns) or df.columns
    log.append({"step": "dedup_by_key", "column": ",".join(keys), "detail": "first row per key kept"})
    return dedup_by_key(df, keys)


def repair_types(df: DataFrame, log: list, expected: dict[str, str]) -> DataFrame:
    """Cast columns that lack their expected numeric type (``{"quantity": "bigint", ...}``)."""
    types = fields(df)
    exprs = {}
    for c, t in expected.items():
        if c in types and not is_numeric_type(types[c]):
            exprs[c] = col(c).try_cast(t)
            log.append({"step": "repair_types", "column": c, "detail": f"cast to {t}"})
    return df.withColumns(exprs) if exprs else df


def repair_fill_quantity(df: DataFrame, log: list) -> DataFrame:
    """Executed quantity never above the ordered quantity; a null stays null."""
    e, q = col("executed_quantity"), col("quantity")
    log.append({"step": "repair_fill_quantity", "column": "executed_quantity",
                "detail": "capped at quantity"})
    return df.withColumn("executed_quantity", F.when(e > q, q).otherwise(e))


def repair_price_band(df: DataFrame, log: list, band: float = 0.05) -> DataFrame:
    """Clamp execution price into [1 - band, 1 + band] times the order price."""
    p, o = col("execution_price"), col("order_price")
    lo, hi = o * F.lit(1 - band), o * F.lit(1 + band)
    log.append({"step": "repair_price_band", "column": "execution_price",
                "detail": f"clamped to +-{band:.0%} of order price"})
    return df.withColumn("execution_price",
                         F.when(p > hi, hi).when(p < lo, lo).otherwise(p))


"""Deduplication, masking and cleaning.

All of these are single projections or one aggregation, so they compose with ``df.transform``
and let Catalyst fuse them into one stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.functions.columns import (
    col, fields, is_numeric_type, mask_half, name_has_any, name_has_token,
    parse_number,
)

# Whole-name tokens of counts that are cleaned to integers rather than doubles.
INTEGER_NAME_TOKENS = ("volume", "count", "quantity")
# Name fragments of the key columns used to find repeated records.
KEY_NAME_WORDS = ("symbol", "ticker", "stock")
KEY_NAME_TOKENS = ("id",)
TIME_NAME_WORDS = ("date", "time", "timestamp")


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop repeated whole rows (nulls equal). Copies are combined map-side before the shuffle."""
    return df.dropDuplicates()


def key_columns(columns: Sequence[str]) -> list[str]:
    """Key columns by name: symbol/ticker/stock, an ``id`` token, or a date/time name."""
    return [c for c in columns
            if name_has_any(c, KEY_NAME_WORDS) or name_has_token(c, KEY_NAME_TOKENS)
            or name_has_any(c, TIME_NAME_WORDS)]


def dedup_by_key(df: DataFrame, keys: Sequence[str] | None = None,
                 order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` (default: all columns ascending).

    Written as an aggregation (``min_by`` over a struct of the row) rather than a window, so a key
    holding many rows is reduced map-side instead of landing whole in one task.
    """
    keys = list(keys) if keys else key_columns(df.columns) or list(df.columns)
    order = [F.col(c) if isinstance(c, str) else c for c in (order_by or [col(c) for c in df.columns])]
    row = F.struct(*[col(c).alias(c) for c in df.columns])
    picked = df.groupBy(*[col(k) for k in keys]).agg(
        F.min_by(row, F.struct(*order)).alias("__row"))
    return picked.select(*[F.col("__row").getField(c).alias(c) for c in df.columns])


def mask_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Mask the named columns (first half kept, rest starred); absent names are ignored."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: mask_half(col(c)) for c in present})


def clean_numeric(df: DataFrame, columns: Sequence[str],
                  integer_tokens: Sequence[str] = INTEGER_NAME_TOKENS) -> DataFrame:
    """Text to numbers: blank or bad cells, and counts too large for a whole number, become 0; count-like names truncate toward zero."""
    exprs = {}
    types = fields(df)
    for c in columns:
        dtype = types[c]
        value = parse_number(col(c)) if isinstance(dtype, T.StringType) else col(c).cast("double")
        value = F.coalesce(value, F.lit(0.0))
        if name_has_token(c, integer_tokens):
            value = F.coalesce(value.try_cast("bigint"), F.lit(0))
        exprs[c] = value
    return df.withColumns(exprs)


def impute_missing(df: DataFrame, stats: dict[str, dict], fill_text: str = "UNKNOWN") -> DataFrame:
    """Numeric nulls take the median, else the mean, else 0; text nulls take ``fill_text``."""
    exprs = {}
    for name, dtype in fields(df).items():
        c = col(name)
        if is_numeric_type(dtype):
            s = stats.get(name, {})
            fill = next((s[k] for k in ("median", "mean") if s.get(k) is not None), 0)
            base = F.when(~F.isnan(c), c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else c
            exprs[name] = F.coalesce(base, F.lit(fill).cast(dtype))
        elif isinstance(dtype, T.StringType):
            exprs[name] = F.coalesce(c, F.lit(fill_text))
    return df.withColumns(exprs)


def cast_to_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given types; unparseable values become null."""
    present = {c: t for c, t in types.items() if c in df.columns}
    return df.withColumns({c: col(c).try_cast(t) for c, t in present.items()})


def standardize_strings(df: DataFrame) -> DataFrame:
    """Trim text and turn the empty string into null."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.nullif(F.trim(col(c)), F.lit("")) for c in text})


def quartiles(df: DataFrame, columns: Sequence[str], accuracy: int | None = None) -> dict:
    """First and third quartile per column, in one aggregate.

    ``accuracy=None`` gives exact quartiles with linear interpolation (``percentile``), which holds
    each column's values in memory; pass an accuracy (e.g. 10000) for ``percentile_approx``, whose
    result is a value of the column with rank error at most 1/accuracy of the count.
    """
    aggs = []
    for c in columns:
        if accuracy is None:
            q = F.percentile(col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75)))
        else:
            q = F.percentile_approx(col(c).cast("double"), [0.25, 0.75], accuracy)
        aggs.append(q.alias(c))
    row = df.agg(*aggs).first().asDict() if aggs else {}
    return {c: (row[c][0], row[c][1]) if row.get(c) is not None else (None, None) for c in columns}


def iqr_fences(q1: float | None, q3: float | None) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    spread = q3 - q1
    return q1 - 1.5 * spread, q3 + 1.5 * spread


def clamp(c: Column, lower: float | None, upper: float | None) -> Column:
    """Null-preserving clamp (``least``/``greatest`` would skip nulls)."""
    out = c
    if lower is not None:
        out = F.when(c < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(c > F.lit(upper), F.lit(upper)).otherwise(out)
    return out


def cap_iqr(df: DataFrame, fences: dict[str, tuple]) -> DataFrame:
    """Clamp each column into its fences as double (fences may be fractional); rows are kept."""
    exprs = {c: clamp(col(c).cast("double"), lo, hi)
             for c, (lo, hi) in fences.items() if lo is not None}
    return df.withColumns(exprs) if exprs else df

"""Column expressions shared by every operator.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A text cell is a number when, without outer spaces, it is a finite decimal literal with an
# optional sign, fraction and exponent. "NaN", "inf" and "n/a" are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer cell: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A time text: year-month-day with - or /, then hour and minute and optional seconds.
TIME_TEXT_PATTERN = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?$"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# A time text to the second with all its leading zeros.
SECOND_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def col(name: str) -> Column:
    """A column by its exact name, safe for names holding dots or spaces (``1.open``)."""
    return F.col(quote(name))


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_missing(c: Column, dtype: T.DataType, nan_is_missing: bool = True) -> Column:
    """Null for every type; also ``''`` for text and NaN for floating point when asked."""
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    if nan_is_missing and isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def parse_number(c: Column) -> Column:
    """Text to double under ``NUMBER_PATTERN``; null for anything else, including infinities."""
    t = F.trim(c)
    parsed = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.abs(parsed).eqNullSafe(F.lit(float("inf"))), parsed)


def number_of(c: Column, dtype: T.DataType) -> Column:
    """The numeric value of a cell of any type: parsed text, or the number itself (NaN as null)."""
    if isinstance(dtype, T.StringType):
        return parse_number(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    if is_numeric_type(dtype):
        return c.cast("double")
    return F.lit(None).cast("double")


def classify_text(c: Column, parsed: Column | None = None) -> Column:
    """Class of a text cell: null (null or empty), integer, double (other numbers) or string.

    Pass ``parsed`` (the cell's ``parse_number``) when it is already computed."""
    parsed = parse_number(c) if parsed is None else parsed
    return (F.when(c.isNull() | (c == F.lit("")), F.lit("null"))
            .when(parsed.isNull(), F.lit("string"))
            .when(F.trim(c).rlike(INTEGER_PATTERN), F.lit("integer"))
            .otherwise(F.lit("double")))


def parse_ymd_date(c: Column) -> Column:
    """Date text as year-month-day with optional leading zeros (``2024-1-5``); null otherwise."""
    return F.try_to_date(c, "yyyy-M-d")


def parse_time_text(c: Column) -> Column:
    """Zone-less time text (``2024-07-01 09:30[:15]``, ``-`` or ``/``) to TIMESTAMP_NTZ, else null."""
    parts = [F.regexp_extract(c, TIME_TEXT_PATTERN, i) for i in (1, 3, 4, 5, 6, 8)]
    y, mo, d, h, mi, s = parts
    second = F.when(s == F.lit(""), F.lit("0")).otherwise(s)
    return F.when(
        c.rlike(TIME_TEXT_PATTERN),
        F.try_make_timestamp_ntz(y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"),
                                 mi.cast("int"), second.cast("decimal(16,6)")))


def second_time(c: Column) -> Column:
    """Text written exactly as ``yyyy-MM-dd HH:mm:ss`` to TIMESTAMP_NTZ; null if it is no real time."""
    return F.when(c.rlike(SECOND_TIME_PATTERN), parse_time_text(c))


def mask_half(c: Column) -> Column:
    """Keep the first ``n div 2`` characters (code points) of a value and star the rest.

    Length is kept, null stays null, empty stays empty, and masking twice equals masking once.
    """
    s = c.cast("string")
    n = F.length(s)
    keep = F.floor(n / F.lit(2)).cast("int")
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substr(s, F.lit(1), keep), F.repeat(F.lit("*"), n - keep)))


def half_up(c: Column, places: int) -> Column:
    """Round half away from zero on the value's decimal form (Spark's ``round``)."""
    return F.round(c, places)


def money(c: Column, scale: int = 2) -> Column:
    """Amount as an exact decimal, so sums do not depend on partitioning or order."""
    return c.cast(T.DecimalType(38, scale))


def money_sum(c: Column, scale: int = 2) -> Column:
    """Exact sum to the cent, returned as double."""
    return F.sum(money(c, scale)).cast("double")


def name_has_any(name: str, words: Iterable[str]) -> bool:
    lowered = name.lower()
    return any(w in lowered for w in words)


def name_tokens(name: str) -> list[str]:
    import re
    return [t for t in re.split(r"[^a-z0-9]+", name.lower()) if t]


def name_has_token(name: str, words: Iterable[str]) -> bool:
    tokens = set(name_tokens(name))
    return any(w in tokens for w in words)


def fields(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


"""Flatten fetched quote documents (parallel arrays per trading day) into bar rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ARRAY_D = T.ArrayType(T.DoubleType())
# The nested layout of a quote document: chart.result[0] holds epoch-second timestamps and the
# parallel open/high/low/close/volume arrays.
QUOTE_SCHEMA = T.StructType([
    T.StructField("chart", T.StructType([
        T.StructField("result", T.ArrayType(T.StructType([
            T.StructField("meta", T.MapType(T.StringType(), T.StringType())),
            T.StructField("timestamp", T.ArrayType(T.LongType())),
            T.StructField("indicators", T.StructType([
                T.StructField("quote", T.ArrayType(T.StructType([
                    T.StructField("open", _ARRAY_D),
                    T.StructField("high", _ARRAY_D),
                    T.StructField("low", _ARRAY_D),
                    T.StructField("close", _ARRAY_D),
                    T.StructField("volume", _ARRAY_D),
                ]))),
            ])),
        ]))),
        T.StructField("error", T.StructType([
            T.StructField("code", T.StringType()),
            T.StructField("description", T.StringType()),
        ])),
    ])),
])


def _epoch_ntz():
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def flatten_quotes(payloads: DataFrame, payload_col: str = "payload",
                   carry: tuple[str, ...] = ("symbol", "fetched_at"),
                   daily: bool = False, position: str | None = None) -> DataFrame:
    """One row per array position with a non-null close.

    Intraday (default): ``ts`` is the epoch second as zone-less UTC time and ``volume`` is 0 where
    the array holds null. Daily (``daily=True``): ``date`` is the epoch second's UTC date and
    volume is kept as it is. Documents whose result is null (error documents) give no rows.
    Nothing is deduplicated. ``position`` names a column for the place in the arrays, if wanted.
    """
    doc = F.from_json(F.col(payload_col), QUOTE_SCHEMA)
    first = F.element_at(doc["chart"]["result"], 1)
    quote = F.element_at(first["indicators"]["quote"], 1)
    zipped = F.arrays_zip(
        first["timestamp"].alias("epoch"), F.transform(first["timestamp"], lambda _, k: k).alias("place"), quote["open"].alias("open"),
        quote["high"].alias("high"), quote["low"].alias("low"),
        quote["close"].alias("close"), quote["volume"].alias("volume"))
    exploded = payloads.select(*[F.col(c) for c in carry], F.inline_outer(zipped))
    ts = F.timestamp_add("SECOND", F.col("epoch"), _epoch_ntz())
    volume = F.col("volume").cast("bigint")
    when = F.to_date(ts).alias("date") if daily else ts.alias("ts")
    if not daily:
        volume = F.coalesce(volume, F.lit(0).cast("bigint"))
    return (exploded.where(F.col("close").isNotNull() & F.col("epoch").isNotNull())
            .select(F.col("symbol"), when, "open", "high", "low", "close", volume.alias("volume"),
                    *[F.col(c) for c in carry if c != "symbol"], *([F.col("place").alias(position)] if position else [])))

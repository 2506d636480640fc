"""Descriptive statistics of numeric columns: summaries, missing values, histograms, correlations,
quartile fences.

Per-column figures come from one aggregate over all columns; results are reshaped into one row
per column inside Spark (``inline`` of an array of structs), so nothing is looped on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.functions.columns import col, fields, number_of
from finloom.operators.clean import clamp, iqr_fences, quartiles
from finloom.operators.sequence import running_sum_within


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, x) pairs of the non-null numeric values (NaN read as null)."""
    types = fields(df)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         number_of(col(c), types[c]).alias("x")) for c in columns]))
    return df.select(pairs.alias("p")).select("p.column_name", "p.x").where(F.col("x").isNotNull())


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (position p * (n - 1)).

    Distributed: values are ranked per column by a range-partitioned running count (so no task
    holds a whole column), then only the two order statistics around each position are kept.
    Returns (column_name, p, value).
    """
    values = _long(df, columns).withColumn("__one", F.lit(1))
    ranked = running_sum_within(values, ["column_name"], ["x"], "__one", "__rank")
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    wanted = counts.select(
        "column_name", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"), "n")
    wanted = wanted.withColumn("pos", F.col("p") * (F.col("n") - F.lit(1)))
    wanted = wanted.withColumns({"lo": F.floor("pos").cast("long") + 1,
                                 "hi": F.ceil("pos").cast("long") + 1})
    needed = wanted.select("column_name", F.explode(F.array("lo", "hi")).alias("__rank")).distinct()
    picked = ranked.join(needed, on=["column_name", "__rank"], how="inner").select(
        "column_name", "__rank", "x")
    lo = picked.withColumnRenamed("__rank", "lo").withColumnRenamed("x", "x_lo")
    hi = picked.withColumnRenamed("__rank", "hi").withColumnRenamed("x", "x_hi")
    out = wanted.join(lo, on=["column_name", "lo"]).join(hi, on=["column_name", "hi"])
    frac = F.col("pos") - (F.col("lo") - F.lit(1))
    return out.select("column_name", "p",
                      (F.col("x_lo") + frac * (F.col("x_hi") - F.col("x_lo"))).alias("value"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, q25, q50, q75, max, missing and missing_pct per column."""
    types = fields(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        x = number_of(col(c), types[c])
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mu{i}"),
                 F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"mu{i}").alias("mean"),
        F.col(f"sd{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        (F.col("__rows") - F.col(f"n{i}")).alias("missing"),
        F.try_divide((F.col("__rows") - F.col(f"n{i}")) * F.lit(100.0), F.col("__rows"))
        .alias("missing_pct")) for i, c in enumerate(columns)])
    summary = one.select(F.inline(rows))
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75]).groupBy("column_name").pivot(
        "p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    q = q.toDF("column_name", "q25", "q50", "q75")
    return summary.join(q, on="column_name", how="left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max", "missing",
        "missing_pct")


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one null (NaN counts in floating point), most missing first."""
    types = fields(df)
    miss = [F.count_if(col(c).isNull() | (F.isnan(col(c)) if isinstance(
        types[c], (T.DoubleType, T.FloatType)) else F.lit(False))).alias(f"m{i}")
        for i, c in enumerate(types)]
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *miss)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"),
                              F.try_divide(F.col(f"m{i}") * F.lit(100.0), F.col("__rows"))
                              .alias("missing_pct")) for i, c in enumerate(types)])
    return (one.select(F.inline(rows)).where(F.col("missing") > 0)
            .orderBy(F.desc("missing"), "column_name"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bins over each column's range, last bin closed, empty bins included.

    A constant column spans v - 0.5 to v + 0.5. One pass finds the ranges, one grouped count fills
    the bins; the (column, bin) grid is generated from the ranges, not from the data.
    """
    long = _long(df, columns)
    ranges = long.groupBy("column_name").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    ranges = ranges.select(
        "column_name",
        F.when(same, F.col("lo0") - F.lit(0.5)).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + F.lit(0.5)).otherwise(F.col("hi0")).alias("hi"))
    ranges = ranges.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # The quotient may round across an edge; the edges decide.
    guess = F.floor((F.col("x") - F.col("lo")) / F.col("width")).cast("int")
    bin_of = (F.when(F.col("x") < F.col("lo") + F.col("guess") * F.col("width"), F.col("guess") - 1)
              .when(F.col("x") >= F.col("lo") + (F.col("guess") + 1) * F.col("width"), F.col("guess") + 1)
              .otherwise(F.col("guess")))
    binned = (long.join(F.broadcast(ranges), on="column_name").withColumn("guess", guess)
              .select("column_name", F.least(bin_of, F.lit(bins - 1)).alias("bin")))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "lo", "hi", "width",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select(
        "column_name", "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
        F.when(F.col("bin") == F.lit(bins - 1), F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + F.lit(1)) * F.col("width")).alias("upper"))
    return (grid.join(counts, on=["column_name", "bin"], how="left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null for a constant column or
    fewer than two rows."""
    denom = F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a))
    return F.when(denom > F.lit(0.0), F.regr_sxy(b, a) / denom)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every ordered pair, diagonal included, from one aggregate."""
    types = fields(df)
    x = {c: number_of(col(c), types[c]) for c in columns}
    pairs = [(a, b) for a in columns for b in columns]
    one = df.agg(*[pearson(x[a], x[b]).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    rows = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                              F.col(f"c{i}").alias("corr")) for i, (a, b) in enumerate(pairs)])
    return one.select(F.inline(rows))


QUARTILE_CAPS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("q1", T.DoubleType()),
    T.StructField("q3", T.DoubleType()), T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()), T.StructField("capped", T.LongType()),
])


def quartile_caps(df: DataFrame, columns: Sequence[str], accuracy: int | None = 10_000):
    """Fences q1 - 1.5 IQR and q3 + 1.5 IQR per column (approximate quartiles by default).

    Returns (summary rows, clamped frame with every row kept).
    """
    q = quartiles(df, columns, accuracy)
    fences = {c: iqr_fences(*q[c]) for c in columns}
    types = fields(df)
    counts = df.agg(*[F.count_if((number_of(col(c), types[c]) < F.lit(lo))
                                 | (number_of(col(c), types[c]) > F.lit(hi))).alias(c)
                      for c, (lo, hi) in fences.items() if lo is not None]).first()
    rows = [(c, q[c][0], q[c][1], fences[c][0], fences[c][1],
             int(counts[c]) if fences[c][0] is not None else 0) for c in columns]
    clamped = df.withColumns({c: clamp(number_of(col(c), types[c]), lo, hi)
                              for c, (lo, hi) in fences.items() if lo is not None})
    return rows, clamped


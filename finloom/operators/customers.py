"""Customer segments, and loan approvals judged by models that never saw the application."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import RFormula, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.functions.columns import col, fields, quote

SEEDS = 20


# ---------------------------------------------------------------- segments
def standardised(df: DataFrame, columns: Sequence[str]) -> list[F.Column]:
    """Each column less its mean, in population standard deviations; missing values and constant columns give 0."""
    values = {name: F.nanvl(col(name).cast("double"), F.lit(None)) for name in columns}
    stats = df.agg(*(f(x).alias(f"{part}_{name}") for name, x in values.items()
                     for part, f in (("mean", F.avg), ("spread", F.stddev_pop), ("least", F.min), ("most", F.max)))).first()
    return [F.coalesce((x - stats[f"mean_{name}"]) / stats[f"spread_{name}"], F.lit(0.0)) if stats[f"least_{name}"] != stats[f"most_{name}"] else F.lit(0.0)
            for name, x in values.items()]


def customer_segments(profiles: DataFrame, features: Sequence[str], segments: int = 5) -> DataFrame:
    """Add ``segment``, from 1 in the order of the segments' mean first feature: k-means over the standardised features.

    Equal features are clustered once, weighted by their number of rows, in an order that depends on nothing but their
    values, so results repeat. A start that leaves a segment empty is followed by another, unless there are too few
    different rows to fill all.
    """
    names = [f"f{k}" for k in range(len(features))]
    values = [x.alias(name) for name, x in zip(names, standardised(profiles, features), strict=True)]
    points = profiles.select(*values).groupBy(*names).count()
    parts = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assemble = VectorAssembler(inputCols=names, outputCol="point")
    points = assemble.transform(points.repartition(parts, *names).sortWithinPartitions(*names)).cache()
    try:
        wanted = min(segments, points.limit(segments).count())
        order: list[int] = []
        for seed in range(SEEDS):
            if wanted < 2:
                break
            model = KMeans(featuresCol="point", predictionCol="part", weightCol="count", k=wanted, seed=seed, maxIter=200, tol=1e-9).fit(points)
            centres = model.transform(points).groupBy("part").agg((F.sum(F.col("f0") * F.col("count")) / F.sum("count")).alias("centre"))
            order = [row.part for row in centres.orderBy("centre", "part").collect()]  # one row for each segment
            if len(order) == wanted:
                break
    finally:
        points.unpersist()
    if wanted < 2:
        return profiles.withColumn("segment", F.lit(1))
    rows = profiles.select(F.struct("*").alias("row"), *values)
    number = F.array_position(F.array(*map(F.lit, order)), F.col("part")).cast("int")
    return model.transform(assemble.transform(rows)).select("row.*", number.alias("segment"))


# ---------------------------------------------------------------- loans
def approval_pipeline(applications: DataFrame, id_col: str, label_col: str) -> Pipeline:
    """Preparation and model in one: missing numbers become 0 with a mark of their own, missing texts a value of their own,
    and texts one column for each value, those first met later included."""
    filled, names = [], []
    for k, (name, kind) in enumerate((name, kind) for name, kind in fields(applications).items() if name not in (id_col, label_col)):
        if isinstance(kind, T.StringType):
            filled.append(f"coalesce(nullif(trim({quote(name)}), ''), '(missing)') AS x{k}")
        else:
            filled.append(f"coalesce(nanvl(CAST({quote(name)} AS DOUBLE), NULL), 0D) AS x{k}")
            filled.append(f"CAST({quote(name)} IS NULL AS DOUBLE) AS missing{k}")
            names.append(f"missing{k}")
        names.append(f"x{k}")
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(filled)} FROM __THIS__"),
        RFormula(formula="approved ~ " + " + ".join(names), featuresCol="features", labelCol="approved", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="approved", regParam=0.01, maxIter=100)])


def approvals(applications: DataFrame, label_col: str) -> DataFrame:
    """Applications whose outcome is known (Y or N), as ``approved`` 1 or 0."""
    return applications.where(col(label_col).isin("Y", "N")).withColumn("approved", (col(label_col) == "Y").cast("double"))


def unseen_approvals(applications: DataFrame, id_col: str, label_col: str, folds: int = 5) -> DataFrame:
    """The chance of approval of each application with a known outcome, from a model fitted without it.

    Applications fall into folds by a hash of their id, so a repeated id is never on both sides, and results repeat; each fold
    is scored by a model of the others. Where no other is known the chance is a half. ``probability`` has six decimals.
    """
    known = approvals(applications, label_col).withColumn("fold", F.pmod(F.xxhash64(col(id_col)), F.lit(folds)).cast("int"))
    scored = []
    seen = {row.fold: row["count"] for row in known.groupBy("fold").count().collect()}
    for fold in seen:
        rows, rest = known.where(F.col("fold") == fold).drop("fold"), known.where(F.col("fold") != fold).drop("fold")
        chance = F.lit(0.5)
        if len(seen) > 1:
            rows = approval_pipeline(applications, id_col, label_col).fit(rest).transform(rows)
            chance = F.round(vector_to_array("probability")[1], 6)
        scored.append(rows.select(col(id_col), col(label_col).alias("actual"), chance.alias("probability"), "approved"))
    if not scored:
        return known.select(col(id_col), col(label_col).alias("actual"), F.lit(0.5).alias("probability"), "approved")
    return reduce(DataFrame.unionAll, scored)


def rank_quality(scored: DataFrame) -> float | None:
    """Share of all pairs of an approved and a rejected application in which the approved one has the higher chance, ties
    counting half; None if either kind is absent."""
    if len(scored.select("approved").distinct().take(2)) < 2:
        return None
    return round(BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="approved", numBins=0).evaluate(scored), 9)


def fit_approvals(applications: DataFrame, id_col: str, label_col: str) -> PipelineModel:
    """A model of all applications with a known outcome, for scoring new ones."""
    return approval_pipeline(applications, id_col, label_col).fit(approvals(applications, label_col))

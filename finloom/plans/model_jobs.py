"""Exploration, feature and price-model jobs over the trade orders of a landing folder.

The model jobs share one store per input folder (code tables, the model table, every fitted
model, the leaderboard, the tuned model and the model card). ``price_model_train`` fills it; the
scoring, explanation, tuning and comparison jobs load from it and train first only when it is
empty, as a model registry would be used.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finloom.functions.columns import col
from finloom.operators import explore, features as feat, models as M
from finloom.operators.clean import dedup_exact
from finloom.operators.profile import read_document
from finloom.operators.quality import TRADE_NUMERIC
from finloom.plans.common import hand_off_parquet, run_folder, save_document
from finloom.sources.files import write_csv
from finloom.sources.tables import load

STORE = "price_model"
KEYS = ("symbol", "order_id")


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "trade_orders")


def _saved_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A saved Parquet table, or None when nothing was saved there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# ------------------------------------------------------------------ exploration
def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.describe_numeric(_orders(spark, base_dir), TRADE_NUMERIC)


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c})::DOUBLE AS mean,
       stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50,
       quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max,
       count(*) - count({c}) AS missing, 100.0 * (count(*) - count({c})) / count(*) AS missing_pct
FROM trade_orders""" for c in TRADE_NUMERIC)


def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.missing_report(_orders(spark, base_dir))


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.histogram(_orders(spark, base_dir), TRADE_NUMERIC, bins=50)


HISTOGRAM_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM trade_orders WHERE {c} IS NOT NULL" for c in TRADE_NUMERIC)}),
r0 AS (SELECT column_name, min(x) AS lo0, max(x) AS hi0 FROM v GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
w AS (SELECT *, (hi - lo) / 50 AS width FROM r),
f AS (SELECT *, floor((x - lo) / width)::INT AS k FROM v JOIN w USING (column_name)),
b AS (SELECT column_name, least(CASE WHEN x < lo + k * width THEN k - 1 WHEN x >= lo + (k + 1) * width THEN k + 1 ELSE k END, 49) AS bin,
             count(*) AS n
      FROM f GROUP BY ALL),
g AS (SELECT column_name, lo, hi, width, unnest(range(0, 50)) AS bin FROM w)
SELECT g.column_name, g.bin::INT AS bin, lo + bin * width AS lower,
       CASE WHEN bin = 49 THEN hi ELSE lo + (bin + 1) * width END AS upper,
       coalesce(n, 0)::BIGINT AS count
FROM g LEFT JOIN b USING (column_name, bin)
"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.correlation_matrix(_orders(spark, base_dir), TRADE_NUMERIC)


def approx_quartile_caps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate-quartile fences per numeric order column; the clamped orders are written."""
    rows, clamped = explore.quartile_caps(_orders(spark, base_dir), TRADE_NUMERIC)
    clamped.write.mode("overwrite").parquet(run_folder(spark, "explore", base_dir, "clamped_orders"))
    return spark.createDataFrame(rows, explore.QUARTILE_CAPS_SCHEMA)


def time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.time_features(_orders(spark, base_dir))


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes for the categorical order columns, fitted on all rows; the code tables are saved."""
    coded, model = feat.label_encode(_orders(spark, base_dir))
    model.write().overwrite().save(run_folder(spark, "explore", base_dir, "code_tables"))
    return coded


# ------------------------------------------------------------------ features
def price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table of deduplicated orders with codes fitted on all of them; table and code
    tables are saved."""
    orders = dedup_exact(_orders(spark, base_dir))
    codes = feat.fit_codes(orders)
    codes.write().overwrite().save(run_folder(spark, "features", base_dir, "code_tables"))
    path = run_folder(spark, "features", base_dir, "table")
    feat.model_table(orders, codes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    table = price_features(spark, base_dir)
    return table.select("symbol", "order_id", feat.split_assignment().alias("split"))


def leakage_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    table = price_features(spark, base_dir)
    train = table.where(feat.split_assignment() == F.lit("train"))
    return feat.leakage_screen(train, feat.FEATURE_COLUMNS)


def _kept_features(screen: DataFrame) -> list[str]:
    dropped = {r.feature for r in screen.where("dropped").select("feature").collect()}
    return [f for f in feat.FEATURE_COLUMNS if f not in dropped]


def feature_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features left after the leakage screen, with type and version; saved with the model."""
    table = price_features(spark, base_dir)
    train = table.where(feat.split_assignment() == F.lit("train"))
    kept = _kept_features(feat.leakage_screen(train, feat.FEATURE_COLUMNS))
    out = spark.createDataFrame(feat.feature_metadata(table, kept), feat.FEATURE_METADATA_SCHEMA)
    out.write.mode("overwrite").parquet(run_folder(spark, STORE, base_dir, "feature_metadata"))
    return out


# ------------------------------------------------------------------ model store
@dataclass
class ModelData:
    table: DataFrame
    features: list[str]
    codes: StringIndexerModel

    def part(self, name: str) -> DataFrame:
        return self.table.where(F.col("split") == F.lit(name))


def _bins(data: ModelData) -> int:
    return M.tree_bins([len(labels) for labels in data.codes.labelsArray])


def _store(spark: SparkSession, base_dir: str, *parts: str) -> str:
    return run_folder(spark, STORE, base_dir, *parts)


def _prepare_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the distinct orders with their time parts and split, their categories still as text."""
    orders = feat.with_time_parts(dedup_exact(_orders(spark, base_dir))).withColumn("split", feat.split_assignment())
    path = _store(spark, base_dir, "orders")
    orders.select(*dict.fromkeys([*KEYS, "split", feat.TARGET, *feat.NUMERIC_FEATURES, *feat.TIME_FEATURES,
                                  *feat.CATEGORICAL_COLUMNS])).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _test_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(_store(spark, base_dir, "orders")).where(F.col("split") == F.lit("test"))


def _complete_rows(orders: DataFrame, codes: StringIndexerModel, features: list[str]) -> DataFrame:
    """The encoded orders that have a target and all ``features``."""
    return feat.model_table(orders, codes).dropna(subset=[feat.TARGET, *features])


def build_model_data(spark: SparkSession, base_dir: str) -> ModelData:
    """Split first, fit code tables on the train split only, screen features on train, drop rows
    with a null target or feature, and save the resulting table."""
    orders = _prepare_orders(spark, base_dir)
    train = orders.where(F.col("split") == F.lit("train"))
    codes = feat.fit_codes(train)
    codes.write().overwrite().save(_store(spark, base_dir, "code_tables"))
    kept = _kept_features(feat.leakage_screen(feat.model_table(train, codes), feat.FEATURE_COLUMNS))
    complete = _complete_rows(orders, codes, kept).withColumn("split", feat.split_assignment())
    path = _store(spark, base_dir, "table")
    complete.select(*KEYS, "split", feat.TARGET, *kept).write.mode("overwrite").parquet(path)
    save_document(spark, {"features": kept}, _store(spark, base_dir, "features"))
    return ModelData(spark.read.parquet(path), kept, codes)


def load_model_data(spark: SparkSession, base_dir: str) -> ModelData:
    if _saved_table(spark, _store(spark, base_dir, "table")) is None:
        return build_model_data(spark, base_dir)
    kept = read_document(spark, _store(spark, base_dir, "features"))["features"]
    codes = StringIndexerModel.load(_store(spark, base_dir, "code_tables"))
    return ModelData(spark.read.parquet(_store(spark, base_dir, "table")), kept, codes)


def train_models(spark: SparkSession, base_dir: str) -> tuple[ModelData, DataFrame]:
    data = build_model_data(spark, base_dir)
    fitted = M.fit_all(data.part("train"), data.features, feat.TARGET, bins=_bins(data))
    for name, model in fitted.items():
        model.write().overwrite().save(_store(spark, base_dir, "models", name))
    board = spark.createDataFrame(M.leaderboard(fitted, data.part("validation"), feat.TARGET),
                                  M.LEADERBOARD_SCHEMA)
    board.write.mode("overwrite").parquet(_store(spark, base_dir, "leaderboard"))
    return data, spark.read.parquet(_store(spark, base_dir, "leaderboard"))


def trained(spark: SparkSession, base_dir: str) -> tuple[ModelData, DataFrame]:
    board = _saved_table(spark, _store(spark, base_dir, "leaderboard"))
    if board is not None:
        return load_model_data(spark, base_dir), board
    return train_models(spark, base_dir)


def best_model(spark: SparkSession, base_dir: str) -> tuple[ModelData, str, PipelineModel]:
    data, board = trained(spark, base_dir)
    name = board.where("best").first()["model"]
    return data, name, PipelineModel.load(_store(spark, base_dir, "models", name))


# ------------------------------------------------------------------ model jobs
def price_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit linear, forest and three boosted presets on train; rank them on validation."""
    return train_models(spark, base_dir)[1]


def train_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the stored linear model; fits that model alone when none is stored yet."""
    data = load_model_data(spark, base_dir)
    path = _store(spark, base_dir, "models", "linear")
    if _saved_table(spark, _store(spark, base_dir, "leaderboard")) is None:
        M.fit(data.part("train"), data.features, "linear", feat.TARGET).write().overwrite().save(path)
    model = PipelineModel.load(path)
    return spark.createDataFrame(M.linear_terms(model, data.features), "term string, coefficient double")


METRICS_SCHEMA = "rmse double, mae double, r2 double, error_pct double, accuracy double, mape double"


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    data, _, model = best_model(spark, base_dir)
    m = M.metrics(model.transform(data.part("test")), feat.TARGET)
    return spark.createDataFrame(
        [(m["rmse"], m["mae"], m["r2"], m["error_pct"], m["accuracy"], m["mape"])], METRICS_SCHEMA)


def price_model_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the saved best model and code tables, score the test split, write header CSV."""
    _, board = trained(spark, base_dir)
    name = board.where("best").first()["model"]
    model = PipelineModel.load(_store(spark, base_dir, "models", name))
    codes = StringIndexerModel.load(_store(spark, base_dir, "code_tables"))
    kept = read_document(spark, _store(spark, base_dir, "features"))["features"]
    table = _complete_rows(_test_orders(spark, base_dir), codes, kept)
    scored = model.transform(table.select(*KEYS, feat.TARGET, *kept))
    actual, predicted = F.col(feat.TARGET), F.col("prediction")
    rows = scored.select(*KEYS, actual.alias("Actual"), predicted.alias("Predicted"),
                         (actual - predicted).alias("Difference"))
    rows = rows.withColumns({
        "abs_error": F.abs(F.col("Difference")),
        "error_pct": F.when(F.col("Actual") != F.lit(0.0),
                            F.lit(100.0) * F.abs(F.col("Difference")) / F.abs(F.col("Actual")))})
    rows = hand_off_parquet(rows.withColumn("accuracy", F.lit(100.0) - F.col("error_pct")),
                            _store(spark, base_dir, "scored"))
    means = rows.agg(F.avg("abs_error"), F.avg("error_pct")).first()
    out = rows.withColumns({"mean_abs_error": F.lit(means[0]).cast("double"),
                            "mean_error_pct": F.lit(means[1]).cast("double")})
    path = _store(spark, base_dir, "predictions")
    write_csv(out, path, mode="overwrite")
    return out


def residual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    data, _, model = best_model(spark, base_dir)
    scored = model.transform(data.part("test")).select(
        (F.col(feat.TARGET) - F.col("prediction")).alias("residual"))
    hist = explore.histogram(scored, ["residual"], bins=30)
    extremes = scored.agg(F.max(F.abs("residual")), F.min(F.abs("residual"))).first()
    return hist.select("bin", "lower", "upper", "count",
                       F.lit(extremes[0]).cast("double").alias("max_abs_residual"),
                       F.lit(extremes[1]).cast("double").alias("min_abs_residual"))


def feature_attribution(spark: SparkSession, base_dir: str, rows: int = 100,
                        samples: int = 16) -> DataFrame:
    """Mean absolute Shapley contribution per feature over up to ``rows`` test rows."""
    data, name, model = best_model(spark, base_dir)
    train, test = data.part("train"), data.part("test")
    order = F.xxhash64(*[col(c) for c in test.columns])
    explained = (test.withColumn("__order", order).orderBy("__order").limit(rows)
                 .withColumn("__id", F.col("__order")))
    if name == "linear":
        terms = dict(M.linear_terms(model, data.features))
        means = train.agg(*[F.avg(col(f)).alias(f) for f in data.features]).first().asDict()
        contrib = explained.select("__id", F.explode(F.array(*[F.struct(
            F.lit(f).alias("feature"),
            (F.lit(terms[f]) * (col(f).cast("double") - F.lit(means[f]))).alias("contribution"))
            for f in data.features])).alias("c")).select("__id", "c.feature", "c.contribution")
    else:
        baseline = model.transform(train).agg(F.avg("prediction")).first()[0]
        background = train.withColumn("__o", F.xxhash64(*[col(c) for c in train.columns])) \
            .orderBy("__o").limit(64).drop("__o")
        contrib = M.shapley_contributions(model, explained, background, data.features, "__id",
                                          baseline, samples=samples)
    summary = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), "feature"))
    return summary.select("feature", "mean_abs_contribution", rank.cast("int").alias("rank"))


def tune_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid-search the best model's family with 3 fixed folds of train; refit and save the best."""
    data, name, _ = best_model(spark, base_dir)
    train = data.part("train").withColumn("__fold", feat.fold_assignment())
    best, scores = M.cross_validate(train, data.features, M.family(name), feat.TARGET, "__fold",
                                    bins=_bins(data))
    best.write().overwrite().save(_store(spark, base_dir, "tuned"))
    low = min(s for _, s in scores)
    chosen = next(label for label, s in scores if s == low)
    out = spark.createDataFrame([(label, s, label == chosen) for label, s in scores],
                                "params string, cv_mse double, chosen boolean")
    out.write.mode("overwrite").parquet(_store(spark, base_dir, "tuning"))
    return spark.read.parquet(_store(spark, base_dir, "tuning"))


def noise_robustness(spark: SparkSession, base_dir: str) -> DataFrame:
    data, _, model = best_model(spark, base_dir)
    test = data.part("test")
    clean = M.metrics(model.transform(test), feat.TARGET)["rmse"]
    noisy = M.metrics(model.transform(M.with_noise(test, data.features, KEYS)), feat.TARGET)["rmse"]
    change = 100.0 * (noisy - clean) / clean if clean else None
    return spark.createDataFrame([(clean, noisy, change)],
                                 "clean_rmse double, noisy_rmse double, change_pct double")


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the linear baseline against the tuned model (tuned first if needed)."""
    data, _ = trained(spark, base_dir)
    if _saved_table(spark, _store(spark, base_dir, "tuning")) is None:
        tune_model(spark, base_dir)
    test = data.part("test")
    linear = PipelineModel.load(_store(spark, base_dir, "models", "linear"))
    tuned = PipelineModel.load(_store(spark, base_dir, "tuned"))
    base = M.metrics(linear.transform(test), feat.TARGET)["rmse"]
    rmse = M.metrics(tuned.transform(test), feat.TARGET)["rmse"]
    gain = 100.0 * (base - rmse) / base if base else None
    return spark.createDataFrame([(base, rmse, gain)],
                                 "baseline_rmse double, model_rmse double, improvement_pct double")


def _score_digest(scored: DataFrame) -> tuple:
    """Equal for two scored tables with the same keys and predictions in any order."""
    return tuple(scored.select(F.xxhash64(*KEYS, "prediction").cast("decimal(38,0)").alias("h")).agg(F.count("h"), F.sum("h")).first())


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the best model with code tables and a card, reload all of it, and compare scores."""
    data, name, model = best_model(spark, base_dir)
    folder = _store(spark, base_dir, "release")
    test = data.part("test")
    m = M.metrics(model.transform(test), feat.TARGET)
    model.write().overwrite().save(f"{folder}/model")
    data.codes.write().overwrite().save(f"{folder}/code_tables")
    card = {"model_type": name, "version": feat.FEATURE_VERSION, "features": data.features,
            "metrics": {k: m[k] for k in ("rmse", "mae", "r2")},
            "rows": {s: data.part(s).count() for s in ("train", "validation", "test")},
            "saved_at": datetime.datetime.now(datetime.timezone.utc).isoformat()}
    save_document(spark, card, f"{folder}/card")

    # A user of the release has orders with categories as text: encode them with the reloaded tables, then score.
    reloaded, card_back = PipelineModel.load(f"{folder}/model"), read_document(spark, f"{folder}/card")
    encoded = _complete_rows(_test_orders(spark, base_dir), StringIndexerModel.load(f"{folder}/code_tables"), card_back["features"])
    scored = reloaded.transform(encoded)
    same = _score_digest(scored) == _score_digest(model.transform(test))
    again = M.metrics(scored, feat.TARGET)
    return spark.createDataFrame(
        [(card_back["model_type"], card_back["version"], again["rmse"], again["mae"], again["r2"],
          bool(same))],
        "model_type string, version string, rmse double, mae double, r2 double, "
        "same_predictions boolean")


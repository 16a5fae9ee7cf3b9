"""Learning and forecasting over cleaned requests.

* ``resolution_days_model``: a Spark ML pipeline that predicts a request's days to resolve from its type,
  borough, agency and creation time, trained on most requests and scored on held-out ones.
* ``complaint_volume_forecast``: next month's count per borough and type from the monthly history, blending
  the recent level with the same month a year earlier, with a backtest over the history.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicreq.operators.reports import CREATED, TYPE, five_boroughs
from civicreq.sources.workspace import new_work_dir

CATEGORICAL = ("complaint_type", "borough", "agency", "hour", "weekday", "month")
LABEL = "time_to_resolve"


def resolution_features(cleaned: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Rows with a duration and a creation time, their categorical features and a ``split`` column.

    The split is by request key (a hash mapped to [0, 1)), so repeated rows of one request never sit on both
    sides; every row is used, ``1 - test_share`` of keys for training and the rest for testing.
    """
    rows = cleaned.where(F.col(LABEL).isNotNull() & F.col(CREATED).isNotNull())
    unit = (F.xxhash64("unique_key").cast("double") / F.lit(2.0**64)) + F.lit(0.5)
    return rows.select(
        "unique_key",
        F.coalesce(F.col(TYPE), F.lit("(none)")).alias("complaint_type"),
        F.col("borough"),
        F.coalesce(F.col("agency"), F.lit("(none)")).alias("agency"),
        F.hour(CREATED).cast("string").alias("hour"),
        F.dayofweek(CREATED).cast("string").alias("weekday"),
        F.month(CREATED).cast("string").alias("month"),
        F.year(CREATED).cast("double").alias("year"),
        F.col(LABEL).cast("double").alias("label"),
        F.when(unit < F.lit(1.0 - test_share), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def resolution_regressor(kind: str) -> tuple[Estimator, list[dict]]:
    """The regressor and the parameters to choose from: ``gbt`` for boosted trees, anything else for a linear model."""
    if kind == "gbt":
        trees = GBTRegressor(maxIter=30, seed=7)
        return trees, ParamGridBuilder().addGrid(trees.maxDepth, [2, 4]).build()
    linear = LinearRegression(elasticNetParam=0.0, solver="l-bfgs")
    return linear, ParamGridBuilder().addGrid(linear.regParam, [0.01, 0.1, 1.0, 10.0]).build()


def fit_resolution_model(features: DataFrame, kind: str = "linear", hash_size: int = 1 << 12) -> PipelineModel:
    """Train on the training split, choosing the regularisation on a fifth of its requests (actions).

    Features are hashed into ``hash_size`` columns, so free-text categories need no list of their values. Durations are mostly
    zero with a long tail, so the features explain little; the grid reaches strong regularisation, which lets the model fall
    back towards the mean instead of fitting noise.
    """
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, "year"], outputCol="features", numFeatures=hash_size)
    regressor, grid = resolution_regressor(kind)
    held_out = F.pmod(F.xxhash64("unique_key", F.lit("validation")), F.lit(5)) == 0
    train = hasher.transform(features.where(F.col("split") == "train")).select("label", "features", held_out.alias("held_out")).persist()
    check = train.where("held_out")
    evaluator = RegressionEvaluator(metricName="rmse")
    errors = [evaluator.evaluate(regressor.fit(train.where("not held_out"), choice).transform(check)) for choice in grid]
    best = regressor.fit(train, grid[errors.index(min(errors))])
    train.unpersist()
    return PipelineModel([hasher, best])


def evaluate_resolution_model(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``split, n, rmse, mae, baseline_rmse, baseline_mae, r2`` per split.

    The baseline predicts the training mean for every request; ``r2`` is measured against that baseline.
    """
    mean = features.where(F.col("split") == "train").agg(F.avg("label")).first()[0] or 0.0
    scored = model.transform(features)
    err = F.col("prediction") - F.col("label")
    base = F.lit(float(mean)) - F.col("label")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.avg(F.abs(base)).alias("baseline_mae"),
        (F.lit(1.0) - F.sum(err * err) / F.sum(base * base)).alias("r2"),
    )


def complaint_volume_forecast(cleaned: DataFrame, level_months: int = 3, season_weight: float = 0.5) -> DataFrame:
    """``borough, complaint_type, month_start, forecast_n, last_n, backtest_mae, naive_mae`` per series.

    Series are the five boroughs x complaint types, counted per calendar month and zero-filled from the first
    to the last month of the data. The forecast for the month after ``m`` is
    ``(1 - season_weight) * mean(last level_months counts up to m) + season_weight * count(m - 11)``, or the
    level alone without a year of history. ``backtest_mae`` scores the same rule one month ahead over the
    history; ``naive_mae`` scores "next month equals this month".
    """
    rows = five_boroughs(cleaned).where(F.col(CREATED).isNotNull() & F.col(TYPE).isNotNull())
    month = F.trunc(F.to_date(F.col(CREATED)), "month").alias("month_start")
    counted = new_work_dir(cleaned.sparkSession, "monthly-counts")
    rows.groupBy("borough", TYPE, month).agg(F.count(F.lit(1)).alias("n")).write.parquet(counted)
    monthly = cleaned.sparkSession.read.parquet(counted)
    span = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).first()
    if span is None or span["lo"] is None:
        return monthly.select(
            "borough", TYPE, "month_start", F.lit(None).cast("double").alias("forecast_n"),
            F.col("n").alias("last_n"), F.lit(None).cast("double").alias("backtest_mae"),
            F.lit(None).cast("double").alias("naive_mae"),
        ).limit(0)
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    series = monthly.select("borough", TYPE).distinct()
    grid = series.select("borough", TYPE, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = grid.join(monthly, ["borough", TYPE, "month_start"], "left").select(
        "borough", TYPE, "month_start", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
    )
    w = Window.partitionBy("borough", TYPE).orderBy("month_start")
    level = F.avg("n").over(w.rowsBetween(-(level_months - 1), 0))
    season = F.lag("n", 11).over(w)
    forecast = F.when(season.isNotNull(), (1.0 - season_weight) * level + season_weight * season).otherwise(level)
    steps = filled.select(
        "borough", TYPE, "month_start", "n", forecast.alias("f_next"), F.lead("n", 1).over(w).alias("actual_next")
    )
    return steps.groupBy("borough", TYPE).agg(
        F.add_months(F.max("month_start"), 1).alias("month_start"),
        F.max_by("f_next", "month_start").alias("forecast_n"),
        F.max_by("n", "month_start").alias("last_n"),
        F.avg(F.abs(F.col("f_next") - F.col("actual_next"))).alias("backtest_mae"),
        F.avg(F.abs(F.col("n") - F.col("actual_next"))).alias("naive_mae"),
    )

"""Temperature forests: training with the previous-day stage saved in front,
reloading, scoring, importances and next-day forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.ml.colour import assemble_features
from tessera.ml.metrics import regression_metrics
from tessera.ml.split import split_train_validation
from tessera.ml.stages import sql_feature_stage
from tessera.operators.weather import with_day_of_year, with_previous_day

LAGGED_FEATURES = ["latitude", "longitude", "elevation", "day", "yesterday_tmax"]
SEASONAL_FEATURES = ["latitude", "longitude", "elevation", "day"]


def tmax_with_yesterday(daily: DataFrame) -> DataFrame:
    """Daily rows with ``day`` and the same station's ``yesterday_tmax``."""
    paired = with_previous_day(daily, "station", "date", "tmax", "yesterday_tmax")
    return with_day_of_year(paired).select("station", "date", "latitude", "longitude", "elevation",
                                           "tmax", "day", "yesterday_tmax")


def _forest(features: list[str], trees: int, depth: int, seed: int) -> Pipeline:
    return Pipeline(stages=[
        assemble_features(features),
        RandomForestRegressor(featuresCol="features", labelCol="tmax", numTrees=trees, maxDepth=depth,
                              seed=seed)])


def fit_lagged_forest(daily: DataFrame, trees: int = 25, depth: int = 10, seed: int = 42,
                      train_share: float = 0.8) -> tuple[PipelineModel, DataFrame]:
    """Pairs rows with the previous day first, then splits 80/20 and fits.

    Returns ``(model, validation predictions)``; the model starts with the SQL
    pairing stage, so it scores raw daily rows.
    """
    examples = tmax_with_yesterday(daily).where(F.col("tmax").isNotNull() & F.col("yesterday_tmax").isNotNull())
    train, validation = split_train_validation(examples, ["station", "date"], train_share, seed)
    fitted = _forest(LAGGED_FEATURES, trees, depth, seed).fit(train.cache())
    model = PipelineModel(stages=[sql_feature_stage("previous_day"), *fitted.stages])
    train.unpersist()
    return model, fitted.transform(validation)


def fit_seasonal_forest(daily: DataFrame, trees: int = 40, depth: int = 11, seed: int = 42,
                        train_share: float = 0.8) -> tuple[PipelineModel, DataFrame]:
    """Forest from location and day of year alone; returns ``(model, validation predictions)``."""
    examples = with_day_of_year(daily.where(F.col("tmax").isNotNull()))
    train, validation = split_train_validation(examples, ["station", "date"], train_share, seed)
    fitted = _forest(SEASONAL_FEATURES, trees, depth, seed).fit(train.cache())
    model = PipelineModel(stages=[sql_feature_stage("day"), *fitted.stages])
    train.unpersist()
    return model, fitted.transform(validation)


def backtest_years(examples: DataFrame, trees: int = 25, depth: int = 10, seed: int = 42) -> list[tuple]:
    """Score every year but the first with a forest that learned from the years before it alone.

    ``examples`` are rows of :func:`tmax_with_yesterday` with both values. Per year, ascending:
    the year, the numbers of rows learned from and scored, the forest's rmse and r2, and those of
    repeating yesterday's value. A place or height that isn't known is a value of its own.
    """
    rows = examples.fillna(-9999.0, ["latitude", "longitude", "elevation"]).withColumn("year", F.year("date"))
    sizes = {r.year: r["count"] for r in rows.groupBy("year").count().orderBy("year").collect()}
    results, before = [], 0
    for year, size in sizes.items():
        if before:
            model = _forest(LAGGED_FEATURES, trees, depth, seed).fit(rows.where(F.col("year") < year))
            scored = rows.where(F.col("year") == year)
            forest = regression_metrics(model.transform(scored)).first()
            repeated = regression_metrics(scored, prediction="yesterday_tmax").first()
            results.append((year, before, size, forest.rmse, forest.r2, repeated.rmse, repeated.r2))
        before += size
    return results


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_saved_model(path: str, daily: DataFrame) -> DataFrame:
    """``station, date, tmax, prediction`` for every raw row the saved model can score."""
    return load_model(path).transform(daily).select("station", "date", "tmax", "prediction")


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """``(feature, importance)`` of a pipeline's forest, named by its assembler's inputs."""
    assembler = [s for s in model.stages if hasattr(s, "getInputCols")][-1]
    forest = [s for s in model.stages if isinstance(s, RandomForestRegressionModel)][-1]
    imp = forest.featureImportances.toArray()
    return [(name, float(imp[i])) for i, name in enumerate(assembler.getInputCols())]


def forecast_next_day(model: PipelineModel, daily: DataFrame) -> DataFrame:
    """``station, date, prediction`` for the day after each station's latest reading.

    A placeholder reading is added for that day with the station's facts; the
    model's own pairing stage attaches the latest reading as yesterday's value.
    A null latest tmax gives a null prediction.
    """
    cols = ["station", "date", "latitude", "longitude", "elevation", "tmax"]
    last = daily.groupBy("station").agg(F.max("date").alias("_last"))
    latest = (daily.select(*cols).join(last.withColumnRenamed("station", "_s"),
                                       (F.col("station") == F.col("_s")) & (F.col("date") == F.col("_last")))
              .select(*cols).distinct())
    placeholder = (latest.groupBy("station")
                   .agg(F.date_add(F.max("date"), 1).alias("date"), F.max("latitude").alias("latitude"),
                        F.max("longitude").alias("longitude"), F.max("elevation").alias("elevation"))
                   .withColumn("tmax", F.lit(None).cast("float")))
    rows = latest.unionByName(placeholder.select(*latest.columns))
    scored = model.transform(rows).select("station", "date", "prediction")
    return (placeholder.select("station", "date")
            .join(scored, ["station", "date"], "left")
            .groupBy("station", "date").agg(F.max("prediction").alias("prediction")))

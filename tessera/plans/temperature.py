"""Temperature model jobs: previous-day features, a persistence baseline, training,
saving, reloading, scoring and next-day forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.metrics import regression_metrics
from tessera.ml.weather import (backtest_years, feature_importances, fit_lagged_forest, fit_seasonal_forest,
                                forecast_next_day, load_model, save_model, tmax_with_yesterday)
from tessera.session import fresh_dir, store
from tessera.sources.files import scan_delimited
from tessera.sources.schemas import DAILY_TMAX
from tessera.sources.tables import read_table


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_tmax")


def tmax_with_yesterday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings with ``day`` and the previous day's ``yesterday_tmax``."""
    return tmax_with_yesterday(_daily(spark, tables_dir))


def persistence_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, rmse, r2`` of predicting each day's maximum with yesterday's."""
    paired = tmax_with_yesterday(_daily(spark, tables_dir))
    return regression_metrics(paired.withColumn("prediction", F.col("yesterday_tmax")), "tmax", "prediction")


def _rmse_r2(predictions: DataFrame) -> DataFrame:
    return regression_metrics(predictions, "tmax", "prediction").select("rmse", "r2")


def weather_train_job(spark: SparkSession, daily_path: str, model_path: str | None = None,
                      trees: int = 25, depth: int = 10, seed: int = 42) -> DataFrame:
    """Headerless six-field CSV in; fits the lagged forest, saves it (pairing stage
    first) to ``model_path`` and returns validation ``rmse, r2``."""
    daily = scan_delimited(spark, daily_path, DAILY_TMAX)
    model, validation = fit_lagged_forest(daily, trees, depth, seed)
    save_model(model, model_path or fresh_dir(spark, "weather_model"))
    return _rmse_r2(validation)


def seasonal_forest(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                    trees: int = 40, depth: int = 11, seed: int = 42) -> DataFrame:
    """Fits the location-and-season forest, saves it to ``model_path`` and returns
    validation ``rmse, r2``."""
    model, validation = fit_seasonal_forest(_daily(spark, tables_dir), trees, depth, seed)
    save_model(model, model_path or fresh_dir(spark, "seasonal_model"))
    return _rmse_r2(validation)


def weather_backtest(spark: SparkSession, tables_dir: str, trees: int = 25, depth: int = 10, seed: int = 42) -> DataFrame:
    """How well the lagged forest would have forecast each past year, against repeating yesterday's value.

    ``year, train_rows, scored_rows, rmse, r2, baseline_rmse, baseline_r2`` for every year but the first.
    """
    examples = tmax_with_yesterday(_daily(spark, tables_dir)).where("tmax IS NOT NULL AND yesterday_tmax IS NOT NULL")
    # Stored in a fixed order, since a forest draws its samples by position: the same seed then gives the same scores.
    examples = store(examples.repartition("station", "date").sortWithinPartitions(*examples.columns), fresh_dir(spark, "examples"))
    return spark.createDataFrame(backtest_years(examples, trees, depth, seed),
                                 "year int, train_rows long, scored_rows long, rmse double, r2 double, baseline_rmse double, baseline_r2 double")


def weather_test(spark: SparkSession, tables_dir: str, model_path: str,
                 importances_path: str | None = None) -> DataFrame:
    """``n, rmse, r2`` of the saved model over the raw readings it can score.

    The forest's named feature importances are reported alongside, as JSON
    lines under ``importances_path`` (a fresh folder when omitted).
    """
    model = load_model(model_path)
    imp = spark.createDataFrame(feature_importances(model), "feature string, importance double")
    imp.coalesce(1).write.mode("overwrite").json(importances_path or fresh_dir(spark, "weather_importances"))
    return regression_metrics(model.transform(_daily(spark, tables_dir)), "tmax", "prediction")


def weather_feature_importances(spark: SparkSession, model_path: str) -> DataFrame:
    """``feature, importance`` of the saved forest."""
    return spark.createDataFrame(feature_importances(load_model(model_path)), "feature string, importance double")


def score_saved_model(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """``station, date, tmax, prediction`` from the saved model over raw readings."""
    return load_model(model_path).transform(_daily(spark, tables_dir)).select(
        "station", "date", "tmax", "prediction")


def weather_tomorrow(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """``station, date, prediction`` for the day after each station's latest reading."""
    return forecast_next_day(load_model(model_path), _daily(spark, tables_dir))


TMAX_WITH_YESTERDAY_SQL = """
SELECT t.station, t.date, t.latitude, t.longitude, t.elevation, t.tmax,
       CAST(dayofyear(t.date) AS INTEGER) AS day, y.tmax AS yesterday_tmax
FROM daily_tmax t JOIN daily_tmax y ON t.station = y.station AND y.date = t.date - INTERVAL 1 DAY
"""

PERSISTENCE_FORECAST_METRICS_SQL = f"""
WITH p AS (SELECT CAST(tmax AS DOUBLE) AS y, CAST(yesterday_tmax AS DOUBLE) AS f
           FROM ({TMAX_WITH_YESTERDAY_SQL}) q WHERE tmax IS NOT NULL AND yesterday_tmax IS NOT NULL),
m AS (SELECT avg(y) AS mean FROM p)
SELECT count(*) AS n,
       CASE WHEN count(*) > 0 THEN sqrt(sum((y - f) * (y - f)) / count(*)) END AS rmse,
       CASE WHEN sum((y - m.mean) * (y - m.mean)) > 0
            THEN 1 - sum((y - f) * (y - f)) / sum((y - m.mean) * (y - m.mean)) END AS r2
FROM p, m
"""

"""Model invariants: held-out skill, importances, reload and forecasts."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.ml.metrics import regression_metrics, weighted_f1
from tessera.ml.split import split_train_validation, train_share_column
from tessera.ml.weather import (feature_importances, fit_lagged_forest, forecast_next_day, load_model, save_model,
                                score_saved_model)
from tessera.plans import colour, property as prop, temperature
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_split_is_disjoint_complete_and_stable(spark, tables):
    df = read_table(spark, tables, "colour_samples")
    train, val = split_train_validation(df, ["R", "G", "B", "word"], 0.75, 3)
    assert train.count() + val.count() == df.count()
    again, _ = split_train_validation(df.repartition(7), ["R", "G", "B", "word"], 0.75, 3)
    assert sorted(map(tuple, train.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    ids = spark.range(20000).select(F.col("id").alias("property_id"))
    share = ids.select(train_share_column(["property_id"], 0.8, 42).alias("s")).where("s = 'train'").count() / 20000
    assert abs(share - 0.8) < 0.01


def test_lagged_forest_beats_the_mean_and_reloads(spark, tables, scratch):
    daily = read_table(spark, tables, "daily_tmax")
    model, validation = fit_lagged_forest(daily, trees=10, depth=6)
    m = regression_metrics(validation, "tmax", "prediction").first()
    assert m.r2 > 0
    imps = feature_importances(model)
    assert [n for n, _ in imps] == ["latitude", "longitude", "elevation", "day", "yesterday_tmax"]
    assert abs(sum(v for _, v in imps) - 1) < 1e-9 and all(0 <= v <= 1 for _, v in imps)
    path = save_model(model, os.path.join(scratch, "model"))
    before = sorted(map(tuple, model.transform(daily).select("station", "date", "prediction").collect()))
    after = sorted((r.station, r.date, r.prediction) for r in score_saved_model(path, daily).collect())
    assert before == after
    fc = forecast_next_day(load_model(path), daily)
    stations = daily.select("station").distinct().count()
    assert fc.count() == stations and fc.select("station").distinct().count() == stations


def test_persistence_metrics_are_finite(spark, tables):
    m = temperature.persistence_forecast_metrics(spark, tables).first()
    assert m.n > 0 and m.rmse > 0 and m.r2 <= 1


def test_colour_classifiers_beat_the_majority_word(spark, tables):
    samples = colour.complete_samples(read_table(spark, tables, "colour_samples"))
    trained = colour.trained_colour_models(samples, max_iter=60)
    train, val = split_train_validation(samples, ["R", "G", "B", "word"], 0.75, 42)
    top = train.groupBy("word").count().orderBy(F.desc("count"), "word").first().word
    base = weighted_f1(val.withColumn("predicted", F.lit(top)), "word", "predicted").first().f1
    for kind, (_, f1) in trained.items():
        assert base < f1 <= 1, kind


def test_property_forests_and_forecast(spark, tables):
    scores = {r.target: r for r in prop.property_value_forests(spark, tables).collect()}
    assert scores["IMPROVEMENT_VALUE"].r2 > 0 and scores["LAND_VALUE"].r2 > 0
    assert abs(scores["mean"].r2 - (scores["IMPROVEMENT_VALUE"].r2 + scores["LAND_VALUE"].r2) / 2) < 1e-12
    imp = prop.property_feature_importances(spark, tables)
    sums = imp.groupBy("target").agg(F.sum("importance").alias("s"), F.count("*").alias("n")).collect()
    assert all(abs(r.s - 1) < 1e-9 and r.n == 28 for r in sums)
    fc = prop.property_forecast(spark, tables, 2026)
    n = prop.property_year_snapshot(spark, tables).count()
    assert fc.count() == 2 * n and fc.where(F.col("LAND_VALUE").isNull()).count() == 0
    with pytest.raises(ValueError):
        prop.property_forecast(spark, tables, 2024)

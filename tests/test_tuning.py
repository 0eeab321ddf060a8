"""Forest sizes chosen by cross-validation over properties."""

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tessera.ml.metrics import regression_metrics
from tessera.ml.property import fit_property_forests, predict_targets, tune_forest
from tessera.operators.panel import feature_columns
from tessera.plans.property import tune_property_forests

TARGET = "LAND_VALUE"


def _rows(spark, first, last, value):
    """Three years of each property with one telling feature, made up for the test."""
    lag = "1_YEAR_AGO_LAND_VALUE"
    base = spark.range(first, last).select(F.col("id").alias("property_id"), F.explode(F.array(*map(F.lit, (1, 2, 3)))).alias("YEAR"))
    known = F.pmod(F.xxhash64("property_id"), F.lit(1000)).cast("double")
    return base.select("property_id", *[known.alias(lag) if c == lag else F.lit(1.0).alias(c) if c != "YEAR" else F.col(c) for c in feature_columns()],
                       value(known).alias(TARGET))


def test_deeper_forest_wins_and_held_out_rows_change_only_their_score(spark):
    train, steady = _rows(spark, 0, 90, lambda v: 2 * v), _rows(spark, 90, 120, lambda v: 2 * v)
    settings = [(5, 6), (5, 1), (5, 6)]
    scores = tune_forest(train, steady, TARGET, settings)
    assert [(t, d, chosen) for _, t, d, _, chosen, _ in scores] == [(5, 1, False), (5, 6, True)]
    assert scores[0][5] is None and scores[1][3] > scores[0][3] and scores[1][5] > 0
    # The held-out score is that of a forest of this size fitted on all train rows.
    alone = predict_targets(fit_property_forests(train, [TARGET], trees=5, depth=6), steady)
    assert scores[1][5] == pytest.approx(regression_metrics(alone, TARGET, f"pred_{TARGET}").first().r2)
    turned = tune_forest(train, _rows(spark, 90, 120, lambda v: -v), TARGET, settings)
    assert [row[:5] for row in turned] == [row[:5] for row in scores] and turned[1][5] < 0


def test_nothing_is_chosen_without_scores(spark):
    equal = _rows(spark, 0, 40, lambda v: F.lit(7.0))
    assert tune_forest(equal, equal, TARGET, [(2, 1), (2, 2)]) == [(TARGET, 2, 1, None, False, None), (TARGET, 2, 2, None, False, None)]
    assert tune_forest(equal.limit(0), equal, TARGET, [(2, 1)]) == [(TARGET, 2, 1, None, False, None)]


def test_panel_without_complete_properties(spark, data_root):
    rows = tune_property_forests(spark, f"{data_root}/odd").collect()
    assert len(rows) == 8 and not any(r.chosen or r.r2 is not None for r in rows)


def test_forests_learn_from_no_more_partitions_than_cores(spark, monkeypatch):
    seen, fit = [], RandomForestRegressor.fit

    def counted(self, rows, params=None):
        seen.append(rows.rdd.getNumPartitions())
        return fit(self, rows, params)

    monkeypatch.setattr(RandomForestRegressor, "fit", counted)
    rows = _rows(spark, 0, 60, lambda v: 2 * v).repartition(30)
    fit_property_forests(rows, [TARGET], trees=2, depth=2)
    tune_forest(rows, rows, TARGET, [(2, 2)])
    assert len(seen) == 5 and max(seen) <= spark.sparkContext.defaultParallelism

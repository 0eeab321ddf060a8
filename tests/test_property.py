"""Property snapshots, stacking, ageing and the fed-forward forecast."""

import pytest
from pyspark.ml import Transformer
from pyspark.sql import functions as F

from tessera.ml.property import forecast_years
from tessera.operators.panel import advance_year, panel_schema, stack_years, year_snapshot

STATIC = ["YEAR_BUILT"]


def panel(spark, rows):
    schema = panel_schema(2006, 2024, STATIC)
    full = []
    for pid, lands in rows:
        vals = [pid, 1990.0]
        for y in range(2006, 2025):
            vals += [1000.0 + y, lands.get(y, float(y)), 3]
        full.append(tuple(vals))
    return spark.createDataFrame(full, schema)


def test_snapshot_lags_and_labels(spark):
    p = panel(spark, [(1, {2022: 10.0, 2023: 20.0, 2024: 30.0})])
    r = year_snapshot(p, 2024, 2, STATIC).first()
    assert (r["2_YEAR_AGO_LAND_VALUE"], r["1_YEAR_AGO_LAND_VALUE"], r.LAND_VALUE) == (10.0, 20.0, 30.0)
    assert r.OCCUPANCY == 3 and r.YEAR == 2024
    assert "1_YEAR_AGO_LAND_VALUE" not in year_snapshot(p, 2024, 0, STATIC).columns


def test_missing_lookback_year_is_an_error(spark):
    with pytest.raises(ValueError):
        year_snapshot(panel(spark, [(1, {})]), 2010, 5, STATIC)


def test_advance_year(spark):
    p = panel(spark, [(1, {2022: 10.0, 2023: 20.0, 2024: 30.0})])
    r = advance_year(year_snapshot(p, 2024, 2, STATIC), 2, STATIC).first()
    assert (r.YEAR, r["2_YEAR_AGO_LAND_VALUE"], r["1_YEAR_AGO_LAND_VALUE"], r.OCCUPANCY) == (2025, 20.0, 30.0, 3)
    twice = advance_year(advance_year(year_snapshot(p, 2024, 2, STATIC), 2, STATIC).withColumns(
        {"IMPROVEMENT_VALUE": F.lit(0.0), "LAND_VALUE": F.lit(0.0)}), 2, STATIC).first()
    assert twice.YEAR == 2026


def test_stack_is_one_row_per_property_and_year(spark):
    p = panel(spark, [(1, {}), (2, {})])
    s = stack_years(p, (2013, 2017, 2024), 5, STATIC)
    assert sorted((r.property_id, r.YEAR) for r in s.collect()) == [(i, y) for i in (1, 2) for y in (2013, 2017, 2024)]


class PlusTen(Transformer):
    """A stand-in model: next value = lag 1 + 10."""

    def __init__(self, src, out):
        super().__init__()
        self.src, self.out = src, out

    def _transform(self, df):
        return df.withColumn(self.out, F.col(self.src) + 10.0)


def test_forecast_feeds_predictions_forward_on_the_same_property(spark):
    p = panel(spark, [(7, {2022: 10.0, 2023: 20.0, 2024: 30.0}), (8, {2024: 100.0})])
    latest = year_snapshot(p, 2024, 2, STATIC).where("property_id = 7")
    models = {"IMPROVEMENT_VALUE": PlusTen("1_YEAR_AGO_IMPROVEMENT_VALUE", "pred_IMPROVEMENT_VALUE"),
              "LAND_VALUE": PlusTen("1_YEAR_AGO_LAND_VALUE", "pred_LAND_VALUE")}
    out = forecast_years(models, latest, 2027, 2024, lookback=2, static_cols=STATIC)
    got = {r.YEAR: r.LAND_VALUE for r in out.collect()}
    assert got == {2025: 40.0, 2026: 50.0, 2027: 60.0}
    assert {r.property_id for r in out.collect()} == {7}
    with pytest.raises(ValueError):
        forecast_years(models, latest, 2024, 2024, lookback=2, static_cols=STATIC)

"""Forecasts scored year by year on made-up readings."""

import math
import random
from datetime import date, timedelta

from tessera.plans.temperature import weather_backtest

SHAPE = "station string, date date, latitude float, longitude float, elevation float, tmax float"


def readings(last_year_shift=0.0):
    draw = random.Random(2)
    rows = []
    for station, height in (("a", 10.0), ("b", None)):
        for n in range(3 * 365):
            day = date(2019, 1, 1) + timedelta(n)
            value = round(15 - 12 * math.cos(2 * math.pi * n / 365) + draw.gauss(0, 3), 1) + last_year_shift * (day.year == 2021)
            rows.append((station, day, 49.0, -123.0, height, None if n % 50 == 7 else value))
    return rows + rows[:3]


def scores(spark, folder, rows):
    spark.createDataFrame(rows, SHAPE).write.parquet(f"{folder}/daily_tmax.parquet")
    return weather_backtest(spark, folder, trees=8, depth=5).collect()


def test_each_year_is_scored_by_what_came_before(spark, scratch):
    rows = readings()
    got = scores(spark, f"{scratch}/tables", rows)
    pairs = [(r[1].year, r[5], p[5]) for r in rows for p in rows
             if r[0] == p[0] and (r[1] - p[1]).days == 1 and None not in (r[5], p[5])]
    assert [r.year for r in got] == [2020, 2021]
    for r in got:
        truth = [(a, b) for year, a, b in pairs if year == r.year]
        error, mean = sum((a - b) ** 2 for a, b in truth), sum(a for a, _ in truth) / len(truth)
        assert (r.train_rows, r.scored_rows) == (sum(year < r.year for year, *_ in pairs), len(truth))
        assert math.isclose(r.baseline_rmse, math.sqrt(error / len(truth)), rel_tol=1e-5)
        assert math.isclose(r.baseline_r2, 1 - error / sum((a - mean) ** 2 for a, _ in truth), rel_tol=1e-4)
        assert r.r2 > 0 and r.rmse < r.baseline_rmse
    # What happens in a year changes no score of an earlier one.
    later = scores(spark, f"{scratch}/changed", readings(9.0))
    assert later[0] == got[0] and later[1].rmse > got[1].rmse
    assert scores(spark, f"{scratch}/one", [r for r in rows if r[1].year == 2019]) == []

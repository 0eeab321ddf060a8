"""Page-view hours and top pages; observation cleaning, ranges and widest ranges."""

import gzip
import os

from pyspark.sql import functions as F

from tessera.operators.weather import clean_observations, daily_range, with_previous_day
from tessera.plans.pageviews import top_pages, top_pages_per_hour_job
from tessera.plans.weather import widest_range, widest_range_sql
from tessera.sources.files import hour_from_file_name
from tessera.sources.schemas import OBSERVATIONS


def test_hour_from_file_name(spark):
    df = spark.createDataFrame([("views-20240102-030000.gz",), ("pagecounts-20240801-120000",)], "f string")
    assert [r[0] for r in df.select(hour_from_file_name(F.col("f"))).collect()] == ["20240102-03", "20240801-12"]


def _views(spark, rows):
    return spark.createDataFrame(rows, "hour string, language string, title string, views bigint")


def test_top_pages_keep_ties_and_skip_filtered_rows(spark):
    rows = [("h", "en", t, v) for t, v in [("A", 7), ("B", 7), ("C", 2), ("Main_Page", 90), ("Special:X", 80)]]
    rows += [("h", "de", "D", 70), ("h", "en.m", "E", 99), ("h", "en", None, 99), ("h", "en", "Main_page", 6)]
    rows += [("n", "en", "X", None)]
    got = sorted(map(tuple, top_pages(_views(spark, rows)).collect()))
    assert got == [("h", "A", 7), ("h", "B", 7)]


def test_repeated_title_is_not_summed(spark):
    got = top_pages(_views(spark, [("h", "en", "A", 3), ("h", "en", "A", 3), ("h", "en", "B", 5)])).collect()
    assert [tuple(r) for r in got] == [("h", "B", 5)]
    both = top_pages(_views(spark, [("h", "en", "A", 5), ("h", "en", "A", 5)])).count()
    assert both == 2


def test_top_pages_plan_limits_rows_before_the_shuffle(spark):
    plan = top_pages(_views(spark, [("h", "en", "A", 1)]))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_dump_files_are_read_with_their_hour(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with gzip.open(os.path.join(src, "pagecounts-20240102-030000.gz"), "wt") as f:
        f.write("en A 7 100\nen B 7 100\nen Main_Page 90 1\nfr C 99 1\n")
    with gzip.open(os.path.join(src, "pagecounts-20240102-040000.gz"), "wt") as f:
        f.write("en D 1 1\n")
    got = sorted(map(tuple, top_pages_per_hour_job(spark, src, os.path.join(scratch, "out")).collect()))
    assert got == [("20240102-03", "A", 7), ("20240102-03", "B", 7), ("20240102-04", "D", 1)]


def _obs(spark, rows):
    full = [tuple(list(r) + [None] * (8 - len(r))) for r in rows]
    return spark.createDataFrame(full, OBSERVATIONS)


def test_clean_and_range(spark):
    obs = _obs(spark, [("CA1", "20240101", "TMAX", 215, None, None, "C"),
                       ("CA1", "20240101", "TMIN", -35, None, None, "C"),
                       ("US1", "20240101", "TMAX", 100, None, None, "C"),
                       ("CA2", "20240101", "TMAX", 300, None, "X", "C"),
                       ("ca3", "20240101", "TMAX", 1, None, None, "C")])
    assert [tuple(r) for r in clean_observations(obs).collect()] == [("CA1", "20240101", 21.5)]
    assert [r.range for r in daily_range(obs).collect()] == [25.0]


def test_range_flag_column_and_duplicates(spark):
    obs = _obs(spark, [("S", "d", "TMAX", 100, "H", None), ("S", "d", "TMIN", 0, None, None),
                       ("S", "d", "TMAX", 90, None, None), ("S", "e", "TMAX", 5, None, None)])
    assert sorted(r.range for r in daily_range(obs).collect()) == [9.0, 10.0]
    assert [r.range for r in daily_range(obs, "mflag").collect()] == [9.0]


def test_widest_range_keeps_ties_in_both_forms(spark):
    obs = _obs(spark, [("A", "d", "TMAX", 100), ("A", "d", "TMIN", 0), ("B", "d", "TMAX", 50),
                       ("B", "d", "TMIN", -50), ("C", "d", "TMAX", 10), ("C", "d", "TMIN", 0),
                       ("A", "e", "TMAX", None), ("A", "e", "TMIN", 0)])
    df_form = sorted(map(tuple, widest_range(obs).collect()))
    sql_form = sorted(map(tuple, widest_range_sql(obs).collect()))
    assert df_form == sql_form == [("d", "A", 10.0), ("d", "B", 10.0)]


def test_previous_day_respects_gaps_and_year_end(spark):
    import datetime as dt
    d = dt.date
    df = spark.createDataFrame([("S", d(2024, 2, 28), 1.0), ("S", d(2024, 2, 29), 2.0), ("S", d(2024, 3, 2), 3.0),
                                ("S", d(2024, 12, 31), 4.0), ("S", d(2025, 1, 1), 5.0)],
                               "station string, date date, tmax float")
    got = sorted((r.date, r.yesterday_tmax) for r in with_previous_day(df).collect())
    assert got == [(d(2024, 2, 29), 1.0), (d(2025, 1, 1), 4.0)]

"""Inputs at the edge of what the jobs promise: large sums, near values, odd white space, empty topics."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.logs import log_time, parse_access_log
from tessera.functions.text import words
from tessera.ml.stages import sql_feature_stage
from tessera.operators.traffic import correlation_from_moments
from tessera.operators.weather import with_previous_day
from tessera.plans.draws import monte_carlo_steps
from tessera.plans.logs import correlate_traffic_files
from tessera.sources.schemas import POINT_MESSAGES
from tessera.sources.tables import read_table
from tessera.streaming import points


def test_correlation_of_very_large_sums(spark):
    row = spark.sql("""SELECT 200000000L AS n, 400000000L AS sx, 9000000000000000000L AS sy, CAST(1000000000 AS DECIMAL(38,0)) AS sxx,
                       CAST('1000000000000000000000000000000' AS DECIMAL(38,0)) AS syy,
                       CAST('20000000000000000000' AS DECIMAL(38,0)) AS sxy""")
    r = correlation_from_moments(row).first().r
    want = (2e8 * 2e19 - 4e8 * 9e18) / math.sqrt(2e8 * 1e9 - 4e8 ** 2) / math.sqrt(2e8 * 1e30 - 9e18 ** 2)
    assert r == pytest.approx(want)


def test_lines_with_white_space_of_any_script_or_a_line_end_are_dropped(spark):
    good = 'h - - [05/Mar/2021:01:02:03 +0000] "GET /p HTTP/1.0" 200 5'
    bad = [good.replace("h -", "h x -", 1), good.replace("/p", "/p　q"), good + "\n", good + "\u0085", good + " "]
    lines = spark.createDataFrame([(line,) for line in [good, *bad]], "value string")
    assert [tuple(r) for r in parse_access_log(lines).collect()] == [("h", "05/Mar/2021:01:02:03", "/p", 5)]
    times = spark.createDataFrame([("05/Mar/2021:01:02:60",), ("05/Mar/2021:01:02:59",)], "t string").select(log_time(F.col("t")))
    assert [r[0] is None for r in times.collect()] == [True, False]


def test_each_word_is_lower_cased_by_itself(spark):
    df = spark.createDataFrame([("ΟΔΟΣ.ΑΒ ΟΔΟΣ",)], "t string")
    first, _, last = df.select(words(df.t)).first()[0]
    assert first == last


def test_saved_previous_day_stage_equals_the_operator(spark, data_root):
    daily = read_table(spark, f"{data_root}/odd", "daily_tmax")
    stage = sql_feature_stage("previous_day").transform(daily)
    columns = ["station", "date", "tmax", "yesterday_tmax"]
    got, want = (sorted(map(str, df.select(columns).collect())) for df in (stage, with_previous_day(daily)))
    assert got == want and got


def topic(spark, scratch, values):
    path = os.path.join(scratch, "topic")
    rows = [(i, 0, None, bytearray(v, "utf-8")) for i, v in enumerate(values)]
    if rows:
        spark.createDataFrame(rows, POINT_MESSAGES).repartition(len(rows)).write.parquet(path)
    else:
        os.makedirs(path)
    return path


def test_empty_topic(spark, scratch):
    path = topic(spark, scratch, [])
    assert tuple(points.stream_moments_job(spark, path).first()) == (0, None, None, None, None, None)
    assert tuple(points.stream_regression_job(spark, path).first()) == (None, None)
    assert points.stream_decoded_points_job(spark, path).count() == 0


def test_regression_of_near_x_values(spark, scratch):
    line = points.stream_regression_job(spark, topic(spark, scratch, ["100000000 1", "100000001 3"])).first()
    assert line.beta == pytest.approx(2)


def test_a_stopped_stream_says_so_and_resumes(spark, scratch):
    path, sink, state = topic(spark, scratch, [f"{i} {i}" for i in range(12)]), f"{scratch}/sink", f"{scratch}/state"
    with pytest.raises(TimeoutError, match="resume from checkpoint"):
        points.stream_decoded_points_job(spark, path, sink, state, timeout=0.01, max_per_trigger=1)
    assert points.stream_decoded_points_job(spark, path, sink, state).count() == 12


def test_short_traffic_lines(spark, scratch):
    with open(f"{scratch}/traffic", "w") as file:
        file.write("a 5\na 7 x\nb 1\n 9\nb  3\nb -\n\nc\n")
    row = correlate_traffic_files(spark, f"{scratch}/traffic").first()
    assert tuple(row)[:6] == (2, 3, 13, 5, 145, 25) and row.r == pytest.approx(1)


def test_monte_carlo_steps_estimate_e(spark, data_root):
    steps = [r.steps for r in monte_carlo_steps(spark, f"{data_root}/sf0.1").collect()]
    assert min(steps) >= 2 and sum(steps) / len(steps) == pytest.approx(math.e, abs=0.05)

"""Streaming point decoding, running sums and regression, across batches and restarts."""

import os

from tessera.functions.points import parse_points
from tessera.streaming.points import stream_decoded_points_job, stream_moments_job, stream_regression_job


def write_batch(spark, folder, name, values, start):
    rows = [(start + i, 0, None, v.encode()) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, msg_ts timestamp, value binary")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_decoding_rules(spark):
    vals = ["1 2", " 4 5", "9", "bad", "", "1 2 3", "7 8\n", "1e3 -2.5", "1e999 1"]
    df = spark.createDataFrame([(v.encode(),) for v in vals], "value binary")
    got = [tuple(r) for r in parse_points(df).collect()]
    assert got == [(1.0, 2.0), (None, 4.0), (9.0, None), (None, None), (None, None), (1.0, 2.0),
                   (7.0, 8.0), (1000.0, -2.5), (None, 1.0)]


def test_regression_over_two_batches_and_a_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    write_batch(spark, topic, "b0", ["0 1", "1 3", "bad"], 0)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    first = stream_regression_job(spark, topic + "/*", sink, ckpt, timeout=120).collect()[0]
    assert abs(first.beta - 2.0) < 1e-12
    write_batch(spark, topic, "b1", ["2 5", "3 7", "9"], 3)
    line = stream_regression_job(spark, topic + "/*", sink, ckpt, timeout=120).collect()[0]
    assert abs(line.alpha - 1.0) < 1e-9 and abs(line.beta - 2.0) < 1e-9
    m = stream_moments_job(spark, topic + "/*", timeout=120).collect()[0]
    assert m.n == 4 and m.sx == 6.0 and m.sxy == 0 + 3 + 10 + 21


def test_decoded_points_exactly_once_after_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    write_batch(spark, topic, "b0", ["0 1", "1 3"], 0)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    stream_decoded_points_job(spark, topic + "/*", sink, ckpt, timeout=120).collect()
    write_batch(spark, topic, "b1", ["2 5"], 2)
    got = sorted(map(tuple, stream_decoded_points_job(spark, topic + "/*", sink, ckpt, timeout=120).collect()))
    assert got == [(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)]


def test_single_x_gives_null_line(spark, scratch):
    topic = os.path.join(scratch, "topic")
    write_batch(spark, topic, "b0", ["2 1", "2 3"], 0)
    line = stream_regression_job(spark, topic + "/*", timeout=120).collect()[0]
    assert line.alpha is None and line.beta is None


def test_batch_split_does_not_change_the_line(spark, scratch):
    topic = os.path.join(scratch, "topic")
    for b in range(4):
        write_batch(spark, topic, f"b{b}", [f"{b * 3 + i} {2 * (b * 3 + i) + 1}" for i in range(3)] + ["x"], b * 4)
    one = stream_regression_job(spark, topic + "/*", timeout=120, max_per_trigger=1).collect()[0]
    all_at_once = stream_regression_job(spark, topic + "/*", timeout=120).collect()[0]
    assert abs(one.alpha - 1.0) < 1e-9 and abs(one.beta - 2.0) < 1e-9
    assert abs(one.alpha - all_at_once.alpha) < 1e-9 and abs(one.beta - all_at_once.beta) < 1e-9

"""Tables that deliveries are merged into: comments, streamed visits and host summaries."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators.traffic import active_hosts, host_visits, hosts_between
from tessera.plans.comments import CURRENT_COMMENTS, merge_comments, stored_comments
from tessera.plans.logs import merge_host_summaries, parse_requests
from tessera.session import folder_names
from tessera.sinks.versioned import merge_delivery
from tessera.streaming.visits import stream_host_visits


def comments(spark, *rows):
    """Comments made up for this test: (id, score, day on which it was retrieved)."""
    return spark.createDataFrame([(i, "s", None, score, datetime(2024, 1, 1), datetime(2024, 1, day), "b", "p", "l", 0, 0, None)
                                  for i, score, day in rows], CURRENT_COMMENTS)


def test_merges_in_any_order_keep_the_latest_version(spark, scratch):
    deliveries = [comments(spark), comments(spark, ("a", 1, 2), ("b", 5, 9), ("b", 4, 8)), comments(spark, ("a", None, 3), ("a", 1, 2), ("c", 7, 1))]
    for number, order in enumerate([(0, 1, 2), (2, 1, 0), (2, 1, 2, 1)]):
        for i in order:
            table = merge_comments(deliveries[i], f"{scratch}/comments{number}")
        assert sorted((r.comment_id, r.score) for r in table.collect()) == [("a", None), ("b", 5), ("c", 7)]
    assert stored_comments(spark, f"{scratch}/none").count() == 0


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch):
    merge_comments(comments(spark, *[(f"c{i}", i, 1) for i in range(300)]), scratch)
    assert merge_comments(comments(spark, ("c7", 70, 2)), scratch).count() == 300
    written = {v: [n for n in folder_names(spark, f"{scratch}/{v}") if n.startswith("bucket=")] for v in folder_names(spark, scratch)}
    assert len(written["version=0"]) > 30 and len(written["version=1"]) == 1
    # A version without its mark comes from a merge that failed: readers and later merges pass over it.
    comments(spark, ("c7", -1, 9)).withColumn("bucket", F.lit(0)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .partitionBy("bucket").parquet(f"{scratch}/version=2")
    assert stored_comments(spark, scratch).where("comment_id = 'c7'").first().score == 70
    assert merge_comments(comments(spark, ("new", 1, 1)), scratch).count() == 301


def test_a_numbered_version_merges_once(spark, scratch):
    one = spark.createDataFrame([("a", 1)], "key string, n long")

    def total(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    for version in (0, 0, 1, 1):
        table = merge_delivery(one, scratch, "key", "key string, n long", total, version=version)
    assert table.first().n == 2


def log_lines(spark, times):
    """Access-log lines made up for this test, with two busy hosts."""
    rows = [("f", i, f'h{i % 2} - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET /x HTTP/1.0" 200 {i}') for i, t in enumerate(times)]
    return spark.createDataFrame([*rows, ("f", -1, "not a request")], "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("late", [False, True])
def test_streamed_visits_equal_a_single_pass(spark, scratch, late):
    start = datetime(2024, 5, 1)
    times = [start + timedelta(minutes=(i * 7919) % 6000) for i in range(400)]
    lines = log_lines(spark, times if late else sorted(times))
    want = sorted(map(tuple, host_visits(parse_requests(lines, "line")).collect()))
    parts = lines.withColumn("part", F.greatest(F.floor(F.col("line_no") / 50), F.lit(0)))
    for part in range(8):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        if part in (2, 3, 7):
            # Each call goes on where the one before stopped.
            got = stream_host_visits(spark, f"{scratch}/lines", f"{scratch}/visits", f"{scratch}/checkpoint", max_files=2)
            assert got.agg(F.sum("requests")).first()[0] == 50 * (part + 1)
    assert sorted(map(tuple, got.collect())) == want


def test_active_hosts_from_summaries(spark, scratch):
    days = {date(2024, 3, 1): range(0, 50), date(2024, 3, 5): range(25, 100), date(2024, 3, 31): range(90, 1000)}
    rows = [(f"h{h}", datetime(d.year, d.month, d.day, h % 24)) for d, hosts in days.items() for h in hosts]
    requests = spark.createDataFrame([*rows, ("nowhere", None)], "host string, datetime timestamp_ntz")
    merge_host_summaries(requests.where("host < 'h5'"), scratch)
    merge_host_summaries(requests, scratch)
    summaries = merge_host_summaries(requests.where("host > 'h3'"), scratch)
    got = {r.day: tuple(r)[1:] for r in active_hosts(summaries).collect()}
    for day, counts in got.items():
        for length, count in zip((1, 7, 30), counts, strict=True):
            exact = len({h for d, hosts in days.items() if day - timedelta(length) < d <= day for h in hosts})
            assert abs(count - exact) <= 0.05 * exact
    assert set(got) == set(days) and abs(hosts_between(summaries, "2024-03-02", "2024-03-31") - 975) < 40
    assert hosts_between(summaries, "2025-01-01", "2025-02-01") == 0

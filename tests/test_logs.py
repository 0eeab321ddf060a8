"""Access-log parsing, per-host sums, correlation and running thresholds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators.traffic import (correlation_from_moments, host_totals, pair_moments,
                                       running_total_steps, steps_to_threshold)
from tessera.plans.logs import parse_requests

GOOD = 'a.example - - [05/Mar/2021:01:02:03 -0400] "GET /x HTTP/1.0" 200 17'


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_valid_line_is_parsed(spark):
    row = parse_requests(lines(spark, [GOOD])).collect()[0]
    assert (row.host, row.path, row.bytes) == ("a.example", "/x", 17)
    assert row.datetime == dt.datetime(2021, 3, 5, 1, 2, 3)


def test_invalid_lines_are_dropped(spark):
    bad = [
        GOOD.replace(" 17", " -"),
        GOOD.replace("- - [", "- alice ["),
        GOOD.replace(" HTTP/1.0", ""),
        GOOD + ' "http://ref.example/" "agent"',
        GOOD[:30],
        "",
    ]
    assert parse_requests(lines(spark, bad)).count() == 0


def test_impossible_date_keeps_row_with_null_time(spark):
    row = parse_requests(lines(spark, [GOOD.replace("05/Mar/2021", "31/Feb/2024")])).collect()[0]
    assert row.datetime is None and row.bytes == 17


def test_hosts_compare_exactly(spark):
    req = parse_requests(lines(spark, [GOOD, GOOD.replace("a.example", "A.EXAMPLE")]))
    assert host_totals(req).count() == 2


def _requests(spark, per_host):
    return spark.createDataFrame([(h, b) for h, bs in per_host.items() for b in bs], "host string, bytes bigint")


def test_moments_and_correlation(spark):
    req = _requests(spark, {"a": [10], "b": [10, 20], "c": [5, 5, 10]})
    m = pair_moments(host_totals(req)).collect()[0]
    assert (m.n, m.sx, m.sy, m.sxx, m.syy, m.sxy) == (3, 6, 60, 14, 1400, 130)
    r = correlation_from_moments(pair_moments(host_totals(req))).collect()[0]
    assert abs(r.r - 0.5) < 1e-12 and abs(r.r2 - 0.25) < 1e-12


def test_correlation_null_for_one_host_or_constant_counts(spark):
    one = correlation_from_moments(pair_moments(host_totals(_requests(spark, {"a": [1, 2]})))).collect()[0]
    same = correlation_from_moments(pair_moments(host_totals(_requests(spark, {"a": [1], "b": [5]})))).collect()[0]
    assert one.r is None and same.r is None and same.r2 is None


def test_moments_do_not_overflow(spark):
    big = 4_000_000_000_000
    m = pair_moments(host_totals(_requests(spark, {"a": [big, big]}))).collect()[0]
    assert int(m.syy) == (2 * big) ** 2


def test_empty_input_gives_zero_hosts(spark):
    m = pair_moments(host_totals(_requests(spark, {}))).collect()[0]
    assert m.n == 0 and m.sx is None and m.sxx is None


def test_doubling_lines_leaves_r_unchanged(spark):
    req = _requests(spark, {"a": [10], "b": [10, 20], "c": [5, 5, 10]})
    r1 = correlation_from_moments(pair_moments(host_totals(req))).first().r
    r2 = correlation_from_moments(pair_moments(host_totals(req.unionAll(req)))).first().r
    assert abs(r1 - r2) < 1e-12


def test_running_total_examples(spark):
    df = spark.createDataFrame([("k", 1, 0.5), ("k", 2, 0.5), ("k", 3, 0.25), ("m", 1, 0.25), ("m", 2, 0.25)],
                               "key string, o int, v double")
    got = {r.key: r.steps for r in running_total_steps(df, "key", "o", "v", 1.0).collect()}
    assert got == {"k": 2}


def test_chunked_threshold_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for h in ["hot", "a", "b", "c"]:
        n = 400 if h == "hot" else rng.randint(1, 30)
        for i in range(n):
            rows.append((h, f"f{rng.randint(0, 5)}", i, rng.randint(0, 900)))
    df = spark.createDataFrame(rows, "host string, file_name string, line_no int, bytes bigint")
    for threshold, blocks in ((1, 3), (500, 1), (5_000, 7), (60_000, 13), (10**9, 2)):
        want = {}
        for h in {r[0] for r in rows}:
            total = 0
            for k, r in enumerate(sorted((r for r in rows if r[0] == h), key=lambda r: (r[1], r[2])), 1):
                total += r[3]
                if total >= threshold:
                    want[h] = k
                    break
        got = {r.host: r.steps for r in steps_to_threshold(df, "host", "file_name", "line_no", "bytes",
                                                            threshold, blocks).collect()}
        assert got == want, threshold


def test_threshold_plan_has_no_python(spark):
    df = spark.createDataFrame([("h", "f", 1, 5)], "host string, file_name string, line_no int, bytes bigint")
    plan = steps_to_threshold(df, "host", "file_name", "line_no", "bytes", 3)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and F is not None

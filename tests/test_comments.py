"""Group means, relative scores and the comment ETL."""

import glob
import json

from tessera.operators.comments import relative_score, relative_score_broadcast, select_comments, subreddit_means
from tessera.sinks.files import read_json_arrays, write_json_arrays, write_split_by_sign

SCHEMA = "subreddit string, score bigint, author string"


def comments(spark):
    return spark.createDataFrame([
        ("tea", 2, "ann"), ("tea", 6, None), ("neg", -1, "x"), ("neg", -3, "y"),
        ("zero", -1, "p"), ("zero", 1, "q"), ("TEA", 5, "z"), ("tea", None, "n"),
    ], SCHEMA)


def test_relative_scores_of_positive_groups(spark):
    got = sorted((r.relative_score, r.author or "") for r in relative_score(comments(spark)).collect())
    assert got == [(0.5, "ann"), (1.0, "z"), (1.5, "")]


def test_unfiltered_keeps_negative_and_zero_means(spark):
    got = {(r.author): r.relative_score for r in relative_score(comments(spark), positive_only=False).collect()}
    assert got["x"] == 0.5 and got["y"] == 1.5
    assert got["p"] is None and got["q"] is None


def test_broadcast_equals_shuffle_join(spark):
    df = comments(spark)
    a = sorted(map(tuple, relative_score(df).collect()), key=str)
    b = sorted(map(tuple, relative_score_broadcast(df).collect()), key=str)
    assert a == b


def test_fallback_and_salting_keep_every_row(spark):
    rows = [("hot", i % 7, f"a{i}") for i in range(500)] + [("hot", 3, "same")] * 50 + [("cold", 4, "c")]
    df = spark.createDataFrame(rows, SCHEMA)
    want = sorted(map(tuple, relative_score_broadcast(df).collect()), key=str)
    assert len(want) == 551
    assert sorted(map(tuple, relative_score_broadcast(df, limit=0).collect()), key=str) == want
    assert sorted(map(tuple, relative_score(df, salts=5).collect()), key=str) == want


def test_busy_and_other_groups_are_scored_alike(spark):
    rows = [("busy", i % 5, f"a{i}") for i in range(60)] + [("below", -2, None)] * 40 + [(None, 3, "no group")] * 50 + [("tie", 2, "t")] * 2 + [("eit", 4, "t")] * 2
    df = spark.createDataFrame([*rows, ("none", None, "n"), ("zero", 0, "z"), ("busy", None, "n")], SCHEMA)
    for positive_only in (True, False):
        want = sorted(map(tuple, relative_score_broadcast(df, positive_only).collect()), key=str)
        assert len(want) == (64 if positive_only else 105)
        for busiest in (0, 1, 2, 3, 4, 100):
            assert sorted(map(tuple, relative_score(df, positive_only, busiest=busiest).collect()), key=str) == want


def test_comments_of_busy_groups_stay_in_place(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = relative_score(comments(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan and "SortMergeJoin" in plan


def test_broadcast_plan_does_not_shuffle_comments(spark):
    plan = relative_score_broadcast(comments(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_all_null_group_has_null_mean(spark):
    df = spark.createDataFrame([("g", None, "a")], SCHEMA)
    assert subreddit_means(df, positive_only=False).first().mean is None


def test_selection_is_case_sensitive_and_zero_is_negative(spark, scratch):
    df = spark.createDataFrame([("tea", 0, "a"), ("TEA", 3, "b"), ("tea", 4, None), ("tea", None, "c")], SCHEMA)
    picked = select_comments(df)
    assert sorted(r.subreddit for r in picked.collect()) == ["tea", "tea"]
    write_split_by_sign(picked, scratch)
    neg = [json.loads(x) for f in glob.glob(f"{scratch}/sign=negative/*.json") for x in open(f)]
    pos = [json.loads(x) for f in glob.glob(f"{scratch}/sign=positive/*.json") for x in open(f)]
    assert [r["score"] for r in neg] == [0] and [r["score"] for r in pos] == [4]


def test_json_arrays_round_trip(spark, scratch):
    df = spark.createDataFrame([(1.5, "a"), (0.1, None), (1e-7, 'q"uote'), (123456789.125, "é")],
                               "relative_score double, author string")
    write_json_arrays(df, scratch, ["relative_score", "author"])
    first = sorted(x for f in glob.glob(f"{scratch}/part-*") for x in open(f))
    assert '[1.5,"a"]\n' in first and "[0.1,null]\n" in first
    back = read_json_arrays(spark, scratch, [("relative_score", "double"), ("author", "string")])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_deliveries_merge_in_any_order(spark, data_root, scratch):
    from tessera.plans.comments import current_comments, merge_comments
    from tessera.sources.tables import read_table

    tables = f"{data_root}/odd"
    comments = read_table(spark, tables, "comments")
    first, second = comments.where("pmod(hash(score), 2) = 0"), comments.where("pmod(hash(score), 2) = 1")
    want = sorted(map(str, current_comments(spark, tables).collect()))
    for name, deliveries in [("a", [first, second]), ("b", [second, first, first])]:
        for delivery in deliveries:
            table = merge_comments(delivery, f"{scratch}/{name}")
        assert sorted(map(str, table.collect())) == want

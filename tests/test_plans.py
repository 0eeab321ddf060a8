"""Plan properties: no Python evaluation, pushed-down filters, pruned scans."""

import pytest

from test_reference_sql import CASES
from tessera.plans import pageviews, weather
from tessera.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_no_python_evaluation(spark, data_root, name, job, sql):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(pageviews.hourly_max_views(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(language,en)" in plan and "Not(EqualTo(title,Main_Page))" in plan
    assert "ReadSchema: struct<file_name:string,language:string,title:string,views:bigint>" in plan
    obs = read_table(spark, f"{data_root}/sf0.001", "observations")
    plan = plan_of(weather.widest_range(obs))
    assert "EqualTo(observation,TMAX)" in plan and "IsNull(qflag)" in plan and "sflag" not in plan


def test_relative_score_join_is_salted_when_not_broadcast(spark, data_root):
    from tessera.operators.comments import relative_score, relative_score_broadcast
    comments = read_table(spark, f"{data_root}/sf0.001", "comments").select("subreddit", "score", "author")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(relative_score(comments))
        assert "SortMergeJoin" in plan and "_salt" in plan
        fallback = plan_of(relative_score_broadcast(comments, limit=0))
        assert "_salt" in fallback and "BroadcastHashJoin" not in fallback
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan_of(relative_score_broadcast(comments))

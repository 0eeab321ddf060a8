"""Smaller operators: union keeping the shortest, row ids, ordering, label indexes
and missing-value drops."""

from tessera.functions.ids import with_row_id
from tessera.ml.colour import index_labels
from tessera.operators.graph import merge_shortest
from tessera.operators.relational import drop_incomplete, preview_rows, sort_rows


def test_merge_shortest_keeps_lowest_distance_then_parent(spark):
    known = spark.createDataFrame([(1, None, 0), (4, 3, 2)], "node bigint, parent bigint, distance int")
    cand = spark.createDataFrame([(4, 2, 2), (1, 4, 3), (5, 4, 3)], "node bigint, parent bigint, distance int")
    got = {r.node: (r.parent, r.distance) for r in merge_shortest(known, cand).collect()}
    assert got == {1: (None, 0), 4: (2, 2), 5: (4, 3)}


def test_row_ids_are_unique_across_loads(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "v string").repartition(3)
    ids = [r.id for r in with_row_id(df).unionAll(with_row_id(df)).collect()]
    assert len(set(ids)) == 6
    keyed = [r.id for r in with_row_id(df, ["v"], load_id="x").collect()]
    assert len(set(keyed)) == 2


def test_sort_and_preview(spark):
    df = spark.createDataFrame([(2, "b"), (1, "z"), (2, "a"), (3, "c")], "k int, v string")
    assert [tuple(r) for r in sort_rows(df, ["k", "v"]).collect()] == [(1, "z"), (2, "a"), (2, "b"), (3, "c")]
    assert [tuple(r) for r in preview_rows(df, 2, ["k", "v"]).collect()] == [(1, "z"), (2, "a")]


def test_drop_incomplete(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "k int, v string")
    assert drop_incomplete(df).count() == 1 and drop_incomplete(df, ["k"]).count() == 2


def test_index_labels_round_trip(spark):
    df = spark.createDataFrame([(w,) for w in ["red", "red", "blue", "green", "green", "green"]], "word string")
    indexer, inverse = index_labels(df)
    assert indexer.labels == ["green", "red", "blue"]
    back = inverse.transform(indexer.transform(df).withColumnRenamed("label", "prediction"))
    assert sorted(r.predicted_word for r in back.collect()) == sorted(r.word for r in df.collect())

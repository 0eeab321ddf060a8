"""Colour conversions, label numbering, weighted F1 and the LAB grid."""

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tessera.functions.colour import rgb_to_hsv, rgb_to_lab
from tessera.ml.colour import label_index, lab_grid
from tessera.ml.metrics import weighted_f1
from tessera.ml.stages import sql_feature_stage

CHECKS = [((0, 0, 0), (0, 0, 0), (0, 0, 0)), ((255, 255, 255), (100, 0, 0), (0, 0, 1)),
          ((255, 0, 0), (53.24, 80.09, 67.20), (0, 1, 1)), ((255, 255, 0), (97.14, -21.55, 94.48), (1 / 6, 1, 1)),
          ((0, 0, 255), (32.30, 79.19, -107.86), (2 / 3, 1, 1))]


def samples(spark, rgbs):
    return spark.createDataFrame([(*c, "w") for c in rgbs], "R int, G int, B int, word string")


def test_lab_and_hsv_reference_colours(spark):
    df = samples(spark, [c[0] for c in CHECKS])
    lab = rgb_to_lab(df).collect()
    hsv = rgb_to_hsv(df).collect()
    for (_, want_lab, want_hsv), l, h in zip(CHECKS, lab, hsv):
        assert all(abs(a - b) < 0.01 for a, b in zip((l.labL, l.labA, l.labB), want_lab))
        assert all(abs(a - b) < 1e-9 for a, b in zip((h.H, h.S, h.V), want_hsv))


def test_null_channel_gives_null(spark):
    df = spark.createDataFrame([(None, 1, 2, "w")], "R int, G int, B int, word string")
    r = rgb_to_hsv(rgb_to_lab(df)).collect()[0]
    assert r.labL is None and r.H is None and r.S is None and r.V is None


@pytest.mark.parametrize("kind", ["lab", "hsv"])
def test_sql_stages_equal_column_functions(spark, kind):
    df = samples(spark, [(i * 37 % 256, i * 101 % 256, i * 59 % 256) for i in range(300)] + [(5, 5, 5)])
    fn = rgb_to_lab if kind == "lab" else rgb_to_hsv
    cols = ["labL", "labA", "labB"] if kind == "lab" else ["H", "S", "V"]
    a = sorted(tuple(r) for r in fn(df).select("R", "G", "B", *cols).collect())
    b = sorted(tuple(r) for r in sql_feature_stage(kind).transform(df).select("R", "G", "B", *cols).collect())
    assert all(math.isclose(x, y, abs_tol=1e-9) for ra, rb in zip(a, b) for x, y in zip(ra, rb))


def test_label_index_ties_by_word(spark):
    df = spark.createDataFrame([(w,) for w in ["b", "a", "c", "c", "é", "Z"]], "word string")
    got = [tuple(r) for r in label_index(df).orderBy("label").collect()]
    assert got == [("c", 2, 0.0), ("Z", 1, 1.0), ("a", 1, 2.0), ("b", 1, 3.0), ("é", 1, 4.0)]


def test_weighted_f1_equals_evaluator(spark):
    rows = [("red", "red"), ("red", "blue"), ("blue", "blue"), ("green", "red"), ("green", "green"),
            ("green", "green"), ("grey", "red")]
    df = spark.createDataFrame(rows, "word string, predicted string")
    ours = weighted_f1(df, "word", "predicted").first()
    idx = StringIndexer(inputCol="word", outputCol="label").fit(
        spark.createDataFrame([(w,) for w in ["red", "blue", "green", "grey"]], "word string"))
    labelled = idx.transform(df)
    labelled = idx.setInputCol("predicted").setOutputCol("prediction").transform(labelled)
    ev = MulticlassClassificationEvaluator(metricName="f1").evaluate(labelled)
    assert ours.n == 7 and abs(ours.f1 - ev) < 1e-12


def test_grid_shape_and_inverse(spark):
    grid = lab_grid(spark, 70, 16)
    assert grid.count() == 256
    corner = grid.where("row = 0 AND col = 0").first()
    assert 0 <= corner.R <= 255
    # Cells whose colour was not clipped convert back to the grid's LAB value.
    back = rgb_to_lab(grid.where((F.col("R") > 1) & (F.col("R") < 254) & (F.col("G") > 1) & (F.col("G") < 254)
                                 & (F.col("B") > 1) & (F.col("B") < 254)))
    b = back.withColumn("a_want", -100.0 + F.col("col") * (200.0 / 15)).withColumn(
        "b_want", -100.0 + F.col("row") * (200.0 / 15))
    worst = b.select(F.max(F.abs(F.col("labL") - 70)), F.max(F.abs(F.col("labA") - F.col("a_want"))),
                     F.max(F.abs(F.col("labB") - F.col("b_want")))).first()
    assert back.count() > 0 and all(w < 0.05 for w in worst)

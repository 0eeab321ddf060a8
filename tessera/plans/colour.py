"""Colour jobs: colour-space features, label indexes, classifiers and the prediction grid."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.colour import rgb_to_hsv as add_hsv
from tessera.functions.colour import rgb_to_lab as add_lab
from tessera.ml.colour import fit_colour_classifier, label_index, prediction_grid
from tessera.ml.metrics import weighted_f1
from tessera.ml.saved import saved_models
from tessera.ml.split import split_train_validation
from tessera.sources.files import scan_delimited
from tessera.sources.schemas import COLOUR_SAMPLES
from tessera.sources.tables import read_table
from tessera.session import fresh_dir


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "colour_samples")


def rgb_to_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``R, G, B, word, labL, labA, labB`` for every colour sample."""
    return add_lab(_samples(spark, tables_dir).select("R", "G", "B", "word"))


def rgb_to_hsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``R, G, B, word, H, S, V`` for every colour sample."""
    return add_hsv(_samples(spark, tables_dir).select("R", "G", "B", "word"))


def colour_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n, label``: words numbered by frequency, most frequent first."""
    return label_index(_samples(spark, tables_dir), "word")


def stand_in_prediction() -> F.Column:
    """A fixed rule predicting the dominant primary, or grey."""
    r, g, b = F.col("R"), F.col("G"), F.col("B")
    return (F.when((r > g) & (r > b), "red").when((g > r) & (g > b), "green")
            .when((b > r) & (b > g), "blue").otherwise("grey"))


def colour_classification_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, f1``: weighted F1 of the fixed stand-in rule on the complete samples."""
    rows = _samples(spark, tables_dir).where(F.col("R").isNotNull() & F.col("G").isNotNull()
                                            & F.col("B").isNotNull())
    return weighted_f1(rows.withColumn("predicted", stand_in_prediction()), "word", "predicted")


def complete_samples(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("R").isNotNull() & F.col("G").isNotNull() & F.col("B").isNotNull()) \
        .select("R", "G", "B", "word")


def trained_colour_models(samples: DataFrame, kinds: tuple[str, ...] = ("rgb", "lab"), seed: int = 42, max_iter: int = 100,
                          models_dir: str | None = None) -> dict:
    """``{kind: (model, f1)}`` of classifiers fitted on 75% of the samples and scored on the rest.

    Models are saved, and loaded again for the same samples. Without samples to
    learn from the model is None, and without any to score on f1 is.
    """
    train, validation = split_train_validation(complete_samples(samples), ["R", "G", "B", "word"], 0.75, seed)
    if train.isEmpty():
        return dict.fromkeys(kinds, (None, None))
    train = train.cache()

    def fit(missing: list[str]) -> dict:
        # The fits are independent, so their Spark jobs run side by side.
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            return dict(zip(missing, pool.map(lambda k: fit_colour_classifier(train, k, max_iter=max_iter, seed=seed), missing), strict=True))

    models = saved_models(train, f"colour-{seed}-{max_iter}", kinds, fit, models_dir)
    train.unpersist()
    return {kind: (model, weighted_f1(model.transform(validation), "word", "predicted").first()["f1"]) for kind, model in models.items()}


def _save_and_score(spark: SparkSession, trained: dict, out: str, lum: float, resolution: int) -> DataFrame:
    """Save each model and its scored LAB grid under ``out``; returns ``features, f1``."""
    for features, (model, _) in trained.items():
        if model:
            model.write().overwrite().save(f"{out}/model-{features}")
            prediction_grid(spark, model, lum, resolution).write.mode("overwrite").parquet(f"{out}/grid-{features}")
    return spark.createDataFrame([(k, f1) for k, (_, f1) in trained.items()], "features string, f1 double")


def hsv_colour_classifier(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          lum: float = 70.0, resolution: int = 256) -> DataFrame:
    """Train on hue, saturation and value; save the model and its scored LAB grid; return ``features, f1`` on held-out samples."""
    trained = trained_colour_models(_samples(spark, tables_dir), ("hsv",))
    return _save_and_score(spark, trained, output_dir or fresh_dir(spark, "hsv_colour_classifier"), lum, resolution)


def colour_predict_job(spark: SparkSession, samples_path: str, output_dir: str | None = None,
                       lum: float = 70.0, resolution: int = 256) -> DataFrame:
    """Headerless five-field CSV in; trains both classifiers, saves them (the LAB
    model with its conversion stage first) and each one's scored LAB grid under
    ``output_dir``, and returns ``features, f1`` (weighted F1 on the validation rows)."""
    out = output_dir or fresh_dir(spark, "colour_predict")
    samples = scan_delimited(spark, samples_path, COLOUR_SAMPLES)
    return _save_and_score(spark, trained_colour_models(samples), out, lum, resolution)


def colour_prediction_grid(spark: SparkSession, tables_dir: str, features: str = "lab",
                           lum: float = 70.0, resolution: int = 256) -> DataFrame:
    """``row, col, word, disp_R, disp_G, disp_B``: the grid scored by a model trained on the samples."""
    trained = trained_colour_models(_samples(spark, tables_dir), (features,))
    return prediction_grid(spark, trained[features][0], lum, resolution)


RGB_TO_LAB_SQL = """
WITH c AS (SELECT R, G, B, word, R / 255.0 AS rr, G / 255.0 AS gg, B / 255.0 AS bb FROM colour_samples),
l AS (SELECT *,
  CASE WHEN rr > 0.04045 THEN pow((rr + 0.055) / 1.055, 2.4) ELSE rr / 12.92 END AS lr,
  CASE WHEN gg > 0.04045 THEN pow((gg + 0.055) / 1.055, 2.4) ELSE gg / 12.92 END AS lg,
  CASE WHEN bb > 0.04045 THEN pow((bb + 0.055) / 1.055, 2.4) ELSE bb / 12.92 END AS lb FROM c),
x AS (SELECT *,
  (0.412453 * lr + 0.357580 * lg + 0.180423 * lb) / 0.95047 AS xx,
  0.212671 * lr + 0.715160 * lg + 0.072169 * lb AS yy,
  (0.019334 * lr + 0.119193 * lg + 0.950227 * lb) / 1.08883 AS zz FROM l),
f AS (SELECT *,
  CASE WHEN xx > 0.008856 THEN pow(xx, 1.0 / 3.0) ELSE 7.787 * xx + 16.0 / 116.0 END AS fx,
  CASE WHEN yy > 0.008856 THEN pow(yy, 1.0 / 3.0) ELSE 7.787 * yy + 16.0 / 116.0 END AS fy,
  CASE WHEN zz > 0.008856 THEN pow(zz, 1.0 / 3.0) ELSE 7.787 * zz + 16.0 / 116.0 END AS fz FROM x)
SELECT R, G, B, word, 116 * fy - 16 AS labL, 500 * (fx - fy) AS labA, 200 * (fy - fz) AS labB FROM f
"""

RGB_TO_HSV_SQL = """
WITH c AS (SELECT R, G, B, word, R / 255.0 AS rr, G / 255.0 AS gg, B / 255.0 AS bb FROM colour_samples),
m AS (SELECT *, CASE WHEN R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL THEN greatest(rr, gg, bb) END AS vv,
              CASE WHEN R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL
                   THEN greatest(rr, gg, bb) - least(rr, gg, bb) END AS dd FROM c),
h AS (SELECT *, CASE WHEN dd = 0 THEN 0.0
                     WHEN rr > gg AND rr > bb THEN (gg - bb) / dd
                     WHEN gg > bb THEN 2.0 + (bb - rr) / dd
                     ELSE 4.0 + (rr - gg) / dd END / 6.0 AS h0 FROM m)
SELECT R, G, B, word, CASE WHEN h0 < 0 THEN h0 + 1.0 ELSE h0 END AS H,
       CASE WHEN dd = 0 THEN 0.0 ELSE dd / vv END AS S, vv AS V FROM h
"""

COLOUR_LABEL_INDEX_SQL = """
SELECT word, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS DOUBLE) AS label
FROM colour_samples GROUP BY word
"""

COLOUR_CLASSIFICATION_SCORE_SQL = """
WITH r AS (
  SELECT word AS t, CASE WHEN R > G AND R > B THEN 'red' WHEN G > R AND G > B THEN 'green'
                         WHEN B > R AND B > G THEN 'blue' ELSE 'grey' END AS p
  FROM colour_samples WHERE R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL
), w AS (
  SELECT t AS w, count(*) AS support, count(*) FILTER (WHERE t = p) AS tp FROM r GROUP BY t
), pr AS (SELECT p AS w, count(*) AS npred FROM r GROUP BY p),
s AS (
  SELECT w.support, CASE WHEN w.tp > 0 THEN 2.0 * w.tp / (w.support + pr.npred) ELSE 0.0 END AS f1
  FROM w LEFT JOIN pr USING (w)
)
SELECT CAST(sum(support) AS BIGINT) AS n, sum(support / (SELECT sum(support) FROM s) * f1) AS f1 FROM s
"""

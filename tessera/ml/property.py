"""Property value forests and the year-by-year forecast."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.ml.colour import assemble_features
from tessera.ml.metrics import regression_metrics
from tessera.ml.split import train_share_column
from tessera.operators.panel import STATIC_COLUMNS, TARGETS, advance_year, feature_columns, gap_feature_columns
from tessera.session import checkpoint


def _for_forests(rows: DataFrame, side_by_side: int = 1) -> DataFrame:
    """``rows`` in no more partitions than the cores that each of ``side_by_side`` forests can use.

    At every level, each partition sends its statistics of all tree nodes, however few rows
    it holds. With bounded partitions that volume depends on the forest, not on the input.
    """
    return rows.coalesce(max(1, rows.sparkSession.sparkContext.defaultParallelism // side_by_side))


def fit_property_forests(train: DataFrame, targets: list[str] = TARGETS, lookback: int = 5,
                         trees: int = 40, depth: int = 10, seed: int = 42,
                         feature_subset: str = "0.5") -> dict[str, PipelineModel]:
    """One random forest per target over the lagged features.

    Each split considers half of the features: a few lags carry most of the
    signal among many weak static facts, and sampling only a third of the
    features per split often left them out on small training sets.
    """
    assembler = assemble_features(feature_columns(lookback))
    assembled = _for_forests(assembler.transform(train), len(targets)).cache()

    def fit(target: str):
        forest = RandomForestRegressor(featuresCol="features", labelCol=target, numTrees=trees,
                                       maxDepth=depth, seed=seed, predictionCol=f"pred_{target}",
                                       featureSubsetStrategy=feature_subset)
        return target, PipelineModel(stages=[assembler, forest.fit(assembled)])

    # One forest per target; the fits are independent and run side by side.
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        models = dict(pool.map(fit, targets))
    assembled.unpersist()
    return models


def tune_forest(train: DataFrame, validation: DataFrame, target: str, settings: Iterable[tuple[int, int]], folds: int = 3,
                lookback: int = 5, seed: int = 42, side_by_side: int = 1) -> list[tuple[str, int, int, float | None, bool, float | None]]:
    """``target, trees, depth, r2, chosen, validation_r2`` of each setting, a pair of tree count and depth.

    ``r2`` is the mean over folds of the train rows, with all years of a property
    in one fold. The best setting, the smallest among equals, is fitted on all
    train rows and scored on the validation rows, which have no part in the
    choice. With a fold without rows or of equal values there is no score and no choice.
    ``side_by_side`` is the number of targets tuned at the same time, which share the cores.
    """
    settings = sorted(set(settings))
    assembler = assemble_features(feature_columns(lookback))
    # Another seed than that of the split by property, so that folds don't follow its sides.
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), "property_id"), F.lit(folds)).cast("int")
    rows = assembler.transform(train).select("features", target, fold.alias("fold")).transform(checkpoint)
    rows = _for_forests(rows, side_by_side)
    if not settings or rows.select("fold").distinct().count() < folds:
        return [(target, trees, depth, None, False, None) for trees, depth in settings]
    forest = RandomForestRegressor(labelCol=target, seed=seed, featureSubsetStrategy="0.5")
    grid = [{forest.numTrees: trees, forest.maxDepth: depth} for trees, depth in settings]
    tuned = CrossValidator(estimator=forest, estimatorParamMaps=grid, evaluator=RegressionEvaluator(labelCol=target, metricName="r2"),
                           numFolds=folds, foldCol="fold", parallelism=max(1, 4 // side_by_side)).fit(rows)
    scores = [float(r2) if math.isfinite(r2) else None for r2 in tuned.avgMetrics]
    best = max((r2 for r2 in scores if r2 is not None), default=None)
    chosen = None if best is None else scores.index(best)
    held_out = None if best is None else regression_metrics(tuned.bestModel.transform(assembler.transform(validation)), target).first().r2
    return [(target, trees, depth, r2, i == chosen, held_out if i == chosen else None)
            for i, ((trees, depth), r2) in enumerate(zip(settings, scores, strict=True))]


def predict_targets(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """Adds ``pred_<target>`` for every model; rows are scored in place (no shuffle)."""
    out = rows
    for target, model in models.items():
        out = model.transform(out).drop("features")
    return out


def forecast_years(models: dict[str, PipelineModel], latest: DataFrame, year: int,
                   latest_year: int = 2024, lookback: int = 5,
                   static_cols: Sequence[str] = STATIC_COLUMNS) -> DataFrame:
    """``property_id, YEAR, IMPROVEMENT_VALUE, LAND_VALUE`` predicted for every year
    after ``latest_year`` up to ``year``; each year's predictions feed the next.

    ``latest`` holds one row per property for ``latest_year`` with its actual
    values as ``IMPROVEMENT_VALUE`` and ``LAND_VALUE``. Predictions stay on
    their own property's row, so dropped properties cannot shift them.
    """
    if year <= latest_year:
        raise ValueError(f"forecast year {year} is not after the latest data year {latest_year}")
    # Materialise the starting rows: every year then plans over a short lineage.
    current = latest.transform(checkpoint)
    outputs = []
    for _ in range(latest_year + 1, year + 1):
        # Materialised so the model's null filter is planned over stored columns
        # rather than over the chain of renamed lags.
        features = advance_year(current, lookback, static_cols).transform(checkpoint)
        scored = predict_targets(models, features)
        current = (scored.drop(*TARGETS)
                   .withColumnsRenamed({f"pred_{t}": t for t in TARGETS})
                   .transform(checkpoint))
        outputs.append(current.select("property_id", "YEAR", *TARGETS))
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result.select("property_id", F.col("YEAR").cast("int"), *TARGETS)


def fill_gaps(values: DataFrame, trees: int = 20, depth: int = 10, train: float = 0.8, seed: int = 42,
              static_cols: Sequence[str] = STATIC_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Predict the missing values among ``yearly_values`` rows; returns ``(filled, scores)``.

    ``filled`` has ``property_id, YEAR`` and both values of every row that lacked
    one; known values stay. Each kind gets a forest fitted on the known values of a
    share of the properties, so that ``scores`` (``target, n, rmse, r2``) measures it on the others.
    A feature of a value is never the value itself: only its neighbours and the other kind's value are used.
    """
    spark = values.sparkSession

    def fit(target: str):
        features = [c for c in gap_feature_columns(static_cols) if c != f"SAME_YEAR_{target}"]
        rows = assemble_features(features).transform(values.where(F.col(target).isNotNull())).select(
            "features", target, train_share_column(["property_id"], train, seed).alias("side"))
        learned = rows.where("side = 'train'")
        # With few properties all may be on one side; then whatever is known is learned from.
        learned = rows if learned.isEmpty() else learned
        if learned.isEmpty():
            return features, None, spark.createDataFrame([(target, 0, None, None)], "target string, n long, rmse double, r2 double")
        model = RandomForestRegressor(labelCol=target, numTrees=trees, maxDepth=depth, maxBins=128, seed=seed, featureSubsetStrategy="0.5",
                                      predictionCol=f"pred_{target}").fit(_for_forests(learned, len(TARGETS)))
        return features, model, (regression_metrics(model.transform(rows.where("side = 'validation'")), target, f"pred_{target}")
                                 .select(F.lit(target).alias("target"), "n", "rmse", "r2"))

    # Neither forest needs the other's predictions, so both are fitted side by side.
    with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
        fitted = list(pool.map(fit, TARGETS))
    scores = [score for _, _, score in fitted]
    filled = values.where(" OR ".join(f"{t} IS NULL" for t in TARGETS))
    for target, (features, model, _) in zip(TARGETS, fitted, strict=True):
        if model:
            filled = (model.transform(assemble_features(features).transform(filled)).drop("features")
                      .withColumn(target, F.coalesce(target, f"pred_{target}")).drop(f"pred_{target}"))
    return filled.select("property_id", F.col("YEAR").cast("int").alias("YEAR"), *TARGETS), scores[0].unionByName(scores[1])

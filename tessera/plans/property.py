"""Property jobs: yearly snapshots and training rows, the split by property, value
forests, importances, ageing and the multi-year forecast."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.ml.metrics import regression_metrics
from tessera.ml.property import fill_gaps, fit_property_forests, forecast_years, predict_targets, tune_forest
from tessera.ml.saved import saved_models
from tessera.ml.split import train_share_column
from tessera.operators.panel import (FIRST_YEAR, LAST_YEAR, STATIC_COLUMNS, TARGETS, advance_year, complete_rows,
                                     feature_columns, improvement, lag_columns, land, panel_schema, stack_years,
                                     year_snapshot, yearly_values)
from tessera.operators.places import nearest_places
from tessera.session import checkpoint, fresh_dir, store
from tessera.sources.tables import read_table

DEFAULT_YEARS = (2013, 2017, 2024)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """The wide panel CSV with its header, read with the declared layout."""
    return spark.read.schema(panel_schema()).option("header", True).csv(path)


def _complete_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_rows(read_table(spark, tables_dir, "property_panel"))


def training_rows(panel: DataFrame, years=DEFAULT_YEARS, lookback: int = 5) -> DataFrame:
    """The stacked snapshots of the complete properties."""
    return stack_years(complete_rows(panel), years, lookback)


def property_training_set_job(spark: SparkSession, panel_path: str, years=DEFAULT_YEARS,
                              lookback: int = 5) -> DataFrame:
    """Panel CSV in; one feature-and-label row per complete property and year."""
    return training_rows(read_panel_csv(spark, panel_path), years, lookback)


def property_year_snapshot(spark: SparkSession, tables_dir: str, year: int = 2024,
                           lookback: int = 5) -> DataFrame:
    """One year's feature-and-label rows; ``year`` must be 2007..2024 with its lookback inside the panel."""
    if not 2007 <= year <= 2024 or year - lookback < 2006:
        raise ValueError(f"year {year} with lookback {lookback} is outside the panel")
    snap = year_snapshot(_complete_panel(spark, tables_dir), year, lookback)
    return snap.select("property_id", "YEAR", *STATIC_COLUMNS, "OCCUPANCY", *TARGETS, *lag_columns(lookback))


def train_validation_split(spark: SparkSession, tables_dir: str, train: float = 0.8,
                           seed: int = 42) -> DataFrame:
    """``property_id, side`` for every property with training rows."""
    ids = _complete_panel(spark, tables_dir).select("property_id")
    return ids.select("property_id", train_share_column(["property_id"], train, seed).alias("side"))


def _sides(spark: SparkSession, tables_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """The panel's training rows on the train side and on the validation side."""
    rows = training_rows(read_table(spark, tables_dir, "property_panel")).withColumn(
        "side", train_share_column(["property_id"], 0.8, seed))
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "validation")


def _forests(spark: SparkSession, tables_dir: str, seed: int = 42, models_dir: str | None = None) -> tuple[dict, DataFrame]:
    """The saved forests of the panel's training rows, fitted if they aren't there yet, and the rows to score them on."""
    train, validation = _sides(spark, tables_dir, seed)
    # No complete property on the train side leaves nothing to fit.
    models = {} if train.isEmpty() else saved_models(
        train, f"property-{seed}", TARGETS, lambda _: fit_property_forests(train, seed=seed), models_dir)
    return models, validation


def property_value_forests(spark: SparkSession, tables_dir: str, seed: int = 42, models_dir: str | None = None) -> DataFrame:
    """``target, rmse, r2`` of each forest on held-out properties, plus the mean r2."""
    models, validation = _forests(spark, tables_dir, seed, models_dir)
    if not models:
        return spark.createDataFrame([(t, None, None) for t in [*TARGETS, "mean"]],
                                     "target string, rmse double, r2 double")
    scored = predict_targets(models, validation).cache()
    parts = [regression_metrics(scored, t, f"pred_{t}").select(F.lit(t).alias("target"), "rmse", "r2")
             for t in TARGETS]
    per = parts[0].unionByName(parts[1]).transform(checkpoint)
    scored.unpersist()
    mean = per.agg(F.lit("mean").alias("target"), F.lit(None).cast("double").alias("rmse"),
                   F.when(F.count("r2") == len(TARGETS), F.avg("r2")).alias("r2"))
    return per.unionByName(mean)


def tune_property_forests(spark: SparkSession, tables_dir: str, settings: Sequence[tuple[int, int]] = ((20, 5), (20, 10), (40, 5), (40, 10)),
                          folds: int = 3, seed: int = 42) -> DataFrame:
    """``target, trees, depth, r2, chosen, validation_r2``: which forest size predicts each value best, and its score on held-out properties."""
    train, validation = _sides(spark, tables_dir, seed)
    with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
        tuned = pool.map(lambda target: tune_forest(train, validation, target, settings, folds, seed=seed, side_by_side=len(TARGETS)), TARGETS)
    scores = [row for rows in tuned for row in rows]
    return spark.createDataFrame(scores, "target string, trees int, depth int, r2 double, chosen boolean, validation_r2 double")


def property_feature_importances(spark: SparkSession, tables_dir: str, seed: int = 42, models_dir: str | None = None) -> DataFrame:
    """``target, feature, importance`` of both forests."""
    models, _ = _forests(spark, tables_dir, seed, models_dir)
    names = feature_columns()
    rows = []
    for target, model in models.items():
        imp = model.stages[-1].featureImportances.toArray()
        rows += [(target, n, float(imp[i])) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "target string, feature string, importance double")


def advance_year_job(spark: SparkSession, tables_dir: str, lookback: int = 5) -> DataFrame:
    """The 2024 training rows aged to 2025."""
    latest = year_snapshot(_complete_panel(spark, tables_dir), 2024, lookback)
    return advance_year(latest, lookback)


def property_forecast(spark: SparkSession, tables_dir: str, year: int = 2027, seed: int = 42,
                      models_dir: str | None = None) -> DataFrame:
    """``property_id, YEAR, IMPROVEMENT_VALUE, LAND_VALUE`` predicted for 2025..``year``."""
    if year <= 2024:
        raise ValueError(f"forecast year {year} is not after 2024")
    models, _ = _forests(spark, tables_dir, seed, models_dir)
    if not models:
        return spark.createDataFrame([], "property_id bigint, YEAR int, IMPROVEMENT_VALUE double, LAND_VALUE double")
    latest = year_snapshot(_complete_panel(spark, tables_dir), 2024, 5)
    return forecast_years(models, latest, year)


def fill_property_values(spark: SparkSession, tables_dir: str, output_dir: str | None = None, seed: int = 42) -> DataFrame:
    """``property_id, YEAR, IMPROVEMENT_VALUE, LAND_VALUE`` of every property and year that lacks a value, with the gaps predicted.

    Written to ``values`` under ``output_dir``, beside ``scores`` (``target, n, rmse, r2`` on known values held out from fitting).
    """
    out = output_dir or fresh_dir(spark, "filled")
    # Stored once: both forests learn from these rows.
    values = store(yearly_values(read_table(spark, tables_dir, "property_panel")), fresh_dir(spark, "yearly_values"))
    filled, scores = fill_gaps(values, seed=seed)
    store(scores, f"{out}/scores")
    return store(filled, f"{out}/values")


def property_price_trend(spark: SparkSession, tables_dir: str, year: int = 2027, seed: int = 42,
                         models_dir: str | None = None) -> DataFrame:
    """Mean values of all complete properties per year, known up to 2024 and forecast from there to ``year``.

    ``YEAR, forecast, properties, IMPROVEMENT_VALUE, LAND_VALUE, change``; ``change`` is that of both values together since the year before.
    """
    if year <= LAST_YEAR:
        raise ValueError(f"target year {year} is not after {LAST_YEAR}")
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    panel = _complete_panel(spark, tables_dir)
    # One pass over the panel gives all means; only this single row is turned into one row per year.
    means = panel.agg(F.count("*").alias("properties"), *[F.avg(column(y)).alias(column(y)) for y in years for column in (improvement, land)])
    known = means.where("properties > 0").select("properties", F.inline(F.array(*[
        F.struct(F.lit(y).alias("YEAR"), F.col(improvement(y)).alias(TARGETS[0]), F.col(land(y)).alias(TARGETS[1])) for y in years])))
    ahead = (property_forecast(spark, tables_dir, year, seed, models_dir).groupBy("YEAR")
             .agg(F.count("*").alias("properties"), *[F.avg(t).alias(t) for t in TARGETS]))
    total = F.col(TARGETS[0]) + F.col(TARGETS[1])
    before = F.lag(total).over(Window.orderBy("YEAR"))
    return (known.unionByName(ahead).select(F.col("YEAR").cast("int").alias("YEAR"), (F.col("YEAR") > LAST_YEAR).alias("forecast"), "properties", *TARGETS,
                                            (F.try_divide(total, before) - 1).alias("change")))


def nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``property_id, station, distance_m``: the weather station nearest to each property with a position."""
    homes = (read_table(spark, tables_dir, "property_panel").where("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL")
             .select(F.col("property_id").alias("id"), F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon")))
    stations = read_table(spark, tables_dir, "daily_tmax").select(
        F.col("station").alias("place"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return nearest_places(homes, stations).select(F.col("id").alias("property_id"), F.col("place").alias("station"), "distance_m")


def _snapshot_sql(year: int, lookback: int, label_first: bool) -> str:
    """DuckDB form of one year's snapshot of the complete properties."""
    from tessera.operators.panel import improvement, land, occupancy, panel_schema
    complete = " AND ".join(f'"{f.name}" IS NOT NULL' for f in panel_schema().fields)
    lags = []
    for k in range(lookback, 0, -1):
        lags += [f'"{improvement(year - k)}" AS "{k}_YEAR_AGO_IMPROVEMENT_VALUE"',
                 f'"{land(year - k)}" AS "{k}_YEAR_AGO_LAND_VALUE"']
    statics = [f'"{c}"' for c in STATIC_COLUMNS]
    tail = [f'CAST("{occupancy(year - 1)}" AS BIGINT) AS OCCUPANCY',
            f'"{improvement(year)}" AS IMPROVEMENT_VALUE', f'"{land(year)}" AS LAND_VALUE']
    cols = ["property_id", f"CAST({year} AS INTEGER) AS YEAR", *statics]
    cols += [*tail, *lags] if label_first else [*lags, *tail]
    return f"SELECT {', '.join(cols)} FROM property_panel WHERE {complete}"


PROPERTY_YEAR_SNAPSHOT_SQL = _snapshot_sql(2024, 5, label_first=True)

PROPERTY_TRAINING_SET_SQL = "\nUNION ALL\n".join(_snapshot_sql(y, 5, label_first=False) for y in DEFAULT_YEARS)


NEAREST_STATION_SQL = """
WITH s AS (SELECT DISTINCT station, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM daily_tmax),
d AS (SELECT property_id, station, 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(lat - LATITUDE) / 2), 2)
        + cos(radians(lat)) * cos(radians(LATITUDE)) * pow(sin(radians(lon - LONGITUDE) / 2), 2)))) AS distance_m
      FROM property_panel, s WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL)
SELECT property_id, station, distance_m FROM d
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY distance_m, station) = 1
"""


def _advance_sql() -> str:
    lags = []
    for k in range(5, 0, -1):
        src_i = f'"{k - 1}_YEAR_AGO_IMPROVEMENT_VALUE"' if k > 1 else "IMPROVEMENT_VALUE"
        src_l = f'"{k - 1}_YEAR_AGO_LAND_VALUE"' if k > 1 else "LAND_VALUE"
        lags += [f'{src_i} AS "{k}_YEAR_AGO_IMPROVEMENT_VALUE"', f'{src_l} AS "{k}_YEAR_AGO_LAND_VALUE"']
    statics = ", ".join(f'"{c}"' for c in STATIC_COLUMNS)
    return (f"SELECT property_id, CAST(YEAR + 1 AS INTEGER) AS YEAR, {statics}, {', '.join(lags)}, OCCUPANCY "
            f"FROM ({_snapshot_sql(2024, 5, label_first=False)}) AS latest")


ADVANCE_YEAR_SQL = _advance_sql()

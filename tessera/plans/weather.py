"""Station-observation jobs: cleaning, daily ranges and the widest range per day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import group_max, top_rows_per_group
from tessera.operators.weather import clean_observations, clean_predicate, daily_range
from tessera.session import checkpoint, fresh_dir
from tessera.sinks.files import write_csv, write_json_lines
from tessera.sources.files import scan_delimited, scan_filtered_csv
from tessera.sources.schemas import OBSERVATIONS
from tessera.sources.tables import read_table

CLEAN = "station string, date string, tmax double"


def weather_etl_job(spark: SparkSession, observations_path: str, output_dir: str | None = None) -> DataFrame:
    """Headerless eight-field CSV in; gzip JSON lines of clean Canadian TMAX out
    (the output folder is replaced). Returns the written rows."""
    out = output_dir or fresh_dir(spark, "weather_etl")
    clean = clean_observations(scan_delimited(spark, observations_path, OBSERVATIONS))
    write_json_lines(clean, out, compression="gzip")
    return spark.read.schema(CLEAN).json(out)


def weather_etl_pushdown_job(spark: SparkSession, observations_path: str,
                             output_dir: str | None = None) -> DataFrame:
    """As :func:`weather_etl_job`, with the three conditions evaluated by the CSV scan."""
    out = output_dir or fresh_dir(spark, "weather_etl_pushdown")
    scanned = scan_filtered_csv(spark, observations_path, OBSERVATIONS, clean_predicate())
    clean = scanned.select("station", "date", (F.col("value") / 10.0).alias("tmax"))
    write_json_lines(clean, out, compression="gzip")
    return spark.read.schema(CLEAN).json(out)


def daily_temp_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``station, date, range`` for every unflagged TMAX and TMIN pair of a station-day."""
    return daily_range(read_table(spark, tables_dir, "observations"))


def max_range_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``date, max_range``: the largest daily range over all stations, per date."""
    return group_max(daily_temp_range(spark, tables_dir), "date", "range", "max_range")


def widest_range(obs: DataFrame) -> DataFrame:
    """``date, station, range``: each date's widest ranges, ties kept."""
    return top_rows_per_group(daily_range(obs), "date", "range").select("date", "station", "range")


def widest_range_per_day_job(spark: SparkSession, observations_path: str,
                             output_dir: str | None = None) -> DataFrame:
    """Headerless CSV in, headerless CSV ordered by date and station out."""
    out = output_dir or fresh_dir(spark, "widest_range_per_day")
    result = (widest_range(scan_delimited(spark, observations_path, OBSERVATIONS))
              .orderBy("date", "station").transform(checkpoint))
    write_csv(result, out)
    return result


WIDEST_RANGE_STATEMENT = """
WITH ok AS (SELECT station, date, observation, value FROM {view} WHERE qflag IS NULL),
pairs AS (
  SELECT hi.date, hi.station, (hi.value - lo.value) / 10.0D AS diff
  FROM ok hi JOIN ok lo ON hi.station = lo.station AND hi.date = lo.date
  WHERE hi.observation = 'TMAX' AND lo.observation = 'TMIN'
),
ranked AS (
  SELECT date, station, diff, rank() OVER (PARTITION BY date ORDER BY diff DESC) AS rnk
  FROM pairs WHERE diff IS NOT NULL
)
SELECT date, station, diff FROM ranked WHERE rnk = 1 ORDER BY date, station
"""


def widest_range_sql(obs: DataFrame) -> DataFrame:
    """The widest range per day as one SQL statement over a registered view of ``obs``."""
    view = f"observations_{uuid.uuid4().hex[:8]}"
    obs.createOrReplaceTempView(view)
    return obs.sparkSession.sql(WIDEST_RANGE_STATEMENT.format(view=view))


def widest_range_per_day_sql(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """SQL form of the widest-range job, written as headerless CSV ordered by date and station."""
    out = output_dir or fresh_dir(spark, "widest_range_per_day_sql")
    result = widest_range_sql(read_table(spark, tables_dir, "observations")).transform(checkpoint)
    write_csv(result, out)
    return result


DAILY_TEMP_RANGE_SQL = """
WITH ok AS (SELECT * FROM observations WHERE qflag IS NULL)
SELECT hi.station, hi.date, CAST(hi.value - lo.value AS DOUBLE) / 10 AS range
FROM ok hi JOIN ok lo ON hi.station = lo.station AND hi.date = lo.date
WHERE hi.observation = 'TMAX' AND lo.observation = 'TMIN'
"""

MAX_RANGE_PER_DAY_SQL = f"""
WITH p AS ({DAILY_TEMP_RANGE_SQL})
SELECT date, max(range) AS max_range FROM p WHERE range IS NOT NULL GROUP BY date
"""

WIDEST_RANGE_PER_DAY_SQL_SQL = f"""
WITH p AS ({DAILY_TEMP_RANGE_SQL}),
m AS (SELECT date, max(range) AS mx FROM p GROUP BY date)
SELECT p.date, p.station, p.range AS diff FROM p JOIN m ON p.date = m.date AND p.range = m.mx
ORDER BY p.date, p.station
"""

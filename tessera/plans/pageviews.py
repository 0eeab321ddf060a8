"""Hourly page-view jobs: tag dumps with their hour, find each hour's top pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.pageviews import filter_pageviews
from tessera.operators.relational import group_max, top_rows_per_group
from tessera.session import checkpoint, fresh_dir
from tessera.sinks.files import write_json_lines
from tessera.sources.files import hour_from_file_name, scan_hourly_files
from tessera.sources.tables import read_table

def pageviews_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour, language, title, views`` from the stored dump table, whose rows carry
    the name of the dump file they came from."""
    pc = read_table(spark, tables_dir, "pagecounts")
    return pc.select(hour_from_file_name(F.col("file_name")).alias("hour"), "language", "title", "views")


def pagecounts_with_hour_job(spark: SparkSession, dumps_path: str) -> DataFrame:
    """Read space-separated hourly dump files and tag each row with its file's hour."""
    return scan_hourly_files(spark, dumps_path)


def top_pages(pageviews: DataFrame) -> DataFrame:
    """``hour, title, views``: per hour every kept row at the hour's peak views, ties kept."""
    kept = filter_pageviews(pageviews).select("hour", "title", "views")
    return top_rows_per_group(kept, "hour", "views")


def top_pages_per_hour_job(spark: SparkSession, dumps_path: str, output_dir: str | None = None) -> DataFrame:
    """Dump files in, JSON lines ordered by hour and title out; returns what was written."""
    out = output_dir or fresh_dir(spark, "top_pages_per_hour")
    result = top_pages(scan_hourly_files(spark, dumps_path)).orderBy("hour", "title").transform(checkpoint)
    write_json_lines(result, out)
    return result


def hourly_max_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour, max_views`` among English non-main, non-special pages."""
    kept = filter_pageviews(pageviews_from_table(spark, tables_dir))
    return group_max(kept, "hour", "views", "max_views")


HOURLY_MAX_VIEWS_SQL = """
SELECT substr(split_part(file_name, '.', 1), strpos(split_part(file_name, '.', 1), '-') + 1, 11) AS hour,
       max(views) AS max_views
FROM pagecounts
WHERE language = 'en' AND title IS NOT NULL AND title <> 'Main_Page'
  AND NOT starts_with(title, 'Special:') AND views IS NOT NULL
GROUP BY 1
"""

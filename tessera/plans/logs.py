"""Access-log jobs: load requests into a stored table, per-host totals, the
host traffic correlation, previews and running byte thresholds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ids import with_row_id
from tessera.functions.logs import log_time, parse_access_log
from tessera.operators.relational import preview_rows
from tessera.operators.traffic import (active_hosts, correlation_from_moments, daily_host_summaries, host_totals, host_visits,
                                       merged_summaries, pair_moments, steps_to_threshold, with_correlation)
from tessera.session import fresh_dir
from tessera.sinks.files import append_table
from tessera.sinks.versioned import merge_delivery
from tessera.sources.files import scan_keyed_table, scan_text_lines
from tessera.sources.tables import read_table


def parse_requests(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``host, path, bytes, datetime`` of the valid lines (see :func:`parse_access_log`)."""
    parsed = parse_access_log(lines, col, keep)
    return parsed.select(*keep, "host", "path", "bytes", log_time(F.col("time_text")).alias("datetime"))


def load_request_table(lines: DataFrame, fmt: str = "parquet", table_path: str | None = None,
                       col: str = "value", **options) -> str:
    """Parse raw log lines and append ``host, id, bytes, datetime, path`` to a stored
    table in any data source format; returns this load's id prefix.

    Every call appends: loading the same lines twice stores each request twice,
    and the ids stay unique because each load has its own id prefix. With a
    connector format (e.g. a keyed store), pass its options and no path.
    """
    load_id = uuid.uuid4().hex
    stored = (with_row_id(parse_requests(lines, col), load_id=load_id)
              .select("host", "id", "bytes", "datetime", "path"))
    if table_path is None:
        stored.write.format(fmt).mode("append").options(**options).save()
    else:
        append_table(stored, table_path, fmt, **options)
    return load_id


def load_access_logs_job(spark: SparkSession, logs_path: str, table_path: str | None = None,
                         fmt: str = "parquet", partitions: int | None = None, **options) -> DataFrame:
    """Log files in; requests appended to the stored table. Returns the rows this
    load stored, read back from the table."""
    load_id = load_request_table(scan_text_lines(spark, logs_path, partitions), fmt, table_path, **options)
    return stored_requests(spark, table_path, fmt, **options).where(F.col("id").startswith(load_id + "-"))


def stored_requests(spark: SparkSession, table_path: str, fmt: str = "parquet",
                    columns: tuple[str, ...] = ("host", "id", "bytes", "datetime", "path"),
                    **options) -> DataFrame:
    """Chosen columns of the stored request table."""
    return scan_keyed_table(spark, fmt, list(columns), table_path, **options)


def requests_from_table(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed requests of the stored log-line table (one row per raw line)."""
    return parse_requests(read_table(spark, tables_dir, "log_lines"), "line", keep)


def host_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``host, requests, bytes`` over the valid log lines."""
    return host_totals(requests_from_table(spark, tables_dir))


def host_traffic_moments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six exact sums over hosts of requests and bytes."""
    return pair_moments(host_totals(requests_from_table(spark, tables_dir)))


def correlate_host_traffic_job(spark: SparkSession, logs_path: str) -> DataFrame:
    """``r, r2`` across hosts between request count and byte total, from raw log files."""
    requests = parse_access_log(scan_text_lines(spark, logs_path))
    return correlation_from_moments(pair_moments(host_totals(requests)))


def correlate_stored_requests_job(spark: SparkSession, table_path: str, fmt: str = "parquet",
                                  **options) -> DataFrame:
    """``r, r2`` from the host and bytes columns of the stored request table."""
    stored = stored_requests(spark, table_path, fmt, ("host", "bytes"), **options)
    return correlation_from_moments(pair_moments(host_totals(stored)))


def host_visits_job(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Each host's visits, split where it was silent for more than ``minutes``."""
    return host_visits(requests_from_table(spark, tables_dir), minutes)


def merge_host_summaries(requests: DataFrame, table_path: str) -> DataFrame:
    """Add a delivery of requests to the daily host summaries at ``table_path``; returns all summaries.

    Hosts that a day has seen before don't count again, also when a delivery is repeated.
    """
    return merge_delivery(daily_host_summaries(requests), table_path, "day", "day date, hosts binary", merged_summaries)


def active_hosts_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """``day, hosts_1, hosts_7, hosts_30``: about how many different hosts were active on each day and in the week and month up to it."""
    summaries = merge_host_summaries(requests_from_table(spark, tables_dir), table_path or fresh_dir(spark, "host_summaries"))
    return active_hosts(summaries)


def preview_parsed_requests(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` valid requests by time (null times last), host, path and bytes."""
    req = requests_from_table(spark, tables_dir).select("host", "datetime", "path", "bytes")
    return preview_rows(req, n, [F.col("datetime").asc_nulls_last(), "host", "path", "bytes"])


def requests_to_byte_threshold(spark: SparkSession, tables_dir: str, threshold: int = 50_000) -> DataFrame:
    """``host, steps``: requests (in file and line order) until the running byte total
    reaches ``threshold``."""
    req = requests_from_table(spark, tables_dir, keep=("file_name", "line_no"))
    return steps_to_threshold(req, "host", "file_name", "line_no", "bytes", threshold)


# The valid request lines of the stored log-line table, as DuckDB SQL.
VALID_REQUESTS_SQL = r"""
  SELECT file_name, line_no,
         regexp_extract(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$', 1) AS host,
         regexp_extract(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$', 2) AS time_text,
         regexp_extract(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$', 3) AS path,
         CAST(regexp_extract(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$', 4) AS BIGINT) AS bytes
  FROM log_lines
  WHERE regexp_full_match(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$')
"""

HOST_TOTALS_SQL = f"""
WITH v AS ({VALID_REQUESTS_SQL})
SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes FROM v GROUP BY host
"""

HOST_TRAFFIC_MOMENTS_SQL = f"""
WITH v AS ({VALID_REQUESTS_SQL}),
h AS (SELECT host, count(*) AS x, sum(bytes) AS y FROM v GROUP BY host)
SELECT count(*) AS n, CAST(sum(x) AS BIGINT) AS sx, CAST(sum(y) AS BIGINT) AS sy,
       CAST(sum(CAST(x AS HUGEINT) * x) AS DECIMAL(38,0)) AS sxx,
       CAST(sum(CAST(y AS HUGEINT) * y) AS DECIMAL(38,0)) AS syy,
       CAST(sum(CAST(x AS HUGEINT) * y) AS DECIMAL(38,0)) AS sxy
FROM h
"""

PREVIEW_PARSED_REQUESTS_SQL = f"""
WITH v AS ({VALID_REQUESTS_SQL})
SELECT host,
       try_strptime(time_text, '%d/%b/%Y:%H:%M:%S') AS datetime,
       path, bytes
FROM v
ORDER BY datetime ASC NULLS LAST, host, path, bytes
LIMIT 20
"""

HOST_VISITS_SQL = f"""
WITH v AS (SELECT host, bytes, try_strptime(time_text, '%d/%b/%Y:%H:%M:%S') AS t FROM ({VALID_REQUESTS_SQL})),
o AS (SELECT *, CASE WHEN t <= lag(t) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM v WHERE t IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY t)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM o)
SELECT host, min(t) AS visit_start, max(t) AS visit_end, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM n GROUP BY host, visit
"""

REQUESTS_TO_BYTE_THRESHOLD_SQL = f"""
WITH v AS ({VALID_REQUESTS_SQL}),
r AS (
  SELECT host,
         sum(bytes) OVER (PARTITION BY host ORDER BY file_name, line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         row_number() OVER (PARTITION BY host ORDER BY file_name, line_no) AS k
  FROM v
)
SELECT host, CAST(min(k) AS BIGINT) AS steps FROM r WHERE run >= 50000 GROUP BY host
"""


def correlate_traffic_files(spark: SparkSession, path: str) -> DataFrame:
    """Correlation of request count and total bytes across hosts, with the six sums behind it,
    from text files of ``host bytes`` lines.

    Fields end at every single space and a third one is ignored. Lines without a
    host, or whose bytes aren't digits alone or exceed 64 bits, are dropped.
    """
    fields = F.split("value", " ")
    requests = (scan_text_lines(spark, path).select(F.get(fields, 0).alias("host"), F.get(fields, 1).alias("size"))
                .where((F.col("host") != "") & F.col("size").rlike(r"^[0-9]+\z"))
                .select("host", F.col("size").try_cast("bigint").alias("bytes")).where("bytes IS NOT NULL"))
    return with_correlation(pair_moments(host_totals(requests)))

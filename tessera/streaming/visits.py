"""Visits of hosts, kept up to date while access-log lines arrive.

Every micro-batch is reduced to its own visits, which are merged into a stored
table: only the buckets of hosts with new lines are rewritten, and a late line
joins or extends the visits that it belongs to. Each batch has its own version of
the table, so a batch that is repeated after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.traffic import host_visits, merged_visits
from tessera.plans.logs import parse_requests
from tessera.session import fresh_dir
from tessera.sinks.versioned import current_rows, merge_delivery

LOG_LINES = "file_name string, line_no bigint, line string"
VISITS = "host string, visit_start timestamp_ntz, visit_end timestamp_ntz, requests bigint, bytes bigint"


def stored_visits(spark: SparkSession, table_path: str) -> DataFrame:
    """All visits as of the last complete batch."""
    return current_rows(spark, table_path, VISITS)


def stream_host_visits(spark: SparkSession, lines_path: str, table_path: str, checkpoint: str, minutes: int = 30,
                       max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """Merge all log lines that have arrived under ``lines_path`` and not been read before into the visits at ``table_path``.

    Returns the visits. ``checkpoint`` remembers which files were read, so that the
    next call goes on from there; it belongs to one table. At most ``max_files`` are
    read per batch. After ``timeout`` seconds the stream is stopped with a ``TimeoutError``.
    """
    def merge(batch: DataFrame, number: int) -> None:
        visits = host_visits(parse_requests(batch, "line"), minutes)
        merge_delivery(visits, table_path, "host", VISITS, lambda rows: merged_visits(rows, minutes), version=number)

    reader = spark.readStream.schema(LOG_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(lines_path).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        finished = query.awaitTermination() if timeout is None else query.awaitTermination(timeout)
    finally:
        query.stop()
    if finished is False:
        raise TimeoutError(f"stopped after {timeout} seconds with lines left; go on from checkpoint {checkpoint}")
    return stored_visits(spark, table_path)


def streamed_host_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits of the stored log lines, read as a stream."""
    base = fresh_dir(spark, "stream_host_visits")
    # A pattern stands for a table in a single file as well as for a folder of files.
    return stream_host_visits(spark, f"{tables_dir}/log_lines.parquet*", f"{base}/visits", f"{base}/checkpoint")

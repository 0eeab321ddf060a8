"""Streaming least squares over ``"x y"`` point messages.

The source is a message-queue topic (``kafka``) or, offline, a folder of message
files read by the file stream source. State is one aggregate row, restored from
the checkpoint on restart, so every message counts exactly once for the life of
the query regardless of how it is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.points import parse_points
from tessera.session import fresh_dir, path_exists
from tessera.sources.schemas import POINT_MESSAGES


def stream_messages(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                    max_per_trigger: int | None = None, **options) -> DataFrame:
    """``msg_offset, msg_partition, msg_ts, value`` of a topic as a streaming DataFrame.

    With ``fmt="kafka"`` pass ``kafka.bootstrap.servers`` and ``subscribe`` as
    options; Kafka's ``offset``, ``partition`` and ``timestamp`` are renamed.
    Otherwise a file source over ``path`` with the message schema.
    ``max_per_trigger`` caps each micro-batch (offsets for Kafka, files otherwise).
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        raw = reader.load()
        return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                          F.col("timestamp").alias("msg_ts"), "value")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.schema(POINT_MESSAGES).load(path)


def stream_points(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                  max_per_trigger: int | None = None, **options) -> DataFrame:
    """``x, y`` decoded from every arriving message (see :func:`parse_points`)."""
    return parse_points(stream_messages(spark, fmt, path, max_per_trigger, **options), "value")


def stream_moments(points: DataFrame) -> DataFrame:
    """``n, sx, sy, sxx, syy, sxy`` over every point with both values."""
    both = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    x, y = F.col("x"), F.col("y")
    return both.agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"))


def stream_regression(points: DataFrame) -> DataFrame:
    """Running ``alpha, beta`` of the least-squares line; null until two distinct x are seen."""
    return points.agg(F.regr_intercept("y", "x").alias("alpha"), F.regr_slope("y", "x").alias("beta"))


def _overwrite_sink(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_stream(df: DataFrame, sink_path: str, checkpoint: str, mode: str = "complete",
               timeout: float | None = None, available_now: bool = True,
               query_name: str | None = None) -> StreamingQuery:
    """Run a streaming query into a Parquet table.

    ``complete`` mode rewrites the whole current result after every micro-batch
    (idempotent, so a replayed batch after a failure is harmless); ``append`` mode
    uses the file sink, whose commit log gives exactly-once output. The checkpoint
    lets a stopped query resume where it left off. ``available_now`` processes
    what has arrived and stops; if ``timeout`` seconds are over before that, the
    query is stopped and a ``TimeoutError`` names the checkpoint to resume from.
    Otherwise the query runs until the timeout.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    if mode == "complete":
        query = writer.outputMode("complete").foreachBatch(_overwrite_sink(sink_path)).start()
    else:
        query = writer.outputMode("append").format("parquet").option("path", sink_path).start()
    try:
        finished = query.awaitTermination() if timeout is None else query.awaitTermination(timeout)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    if available_now and finished is False:
        raise TimeoutError(f"stopped after {timeout} seconds with messages left; resume from checkpoint {checkpoint}")
    return query


def _stored(spark: SparkSession, sink: str, schema: str, *nothing) -> DataFrame:
    """The table that a stream wrote, or the row ``nothing`` where no message has come yet."""
    if path_exists(spark, sink):
        return spark.read.schema(schema).parquet(sink)
    return spark.createDataFrame([nothing] if nothing else [], schema)


def _dirs(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = fresh_dir(spark, name) if sink is None or checkpoint is None else None
    return sink or f"{base}/sink", checkpoint or f"{base}/checkpoint"


def stream_decoded_points_job(spark: SparkSession, topic_path: str, sink: str | None = None,
                              checkpoint: str | None = None, timeout: float | None = None,
                              fmt: str = "parquet", max_per_trigger: int | None = None,
                              **options) -> DataFrame:
    """Decode every message of the topic into ``x, y`` rows of a Parquet table;
    returns the table. Restarting with the same sink and checkpoint resumes."""
    sink, checkpoint = _dirs(spark, "stream_decoded_points", sink, checkpoint)
    points = stream_points(spark, fmt, topic_path, max_per_trigger, **options)
    run_stream(points, sink, checkpoint, mode="append", timeout=timeout)
    return _stored(spark, sink, "x double, y double")


def stream_moments_job(spark: SparkSession, topic_path: str, sink: str | None = None,
                       checkpoint: str | None = None, timeout: float | None = None,
                       fmt: str = "parquet", max_per_trigger: int | None = None,
                       **options) -> DataFrame:
    """The running sums of the topic's points; returns the latest result row."""
    sink, checkpoint = _dirs(spark, "stream_moments", sink, checkpoint)
    moments = stream_moments(stream_points(spark, fmt, topic_path, max_per_trigger, **options))
    run_stream(moments, sink, checkpoint, timeout=timeout)
    return _stored(spark, sink, "n long, sx double, sy double, sxx double, syy double, sxy double",
                   0, None, None, None, None, None)


def stream_regression_job(spark: SparkSession, topic_path: str, sink: str | None = None,
                          checkpoint: str | None = None, timeout: float = 600.0,
                          fmt: str = "parquet", max_per_trigger: int | None = None,
                          **options) -> DataFrame:
    """The least-squares line over the topic's points; returns the latest result row."""
    sink, checkpoint = _dirs(spark, "stream_regression", sink, checkpoint)
    line = stream_regression(stream_points(spark, fmt, topic_path, max_per_trigger, **options))
    run_stream(line, sink, checkpoint, timeout=timeout)
    return _stored(spark, sink, "alpha double, beta double", None, None)

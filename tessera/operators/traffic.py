"""Web-traffic statistics: per-host totals, exact moment sums, correlation and
running byte thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint

EXACT = "decimal(38,0)"


def host_totals(requests: DataFrame, host: str = "host", value: str = "bytes") -> DataFrame:
    """``host, requests, bytes``: rows and exact byte total per host (map-side combined)."""
    return requests.groupBy(host).agg(F.count(F.lit(1)).alias("requests"),
                                      F.sum(value).alias("bytes"))


def pair_moments(df: DataFrame, x: str = "requests", y: str = "bytes") -> DataFrame:
    """``n, sx, sy, sxx, syy, sxy`` over the rows, as exact integers.

    Values are widened to ``decimal(38,0)`` before squaring, so byte totals above
    3 GB per host cannot overflow. With no rows, ``n = 0`` and the sums are null.
    """
    xd, yd = F.col(x).cast(EXACT), F.col(y).cast(EXACT)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).cast("bigint").alias("sx"),
        F.sum(y).cast("bigint").alias("sy"),
        F.sum(xd * xd).cast(EXACT).alias("sxx"),
        F.sum(yd * yd).cast(EXACT).alias("syy"),
        F.sum(xd * yd).cast(EXACT).alias("sxy"),
    )


def with_correlation(moments: DataFrame) -> DataFrame:
    """Adds ``r, r2`` to exact sums; null for fewer than two rows or a zero variance."""
    n = F.col("n").cast(EXACT)
    means = {c: F.expr(f"{c} div nullif(n, 0)").cast(EXACT) for c in ("sx", "sy")}

    def about_means(product: str, a: str, b: str) -> Column:
        """Sum of products about the true means. Taking the whole part of each mean off
        first keeps every exact term about as small as the sums themselves."""
        whole = (F.col(product) - means[a] * F.col(b).cast(EXACT) - means[b] * F.col(a).cast(EXACT)
                 + n * means[a] * means[b])
        rest = [(F.col(c).cast(EXACT) - n * means[c]).cast("double") for c in (a, b)]
        return whole.cast("double") - rest[0] * rest[1] / F.col("n")

    vx, vy = about_means("sxx", "sx", "sx"), about_means("syy", "sy", "sy")
    r = F.when((F.col("n") >= 2) & (vx > 0) & (vy > 0), about_means("sxy", "sx", "sy") / (F.sqrt(vx) * F.sqrt(vy)))
    return moments.withColumn("r", r).withColumn("r2", F.col("r") * F.col("r"))


def correlation_from_moments(moments: DataFrame) -> DataFrame:
    """``r, r2`` alone (see :func:`with_correlation`)."""
    return with_correlation(moments).select("r", "r2")


def traffic_correlation(requests: DataFrame) -> DataFrame:
    """Pearson correlation across hosts between request count and byte total."""
    return correlation_from_moments(pair_moments(host_totals(requests)))


def steps_to_threshold(df: DataFrame, key: str, chunk: str, order: str, value: str,
                       threshold: float, blocks: int | None = None) -> DataFrame:
    """Per ``key``, the number of rows (in ``chunk``, ``order`` order) it takes for the
    running sum of a non-negative ``value`` to reach ``threshold``; keys that never
    do are omitted.

    No task ever holds a key's whole history, however hot the key:

    1. each ``(key, chunk)`` is reduced to a row count and a sum (map-side combined);
    2. those small rows are range partitioned on ``(key, chunk)`` into ``blocks``
       ordered blocks, and each block's per-key totals locate the block where the
       key's running total crosses the threshold (one row per key and block);
    3. inside that block a window over the key's chunks finds the crossing chunk;
    4. only that chunk's rows are ranked one by one.
    """
    spark = df.sparkSession
    n_blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.coalesce(F.col(value), F.lit(0))
    chunks = df.groupBy(key, chunk).agg(F.count(F.lit(1)).alias("_rows"), F.sum(v).alias("_sum"))
    # Stored once, so the block numbering stays fixed for the steps that reuse it.
    ranged = (chunks.repartitionByRange(n_blocks, key, chunk)
              .withColumn("_block", F.spark_partition_id()).transform(checkpoint))

    def first_crossing(rows: DataFrame, part: list[str], step: str, base_sum: str | None,
                       base_rows: str | None) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
        cum = F.sum("_sum").over(w) + (F.col(base_sum) if base_sum else F.lit(0))
        cum_rows = F.sum("_rows").over(w) + (F.col(base_rows) if base_rows else F.lit(0))
        marked = rows.withColumn("_cum", cum).withColumn("_cum_rows", cum_rows).where(F.col("_cum") >= threshold)
        best = marked.groupBy(key).agg(F.min_by(
            F.struct(F.col(step).alias("_at"), (F.col("_cum") - F.col("_sum")).alias("_before"),
                     (F.col("_cum_rows") - F.col("_rows")).alias("_rows_before")), F.col(step)).alias("_c"))
        return best.select(key, F.col("_c._at").alias(step), "_c._before", "_c._rows_before")

    per_block = ranged.groupBy(key, "_block").agg(F.sum("_sum").alias("_sum"), F.sum("_rows").alias("_rows"))
    block = first_crossing(per_block, [key], "_block", None, None)
    in_block = ranged.join(block.withColumnsRenamed({"_before": "_b_sum", "_rows_before": "_b_rows"}),
                           [key, "_block"])
    crossing = first_crossing(in_block, [key, "_block"], chunk, "_b_sum", "_b_rows")
    rows = df.select(key, chunk, order, v.alias("_v")).join(crossing, [key, chunk])
    wl = Window.partitionBy(key, chunk).orderBy(order)
    ranked = (rows.withColumn("_run", F.col("_before") + F.sum("_v").over(
                  wl.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_k", F.row_number().over(wl)))
    return (ranked.where(F.col("_run") >= threshold)
            .groupBy(key).agg((F.min("_k") + F.max("_rows_before")).cast("bigint").alias("steps")))


def running_total_steps(df: DataFrame, key: str, order: str | Column, value: str,
                        threshold: float = 1.0) -> DataFrame:
    """Direct form of :func:`steps_to_threshold` for keys of bounded size (one window
    per key), e.g. Monte Carlo trials of a few draws each."""
    w = Window.partitionBy(key).orderBy(order)
    return (df.withColumn("_run", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_k", F.row_number().over(w))
            .where(F.col("_run") >= threshold)
            .groupBy(key).agg(F.min("_k").cast("bigint").alias("steps")))


def _joined_spans(spans: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Spans of the same keys that overlap or have at most ``minutes`` between them, made one."""
    by_start = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
    last = F.max("visit_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    silent = F.col("visit_start") > last + F.make_dt_interval(mins=F.lit(minutes))
    return (spans.withColumn("_opens", F.coalesce(silent, F.lit(True)).cast("int"))
            .withColumn("_visit", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_visit").agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                                          F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")))


def host_visits(requests: DataFrame, minutes: int = 30) -> DataFrame:
    """``host, visit_start, visit_end, requests, bytes``: a host's requests without more than ``minutes`` of silence between.

    Requests without a time are left out. Those of one second are summed first,
    then joined within each hour, then over hours, so a busy host never has
    more than its hourly spans in one task.
    """
    seconds = (requests.where("datetime IS NOT NULL").groupBy("host", "datetime")
               .agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
               .select("host", F.date_trunc("hour", "datetime").alias("_hour"), F.col("datetime").alias("visit_start"),
                       F.col("datetime").alias("visit_end"), "requests", "bytes"))
    return (_joined_spans(_joined_spans(seconds, ["host", "_hour"], minutes), ["host"], minutes)
            .select("host", "visit_start", "visit_end", "requests", "bytes"))


def merged_visits(visits: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits from several deliveries as if all their requests had come at once: late ones extend, open earlier or join visits."""
    return _joined_spans(visits, ["host"], minutes).select("host", "visit_start", "visit_end", "requests", "bytes")


def daily_host_summaries(requests: DataFrame, precision: int = 14) -> DataFrame:
    """``day, hosts``: a sketch of the different hosts of each day, of bounded size, whatever the number of requests."""
    return (requests.where("datetime IS NOT NULL").groupBy(F.col("datetime").cast("date").alias("day"))
            .agg(F.hll_sketch_agg("host", precision).alias("hosts")))


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per day from those of several deliveries."""
    return summaries.groupBy("day").agg(F.hll_union_agg("hosts").alias("hosts"))


def hosts_between(summaries: DataFrame, first, last) -> float:
    """About how many different hosts made requests from day ``first`` to day ``last``, both included."""
    found = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(F.hll_union_agg("hosts").alias("hosts"))
    return float(found.select(F.coalesce(F.hll_sketch_estimate("hosts"), F.lit(0))).first()[0])


def active_hosts(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``day, hosts_<n>``: for each day with a summary, the different hosts of the ``n`` calendar days that end with it."""
    # Each summary takes part in the periods of the days after it; days are few, whatever the traffic.
    spread = (summaries.select("hosts", F.posexplode(F.sequence("day", F.date_add("day", max(periods) - 1))).alias("age", "day"))
              .join(summaries.select("day"), "day", "left_semi"))
    return spread.groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("hosts")))).cast("double").alias(f"hosts_{n}") for n in periods])

"""Model scores computed as DataFrame aggregates, so they scale with the data and
can be checked against SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(predictions: DataFrame, label: str = "tmax",
                       prediction: str = "prediction") -> DataFrame:
    """``n, rmse, r2`` over rows with both values, in double precision.

    ``r2 = 1 - SSE/SST``; null when ``n = 0`` (both) or every label is equal (r2).
    """
    rows = predictions.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).select(
        F.col(label).cast("double").alias("_y"), F.col(prediction).cast("double").alias("_p"))
    e = F.col("_y") - F.col("_p")
    sums = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("_sse"), (F.var_pop("_y") * F.count(F.lit(1))).alias("_sst"))
    return sums.select(
        "n",
        F.when(F.col("n") > 0, F.sqrt(F.col("_sse") / F.col("n"))).alias("rmse"),
        F.when((F.col("n") > 0) & (F.col("_sst") > 0), 1.0 - F.col("_sse") / F.col("_sst")).alias("r2"))


def weighted_f1(predictions: DataFrame, label: str = "word", prediction: str = "predicted") -> DataFrame:
    """``n, f1``: per-class F1 weighted by each true class's share of the rows.

    Works on the confusion counts (one row per label pair), so only those small
    counts are shuffled; F1 of a class with no true positives is 0.
    """
    pairs = predictions.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("c"))
    tp = pairs.where(F.col("t") == F.col("p")).select(F.col("t").alias("w"), F.col("c").alias("tp"))
    actual = pairs.groupBy(F.col("t").alias("w")).agg(F.sum("c").alias("support"))
    predicted = pairs.groupBy(F.col("p").alias("w")).agg(F.sum("c").alias("npred"))
    per = (actual.join(tp, "w", "left").join(predicted, "w", "left")
           .select("w", "support", F.coalesce("tp", F.lit(0)).alias("tp"),
                   F.coalesce("npred", F.lit(0)).alias("npred")))
    f1 = F.when(F.col("tp") > 0, 2.0 * F.col("tp") / (F.col("support") + F.col("npred"))).otherwise(0.0)
    # One row per class, so the total over the (unpartitioned) window is small.
    n = F.sum("support").over(Window.partitionBy())
    weighted = per.select(F.col("support"), (F.col("support") / n * f1).alias("_wf"))
    return weighted.agg(F.sum("support").cast("bigint").alias("n"), F.sum("_wf").alias("f1")).select(
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "f1")

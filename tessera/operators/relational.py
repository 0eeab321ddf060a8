"""General relational operators: grouped means and maxima, ties-kept top rows, ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def group_mean(df: DataFrame, key: str = "subreddit", value: str = "score",
               out: str = "average_score", count: str | None = None) -> DataFrame:
    """Mean of the non-null values per group (partial sums are combined map-side), and
    their number in a column ``count`` if that is named.

    The sum is exact (``decimal(38,0)``) and divided once, so the mean does not
    depend on how rows are split across tasks.
    """
    total = F.sum(F.col(value).cast("decimal(38,0)")).cast("double")
    counted = [F.count(value).alias(count)] if count else []
    return df.groupBy(key).agg((total / F.count(value)).alias(out), *counted)


def group_max(df: DataFrame, keys: str | Sequence[str], value: str, out: str) -> DataFrame:
    """Largest non-null value per group; groups with only nulls are dropped."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*_cols(keys)).agg(F.max(value).alias(out)))


def top_rows_per_group(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's largest non-null value; ties kept.

    A ``rank() == 1`` filter plans as a partial ``WindowGroupLimit`` before the
    shuffle, so each task forwards only its own leading rows per group and the
    volume that crosses the network is the ties, not the group.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def sort_rows(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Total order across partitions (range partitioned); list every key for a full tie-break."""
    return df.orderBy(*by)


def preview_rows(df: DataFrame, n: int, by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*by).limit(n)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no missing value in ``cols`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def salted_join(left: DataFrame, right: DataFrame, key: str, salts: int = 16) -> DataFrame:
    """Inner equi-join on ``key`` that spreads every key of ``left`` over ``salts`` tasks.

    Each left row takes a salt from its row id (so even a key holding a third of
    the rows, or many identical copies, is split ``salts`` ways) and each right
    row is repeated once per salt. Use it when ``right`` is too large to
    broadcast but ``left`` may be skewed.
    """
    salted_left = left.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
    return salted_left.join(salted_right, [key, "_salt"]).drop("_salt")

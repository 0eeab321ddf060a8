"""Reproducible train/validation splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def train_share_column(keys: Sequence[str], train: float = 0.8, seed: int = 42) -> Column:
    """``'train'`` or ``'validation'`` from a hash of the seed and the key columns.

    The side depends only on the key values, so every row with the same keys
    lands on the same side whatever the row order, partitioning or other rows.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(_BUCKETS))
    return F.when(h < F.lit(int(round(train * _BUCKETS))), "train").otherwise("validation")


def split_train_validation(df: DataFrame, keys: Sequence[str], train: float = 0.8,
                           seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint ``(train, validation)`` DataFrames (see :func:`train_share_column`)."""
    sided = df.withColumn("_side", train_share_column(keys, train, seed))
    return (sided.where(F.col("_side") == "train").drop("_side"),
            sided.where(F.col("_side") == "validation").drop("_side"))

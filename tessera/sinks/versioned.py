"""Stored tables that deliveries are merged into, bucket by bucket.

A table is a folder of ``version=<n>/bucket=<b>`` folders. A merge reads and
rewrites only the buckets that its delivery touches, as a new version; a bucket's
current rows are those of its newest version. A version counts once it is
complete, so readers never see half of a merge and a failed one is simply repeated.
One merge may run at a time; superseded folders are the owner's to remove.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import folder_names, fresh_dir, remove_dir, store

BUCKETS = 64


def _versions(spark: SparkSession, path: str) -> dict[int, list[int]]:
    """The buckets that each complete version has written."""
    versions = {int(name.split("=")[1]): folder_names(spark, f"{path}/{name}") for name in folder_names(spark, path) if name.startswith("version=")}
    return {v: [int(n.split("=")[1]) for n in names if n.startswith("bucket=")] for v, names in versions.items() if "_SUCCESS" in names}


def _current(spark: SparkSession, path: str, schema: str, versions: dict[int, list[int]], buckets: set[int] | None = None) -> DataFrame:
    newest = {b: v for v in sorted(versions) for b in versions[v] if buckets is None or b in buckets}
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/version={v}/bucket={b}" for b, v in sorted(newest.items())])


def current_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the table at ``path`` as of its last complete merge; none before the first."""
    return _current(spark, path, schema, _versions(spark, path))


def merge_delivery(delivery: DataFrame, path: str, key: str, schema: str, combine: Callable[[DataFrame], DataFrame],
                   version: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge ``delivery`` into the table at ``path``, made if absent; returns the table.

    ``combine`` gets the delivered and the stored rows of the touched buckets and
    returns what they are together; rows of different ``key`` values don't affect
    each other. A numbered ``version`` is merged once only, however often it is
    delivered. ``buckets`` must stay the same for a table.
    """
    spark, versions = delivery.sparkSession, _versions(spark=delivery.sparkSession, path=path)
    if version is None or version not in versions:
        # A version without its mark is left behind by a merge that failed, so its number isn't used again.
        taken = [int(name.split("=")[1]) for name in folder_names(spark, path) if name.startswith("version=")]
        number = version if version is not None else max(taken, default=-1) + 1
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        delivered_path = fresh_dir(spark, "delivery")
        delivered = store(delivery.withColumn("bucket", bucket), delivered_path)
        touched = {r.bucket for r in delivered.select("bucket").distinct().collect()}
        rows = _current(spark, path, schema, versions, touched).unionByName(delivered.drop("bucket"))
        # Rebalancing keeps a bucket's files few and even, however large it is.
        (combine(rows).withColumn("bucket", bucket).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/version={number}"))
        remove_dir(spark, delivered_path)
    return current_rows(spark, path, schema)

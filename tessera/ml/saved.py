"""Fitted models kept in storage under a digest of the rows they learned from."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import path_exists, work_root


def content_digest(rows: DataFrame) -> str:
    """A digest of all rows, whatever their order; changed data has another one."""
    total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{total[0]}_{total[1]}"


def saved_models(rows: DataFrame, name: str, kinds: Sequence[str],
                 fit: Callable[[list[str]], dict[str, PipelineModel]], folder: str | None = None) -> dict[str, PipelineModel]:
    """The models ``kinds`` fitted on ``rows``, loaded from ``folder`` where an earlier job has saved them.

    ``fit`` gets the missing kinds and returns their models. Without a folder, models last as long as the session.
    """
    spark = rows.sparkSession
    base = f"{folder or f'{work_root(spark)}/models'}/{name}-{content_digest(rows)}"
    # A model counts as saved once its marker stands beside it.
    missing = [kind for kind in kinds if not path_exists(spark, f"{base}/{kind}-complete")]
    for kind, model in (fit(missing) if missing else {}).items():
        model.write().overwrite().save(f"{base}/{kind}")
        spark.range(1).write.mode("overwrite").parquet(f"{base}/{kind}-complete")
    return {kind: PipelineModel.load(f"{base}/{kind}") for kind in kinds}

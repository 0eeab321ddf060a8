"""Row identifiers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_id(df: DataFrame, from_cols: list[str] | None = None, out: str = "id",
                load_id: str | None = None) -> DataFrame:
    """Adds a text id that is unique per row and per load.

    Without ``from_cols`` the id is a fresh load id (one UUID per call) plus the
    row's ``monotonically_increasing_id``: unique across loads, and stable when a
    scan task is retried because the scan splits do not change. With ``from_cols``
    the id is the MD5 of the load id and those columns, for callers whose columns
    already identify a row.
    """
    load = load_id or uuid.uuid4().hex
    if from_cols:
        ident = F.md5(F.concat_ws("\u0001", F.lit(load), *[F.col(c).cast("string") for c in from_cols]))
    else:
        ident = F.concat(F.lit(load + "-"), F.monotonically_increasing_id().cast("string"))
    return df.withColumn(out, ident)

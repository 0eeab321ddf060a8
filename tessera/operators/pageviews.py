"""Page-view filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_pageviews(df: DataFrame, language: str = "en", titles: Sequence[str] = ("Main_Page",),
                     prefixes: Sequence[str] = ("Special:",)) -> DataFrame:
    """Rows of exactly one language, without the listed titles or title prefixes
    (case-sensitive). Rows with a null title are removed."""
    cond = (F.col("language") == language) & F.col("title").isNotNull()
    if titles:
        cond = cond & ~F.col("title").isin(list(titles))
    for p in prefixes:
        cond = cond & ~F.col("title").startswith(p)
    return df.where(cond)

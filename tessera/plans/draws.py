"""Jobs over stored random numbers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.traffic import running_total_steps
from tessera.sources.tables import read_table


def monte_carlo_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``trial, steps``: how many of a trial's uniform draws it takes for their sum to reach 1.

    The expected number is e, so the mean over all trials, which is logged,
    estimates it. Trials that end before their sum reaches 1 have no row.
    """
    steps = running_total_steps(read_table(spark, tables_dir, "draws"), "trial", "i", "u", 1.0)
    logging.getLogger(__name__).info("estimate of e: %s", steps.agg(F.avg("steps")).first()[0])
    return steps


MONTE_CARLO_STEPS_SQL = """
SELECT trial, min(k) AS steps
FROM (SELECT trial, row_number() OVER w AS k, sum(u) OVER w AS total
      FROM draws WINDOW w AS (PARTITION BY trial ORDER BY i))
WHERE total >= 1 GROUP BY trial
"""

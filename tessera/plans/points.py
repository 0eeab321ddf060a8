"""Batch decoding of point messages."""

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.points import parse_points
from tessera.sources.tables import read_table


def decode_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_offset, x, y`` for every stored message."""
    return parse_points(read_table(spark, tables_dir, "point_messages"), "value", keep=("msg_offset",))


_FIELDS = """
WITH m AS (SELECT msg_offset, string_split(decode(value), ' ') AS f FROM point_messages),
t AS (SELECT msg_offset,
             regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS a,
             regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS b FROM m),
d AS (SELECT msg_offset,
             CASE WHEN regexp_full_match(a, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(a AS DOUBLE) END AS x,
             CASE WHEN regexp_full_match(b, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(b AS DOUBLE) END AS y
      FROM t)
"""

DECODE_POINTS_SQL = _FIELDS + """
SELECT msg_offset, CASE WHEN isfinite(x) THEN x END AS x, CASE WHEN isfinite(y) THEN y END AS y FROM d
"""

"""Graph jobs over adjacency-list text: edges, BFS distances, traces and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import bfs, landmark_distances, line_nodes, nearest_sources, page_rank, parse_adjacency, path_to, with_unreached
from tessera.session import checkpoint, fresh_dir, store
from tessera.sinks.files import write_text_lines
from tessera.sources.files import scan_text_lines
from tessera.sources.tables import read_table

TRACE = "iteration int, node bigint, parent bigint, distance int"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lines")


def adjacency_edges_job(spark: SparkSession, text_path: str) -> DataFrame:
    """``src, dst`` from adjacency text files."""
    return parse_adjacency(scan_text_lines(spark, text_path), "value")


def bfs_distances(spark: SparkSession, tables_dir: str, source: int = 1, max_hops: int = 5) -> DataFrame:
    """``node, parent, distance`` of every node within ``max_hops`` of ``source``."""
    return bfs(spark, parse_adjacency(_lines(spark, tables_dir)), source, max_hops)[0]


def bfs_distances_with_unreached(spark: SparkSession, tables_dir: str, source: int = 1,
                                 max_hops: int = 10) -> DataFrame:
    """The distances plus a null-distance row for every node with a line that was not reached."""
    lines = _lines(spark, tables_dir)
    reached = bfs(spark, parse_adjacency(lines), source, max_hops)[0]
    return with_unreached(reached, line_nodes(lines))


def nearest_source(spark: SparkSession, tables_dir: str, sources: tuple[int, ...] = (1, 3, 64), max_hops: int = 5) -> DataFrame:
    """``node, source, distance``: which of ``sources`` is nearest to each node they reach."""
    return nearest_sources(spark, parse_adjacency(_lines(spark, tables_dir)), sources, max_hops)


def landmark_distances_job(spark: SparkSession, tables_dir: str, landmarks: tuple[int, ...] = (1, 3, 64), output_dir: str | None = None) -> DataFrame:
    """Distances of all pages to and from the ``landmarks``, stored for :func:`tessera.operators.graph.distance_bounds`."""
    distances = landmark_distances(parse_adjacency(_lines(spark, tables_dir)), landmarks)
    return store(distances, output_dir) if output_dir else distances


def page_ranks(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """``node, rank`` of every page by the links that lead to it."""
    return page_rank(parse_adjacency(_lines(spark, tables_dir)), damping)


def write_trace(trace: DataFrame, path: str) -> str:
    """Each round's candidates in its own ``iteration=<i>`` folder."""
    trace.write.mode("overwrite").partitionBy("iteration").parquet(path)
    return path


def read_trace(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACE).parquet(path).select("iteration", "node", "parent", "distance")


def bfs_trace(spark: SparkSession, tables_dir: str, source: int = 1, max_hops: int = 5,
              output_dir: str | None = None) -> DataFrame:
    """``iteration, node, parent, distance``: every round's candidates before pruning,
    written one folder per iteration."""
    out = output_dir or fresh_dir(spark, "bfs_trace")
    _, trace = bfs(spark, parse_adjacency(_lines(spark, tables_dir)), source, max_hops, trace=True)
    write_trace(trace, out)
    return read_trace(spark, out)


def shortest_path_job(spark: SparkSession, text_path: str, source: int = 1, target: int = 64,
                      max_hops: int = 5, output_dir: str | None = None) -> DataFrame:
    """Adjacency text in; writes ``<out>/iter`` (each round's candidates) and
    ``<out>/path`` (one node per line, or ``Path not found``). Returns ``step, node``."""
    out = output_dir or fresh_dir(spark, "shortest_path")
    edges = parse_adjacency(scan_text_lines(spark, text_path), "value")
    reached, trace = bfs(spark, edges, source, max_hops, trace=True)
    write_trace(trace, f"{out}/iter")
    path = path_to(spark, reached, source, target).transform(checkpoint)
    if path.isEmpty():
        text = spark.createDataFrame([("Path not found",)], "value string")
        write_text_lines(text, f"{out}/path", F.col("value"), single_file=True)
    else:
        write_text_lines(path.orderBy("step"), f"{out}/path", F.col("node").cast("string"), single_file=True)
    return path


ADJACENCY_EDGES_SQL = r"""
WITH l AS (
  SELECT CAST(regexp_extract(line, '^\s*(\d+):(.*)$', 1) AS BIGINT) AS src,
         regexp_extract_all(regexp_extract(line, '^\s*(\d+):(.*)$', 2), '\d+') AS ns
  FROM link_lines WHERE regexp_full_match(line, '^\s*(\d+):(.*)$')
)
SELECT src, CAST(unnest(CASE WHEN len(ns) = 0 THEN [NULL] ELSE ns END) AS BIGINT) AS dst FROM l
"""


def bfs_sql(source: int = 1, max_hops: int = 5) -> str:
    """DuckDB form of the search: a recursive query keyed by node whose working
    rows are each level's new nodes."""
    return f"""
WITH RECURSIVE e AS (SELECT src, dst FROM ({ADJACENCY_EDGES_SQL}) a WHERE dst IS NOT NULL),
bfs(node, parent, distance) USING KEY (node) AS (
  SELECT CAST({int(source)} AS BIGINT), CAST(NULL AS BIGINT), 0
  UNION
  SELECT e.dst, min(e.src), min(b.distance) + 1
  FROM bfs b JOIN e ON e.src = b.node
  WHERE b.distance < {int(max_hops)} AND e.dst NOT IN (SELECT node FROM recurring.bfs)
  GROUP BY e.dst
)
SELECT node, parent, CAST(distance AS INTEGER) AS distance FROM bfs
"""


BFS_DISTANCES_SQL = bfs_sql(1, 5)

BFS_DISTANCES_WITH_UNREACHED_SQL = f"""
WITH b AS ({bfs_sql(1, 10)}),
n AS (SELECT DISTINCT CAST(regexp_extract(line, '^\\s*(\\d+):(.*)$', 1) AS BIGINT) AS node
      FROM link_lines WHERE regexp_full_match(line, '^\\s*(\\d+):(.*)$'))
SELECT node, parent, distance FROM b
UNION ALL
SELECT node, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER) FROM n WHERE node NOT IN (SELECT node FROM b)
"""

# Round i's frontier is exactly the nodes at distance i, so the trace is every
# listed edge leaving a node reached in fewer than max_hops hops.
BFS_TRACE_SQL = f"""
WITH b AS ({bfs_sql(1, 5)}),
e AS (SELECT src, dst FROM ({ADJACENCY_EDGES_SQL}) a WHERE dst IS NOT NULL)
SELECT b.distance AS iteration, e.dst AS node, e.src AS parent, b.distance + 1 AS distance
FROM b JOIN e ON e.src = b.node WHERE b.distance < 5
"""

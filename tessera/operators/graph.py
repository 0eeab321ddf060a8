"""Breadth-first search over a directed edge table.

The search is level-synchronous: each round joins the current frontier with the
edges, keeps the nodes not reached before, and takes the smallest parent of each
new node. The Spark driver only counts the frontier to decide when to stop and which
join to use; reached nodes and frontiers are checkpointed every round so plans
and lineage do not grow with the depth.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranks import block_ranks
from tessera.session import checkpoint, fresh_dir, remove_dir, store

# A frontier with at most this many nodes is broadcast to the edge scan;
# a larger one is joined by shuffling on the node id.
FRONTIER_BROADCAST_LIMIT = 1_000_000

ADJACENCY_PATTERN = r"^\s*(\d+):(.*)$"


def parse_adjacency(lines: DataFrame, col: str = "line") -> DataFrame:
    """``src, dst`` from lines ``node: n1 n2 ...``; one row per listed neighbour, in
    order, with repeats and self-loops kept. An empty list gives a null ``dst``."""
    line = F.col(col)
    src = F.regexp_extract(line, ADJACENCY_PATTERN, 1).try_cast("bigint")
    rest = F.regexp_extract(line, ADJACENCY_PATTERN, 2)
    neighbours = F.regexp_extract_all(rest, F.lit(r"\d+"), 0)
    return (lines.where(line.rlike(ADJACENCY_PATTERN))
            .select(src.alias("src"), F.explode_outer(neighbours).alias("_d"))
            .select("src", F.col("_d").try_cast("bigint").alias("dst")))


def line_nodes(lines: DataFrame, col: str = "line") -> DataFrame:
    """``node``: the nodes that have an adjacency line of their own."""
    return (lines.where(F.col(col).rlike(ADJACENCY_PATTERN))
            .select(F.regexp_extract(F.col(col), ADJACENCY_PATTERN, 1).try_cast("bigint").alias("node")))


def expand_frontier(frontier: DataFrame, edges: DataFrame, size: int | None = None,
                    broadcast_limit: int = FRONTIER_BROADCAST_LIMIT) -> DataFrame:
    """``node, parent``: one candidate per edge leaving a frontier node (repeats kept).

    ``size`` is the frontier's counted size; a frontier within ``broadcast_limit``
    is broadcast so the edges are scanned in place, otherwise both sides are
    shuffled on the node id.
    """
    side = F.broadcast(frontier) if size is not None and size <= broadcast_limit else frontier
    return (edges.join(side, edges["src"] == side["node"])
            .select(edges["dst"].alias("node"), edges["src"].alias("parent")))


def merge_shortest(known: DataFrame, candidates: DataFrame, label: str = "parent") -> DataFrame:
    """Union keeping, per node, the lowest distance and then the lowest ``label``."""
    both = known.unionByName(candidates)
    best = both.groupBy("node").agg(F.min(F.struct("distance", label)).alias("_b"))
    return best.select("node", f"_b.{label}", "_b.distance")


def _edges_for_search(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("dst").isNotNull()).select("src", "dst")


def bfs(spark: SparkSession, edges: DataFrame, source: int, max_hops: int = 5,
        trace: bool = False, broadcast_limit: int = FRONTIER_BROADCAST_LIMIT
        ) -> tuple[DataFrame, DataFrame | None]:
    """Run the search; returns ``(reached, trace)``.

    ``reached`` is ``node, parent, distance`` (the source at 0 with a null parent).
    With ``trace``, the second value holds every round's candidates before
    pruning as ``iteration, node, parent, distance``.
    """
    e = _edges_for_search(edges).transform(checkpoint)
    seed = spark.createDataFrame([(int(source), None, 0)], "node bigint, parent bigint, distance int")
    levels = [seed]
    reached = seed
    frontier = seed.select("node")
    size = reached_size = 1
    rounds = []
    for i in range(max_hops):
        if size == 0:
            break
        cand = expand_frontier(frontier, e, size, broadcast_limit)
        if trace:
            rounds.append(cand.select(F.lit(i).alias("iteration"), "node", "parent",
                                      F.lit(i + 1).alias("distance")).transform(checkpoint))
            cand = rounds[-1].select("node", "parent")
        # Partial aggregation collapses the many edges into hub nodes before the
        # shuffle. The reached set is counted, so it is broadcast to the
        # anti-join while it is small and shuffled only once it is not.
        seen = reached.select("node")
        seen = F.broadcast(seen) if reached_size <= broadcast_limit else seen
        new = (cand.groupBy("node").agg(F.min("parent").alias("parent"))
               .join(seen, "node", "left_anti")
               .select("node", "parent", F.lit(i + 1).alias("distance"))).transform(checkpoint)
        size = new.count()
        reached_size += size
        # Each level is stored once; the reached set is the union of the stored levels.
        levels.append(new)
        reached = levels[0]
        for level in levels[1:]:
            reached = reached.unionByName(level)
        frontier = new.select("node")
    traced = None
    if trace:
        traced = rounds[0] if rounds else None
        for r in rounds[1:]:
            traced = traced.unionByName(r)
        if traced is None:
            traced = spark.createDataFrame([], "iteration int, node bigint, parent bigint, distance int")
    return reached, traced


def bfs_distances(spark: SparkSession, edges: DataFrame, source: int = 1, max_hops: int = 5) -> DataFrame:
    """``node, parent, distance`` for every node within ``max_hops`` of ``source``;
    the parent is the smallest node one hop closer with an edge to the node."""
    return bfs(spark, edges, source, max_hops)[0]


def with_unreached(reached: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds a null-distance row for every listed node that the search did not reach."""
    missing = (nodes.distinct().join(reached.select("node"), "node", "left_anti")
               .select("node", F.lit(None).cast("bigint").alias("parent"),
                       F.lit(None).cast("int").alias("distance")))
    return reached.unionByName(missing)


def path_to(spark: SparkSession, reached: DataFrame, source: int, target: int) -> DataFrame:
    """``step, node`` from ``source`` (step 0) to ``target`` by following parents;
    no rows when the target was not reached."""
    node, steps = target, []
    while node is not None:
        # One row for each hop: a node's parent is one step nearer to the source.
        found = reached.where(F.col("node") == node).select("distance", "parent").first()
        if found is None:
            break
        steps.append((found["distance"], node))
        node = found["parent"]
    return spark.createDataFrame(steps[::-1], "step int, node bigint")


def nearest_sources(spark: SparkSession, edges: DataFrame, sources: Iterable[int], max_hops: int = 5) -> DataFrame:
    """``node, source, distance``: the nearest of several sources, the smallest id among equally near ones.

    All searches advance together: a node passes on only the source it keeps,
    since a source that loses there can't win at any node behind it.
    """
    edges_path = fresh_dir(spark, "edges")
    edges = store(_edges_for_search(edges).distinct(), edges_path)
    known = spark.createDataFrame([(int(s), int(s), 0) for s in set(sources)], "node bigint, source bigint, distance int")
    path = None
    for hop in range(max_hops):
        frontier = known.where(F.col("distance") == hop)
        if frontier.isEmpty():
            break
        reached = edges.join(frontier, edges["src"] == frontier["node"]).select(
            F.col("dst").alias("node"), "source", F.lit(hop + 1).alias("distance"))
        following = fresh_dir(spark, "nearest")
        known = store(merge_shortest(known, reached, "source"), following)
        if path:
            remove_dir(spark, path)
        path = following
    remove_dir(spark, edges_path)
    return known


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``node, rank`` of every node in ``src`` or ``dst``; ranks average 1.

    A node gets ``1 - damping`` plus the damped shares of the nodes that link to
    it; nodes without links share theirs among all. Repeated links count once.
    Rounds end when no rank changes by more than ``tolerance`` of itself. The links
    are dealt out once; a round moves only the shares, and only totals reach the
    Spark driver. ``damping`` must be below 1, where the ranks have one solution.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1: {damping}")
    spark = edges.sparkSession
    path = fresh_dir(spark, "links")
    links = store(edges.select("src", "dst").where("src IS NOT NULL OR dst IS NOT NULL").distinct(), path)
    size = links.count()
    if size:
        ranks = block_ranks(links, size, damping, tolerance, fresh_dir(spark, "ranks"))
    else:
        ranks = spark.createDataFrame([], "node bigint, rank double")
    remove_dir(spark, path)
    return ranks


def landmark_distances(edges: DataFrame, landmarks: Iterable[int]) -> DataFrame:
    """``landmark, node, from_landmark, to_landmark``: the fewest edges on a path from each landmark to each node and back.

    All searches advance together, along the edges and against them, until no new
    node is found; each round is written to shared storage once. A direction
    without a path is null, and a node without any has no row.
    """
    spark = edges.sparkSession
    edges = _edges_for_search(edges).where("src IS NOT NULL").distinct()
    paths = [fresh_dir(spark, "steps")]
    steps = store(edges.select(F.lit(True).alias("onward"), F.col("src").alias("node"), F.col("dst").alias("next"))
                  .union(edges.select(F.lit(False), "dst", "src")), paths[0])
    seen = new = spark.createDataFrame([(int(k), onward, int(k), 0) for k in set(landmarks) for onward in (True, False)],
                                       "landmark bigint, onward boolean, node bigint, distance int")
    hop = 0
    while not new.isEmpty():
        hop += 1
        reached = (steps.join(new.select("landmark", "onward", "node"), ["onward", "node"])
                   .select("landmark", "onward", F.col("next").alias("node")).distinct())
        paths.append(fresh_dir(spark, "reached"))
        new = store(reached.join(seen, ["landmark", "onward", "node"], "left_anti").withColumn("distance", F.lit(hop)), paths[-1])
        seen = seen.unionByName(new)
    result = store(seen.groupBy("landmark", "node").agg(F.min(F.when(F.col("onward"), F.col("distance"))).alias("from_landmark"),
                                                        F.min(F.when(~F.col("onward"), F.col("distance"))).alias("to_landmark")),
                   fresh_dir(spark, "landmarks"))
    for path in paths:
        remove_dir(spark, path)
    return result


def distance_bounds(distances: DataFrame, pairs: DataFrame) -> DataFrame:
    """``src, dst, least, most``: the tightest bounds on the distance of each of ``pairs(src, dst)`` that stored landmark distances give.

    ``most`` is null where no landmark lies on a known way from one to the other.
    """
    sides = [distances.select("landmark", F.col("node").alias(name), F.col("from_landmark").alias(f"from_{name}"), F.col("to_landmark").alias(f"to_{name}"))
             for name in ("src", "dst")]
    same = F.col("src") == F.col("dst")
    return (pairs.distinct().join(sides[0], "src", "left").join(sides[1], ["landmark", "dst"], "left").groupBy("src", "dst")
            .agg(F.max(F.greatest(F.col("from_dst") - F.col("from_src"), F.col("to_src") - F.col("to_dst"))).alias("least"),
                 F.min(F.col("to_src") + F.col("from_dst")).alias("most"))
            .select("src", "dst", F.when(same, 0).otherwise(F.greatest("least", F.lit(1))).alias("least"), F.when(same, 0).otherwise(F.col("most")).alias("most")))

"""Discussion threads: each comment's place below the one that began the discussion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir, remove_dir, store


def comment_threads(comments: DataFrame) -> DataFrame:
    """``comment_id, root_id, depth, replies`` from one row per comment with its ``parent_id``.

    A comment whose parent isn't among the comments is a root. ``replies`` counts
    the comments beneath at every level. Parents that run in a circle lead to no
    root, so all but the id is null there and beneath.

    Every round doubles how far each comment sees towards its root, so a chain of
    a million replies takes some twenty rounds. A comment hands its count to the
    ancestor at that distance, summed before the shuffle. Rounds end when none
    finds another root: no deeper comment can then have one.
    """
    spark = comments.sparkSession
    nodes = comments.select("comment_id", "parent_id")
    parents = nodes.select(F.col("comment_id").alias("ancestor"))
    root = F.col("ancestor").isNull()
    state = nodes.join(parents, F.col("parent_id") == F.col("ancestor"), "left").select(
        "comment_id", "ancestor", F.when(root, F.col("comment_id")).alias("root_id"), F.when(root, 0).alias("depth"), F.lit(1).cast("long").alias("size"))
    path = fresh_dir(spark, "threads")
    state, distance, placed = store(state, path), 1, -1
    while True:
        total, found = state.agg(F.count("*"), F.count("depth")).first()
        if found in (total, placed):
            break
        placed = found
        beneath = state.where("ancestor IS NOT NULL").groupBy(F.col("ancestor").alias("comment_id")).agg(F.sum("size").alias("beneath"))
        counted = state.join(beneath, "comment_id", "left").withColumn("size", F.col("size") + F.coalesce("beneath", F.lit(0))).drop("beneath")
        above = state.select(F.col("comment_id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("root_id").alias("top"), F.col("depth").alias("steps"))
        # Comments that know their root stay out of the join.
        moved = (counted.where("ancestor IS NOT NULL").join(above, "ancestor")
                 .select("comment_id", F.col("next").alias("ancestor"), F.col("top").alias("root_id"), (F.col("steps") + distance).alias("depth"), "size"))
        following = fresh_dir(spark, "threads")
        state = store(counted.where("ancestor IS NULL").unionByName(moved), following)
        remove_dir(spark, path)
        path, distance = following, 2 * distance
    return state.select("comment_id", "root_id", "depth", F.when(F.col("depth").isNotNull(), F.col("size") - 1).alias("replies"))

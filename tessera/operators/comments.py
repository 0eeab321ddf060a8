"""Comment scoring: per-group means and each comment's score relative to its group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import group_mean, salted_join
from tessera.session import checkpoint

# Largest number of group means shipped to every task. One mean is a name and a
# double, so this bounds the broadcast to tens of megabytes.
BROADCAST_MEANS_LIMIT = 2_000_000

# Number of groups, those with the most comments, whose means are shipped to every task
# by the shuffle-join form. About a megabyte, however many groups there are.
BUSIEST_GROUPS = 10_000


def select_comments(df: DataFrame, contains: str = "e") -> DataFrame:
    """``subreddit, score, author`` of rows whose group name contains ``contains``
    (case-sensitive) and whose score is present."""
    return (df.where(F.col("subreddit").contains(contains) & F.col("score").isNotNull())
            .select("subreddit", "score", "author"))


def subreddit_means(df: DataFrame, positive_only: bool = True, count: str | None = None) -> DataFrame:
    """``subreddit, mean`` over non-null scores, and their number in a column ``count`` if that
    is named; ``positive_only`` drops means <= 0 or null."""
    means = group_mean(df, "subreddit", "score", "mean", count)
    if positive_only:
        means = means.where(F.col("mean") > 0)
    return means


def _relative(joined: DataFrame, scored: DataFrame) -> DataFrame:
    # Adding 0.0 turns the -0.0 of a zero score over a negative mean into 0.0.
    return joined.select(
        (F.try_divide(F.col("score").cast("double"), F.col("mean")) + F.lit(0.0)).alias("relative_score"),
        "author", *[c for c in scored.columns if c not in ("subreddit", "score", "author")])


def relative_score(df: DataFrame, positive_only: bool = True, keep: tuple[str, ...] = (),
                   salts: int = 16, busiest: int = BUSIEST_GROUPS) -> DataFrame:
    """``relative_score = score / mean`` of the comment's group, one row per scored comment.

    Comments of the ``busiest`` groups, as a rule most comments, are scored where they
    are: only so many means are sent to every task. The others are joined by
    partitioning on the group name, salted so that no group lands in one task.
    """
    # Comments without a group have no mean. Dropping them first lets the joins share one pass over the means.
    df = df.where(F.col("subreddit").isNotNull())
    scored = df.where(F.col("score").isNotNull()).select("subreddit", "score", "author", *keep)
    means = subreddit_means(df, positive_only, "_comments")
    # Ordered by name too, so that both joins below see the same groups.
    busy = means.orderBy(F.desc("_comments"), "subreddit").limit(busiest)
    in_place = scored.join(F.broadcast(busy.drop("_comments")), "subreddit")
    others = scored.join(F.broadcast(busy.select("subreddit")), "subreddit", "left_anti")
    return _relative(in_place.unionByName(salted_join(others, means.drop("_comments"), "subreddit", salts)), scored)


def relative_score_broadcast(df: DataFrame, positive_only: bool = True,
                             keep: tuple[str, ...] = (),
                             limit: int = BROADCAST_MEANS_LIMIT) -> DataFrame:
    """The same rows as :func:`relative_score`, with the means sent to every task so the
    comments are not redistributed for the join.

    The means are materialised (a reliable checkpoint) and counted first; beyond
    ``limit`` groups the salted shuffle join of :func:`relative_score` is used instead.
    """
    means = subreddit_means(df, positive_only).transform(checkpoint)
    scored = df.where(F.col("score").isNotNull()).select("subreddit", "score", "author", *keep)
    if means.count() <= limit:
        return _relative(scored.join(F.broadcast(means), "subreddit"), scored)
    return _relative(salted_join(scored, means, "subreddit"), scored)

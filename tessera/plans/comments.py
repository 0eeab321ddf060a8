"""Comment-score jobs: group means, ETL split by sign, relative scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.comments import relative_score, relative_score_broadcast, select_comments
from tessera.operators.relational import group_mean
from tessera.operators.threads import comment_threads
from tessera.session import checkpoint, fresh_dir
from tessera.sinks.files import read_json_arrays, write_csv, write_json_arrays, write_split_by_sign
from tessera.sinks.versioned import current_rows, merge_delivery
from tessera.sources.files import scan_json_lines
from tessera.sources.schemas import COMMENT_FIELDS
from tessera.sources.tables import read_table

ETL_OUTPUT = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("sign", T.StringType()),
])

CURRENT_COMMENTS = ("comment_id string, subreddit string, author string, score bigint, created_utc timestamp_ntz, retrieved_on timestamp_ntz, "
                    "body string, parent_id string, link_id string, controversiality int, gilded int, distinguished string")


def subreddit_average_job(spark: SparkSession, comments_path: str, output_dir: str | None = None,
                          as_csv: bool = False) -> DataFrame:
    """JSON comment records in; one ``[subreddit,average]`` array per line out (or
    headerless CSV with ``as_csv``). Returns the written result."""
    out = output_dir or fresh_dir(spark, "subreddit_average")
    means = group_mean(scan_json_lines(spark, comments_path, COMMENT_FIELDS), "subreddit", "score",
                       "average_score")
    if as_csv:
        write_csv(means, out)
        return spark.read.schema("subreddit string, average_score double").csv(out)
    write_json_arrays(means, out, ["subreddit", "average_score"])
    return read_json_arrays(spark, out, [("subreddit", "string"), ("average_score", "double")])


def comments_etl_job(spark: SparkSession, comments_path: str, output_dir: str | None = None,
                     contains: str = "e") -> DataFrame:
    """JSON comment records in; comments of groups containing ``contains`` written
    to ``sign=positive`` and ``sign=negative`` JSON folders. Returns the written rows."""
    out = output_dir or fresh_dir(spark, "comments_etl")
    picked = select_comments(scan_json_lines(spark, comments_path, COMMENT_FIELDS), contains)
    write_split_by_sign(picked, out, "score")
    return spark.read.schema(ETL_OUTPUT).json(out).select("subreddit", "score", "author", "sign")


def _relative_job(spark: SparkSession, tables_dir: str, output_dir: str | None, name: str,
                  positive_only: bool, broadcast: bool) -> DataFrame:
    out = output_dir or fresh_dir(spark, name)
    comments = read_table(spark, tables_dir, "comments").select("subreddit", "score", "author", "comment_id")
    op = relative_score_broadcast if broadcast else relative_score
    scored = op(comments, positive_only=positive_only, keep=("comment_id",))
    # comment_id only spreads equal scores over the range partitions of the sort.
    # The sorted rows are stored once; the files and the returned rows share that order.
    ordered = (scored.orderBy(F.col("relative_score").desc_nulls_last(), "comment_id")
               .select("relative_score", "author").transform(checkpoint))
    write_json_arrays(ordered, out, ["relative_score", "author"])
    return ordered


def relative_score_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each comment's score over its group's (positive) mean, written highest first as
    ``[relative_score,author]`` lines; shuffle-join form."""
    return _relative_job(spark, tables_dir, output_dir, "relative_score", True, False)


def relative_score_broadcast_job(spark: SparkSession, tables_dir: str,
                                 output_dir: str | None = None) -> DataFrame:
    """As :func:`relative_score_job`, joining the broadcast group means to the comments in place."""
    return _relative_job(spark, tables_dir, output_dir, "relative_score_broadcast", True, True)


def relative_score_unfiltered_job(spark: SparkSession, tables_dir: str,
                                  output_dir: str | None = None) -> DataFrame:
    """Relative scores keeping every group; a zero mean gives null, a negative one flips signs."""
    return _relative_job(spark, tables_dir, output_dir, "relative_score_unfiltered", False, True)


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """One whole row per comment_id: that with the latest retrieved_on, its nulls included.

    The largest row is a combined aggregate, so copies collapse before the shuffle.
    """
    columns = deliveries.columns
    rest = [c for c in columns if c not in ("comment_id", "retrieved_on")]
    return (deliveries.groupBy("comment_id").agg(F.max(F.struct("retrieved_on", *rest)).alias("_row"))
            .select("comment_id", "_row.*").select(*columns))


def stored_comments(spark: SparkSession, table_path: str) -> DataFrame:
    """The comment table at ``table_path`` as of its last complete merge."""
    return current_rows(spark, table_path, CURRENT_COMMENTS)


def merge_comments(delivery: DataFrame, table_path: str) -> DataFrame:
    """Merge a delivery into the comment table at ``table_path``, made if absent; returns the table.

    Only the buckets that hold delivered ids are read and rewritten.
    """
    return merge_delivery(delivery, table_path, "comment_id", CURRENT_COMMENTS, latest_versions)


def current_comments(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The latest version of every comment, merged into the table at ``table_path``."""
    return merge_comments(read_table(spark, tables_dir, "comments"), table_path or fresh_dir(spark, "current_comments"))


def comment_threads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``comment_id, root_id, depth, replies``: the latest version of every comment placed in its discussion."""
    return comment_threads(latest_versions(read_table(spark, tables_dir, "comments").select("comment_id", "retrieved_on", "parent_id")))


CURRENT_COMMENTS_SQL = """
SELECT DISTINCT * FROM comments
QUALIFY rank() OVER (PARTITION BY comment_id ORDER BY retrieved_on DESC NULLS LAST) = 1
"""

COMMENT_THREADS_SQL = f"""
WITH RECURSIVE c AS (SELECT comment_id, parent_id FROM ({CURRENT_COMMENTS_SQL}) v),
t AS (
  SELECT comment_id, comment_id AS root_id, 0 AS depth, [comment_id] AS line
  FROM c WHERE parent_id IS NULL OR parent_id NOT IN (SELECT comment_id FROM c)
  UNION ALL
  SELECT c.comment_id, t.root_id, t.depth + 1, list_append(t.line, c.comment_id) FROM c JOIN t ON c.parent_id = t.comment_id
),
n AS (SELECT above AS comment_id, count(*) - 1 AS replies FROM (SELECT unnest(line) AS above FROM t) a GROUP BY above)
SELECT c.comment_id, t.root_id, t.depth, n.replies FROM c LEFT JOIN t USING (comment_id) LEFT JOIN n USING (comment_id)
"""

RELATIVE_SCORE_SQL = """
WITH m AS (SELECT subreddit, avg(score) AS mean FROM comments GROUP BY subreddit)
SELECT CAST(c.score AS DOUBLE) / m.mean AS relative_score, c.author
FROM comments c JOIN m USING (subreddit)
WHERE c.score IS NOT NULL AND m.mean > 0
"""

RELATIVE_SCORE_UNFILTERED_SQL = """
WITH m AS (SELECT subreddit, avg(score) AS mean FROM comments GROUP BY subreddit)
SELECT CASE WHEN m.mean <> 0 THEN CAST(c.score AS DOUBLE) / m.mean + 0.0 END AS relative_score, c.author
FROM comments c JOIN m USING (subreddit)
WHERE c.score IS NOT NULL
"""

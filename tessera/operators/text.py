"""Text operators: positioned tokens, word counts, line wrapping and pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import words, wrap


def tokenize(df: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (0-based among the
    line's words) and the lower-cased ``word``. Lines without words give no rows."""
    # The outer form, then a filter on its output: the inner form would make the
    # optimizer add a non-empty test on the array that re-runs the regex.
    return (df.select(*keep, F.posexplode_outer(words(F.col(text))).alias("pos", "word"))
            .where(F.col("word").isNotNull()))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """``word, count`` over all lines, ordered by word (code-point order).

    Words are counted per task before the shuffle (partial aggregation), so a
    frequent word never concentrates its occurrences in one task.
    """
    tokens = df.select(F.explode_outer(words(F.col(text))).alias("word")).where(F.col("word").isNotNull())
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count")).orderBy("word")


def wrap_lines(docs: DataFrame, width: int = 52, id_col: str = "doc_id",
               text: str = "text") -> DataFrame:
    """``doc_id, line_no, line``: each document cut into display lines of at most
    ``width`` characters, breaking after the last space that fits. Each document
    is handled inside its own row; nothing is shuffled."""
    return (docs.select(id_col, F.posexplode_outer(wrap(F.col(text), width)).alias("line_no", "line"))
            .where(F.col("line").isNotNull()))


def page_texts(docs: DataFrame, width: int = 52, height: int = 10, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and text of each document that has any text, and ``_pages``, the array of its pages' texts."""
    # Each array is built once, in its own projection, and then reused.
    staged = (docs.where(F.col(text).isNotNull() & (F.length(F.col(text)) > 0))
              .select(id_col, text, wrap(F.col(text), width).alias("_lines")))
    n_pages = F.ceil(F.size("_lines") / F.lit(height)).cast("int")
    return staged.select(id_col, text, F.transform(
        F.sequence(F.lit(0), n_pages - 1),
        lambda p: F.array_join(F.slice(F.col("_lines"), p * height + 1, F.lit(height)), "")).alias("_pages"))


def small_parts(docs: DataFrame, id_col: str = "doc_id", text: str = "text", limit: int = 48 << 20, size: int = 16 << 20) -> DataFrame:
    """The id and text of each document in tasks small enough for work that holds a text's size many times over.

    While no task has more than ``limit`` bytes of text, the documents stay where they are,
    as moving them would cost more than it saves. Else they are dealt out by id over as many
    tasks as all texts fill with about ``size`` bytes each.
    """
    docs = docs.select(id_col, text)
    tasks = (docs.select(F.spark_partition_id().alias("task"), F.octet_length(text).alias("bytes"))
             .groupBy("task").agg(F.sum("bytes").alias("bytes")))
    largest, total = tasks.agg(F.max("bytes"), F.sum("bytes")).first()
    return docs if (largest or 0) <= limit else docs.repartition(-(-total // size), id_col)


def paginate(docs: DataFrame, width: int = 52, height: int = 10, id_col: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``doc_id, page_no, start_offset, n_chars, text``: the wrapped lines grouped into
    pages of ``height`` lines, with each page's character offset in the document.

    Pages and offsets are computed within each document's row with array
    functions, so the work stays in one pass without a shuffle or window.
    """
    staged = page_texts(docs, width, height, id_col, text)
    staged = staged.select(id_col, "_pages",
                           F.transform("_pages", lambda t: F.char_length(t).cast("bigint")).alias("_lens"))
    ends = F.aggregate(
        "_lens", F.array().cast("array<bigint>"),
        lambda acc, n: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)),
                                                        F.lit(0).cast("bigint")) + n)))
    staged = staged.select(id_col, "_pages", "_lens", ends.alias("_ends"))
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.slice("_ends", 1, F.size("_ends") - 1))
    zipped = staged.select(id_col, F.arrays_zip(F.col("_pages").alias("text"), starts.alias("start_offset"),
                                                F.col("_lens").alias("n_chars")).alias("_p"))
    return zipped.select(id_col, F.posexplode_outer("_p").alias("page_no", "_q")).where(F.col("_q").isNotNull()).select(
        id_col, "page_no", "_q.start_offset", "_q.n_chars", "_q.text")

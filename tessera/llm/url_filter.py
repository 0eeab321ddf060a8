"""URL filter by character language models.

URLs that stated rules accept or reject train one variable-order Markov model
each, on exact counts kept as a table. A URL that no rule fits is judged by the difference of its two
log-likelihoods per character, against a threshold calibrated on the URLs
whose verdict is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.text_arrays import blocks, flat
from tessera.session import fresh_dir, remove_dir, store
from tessera.sources.tables import read_table

#: Host, start of the path and verdict. A rule fits its host and every subdomain.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
ORDER = 5
#: Weight of the shorter context's probability, in characters seen.
SMOOTHING = 4.0
#: Calibration counts scores in steps of this many nats per character.
STEP = 0.01


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host with A-Z lower-cased, and path; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def with_rule(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``host, path, rule, ruled``: the longest rule that fits and its verdict, else null."""
    host, path = url_parts(F.col("url"))
    pages = pages.withColumn("host", host).withColumn("path", path)
    rule = verdict = F.lit(None).cast("string")
    for at, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == at) | F.col("host").endswith(f".{at}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, at + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return pages.withColumn("rule", rule).withColumn("ruled", verdict)


def _grams(column: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Every byte with the ``order`` bytes before it, zeros before the first one, and where each row starts."""
    data, starts = flat(column)
    place, begin, width = np.arange(len(data)), np.repeat(starts[:-1], np.diff(starts)), order + 1
    grams = np.empty((len(data), width), np.uint8)
    for n in range(width):
        back = place - n
        grams[:, order - n] = np.where(back >= begin, data[np.maximum(back, 0)], 0)
    ends = np.arange(len(data) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(grams)]), starts


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``block``, one number for the rows of about a megabyte of URLs."""
    first = TaskContext.get().partitionId() << 32
    for number, block in enumerate(blocks(batches, "url")):
        yield block.append_column("block", pa.array(np.full(block.num_rows, first + number)))


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct grams, and how often its accepted and its rejected URLs have them."""
    for batch in batches:
        numbers = batch.column("block").to_numpy()
        for number in np.unique(numbers):
            rows = batch.filter(pa.array(numbers == number))
            grams, starts = _grams(rows.column("url"), order)
            found = grams.dictionary_encode()
            index, size = found.indices.to_numpy(), len(found.dictionary)
            counts = [np.bincount(index[np.repeat(pc.fill_null(pc.equal(rows.column("ruled"), says), False)
                                                  .to_numpy(zero_copy_only=False), np.diff(starts))], minlength=size)
                      for says in ("allow", "block")]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size, number)), found.dictionary.cast(pa.binary()), *map(pa.array, counts)],
                                             ["block", "gram", "accepted", "rejected"])


def gram_ratios(counts: DataFrame, order: int) -> DataFrame:
    """``gram, ratio``: log-likelihood of each gram's last byte after the others, accepted minus rejected model.

    ``counts`` has ``gram, accepted, rejected``. Each length of context builds on
    the next shorter one. No join key has more than 256 rows, one for each byte
    that can follow or precede.
    """
    models = ("accepted", "rejected")
    shorter = None
    for n in range(order + 1):
        context = Window.partitionBy(F.substring("gram", 1, n))
        level = (counts.groupBy(F.substring("gram", order - n + 1, n + 1).alias("gram")).agg(*(F.sum(m).alias(m) for m in models))
                 .select("gram", F.substring("gram", 2, n).alias("end"), *models, *(F.sum(m).over(context).alias(f"{m}_all") for m in models)))
        if shorter is None:
            level = level.withColumns({f"{m}_before": F.lit(1 / 256) for m in models})
        else:
            level = level.join(shorter, "end")
        shorter = level.select(F.col("gram").alias("end"), *(
            ((F.col(m) + SMOOTHING * F.col(f"{m}_before")) / (F.col(f"{m}_all") + SMOOTHING)).alias(f"{m}_before") for m in models))
    return shorter.select(F.col("end").alias("gram"), (F.ln("accepted_before") - F.ln("rejected_before")).alias("ratio"))


def _score(urls: pa.Table, ratios: pa.Table, order: int) -> pa.Table:
    """Mean ratio of the grams of each URL of one block; ``ratios`` has all grams of the block."""
    grams, starts = _grams(urls.column("url").combine_chunks(), order)
    total = np.zeros(len(grams) + 1)
    if len(grams):
        place = pc.index_in(grams, ratios.column("gram").combine_chunks().cast(pa.large_binary()))
        np.cumsum(ratios.column("ratio").to_numpy()[place.to_numpy()], out=total[1:])
    ratio = (total[starts[1:]] - total[starts[:-1]]) / np.maximum(np.diff(starts), 1)
    return urls.drop_columns(["url", "block"]).append_column("ratio", pa.array(ratio))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, order: int = ORDER) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, ratio``.

    ``verdict`` is that of the longest rule that fits, else that of the models:
    allow when ``ratio``, the log-likelihood of the accepted model minus that of
    the rejected one per byte, reaches the threshold at which the share of ruled
    URLs judged wrongly is least, both classes weighing the same and the value
    nearest to 0 winning. The models
    count every ruled URL, repeated rows as often as they stand. A null url has
    ratio 0. Where rules accept none or reject none, unruled URLs are allowed.
    Other columns are ignored; no rows give no rows.
    """
    spark = pages.sparkSession
    ruled = with_rule(pages.select(F.col("page_id").cast("long").alias("page_id"),
                                   F.col("url").cast("string").alias("url")), rules)
    urls_path, grams_path, ratios_path = (fresh_dir(spark, name) for name in ("urls", "url-grams", "gram-ratios"))
    columns = "page_id long, host string, path string, rule string, ruled string"
    urls = store(ruled.select("page_id", "host", "path", "rule", "ruled", "url").mapInArrow(_number, f"{columns}, url string, block long"), urls_path)
    grams = store(urls.select("url", "ruled", "block").mapInArrow(
        partial(_count, order=order), "block long, gram binary, accepted long, rejected long"), grams_path)
    ratios = store(gram_ratios(grams, order), ratios_path)
    # A block asks once for each of its grams, so those that all URLs have are not one task's work.
    asked = grams.select("block", "gram").join(ratios, "gram")
    scored = store(urls.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        partial(_score, order=order), f"{columns}, ratio double"), fresh_dir(spark, "scored-urls"))
    for path in (urls_path, grams_path, ratios_path):
        remove_dir(spark, path)
    bins = (scored.where("ruled IS NOT NULL").groupBy(F.floor(F.col("ratio") / STEP).alias("bin"))
            .agg(F.count_if(F.col("ruled") == "allow").alias("good"), F.count_if(F.col("ruled") == "block").alias("bad"))
            .orderBy("bin").toPandas())
    threshold = -np.inf
    if len(bins) and bins["good"].sum() and bins["bad"].sum():
        good, bad = (bins[c].to_numpy(float) / bins[c].sum() for c in ("good", "bad"))
        wrong = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(bad[::-1])[::-1], [0]])
        # Between two filled steps every threshold does equally well; take the one nearest to 0.
        filled = bins["bin"].to_numpy(float)
        edges = np.clip(0, np.append(-np.inf, filled + 1), np.append(filled, np.inf)) * STEP
        best = edges[wrong <= wrong.min() + 1e-12]
        threshold = float(best[np.abs(best).argmin()])
    judged = F.when(F.col("ratio") >= F.lit(threshold), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "ratio")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_urls(read_table(spark, tables_dir, "pages"))

"""Phrase search over the pages of documents, answered from an index of word positions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import WORD_PATTERN, words
from tessera.operators.text import page_texts, small_parts


def phrase_index(docs: DataFrame, width: int = 52, height: int = 10, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``word, doc_id, pos, page_no``: every word of the whole texts, its place among the document's words and
    the page on which it begins, ordered within each part so that a stored index is read only where a search's words are.

    Every part covers the documents of its task: words aren't moved, as an order over all
    parts would need, and a very common word spreads over all files. Sorting takes some
    fifteen times the memory of the texts, so those in large tasks are first dealt out over smaller ones.
    """
    page, before = F.col("_pages"), lambda i: F.get("_pages", i - 1)
    # A word that a page break cuts belongs to the page it begins on.
    runs_on = lambda text, i: (i > 0) & F.substring(text, 1, 1).rlike(WORD_PATTERN) & F.substring(before(i), -1, 1).rlike(WORD_PATTERN)
    begun = F.transform(page, lambda text, i: F.regexp_count(text, F.lit(WORD_PATTERN)) - F.when(runs_on(text, i), 1).otherwise(0))
    pages = page_texts(small_parts(docs, id_col, text), width, height, id_col, text)
    counted = pages.select(id_col, words(F.col(text)).alias("word"), begun.alias("_begun"))
    page_of_word = F.flatten(F.transform("_begun", lambda n, i: F.array_repeat(i, n)))
    placed = counted.select(id_col, F.posexplode_outer(F.arrays_zip("word", page_of_word.alias("page_no"))).alias("pos", "_w"))
    return placed.where("_w IS NOT NULL").select("_w.word", id_col, "pos", "_w.page_no").sortWithinPartitions("word", id_col, "pos")


def find_phrases(index: DataFrame, phrases: Iterable[str], id_col: str = "doc_id") -> DataFrame:
    """``phrase, doc_id, page_no, hits``: the pages on which each phrase begins, and how often.

    Case and the separators between words don't matter, and overlapping
    occurrences all count. A phrase without words finds nothing.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select("phrase", words(F.col("phrase")).alias("_words"))
    parts = asked.select("phrase", F.size("_words").alias("_length"), F.posexplode("_words").alias("_place", "word"))
    # Only the caller's own words are gathered; as constants they reach the scan of the index.
    wanted = [row.word for row in parts.select("word").distinct().collect()]
    found = (index.where(F.col("word").isin(wanted)).join(F.broadcast(parts), "word")
             .groupBy("phrase", "_length", id_col, (F.col("pos") - F.col("_place")).alias("_start"))
             .agg(F.count("*").alias("_met"), F.max(F.when(F.col("_place") == 0, F.col("page_no"))).alias("page_no")))
    return found.where("_met = _length").groupBy("phrase", id_col, "page_no").agg(F.count("*").alias("hits"))

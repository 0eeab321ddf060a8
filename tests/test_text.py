"""Tokens, word counts, wrapping and pagination."""

from pyspark.sql import functions as F

from tessera.operators.text import paginate, tokenize, word_count, wrap_lines
from tessera.sources.tables import read_table


def test_tokenize_example(spark):
    df = spark.createDataFrame([("It's 2 A_b, Été!",), ("  ",), ("-x- y\u001cz—w",)], "line string")
    got = [(r.pos, r.word) for r in tokenize(df).collect()]
    assert got == [(0, "it"), (1, "s"), (2, "2"), (3, "a"), (4, "b"), (5, "été"), (0, "x"), (1, "y"), (2, "z—w")]


def test_word_count_is_ordered_by_code_point(spark):
    df = spark.createDataFrame([("b a B",), ("é z",)], "line string")
    assert [tuple(r) for r in word_count(df).collect()] == [("a", 1), ("b", 2), ("z", 1), ("é", 1)]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_wrap_examples(spark):
    got = [r.line for r in wrap_lines(_docs(spark, ["one two three abcdefghijk end"]), 8).orderBy("line_no").collect()]
    assert got == ["one two ", "three ", "abcdefgh", "ijk end"]
    got = [r.line for r in wrap_lines(_docs(spark, ["abcdefgh ij"]), 8).orderBy("line_no").collect()]
    assert got == ["abcdefgh", " ij"]


def test_empty_and_null_text_give_no_rows(spark):
    docs = spark.createDataFrame([(1, ""), (2, None)], "doc_id bigint, text string")
    assert wrap_lines(docs).count() == 0 and paginate(docs).count() == 0


def test_paginate_example(spark):
    pages = paginate(_docs(spark, ["one two three abcdefghijk end"]), 8, 2).orderBy("page_no").collect()
    assert [(p.page_no, p.start_offset, p.n_chars) for p in pages] == [(0, 0, 14), (1, 14, 15)]


def test_documents_round_trip(spark, data_root):
    docs = read_table(spark, f"{data_root}/odd", "documents").select("doc_id", "text")
    lines = wrap_lines(docs)
    joined = lines.groupBy("doc_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]),
                     "").alias("back"), F.max(F.char_length("line")).alias("widest"),
        F.min(F.char_length("line")).alias("narrowest"))
    bad = (docs.where(F.length("text") > 0).join(joined, "doc_id", "left")
           .where(~F.col("back").eqNullSafe(F.col("text")) | (F.col("widest") > 52) | (F.col("narrowest") < 1)))
    assert bad.count() == 0
    pages = paginate(docs)
    w = pages.groupBy("doc_id").agg(F.sum("n_chars").alias("total"))
    assert docs.join(w, "doc_id").where(F.col("total") != F.char_length("text")).count() == 0

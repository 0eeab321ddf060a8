"""Stages of the corpus pipeline on small rows made up here."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _left int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", None, len(t or ""), i) for i, t in texts.items()], SCHEMA)


def test_passages_go_by_whole_characters_and_odd_characters_stay(spark):
    draw = random.Random(5)
    passage = "é" + "".join(draw.choices("abcdefgh ", k=80)) + "é"
    # The first bytes of é and è are equal, so the repeated bytes end inside a character.
    texts = {1: f"one {passage} �", 2: f"two � {passage[:-1]}è �", 3: None, 4: "", 5: "a � b"}
    got = {r.doc_id: r for r in pipeline.new_passages(spark, documents(spark, texts), "").collect()}
    assert {i: got[i].text for i in (1, 3, 4, 5)} == {i: texts[i] for i in (1, 3, 4, 5)}
    assert got[2].text == "two � �"
    assert got[2].n_chars == len(got[2].text) and got[2]._left == 2


def test_copies_go_and_everything_else_stays(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(200)]
    long = " ".join(draw.choices(words, k=200))
    texts = {1: long, 2: long.replace(" ", "\n"), 3: f"{long} more", 4: "short", 5: None, 6: " ".join(draw.choices(words, k=100))}
    docs = documents(spark, texts)
    exact = pipeline.distinct_texts(spark, docs, "")
    assert {r.doc_id for r in exact.collect()} == {1, 3, 4, 5, 6} and exact.columns == docs.columns
    near = pipeline.distinct_contents(spark, exact, "")
    assert {r.doc_id for r in near.collect()} == {1, 4, 5, 6} and near.columns == docs.columns

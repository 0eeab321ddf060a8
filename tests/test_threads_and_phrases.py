"""Comment threads and phrase search against plain versions on small made-up rows."""

import random
import re

from pyspark.sql import functions as F

from tessera.operators.phrases import find_phrases, phrase_index
from tessera.operators.text import paginate, small_parts
from tessera.operators.threads import comment_threads
from tessera.session import store


def _threads(spark, pairs):
    return {r.comment_id: (r.root_id, r.depth, r.replies)
            for r in comment_threads(spark.createDataFrame(pairs, "comment_id string, parent_id string")).collect()}


def test_long_chain_circles_and_missing_parents(spark):
    chain = [(f"c{i}", f"c{i - 1}" if i else "post") for i in range(37)]
    circle = [("x", "y"), ("y", "x"), ("below", "x"), ("self", "self"), ("alone", None)]
    got = _threads(spark, chain + circle)
    assert all(got[f"c{i}"] == ("c0", i, 36 - i) for i in range(37))
    assert got["alone"] == ("alone", 0, 0)
    assert all(got[name] == (None, None, None) for name in ("x", "y", "below", "self"))


def test_bushy_threads_equal_a_walk_to_the_root(spark):
    draw = random.Random(5)
    parent = {f"n{i}": f"n{draw.randrange(max(1, i))}" if i % 20 else "post" for i in range(200)}
    want = {name: [None, 0, 0] for name in parent}
    for name in parent:
        at = name
        while parent[at] in parent:
            at = parent[at]
            want[name][1] += 1
            want[at][2] += 1
        want[name][0] = at
    assert _threads(spark, list(parent.items())) == {name: tuple(row) for name, row in want.items()}


def test_only_circles_and_no_comments(spark):
    assert _threads(spark, [("a", "b"), ("b", "a")]) == {"a": (None, None, None), "b": (None, None, None)}
    assert _threads(spark, []) == {}


def test_phrases_equal_a_plain_search(spark, scratch):
    draw = random.Random(3)
    texts = ["".join(draw.choice(["a", "A", "b", "ab", "é"]) + draw.choice([" ", ", ", "\n", "", "-"]) for _ in range(draw.randrange(150))) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate([*texts, "a" * 30 + " b", "", " ,"]), (99, None)], "doc_id bigint, text string")
    # Pages of twelve characters cut many words.
    index = store(phrase_index(docs, 6, 2), f"{scratch}/index")
    pages = [(p.doc_id, p.page_no, p.start_offset, p.start_offset + p.n_chars) for p in paginate(docs, 6, 2).collect()]
    asked = ["a b", "A, a", "a a a", "b", "é-AB", " ", "a b", "a" * 30 + " b"]
    want = {}
    for doc_id, text in docs.collect():
        found = [(m.start(), m.group().lower()) for m in re.finditer(r"[^\s,-]+", text or "")]
        for phrase in dict.fromkeys(asked):
            parts = re.findall(r"[^\s,-]+", phrase.lower())
            for i in range(len(found) - len(parts) + 1) if parts else ():
                if [w for _, w in found[i:i + len(parts)]] == parts:
                    page = next(p for d, p, low, high in pages if d == doc_id and low <= found[i][0] < high)
                    want[phrase, doc_id, page] = want.get((phrase, doc_id, page), 0) + 1
    got = {(r.phrase, r.doc_id, r.page_no): r.hits for r in find_phrases(index, asked).collect()}
    assert got == want and len({phrase for phrase, *_ in got}) == 6
    assert find_phrases(index, []).count() == 0


def test_a_search_reads_only_its_words(spark, scratch):
    index = store(phrase_index(spark.createDataFrame([(1, "one two three")], "doc_id bigint, text string")), f"{scratch}/index")
    plan = find_phrases(index, ["Two three"])._jdf.queryExecution().executedPlan().toString()
    assert "In(word, [" in plan and "PushedFilters: []" not in plan


def test_an_index_is_built_where_its_texts_are(spark):
    index = phrase_index(spark.createDataFrame([(1, "one two"), (2, "two")], "doc_id bigint, text string").repartition(2))
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in plan and "rangepartitioning" not in plan


def test_large_tasks_are_dealt_out_before_their_words_are_sorted(spark):
    docs = spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    plan = phrase_index(docs)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(doc_id" in plan and ", 4)" in plan


def test_small_parts_keep_every_document(spark):
    rows = [(i, "é" * (i % 9)) for i in range(200)] + [(7, "again"), (7, "again"), (300, None), (None, "no id"), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    dealt = small_parts(docs, limit=300, size=100)
    assert sorted(map(str, dealt.collect())) == sorted(map(str, docs.collect()))
    size = sum(len(text.encode()) for _, text in rows if text)
    assert dealt.select(F.spark_partition_id()).distinct().count() == -(-size // 100)
    for kept in (small_parts(docs), small_parts(docs.where("text IS NULL"), limit=1), small_parts(docs.limit(0), limit=1)):
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()

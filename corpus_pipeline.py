"""Prepares stored documents for training: rejects poor texts, removes exact and
near copies and repeated passages, and packs what is left into sequences.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. All but the last return documents with the columns they had.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.digest_index import exact_duplicates
from tessera.llm.minhash import near_duplicates
from tessera.llm.packing import pack
from tessera.llm.subword_classifier import GOOD_SCORE, quality_model, score
from tessera.llm.suffix_levels import cut_repeated_passages
from tessera.session import fresh_dir, store
from tessera.sources.tables import read_table

#: Ids of dropped documents are sent to every task up to so many, and joined by a shuffle beyond.
BROADCAST_IDS = 500_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``; nothing else changes."""
    dropped = store(dropped.select("doc_id"), fresh_dir(docs.sparkSession, "dropped"))
    return docs.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped, "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier trained on the stored labels takes as good."""
    return _without(docs, score(docs, quality_model(spark, tables_dir)).where(F.col("score") < GOOD_SCORE))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each text, white space aside."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that a document before them has.

    A character that a cut splits goes as a whole, and n_chars counts the new text; documents without a cut keep every
    column. Null and empty texts stay as they are.
    """
    cut = (cut_repeated_passages(docs, whole_characters=True).where("n_removed > 0")
           .select("doc_id", F.col("kept_bytes").cast("string").alias("text")))
    left = F.col("cut.text")
    changed = {"text": left, "n_chars": F.char_length(left).cast("long")}
    columns = [F.when(left.isNotNull(), changed[name]).otherwise(F.col(f"docs.`{name}`")).alias(name) if name in changed
               else F.col(f"docs.`{name}`") for name in docs.columns]
    return docs.alias("docs").join(cut.alias("cut"), F.col("docs.doc_id") == F.col("cut.doc_id"), "left").select(columns)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, by the tokenizer in TOKENIZER_DIR."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("repeated passages", new_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each one written before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), fresh_dir(spark, "stage"))
    return docs

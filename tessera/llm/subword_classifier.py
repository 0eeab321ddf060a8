"""Text classifier on learned subword vectors.

Every word and character n-gram is hashed to a learned vector, a document is
the average of its vectors, and a softmax over that average gives the class.
Training is stochastic gradient descent in numpy on a bounded sample. Since the
output is linear in the average, scoring needs one number per hashed feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import BLOCK_BYTES, blocks, flat, owners, prefix_hashes, span_hashes, substring_hashes, words
from tessera.sources.tables import read_table

FEATURES = 1 << 18
DIMENSIONS = 8
GRAMS = (2, 4)
#: Labelled documents that are trained on, and the longest text among them in bytes. Longer texts are only scored.
SAMPLE_ROWS = 3000
SAMPLE_TEXT_BYTES = 50_000
EPOCHS = 6
RATE = 1.0
#: Documents scored at least this high are taken as good.
GOOD_SCORE = 0.7


def _features(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and hashed features of all words, then of all character n-grams of each length.

    A word that only repeats the one before it is the same feature whatever the word.
    """
    first, last = words(data, starts)
    owner, hashes = owners(starts, first), span_hashes(data, first, last)
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    hashes[1:][again] = 0
    yield owner, (hashes % np.uint64(FEATURES)).astype(np.int64)
    for low in range(0, len(data), BLOCK_BYTES):
        piece = data[low:low + BLOCK_BYTES + max(GRAMS) - 1]
        row = np.repeat(np.arange(len(starts) - 1), np.diff(np.clip(starts, low, low + len(piece))))
        sums = prefix_hashes(piece)
        for n in GRAMS:
            at = np.arange(min(BLOCK_BYTES, len(piece) - n + 1))
            at = at[row[at] == row[at + n - 1]]
            yield row[at], (substring_hashes(sums, at, at + n) % np.uint64(FEATURES)).astype(np.int64)


def train(texts: pa.Array, good: np.ndarray, epochs: int = EPOCHS, rate: float = RATE) -> tuple[np.ndarray, float]:
    """What each feature and the bias add to the log-odds of the good class, averaged over a document's features."""
    draw = np.random.default_rng(7)
    bags = []
    for i in range(len(texts)):
        found = np.concatenate([f for _, f in _features(*flat(texts[i:i + 1]))] or [np.zeros(0, np.int64)])
        feature, count = np.unique(found, return_counts=True)
        bags.append((feature.astype(np.int32), (count / max(len(found), 1)).astype(np.float32)))
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (FEATURES, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in draw.permutation(len(bags)):
            feature, share = bags[i]
            average = share @ vectors[feature]
            odds = output @ average + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[int(good[i])] -= 1
            error *= rate * (1 - step / steps)
            # A document's features share its gradient; common ones are trained by every document, so rare ones get more.
            vectors[feature] -= np.sqrt(share)[:, None] * (error @ output)
            output -= np.outer(error, average)
            bias -= 0.1 * error
            step += 1
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, good`` with 0 or 1; other values and ids without a
    document are left out. Without any label every text scores one half.
    """
    chosen = (labels.where("good IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "good")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_TEXT_BYTES)
              .join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id"))
    return train(sample["text"].combine_chunks(), sample["good"].to_numpy())


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray, bias: float) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        total, count = np.zeros(block.num_rows), np.zeros(block.num_rows)
        for row, feature in _features(*flat(block.column("text"))):
            total += np.bincount(row, weights[feature], minlength=block.num_rows)
            count += np.bincount(row, minlength=block.num_rows)
        score = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias)))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(score)], ["doc_id", "score"])


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id, score``: how likely each whole text is good, from 0 to 1.

    Null and empty texts get the score of the bias alone. Other columns are
    ignored, repeated rows are scored alike, and no rows give no rows.
    """
    weights, bias = model
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(partial(_score, weights=weights, bias=bias), "doc_id long, score double"))


def held_out(doc_id: F.Column) -> F.Column:
    """A fixed quarter of all documents, whose labels are never trained on."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(spark: SparkSession, tables_dir: str) -> tuple[np.ndarray, float]:
    """A model of the stored quality labels outside the held-out quarter."""
    labels = (read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").alias("good")))
    return fit(read_table(spark, tables_dir, "documents"), labels)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the stored documents: ``doc_id, held_out, score, predicted``."""
    return (score(read_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted")))

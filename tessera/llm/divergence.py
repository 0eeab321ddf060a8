"""Quality rules that compare a document with its language.

Counts of character classes and of common words are set against the same
counts over all acceptable documents of each language by Jensen-Shannon
distance. Documents too short for a stable count are not judged by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.text_arrays import LETTER, LOWER, WHITE, blocks, flat, mix, owners, span_hashes, spans, words
from tessera.session import fresh_dir, remove_dir, store
from tessera.sources.tables import read_table

#: Most a long document may differ from its nearest language, in characters and in words. A sample's distance from
#: what it was drawn from falls with the root of its size, so shorter texts may differ by the second figure over that root.
CHARACTER_DISTANCE, CHARACTER_NOISE = 0.12, 1.0
WORD_DISTANCE, WORD_NOISE = 0.1, 4.0
#: Fewer characters or words than these are too few to compare.
LEAST_CHARACTERS = 200
LEAST_WORDS = 100
#: Most frequent words that a language is known by, and slots in which words are counted.
COMMON_WORDS = 32
WORD_SLOTS = 4096
#: Documents that a language needs for a reference. A document is left out of the one it is set against, so that it is never its own measure.
REFERENCE_DOCUMENTS = 4
#: A task passes its counts on when it holds those of so many languages.
HELD_LANGUAGES = 200

_CLASSES = [range(97, 123), range(65, 91), [0x20, *range(9, 14)], b".,;:'\"-()", b"!?", range(0xC0, 256)]
_CLASS = np.full(256, len(_CLASSES))
for _number, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _number
#: Not counted: the second and later bytes of a character, and digits, of which good texts hold very different shares.
_CLASS[0x80:0xC0] = _CLASS[48:58] = len(_CLASSES) + 1
#: Slot of the number of documents; those of the character classes follow, then those of words from 0.
_DOCUMENTS = -len(_CLASSES) - 2
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NO_LINE_END = np.arange(256) != 0x0A
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_row(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    _, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[inverse] > 1


def base_counts(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The counts behind the plain rules, per document."""
    rows = len(starts) - 1
    first, last = words(data, starts)
    row = owners(starts, first)
    hashes = span_hashes(data, first, last)
    triple = np.zeros(max(0, len(hashes) - 2), np.uint64)
    for i in range(3):
        triple = mix(triple + hashes[i:i + len(triple)])
    whole = np.flatnonzero(row[2:] == row[:-2])
    again = whole[_repeated(mix(triple[whole] + row[whole].astype(np.uint64)))]
    repeats = np.zeros(len(first), bool)
    for i in range(3):
        repeats[again + i] = True

    opened, closed = spans(data, starts, _NO_LINE_END)
    seen = np.concatenate([[0], np.cumsum(~WHITE[data], dtype=np.int64)])
    filled = seen[closed] > seen[opened]
    opened, closed = opened[filled], closed[filled]
    line_row = owners(starts, opened)
    lines = mix(span_hashes(data, opened, closed) + line_row.astype(np.uint64))
    distinct = np.unique(lines, return_index=True)[1]
    return {"n_words": np.bincount(row, minlength=rows),
            "word_chars": _per_row(~WHITE[data] & ((data & 0xC0) != 0x80), starts),
            "n_symbols": _per_row(_SYMBOL[data], starts),
            "n_dup_lines": np.bincount(line_row, minlength=rows) - np.bincount(line_row[distinct], minlength=rows),
            "n_repeat_words": np.bincount(row[repeats], minlength=rows)}


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _histograms(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character classes per document, and the document and slot of every word."""
    rows, kinds = len(starts) - 1, len(_CLASSES) + 2
    row = np.repeat(np.arange(rows), np.diff(starts))
    classes = np.bincount(row * kinds + _CLASS[data], minlength=rows * kinds).reshape(rows, kinds)[:, :-1]
    first, last = spans(data, starts, LETTER)
    slot = span_hashes(LOWER[data], first, last) % np.uint64(WORD_SLOTS)
    return classes, owners(starts, first), slot.astype(np.int64)


def _filled(total: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, counts in total.items():
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(filled), pa.string()), pa.array(filled + _DOCUMENTS),
                                          pa.array(counts[filled].astype(np.int64))], ["lang", "slot", "n"])


def _gather(batches: Iterator[pa.RecordBatch], known: list) -> Iterator[pa.RecordBatch]:
    """Counts of one task: per language, documents and character classes as negative slots and words as the others."""
    total: dict[str, np.ndarray] = {}
    for block in blocks(batches):
        data, starts = flat(block.column("text"))
        classes, row, slot = _histograms(data, starts)
        languages = np.array(block.column("lang").to_pylist(), object)
        good = ~base_failed(base_counts(data, starts)) & ~_far(classes, row, slot, languages, known)[0]
        for lang in set(languages[good].tolist()):
            mine = good & (languages == lang)
            counts = np.concatenate([[mine.sum()], classes[mine].sum(axis=0), np.bincount(slot[mine[row]], minlength=WORD_SLOTS)])
            total[lang] = total.get(lang, 0) + counts
            if len(total) >= HELD_LANGUAGES:
                yield from _filled(total)
                total.clear()
    yield from _filled(total)


def references(docs: DataFrame, known: list = ()) -> list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: its name, character class counts, its common words' slots, and their counts followed by that of all others.

    Documents that fail the plain rules, or are far from the references ``known`` so far, don't count.
    Languages with fewer than REFERENCE_DOCUMENTS that count have none.
    """
    path = fresh_dir(docs.sparkSession, "language-counts")
    counted = store(docs.mapInArrow(partial(_gather, known=known), "lang string, slot long, n long")
                    .groupBy("lang", "slot").agg(F.sum("n").alias("n")), path)
    sizes = (counted.groupBy("lang").agg(F.sum(F.when(F.col("slot") >= 0, F.col("n"))).alias("total"),
                                         F.sum(F.when(F.col("slot") == _DOCUMENTS, F.col("n"))).alias("documents"))
             .where((F.col("total") > 0) & (F.col("documents") >= REFERENCE_DOCUMENTS)).drop("documents"))
    place = F.row_number().over(Window.partitionBy("lang", F.col("slot") >= 0).orderBy(F.desc("n"), "slot"))
    ranked = counted.where(F.col("slot") > _DOCUMENTS).join(sizes, "lang").withColumn("place", place)
    found: dict = {}
    for r in ranked.where((F.col("slot") < 0) | (F.col("place") <= COMMON_WORDS)).orderBy("lang", "place").collect():
        classes, slots, counts, _ = found.setdefault(r.lang, (np.zeros(len(_CLASSES) + 1), [], [], r.total))
        if r.slot < 0:
            classes[r.slot] = r.n
        else:
            slots.append(r.slot)
            counts.append(r.n)
    remove_dir(docs.sparkSession, path)
    return [(lang, classes, np.array(slots), np.array([*counts, total - sum(counts)], float))
            for lang, (classes, slots, counts, total) in found.items()]


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance from 0 to 1 between each row of counts and the reference, or its own row of them; an empty row has distance 0."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(axis=-1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.where(counts.sum(axis=1) > 0, np.sqrt(np.maximum(left + right, 0) / 2), 0)


def _noise(size: np.ndarray, behind: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / np.maximum(size, 1) + 1 / np.maximum(behind, 1))


def _far(classes: np.ndarray, row: np.ndarray, slot: np.ndarray, languages: np.ndarray,
         known: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which documents are too far from the language whose words are nearest, and both distances to it.

    The other documents of a small language are a sample too, so less text behind a reference allows more distance.
    """
    rows, letters = len(classes), classes.sum(axis=1)
    n = np.bincount(row, minlength=rows)
    characters, vocabulary = (np.full(rows, np.inf if known else 0.0) for _ in range(2))
    letters_behind, words_behind = np.ones(rows), np.ones(rows)
    for lang, reference, slots, common in known:
        place = np.full(WORD_SLOTS, len(slots))
        place[slots] = np.arange(len(slots))
        width = len(slots) + 1
        used = np.bincount(row * width + place[slot], minlength=rows * width).reshape(rows, width)
        own = (languages == lang)[:, None]
        others, other_classes = np.maximum(common - own * used, 0), np.maximum(reference - own * classes, 0)
        distance = jensen_shannon(used, others)
        near = distance < vocabulary
        vocabulary = np.where(near, distance, vocabulary)
        characters = np.where(near, jensen_shannon(classes, other_classes), characters)
        words_behind = np.where(near, others.sum(axis=1), words_behind)
        letters_behind = np.where(near, other_classes.sum(axis=1), letters_behind)
    far = (letters >= LEAST_CHARACTERS) & (characters > CHARACTER_DISTANCE + CHARACTER_NOISE * _noise(letters, letters_behind))
    far |= (n >= LEAST_WORDS) & (vocabulary > WORD_DISTANCE + WORD_NOISE * _noise(n, words_behind))
    return far, characters, vocabulary


def _judge(batches: Iterator[pa.RecordBatch], known: list) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, starts = flat(block.column("text"))
        counts = base_counts(data, starts)
        far, characters, vocabulary = _far(*_histograms(data, starts), np.array(block.column("lang").to_pylist(), object), known)
        failed = base_failed(counts)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in _COUNTS), pa.array(failed),
             pa.array(~failed & ~far), pa.array(characters), pa.array(vocabulary)],
            ["doc_id", *_COUNTS, "base_failed", "kept", "character_distance", "word_distance"])


def judge_divergence(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and both distances to the nearest language.

    ``docs`` has ``doc_id, text, lang``; documents without a language are one
    language of their own. ``base_failed`` holds for fewer than 50 words, or more
    than half of them in three-word windows that occur twice. Null and empty texts
    have no words and fail. Documents whose language has fewer than REFERENCE_DOCUMENTS
    good ones are held to the references of the others. If no language has as many, there is
    nothing to compare with and distances are 0. Other columns are ignored; no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    known = references(texts, references(texts))
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return texts.mapInArrow(
        partial(_judge, known=known),
        f"doc_id long, {counts}, base_failed boolean, kept boolean, character_distance double, word_distance double")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge_divergence(read_table(spark, tables_dir, "documents"))

"""Packing of tokenized documents into fixed-length training sequences.

Every task keeps a bounded number of open windows, places each piece where it
fits best and emits the fullest window when none has room. What is left open at
the end of the tasks is merged in groups and cut so that nothing is padded.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import blocks, give_back
from tessera.session import fresh_dir, remove_dir, store
from tessera.sources.tables import read_table

WINDOW = 4096
OPEN_WINDOWS = 64
#: Leftovers of so many tasks are merged in one.
MERGED_TASKS = 16
END_ID = 2
_KNOWN_WORDS = 150_000
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_NAMES = [field.split()[0] for field in _PIECE.split(", ")]


class WordTokenizer:
    """Ids of whole texts from a tokenizer that lower-cases and treats words separated by white space independently.

    Distinct words are encoded once and remembered, as long as they return among the last ``_KNOWN_WORDS`` new ones.
    """

    _loaded: dict[str, WordTokenizer] = {}
    _mark = re.compile(rb"(?<=[a-z])([.,])(?=[ \n]|$)")
    #: Words of small Latin letters alone, which the tokenizer neither changes nor splits before merging.
    _plain = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        vocabulary, end = parts["model"]["vocab"], parts["model"].get("end_of_word_suffix")
        merges = [vocabulary["".join(merge)] for merge in parts["model"]["merges"]]
        if '"Lowercase"' not in json.dumps(parts["normalizer"]) or not end or merges != sorted(merges):
            raise ValueError("only lower-casing tokenizers with marked word ends that number tokens in the order of merging are supported")
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        # Byte-level vocabularies write all other bytes as the characters from 256 on. A zero byte stands for the end of a word.
        shown = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - visible))}
        ranks = {bytes(shown[c] for c in entry.removesuffix(end)) + b"\0" * entry.endswith(end): i
                 for entry, i in vocabulary.items() if i <= merges[-1]}
        self.letters = Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.last = np.zeros(merges[-1] + 1, bool)
        self.last[[i for entry, i in ranks.items() if entry.endswith(b"\0")]] = True
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """One tokenizer per worker process."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _learn(self, words: set[bytes]) -> None:
        if len(self.recent) > _KNOWN_WORDS:
            self.recent, self.older = {}, self.recent
        plain, other = [], []
        for word in words.difference(self.recent):
            if word in self.older:
                self.recent[word] = self.older[word]
            else:
                (plain if self._plain.fullmatch(word) else other).append(word)
        if plain:
            ids = np.array(self.letters.encode_ordinary(b"\0".join([*plain, b""]).decode()), "<u4")
            stops = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            ids = ids.tobytes()
            self.recent.update((word, ids[i:j]) for word, i, j in zip(plain, [0, *stops[:-1]], stops, strict=True))
        for low in range(0, len(other), 20_000):
            some = other[low:low + 20_000]
            for word, found in zip(some, self.encoder.encode_batch_fast([w.decode() for w in some], add_special_tokens=False), strict=True):
                self.recent[word] = np.array(found.ids, "<u4").tobytes()

    def forget(self) -> None:
        """Give back the memory of all known words."""
        self.recent, self.older = {}, {}
        give_back()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        # A full stop or comma at the end of a word is a token of its own; without it, words repeat more.
        # The special tokens are only recognised in lower case, so texts that may hold one keep their case.
        parts = [self._mark.sub(rb" \1", text if b"<|" in text else text.lower()).split() for text in texts]
        self._learn(set().union(*parts))
        return [b"".join(map(self.recent.__getitem__, words)) for words in parts]


class _Packer:
    """Open windows of one task. A piece is ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, window: int, limit: int, name: int):
        self.window, self.limit, self.sequence = window, limit, name
        self.open: list[tuple[int, list]] = []
        self.done: list[list] = [[] for _ in _NAMES]

    def emit(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            row = (doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, offset)
            for column, value in zip(self.done, row, strict=True):
                column.append(value)
            offset += len(ids) // 4
        self.sequence += 1

    def place(self, piece: tuple) -> None:
        size = len(piece[2]) // 4
        if size == self.window:
            return self.emit([piece])
        fitting = [i for i, (used, _) in enumerate(self.open) if used + size <= self.window]
        if fitting:
            i = max(fitting, key=lambda i: self.open[i][0])
            used, pieces = self.open.pop(i)
            if used + size == self.window:
                return self.emit([*pieces, piece])
            self.open.append((used + size, [*pieces, piece]))
            return None
        if len(self.open) == self.limit:
            self.emit(self.open.pop(max(range(self.limit), key=lambda i: self.open[i][0]))[1])
        self.open.append((size, [piece]))
        return None

    def take(self) -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in self.done], _NAMES)
        self.done = [[] for _ in _NAMES]
        return out


def _with_leftovers(done: pa.RecordBatch, task: int, left: list) -> pa.RecordBatch:
    """Rows of emitted pieces, then rows of open pieces that still carry their ids."""
    columns = [pa.concat_arrays([done.column(name), pa.array([p[i] if i is not None else None for p in left], pa.int64())])
               for name, i in zip(_NAMES, (0, 1, None, None, 3, None, None), strict=True)]
    ids = pa.array([None] * done.num_rows + [p[2] for p in left], pa.binary())
    return pa.RecordBatch.from_arrays([*columns, ids, pa.array([task] * len(ids), pa.int64())], [*_NAMES, "ids", "task"])


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, limit: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()
    words, packer = WordTokenizer.load(tokenizer), _Packer(window, limit, task << 32)
    end = np.array([END_ID], "<u4").tobytes()
    for block in blocks(batches):
        texts = block.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
        for doc_id, ids in zip(block.column("doc_id").to_pylist(), words.encode(texts), strict=True):
            ids += end
            for low in range(0, len(ids), 4 * window):
                packer.place((doc_id, low // 4, ids[low:low + 4 * window], len(ids) // 4))
        yield _with_leftovers(packer.take(), task, [])
    # Worker processes outlive their tasks and go on with other work.
    words.forget()
    yield _with_leftovers(packer.take(), task, [piece for _, pieces in packer.open for piece in pieces])


def _merge(table: pa.Table, window: int) -> pa.Table:
    """Leftover pieces of a few tasks end to end, cut into full windows and then into powers of two."""
    rows = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    left = rows.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist()
    packer = _Packer(window, 0, -(table.column("merged")[0].as_py() + 1 << 32))
    remaining = sum(len(p["ids"]) // 4 for p in left)
    room, pieces = 0, []
    for p in left:
        start, ids = p["start"], p["ids"]
        while ids:
            if not room:
                room = min(window, 1 << (remaining.bit_length() - 1)) if remaining < window else window
            now = ids[:4 * room]
            pieces.append((p["doc_id"], start, now, p["doc_tokens"]))
            size = len(now) // 4
            ids, start, room, remaining = ids[4 * room:], start + size, room - size, remaining - size
            if not room:
                packer.emit(pieces)
                pieces = []
    return pa.Table.from_batches([packer.take()])


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``window`` tokens, a power of two.

    One row per piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``; each document ends with one end token.
    Sequences that aren't full are few, and most of those have a power of two as
    their length. A null or blank text is the end token alone. Other columns are
    ignored, repeated rows are packed as they are, and no rows give no rows.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "packed")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = store(texts.mapInArrow(partial(_pack, tokenizer=tokenizer, window=window, limit=open_windows),
                                    f"{_PIECE}, ids binary, task long"), path)
    left = (packed.where("ids IS NOT NULL")
            .select("doc_id", "start", "ids", "doc_tokens", F.floor(F.col("task") / MERGED_TASKS).alias("merged")))
    merged = left.groupBy("merged").applyInArrow(lambda rows: _merge(rows, window), _PIECE)
    result = store(packed.where("ids IS NULL").select(*_NAMES).union(merged), fresh_dir(spark, "sequences"))
    remove_dir(spark, path)
    return result


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The stored documents as sequences of 4096 tokens, by the tokenizer file given or that of TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, tables_dir, "documents"), tokenizer)

"""Removal of passages that an earlier document already holds.

A passage counts as repeated when it is at least ``LENGTH`` bytes long. Every
string of that length contains one sampled suffix, the one whose first ``LEAD``
bytes have the smallest hash, so equal strings always sample the same place and
only about one suffix in sixteen needs an array entry.

Texts are kept in chunks. Each chunk gets a sorted array of its sampled
suffixes, ordered by the hash of their leading bytes and cut into key ranges.
For every range, the arrays join a family of levels one after another: a new
array is scanned against each level for common suffixes and then merged with
levels of its own size, so that sizes grow geometrically. Only around suffixes
that more than one document has are the texts themselves compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import blocks, flat, give_back, mix, prefix_hashes, substring_hashes, window_hashes
from tessera.session import fresh_dir, remove_dir, store
from tessera.sources.tables import read_table

LENGTH = 50
LEAD = 20
#: Text whose suffixes and passages one task compares at a time.
RANGE_BYTES = 4 << 20
#: Replies to chunks are broadcast up to this size and joined by a shuffle beyond it.
BROADCAST_BYTES = 32 << 20
#: Text that one chunk holds, and that is hashed at a time.
CHUNK_BYTES = 2 << 20
_PIECE = 1 << 18
_ZSTD = pa.Codec("zstd")


class Levels:
    """Sorted, distinct keys in arrays of geometrically growing size."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Add a sorted array without repeats; returns its keys that an earlier array has."""
        seen = np.zeros(len(keys), bool)
        for level in self.levels:
            seen |= contained(keys, level)
        common, keys = keys[seen], keys[~seen]
        while self.levels and len(self.levels[-1]) <= 2 * len(keys):
            keys = np.sort(np.concatenate([self.levels.pop(), keys]), kind="stable")
        if len(keys):
            self.levels.append(keys)
        return common


def contained(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are in the sorted array."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def sampled(data: np.ndarray, starts: np.ndarray, length: int, lead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``length`` bytes, in runs of neighbours that sample the same suffix.

    Per run: key of the suffix, first start, number of starts, and a hash of the run's whole text.
    """
    found = []
    for low in range(0, len(data), _PIECE):
        piece = data[low:low + _PIECE + length - 1]
        count = len(piece) - length + 1
        if count <= 0:
            break
        sums, at = prefix_hashes(piece), np.arange(len(piece) - lead + 1)
        leads = substring_hashes(sums, at, at + lead)
        # The upper half decides, and the position breaks ties, so that equal strings choose the same place.
        least = (leads & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, reach = length - lead + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if width > reach:
            least = np.minimum(least[:reach - width], least[width - reach:])
        chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.ones(count + 1, bool)
        for end in starts[np.searchsorted(starts, low, "right"):np.searchsorted(starts, low + count + length)]:
            inside[max(0, end - low - length + 1):max(0, end - low)] = False
        inside[count:] = False
        inside = inside[:count]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1])
        first = np.flatnonzero(opens)
        if len(first):
            starts_in = np.concatenate([[0], np.cumsum(inside)])
            many = np.diff(np.append(starts_in[first], starts_in[-1]))
            found.append((mix(leads[chosen[first]]), first + low, many,
                          substring_hashes(sums, first, first + many + length - 1)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each key range begins in a sorted array of keys."""
    edges = [(i << 64) // ranges for i in range(ranges)]
    return np.append(np.searchsorted(keys, np.array(edges, np.uint64)), len(keys))


def _rows(**columns) -> pa.RecordBatch:
    kinds = {"range": pa.int64(), "chunk": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(k, pa.binary())) for k, v in columns.items()], list(columns))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for block in blocks(batches, size=CHUNK_BYTES):
        data, starts = flat(block.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([block.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([np.diff(starts)], pa.list_(pa.int64())), pa.array([_ZSTD.compress(data.tobytes(), asbytes=True)], pa.binary())],
            ["chunk", "doc_ids", "sizes", "text"])
        number += 1


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
            give_back()


class _Chunk:
    """A stored chunk with its sampled suffixes."""

    def __init__(self, row: dict, length: int, lead: int):
        self.number, self.doc_ids = row["chunk"], np.array(row["doc_ids"], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(np.array(row["sizes"], np.int64))]).astype(np.int64)
        self.data = np.frombuffer(_ZSTD.decompress(row["text"], int(self.starts[-1]), asbytes=True), np.uint8)
        self.key, self.first, self.many, self.hash = sampled(self.data, self.starts, length, lead)
        self.doc = self.doc_ids[np.searchsorted(self.starts, self.first, "right") - 1]
        self.keys = np.unique(self.key)

    def entries(self, answers: list) -> None:
        """Group the runs whose suffix another document has by their text: ``runs`` of each entry and its first document."""
        order = np.argsort(self.key, kind="stable")
        heads = np.flatnonzero(np.diff(self.key[order], prepend=self.key[order][:1] ^ np.uint64(1)))
        local = np.minimum.reduceat(self.doc[order], heads) != np.maximum.reduceat(self.doc[order], heads) if len(heads) else np.zeros(0, bool)
        wanted = self.keys[local | unpacked(answers, len(self.keys))]
        runs = np.flatnonzero(contained(self.key, wanted))
        self.runs = runs[np.lexsort((self.doc[runs], self.hash[runs], self.key[runs]))]
        key, text = self.key[self.runs], self.hash[self.runs]
        new = np.ones(len(runs), bool)
        new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
        self.leaders = self.runs[new]
        self.entry = np.cumsum(new) - 1

    def passages(self, low: int, high: int, length: int) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Texts, sizes and first documents of some entries."""
        leaders = self.leaders[low:high]
        sizes = self.many[leaders] + length - 1
        at = np.repeat(self.first[leaders] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self.data[at].tobytes(), sizes, self.doc[leaders]


def packed(parts: list[np.ndarray]) -> list[bytes]:
    return [np.packbits(p).tobytes() + (-len(p) % 8).to_bytes() for p in parts]


def unpacked(answers: list[dict] | None, size: int) -> np.ndarray:
    """The flags of all key ranges in order; without answers, all false."""
    if not answers:
        return np.zeros(size, bool)
    parts = [a["flags"] for a in sorted(answers, key=lambda a: a["range"])]
    return np.concatenate([np.unpackbits(np.frombuffer(p[:-1], np.uint8), count=8 * (len(p) - 1) - p[-1]).astype(bool) for p in parts])


def _suffixes(batches: Iterator[pa.RecordBatch], ranges: int, length: int, lead: int) -> Iterator[pa.RecordBatch]:
    for row in _each(batches):
        chunk = _Chunk(row, length, lead)
        cuts = _cuts(chunk.keys, ranges)
        some = np.flatnonzero(np.diff(cuts))
        yield _rows(range=some, chunk=[chunk.number] * len(some), keys=[chunk.keys[cuts[i]:cuts[i + 1]].tobytes() for i in some])


def _shared(table: pa.Table) -> pa.Table:
    """For one key range, which suffixes of each chunk another chunk has too."""
    table = table.sort_by("chunk")
    arrays = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    levels = Levels()
    common = np.unique(np.concatenate([levels.add(keys) for keys in arrays]))
    return pa.Table.from_batches([_rows(range=table["range"].to_pylist(), chunk=table["chunk"].to_pylist(),
                                        flags=packed([contained(keys, common) for keys in arrays]))])


def _passages(batches: Iterator[pa.RecordBatch], ranges: int, length: int, lead: int) -> Iterator[pa.RecordBatch]:
    for row in _each(batches):
        chunk = _Chunk(row, length, lead)
        chunk.entries(row["shared"])
        cuts = _cuts(chunk.key[chunk.leaders], ranges)
        some = np.flatnonzero(np.diff(cuts))
        texts, sizes, docs = zip(*(chunk.passages(cuts[i], cuts[i + 1], length) for i in some), strict=True) if len(some) else ((), (), ())
        yield _rows(range=some, chunk=[chunk.number] * len(some), text=[_ZSTD.compress(t, asbytes=True) for t in texts],
                    sizes=[s.astype(np.uint16).tobytes() for s in sizes], docs=[_ZSTD.compress(d.tobytes(), asbytes=True) for d in docs])


def _repeated(table: pa.Table, length: int) -> pa.Table:
    """For one key range, which strings of each chunk's passages a smaller document has."""
    give_back()
    texts, sizes, docs, counts = [], [], [], []
    for row in table.to_pylist():
        size = np.frombuffer(row["sizes"], np.uint16).astype(np.int64)
        texts.append(_ZSTD.decompress(row["text"], int(size.sum()), asbytes=True))
        docs.append(np.frombuffer(_ZSTD.decompress(row["docs"], 8 * len(size), asbytes=True), np.int64))
        sizes.append(size)
        counts.append(int((size - length + 1).sum()))
    sizes, docs, data = np.concatenate(sizes), np.concatenate(docs), np.frombuffer(b"".join(texts), np.uint8)
    del texts
    strings = sizes - length + 1
    begins, ends = np.cumsum(sizes) - sizes, np.cumsum(strings)
    hashes, low = np.empty(strings.sum(), np.uint64), 0
    while low < len(sizes):
        # Only the hashes are kept for all strings; where these stand is worked out for a piece at a time.
        high = max(low + 1, int(np.searchsorted(ends, ends[low] - strings[low] + _PIECE, "right")))
        first, many = ends[low] - strings[low], strings[low:high]
        at = np.repeat(begins[low:high] - (ends[low:high] - many - first), many) + np.arange(many.sum())
        hashes[first:ends[high - 1]] = window_hashes(data, at, at + length)
        low = high
    repeated = np.zeros(len(hashes), bool)
    parts = 1 + len(hashes) // _PIECE
    part = (hashes.view(np.uint32)[1::2] % np.uint32(parts)).astype(np.uint16)
    for number in range(parts):
        # Equal strings have equal hashes and so fall into the same part.
        here = np.flatnonzero(part == number)
        if not len(here):
            continue
        here = here[np.argsort(hashes[here])]
        doc, found = docs[np.searchsorted(ends, here, "right")], hashes[here]
        heads = np.flatnonzero(np.diff(found, prepend=found[:1] ^ np.uint64(1)))
        repeated[here] = np.repeat(np.minimum.reduceat(doc, heads), np.diff(np.append(heads, len(here)))) < doc
    return pa.Table.from_batches([_rows(range=table["range"].to_pylist(), chunk=table["chunk"].to_pylist(),
                                        flags=packed(np.split(repeated, np.cumsum(counts)[:-1])))])


def _counted(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], np.int64)


def _cut(batches: Iterator[pa.RecordBatch], length: int, lead: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for row in _each(batches):
        chunk = _Chunk(row, length, lead)
        chunk.entries(row["shared"])
        strings = chunk.many[chunk.leaders]
        flags = unpacked(row["repeated"], int(strings.sum()))
        begins = np.cumsum(strings) - strings
        change = np.zeros(len(chunk.data) + 1, np.int32)
        if len(chunk.runs):
            # A run with the text of a smaller document of this chunk is repeated as a whole.
            later = chunk.doc[chunk.runs] > chunk.doc[chunk.leaders][chunk.entry]
            whole = chunk.runs[later]
            np.add.at(change, chunk.first[whole], 1)
            np.add.at(change, chunk.first[whole] + chunk.many[whole] + length - 1, -1)
            own, entries = chunk.runs[~later], chunk.entry[~later]
            for low in range(0, len(own), _PIECE // 16):
                runs, many = own[low:low + _PIECE // 16], chunk.many[own[low:low + _PIECE // 16]]
                step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                at = (np.repeat(chunk.first[runs], many) + step)[flags[np.repeat(begins[entries[low:low + _PIECE // 16]], many) + step]]
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        del change
        if whole_characters and gone.any():
            inner = (chunk.data & 0xC0) == 0x80
            # A character has up to three bytes after its first: the cut spreads to all of them, and back to the first.
            for _ in range(3):
                gone[:-1] |= gone[1:] & inner[1:]
            for _ in range(3):
                gone[1:] |= gone[:-1] & inner[1:]
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[chunk.starts[:-1][np.diff(chunk.starts) > 0]] |= gone[chunk.starts[:-1][np.diff(chunk.starts) > 0]]
        removed, spans = (_counted(x, chunk.starts) for x in (gone, opens))
        kept = [chunk.data[a:b][~gone[a:b]].tobytes() for a, b in zip(chunk.starts[:-1], chunk.starts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(chunk.doc_ids), *(pa.array(x, pa.int64()) for x in (np.diff(chunk.starts), removed, spans)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def _answered(chunks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """``chunks`` with the answers of all key ranges in the column ``name``, null where there are none."""
    size = answers.agg(F.sum(F.octet_length("flags") + 16)).first()[0] or 0
    gathered = answers.groupBy("chunk").agg(F.collect_list(F.struct("range", "flags")).alias(name))
    return chunks.join(F.broadcast(gathered) if size <= BROADCAST_BYTES else gathered, "chunk", "left")


def cut_repeated_passages(docs: DataFrame, length: int = LENGTH, lead: int = LEAD, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller doc_id.

    One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_bytes``.
    Overlapping strings all count, matches never cross documents, and strings are
    judged on the input. Texts are taken as UTF-8 and null as empty, so a cut may
    fall inside a character; with ``whole_characters`` the rest of it goes too. Rows with the same doc_id don't remove from each
    other; other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    chunks_path, shared_path, repeated_path = (fresh_dir(spark, name) for name in ("chunks", "shared", "repeated"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = store(texts.mapInArrow(_chunks, "chunk long, doc_ids array<long>, sizes array<long>, text binary"), chunks_path)
    total = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = 1 + total // RANGE_BYTES
    options, answer = {"length": length, "lead": lead}, "range long, chunk long, flags binary"

    shared = store(chunks.mapInArrow(partial(_suffixes, ranges=ranges, **options), "range long, chunk long, keys binary")
                   .groupBy("range").applyInArrow(lambda rows: _shared(rows), answer), shared_path)
    asked = _answered(chunks, shared, "shared")
    repeated = store(asked.mapInArrow(partial(_passages, ranges=ranges, **options),
                                      "range long, chunk long, text binary, sizes binary, docs binary")
                     .groupBy("range").applyInArrow(lambda rows: _repeated(rows, length), answer), repeated_path)
    result = store(_answered(asked, repeated, "repeated").mapInArrow(
        partial(_cut, whole_characters=whole_characters, **options), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"),
        fresh_dir(spark, "cut"))
    for path in (chunks_path, shared_path, repeated_path):
        remove_dir(spark, path)
    return result


def cut_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents without repeated passages: what was removed, and the digest of what is left."""
    return (cut_repeated_passages(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")))

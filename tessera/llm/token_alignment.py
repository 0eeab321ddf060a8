"""Alignment of the tokens that two tokenizers make of the same texts.

A group is a stretch of text that both cut out whole: the tokens between two byte
offsets where tokens of both end. The tokens of any byte range form a fragment:
an open prefix up to the first such offset, closed groups, and an open suffix.
Joining fragments is associative, so the ranges of a very long text are encoded
by many tasks and joined in a tree, and the groups are those of the whole text.

The tokenizers are a byte-level BPE (A) and a SentencePiece BPE with byte
fallback (B). Neither has tokens that reach across the places where units begin,
so a range that is encoded from one such place to another has the tokens of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import blocks
from tessera.session import fresh_dir, remove_dir, store
from tessera.sources.tables import read_table

#: Longer texts are encoded in ranges of so many bytes.
RANGE_BYTES = 1 << 19
#: Places where units may begin are sought so many bytes around the ends of a range.
CONTEXT_BYTES = 1 << 12
#: Neighbouring fragments that one task joins.
JOINED = 16
#: Pairs with more than one in so many links are sent to every task, so there are fewer than this; the rest are joined.
COMMON_PAIRS = 1 << 20
_PAIRS_HELD = 1 << 21
_SPACE = "▁"
#: A unit begins with a single space or line end between two visible characters, or with a full stop or comma after a letter.
_UNIT = re.compile(rb"(?<=[!-~])(?=[ \n][!-~])|(?<=[a-z])(?=[.,])")
#: How byte-level models split a text before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ACROSS = re.compile(f"\n|[^{_SPACE}]{_SPACE}|[a-z][.,]")
_PART = "row long, doc_id long, place long, n_a long, n_b long, n_groups long, links binary, groups binary, groups_sha256 string"
_EDGE = "first long, head_a binary, head_b binary, tail_a binary, tail_b binary"
_SCORED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long, pair long, times long"
_ANSWER = ["n_a", "n_b", "n_groups", "n_best", "count_sum"]


class Fragment(NamedTuple):
    """Open tokens of a range of text, each pair holding the ids (A, B) as bytes.

    Where tokens of both end nowhere together, ``first`` is null and ``head``
    holds all of them. Else ``head`` reaches to the first common end, which lies in
    the part numbered ``first``, and ``tail`` begins behind the last. ``closed``
    has the groups that joining has closed, with the number of the part where they end.
    """

    first: int | None
    head: tuple[bytes, bytes]
    tail: tuple[bytes, bytes] = (b"", b"")
    closed: tuple = ()


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    if left.first is None:
        return right._replace(head=(left.head[0] + right.head[0], left.head[1] + right.head[1]))
    middle = left.tail[0] + right.head[0], left.tail[1] + right.head[1]
    if right.first is None:
        return left._replace(tail=middle)
    return Fragment(left.first, left.head, right.tail, (*left.closed, (right.first, middle), *right.closed))


def _digits(size: int) -> np.ndarray:
    """The numbers below ``size`` in decimal, one per row, filled up with zero bytes."""
    return np.arange(size).astype("S6").view(np.uint8).reshape(size, 6)


_NUMBERS = _digits(1 << 16)


def write_groups(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Groups that end before the given tokens as ``a1,a2|b1;``, one after another, and where each of them ends."""
    a, b = a[:a_stops[-1]] if len(a_stops) else a[:0], b[:b_stops[-1]] if len(b_stops) else b[:0]
    a_many, b_many = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
    a_at = np.arange(len(a)) + np.repeat(b_stops - b_many, a_many)
    b_at = np.arange(len(b)) + np.repeat(a_stops, b_many)
    out = np.zeros((len(a) + len(b), 7), np.uint8)
    out[a_at, :6], out[b_at, :6] = _NUMBERS[a], _NUMBERS[b]
    out[:, 6] = ord(",")
    out[a_at[a_stops - 1], 6], out[b_at[b_stops - 1], 6] = ord("|"), ord(";")
    filled = out != 0
    return out[filled].tobytes(), np.cumsum(filled.sum(1))[b_at[b_stops - 1]]


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B end up to each offset where tokens of both end."""
    at = np.searchsorted(a_ends, b_ends)
    same = a_ends[np.minimum(at, len(a_ends) - 1)] == b_ends if len(a_ends) else np.zeros(len(b_ends), bool)
    return at[same] + 1, np.flatnonzero(same) + 1


class TokenizerPair:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    _loaded: dict[tuple, TokenizerPair] = {}

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(a_path, encoding="utf-8") as file:
            parts = json.load(file)
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        # Byte-level vocabularies write all other bytes as the characters from 256 on.
        shown = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - visible))}
        ranks = {bytes(shown[c] for c in entry): i for entry, i in parts["model"]["vocab"].items() if all(c in shown for c in entry)}
        for special in parts["added_tokens"]:
            ranks.pop(special["content"].encode(), None)
        merges = [parts["model"]["vocab"]["".join(merge)] for merge in parts["model"]["merges"]]
        if parts["normalizer"] or not parts["pre_tokenizer"].get("use_regex") or merges != sorted(merges):
            raise ValueError("only byte-level models that number their tokens in the order of merging are supported")
        self.a, self.b = Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}), SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(_ACROSS.search(p) for p in pieces):
            raise ValueError("the model has pieces that reach across words")
        if max(len(pieces), *ranks.values()) > len(_NUMBERS):
            raise ValueError("ids of more than 16 bits are not supported")
        a_bytes = {i: entry for entry, i in ranks.items()}
        self.entries = ([a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)],
                        [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)])
        self.sizes = tuple(np.array([len(e) for e in entries]) for entries in self.entries)

    @classmethod
    def load(cls, paths: tuple[str, str]) -> TokenizerPair:
        """One pair per worker process."""
        if paths not in cls._loaded:
            cls._loaded[paths] = cls(*paths)
        return cls._loaded[paths]

    def ids(self, text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by A and by B of a text that begins where a unit does; None where they don't stand for its bytes."""
        written = text.decode()
        # A line end before the text keeps the space that B puts before every text apart from it.
        both = self.a.encode_ordinary(written), self.b.encode(f"\n{written}")[2:]
        if any(b"".join([entries[i] for i in ids]) != text for ids, entries in zip(both, self.entries, strict=True)):
            return None
        return tuple(np.array(ids, np.uint16) for ids in both)

    def ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The byte offsets at which neighbouring tokens end."""
        return np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])


def _links(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> np.ndarray:
    """The two tokens that end together at each common end, as one number."""
    return a[a_stops - 1].astype(np.uint32) << np.uint32(16) | b[b_stops - 1]


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                                      [name for name, _ in fields])


def _align(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """One row per text of ordinary length, with its links and the digest of its groups."""
    pair = TokenizerPair.load(paths)
    for block in blocks(batches):
        texts = block.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
        found = [pair.ids(b" " + text) if text else None for text in texts]
        a, b = (np.concatenate([np.zeros(0, np.uint16), *(ids[i] for ids in found if ids)]) for i in (0, 1))
        a_ends, b_ends = pair.ends(a, b)
        a_stops, b_stops = common_ends(a_ends, b_ends)
        groups, ends = write_groups(a, b, a_stops, b_stops)
        links, ends = _links(a, b, a_stops, b_stops), np.concatenate([[0], ends])
        # Texts end where tokens of both end, so whole groups belong to each.
        stops = np.cumsum([len(text) + 1 if ids else 0 for text, ids in zip(texts, found, strict=True)])
        after = [np.concatenate([[0], np.searchsorted(x, stops, "right")]).tolist() for x in (a_ends, b_ends, a_ends[a_stops - 1])]
        rows = []
        for i, (row, doc_id, ids) in enumerate(zip(block.column("row").to_pylist(), block.column("doc_id").to_pylist(), found, strict=True)):
            n_a, n_b, n_groups = (x[i + 1] - x[i] for x in after)
            first, last = after[2][i], after[2][i + 1]
            digest = hashlib.sha256(groups[ends[first]:ends[last] - 1]).hexdigest() if ids else ""
            rows.append((row, doc_id, 0, n_a, n_b, n_groups, links[first:last].tobytes(), None, digest))
        yield _rows(rows, _PART)


def cut_ranges(text: bytes, size: int, context: int = CONTEXT_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Ranges ``(begin, low, high, end)`` of a text: what ends in ``(low, high]`` belongs to the range, and encoding
    ``begin`` to ``end`` gives those tokens as in the whole text. A range grows until units begin on both sides of its end."""
    begin, low, high = 0, 0, size
    while high < len(text):
        near = [m.start() for m in _UNIT.finditer(text, max(0, high - context), high + context)]
        before, after = [p for p in near if p <= high], [p for p in near if p > high]
        if before and after:
            yield begin, low, high, after[0]
            begin, low, high = before[-1], high, high + size
        else:
            high += context
    yield begin, low, len(text), len(text)


def _split(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True):
            text = f" {text}".encode()
            for place, (begin, low, high, end) in enumerate(cut_ranges(text, size)):
                yield _rows([(row, doc_id, place, low - begin, high - begin, text[begin:end])],
                            "row long, doc_id long, place long, low long, high long, text binary")


def _align_ranges(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """One row per range: its closed groups, and the open tokens before and behind them. Without ids, n_groups is null."""
    pair = TokenizerPair.load(paths)
    for batch in batches:
        for i in range(batch.num_rows):
            r = batch.slice(i, 1).to_pylist()[0]
            found = pair.ids(r["text"])
            if not found:
                yield _rows([(r["row"], r["doc_id"], r["place"], 0, 0, *[None] * 9)], f"{_PART}, {_EDGE}")
                continue
            (a, b), (a_ends, b_ends) = found, pair.ends(*found)
            (a, a_ends), (b, b_ends) = ((x[inside], e[inside]) for x, e in ((a, a_ends), (b, b_ends))
                                        for inside in [(e > r["low"]) & (e <= r["high"])])
            a_stops, b_stops = common_ends(a_ends, b_ends)
            if not len(a_stops):
                edge, groups, links = (None, a.tobytes(), b.tobytes(), b"", b""), b"", b""
            else:
                i, j, k, m = a_stops[0], b_stops[0], a_stops[-1], b_stops[-1]
                edge = (r["place"], a[:i].tobytes(), b[:j].tobytes(), a[k:].tobytes(), b[m:].tobytes())
                groups, _ = write_groups(a[i:], b[j:], a_stops[1:] - i, b_stops[1:] - j)
                links = _links(a, b, a_stops[1:], b_stops[1:]).tobytes()
            yield _rows([(r["row"], r["doc_id"], r["place"], len(a), len(b), len(links) // 4, links, groups, None, *edge)], f"{_PART}, {_EDGE}")


def _join_edges(table: pa.Table) -> pa.Table:
    """Neighbouring fragments of one text as one, and a row for every group that this closes."""
    rows = table.sort_by("place").to_pylist()
    whole = reduce(join, (Fragment(r["first"], (r["head_a"], r["head_b"]), (r["tail_a"], r["tail_b"])) for r in rows))
    name = rows[0]["row"], rows[0]["doc_id"]
    closed = [(*name, place, True, place, a, b, b"", b"") for place, (a, b) in whole.closed]
    edge = (*name, rows[0]["place"] // JOINED, None, whole.first, *whole.head, *whole.tail)
    fields = f"row long, doc_id long, place long, closed boolean, {_EDGE}"
    names = [field.split()[0] for field in fields.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), *[pa.binary()] * 4]
    return pa.table([pa.array(c, k) for c, k in zip(zip(edge, *closed, strict=True), kinds, strict=True)], names)


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single groups as parts of their text; their tokens were counted with their ranges."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            a, b = (np.frombuffer(r[name], np.uint16) for name in ("head_a", "head_b"))
            stops = np.array([len(a)]), np.array([len(b)])
            # Groups that end in a range stand before those that lie within it.
            rows.append((r["row"], r["doc_id"], 2 * r["first"], 0, 0, 1, _links(a, b, *stops).tobytes(), write_groups(a, b, *stops)[0], None))
        yield _rows(rows, _PART)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each text over its sorted parts, of which one batch at a time is in memory."""
    current, held, digest = None, b"", None
    for batch in batches:
        for i in range(batch.num_rows):
            row, doc_id, groups = (c[i].as_py() for c in batch.columns)
            if (row, doc_id) != current:
                if current:
                    digest.update(held[:-1])
                    yield _rows([(*current, 0, 0, 0, 0, b"", None, digest.hexdigest())], _PART)
                current, held, digest = (row, doc_id), b"", hashlib.sha256()
            if groups:
                digest.update(held)
                held = groups
    if current:
        digest.update(held[:-1])
        yield _rows([(*current, 0, 0, 0, 0, b"", None, digest.hexdigest())], _PART)


def _align_long(texts: DataFrame, paths: tuple[str, str], size: int, folders: list[str]) -> DataFrame:
    """Parts of texts of more than ``size`` bytes, whose ranges are encoded and joined by different tasks."""
    spark = texts.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        folders.append(fresh_dir(spark, "alignment"))
        return store(df, folders[-1])

    ranges = kept(texts.mapInArrow(partial(_split, size=size), "row long, doc_id long, place long, low long, high long, text binary")
                  .repartition("row", "place").mapInArrow(partial(_align_ranges, paths=paths), f"{_PART}, {_EDGE}"))
    empty = ranges.where("n_groups IS NULL").select("row").distinct()
    ranges = ranges.join(empty, "row", "left_anti")
    edges, last = ranges.select("row", "doc_id", "place", *(field.split()[0] for field in _EDGE.split(", "))), \
        ranges.agg(F.max("place")).first()[0]
    groups = []
    while last:
        joined = kept(edges.groupBy("row", F.floor(F.col("place") / JOINED).alias("part"))
                      .applyInArrow(lambda rows: _join_edges(rows), f"row long, doc_id long, place long, closed boolean, {_EDGE}"))
        groups.append(joined.where("closed"))
        edges, last = joined.where("closed IS NULL"), last // JOINED
    # A text begins and ends where tokens of both do, so its last fragment is one open group.
    columns = ["row", "doc_id", "first", "head_a", "head_b"]
    closed = reduce(DataFrame.unionByName, [g.select(columns) for g in groups], edges.select(columns)).mapInArrow(_close, _PART)
    names = [field.split()[0] for field in _PART.split(", ")]
    parts = kept(ranges.withColumn("place", 2 * F.col("place") + 1).select(names).unionByName(closed))
    digests = (parts.repartition("row").sortWithinPartitions("row", "place").select("row", "doc_id", "groups").mapInArrow(_digests, _PART))
    nothing = empty.join(texts.select("row", "doc_id"), "row").selectExpr(
        "row", "doc_id", "0L AS place", "0L AS n_a", "0L AS n_b", "0L AS n_groups", "binary('') AS links", "binary(null) AS groups", "'' AS groups_sha256")
    return parts.unionByName(digests).unionByName(nothing)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(times, pa.int64())], ["pair", "times"])

    for batch in blocks(batches, "links"):
        links = np.frombuffer(b"".join(batch.column("links").to_pylist()), np.uint32)
        held.append(links)
        size += len(links)
        if size > _PAIRS_HELD:
            yield counted()
            held, size = [], 0
    if size:
        yield counted()


def _score(batches: Iterator[pa.RecordBatch], common: Broadcast) -> Iterator[pa.RecordBatch]:
    """Counts of the common pairs of each part, and a row for each of its other pairs."""
    pairs, times, best = common.value
    for batch in blocks(batches, "links"):
        links = [np.frombuffer(x, np.uint32) for x in batch.column("links").to_pylist()]
        flat, owner = np.concatenate([*links, np.zeros(0, np.uint32)]), np.repeat(np.arange(len(links)), [len(x) for x in links])
        at = np.minimum(np.searchsorted(pairs, flat), max(len(pairs) - 1, 0))
        known = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
        sums = [np.zeros(len(links), np.int64) for _ in range(2)]
        for total, values in zip(sums, (best, times), strict=True):
            np.add.at(total, owner[known], values[at[known]])
        rare, many = np.unique(owner[~known].astype(np.int64) << 32 | flat[~known], return_counts=True)
        rows = batch.column("row").to_numpy()
        out = {name: batch.column(name) for name in ("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
        out |= {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
        size, none = len(links), pa.nulls
        yield pa.RecordBatch.from_arrays([*out.values(), none(size, pa.int64()), none(size, pa.int64())], [*out, "pair", "times"])
        if len(rare):
            size = len(rare)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[rare >> 32]), *(none(size, v.type) for v in [*out.values()][1:]), pa.array(rare & 0xFFFFFFFF), pa.array(many)],
                [*out, "pair", "times"])


def align_tokens(docs: DataFrame, a_path: str, b_path: str, range_bytes: int = RANGE_BYTES, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Align the tokens of each of ``docs(doc_id, text)`` by two tokenizer files.

    One row per document: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``
    between offsets where tokens of both end; ``n_links``, pairs of tokens that end
    together; ``n_best``, links whose pair of ids is the most frequent one of its B id
    over all documents; ``count_sum``, how often the pairs of all links occur there;
    and ``groups_sha256``, the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A text is encoded with a space before it and without special tokens. Null and
    empty texts, and those that a tokenizer doesn't keep byte for byte, have no
    tokens: zeros and an empty digest. Repeated rows count as they are, other
    columns are ignored, and no rows give no rows.
    """
    spark, paths, folders = docs.sparkSession, (a_path, b_path), [fresh_dir(docs.sparkSession, name) for name in ("aligned", "pairs", "scored")]
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    parts = store(texts.where(~is_long).mapInArrow(partial(_align, paths=paths), _PART), folders[0])
    if not docs.where(is_long).isEmpty():
        long_texts = texts.where(is_long).withColumn("row", -1 - F.col("row"))
        parts = parts.unionByName(_align_long(long_texts, paths, range_bytes, folders))

    counts = store(parts.select("links").mapInArrow(_count_pairs, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")), folders[1])
    most = counts.groupBy((F.col("pair") % 65536).alias("b")).agg(F.max("times").alias("most"))
    judged = counts.join(most, F.col("pair") % 65536 == F.col("b")).select("pair", "times", (F.col("times") == F.col("most")).cast("long").alias("best"))
    least = (counts.agg(F.sum("times")).first()[0] or 0) // common_pairs
    table = judged.where(F.col("times") > least).toArrow().sort_by("pair")
    common = spark.sparkContext.broadcast(tuple(table[name].to_numpy() for name in ("pair", "times", "best")))

    scored = store(parts.select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links").mapInArrow(partial(_score, common=common), _SCORED),
                   folders[2])
    rare = (scored.where("pair IS NOT NULL").select("row", "pair", F.col("times").alias("links"))
            .join(judged.where(F.col("times") <= least), "pair")
            .select("row", (F.col("links") * F.col("best")).alias("n_best"), (F.col("links") * F.col("times")).alias("count_sum")))
    result = (scored.where("pair IS NULL").unionByName(rare, allowMissingColumns=True).groupBy("row")
              .agg(F.max("doc_id").alias("doc_id"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _ANSWER), F.max("groups_sha256").alias("groups_sha256"))
              .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"))
    result = store(result, fresh_dir(spark, "alignments"))
    common.destroy()
    for path in folders:
        remove_dir(spark, path)
    return result


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The stored documents by the two tokenizers in the folder given or that of TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

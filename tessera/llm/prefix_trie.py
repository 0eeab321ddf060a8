"""Trie of conversations that share their first turns, with totals of every subtree.

A node stands for the conversations that begin with the same turns. Totals move
from the leaves to the root as time-forward processing: nodes are sorted by depth,
deepest first, and each sends its totals to its parent through a priority queue
that moves what it can't hold to storage. Subtrees of limited size are shards of
their own, so a very common first turn is spread over many tasks; what their
roots report is then passed up through the few nodes above them.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir, remove_dir, store

#: Messages that a queue holds in memory before it writes them out.
QUEUE_LIMIT = 200_000
_IDS_BYTES = 1 << 18
_PATH = "node binary, parent binary, depth long, size long, conv_id long, below long, ends boolean"
_NODE = ("node binary, parent binary, depth long, size long, conv_id long, n_convs long, ends_sha256 string, "
         "n_children long, n_leaves long, saved_tokens long")
_NODE_NAMES = [field.split()[0] for field in _NODE.split(", ")]
_TOTALS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class SpillingQueue:
    """A priority queue of (key, message) pairs; sorted runs go to the folder ``path`` beyond ``limit`` pairs."""

    def __init__(self, path: str, limit: int = QUEUE_LIMIT):
        self.path, self.limit = path, limit
        self.pairs: list[tuple] = []
        self.runs: list[tuple] = []
        self.size = 0

    def __len__(self) -> int:
        return self.size

    def push(self, key: bytes, message: tuple) -> None:
        self.size += 1
        heapq.heappush(self.pairs, (key, message))
        if len(self.pairs) > self.limit:
            self._advance(self._written(sorted(self.pairs)))
            self.pairs = []

    def _written(self, pairs: list[tuple]) -> Iterator[tuple]:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder)
        name = f"{folder}/{uuid.uuid4().hex}"
        with files.open_output_stream(name) as out:
            for low in range(0, len(pairs), 4096):
                pickle.dump(pairs[low:low + 4096], out)

        def read() -> Iterator[tuple]:
            with files.open_input_stream(name) as lines:
                for _ in range(0, len(pairs), 4096):
                    yield from pickle.load(lines)

        return read()

    def _advance(self, run: Iterator[tuple]) -> None:
        pair = next(run, None)
        if pair:
            heapq.heappush(self.runs, (pair, id(run), run))

    def least(self) -> bytes:
        """The smallest key."""
        return min(heap[0][0] for heap in (self.pairs, [self.runs[0][0]] if self.runs else []) if heap)

    def pop(self) -> tuple:
        """The message with the smallest key."""
        self.size -= 1
        if self.runs and (not self.pairs or self.runs[0][0] < self.pairs[0]):
            pair, _, run = heapq.heappop(self.runs)
            self._advance(run)
            return pair[1]
        return heapq.heappop(self.pairs)[1]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each conversation passes, from turns sorted by conversation."""
    current, node, depth = None, b"", 0
    for batch in batches:
        rows = []
        for conv_id, turn, size, turns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv_id != current:
                current, node, depth = conv_id, b"", 0
                rows.append((node, None, 0, 0, conv_id, turns + 1, turns == 0))
            if turn is not None:
                parent, node, depth = node, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1
                rows.append((node, parent, depth, size, conv_id, turns - depth + 1, turns == depth))
        yield _batch(rows, _PATH)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                                      [name for name, _ in fields])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows as runs of comma-joined ids."""
    current, first, ids, size = None, None, [], 0
    for batch in batches:
        rows = []
        for node, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node != current or size > _IDS_BYTES:
                if ids:
                    rows.append((current, first, ",".join(ids)))
                current, first, ids, size = node, conv_id, [], 0
            ids.append(str(conv_id))
            size += len(ids[-1]) + 1
        yield _batch(rows, "node binary, first long, ids string")
    if ids:
        yield _batch([(current, first, ",".join(ids))], "node binary, first long, ids string")


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node over its sorted runs, of which one at a time is in memory."""
    current, digest = None, None
    for batch in batches:
        rows = []
        for node, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node == current:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    rows.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
        yield _batch(rows, "node binary, ends_sha256 string")
    if digest:
        yield _batch([(current, digest.hexdigest())], "node binary, ends_sha256 string")


def _key(depth: int, node: bytes) -> bytes:
    """Deeper nodes come first."""
    return ((1 << 40) - depth).to_bytes(6) + node


def _pass_up(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Totals of nodes sorted by depth, deepest first. A node leaves when its parent is reached; others leave at the end."""
    queue = SpillingQueue(path, limit)
    for batch in batches:
        done = []
        for node, parent, depth, size, conv_id, n_convs, ends, children, leaves, saved in zip(
                *(c.to_pylist() for c in batch.columns), strict=True):
            key, saved = _key(depth, node), saved + (n_convs - 1) * size
            while queue and queue.least() < key:  # their parents lie above this shard
                done.append((*queue.pop(), None))
            while queue and queue.least() == key:
                child = queue.pop()
                done.append((*child, conv_id))
                children, leaves, saved = children + 1, leaves + child[8], saved + child[9]
            queue.push(_key(depth - 1, parent or b""), (node, parent, depth, size, conv_id, n_convs, ends, children, leaves or 1, saved))
        yield _batch(done, f"{_NODE}, parent_conv_id long")
    while queue:
        rows = [(*queue.pop(), None) for _ in range(min(len(queue), 10_000))]
        yield _batch(rows, f"{_NODE}, parent_conv_id long")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, queue_limit: int = QUEUE_LIMIT) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, turn, role, text)``.

    A node of depth d stands for all conversations whose first d turns have the
    same roles and texts: ``conv_id`` (the smallest of them), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` of its subtree, ``saved_tokens`` (bytes of text that the subtree
    stores once instead of for every conversation) and ``ends_sha256`` (digest of
    the comma-joined ids of the conversations that end here).

    Turns go by ``turn``, null first; turns with the same number go by their
    digest, and repeated rows are turns of their own. A null role or text reads as
    empty. Rows without a conv_id belong to no conversation. ``conversations``
    may add conv_ids that have no turns. Without conversations there are no rows.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digests = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                           F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
                           F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        digests = digests.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(),
                                      allowMissingColumns=True)
    within = Window.partitionBy("conv_id").orderBy("turn", "digest").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    folders = [fresh_dir(spark, name) for name in ("paths", "nodes", "queues", "shards")]
    paths = store(digests.where("conv_id IS NOT NULL").withColumn("turns", F.count("digest").over(within))
                  .sortWithinPartitions("conv_id", "turn", "digest").select("conv_id", "digest", "size", "turns")
                  .mapInArrow(_paths, _PATH), folders[0])

    ends = (paths.where("ends").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_joined_ids, "node binary, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(_hashed_ids, "node binary, ends_sha256 string"))
    nodes = store(paths.groupBy("node", "parent", "depth", "size")
                  .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("below").alias("below"))
                  .join(ends, "node", "left")
                  .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))), folders[1])

    # A subtree has at most ``below`` nodes. Those of at most the square root of all rows are dealt to tasks as a whole, by
    # their topmost node; at each depth, no more nodes than that root lie above them.
    most = int(paths.count() ** 0.5)
    upper = nodes.where(F.col("below") > most)
    tops = upper.select(F.col("node").alias("parent"))
    roots = (paths.select("node", "parent", "conv_id", "depth").join(tops, "parent")
             .join(upper.select("node"), "node", "left_anti").select("conv_id", F.col("node").alias("shard")))
    roots = roots.unionByName(nodes.where(f"depth = 0 AND below <= {most}").select("conv_id", F.col("node").alias("shard")))
    lower = nodes.where(F.col("below") <= most).join(roots, "conv_id").repartition("shard")

    def pass_up(rows: DataFrame) -> DataFrame:
        return (rows.sortWithinPartitions(F.col("depth").desc(), "node").select(*_NODE_NAMES)
                .mapInArrow(partial(_pass_up, path=folders[2], limit=queue_limit), f"{_NODE}, parent_conv_id long"))

    nothing = {name: F.lit(0).cast("long") for name in ("n_children", "n_leaves", "saved_tokens")}
    shards = store(pass_up(lower.withColumns(nothing)), folders[3])
    tops = shards.where("parent_conv_id IS NULL AND depth > 0")
    reports = tops.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = pass_up(upper.join(reports, "node", "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"]).repartition(1))
    owners = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("owner"))
    result = (shards.join(owners, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "owner"))
              .select(*_TOTALS).unionByName(above.select(*_TOTALS)))
    result = store(result, fresh_dir(spark, "trie"))
    for path in folders:
        remove_dir(spark, path)
    return result

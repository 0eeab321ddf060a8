"""Page ranks over links that stay in place.

Pages are dealt to blocks, and each block keeps the links of its pages as arrays.
Where the shares of a round go never changes, so blocks settle the order of the
pages they link to once, and then send only the shares: four bytes for each page
that a block links to.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import store

LINKS_PER_BLOCK = 1_000_000

# The ranks of a round build on those of the round before; they are saved this often, so that this chain stays short.
ROUNDS_BETWEEN_CHECKPOINTS = 10

PACKED = "block int, packed binary"


def pack_links(key: tuple, table: pa.Table) -> pa.Table:
    """One block's links as arrays, and for each block the pages there that these name.

    Rows are ``(block, ("links", ...))`` for the block itself and ``(block, ("names", from, pages))``.
    """
    home = key[0].as_py()
    whole = table.drop_null()
    src, dst, to = (whole[c].to_numpy() for c in ("src", "dst", "to"))
    order = np.lexsort((dst, to))
    src, dst, to = src[order], dst[order], to[order]
    new = np.ones(len(dst), bool)
    new[1:] = dst[1:] != dst[:-1]
    pages, at, links = np.unique(src, return_inverse=True, return_counts=True)
    blocks, starts = np.unique(to[new], return_index=True)
    ends = np.append(starts[1:], new.sum())
    bounds = list(zip(blocks.tolist(), starts.tolist(), ends.tolist(), strict=True))
    targets = dst[new]
    rows = [(home, ("links", pages, links, at.astype(np.int32), (np.cumsum(new) - 1).astype(np.int32), bounds))]
    rows += [(block, ("names", home, targets[start:end])) for block, start, end in bounds]
    # Pages that are named without a link: each is alone in its row, which is dealt by that page.
    alone = table.filter(pc.or_(table["src"].is_null(), table["dst"].is_null()))
    if alone.num_rows:
        rows.append((home, ("names", None, pc.coalesce(alone["src"], alone["dst"]).to_numpy())))
    return pa.table({"block": pa.array([b for b, _ in rows], pa.int32()), "packed": pa.array([pickle.dumps(r, 5) for _, r in rows], pa.binary())})


def settle_block(parts: Iterable[tuple]) -> Iterator[tuple]:
    """The block of a partition: its pages, those with links first, where the shares of each block go, and its links."""
    pages, links, at, slots, bounds = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32), []
    names, block = [], None
    for block, (kind, *values) in parts:
        if kind == "links":
            pages, links, at, slots, bounds = values
        else:
            names.append(values)
    if block is None:
        return
    named = np.unique(np.concatenate([np.empty(0, np.int64), *(ids for _, ids in names)]))
    pages = np.concatenate([pages, np.setdiff1d(named, pages, assume_unique=True)])
    order = np.argsort(pages)
    incoming = {home: order[np.searchsorted(pages, ids, sorter=order)].astype(np.int32) for home, ids in names if home is not None}
    yield block, ("block", pages, links, at, slots, bounds, incoming)


def _parts(items: Iterable[tuple]) -> tuple[int | None, dict[str, list]]:
    """The block of a partition, if any, and what is there by its kind."""
    block, found = None, {"block": [], "ranks": [], "shares": []}
    for block, (kind, *values) in items:
        found[kind].append(values)
    return block, found


def send_shares(items: Iterable[tuple]) -> Iterator[tuple]:
    """What a block's pages pass on of their last change, summed for each page that they link to."""
    home, found = _parts(items)
    if home is None:
        return
    _, links, at, slots, bounds, _ = found["block"][0]
    change = found["ranks"][0][1]
    sums = np.bincount(slots, (change[:len(links)] / links)[at]).astype(np.float32)
    for block, start, end in bounds:
        yield block, ("shares", home, sums[start:end])


def add_shares(items: Iterable[tuple], damping: float) -> Iterator[tuple]:
    """A block's ranks after a round, and by how much each changed."""
    block, found = _parts(items)
    if block is None:
        return
    incoming = found["block"][0][-1]
    ranks = found["ranks"][0][0]
    change = np.zeros(len(ranks))
    for home, shares in found["shares"]:
        change[incoming[home]] += shares
    change *= damping
    yield block, ("ranks", ranks + change, change)


def _together(*parts: RDD) -> RDD:
    """The same block's parts in one partition; nothing moves, since all are dealt alike."""
    return parts[0].context.union(list(parts))


def block_ranks(links: DataFrame, size: int, damping: float, tolerance: float, path: str) -> DataFrame:
    """``node, rank``, stored at ``path``, from ``size`` different rows of ``src, dst`` with at most one null each.

    Solved without the pages that have no links passing anything on: what they
    share among all raises every rank by the same factor, which the ranks'
    average of 1 gives in the end.
    """
    spark = links.sparkSession
    count = max(spark.sparkContext.defaultParallelism, size // LINKS_PER_BLOCK)
    home, to = (F.pmod(F.xxhash64(c), F.lit(count)).cast("int") for c in (F.coalesce("src", "dst"), F.col("dst")))
    packed = (links.select("src", "dst", home.alias("home"), to.alias("to"))
              .groupBy("home").applyInArrow(pack_links, PACKED))
    blocks = (packed.rdd.map(lambda row: (row.block, pickle.loads(row.packed))).partitionBy(count)
              .mapPartitions(settle_block, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK))
    ranks = blocks.mapValues(lambda block: ("ranks", np.ones(len(block[1])), np.ones(len(block[1])))).persist(StorageLevel.MEMORY_AND_DISK)
    change, rounds = 1.0, 0
    while change > tolerance:
        rounds += 1
        shares = _together(blocks, ranks).mapPartitions(send_shares).partitionBy(count)
        before, ranks = ranks, (_together(blocks, ranks, shares).mapPartitions(lambda items: add_shares(items, damping), preservesPartitioning=True)
                                .persist(StorageLevel.MEMORY_AND_DISK))
        if rounds % ROUNDS_BETWEEN_CHECKPOINTS == 0:
            ranks.checkpoint()
        change = ranks.map(lambda item: float(np.max(item[1][2] / item[1][1]))).max()
        before.unpersist()
    total, pages = ranks.map(lambda item: (float(item[1][1].sum()), len(item[1][1]))).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))

    def rows(items: Iterable[tuple]) -> Iterator[tuple]:
        block, found = _parts(items)
        if block is not None:
            yield found["block"][0][0].tobytes(), (found["ranks"][0][0] * (pages / total)).tobytes()

    arrays = spark.createDataFrame(_together(blocks, ranks).mapPartitions(rows), "nodes binary, ranks binary")
    result = store(arrays.mapInArrow(unpack_ranks, "node bigint, rank double"), path)
    blocks.unpersist()
    ranks.unpersist()
    return result


def unpack_ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each page from the blocks' arrays."""
    for batch in batches:
        for nodes, ranks in zip(batch["nodes"], batch["ranks"], strict=True):
            yield pa.record_batch({"node": np.frombuffer(nodes.as_py(), np.int64), "rank": np.frombuffer(ranks.as_py(), np.float64)})

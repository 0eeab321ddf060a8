"""Near-duplicate documents by MinHash.

Each text becomes the set of its distinct word shingles. Minima of many
universal hashes over that set are grouped into bands, two sets that share a
band are compared, and links between sets that are similar enough are joined
into components. Texts with equal sets are one class from the start, so groups
of exact copies cost one comparison partner however large they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text_arrays import LOWER, blocks, flat, mix, owners, span_hashes, words
from tessera.session import fresh_dir, remove_dir, store
from tessera.sources.tables import read_table

BANDS = 32
BAND_ROWS = 5
#: Up to so many document ids go to every task as a broadcast; more are joined by a shuffle.
BROADCAST_IDS = 500_000


def shingle_sets(data: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per document, the sorted distinct hashes of its shingles of ``width`` words, A-Z lower-cased.

    A document with fewer words has the whole sequence as its one shingle; one without words has none.
    """
    data = LOWER[data]
    first, last = words(data, starts)
    hashes = span_hashes(data, first, last)
    at = np.searchsorted(owners(starts, first), np.arange(len(starts)))
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        rolled = mix(rolled + hashes[i:i + len(rolled)])
    for low, high in zip(at[:-1], at[1:], strict=True):
        if high - low >= width:
            yield np.unique(rolled[low:high - width + 1])
        elif high > low:
            whole = np.array([high - low], np.uint64)
            for h in hashes[low:high]:
                whole = mix(whole + h)
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """``bands * rows`` minima of ``a * x + b`` over a set that isn't empty: one key per band, and a byte of each minimum."""
    draw = np.random.default_rng(20)
    a = draw.integers(0, 1 << 63, bands * rows, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    b = draw.integers(0, 1 << 63, bands * rows, np.uint64)[:, None]
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for low in range(0, len(shingles), 1024):
        values = a * shingles[low:low + 1024]
        values += b
        np.minimum(least, values.min(axis=1), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        keys = mix(keys + column)
    return keys.view(np.int64), mix(least).astype(np.uint8).view(np.int8)


def odd_cells(shingles: np.ndarray) -> np.ndarray:
    """1024 bits: in which cells, dealt by their hashes, a set has an odd number of shingles.

    Two sets differ in at least as many shingles as their bits differ.
    """
    return np.packbits(np.bincount(shingles >> np.uint64(54), minlength=1024).astype(np.uint8) & 1).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sizes, digests, signatures, cells = [], [], [], []
        for shingles in shingle_sets(*flat(block.column("text")), width):
            sizes.append(len(shingles))
            digests.append(np.array([shingles.sum(), mix(shingles ^ np.uint64(_SECOND)).sum()], np.uint64).tobytes())
            signatures.append(signature(shingles, bands, rows) if len(shingles) else (None, None))
            cells.append(odd_cells(shingles))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array([keys for keys, _ in signatures], pa.list_(pa.int64())),
             pa.array([minima for _, minima in signatures], pa.list_(pa.int8())), pa.array(cells, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands", "minima", "cells"])


_SECOND = 0x5851F42D4C957F2D


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = [s.view(np.int64) for s in shingle_sets(*flat(block.column("text")), width)]
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                         ["doc_id", "shingles"])


def _stored_sets(docs: DataFrame, ids: DataFrame, width: int, path: str) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``ids``."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return store(docs.join(ids, "doc_id").mapInArrow(partial(_sets, width=width), "doc_id long, shingles array<long>"),
                 path)


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u, v`` whose full shingle sets share ``percent`` of their union."""
    left = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b")).cast("long")
    links = (pairs.join(left, "u").join(right, "v")
             .where(100 * shared >= percent * (F.size("a") + F.size("b") - shared)).select("u", "v"))
    return store(links, fresh_dir(sets.sparkSession, "links"))


def _common_shingles(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """``other, common``: how many shingles each document in ``ids`` has that any other set has too."""
    single = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").count().where("count > 1").select("shingle")
    return (single.join(ids.select(F.col("other").alias("doc_id")), "doc_id", "left_semi").join(common, "shingle")
            .groupBy(F.col("doc_id").alias("other")).agg(F.count("*").alias("common")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of distinct ``width``-word shingles
    share at least ``percent`` of their union; ``component_id`` is the smallest
    doc_id reachable over links and only that document is ``kept``. Null and
    blank texts have an empty set and are linked with nothing. Other columns of
    ``docs`` are ignored; no rows give no rows; doc_id is a unique integer.

    In every band bucket each document is first compared with the bucket's
    smallest one. Members that are then in another component than that one are
    compared with the members outside their own component, unless too many of
    their shingles occur in no other set, their sets differ in too many cells, or
    too few minima agree, for a link. So no link between bucket members is missed,
    while a large group of near copies never compares all its pairs.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = store(texts.mapInArrow(partial(_sign, width=width, bands=bands, rows=rows),
                                    "doc_id long, n_shingles long, digest binary, bands array<long>, minima array<tinyint>, cells array<long>"),
                   fresh_dir(spark, "signatures"))
    classes = (signed.where("n_shingles > 0").groupBy("n_shingles", "digest")
               .agg(F.min("doc_id").alias("first_id")))
    keys = (signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id")
            .select("doc_id", "n_shingles", F.explode("bands").alias("band")))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("members")).where("members > 1")
    members_path, sets_path, found_path, placed_path = (
        fresh_dir(spark, name) for name in ("buckets", "sets", "found", "placed"))
    members = store(keys.join(shared.select("band", "least"), "band"), members_path)
    sets = _stored_sets(texts, members.select("doc_id").distinct(), width, sets_path)

    stars = members.where("doc_id <> least").select(F.col("least").alias("u"), F.col("doc_id").alias("v")).distinct()
    links = _confirmed(sets, stars, percent)
    found = store(connected_components(links), found_path)
    placed = store(members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .withColumn("component", F.coalesce("component", "doc_id")), placed_path)
    main = placed.where("doc_id = least").select("band", F.col("component").alias("main"))
    apart = (placed.join(main, "band").where("component <> main")
             .select("band", F.col("doc_id").alias("other"), F.col("component").alias("part"), F.col("n_shingles").alias("size")))
    common = _common_shingles(sets, apart.select("other").distinct())
    apart = apart.join(common, "other").where(100 * F.col("common") >= percent * F.col("size"))
    # Sets that share p percent of their union share p / (100 + p) of the sum of their sizes.
    possible = (100 + percent) * F.col("common") >= percent * (F.col("size") + F.col("n_shingles"))
    # They differ in at most (100 - p) / (100 + p) of that sum.
    differing = F.aggregate(F.zip_with("cells", "other_cells", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    near = (100 + percent) * differing <= (100 - percent) * (F.col("size") + F.col("n_shingles"))
    # A pair at the limit agrees in so many minima, less five standard deviations, and is looked at in one of its bands.
    least = bands * rows * percent / 100 - 5 * (bands * rows * percent * (100 - percent)) ** 0.5 / 100
    agreed = F.size(F.filter(F.zip_with("minima", "other_minima", lambda a, b: a == b), lambda same: same))
    signs = signed.select("doc_id", "bands", "minima", "cells")
    apart = apart.join(signs.toDF("other", "other_bands", "other_minima", "other_cells"), "other")
    others = (placed.where("doc_id <> least").join(apart.select("band").distinct(), "band", "left_semi")
              .select("band", "doc_id", "component", "n_shingles").join(signs, "doc_id"))
    rest = (others.join(apart, (others["band"] == apart["band"]) & (F.col("component") != F.col("part")) & possible & near & (agreed >= least)
                        & (F.array_min(F.array_intersect("bands", "other_bands")) == others["band"]))
            .select(F.least("doc_id", "other").alias("u"), F.greatest("doc_id", "other").alias("v")).distinct())
    more = _confirmed(sets, rest, percent)
    # What is joined so far counts as one link for each document, whatever number of links joined it.
    found = connected_components(found.union(more))

    parts = (classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("n_shingles", "digest", F.coalesce("component", "first_id").alias("component_id")))
    result = (signed.select("doc_id", "n_shingles", "digest").join(parts, ["n_shingles", "digest"], "left")
              .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
              .withColumn("kept", F.col("doc_id") == F.col("component_id")))
    result = store(result, fresh_dir(spark, "components"))
    for path in (members_path, sets_path, found_path, placed_path):
        remove_dir(spark, path)
    return result


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the stored documents, on shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)

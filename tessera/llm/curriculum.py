"""Mixing of sources to weights that change over a training run.

Each source has a schedule, its weight at some moments between 0 (start) and 1
(end), linear in between. The area under it is the source's share of all words
that training asks for. A source's documents queue up in a fixed shuffled order;
where the cumulative demand of its schedule reaches a document's place in that
queue, the document gets its training position. Sorting by position gives the
order in which to train.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir, remove_dir, store
from tessera.sources.tables import read_table

SHARE = 1.5
REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"
#: Mean weights of the stored documents' sources, repeating in the order of their names.
WEIGHTS = [5.0, 2.0, 1.0]
_KNOT = "struct<at: double, weight: double>"


def _name(source: str = "source") -> F.Column:
    """The source as a join key that is never null; a missing source is one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _with_areas(schedule: F.Column) -> F.Column:
    """Each knot with the area under the schedule before it."""
    start = F.struct(F.lit(0.0).alias("area"), F.array().cast("array<struct<at: double, weight: double, area: double>>").alias("knots"))

    def add(state: F.Column, knot: F.Column) -> F.Column:
        before = F.try_element_at(state.knots, F.lit(-1))
        area = state.area + F.coalesce((knot["at"] - before["at"]) * (knot["weight"] + before["weight"]) / 2, F.lit(0.0))
        return F.struct(area.alias("area"), F.concat(state.knots, F.array(
            F.struct(knot["at"].alias("at"), knot["weight"].alias("weight"), area.alias("area")))).alias("knots"))

    return F.aggregate(F.array_sort(schedule.cast(f"array<{_KNOT}>")), start, add).knots


def source_targets(sizes: DataFrame, schedules: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """How many words to take of each source: ``name, source_size, knots, target``.

    ``sizes(name, source_size)`` has one row per source. Sources share ``share``
    times all words by the area under their schedules. None gives more than
    ``repeats`` times its size; what it can't give, the others share by weight.
    """
    known = schedules.select(_name().alias("name"), _with_areas(F.col("schedule")).alias("knots"))
    rows = (sizes.join(known, "name", "left")
            .withColumn("weight", F.coalesce(F.try_element_at("knots", F.lit(-1))["area"], F.lit(0.0)))
            .withColumn("most", repeats * F.col("source_size")))
    # Sources that run out first stand first; the level at which the rest share evenly is the highest of all rows.
    order = Window.orderBy(F.try_divide("most", "weight").asc_nulls_last(), "name")
    everything = Window.partitionBy()
    level = F.expr("try_divide(asked - given, weights)")
    return (rows.withColumn("asked", share * F.sum("source_size").over(everything))
            .withColumn("given", F.sum("most").over(order) - F.col("most"))
            .withColumn("weights", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max(level).over(everything))
            .select("name", "source_size", "knots",
                    F.coalesce(F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")), F.lit(0.0)).alias("target")))


def _position(demand: F.Column) -> F.Column:
    """The moment at which a source's schedule has covered ``demand``, a share of its whole area."""
    area = demand * F.element_at("knots", F.lit(-1))["area"]
    last = F.element_at(F.filter("knots", lambda k: k["area"] <= area), F.lit(-1))
    following = F.try_element_at(F.filter("knots", lambda k: k["area"] > area), F.lit(1))
    rest, slope = area - last["area"], (following["weight"] - last["weight"]) / (following["at"] - last["at"])
    root = F.sqrt(F.greatest(last["weight"] * last["weight"] + 2 * slope * rest, F.lit(0.0)))
    return last["at"] + F.coalesce(F.try_divide(2 * rest, last["weight"] + root), F.lit(0.0))


def mix(docs: DataFrame, schedules: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """All ``docs(doc_id, text, source)`` in training order.

    One row per take of a document: ``doc_id, source, size, source_size, target,
    taken, take, words, position``. ``size`` counts words, ``target`` those wanted
    of the source, ``taken`` those that all takes of the document give together.
    A source is read through in shuffled order as often as its target asks for,
    and its last document is cut so that the target is met to the word. Documents
    of which nothing is taken have one row without a position, at the end.

    ``schedules(source, schedule)`` lists (moment, weight) pairs; a source that
    it lacks has weight 0. A null source is a source, a null text has no words,
    repeated rows count as they are, and no rows give no rows. The order depends
    on ids and sizes alone, so that reruns agree.
    """
    spark = docs.sparkSession
    sized_path, placed_path = fresh_dir(spark, "sized"), fresh_dir(spark, "placed")
    sized = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              _name().alias("name"), F.xxhash64("doc_id").alias("draw"),
                              F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  sized_path)
    # Blocks of the shuffled order keep a large source out of any single task: their number and size grow alike.
    blocks = 1 + int(sized.count() ** 0.5)
    sized = sized.withColumn("block", F.pmod("draw", F.lit(blocks)))
    filled = sized.groupBy("name", "block").agg(F.sum("size").alias("filled"))
    targets = source_targets(filled.groupBy("name").agg(F.sum("filled").alias("source_size")), schedules, share, repeats)
    ahead = F.sum("filled").over(Window.partitionBy("name").orderBy("block")) - F.col("filled")
    offsets = filled.select("name", "block", ahead.alias("ahead")).join(targets, "name")
    within = Window.partitionBy("name", "block").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)

    def take(number: F.Column) -> F.Column:
        place = (number - 1) * F.col("source_size") + F.col("place")
        words = F.least(F.greatest(F.round("target").cast("long") - place, F.lit(0)), F.col("size"))
        return F.struct(number.cast("int").alias("take"), words.alias("words"), _position(place / F.col("target")).alias("position"))

    placed = (sized.join(offsets, ["name", "block"])
              .withColumn("place", F.col("ahead") + F.sum("size").over(within) - F.col("size"))
              .withColumn("takes", F.when(F.col("target") > 0, F.filter(F.transform(F.sequence(F.lit(1), F.lit(repeats)), take),
                                                                        lambda t: t["words"] > 0)))
              .withColumn("taken", F.coalesce(F.aggregate("takes", F.lit(0).cast("long"), lambda a, t: a + t["words"]), F.lit(0)))
              .select("doc_id", "source", "size", "source_size", "target", "taken", F.inline_outer("takes")))
    placed = store(placed, placed_path)
    result = store(placed.orderBy(F.col("position").asc_nulls_last(), "doc_id", "take"), fresh_dir(spark, "mixed"))
    remove_dir(spark, sized_path)
    remove_dir(spark, placed_path)
    return result


def alternating_schedules(docs: DataFrame, weights: list[float]) -> DataFrame:
    """A schedule for every source, with mean weights repeating by name, the missing source last.

    The most heavily weighted sources fade from 3/2 to 1/2 of their mean over the run, the others grow likewise.
    """
    number = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*map(F.lit, weights)), number)
    first = F.when(weight == max(weights), 1.5).otherwise(0.5)
    knots = F.array(F.struct(F.lit(0.0).alias("at"), (weight * first).alias("weight")),
                    F.struct(F.lit(1.0).alias("at"), (weight * (2 - first)).alias("weight")))
    return docs.select(F.col("source").cast("string").alias("source")).distinct().select("source", knots.alias("schedule"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the mix takes of each stored document, and when it comes first."""
    docs = read_table(spark, tables_dir, "documents")
    return (mix(docs, alternating_schedules(docs, WEIGHTS)).where("coalesce(take, 1) = 1")
            .select("doc_id", "size", "source_size", "target", "taken", "position"))

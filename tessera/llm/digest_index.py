"""Exact duplicates against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row per distinct
text. A batch is reduced to one row per digest, set against the index in a
sort-merge join that needs no shuffle of the index, and what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_dir, remove_dir, store
from tessera.sources.tables import read_table

BUCKETS = 64


def normalised(text: F.Column) -> F.Column:
    """Each run of spaces, tabs and line ends as one space; null as the empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """Digests seen so far, in the table ``name`` whose files lie at ``path``."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = BUCKETS):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def drop(self) -> None:
        """Forget the table, and remove its files if this process made their folder."""
        self.spark.sql(f"DROP TABLE {self.name}")
        remove_dir(self.spark, self.path)

    def _append(self, fresh: DataFrame) -> None:
        (fresh.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.name))

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch; one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

        Texts that differ only in white space are equal, and null equals the empty
        text. The first batch that holds a text keeps it; within a batch the
        smallest doc_id does. ``group_size`` counts the equal rows of this batch.
        Other columns are ignored; an empty batch gives no rows and adds nothing.
        """
        digests_path = fresh_dir(self.spark, "digests")
        digests = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                    F.unhex(F.sha2(normalised(F.col("text").cast("string")), 256)).alias("digest")),
                        digests_path)
        groups_path = fresh_dir(self.spark, "groups")
        groups = store(digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                                     F.count("*").alias("group_size")), groups_path)
        if self.spark.catalog.tableExists(self.name):
            index = self.rows().select("digest", F.col("keep_id").alias("earlier_id"))
            fresh = groups.join(index.hint("merge"), "digest", "left_anti")
            known = groups.join(index.hint("merge"), "digest").select("digest", "earlier_id")
            owners = groups.join(known, "digest", "left").withColumn("keep_id", F.coalesce("earlier_id", "keep_id"))
        else:
            fresh, owners = groups, groups
        owners = owners.select("digest", "keep_id", "group_size")
        result = (digests.join(owners.hint("merge"), "digest")
                  .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                          F.lower(F.hex("digest")).alias("text_sha256")))
        result = store(result, fresh_dir(self.spark, "duplicates"))
        self._append(fresh.select("digest", "keep_id"))
        remove_dir(self.spark, digests_path)
        remove_dir(self.spark, groups_path)
        return result


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Decisions of ``DigestIndex.add`` for a whole table, with ``group_size`` counted over all of it.

    The documents join a new index in ``batches`` of ascending doc_id, so the smallest
    doc_id of equal texts always keeps them. The index goes when all are decided.
    """
    spark = docs.sparkSession
    name = f"text_digests_{uuid.uuid4().hex[:12]}"
    index = DigestIndex(spark, name, fresh_dir(spark, name))
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), F.array(*map(F.lit, shares)))).first()[0] or [])) if shares else []
    # Rows without a doc_id are in the first batch.
    batch = sum((F.coalesce(F.col("doc_id").cast("long") > cut, F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    decided = index.add(docs.where(batch == 0))
    for number in range(1, len(cuts) + 1):
        decided = decided.unionByName(index.add(docs.where(batch == number)))
    # Each batch counted its own copies; only texts that an earlier batch has need a sum.
    sizes = decided.groupBy("text_sha256").agg(F.count("*").alias("size")).where("size > 1")
    result = store(decided.join(sizes, "text_sha256", "left")
                   .select("doc_id", "keep_id", F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), "kept", "text_sha256"),
                   fresh_dir(spark, "duplicates"))
    index.drop()
    return result


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(read_table(spark, tables_dir, "documents"))

"""Content-addressed WARC archive.

Each distinct payload is stored once under its SHA-256 digest. Record headers
are stored separately and exactly, so that the original records, byte for byte,
come back by joining headers to payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import read_table

#: How many digests go to every task as a broadcast; more are joined by a shuffle.
BROADCAST_DIGESTS = 300_000
#: What a revisit record promises about its original.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURED = "2024-01-01T00:00:00Z"


def base32(hex_digest: F.Column) -> F.Column:
    """Upper-case base32 of a 160-bit hexadecimal digest: five hex digits are four base32 digits."""
    groups = [F.lpad(F.conv(F.substring(hex_digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(kind: str, *fields: F.Column) -> F.Column:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {_CAPTURED}"]
    return F.concat(F.lit("\r\n".join(lines)), *fields, F.lit("\r\n\r\n"))


def _field(name: str, value: F.Column) -> F.Column:
    return F.concat(F.lit(f"\r\n{name}: "), value)


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Archive ``pages(page_id, url, html)`` under ``path``, one record per page.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest page_id is a response record and the others are revisit records
    that refer to it; pages with smaller payloads are all responses. A null html
    is an empty payload and a null url an empty target. Line ends in a url, which
    would break the header, are percent-encoded. A page row stored twice gives two
    equal records. No pages give an empty archive.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"))
    (rows.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"),
                 F.octet_length("payload").cast("long").alias("bytes")).write.parquet(f"{path}/digests"))
    digests = spark.read.parquet(f"{path}/digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    shared = first.where("copies > 1").select("digest", "first_id")
    if shared.count() <= BROADCAST_DIGESTS:
        shared = F.broadcast(shared)
    filed = rows.select("page_id", F.sha2("payload", 256).alias("digest"), "payload")
    # Only the first page's payload moves, and it may be stored more than once itself.
    single = filed.join(shared, "digest", "left_anti").select("digest", "payload")
    several = (filed.join(shared, "digest").where(F.col("page_id").eqNullSafe(F.col("first_id")))
               .select("digest", "payload").dropDuplicates(["digest"]))
    single.unionByName(several).write.option("compression", "zstd").parquet(f"{path}/payloads")

    record = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    common = [_field("WARC-Record-ID", record),
              _field("WARC-Target-URI", F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")),
                                                  F.lit("\n"), F.lit("%0A"))),
              _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1"))))]
    original = F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">"))
    response = _header("response", *common, _field("Content-Length", F.col("bytes").cast("string")))
    revisit = _header("revisit", *common, _field("WARC-Profile", F.lit(_SAME_PAYLOAD)), _field("WARC-Refers-To", original), _field("Content-Length", F.lit("0")))
    copied = (F.col("page_id") != F.col("first_id")) & (F.col("bytes") >= min_revisit_bytes)
    (digests.join(first, "digest")
     .select("page_id", "digest", F.encode(F.when(copied, revisit).otherwise(response), "UTF-8").alias("header"))
     .write.parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, header, payload`` of every record, the payload also for revisits.

    A stored payload that no longer has the digest it is filed under is an error.
    """
    true_digest = F.sha2("payload", 256)
    payloads = (spark.read.parquet(f"{path}/payloads")
                .withColumn("digest", F.when(true_digest == F.col("digest"), F.col("digest"))
                            .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select("page_id", "header", "payload")


def records(archive: DataFrame) -> DataFrame:
    """``page_id, record``: each original WARC record, byte for byte; a revisit's block is empty."""
    block = F.when(F.col("header").cast("string").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return archive.select("page_id", F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"))


def describe(archive: DataFrame) -> DataFrame:
    """What each record says of itself, with size and digest measured on the payload that came back."""
    head = F.col("header").cast("string")
    refers = F.regexp_extract(head, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    return archive.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"),
        F.regexp_extract(head, r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the stored pages, then describe every record read back from the archive."""
    path = fresh_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return describe(read_archive(spark, path))

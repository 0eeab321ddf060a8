"""Row-oriented file sources: text lines, delimited files, JSON records and hourly dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.schemas import PAGECOUNT_LINE


def scan_text_lines(spark: SparkSession, path: str, partitions: int | None = None,
                    with_file: bool = False) -> DataFrame:
    """One row (``value``) per line of a file or folder, plain or compressed.

    Splittable plain files are divided across tasks by Spark; gzip files are one
    task each, so ``partitions`` optionally spreads the lines after reading.
    ``with_file`` adds the source ``file_name``.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.select("value", F.col("_metadata.file_name").alias("file_name"))
    if partitions:
        df = df.repartition(partitions)
    return df


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False, quote: str | None = None) -> DataFrame:
    """Delimited files with a declared schema; an empty or unparsable field is null."""
    reader = (spark.read.schema(schema).option("sep", sep).option("header", header)
              .option("mode", "PERMISSIVE"))
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path)


def scan_filtered_csv(spark: SparkSession, path: str, schema: T.StructType,
                      predicate: Column, sep: str = ",") -> DataFrame:
    """A CSV scan whose predicate is evaluated by the scan itself.

    Spark pushes the comparison, null and prefix tests into the CSV parser
    (``PushedFilters`` in the plan), so rejected rows are never materialised.
    """
    return scan_delimited(spark, path, schema, sep=sep).where(predicate)


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON records reading only the declared fields; other fields are skipped by the parser."""
    return spark.read.schema(schema).json(path)


def hour_from_file_name(file_name: Column) -> Column:
    """``yyyyMMdd-HH`` from a dump name: the base name up to its first ``.``,
    then the 11 characters after that part's first ``-``."""
    stem = F.substring_index(file_name, ".", 1)
    return F.substring(stem, F.instr(stem, "-") + 1, F.lit(11))


def scan_hourly_files(spark: SparkSession, path: str) -> DataFrame:
    """Hourly page-view dumps; each row is tagged with the hour in its file's name."""
    raw = scan_delimited(spark, path, PAGECOUNT_LINE, sep=" ", quote="\u0000")
    return raw.select(
        hour_from_file_name(F.col("_metadata.file_name")).alias("hour"),
        "language", "title", "views")


def scan_keyed_table(spark: SparkSession, fmt: str, columns: list[str], path: str | None = None,
                     **options) -> DataFrame:
    """Chosen columns of a stored table in any data source format.

    ``fmt`` is e.g. ``parquet`` with a ``path``, or a connector such as
    ``org.apache.spark.sql.cassandra`` with ``keyspace`` and ``table`` options.
    """
    reader = spark.read.format(fmt).options(**options)
    df = reader.load(path) if path else reader.load()
    return df.select(*columns)

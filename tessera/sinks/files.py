"""File sinks. Every writer replaces its output folder unless it appends, and
returns the folder so that a job can read back what it wrote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_lines(df: DataFrame, path: str, compression: str | None = None) -> str:
    """One JSON object per row, optionally compressed (``gzip``)."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)
    return path


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> str:
    """Headerless CSV; values are written exactly, surrounding spaces included."""
    writer = (df.write.mode("overwrite").option("header", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def write_text_lines(df: DataFrame, path: str, line: Column,
                     single_file: bool = False) -> str:
    """One formatted text line per row, e.g. ``format_string('%s %d', word, count)``.

    Row order is kept: a sorted input gives part files whose concatenation is in
    order. ``single_file`` gathers everything into one file, for small outputs.
    """
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)
    return path


def json_array(*cols: Column) -> Column:
    """A mixed-type JSON array such as ``[1.5,"author"]`` built from the given columns."""
    return F.to_json(F.array(*[c.cast("variant") for c in cols]))


def write_json_arrays(df: DataFrame, path: str, cols: Sequence[str | Column]) -> str:
    """One JSON array per row, e.g. ``[key,mean]`` or ``[ratio,author]``."""
    columns = [F.col(c) if isinstance(c, str) else c for c in cols]
    return write_text_lines(df, path, json_array(*columns))


def read_json_arrays(spark: SparkSession, path: str,
                     fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Read lines written by :func:`write_json_arrays` back into typed columns."""
    lines = spark.read.text(path).select(F.parse_json("value").alias("v"))
    return lines.select(*[
        F.expr(f"variant_get(v, '$[{i}]', '{typ}')").alias(name)
        for i, (name, typ) in enumerate(fields)])


def write_split_by_sign(df: DataFrame, path: str, col: str = "score") -> str:
    """Writes ``sign=positive`` (col > 0) and ``sign=negative`` (col <= 0) folders of JSON
    lines in one pass; rows with a null ``col`` are dropped."""
    labelled = (df.where(F.col(col).isNotNull())
                .withColumn("sign", F.when(F.col(col) > 0, "positive").otherwise("negative")))
    labelled.write.mode("overwrite").partitionBy("sign").json(path)
    return path


def append_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Append rows to a stored table; the format is any data source (Parquet by default)."""
    df.write.format(fmt).mode("append").options(**options).save(path)
    return path


def read_lines_as(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a space-separated text output back with a declared schema."""
    return spark.read.schema(schema).option("sep", " ").option("quote", "\u0000").csv(path)

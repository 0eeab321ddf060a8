"""Access-log parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HOST - - [TIME ZONE] "METHOD PATH HTTP/d.d" STATUS BYTES, nothing before or after.
# No field holds white space of any script.
ACCESS_LOG_PATTERN = (
    r'^(FIELD) - - \[(FIELD) [+-]\d+\] "[A-Z]+ (FIELD) HTTP/\d\.\d" \d+ (\d+)\z'
).replace("FIELD", r"[^\s\p{IsWhite_Space}]+"
)

# English month abbreviations in calendar order, as written in log times.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_TIME_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):([0-5]\d)\z"


def parse_access_log(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the lines that wholly match the access-log layout.

    Returns ``host, time_text, path, bytes`` plus any ``keep`` columns. The method,
    status and zone offset are matched but not returned; a ``-`` byte count, user
    names, missing protocol or trailing fields make a line invalid.
    """
    line = F.col(col)
    # Once the whole line has matched, its single spaces separate exactly ten
    # fields, so plain splitting extracts them without re-running the regex.
    parts = F.split(line, " ")
    parsed = lines.where(line.rlike(ACCESS_LOG_PATTERN)).select(
        *keep,
        F.get(parts, 0).alias("host"),
        F.substring(F.get(parts, 3), 2, 1 << 30).alias("time_text"),
        F.get(parts, 6).alias("path"),
        F.get(parts, 9).try_cast("bigint").alias("bytes"),
    )
    return parsed


def log_time(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` from ``dd/Mon/yyyy:HH:mm:ss``; no session time zone
    is involved, and an impossible time such as 31/Feb or second 60 gives null."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIME_PATTERN, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.initcap(part(2)))
    valid = text.rlike(_TIME_PATTERN) & (month > 0)
    ts = F.try_make_timestamp_ntz(
        part(3).cast("int"), month.cast("int"), part(1).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("int"))
    return F.when(valid, ts)


def parse_log_time(df: DataFrame, col: str = "time_text", out: str = "datetime") -> DataFrame:
    """Adds ``datetime`` parsed from a log time column."""
    return df.withColumn(out, log_time(F.col(col)))

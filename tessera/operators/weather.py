"""Station-observation operators: cleaning, daily ranges and previous-day pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_observations(obs: DataFrame, prefix: str = "CA", measure: str = "TMAX") -> DataFrame:
    """``station, date, tmax`` of unflagged readings of one measure at stations with
    the given prefix (case-sensitive); values are tenths of a degree."""
    return (obs.where(clean_predicate(prefix, measure))
            .select("station", "date", (F.col("value") / 10.0).alias("tmax")))


def clean_predicate(prefix: str = "CA", measure: str = "TMAX") -> Column:
    """The filter of :func:`clean_observations`, in a form a scan can evaluate."""
    return (F.col("qflag").isNull() & F.col("station").startswith(prefix)
            & (F.col("observation") == measure))


def daily_range(obs: DataFrame, flag_col: str = "qflag") -> DataFrame:
    """``station, date, range``: every unflagged TMAX paired with every unflagged TMIN
    of the same station and date; ``range = (max - min) / 10``.

    The integers are subtracted before dividing, so equal ranges compare equal.
    """
    ok = obs.where(F.col(flag_col).isNull())
    highs = ok.where(F.col("observation") == "TMAX").select("station", "date", F.col("value").alias("_hi"))
    lows = ok.where(F.col("observation") == "TMIN").select("station", "date", F.col("value").alias("_lo"))
    return (highs.join(lows, ["station", "date"])
            .select("station", "date", ((F.col("_hi") - F.col("_lo")) / 10.0).alias("range")))


def with_day_of_year(df: DataFrame, date: str = "date", out: str = "day") -> DataFrame:
    """Adds the day of year, 1 to 366."""
    return df.withColumn(out, F.dayofyear(date))


def with_previous_day(df: DataFrame, key: str = "station", date: str = "date",
                      value: str = "tmax", out: str = "yesterday_tmax") -> DataFrame:
    """Attaches the same key's value from exactly one calendar day earlier.

    An equi-join on ``(key, date - 1)``; rows with no reading the day before are
    dropped, so a gap breaks the chain (unlike a positional ``lag``).
    """
    yesterday = df.select(F.col(key).alias("_k"), F.date_add(F.col(date), 1).alias("_d"),
                          F.col(value).alias(out))
    return (df.join(yesterday, (F.col(key) == F.col("_k")) & (F.col(date) == F.col("_d")))
            .drop("_k", "_d"))


# The previous-day pairing and day of year as one SQL statement, so that the
# pairing can be saved as the first stage of a model.
PREVIOUS_DAY_STATEMENT = (
    "SELECT station, date, latitude, longitude, elevation, reading.tmax, dayofyear(date) AS day, yesterday_tmax "
    "FROM __THIS__ AS reading "
    "JOIN (SELECT station, date_add(date, 1) AS date, tmax AS yesterday_tmax FROM __THIS__) USING (station, date)"
)

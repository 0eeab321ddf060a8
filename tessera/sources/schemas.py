"""Declared schemas of the raw inputs. Text formats are never read with inference."""

from pyspark.sql import types as T

# Daily station readings: eight headerless CSV fields, values in tenths.
OBSERVATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])

# Daily maximum temperature with station facts: six headerless CSV fields.
DAILY_TMAX = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("elevation", T.FloatType()),
    T.StructField("tmax", T.FloatType()),
])

# Labelled colour samples: five headerless CSV fields.
COLOUR_SAMPLES = T.StructType([
    T.StructField("R", T.IntegerType()),
    T.StructField("G", T.IntegerType()),
    T.StructField("B", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("confidence", T.StringType()),
])

# The fields of a comment record that the comment jobs read.
COMMENT_FIELDS = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("author", T.StringType()),
])

# One line of an hourly page-view dump: space separated, four fields.
PAGECOUNT_LINE = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("bytes", T.LongType()),
])

# The stored request table written by the access-log loader.
REQUESTS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
])

# A message of the point topic, as the offline file source stores it.
POINT_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

"""Declared schemas of every table the jobs read or write.

Readers always pass one of these; nothing is inferred from the data.
"""

from pyspark.sql import types as T

STATUSES = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_of", T.LongType()),
])
STATUSES_REQUIRED = ("status_id", "received_at", "user_id", "screen_name")

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.LongType()),
])

LANDED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
LANDED_REQUIRED = ("file_name", "line_no", "landed_at", "payload")

# Fields read from one landed status line.  Scalars are read as text so that
# an id sent as a number and an id sent as a string are treated alike.
LANDED_STATUS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("delete", T.StringType()),
    T.StructField("limit", T.StringType()),
])

INGESTED_POSTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
])

EMOJI_CATALOG = T.StructType([
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("unified", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

EMOJI_DICTIONARY = T.StructType([
    T.StructField("cp", T.IntegerType()),
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("label", T.StringType()),
])

BOARD_ENTRIES = T.StructType([
    T.StructField("cache", T.StringType()),
    T.StructField("entry_key", T.StringType()),
    T.StructField("entry_value", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

STORE = T.StructType([
    T.StructField("cache", T.StringType()),
    T.StructField("entry_key", T.StringType()),
    T.StructField("entry_value", T.LongType()),
])

WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()),
])

"""Declared schemas of the raw logs and of the tables the jobs write."""

from pyspark.sql import types as T

#: Raw feed log: one row per view or like of a feed post.
FEED_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

#: Raw messenger log as delivered; the recipient column is misspelt at the source.
MESSAGE_ACTIONS_RAW = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("reciever_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
    ]
)

#: The slice report table (measures are 32-bit, partitioned by event_date).
COHORT_SLICES = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("views", T.IntegerType()),
        T.StructField("likes", T.IntegerType()),
        T.StructField("messages_received", T.IntegerType()),
        T.StructField("messages_sent", T.IntegerType()),
        T.StructField("users_received", T.IntegerType()),
        T.StructField("users_sent", T.IntegerType()),
    ]
)

#: Delivered notifications, keyed by (report, period, key).
NOTIFY_OUTBOX = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("period", T.TimestampNTZType()),
        T.StructField("key", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SLICE_MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
OUTBOX_KEY = ["report", "period", "key"]

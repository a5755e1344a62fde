"""Fifteen-minute bucket metrics of both logs and their per-metric series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.numeric import ctr
from pulsekit.functions.time import BUCKET_MINUTES, alert_window, bucket_start, ntz_literal, time_between, time_label
from pulsekit.operators.activity import action_counts

FEED_METRICS = ["users_feed", "views", "likes"]
MESSAGE_METRICS = ["messages", "messenger_users"]
APP_METRICS = ["users_feed", "views", "likes", "ctr", "messages", "messenger_users"]


def _bucketed(df: DataFrame, minutes: int) -> DataFrame:
    return df.where(F.col("time").isNotNull()).withColumn("ts", bucket_start("time", minutes))


def feed_bucket_counts(feed: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Distinct users, views and likes per non-empty bucket (``ts`` and the three counts)."""
    return _bucketed(feed, minutes).groupBy("ts").agg(
        F.count_distinct("user_id").alias("users_feed"), *action_counts()
    ).select("ts", "users_feed", "views", "likes")


def feed_bucket_metrics(feed: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Feed buckets with their day and ``HH:mm`` label; empty buckets have no row."""
    return feed_bucket_counts(feed, minutes).select(
        "ts", F.to_date("ts").alias("date"), time_label("ts").alias("hm"), "users_feed", "views", "likes"
    )


def message_bucket_metrics(messages: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Messages and distinct senders per non-empty bucket."""
    return _bucketed(messages, minutes).groupBy("ts").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("messenger_users")
    )


def app_bucket_metrics(feed: DataFrame, messages: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """All six alert metrics per bucket that is non-empty in either log.

    Each log is aggregated on its own (distinct counts cannot be added), then
    the two small bucket tables are merged by a union and a sum on ``ts``,
    which is an outer join in one shuffle; a side without the bucket adds 0.
    """
    f = feed_bucket_counts(feed, minutes).select(
        "ts", "users_feed", "views", "likes", F.lit(0).cast("long").alias("messages"), F.lit(0).cast("long").alias("messenger_users")
    )
    m = message_bucket_metrics(messages, minutes).select(
        "ts",
        F.lit(0).cast("long").alias("users_feed"),
        F.lit(0).cast("long").alias("views"),
        F.lit(0).cast("long").alias("likes"),
        "messages",
        "messenger_users",
    )
    merged = f.unionByName(m).groupBy("ts").agg(
        *[F.sum(c).alias(c) for c in ["users_feed", "views", "likes", "messages", "messenger_users"]]
    )
    return merged.select("ts", "users_feed", "views", "likes", ctr().alias("ctr"), "messages", "messenger_users")


def metric_series(buckets: DataFrame, metrics, drop_null: bool = True) -> DataFrame:
    """Bucket table reshaped to one row per ``(metric, ts)`` with a double ``value``."""
    long = buckets.select("ts", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        "ts", list(metrics), "metric", "value"
    )
    long = long.select("metric", "ts", "value")
    return long.where(F.col("value").isNotNull()) if drop_null else long


def in_alert_window(df: DataFrame, as_of: datetime, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Events of an alert run: midnight of the day before ``as_of`` up to the open bucket."""
    start, end = alert_window(as_of, minutes)
    return df.where(time_between(start, end))


def bucket_spine(spark, start: datetime, end: datetime, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Every bucket start in ``[start, end)``, generated by ``sequence`` from the run's bounds."""
    if end <= start:
        return spark.createDataFrame([], "ts timestamp_ntz")
    return spark.range(1).select(
        F.explode(
            F.sequence(ntz_literal(start), ntz_literal(end) - F.expr(f"INTERVAL {minutes} MINUTES"), F.expr(f"INTERVAL {minutes} MINUTES"))
        ).alias("ts")
    )


def gap_filled_buckets(spark, feed: DataFrame, as_of: datetime, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """The alert window's feed buckets, every quarter hour a row, zeros for empty buckets."""
    start, end = alert_window(as_of, minutes)
    counts = feed_bucket_counts(in_alert_window(feed, as_of, minutes), minutes)
    return bucket_spine(spark, start, end, minutes).join(counts, "ts", "left").select(
        "ts", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in FEED_METRICS]
    )

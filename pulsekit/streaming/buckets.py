"""Streaming bucket and daily tables, kept current as events arrive, late ones included.

Each micro-batch is first reduced to one row per (key, user) with that user's counts, where the
key is a bucket or a day; this also reduces an account that makes a large share of all events
before anything is shuffled. These rows are stored by day and micro-batch. The totals of the days
that the batch touches are then counted anew from the stored rows.

The streams therefore keep no state and need no watermark: events hours or days late still land
in their own bucket, and clock-reset or future times harm no other bucket. A micro-batch that is
repeated after a failure replaces its own rows, so nothing counts twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.numeric import ctr
from pulsekit.functions.time import BUCKET_MINUTES, bucket_start, time_label
from pulsekit.operators.dealing import dealt, dealt_in_order, parts_for
from pulsekit.sources import lake, tables
from pulsekit.streaming.sinks import run_to_end

DAY, BATCH = "_day", "_batch"


@dataclass(frozen=True)
class Counters:
    """What a keyed table holds: a key made from each event's time, sums of rows and numbers of distinct users.

    ``sums`` maps a column to the condition its rows meet, ``users`` maps a column to the sum that is above 0 for its users.
    """

    key: str
    of_time: Column
    sums: dict[str, Column]
    users: dict[str, str]

    def per_user(self, events: DataFrame) -> DataFrame:
        """One row per (key, user) with the user's counts."""
        counts = [F.count_if(condition).alias(name) for name, condition in self.sums.items()]
        keyed = events.where(F.col("time").isNotNull()).withColumn(self.key, self.of_time)
        return dealt_in_order(keyed, parts_for(events), self.key, "user_id").groupBy(self.key, "user_id").agg(*counts)

    def totals(self, per_user: DataFrame) -> DataFrame:
        """The table's rows from those of its users in all micro-batches.

        A user's rows are added up first, so that each user is one row to count. This keeps the
        parts in which ``per_user`` lies, if these hold the users of a key together.
        """
        sums = [F.sum(name).alias(name) for name in self.sums]
        users = [F.count_if(F.col("user_id").isNotNull() & (F.col(rows) > 0)).alias(name) for name, rows in self.users.items()]
        return per_user.groupBy(self.key, "user_id").agg(*sums).groupBy(self.key).agg(*users, *sums)


def feed_counters(key: str, of_time: Column, users: str) -> Counters:
    return Counters(key, of_time, {"views": F.col("action") == "view", "likes": F.col("action") == "like", "_rows": F.lit(True)}, {users: "_rows"})


def bucket_time() -> Column:
    return bucket_start("time", BUCKET_MINUTES)


def message_counters() -> Counters:
    return Counters("ts", bucket_time(), {"messages": F.lit(True)}, {"messenger_users": "messages"})


def app_counters() -> Counters:
    """Counts of both logs together, as ``app_events`` joins them."""
    feed = F.col("_log") == "feed"
    return Counters(
        "ts", bucket_time(),
        {"views": feed & (F.col("action") == "view"), "likes": feed & (F.col("action") == "like"), "_rows": feed, "messages": ~feed},
        {"users_feed": "_rows", "messenger_users": "messages"},
    )


def app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Events of both logs in one stream."""
    sent = messages.select("user_id", "time", F.lit(None).cast("string").alias("action"), F.lit("messages").alias("_log"))
    return feed.select("user_id", "time", "action", F.lit("feed").alias("_log")).unionByName(sent)


def user_rows(spark: SparkSession, target: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{target}/users")


def merge_batch(spark: SparkSession, events: DataFrame, epoch: int, target: str, counters: Counters) -> None:
    """Store the users' rows of one micro-batch and count the touched days anew. Repeating it changes nothing."""
    rows = counters.per_user(events).withColumn(DAY, F.to_date(counters.key)).withColumn(BATCH, F.lit(epoch).cast("long"))
    tables.write_partitions(rows, f"{target}/users", [DAY, BATCH])
    stored = user_rows(spark, target, rows.schema)
    touched = stored.where(F.col(BATCH) == epoch).select(DAY).distinct()
    recount = stored.join(F.broadcast(touched), DAY, "left_semi")  # a row for each day at most
    totals = counters.totals(dealt(recount.select(counters.key, "user_id", *counters.sums), parts_for(recount), counters.key, "user_id"))
    tables.write_partitions(totals.withColumn(DAY, F.to_date(counters.key)), f"{target}/table", [DAY])


def counted_stream(spark: SparkSession, events: DataFrame, target: str, counters: Counters) -> DataFrame:
    """Run the stream to the end of its input and return the table of totals."""

    def write(batch: DataFrame, epoch: int) -> None:
        merge_batch(spark, batch, epoch, target, counters)

    run_to_end(events.writeStream.foreachBatch(write), f"{target}/checkpoint")
    return spark.read.parquet(f"{target}/table")


def _target(spark: SparkSession, target_dir: str | None, label: str) -> str:
    return (target_dir or tables.new_table_path(spark, label)).rstrip("/")


def feed_bucket_stream(spark: SparkSession, data_dir: str, target_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the lake's feed log into a bucket table; returns the table once the input is consumed."""
    events = lake.feed_stream(spark, lake.lake_stream_path(data_dir, "feed_actions"), max_files)
    table = counted_stream(spark, events, _target(spark, target_dir, "feed-bucket-stream"), feed_counters("ts", bucket_time(), "users_feed"))
    return table.select("ts", F.to_date("ts").alias("date"), time_label("ts").alias("hm"), "users_feed", "views", "likes")


def message_bucket_stream(spark: SparkSession, data_dir: str, target_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    events = lake.message_stream(spark, lake.lake_stream_path(data_dir, "message_actions"), max_files)
    table = counted_stream(spark, events, _target(spark, target_dir, "message-bucket-stream"), message_counters())
    return table.select("ts", "messages", "messenger_users")


def daily_feed_metrics_stream(spark: SparkSession, data_dir: str, target_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    events = lake.feed_stream(spark, lake.lake_stream_path(data_dir, "feed_actions"), max_files)
    table = counted_stream(spark, events, _target(spark, target_dir, "daily-feed-stream"), feed_counters("date", F.to_date("time"), "dau"))
    return table.select("date", "dau", "likes", "views", ctr().alias("ctr"))

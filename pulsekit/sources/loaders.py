"""Loading raw log files into clean, day-partitioned tables with a quarantine for unusable rows.

Nothing is corrected or deduplicated: usable rows pass through unchanged
(odd spellings, odd ages, 1970 and future times included) and unusable rows go
to the quarantine table with their reason, so clean plus quarantined rows
always add up to the input.  The schema is checked before anything is
written.  Rows are stored under their delivery, so a rerun replaces what the
same delivery wrote before and late rows of a later one join the day they belong to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.time import event_date
from pulsekit.sources import lake, schemas, tables

FEED_ACTIONS = ("view", "like")


def _split(df: DataFrame, reason) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason").withColumn("event_date", event_date("time"))
    quarantined = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, quarantined


def feed_row_problem():
    """Why a feed row is unusable, or NULL when it is usable."""
    return (
        F.when(F.col("time").isNull(), F.lit("null_time"))
        .when(F.col("action").isNull() | ~F.col("action").isin(*FEED_ACTIONS), F.lit("unknown_action"))
    )


def message_row_problem():
    return F.when(F.col("time").isNull(), F.lit("null_time"))


def delivery_of(data_dir: str) -> str:
    """Name of the delivery a folder holds, the same at every load of that folder."""
    return "folder-" + hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


def _write(clean: DataFrame, quarantined: DataFrame, clean_path: str, quarantine_path: str, delivery: str) -> None:
    """Write both tables below their partition column and ``delivery``, each rebalanced first.

    Without it every task writes one file for every day it holds, so raw
    files that are not ordered by time give tasks x days small files.  The
    rebalance shuffles rows by day and lets adaptive execution split a hot
    day into several files of the advisory size and merge small days, so the
    file count follows the data volume.
    """
    for rows, path, column in ((clean, clean_path, "event_date"), (quarantined, quarantine_path, "reason")):
        named = rows.hint("rebalance", column).withColumn("delivery", F.lit(delivery))
        tables.write_partitions(named, path, [column, "delivery"])


def load_feed(raw: DataFrame, clean_path: str, quarantine_path: str, delivery: str) -> None:
    """Validate the feed rows and write the clean table by ``event_date`` and the quarantine."""
    feed = lake.conform(raw, schemas.FEED_ACTIONS)
    clean, quarantined = _split(feed, feed_row_problem())
    _write(clean, quarantined, clean_path, quarantine_path, delivery)


def load_messages(raw: DataFrame, clean_path: str, quarantine_path: str, delivery: str) -> None:
    """Validate the message rows (exact schema), rename the recipient and write both tables."""
    messages = lake.normalize_messages(lake.conform(raw, schemas.MESSAGE_ACTIONS_RAW, exact=True))
    clean, quarantined = _split(messages, message_row_problem())
    _write(clean, quarantined, clean_path, quarantine_path, delivery)


def load_feed_actions(spark: SparkSession, data_dir: str, target_dir: str | None = None, delivery: str | None = None) -> DataFrame:
    """Load the lake's feed log into ``<target>/feed_actions`` and ``<target>/feed_actions_quarantine``.

    ``delivery`` names what is loaded; name it when one folder receives several deliveries in turn.
    """
    target = (target_dir or tables.new_table_path(spark, "load-feed")).rstrip("/")
    raw = lake.read_table(spark, data_dir, "feed_actions")
    load_feed(raw, f"{target}/feed_actions", f"{target}/feed_actions_quarantine", delivery or delivery_of(data_dir))
    clean = spark.read.parquet(f"{target}/feed_actions")
    return clean.select(*schemas.FEED_ACTIONS.fieldNames(), F.col("event_date").cast("date"))


def load_message_actions(spark: SparkSession, data_dir: str, target_dir: str | None = None, delivery: str | None = None) -> DataFrame:
    """Load the lake's message log into ``<target>/message_actions`` and its quarantine."""
    target = (target_dir or tables.new_table_path(spark, "load-messages")).rstrip("/")
    raw = lake.read_table(spark, data_dir, "message_actions")
    load_messages(raw, f"{target}/message_actions", f"{target}/message_actions_quarantine", delivery or delivery_of(data_dir))
    clean = spark.read.parquet(f"{target}/message_actions")
    return clean.select("user_id", "receiver_id", "time", "os", "gender", "age", F.col("event_date").cast("date"))


LOAD_FEED_ACTIONS_SQL = """
SELECT *, CAST(time AS DATE) AS event_date FROM feed_actions
WHERE time IS NOT NULL AND action IN ('view', 'like')
"""

LOAD_MESSAGE_ACTIONS_SQL = """
SELECT user_id, reciever_id AS receiver_id, time, os, gender, age, CAST(time AS DATE) AS event_date
FROM message_actions WHERE time IS NOT NULL
"""

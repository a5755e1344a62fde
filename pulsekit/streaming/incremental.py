"""Stored user tables maintained by adding what each batch changes instead of rereading all history.

A merge appends only the rows that say something new: a user's earlier first
touch, or an attribute tuple not seen yet.  Stored files are never rewritten
by it, and a batch that is merged again appends nothing, so a rerun after a
failure is safe.  Readers take the earliest touch or the distinct tuples, which
makes outdated rows harmless; ``compact_*`` removes them now and then.  Files
lie in folders by a hash of ``user_id``, so that compaction can replace them
folder by folder.  The number of folders may differ from one merge to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.activity import ATTRIBUTES, sender_attribute_tuples
from pulsekit.operators.kpis import user_first_touch
from pulsekit.session import checkpoint_root
from pulsekit.sources import tables

DEFAULT_USER_BUCKETS = 64

FIRST_TOUCH = "user_id long, first_time timestamp_ntz, start_day date, source string"
SENDER_TUPLES = "user_id long, os string, gender int, age int"


def user_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def stored_rows(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The table's rows, outdated ones included; none before its first merge."""
    schema = f"{columns}, user_bucket int"
    return spark.read.schema(schema).parquet(path) if tables.path_exists(spark, path) else spark.createDataFrame([], schema)


def append_rows(rows: DataFrame, path: str, buckets: int) -> None:
    """Add ``rows`` to the table's folders; without rows, no data file is written."""
    rows = rows.withColumn("user_bucket", user_bucket(buckets)).hint("rebalance", "user_bucket")
    rows.write.mode("append").partitionBy("user_bucket").parquet(path)


def compact(rows: DataFrame, path: str) -> None:
    """Replace the files of each folder by new ones with ``rows``, which are computed before anything is written.

    A user whose rows lie in several folders, after a change of their number, keeps one row in each.
    """
    checkpoint_root(rows.sparkSession)
    tables.write_partitions(rows.hint("rebalance", "user_bucket").checkpoint(eager=True), path, ["user_bucket"])


def _earliest(rows: DataFrame, *keys: str) -> DataFrame:
    best = rows.groupBy("user_id", *keys).agg(F.min(F.struct("first_time", "source")).alias("_b"))
    return best.select(
        "user_id", F.col("_b.first_time").alias("first_time"), F.to_date("_b.first_time").alias("start_day"),
        F.col("_b.source").alias("source"), *keys,
    )


def merge_first_touch(spark: SparkSession, table: str, feed_batch: DataFrame, buckets: int = DEFAULT_USER_BUCKETS) -> None:
    """Merge a batch of feed events into the stored first-touch table.

    An earlier (late-arriving) row takes the place of a stored first touch; ties on the
    time keep the smallest source, NULL first, exactly as over all history.
    """
    rows = user_first_touch(feed_batch)
    held = stored_rows(spark, table, FIRST_TOUCH).select(F.col("user_id").alias("_user"), F.struct("first_time", "source").alias("_held"))
    known = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("_held") <= F.struct("first_time", "source"))
    append_rows(rows.join(held, known, "left_anti"), table, buckets)


def merge_sender_tuples(spark: SparkSession, table: str, message_batch: DataFrame, buckets: int = DEFAULT_USER_BUCKETS) -> None:
    """Merge a batch of messages into the stored distinct sender attribute tuples."""
    rows = sender_attribute_tuples(message_batch)
    append_rows(rows.subtract(stored_rows(spark, table, SENDER_TUPLES).select(*rows.columns)), table, buckets)


def compact_first_touch(spark: SparkSession, table: str) -> None:
    compact(_earliest(stored_rows(spark, table, FIRST_TOUCH), "user_bucket"), table)


def compact_sender_tuples(spark: SparkSession, table: str) -> None:
    compact(stored_rows(spark, table, SENDER_TUPLES).distinct(), table)


def read_first_touch(spark: SparkSession, table: str) -> DataFrame:
    return _earliest(stored_rows(spark, table, FIRST_TOUCH))


def read_sender_tuples(spark: SparkSession, table: str) -> DataFrame:
    return stored_rows(spark, table, SENDER_TUPLES).select("user_id", *ATTRIBUTES).distinct()

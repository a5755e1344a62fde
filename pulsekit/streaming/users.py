"""Streaming new users per first-seen day and source.

Each micro-batch is merged into a stored first-touch table, which only gains
the users whose first touch the batch changed; then users are counted per
``(start_day, source)`` from that table.  A late event with an earlier time so
moves its user to the earlier group.  The stream keeps no state of its own, and
a micro-batch that is repeated after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators.kpis import new_users_by_day_source
from pulsekit.sources import lake, tables
from pulsekit.streaming.incremental import DEFAULT_USER_BUCKETS, merge_first_touch, read_first_touch
from pulsekit.streaming.sinks import run_to_end


def new_users_stream(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, max_files: int | None = None,
    buckets: int = DEFAULT_USER_BUCKETS,
) -> DataFrame:
    """Stream the lake's feed log into first-touch and new-user tables; returns the new-user counts."""
    target = (target_dir or tables.new_table_path(spark, "new-users-stream")).rstrip("/")
    first_touch, counts = f"{target}/first_touch", f"{target}/new_users"

    def write(batch: DataFrame, _epoch: int) -> None:
        merge_first_touch(spark, first_touch, batch, buckets)
        new_users_by_day_source(read_first_touch(spark, first_touch)).write.mode("overwrite").parquet(counts)

    events = lake.feed_stream(spark, lake.lake_stream_path(data_dir, "feed_actions"), max_files)
    run_to_end(events.writeStream.foreachBatch(write), f"{target}/checkpoint")
    return spark.read.parquet(counts).select("start_day", "source", "new_users")

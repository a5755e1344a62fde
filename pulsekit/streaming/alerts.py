"""Streaming alert jobs: judge buckets once they have closed and deliver each alert once.

Each micro-batch updates the bucket table. When a run has read all that has arrived, the series
is judged with the interquartile detector (every bucket as when it was newest), from the day of
the earliest bucket that changed since the last judgement on; older verdicts cannot change and
stay stored. The alerts of closed buckets go to the outbox. A bucket has closed when the run's
time ``as_of`` has passed its end, so neither a half-read log nor a future-dated event makes an
alert early. New keys ``('alert', ts, metric)`` are appended, so a replay or restart never
delivers an alert twice, and a run that stopped before its judgement or delivery is made up for
by the next one.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.numeric import ctr
from pulsekit.functions.time import BUCKET_MINUTES, ntz_literal
from pulsekit.operators import buckets as bk
from pulsekit.operators import detectors as det
from pulsekit.operators.notes import alert_notes
from pulsekit.plans import alerts as batch
from pulsekit.sources import lake, tables
from pulsekit.streaming.buckets import BATCH, DAY, Counters, app_counters, app_events, bucket_time, counted_stream, feed_counters


#: Rows of a series before a bucket that its verdict depends on: five for the quartiles, two more for the smoothed band.
CONTEXT = 7


def judged(series: DataFrame) -> DataFrame:
    """Every row of the series with its verdict, judged as the newest bucket of its time."""
    return det.with_deviation(det.iqr_bands(series, a=3.0, n=5)).select(*det.ALERT_COLUMNS, "is_alert")


def judge_changes(spark: SparkSession, target: str, series_of) -> DataFrame:
    """Judge the buckets from the earliest changed day on and return all verdicts.

    The last micro-batch that was judged is noted after its verdicts are stored, so a
    run that stops in between judges the same buckets again.
    """
    verdicts, marks = f"{target}/verdicts", f"{target}/judged"
    last = spark.read.parquet(marks).agg(F.max("batch")).first()[0] if tables.path_exists(spark, marks) else -1
    changed = spark.read.parquet(f"{target}/users").where(F.col(BATCH) > last).agg(F.min(DAY).alias("day"), F.max(BATCH).alias("batch")).first()
    if changed.day is not None:
        series = series_of(spark.read.parquet(f"{target}/table"))
        start = F.lit(changed.day)
        newest = Window.partitionBy("metric").orderBy(F.desc("ts"))
        before = series.where(F.to_date("ts") < start).withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= CONTEXT).drop("_back")
        fresh = judged(before.unionByName(series.where(F.to_date("ts") >= start))).withColumn(DAY, F.to_date("ts")).where(F.col(DAY) >= start)
        tables.write_partitions(fresh, verdicts, [DAY])
        spark.range(1).select(F.lit(changed.batch).alias("batch")).write.mode("append").parquet(marks)
    return spark.read.parquet(verdicts)


def _alert_stream(spark: SparkSession, events: DataFrame, counters: Counters, series_of, target: str, outbox_table: str | None, as_of: datetime | None) -> DataFrame:
    counted_stream(spark, events, target, counters)
    found = det.alerts_of(judge_changes(spark, target, series_of))
    as_of = as_of or datetime.now(timezone.utc).replace(tzinfo=None)
    closed = F.col("ts") <= ntz_literal(as_of - timedelta(minutes=BUCKET_MINUTES))
    tables.deliver(spark, outbox_table or f"{target}/outbox", alert_notes(found.where(closed)), as_of)
    return found


def feed_alert_stream(spark: SparkSession, data_dir: str, target_dir: str | None = None, outbox_table: str | None = None,
                      max_files: int | None = None, as_of: datetime | None = None) -> DataFrame:
    """Stream the feed log, judge users, views and likes per bucket; returns all alerts.

    ``as_of`` is the run's time (default: now, in UTC).
    """
    target = (target_dir or tables.new_table_path(spark, "feed-alert-stream")).rstrip("/")
    events = lake.feed_stream(spark, lake.lake_stream_path(data_dir, "feed_actions"), max_files)
    counters = feed_counters("ts", bucket_time(), "users_feed")
    return _alert_stream(spark, events, counters, lambda b: bk.metric_series(b, bk.FEED_METRICS), target, outbox_table, as_of)


def app_alert_stream(spark: SparkSession, data_dir: str, target_dir: str | None = None, outbox_table: str | None = None,
                     max_files: int | None = None, as_of: datetime | None = None) -> DataFrame:
    """Stream both logs and judge all six app metrics per bucket; returns all alerts.

    ``as_of`` is the run's time (default: now, in UTC).
    """
    target = (target_dir or tables.new_table_path(spark, "app-alert-stream")).rstrip("/")
    feed = lake.feed_stream(spark, lake.lake_stream_path(data_dir, "feed_actions"), max_files)
    messages = lake.message_stream(spark, lake.lake_stream_path(data_dir, "message_actions"), max_files)

    def series_of(b: DataFrame) -> DataFrame:
        return bk.metric_series(b.withColumn("ctr", ctr()), bk.APP_METRICS)

    return _alert_stream(spark, app_events(feed, messages), app_counters(), series_of, target, outbox_table, as_of)


def read_outbox(spark: SparkSession, target_dir: str) -> DataFrame:
    return tables.read_outbox(spark, f"{target_dir.rstrip('/')}/outbox")


# Reference SQL (DuckDB dialect): the alerts over the complete bucket series of all time.

def _all_time_alerts_sql(series_cte: str, series: str) -> str:
    return ("WITH " + series_cte + "," + batch._IQR_CTE.format(series=series, part="metric")
            + " SELECT metric, ts, value, low, up, deviation FROM iqr_v WHERE is_alert = 1")


def _app_series_cte() -> str:
    return "app AS (" + batch.APP_BUCKET_METRICS_SQL + """),
app_series AS (
    SELECT * FROM (
        SELECT 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM app
        UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM app
        UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM app
        UNION ALL SELECT 'ctr', ts, ctr FROM app
        UNION ALL SELECT 'messages', ts, CAST(messages AS DOUBLE) FROM app
        UNION ALL SELECT 'messenger_users', ts, CAST(messenger_users AS DOUBLE) FROM app)
    WHERE value IS NOT NULL)"""


def _feed_series_cte() -> str:
    return batch._FEED_BUCKETS_CTE.format(where="")


FEED_ALERT_STREAM_SQL = _all_time_alerts_sql(_feed_series_cte(), "feed_series")
APP_ALERT_STREAM_SQL = _all_time_alerts_sql(_app_series_cte(), "app_series")

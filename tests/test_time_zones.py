"""Event times are zone-less: every job gives the same rows whatever the session time zone."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pulsekit.functions.time import bucket_start, epoch_micros, minute_label, time_between, time_label
from pulsekit.operators import activity as act
from pulsekit.plans import alerts, backtest, cohort, daily, messages
from pulsekit.operators import buckets as bk
from pulsekit.sources import lake

ZONES = ["America/New_York", "Asia/Kathmandu"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _in_zone(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_range_and_bucket_edges_ignore_session_zone(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 4, 30, 0, 0),), (datetime(2025, 4, 30, 0, 29, 59),), (datetime(2025, 4, 30, 0, 30),)],
        "time timestamp_ntz",
    )

    def run():
        return _rows(
            df.where(time_between(datetime(2025, 4, 30), datetime(2025, 4, 30, 0, 30))).select(
                "time", bucket_start("time").alias("b")
            )
        )

    expected = [(datetime(2025, 4, 30, 0, 0), datetime(2025, 4, 30, 0, 0)),
                (datetime(2025, 4, 30, 0, 29, 59), datetime(2025, 4, 30, 0, 15))]
    assert run() == expected
    for zone in ZONES:
        assert _in_zone(spark, zone, run) == expected


def test_daylight_saving_gap_keeps_order_and_labels(spark):
    # Made-up events: 02:30 does not exist in New York on 2025-03-09, yet an event log
    # without zones may hold it; it must stay before 03:15 and keep its own label.
    df = spark.createDataFrame(
        [(1, datetime(2025, 3, 9, 2, 30, 12, 345678), "iOS", 1, 20), (1, datetime(2025, 3, 9, 3, 15), "Android", 0, 30)],
        "user_id long, time timestamp_ntz, os string, gender int, age int",
    )

    def run():
        labels = _rows(df.select(epoch_micros("time"), bucket_start("time"), time_label(bucket_start("time")),
                                 minute_label("time")))
        latest = _rows(act.latest_attributes(df))
        return labels, latest

    expected = (
        [(1741487412345678, datetime(2025, 3, 9, 2, 30), "02:30", "2025-03-09 02:30"),
         (1741490100000000, datetime(2025, 3, 9, 3, 15), "03:15", "2025-03-09 03:15")],
        [(1, datetime(2025, 3, 9, 3, 15), "Android", 0, 30)],
    )
    assert run() == expected
    assert _in_zone(spark, "America/New_York", run) == expected


@pytest.mark.parametrize(
    "job",
    [
        lambda s, d: daily.feed_daily_report(s, d),
        lambda s, d: alerts.judged_window(lake.feed_actions(s, d), datetime(2025, 4, 28, 10, 30)),
        lambda s, d: alerts.gap_filled_buckets(s, d, as_of=datetime(2025, 4, 28, 10, 30)),
        lambda s, d: cohort.cohort_slice_report(s, d),
        lambda s, d: cohort.user_latest_attributes(s, d),
        lambda s, d: messages.feed_report_message(s, d),
        lambda s, d: backtest.replay_alert_runs(
            bk.metric_series(bk.feed_bucket_counts(lake.feed_actions(s, d)), bk.FEED_METRICS),
            datetime(2025, 4, 27), datetime(2025, 4, 28, 12),
        ),
    ],
    ids=["feed_daily_report", "judged_alert_window", "gap_filled_buckets", "cohort_slice_report",
         "user_latest_attributes", "feed_report_message", "alert_run_replay"],
)
def test_jobs_ignore_session_zone(spark, lake_tiny, job):
    expected = _rows(job(spark, lake_tiny))
    assert expected
    for zone in ZONES:
        assert _in_zone(spark, zone, lambda: _rows(job(spark, lake_tiny))) == expected


def test_time_filter_stays_a_pushed_literal(spark, lake_tiny):
    feed = lake.feed_actions(spark, lake_tiny).where(time_between(datetime(2025, 4, 30), datetime(2025, 5, 1)))
    plan = feed.select(F.count("*"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(time" in plan and "LessThan(time" in plan

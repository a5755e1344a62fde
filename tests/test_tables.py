"""Stored-table rules: day replacement, failed writes, empty days in a backfill, resuming, the outbox."""

import glob
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pulsekit.plans import runs
from pulsekit.sources import lake, tables

SLICE = "event_date date, dimension string, dimension_value string, views bigint, likes bigint, " \
        "messages_received bigint, messages_sent bigint, users_received bigint, users_sent bigint"


def rows(spark, data):
    return spark.createDataFrame(data, SLICE)


def day_rows(table, spark, day):
    return sorted(tuple(r) for r in tables.read_report_table(spark, table).where(F.col("event_date") == F.lit(day)).collect())


def test_replace_keeps_other_days_and_reruns_change_nothing(spark, scratch):
    table = f"{scratch}/report"
    tables.create_report_table(spark, table)
    d1, d2 = date(2025, 4, 1), date(2025, 4, 2)
    tables.replace_report_days(rows(spark, [(d1, "os", "iOS", 1, 1, 1, 1, 1, 1), (d1, "os", "iOS", 1, 1, 1, 1, 1, 1)]), table)
    tables.replace_report_days(rows(spark, [(d2, "os", "iOS", 2, 2, 2, 2, 2, 2)]), table)
    tables.replace_report_days(rows(spark, [(d2, "os", "Android", 3, 3, 3, 3, 3, 3)]), table)
    tables.replace_report_days(rows(spark, [(d2, "os", "Android", 3, 3, 3, 3, 3, 3)]), table)
    assert len(day_rows(table, spark, d1)) == 2
    assert day_rows(table, spark, d2) == [(d2, "os", "Android", 3, 3, 3, 3, 3, 3)]


def test_measure_out_of_32_bit_range_fails_and_leaves_table(spark, scratch):
    table = f"{scratch}/report"
    tables.create_report_table(spark, table)
    d1 = date(2025, 4, 1)
    tables.replace_report_days(rows(spark, [(d1, "os", "iOS", 1, 1, 1, 1, 1, 1)]), table)
    with pytest.raises(Exception):
        tables.replace_report_days(rows(spark, [(d1, "os", "iOS", 2**31, 1, 1, 1, 1, 1)]), table)
    assert day_rows(table, spark, d1) == [(d1, "os", "iOS", 1, 1, 1, 1, 1, 1)]


def test_backfill_clears_days_without_activity_and_resumes(spark, lake_small, scratch):
    feed, msgs = lake.feed_actions(spark, lake_small), lake.message_actions(spark, lake_small)
    table = f"{scratch}/report"
    tables.create_report_table(spark, table)
    quiet, kept = date(2025, 2, 20), date(2025, 2, 10)
    # Made-up earlier rows: one inside the rebuilt range on a day without events, one outside it.
    tables.replace_report_days(rows(spark, [(quiet, "os", "iOS", 9, 9, 9, 9, 9, 9), (kept, "os", "iOS", 7, 7, 7, 7, 7, 7)]), table)
    first, last = date(2025, 2, 18), date(2025, 3, 6)
    assert runs.backfill_report(spark, feed, msgs, table, first, last, chunk_days=5, max_chunks=2) == 2
    finished = sorted(glob.glob(f"{table}/event_date=2025-02-2*/*.parquet"))
    stamps = {f: os.path.getmtime(f) for f in finished}
    assert runs.backfill_report(spark, feed, msgs, table, first, last, chunk_days=5) == 2
    assert runs.backfill_report(spark, feed, msgs, table, first, last, chunk_days=5) == 0
    assert {f: os.path.getmtime(f) for f in finished if os.path.exists(f)} == stamps
    assert day_rows(table, spark, quiet) == []
    assert day_rows(table, spark, kept) == [(kept, "os", "iOS", 7, 7, 7, 7, 7, 7)]
    in_range = tables.read_report_table(spark, table).where(F.col("event_date").between(first, last))
    assert in_range.select("event_date").distinct().count() == 6
    once = f"{scratch}/report_once"
    runs.backfill_report(spark, feed, msgs, once, first, last, chunk_days=30)
    a = sorted(tuple(r) for r in in_range.collect())
    b = sorted(tuple(r) for r in tables.read_report_table(spark, once).collect())
    assert a == b


def test_outbox_appends_only_new_keys(spark, scratch):
    outbox = f"{scratch}/outbox"
    at = datetime(2025, 5, 1)
    # Made-up notifications for the test.
    held = spark.createDataFrame(
        [("alert", datetime(2025, 4, 30, 23, 45), "views", "old text", at), ("alert", datetime(2025, 4, 30, 23, 45), "views", "old text", at)],
        "report string, period timestamp_ntz, key string, text string, created_at timestamp_ntz",
    )
    held.write.parquet(outbox)
    notes = spark.createDataFrame(
        [("alert", datetime(2025, 4, 30, 23, 45), "views", "new text", at), ("alert", datetime(2025, 4, 30, 23, 45), "likes", "x", at)],
        "report string, period timestamp_ntz, key string, text string, created_at timestamp_ntz",
    )
    assert tables.append_notifications(spark, outbox, notes) == 1
    assert tables.append_notifications(spark, outbox, notes) == 0
    stored = tables.read_outbox(spark, outbox)
    assert stored.count() == 3 and stored.where(F.col("text") == "new text").count() == 0


def test_report_jobs_deliver_their_notifications_once(spark, lake_small, scratch):
    from pulsekit.plans import alerts, daily

    outbox, charts = f"{scratch}/outbox", f"{scratch}/charts"
    for _ in range(2):
        report = daily.feed_daily_report(spark, lake_small, outbox_table=outbox, charts_table=charts)
        daily.app_kpi_comparison(spark, lake_small, outbox_table=outbox)
        daily.new_users_comparison(spark, lake_small, outbox_table=outbox)
        found = alerts.feed_anomaly_alerts(spark, lake_small, outbox_table=outbox, charts_table=f"{scratch}/alert_charts")
    stored = tables.read_outbox(spark, outbox)
    keys = {(r.report, r.key) for r in stored.collect()}
    assert {("feed_daily", "all"), ("app_kpi", "all"), ("new_users", "ads"), ("new_users", "organic")} <= keys
    assert stored.count() == 4 + found.count()
    assert stored.select("report", "period", "key").distinct().count() == stored.count()
    points = spark.read.parquet(charts)
    assert points.count() == 4 * report.count()
    alert_points = spark.read.parquet(f"{scratch}/alert_charts")
    assert alert_points.select("metric").distinct().count() == found.select("metric").distinct().count()
    feed_note = stored.where(F.col("report") == "feed_daily").first().text
    assert "30 April 2025" in feed_note


def test_a_new_backfill_rebuilds_finished_days(spark, lake_small, scratch):
    feed, msgs = lake.feed_actions(spark, lake_small), lake.message_actions(spark, lake_small)
    table, day = f"{scratch}/report", date(2025, 4, 30)

    def views():
        return tables.read_report_table(spark, table).where("dimension = 'os'").agg(F.sum("views")).first()[0]

    assert runs.backfill_report(spark, feed.where("user_id % 2 = 0"), msgs, table, day, day) == 1
    early = views()
    assert runs.backfill_report(spark, feed, msgs, table, day, day) == 0
    assert runs.backfill_report(spark, feed, msgs, table, day, day, name="late-events") == 1
    assert views() > early

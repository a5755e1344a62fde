"""Streaming and incremental jobs: equal to the batch result, across restarts and replays."""

import os
import shutil
from datetime import datetime, timedelta

import pytest

from pulsekit.plans import alerts, cohort, daily
from pulsekit.sources import lake
from pulsekit.streaming import alerts as stream_alerts
from pulsekit.streaming import buckets as stream_buckets
from pulsekit.streaming import incremental
from pulsekit.streaming import users as stream_users
from tests.frames import assert_same_rows, run_sql


def split_in_file_order(spark, lake_dir, table, parts, out_dir):
    """Write ``table`` as ``parts`` files holding consecutive rows in file order; returns the file paths."""
    raw = lake.read_table(spark, lake_dir, table).select("*", "_metadata.row_index")
    ranged = raw.repartitionByRange(parts, "row_index").sortWithinPartitions("row_index").drop("row_index")
    ranged.write.parquet(out_dir)
    files = sorted(f for f in os.listdir(out_dir) if f.endswith(".parquet"))
    return [os.path.join(out_dir, f) for f in files]


def arrive(files, lake_dir, table):
    """Deliver files into the streaming lake's table folder (made-up arrival for the test)."""
    target = os.path.join(lake_dir, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


@pytest.fixture()
def stream_lake(spark, lake_tiny, scratch):
    feed_parts = split_in_file_order(spark, lake_tiny, "feed_actions", 4, f"{scratch}/feed_parts")
    msg_parts = split_in_file_order(spark, lake_tiny, "message_actions", 4, f"{scratch}/msg_parts")
    return {"dir": f"{scratch}/lake", "feed": feed_parts, "messages": msg_parts, "target": f"{scratch}/out"}


def test_feed_bucket_stream_survives_restart(spark, lake_tiny, stream_lake):
    lk, target = stream_lake["dir"], stream_lake["target"]
    arrive(stream_lake["feed"][:2], lk, "feed_actions")
    stream_buckets.feed_bucket_stream(spark, lk, target, max_files=1)
    arrive(stream_lake["feed"][2:], lk, "feed_actions")
    got = stream_buckets.feed_bucket_stream(spark, lk, target, max_files=1)
    assert_same_rows(got, alerts.feed_bucket_metrics(spark, lake_tiny).toPandas())
    again = stream_buckets.feed_bucket_stream(spark, lk, target, max_files=1)
    assert_same_rows(again, alerts.feed_bucket_metrics(spark, lake_tiny).toPandas())


def test_message_and_daily_streams_equal_batch(spark, lake_tiny, stream_lake):
    lk, target = stream_lake["dir"], stream_lake["target"]
    arrive(stream_lake["messages"][:1], lk, "message_actions")
    arrive(stream_lake["feed"][:3], lk, "feed_actions")
    stream_buckets.message_bucket_stream(spark, lk, f"{target}/m", max_files=1)
    stream_buckets.daily_feed_metrics_stream(spark, lk, f"{target}/d", max_files=1)
    arrive(stream_lake["messages"][1:], lk, "message_actions")
    arrive(stream_lake["feed"][3:], lk, "feed_actions")
    m = stream_buckets.message_bucket_stream(spark, lk, f"{target}/m", max_files=1)
    d = stream_buckets.daily_feed_metrics_stream(spark, lk, f"{target}/d", max_files=1)
    assert_same_rows(m, alerts.message_bucket_metrics(spark, lake_tiny).toPandas())
    assert_same_rows(d, daily.daily_feed_metrics(spark, lake_tiny).toPandas())


def test_new_users_stream_moves_users_to_earlier_first_touch(spark, lake_tiny, stream_lake):
    lk, target = stream_lake["dir"], stream_lake["target"]
    # Later files first: the early rows arrive late and must move users to earlier days.
    arrive(stream_lake["feed"][2:], lk, "feed_actions")
    stream_users.new_users_stream(spark, lk, target)
    arrive(stream_lake["feed"][:2], lk, "feed_actions")
    got = stream_users.new_users_stream(spark, lk, target)
    assert_same_rows(got, daily.new_users_by_day_source(spark, lake_tiny).toPandas())


def test_feed_alert_stream_delivers_each_alert_once(spark, lake_tiny, stream_lake):
    lk, target = stream_lake["dir"], stream_lake["target"]
    arrive(stream_lake["feed"][:2], lk, "feed_actions")
    stream_alerts.feed_alert_stream(spark, lk, target, max_files=1)
    arrive(stream_lake["feed"][2:], lk, "feed_actions")
    got = stream_alerts.feed_alert_stream(spark, lk, target, max_files=1)
    assert_same_rows(got, run_sql(lake_tiny, stream_alerts.FEED_ALERT_STREAM_SQL))
    outbox = stream_alerts.read_outbox(spark, target)
    assert outbox.count() == outbox.select("report", "period", "key").distinct().count()
    final_keys = {(r.ts, r.metric) for r in got.collect()}
    delivered = {(r.period, r.key) for r in outbox.collect()}
    assert final_keys <= delivered
    before = outbox.count()
    stream_alerts.feed_alert_stream(spark, lk, target, max_files=1)
    assert stream_alerts.read_outbox(spark, target).count() == before


def test_alerts_wait_until_their_bucket_has_closed(spark, stream_lake):
    lk, target = stream_lake["dir"], stream_lake["target"]
    arrive(stream_lake["feed"], lk, "feed_actions")
    as_of = datetime(2025, 4, 20, 12, 10)

    def keys(until):
        return {(r.ts, r.metric) for r in got.collect() if r.ts + timedelta(minutes=15) <= until}

    got = stream_alerts.feed_alert_stream(spark, lk, target, max_files=1, as_of=as_of)
    assert {(r.period, r.key) for r in stream_alerts.read_outbox(spark, target).collect()} == keys(as_of)
    got = stream_alerts.feed_alert_stream(spark, lk, target, max_files=1, as_of=datetime(2025, 5, 1))
    assert {(r.period, r.key) for r in stream_alerts.read_outbox(spark, target).collect()} == keys(datetime(2025, 5, 1)) > keys(as_of)


def _file_batches(spark, files):
    return [spark.read.parquet(f) for f in files]


def test_first_touch_upsert_equals_history_after_every_batch(spark, stream_lake, scratch):
    table = f"{scratch}/first_touch"
    seen = None
    for batch in _file_batches(spark, stream_lake["feed"]):
        incremental.merge_first_touch(spark, table, batch, buckets=4)
        seen = batch if seen is None else seen.unionByName(batch)
        expected = daily.kpis.user_first_touch(seen).toPandas()
        assert_same_rows(incremental.read_first_touch(spark, table), expected)
    incremental.merge_first_touch(spark, table, batch, buckets=4)
    assert_same_rows(incremental.read_first_touch(spark, table), expected)


def test_sender_tuples_upsert_equals_history_after_every_batch(spark, stream_lake, scratch):
    table = f"{scratch}/tuples"
    seen = None
    for raw in _file_batches(spark, stream_lake["messages"]):
        batch = lake.normalize_messages(raw)
        incremental.merge_sender_tuples(spark, table, batch, buckets=4)
        seen = batch if seen is None else seen.unionByName(batch)
        expected = cohort.act.sender_attribute_tuples(seen).toPandas()
        assert_same_rows(incremental.read_sender_tuples(spark, table), expected)
    incremental.merge_sender_tuples(spark, table, batch, buckets=4)
    assert_same_rows(incremental.read_sender_tuples(spark, table), expected)


def _data_files(table):
    return {os.path.join(d, f) for d, _, files in os.walk(table) for f in files if f.endswith(".parquet")}


def test_user_tables_gain_only_what_a_batch_changes(spark, scratch):
    """Events made up for the test; the number of folders changes on the way."""

    def feed(*values):
        text = ", ".join(f"({u}L, timestamp_ntz'{t}', {s})" for u, t, s in values)
        return spark.sql(f"select * from values {text} as t(user_id, time, source)")

    def first():
        return {(r.user_id, str(r.first_time), r.source) for r in incremental.read_first_touch(spark, table).collect()}

    table = f"{scratch}/first"
    incremental.merge_first_touch(spark, table, feed((1, "2025-04-01", "'ads'")).limit(0))
    assert first() == set()
    history = feed(*((u, "2025-04-02 10:00:00", "'organic'") for u in range(50)))
    incremental.merge_first_touch(spark, table, history, buckets=8)
    before = _data_files(table)
    incremental.merge_first_touch(spark, table, history, buckets=8)
    assert _data_files(table) == before
    late = feed((7, "2025-04-01 09:00:00", "'ads'"), (8, "2025-04-02 10:00:00", "NULL"), (9, "2025-04-03 10:00:00", "'ads'"))
    incremental.merge_first_touch(spark, table, late, buckets=3)
    assert before < _data_files(table) and len(_data_files(table)) <= len(before) + 2
    expected = {(u, "2025-04-02 10:00:00", "organic") for u in range(50) if u not in (7, 8)}
    expected |= {(7, "2025-04-01 09:00:00", "ads"), (8, "2025-04-02 10:00:00", None)}
    assert first() == expected
    incremental.compact_first_touch(spark, table)
    assert first() == expected and not _data_files(table) & before


def test_sender_tuples_are_added_once(spark, scratch):
    table = f"{scratch}/tuples"
    batch = spark.sql("select * from values (1L, 'iOS', 1, NULL), (1L, 'iOS', 1, 30), (1L, 'iOS', 1, 30), (2L, NULL, NULL, NULL) t(user_id, os, gender, age)")
    incremental.merge_sender_tuples(spark, table, batch, buckets=4)
    before = _data_files(table)
    incremental.merge_sender_tuples(spark, table, batch, buckets=2)
    assert _data_files(table) == before
    incremental.compact_sender_tuples(spark, table)
    assert_same_rows(incremental.read_sender_tuples(spark, table), batch.distinct().toPandas())


def test_app_alert_stream_equals_all_time_alerts(spark, lake_tiny, stream_lake):
    lk, target = stream_lake["dir"], stream_lake["target"]
    arrive(stream_lake["feed"], lk, "feed_actions")
    arrive(stream_lake["messages"], lk, "message_actions")
    got = stream_alerts.app_alert_stream(spark, lk, target, max_files=2)
    assert_same_rows(got, run_sql(lake_tiny, stream_alerts.APP_ALERT_STREAM_SQL))


def test_daily_jobs_accept_incrementally_kept_user_tables(spark, lake_small, scratch):
    feed, msgs = lake.feed_actions(spark, lake_small), lake.message_actions(spark, lake_small)
    incremental.merge_first_touch(spark, f"{scratch}/ft", feed, buckets=4)
    incremental.merge_sender_tuples(spark, f"{scratch}/st", msgs, buckets=4)
    with_tables = daily.new_users_comparison(spark, lake_small, outbox_table=f"{scratch}/o1", first_touch_table=f"{scratch}/ft")
    plain = daily.new_users_comparison(spark, lake_small, outbox_table=f"{scratch}/o2")
    assert_same_rows(with_tables, plain.toPandas())
    a = cohort.cohort_slice_report(spark, lake_small, report_table=f"{scratch}/r1", sender_tuples_table=f"{scratch}/st")
    b = cohort.cohort_slice_report(spark, lake_small, report_table=f"{scratch}/r2")
    assert_same_rows(a, b.toPandas())


def test_a_repeated_micro_batch_changes_nothing(spark, lake_tiny, scratch):
    """A batch that is run again after a failure, and events that arrive days late."""
    feed = lake.feed_actions(spark, lake_tiny)
    counters = stream_buckets.feed_counters("ts", stream_buckets.bucket_time(), "users_feed")
    late = feed["user_id"] % 3 == 0
    for epoch, part in ((0, feed.where(~late)), (1, feed.where(late)), (1, feed.where(late)), (2, feed.limit(0))):
        stream_buckets.merge_batch(spark, part, epoch, scratch, counters)
    got = spark.read.parquet(f"{scratch}/table").select("ts", "users_feed", "views", "likes")
    assert_same_rows(got, alerts.bk.feed_bucket_counts(feed).toPandas())


def test_only_changed_days_are_judged_again(spark, stream_lake):
    lk, target = stream_lake["dir"], stream_lake["target"]
    arrive(stream_lake["feed"][:3], lk, "feed_actions")
    stream_alerts.feed_alert_stream(spark, lk, target)
    days = lambda: [d for d in os.listdir(f"{target}/verdicts") if d.startswith("_day")]
    files = lambda d: set(os.listdir(f"{target}/verdicts/{d}"))
    before = {d: files(d) for d in days()}
    # A late event, made up for the test.
    spark.sql("select 1L user_id, 1L post_id, 'like' action, timestamp_ntz'2025-04-15 12:00:00' time, 'iOS' os, 1 gender, 20 age, 'ads' source").coalesce(1).write.mode("append").parquet(f"{lk}/feed_actions.parquet")
    stream_alerts.feed_alert_stream(spark, lk, target)
    changed = {d for d in days() if files(d) != before.get(d)}
    assert changed == {d for d in days() if d >= "_day=2025-04-15"}

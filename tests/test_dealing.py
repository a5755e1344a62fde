"""Large tables are dealt into parts of a bounded size, with the same results. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import activity, dealing, engagement, insights, quality
from pulsekit.streaming import buckets


@pytest.fixture()
def logs(spark):
    person = ["id % 37 AS user_id", "elt(1 + id % 3, 'Android', 'iOS', NULL) AS os", "CAST(id % 2 AS INT) AS gender", "CAST(20 + id % 5 AS INT) AS age"]
    time = "timestamp_ntz'2025-04-01 00:00:00' + make_dt_interval(0, 0, id * 11 % 4000) AS time"
    feed = spark.range(900).selectExpr(*person, time, "elt(1 + id % 2, 'view', 'like') AS action", "'ads' AS source")
    return feed, spark.range(700).selectExpr(*person, time, "id % 29 AS receiver_id")


def check_parts(monkeypatch, capsys, query):
    """``query`` gives the same rows in parts of 20 rows as in Spark's own partitions."""
    whole = sorted(map(repr, query().collect()))
    monkeypatch.setattr(dealing, "ROWS", 20)
    dealt = query()
    capsys.readouterr()
    dealt.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert whole and sorted(map(repr, dealt.collect())) == whole


def test_parts_grow_before_their_number_makes_tasks_sort_their_input(monkeypatch, spark):
    monkeypatch.setattr(dealing, "ROWS", 10)
    monkeypatch.setattr(dealing, "MOST_ROWS", 100)
    cores = spark.sparkContext.defaultParallelism
    most = max(200, cores)
    sizes = [10 * cores, 10 * (cores + 1), 10 * most, 50 * most, 150 * most]
    assert [dealing.parts_for(spark.range(n)) for n in sizes] == [0, cores + 1, most, most, 3 * most // 2]


def test_user_days(monkeypatch, capsys, logs):
    check_parts(monkeypatch, capsys, lambda: activity.user_day_activity(*logs))


def user_shuffles(capsys, frame):
    """The shuffles by user whose number of parts doesn't follow the table's size."""
    capsys.readouterr()
    frame.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "ENSURE_REQUIREMENTS" in line and ("user_id" in line or "uid" in line)]


def test_every_step_of_user_days_is_dealt(monkeypatch, capsys, logs):
    monkeypatch.setattr(dealing, "ROWS", 20)
    assert user_shuffles(capsys, activity.slice_by_dimensions(activity.user_day_activity(*logs))) == []


def test_totals_of_buckets_keep_the_parts_of_their_users(monkeypatch, capsys, logs):
    counters = buckets.app_counters()
    twice = counters.per_user(buckets.app_events(*logs))
    twice = twice.union(twice)  # as if from two micro-batches
    check_parts(monkeypatch, capsys, lambda: counters.totals(dealing.dealt(twice, dealing.parts_for(twice), "ts", "user_id")))
    spread = dealing.dealt(twice.localCheckpoint(), 40, "ts", "user_id")
    assert user_shuffles(capsys, counters.totals(spread)) == []
    users = {r.ts: r.n for r in spread.where("_rows > 0").groupBy("ts").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert {r.ts: r.users_feed for r in counters.totals(spread).collect() if r.users_feed} == users


def test_slices_of_all_days(monkeypatch, capsys, logs):
    check_parts(monkeypatch, capsys, lambda: activity.slice_by_dimensions(activity.user_day_activity(*logs)))


def test_audit_of_slices(monkeypatch, capsys, logs):
    stored = activity.slice_by_dimensions(activity.user_day_activity(logs[0].limit(0), logs[1]))

    def audit():
        right = activity.slice_by_dimensions(activity.user_day_activity(*logs))
        return insights.audit_slices(stored, right, activity.SLICE_MEASURES)

    check_parts(monkeypatch, capsys, audit)


def test_alert_breakdown(monkeypatch, capsys, spark, logs):
    rows = "metric, CAST(ts AS timestamp_ntz) AS ts, is_alert FROM VALUES ('users_feed', '2025-04-01 00:15:00', 0), ('users_feed', '2025-04-01 00:30:00', 1) AS v(metric, ts, is_alert)"
    judged = spark.sql(f"SELECT {rows}")
    check_parts(monkeypatch, capsys, lambda: engagement.alert_breakdown(logs[0], judged))


def test_defects(monkeypatch, capsys, logs):
    check_parts(monkeypatch, capsys, lambda: quality.feed_quality(logs[0].union(logs[0].limit(5))))


def test_bucket_counts_per_user(monkeypatch, capsys, logs):
    counters = buckets.feed_counters("ts", buckets.bucket_time(), "users_feed")
    check_parts(monkeypatch, capsys, lambda: counters.per_user(logs[0]))


def test_app_counts_per_user(monkeypatch, capsys, logs):
    check_parts(monkeypatch, capsys, lambda: buckets.app_counters().per_user(buckets.app_events(*logs)))


def test_streams_pass_events_on_without_holding_them(monkeypatch, capsys, spark, logs):
    monkeypatch.setattr(dealing, "ROWS", 1)
    capsys.readouterr()
    buckets.feed_counters("ts", buckets.bucket_time(), "users_feed").per_user(logs[0]).explain()
    assert f"{max(200, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM" in capsys.readouterr().out

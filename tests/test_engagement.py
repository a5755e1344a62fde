"""Audience reports worked out by hand on events made up for the tests."""

from datetime import date, datetime

from pulsekit.operators import engagement as ops
from pulsekit.operators import kpis

FEED = "user_id long, action string, time timestamp_ntz, os string, gender int, age int, source string"


def at(text):
    return datetime.fromisoformat(text)


def feed(spark, *rows):
    """Events (user, time, source), all of them views."""
    return spark.createDataFrame([(u, "view", at(t), "iOS", 1, 20, s) for u, t, s in rows], FEED)


def sent(spark, *rows):
    return spark.createDataFrame([(u, at(t)) for u, t in rows], "user_id long, time timestamp_ntz")


def result(frame, *columns):
    return {tuple(r) for r in frame.select(*columns).collect()}


def test_a_visit_ends_after_a_pause_of_more_than_thirty_minutes(spark):
    events = feed(spark, (1, "2025-04-01 10:00:00", None), (1, "2025-04-01 11:00:01", None), (2, "2025-04-01 23:50:00", "ads"))
    messages = sent(spark, (1, "2025-04-01 10:30:00"), (2, "2025-04-02 00:20:00"), (2, "1969-12-31 23:59:59"), (2, "1970-01-01 00:00:00"))
    got = result(ops.user_sessions(events, messages), "user_id", "session_start", "session_end", "views", "messages")
    assert got == {
        (1, at("2025-04-01 10:00:00"), at("2025-04-01 10:30:00"), 1, 1),
        (1, at("2025-04-01 11:00:01"), at("2025-04-01 11:00:01"), 1, 0),
        (2, at("2025-04-01 23:50:00"), at("2025-04-02 00:20:00"), 1, 1),
        (2, at("1969-12-31 23:59:59"), at("1970-01-01 00:00:00"), 0, 2),
    }


def test_active_users_leave_the_windows_after_seven_and_twenty_eight_days(spark):
    events = feed(spark, (1, "2025-04-01 23:59:59", None), (2, "2025-04-07 00:00:00", None), (2, "2025-04-08 00:00:00", None), (2, "2025-04-29 12:00:00", None))
    got = result(ops.rolling_active_users(events, sent(spark)).where("product = 'app'"), "date", "dau", "wau", "mau")
    assert got == {(date(2025, 4, 1), 1, 1, 1), (date(2025, 4, 7), 1, 2, 2), (date(2025, 4, 8), 1, 1, 2), (date(2025, 4, 29), 1, 1, 1)}


def test_retention_keeps_users_without_a_source_apart(spark):
    events = feed(spark, (1, "2025-04-01 10:00:00", None), (2, "2025-04-01 10:00:00", "ads"), (2, "2025-04-03 00:00:00", None), (3, "1970-01-01 00:00:00", "ads"))
    messages = sent(spark, (1, "2025-03-31 10:00:00"), (1, "2025-04-02 10:00:00"))
    got = result(ops.user_retention(kpis.user_first_touch(events), events, messages), "start_day", "source", "days_since", "cohort_users", "active_users")
    april, epoch = date(2025, 4, 1), date(1970, 1, 1)
    assert got == {(april, None, 0, 1, 1), (april, None, 1, 1, 1), (april, "ads", 0, 1, 1), (april, "ads", 2, 1, 1), (epoch, "ads", 0, 1, 1)}


def test_weeks_start_on_monday(spark):
    """1: Sunday, then Monday; 2: back after a week away. 2025-04-07 is a Monday."""
    events = feed(
        spark, (1, "2025-04-06 23:59:59", None), (1, "2025-04-07 00:00:00", None), (2, "2025-04-01 10:00:00", None), (2, "2025-04-14 10:00:00", None)
    )
    got = result(ops.weekly_user_flow(events), "week_start", "active_users", "new_users", "retained_users", "returned_users", "lost_users")
    assert got == {(date(2025, 3, 31), 2, 2, 0, 0, 0), (date(2025, 4, 7), 1, 0, 1, 0, 1), (date(2025, 4, 14), 1, 0, 0, 1, 1)}


def test_breakdown_compares_an_alert_with_the_bucket_before_it(spark):
    """The bucket before lies on the day before; users without a source are a group of their own."""
    events = feed(
        spark, (1, "2025-04-01 23:45:00", "ads"), (1, "2025-04-02 00:00:00", "ads"), (2, "2025-04-02 00:14:59", None),
        (3, "2025-04-02 00:15:00", "ads"), (4, "2025-04-01 23:44:59", "ads"),
    )
    judged = spark.createDataFrame(
        [("views", at(t), a) for t, a in (("2025-04-01 23:30:00", 0), ("2025-04-01 23:45:00", 0), ("2025-04-02 00:00:00", 1), ("2025-04-02 00:15:00", 0))],
        "metric string, ts timestamp_ntz, is_alert int",
    )
    got = result(ops.alert_breakdown(events, judged).where("dimension = 'source'"), "ts", "dimension_value", "value", "previous", "change")
    assert got == {(at("2025-04-02 00:00:00"), "ads", 1, 1, 0), (at("2025-04-02 00:00:00"), None, 1, 0, 1)}

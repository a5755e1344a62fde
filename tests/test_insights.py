"""Reports beyond the daily ones: against their SQL, by hand-worked cases on rows made up for the test, and by later events."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import insights as ops
from pulsekit.plans import insights
from pulsekit.sources import lake
from tests.frames import assert_same_rows, run_sql

CASES = {
    "top posts": (insights.top_posts_daily, insights.TOP_POSTS_DAILY_SQL),
    "replies": (insights.message_replies, insights.MESSAGE_REPLIES_SQL),
    "audit": (insights.cohort_report_audit, insights.COHORT_REPORT_AUDIT_SQL),
    "activation": (insights.new_user_activation, insights.NEW_USER_ACTIVATION_SQL),
}


@pytest.mark.parametrize("table", ["lake_small", "lake_odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, name, table):
    job, sql = CASES[name]
    folder = request.getfixturevalue(table)
    assert_same_rows(job(spark, folder), run_sql(folder, sql))


def rows(spark, kind, *values):
    text = ", ".join(f"({u}, {o}, {a!r}, timestamp_ntz'{t}', {s!r})" for u, o, a, t, s in values)
    columns = {"feed": "user_id, post_id, action, time, source", "messages": "user_id, receiver_id, action, time, source"}[kind]
    return spark.sql(f"select * from values {text} as t({columns})").withColumn("user_id", F.col("user_id").cast("long"))


def test_replies_at_the_same_moment_do_not_answer(spark):
    sent = rows(spark, "messages", (1, 2, "", "2025-04-01 23:59:59", ""), (2, 1, "", "2025-04-01 23:59:59", ""), (1, 2, "", "2025-04-02 00:00:01", ""), (3, 3, "", "2025-04-02 01:00:00", ""))
    got = ops.message_replies(sent).orderBy("date").collect()
    assert [tuple(r[1:]) for r in got] == [(2, 1, 0.5, 2.0), (1, 0, 0.0, None)]


def test_trial_ends_after_exactly_seven_days(spark):
    feed = rows(spark, "feed", (1, 1, "view", "2025-04-01 10:00:00", "ads"), (1, 1, "like", "2025-04-08 10:00:00", "ads"), (2, 1, "like", "2025-04-01 10:00:00", "ads"), (2, 1, "view", "2025-04-08 09:59:59", "ads"))
    sent = rows(spark, "messages", (1, 2, "", "2025-04-01 10:00:00", ""), (2, 1, "", "2025-04-01 09:00:00", ""), (2, 1, "", "2025-04-08 10:00:00", ""))
    assert tuple(ops.new_user_activation(feed, sent).first())[2:] == (2, 2, 1, 1, 0)


@pytest.mark.parametrize(("t", "freedom", "p"), [(0, 5, 1), (1, 1, 0.5), (2.570582, 5, 0.05), (1.959964, 1e9, 0.05), (-12.7062, 1, 0.05), (3.0, 30, 0.005388), (500, 1e6, 0)])
def test_student_t(t, freedom, p):
    assert ops.chance_of(t, freedom) == pytest.approx(p, abs=2e-6)


def test_sources_with_one_user_are_not_tested(spark, lake_small):
    feed = rows(spark, "feed", (1, 1, "view", "2025-04-30 10:00:00", "ads"), (2, 1, "view", "2025-04-30 10:00:00", "organic"), (3, 1, "like", "2025-04-24 00:00:00", "organic"), (4, 1, "like", "2025-04-23 23:00:00", "ads"))
    none = rows(spark, "messages", (9, 1, "", "2025-04-30 10:00:00", ""))
    got = {r.metric: tuple(r[1:]) for r in ops.compare_sources(feed, none, datetime(2025, 5, 1)).collect()}
    assert got == {"views": (1, 2, 1.0, 0.5, None, None), "likes": (1, 2, 0.0, 0.5, None, None), "messages": (1, 2, 0.0, 0.0, None, None), "ctr": (1, 1, 0.0, 0.0, None, None)}
    real = {r.metric: r for r in insights.ads_vs_organic_test(spark, lake_small).collect()}
    assert len(real) == 4 and all(0 <= r.p_value <= 1 for r in real.values())


def test_churn_risk_tells_who_stays_away(spark, lake_small):
    as_of = datetime(2025, 4, 24)
    risk = {r.user_id: r.churn_risk for r in insights.churn_risk(spark, lake_small).collect()}
    events = lake.feed_actions(spark, lake_small).select("user_id", "time").union(lake.message_actions(spark, lake_small).select("user_id", "time"))
    active = lambda a, b: {r.user_id for r in events.where(F.col("time").between(F.lit(a).cast("timestamp_ntz"), F.lit(b).cast("timestamp_ntz"))).distinct().collect()}
    assert risk.keys() == active("2025-03-27 00:00:00", "2025-04-23 23:59:59.999999")
    back = active("2025-04-24 00:00:00", "2025-04-30 23:59:59.999999")
    away, stayed = [x for u, x in risk.items() if u not in back], [x for u, x in risk.items() if u in back]
    better = sum((a > b) + (a == b) / 2 for a in away for b in stayed) / (len(away) * len(stayed))
    assert better >= 0.85
    share = len(away) / len(risk)
    assert share / 2 <= sum(risk.values()) / len(risk) <= 2 * share
    past = lake.feed_actions(spark, lake_small).where(F.col("time") < F.lit(as_of)), lake.message_actions(spark, lake_small).where(F.col("time") < F.lit(as_of))
    assert {r.user_id: r.churn_risk for r in ops.churn_risk(*past, as_of).collect()} == pytest.approx(risk)

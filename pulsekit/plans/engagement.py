"""Audience jobs: rolling active users, retention, visits, weekly flows and what lies behind an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators import engagement, kpis
from pulsekit.plans import alerts
from pulsekit.sources import lake


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.rolling_active_users(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = lake.feed_actions(spark, data_dir)
    return engagement.user_retention(kpis.user_first_touch(feed), feed, lake.message_actions(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return engagement.user_sessions(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir), gap_minutes)


def weekly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.weekly_user_flow(lake.feed_actions(spark, data_dir))


def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attributes behind every feed alert of the log."""
    return engagement.alert_breakdown(lake.feed_actions(spark, data_dir), alerts.iqr_bands(spark, data_dir))


# Reference SQL (DuckDB dialect) over the raw tables.

ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (
    SELECT 'feed' AS product, user_id, CAST(time AS DATE) AS date FROM feed_actions WHERE time IS NOT NULL
    UNION SELECT 'messenger', user_id, CAST(time AS DATE) FROM message_actions WHERE time IS NOT NULL),
b AS (SELECT * FROM a UNION SELECT 'app', user_id, date FROM a)
SELECT d.date, d.product, count(DISTINCT b.user_id) FILTER (WHERE b.date = d.date) AS dau,
       count(DISTINCT b.user_id) FILTER (WHERE b.date > d.date - 7) AS wau, count(DISTINCT b.user_id) AS mau,
       count(DISTINCT b.user_id) FILTER (WHERE b.date = d.date) / count(DISTINCT b.user_id) AS stickiness
FROM (SELECT DISTINCT date, product FROM b) d JOIN b ON b.product = d.product AND b.date BETWEEN d.date - 27 AND d.date
GROUP BY ALL
"""

USER_RETENTION_SQL = """
WITH f AS (
    SELECT user_id, CAST(time AS DATE) AS start_day, source FROM feed_actions WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1),
a AS (
    SELECT user_id, CAST(time AS DATE) AS date FROM feed_actions WHERE time IS NOT NULL
    UNION SELECT user_id, CAST(time AS DATE) FROM message_actions WHERE time IS NOT NULL),
c AS (SELECT start_day, source, count(*) AS cohort_users FROM f GROUP BY ALL),
r AS (SELECT start_day, source, date - start_day AS days_since, count(*) AS active_users FROM f JOIN a USING (user_id) WHERE date >= start_day GROUP BY ALL)
SELECT r.*, cohort_users, active_users / cohort_users AS retention
FROM r JOIN c ON r.start_day = c.start_day AND r.source IS NOT DISTINCT FROM c.source
"""

USER_SESSIONS_SQL = """
WITH e AS (
    SELECT user_id, time, action, 0 AS message FROM feed_actions WHERE time IS NOT NULL
    UNION ALL SELECT user_id, time, NULL, 1 FROM message_actions WHERE time IS NOT NULL),
g AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= INTERVAL 30 MINUTE, false) AS goes_on FROM e),
s AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM g)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes, CAST(sum(message) AS BIGINT) AS messages
FROM s GROUP BY user_id, visit
"""

WEEKLY_USER_FLOW_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week FROM feed_actions WHERE time IS NOT NULL),
k AS (SELECT week, user_id, min(week) OVER (PARTITION BY user_id) AS first_week, (user_id, week - 7) IN (SELECT (user_id, week) FROM w) AS stayed FROM w),
l AS (SELECT week + 7 AS week, count(*) AS lost FROM w WHERE (user_id, week + 7) NOT IN (SELECT (user_id, week) FROM w) GROUP BY 1)
SELECT k.week AS week_start, count(*) AS active_users, count(*) FILTER (WHERE week = first_week) AS new_users,
       count(*) FILTER (WHERE stayed) AS retained_users, count(*) FILTER (WHERE week > first_week AND NOT stayed) AS returned_users,
       coalesce(any_value(lost), 0) AS lost_users
FROM k LEFT JOIN l USING (week) GROUP BY k.week
"""

ALERT_BREAKDOWN_SQL = """
WITH bands AS (""" + alerts.IQR_BANDS_SQL + """),
a AS (SELECT * FROM (SELECT metric, ts, is_alert, lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS before FROM bands) WHERE is_alert = 1),
e AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS b, * FROM feed_actions WHERE time IS NOT NULL),
d AS (
    SELECT b, user_id, action, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value FROM e
    UNION ALL SELECT b, user_id, action, 'os', os FROM e
    UNION ALL SELECT b, user_id, action, 'age', CAST(age AS VARCHAR) FROM e
    UNION ALL SELECT b, user_id, action, 'source', source FROM e),
m AS (
    SELECT metric, ts, dimension, dimension_value,
           CASE metric WHEN 'users_feed' THEN count(DISTINCT user_id) FILTER (WHERE b = ts)
                WHEN 'views' THEN count(*) FILTER (WHERE b = ts AND action = 'view') ELSE count(*) FILTER (WHERE b = ts AND action = 'like') END AS value,
           CASE metric WHEN 'users_feed' THEN count(DISTINCT user_id) FILTER (WHERE b = before)
                WHEN 'views' THEN count(*) FILTER (WHERE b = before AND action = 'view') ELSE count(*) FILTER (WHERE b = before AND action = 'like') END AS previous
    FROM a JOIN d ON d.b IN (a.ts, a.before) GROUP BY metric, ts, before, dimension, dimension_value)
SELECT *, value - previous AS change FROM m
"""

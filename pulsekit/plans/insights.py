"""Jobs for questions beyond the daily reports, and the audit of the stored slice report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators import insights
from pulsekit.plans import cohort
from pulsekit.sources import lake, schemas


def top_posts_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The feed's content report: the posts that reached the most people on each day."""
    return insights.top_posts(lake.feed_actions(spark, data_dir), k)


def message_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages of each day get an answer, and how fast."""
    return insights.message_replies(lake.message_actions(spark, data_dir))


def cohort_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is missing, loaded twice or wrong in the stored slice report, to decide which days to rebuild."""
    return insights.audit_slices(lake.cohort_slices(spark, data_dir), cohort.cohort_slices_all_days(spark, data_dir), schemas.SLICE_MEASURES)


def new_user_activation(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Where newcomers drop off in their first days, by acquisition source."""
    return insights.new_user_activation(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir), days)


def ads_vs_organic_test(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 5, 1)) -> DataFrame:
    """Whether users won by ads used the app differently last week, or whether chance explains the difference."""
    return insights.compare_sources(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir), as_of)


def churn_risk(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 4, 24)) -> DataFrame:
    """Recently active users with their risk of staying away for a week, to win them back in time."""
    return insights.churn_risk(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir), as_of)


# Reference SQL (DuckDB dialect) over the raw tables.

TOP_POSTS_DAILY_SQL = """
WITH p AS (
    SELECT CAST(time AS DATE) AS date, post_id, count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions WHERE time IS NOT NULL AND post_id IS NOT NULL GROUP BY 1, 2)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY viewers DESC, post_id) AS rank, post_id, viewers, views, likes, likes / views AS ctr
FROM p WHERE viewers > 0 QUALIFY rank <= 10
"""

MESSAGE_REPLIES_SQL = """
WITH m AS (SELECT user_id AS a, reciever_id AS b, time FROM message_actions WHERE time IS NOT NULL AND reciever_id IS NOT NULL AND user_id != reciever_id),
r AS (SELECT m.time, (SELECT min(x.time) FROM m AS x WHERE x.a = m.b AND x.b = m.a AND x.time > m.time) AS answer FROM m)
SELECT CAST(time AS DATE) AS date, count(*) AS messages, count(answer) AS answered, count(answer) / count(*) AS reply_rate,
       median((epoch_us(answer) - epoch_us(time)) / 1e6) AS median_reply_seconds
FROM r GROUP BY 1
"""

COHORT_REPORT_AUDIT_SQL = "WITH right_rows AS (" + cohort.COHORT_SLICES_ALL_DAYS_SQL + """),
slices AS (SELECT event_date, dimension, dimension_value FROM cohort_slices UNION SELECT event_date, dimension, dimension_value FROM right_rows),
judged AS (
    SELECT s.event_date,
        (SELECT count(*) FROM cohort_slices c WHERE c.event_date = s.event_date AND c.dimension = s.dimension AND c.dimension_value = s.dimension_value) AS n,
        (SELECT count(*) FROM right_rows r WHERE r.event_date = s.event_date AND r.dimension = s.dimension AND r.dimension_value = s.dimension_value) AS known,
        (SELECT count(*) FROM cohort_slices c JOIN right_rows r USING (event_date, dimension, dimension_value)
         WHERE c.event_date = s.event_date AND c.dimension = s.dimension AND c.dimension_value = s.dimension_value
         AND (c.views, c.likes, c.messages_received, c.messages_sent, c.users_received, c.users_sent)
             IS DISTINCT FROM (r.views, r.likes, r.messages_received, r.messages_sent, r.users_received, r.users_sent)) AS wrong
    FROM slices s)
SELECT event_date, CAST(sum(n) AS BIGINT) AS stored_rows, CAST(sum(greatest(n - 1, 0)) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n = 0) AS missing_slices,
       count(*) FILTER (WHERE known = 0) AS extra_slices, count(*) FILTER (WHERE wrong > 0) AS wrong_slices,
       repeated_rows + missing_slices + extra_slices + wrong_slices > 0 AS needs_rebuild
FROM judged GROUP BY 1
"""

NEW_USER_ACTIVATION_SQL = """
WITH f AS (
    SELECT user_id, time AS first_time, source FROM feed_actions WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1),
u AS (
    SELECT CAST(first_time AS DATE) AS start_day, source,
        EXISTS (SELECT 1 FROM feed_actions e WHERE e.user_id = f.user_id AND action = 'view' AND time >= first_time AND time < first_time + INTERVAL 168 HOURS) AS viewed,
        EXISTS (SELECT 1 FROM feed_actions e WHERE e.user_id = f.user_id AND action = 'like' AND time >= first_time AND time < first_time + INTERVAL 168 HOURS) AS liked,
        EXISTS (SELECT 1 FROM message_actions e WHERE e.user_id = f.user_id AND time >= first_time AND time < first_time + INTERVAL 168 HOURS) AS messaged
    FROM f)
SELECT start_day, source, count(*) AS new_users, count(*) FILTER (WHERE viewed) AS viewed, count(*) FILTER (WHERE liked) AS liked,
       count(*) FILTER (WHERE messaged) AS messaged, count(*) FILTER (WHERE viewed AND liked AND messaged) AS activated
FROM u GROUP BY ALL
"""

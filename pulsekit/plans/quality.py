"""Validation report of the raw logs and the approximate dashboard counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators import approx, quality
from pulsekit.sources import lake, schemas


def input_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each known defect in both raw logs (zero counts listed too)."""
    feed = lake.conform(lake.read_table(spark, data_dir, "feed_actions"), schemas.FEED_ACTIONS)
    messages = lake.conform(lake.read_table(spark, data_dir, "message_actions"), schemas.MESSAGE_ACTIONS_RAW)
    return quality.feed_quality(feed).unionByName(quality.message_quality(messages))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(lake.feed_actions(spark, data_dir))


def approx_bucket_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_bucket_users(lake.feed_actions(spark, data_dir))


# Reference SQL (DuckDB dialect) over the raw tables.

INPUT_QUALITY_SUMMARY_SQL = """
WITH f AS (
    SELECT count(*) FILTER (WHERE time IS NULL) AS null_time,
           count(*) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')) AS unknown_action,
           count(*) FILTER (WHERE os IS NULL) AS null_os,
           count(*) FILTER (WHERE gender IS NULL) AS null_gender,
           count(*) FILTER (WHERE age IS NULL) AS null_age,
           count(*) FILTER (WHERE source IS NULL) AS null_source,
           count(*) FILTER (WHERE os IS NOT NULL AND os NOT IN ('Android', 'iOS')) AS nonstandard_os,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS repeated_row
    FROM feed_actions),
m AS (
    SELECT count(*) FILTER (WHERE time IS NULL) AS null_time,
           count(*) FILTER (WHERE reciever_id IS NULL) AS null_receiver,
           count(*) FILTER (WHERE reciever_id = user_id) AS self_message,
           count(*) FILTER (WHERE os IS NULL) AS null_os,
           count(*) FILTER (WHERE gender IS NULL) AS null_gender,
           count(*) FILTER (WHERE age IS NULL) AS null_age,
           count(*) FILTER (WHERE os IS NOT NULL AND os NOT IN ('Android', 'iOS')) AS nonstandard_os,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS repeated_row
    FROM message_actions)
SELECT 'feed_actions' AS table_name, check_name, CAST(row_count AS BIGINT) AS row_count
FROM (UNPIVOT f ON COLUMNS(*) INTO NAME check_name VALUE row_count)
UNION ALL
SELECT 'message_actions', check_name, CAST(row_count AS BIGINT)
FROM (UNPIVOT m ON COLUMNS(*) INTO NAME check_name VALUE row_count)
"""

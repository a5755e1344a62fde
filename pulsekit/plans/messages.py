"""Notification jobs: the texts of the daily reports and alerts as outbox rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pulsekit import DEFAULT_AS_OF
from pulsekit.functions.time import report_day
from pulsekit.operators import kpis
from pulsekit.operators.notes import alert_notes, feed_report_note, kpi_report_note, new_users_notes
from pulsekit.plans import alerts, daily
from pulsekit.sources import lake


def daily_new_users(feed: DataFrame, as_of: datetime) -> DataFrame:
    return kpis.new_users_comparison(daily.new_user_counts(feed), report_day(as_of))


def report_notes(feed_report: DataFrame, comparison: DataFrame, new_users: DataFrame, day: date) -> DataFrame:
    """The four notifications of the reports of ``day``: feed summary, KPI summary and one per source."""
    return (
        feed_report_note(feed_report, day)
        .unionByName(kpi_report_note(comparison, day))
        .unionByName(new_users_notes(new_users, day))
    )


def daily_notes(feed: DataFrame, messages: DataFrame, as_of: datetime) -> DataFrame:
    """The daily run's notifications, from the logs."""
    reports = daily.feed_report_rows(feed, as_of), daily.comparison_kpis(feed, messages, as_of), daily_new_users(feed, as_of)
    return report_notes(*reports, report_day(as_of))


def feed_report_message(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    feed = lake.feed_actions(spark, data_dir)
    return feed_report_note(daily.feed_report_rows(feed, as_of), report_day(as_of))


def kpi_report_message(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    feed, msgs = lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir)
    return kpi_report_note(daily.comparison_kpis(feed, msgs, as_of), report_day(as_of))


def new_users_message(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return new_users_notes(daily_new_users(lake.feed_actions(spark, data_dir), as_of), report_day(as_of))


def alert_message(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return alert_notes(alerts.anomaly_alerts(alerts.window_series(lake.feed_actions(spark, data_dir), as_of)))

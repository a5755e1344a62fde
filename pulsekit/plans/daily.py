"""Daily KPI jobs: the feed report, the app KPI comparison and new users by source.

Periods are looked up by date, never by row position, so a missing day yields
NULL values instead of silently comparing against another day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit import DEFAULT_AS_OF
from pulsekit.functions.time import day_start, on_days, report_day, time_between
from pulsekit.operators import kpis
from pulsekit.operators.notes import feed_report_note, kpi_report_note, new_users_notes
from pulsekit.sources import lake, tables
from pulsekit.streaming import incremental

FEED_CHART_METRICS = ["views", "likes", "ctr", "dau"]


def feed_report_rows(feed: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """DAU, likes, views and CTR for each of the ``days`` days up to the report day."""
    day = report_day(as_of)
    start = day_start(day - timedelta(days=days - 1))
    end = day_start(day) + timedelta(days=1)
    return kpis.daily_feed_metrics(feed.where(time_between(start, end)))


def feed_daily_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, outbox_table: str | None = None,
    charts_table: str | None = None,
) -> DataFrame:
    """Daily job: the seven-day feed table, its notification for the report day and its chart series.

    The notification goes to ``outbox_table`` (once per day) and the chart
    points to ``charts_table`` (replacing the day's earlier points); both
    default to new tables under the session's checkpoint folder.
    """
    day = report_day(as_of)
    rows = feed_report_rows(lake.feed_actions(spark, data_dir), as_of).checkpoint(eager=True)
    tables.deliver(spark, outbox_table or tables.new_table_path(spark, "notify_outbox"), feed_report_note(rows, day), as_of)
    tables.store_run_rows(feed_chart_points(rows), charts_table or tables.new_table_path(spark, "feed_charts"), "report_day", day)
    return rows


def feed_chart_points(report: DataFrame, metrics=FEED_CHART_METRICS) -> DataFrame:
    """The feed report's chart series in long form: one row per ``(date, metric)``."""
    return (
        report.select("date", *[F.col(m).cast("double").alias(m) for m in metrics])
        .unpivot("date", list(metrics), "metric", "value")
        .select("date", "metric", "value")
    )


def feed_chart_series(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feed_chart_points(feed_report_rows(lake.feed_actions(spark, data_dir), as_of))


def comparison_kpis(feed: DataFrame, messages: DataFrame, as_of: datetime, week: int = 7, month: int = 28) -> DataFrame:
    """The report day's KPIs against ``week`` and ``month`` days earlier (five rows).

    Only the three compared days are read: the day predicate is an OR of
    time ranges, which Parquet pushes down.
    """
    day = report_day(as_of)
    days = [day, day - timedelta(days=week), day - timedelta(days=month)]
    daily = kpis.daily_app_kpis(feed.where(on_days(days)), messages.where(on_days(days)))
    return kpis.kpi_comparison(daily, day, week, month)


def app_kpi_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, outbox_table: str | None = None
) -> DataFrame:
    """Daily job: the five KPIs of the report day with their changes, and their notification."""
    rows = comparison_kpis(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir), as_of)
    rows = rows.checkpoint(eager=True)
    notes = kpi_report_note(rows, report_day(as_of))
    tables.deliver(spark, outbox_table or tables.new_table_path(spark, "notify_outbox"), notes, as_of)
    return rows


def new_user_counts(feed: DataFrame) -> DataFrame:
    return kpis.new_users_by_day_source(kpis.user_first_touch(feed))


def new_users_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, outbox_table: str | None = None,
    first_touch_table: str | None = None,
) -> DataFrame:
    """Daily job: new users per source on the report day with their changes, and one notification per source.

    First touches come from all feed history, or from ``first_touch_table``
    when one is maintained incrementally.
    """
    day = report_day(as_of)
    if first_touch_table:
        counts = kpis.new_users_by_day_source(incremental.read_first_touch(spark, first_touch_table))
    else:
        counts = new_user_counts(lake.feed_actions(spark, data_dir))
    rows = kpis.new_users_comparison(counts, day).checkpoint(eager=True)
    tables.deliver(spark, outbox_table or tables.new_table_path(spark, "notify_outbox"), new_users_notes(rows, day), as_of)
    return rows


def new_users_days_ago(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return kpis.new_users_days_ago(new_user_counts(lake.feed_actions(spark, data_dir)), report_day(as_of))


def daily_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_feed_metrics(lake.feed_actions(spark, data_dir))


def daily_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_message_counts(lake.message_actions(spark, data_dir))


def daily_messenger_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_messenger_users(lake.message_actions(spark, data_dir))


def daily_app_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_app_kpis(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir))


def kpi_period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_period_over_period(daily_app_kpis(spark, data_dir))


def user_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.user_first_touch(lake.feed_actions(spark, data_dir))


def new_users_by_day_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_user_counts(lake.feed_actions(spark, data_dir))


def new_users_period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.new_users_period_over_period(new_user_counts(lake.feed_actions(spark, data_dir)))


# Reference SQL (DuckDB dialect) over the raw tables, for the default run time 2025-05-01 00:00:00.

DAILY_FEED_METRICS_SQL = """
SELECT CAST(time AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes, CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions WHERE time IS NOT NULL GROUP BY 1
"""

FEED_DAILY_REPORT_SQL = (
    "SELECT * FROM (" + DAILY_FEED_METRICS_SQL + ") WHERE date BETWEEN DATE '2025-04-24' AND DATE '2025-04-30'"
)

FEED_CHART_SERIES_SQL = """
WITH r AS (""" + FEED_DAILY_REPORT_SQL + """)
SELECT date, 'views' AS metric, CAST(views AS DOUBLE) AS value FROM r
UNION ALL SELECT date, 'likes', CAST(likes AS DOUBLE) FROM r
UNION ALL SELECT date, 'ctr', ctr FROM r
UNION ALL SELECT date, 'dau', CAST(dau AS DOUBLE) FROM r
"""

DAILY_MESSAGE_COUNTS_SQL = """
SELECT CAST(time AS DATE) AS date, CAST(count(*) AS BIGINT) AS messages
FROM message_actions WHERE time IS NOT NULL GROUP BY 1
"""

DAILY_MESSENGER_USERS_SQL = """
SELECT CAST(time AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS messenger_users
FROM message_actions WHERE time IS NOT NULL GROUP BY 1
"""

DAILY_APP_KPIS_SQL = """
SELECT f.date, f.dau, f.views, f.likes, f.ctr, m.messages
FROM (""" + DAILY_FEED_METRICS_SQL + """) f JOIN (""" + DAILY_MESSAGE_COUNTS_SQL + """) m ON f.date = m.date
"""

_KPI_LONG = """
k AS (""" + DAILY_APP_KPIS_SQL + """),
kl AS (
    SELECT date, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM k
    UNION ALL SELECT date, 'views', CAST(views AS DOUBLE) FROM k
    UNION ALL SELECT date, 'likes', CAST(likes AS DOUBLE) FROM k
    UNION ALL SELECT date, 'ctr', ctr FROM k
    UNION ALL SELECT date, 'messages', CAST(messages AS DOUBLE) FROM k)
"""

KPI_PERIOD_OVER_PERIOD_SQL = "WITH " + _KPI_LONG + """
SELECT c.date, c.metric, round_even(c.value * 100, 0) / 100 AS value,
       round_even((c.value - w.value) / nullif(w.value, 0) * 100 * 100, 0) / 100 AS pct_vs_week,
       round_even((c.value - m.value) / nullif(m.value, 0) * 100 * 100, 0) / 100 AS pct_vs_month
FROM kl c
LEFT JOIN kl w ON w.metric = c.metric AND w.date = c.date - 7
LEFT JOIN kl m ON m.metric = c.metric AND m.date = c.date - 28
"""

APP_KPI_COMPARISON_SQL = "WITH " + _KPI_LONG + """,
metrics AS (SELECT * FROM (VALUES ('dau'), ('views'), ('likes'), ('ctr'), ('messages')) v(metric))
SELECT DATE '2025-04-30' AS date, metrics.metric, round_even(c.value * 100, 0) / 100 AS value,
       round_even((c.value - w.value) / nullif(w.value, 0) * 100 * 100, 0) / 100 AS pct_vs_week,
       round_even((c.value - m.value) / nullif(m.value, 0) * 100 * 100, 0) / 100 AS pct_vs_month
FROM metrics
LEFT JOIN kl c ON c.metric = metrics.metric AND c.date = DATE '2025-04-30'
LEFT JOIN kl w ON w.metric = metrics.metric AND w.date = DATE '2025-04-23'
LEFT JOIN kl m ON m.metric = metrics.metric AND m.date = DATE '2025-04-02'
"""

USER_FIRST_TOUCH_SQL = """
SELECT user_id, time AS first_time, CAST(time AS DATE) AS start_day, source FROM (
    SELECT user_id, time, source,
           row_number() OVER (PARTITION BY user_id ORDER BY time ASC, source ASC NULLS FIRST) AS rn
    FROM feed_actions WHERE time IS NOT NULL)
WHERE rn = 1
"""

NEW_USERS_BY_DAY_SOURCE_SQL = """
SELECT start_day, source, CAST(count(*) AS BIGINT) AS new_users FROM (""" + USER_FIRST_TOUCH_SQL + """) GROUP BY ALL
"""

_NEW_USERS = "c AS (" + NEW_USERS_BY_DAY_SOURCE_SQL + "), src AS (SELECT * FROM (VALUES ('ads'), ('organic')) v(source))"

NEW_USERS_COMPARISON_SQL = "WITH " + _NEW_USERS + """
SELECT DATE '2025-04-30' AS date, src.source, coalesce(c0.new_users, 0) AS new_users,
       round_even(CAST(coalesce(c0.new_users, 0) - c6.new_users AS DOUBLE) / nullif(c6.new_users, 0) * 100 * 100, 0) / 100 AS pct_vs_week,
       round_even(CAST(coalesce(c0.new_users, 0) - c27.new_users AS DOUBLE) / nullif(c27.new_users, 0) * 100 * 100, 0) / 100 AS pct_vs_month
FROM src
LEFT JOIN c c0 ON c0.source = src.source AND c0.start_day = DATE '2025-04-30'
LEFT JOIN c c6 ON c6.source = src.source AND c6.start_day = DATE '2025-04-24'
LEFT JOIN c c27 ON c27.source = src.source AND c27.start_day = DATE '2025-04-03'
"""

NEW_USERS_PERIOD_OVER_PERIOD_SQL = "WITH " + _NEW_USERS + """,
grid AS (SELECT d.start_day AS date, src.source FROM (SELECT DISTINCT start_day FROM c) d CROSS JOIN src),
n AS (SELECT g.date, g.source, coalesce(c.new_users, 0) AS n FROM grid g
      LEFT JOIN c ON c.start_day = g.date AND c.source = g.source)
SELECT n.date, n.source, CAST(n.n AS BIGINT) AS new_users,
       round_even(CAST(n.n - w.new_users AS DOUBLE) / nullif(w.new_users, 0) * 100 * 100, 0) / 100 AS pct_vs_week,
       round_even(CAST(n.n - m.new_users AS DOUBLE) / nullif(m.new_users, 0) * 100 * 100, 0) / 100 AS pct_vs_month
FROM n
LEFT JOIN c w ON w.source = n.source AND w.start_day = n.date - 6
LEFT JOIN c m ON m.source = n.source AND m.start_day = n.date - 27
"""

NEW_USERS_DAYS_AGO_SQL = "WITH " + _NEW_USERS + """,
r AS (SELECT * FROM c WHERE start_day IN (DATE '2025-04-30', DATE '2025-04-24', DATE '2025-04-03')
      AND source IN ('ads', 'organic'))
SELECT start_day, source, new_users,
       CAST(date_diff('day', start_day, (SELECT max(start_day) FROM r)) + 1 AS INTEGER) AS days_ago
FROM r
"""

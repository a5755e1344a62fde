"""Fifteen-minute anomaly jobs: bucket tables, detector bands and the alert run.

The alert run takes the buckets from midnight of the day before ``as_of`` up
to the open bucket, builds one series per metric and flags each metric whose
last bucket falls outside its interquartile band.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


from pulsekit import DEFAULT_AS_OF
from pulsekit.operators import buckets as bk
from pulsekit.operators import detectors as det
from pulsekit.operators.notes import alert_notes
from pulsekit.sources import lake, tables


def feed_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.feed_bucket_metrics(lake.feed_actions(spark, data_dir))


def message_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.message_bucket_metrics(lake.message_actions(spark, data_dir))


def app_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.app_bucket_metrics(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir))


def feed_series(feed: DataFrame) -> DataFrame:
    return bk.metric_series(bk.feed_bucket_counts(feed), bk.FEED_METRICS)


def metric_bucket_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_series(lake.feed_actions(spark, data_dir))


def iqr_bands(spark: SparkSession, data_dir: str, a: float = 3.0, n: int = 5) -> DataFrame:
    bands = det.iqr_bands(metric_bucket_series(spark, data_dir), a=a, n=n)
    return bands.select("metric", "ts", "value", "q25", "q75", "iqr", "low", "up", "chart_low", "chart_up", "is_alert")


def sigma_bands(spark: SparkSession, data_dir: str, k: float = 3.0, n: int = 5) -> DataFrame:
    bands = det.sigma_bands(metric_bucket_series(spark, data_dir), k=k, n=n)
    return bands.select("metric", "ts", "value", "mean", "sd", "low", "up", "is_alert")


def bucket_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.with_deviation(metric_bucket_series(spark, data_dir)).select("metric", "ts", "value", "previous", "deviation")


def gap_filled_buckets(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return bk.gap_filled_buckets(spark, lake.feed_actions(spark, data_dir), as_of)


def window_series(feed: DataFrame, as_of: datetime) -> DataFrame:
    """The alert run's per-metric series: non-empty buckets of the run's window."""
    return bk.metric_series(bk.feed_bucket_counts(bk.in_alert_window(feed, as_of)), bk.FEED_METRICS)


def judged_window(feed: DataFrame, as_of: datetime, a: float = 3.0, n: int = 5) -> DataFrame:
    """Every row of the run's series with bands, verdict and deviation."""
    return det.with_deviation(det.iqr_bands(window_series(feed, as_of), a=a, n=n))


def anomaly_alerts(series: DataFrame, a: float = 3.0, n: int = 5) -> DataFrame:
    """One row per series whose newest bucket is outside its band."""
    return det.alerts_of(det.judge_latest(series, a=a, n=n))


def feed_anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, outbox_table: str | None = None,
    charts_table: str | None = None,
) -> DataFrame:
    """The fifteen-minute alert run: alerting feed metrics, their notifications and chart series.

    Each alert is delivered to ``outbox_table`` once per (metric, bucket),
    however often the run repeats; the chart points of the alerting metrics
    are stored in ``charts_table`` under the run's ``as_of``.
    """
    judged = judged_window(lake.feed_actions(spark, data_dir), as_of).checkpoint(eager=True)
    found = latest_alerts(judged)
    tables.deliver(spark, outbox_table or tables.new_table_path(spark, "notify_outbox"), alert_notes(found), as_of)
    tables.store_run_rows(alert_chart_points(judged), charts_table or tables.new_table_path(spark, "alert_charts"), "as_of", as_of)
    return found


def feed_anomaly_alerts_gap_filled(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    filled = bk.gap_filled_buckets(spark, lake.feed_actions(spark, data_dir), as_of)
    return anomaly_alerts(bk.metric_series(filled, bk.FEED_METRICS))


def app_window_series(feed: DataFrame, messages: DataFrame, as_of: datetime) -> DataFrame:
    buckets = bk.app_bucket_metrics(bk.in_alert_window(feed, as_of), bk.in_alert_window(messages, as_of))
    return bk.metric_series(buckets, bk.APP_METRICS)


def app_anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, outbox_table: str | None = None
) -> DataFrame:
    """The alert run over all six app metrics; each alert is delivered to the outbox once."""
    feed, messages = lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir)
    found = anomaly_alerts(app_window_series(feed, messages, as_of)).checkpoint(eager=True)
    tables.deliver(spark, outbox_table or tables.new_table_path(spark, "notify_outbox"), alert_notes(found), as_of)
    return found


def alert_chart_points(judged: DataFrame) -> DataFrame:
    """Value and centred band of every bucket, for the series whose newest bucket alerts."""
    alerting = det.alerts_of(det.last_rows(judged)).select("metric")
    return judged.join(alerting, "metric", "left_semi").select("metric", "ts", "value", "chart_low", "chart_up")


def alert_chart_series(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return alert_chart_points(judged_window(lake.feed_actions(spark, data_dir), as_of))


def latest_alerts(judged: DataFrame) -> DataFrame:
    return det.alerts_of(det.last_rows(judged))




# Reference SQL (DuckDB dialect) stating each job's result over the raw tables,
# registered as views named after them, for the default parameters.

_FEED_BUCKETS_CTE = """
feed_buckets AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users_feed,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
    FROM feed_actions WHERE time IS NOT NULL {where}
    GROUP BY 1),
feed_series AS (
    SELECT 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM feed_buckets
    UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM feed_buckets
    UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM feed_buckets)
"""

_IQR_CTE = """
iqr_q AS (
    SELECT metric, ts, value,
           CASE WHEN count(value) OVER prev5 = 5 THEN quantile_cont(value, 0.25) OVER prev5 END AS q25,
           CASE WHEN count(value) OVER prev5 = 5 THEN quantile_cont(value, 0.75) OVER prev5 END AS q75,
           lag(value) OVER ord AS previous
    FROM {series}
    WINDOW prev5 AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           ord AS (PARTITION BY {part} ORDER BY ts)),
iqr_f AS (
    SELECT *, q75 - q25 AS iqr, q25 - 3 * (q75 - q25) AS raw_low, q75 + 3 * (q75 - q25) AS raw_up FROM iqr_q),
iqr_b AS (
    SELECT metric, ts, value, q25, q75, iqr, previous,
           avg(raw_low) OVER trail AS low, avg(raw_up) OVER trail AS up,
           avg(raw_low) OVER centre AS chart_low, avg(raw_up) OVER centre AS chart_up,
           row_number() OVER (PARTITION BY {part} ORDER BY ts DESC) AS from_end
    FROM iqr_f
    WINDOW trail AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
           centre AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
iqr_v AS (
    SELECT *, CASE WHEN value < low OR value > up THEN 1 ELSE 0 END AS is_alert,
           abs(1 - value / nullif(previous, 0)) AS deviation
    FROM iqr_b)
"""

_ALERT_WINDOW = "AND time >= TIMESTAMP '2025-04-30 00:00:00' AND time < TIMESTAMP '2025-05-01 00:00:00'"

FEED_BUCKET_METRICS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
       CAST(time_bucket(INTERVAL 15 MINUTE, time) AS DATE) AS date,
       strftime(time_bucket(INTERVAL 15 MINUTE, time), '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_feed,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions WHERE time IS NOT NULL
GROUP BY 1
"""

MESSAGE_BUCKET_METRICS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT user_id) AS BIGINT) AS messenger_users
FROM message_actions WHERE time IS NOT NULL
GROUP BY 1
"""

APP_BUCKET_METRICS_SQL = """
WITH f AS (""" + FEED_BUCKET_METRICS_SQL + """), m AS (""" + MESSAGE_BUCKET_METRICS_SQL + """)
SELECT coalesce(f.ts, m.ts) AS ts,
       coalesce(f.users_feed, 0) AS users_feed, coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
       CAST(coalesce(f.likes, 0) AS DOUBLE) / nullif(coalesce(f.views, 0), 0) AS ctr,
       coalesce(m.messages, 0) AS messages, coalesce(m.messenger_users, 0) AS messenger_users
FROM f FULL OUTER JOIN m ON f.ts = m.ts
"""

METRIC_BUCKET_SERIES_SQL = "WITH " + _FEED_BUCKETS_CTE.format(where="") + " SELECT * FROM feed_series"

IQR_BANDS_SQL = (
    "WITH " + _FEED_BUCKETS_CTE.format(where="") + "," + _IQR_CTE.format(series="feed_series", part="metric")
    + " SELECT metric, ts, value, q25, q75, iqr, low, up, chart_low, chart_up, is_alert FROM iqr_v"
)

SIGMA_BANDS_SQL = "WITH " + _FEED_BUCKETS_CTE.format(where="") + """,
s AS (
    SELECT metric, ts, value,
           CASE WHEN count(value) OVER prev5 = 5 THEN sum(value) OVER prev5 / 5 END AS mean,
           CASE WHEN count(value) OVER prev5 = 5
                THEN sqrt(greatest(0, 5 * sum(value * value) OVER prev5 - pow(sum(value) OVER prev5, 2)) / 20) END AS sd
    FROM feed_series
    WINDOW prev5 AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT metric, ts, value, mean, sd, mean - 3 * sd AS low, mean + 3 * sd AS up,
       CASE WHEN value < mean - 3 * sd OR value > mean + 3 * sd THEN 1 ELSE 0 END AS is_alert
FROM s
"""

BUCKET_DEVIATION_SQL = "WITH " + _FEED_BUCKETS_CTE.format(where="") + """,
d AS (SELECT metric, ts, value, lag(value) OVER (PARTITION BY metric ORDER BY ts) AS previous FROM feed_series)
SELECT metric, ts, value, previous, abs(1 - value / nullif(previous, 0)) AS deviation FROM d
"""

GAP_FILLED_BUCKETS_SQL = """
WITH spine AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-04-30 00:00:00', TIMESTAMP '2025-04-30 23:45:00', INTERVAL 15 MINUTE)) AS ts),
b AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS users_feed,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions WHERE time IS NOT NULL """ + _ALERT_WINDOW + """ GROUP BY 1)
SELECT spine.ts, CAST(coalesce(users_feed, 0) AS BIGINT) AS users_feed,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes
FROM spine LEFT JOIN b ON spine.ts = b.ts
"""

FEED_ANOMALY_ALERTS_SQL = (
    "WITH " + _FEED_BUCKETS_CTE.format(where=_ALERT_WINDOW) + "," + _IQR_CTE.format(series="feed_series", part="metric")
    + " SELECT metric, ts, value, low, up, deviation FROM iqr_v WHERE from_end = 1 AND is_alert = 1"
)

FEED_ANOMALY_ALERTS_GAP_FILLED_SQL = (
    "WITH filled AS (" + GAP_FILLED_BUCKETS_SQL + """),
filled_series AS (
    SELECT 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM filled
    UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM filled
    UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM filled),"""
    + _IQR_CTE.format(series="filled_series", part="metric")
    + " SELECT metric, ts, value, low, up, deviation FROM iqr_v WHERE from_end = 1 AND is_alert = 1"
)

APP_ANOMALY_ALERTS_SQL = (
    "WITH app AS ("
    + APP_BUCKET_METRICS_SQL.replace("WHERE time IS NOT NULL", "WHERE time IS NOT NULL " + _ALERT_WINDOW)
    + """),
app_series AS (
    SELECT * FROM (
        SELECT 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM app
        UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM app
        UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM app
        UNION ALL SELECT 'ctr', ts, ctr FROM app
        UNION ALL SELECT 'messages', ts, CAST(messages AS DOUBLE) FROM app
        UNION ALL SELECT 'messenger_users', ts, CAST(messenger_users AS DOUBLE) FROM app)
    WHERE value IS NOT NULL),"""
    + _IQR_CTE.format(series="app_series", part="metric")
    + " SELECT metric, ts, value, low, up, deviation FROM iqr_v WHERE from_end = 1 AND is_alert = 1"
)

ALERT_CHART_SERIES_SQL = (
    "WITH " + _FEED_BUCKETS_CTE.format(where=_ALERT_WINDOW) + "," + _IQR_CTE.format(series="feed_series", part="metric")
    + """ SELECT metric, ts, value, chart_low, chart_up FROM iqr_v
    WHERE metric IN (SELECT metric FROM iqr_v WHERE from_end = 1 AND is_alert = 1)"""
)

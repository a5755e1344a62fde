"""Each job against a DuckDB statement of its result over the same lake."""

import pytest

from pulsekit.plans import alerts, cohort, daily, engagement
from tests.frames import assert_same_rows, run_sql

CASES = {
    "feed_bucket_metrics": (alerts.feed_bucket_metrics, alerts.FEED_BUCKET_METRICS_SQL),
    "message_bucket_metrics": (alerts.message_bucket_metrics, alerts.MESSAGE_BUCKET_METRICS_SQL),
    "app_bucket_metrics": (alerts.app_bucket_metrics, alerts.APP_BUCKET_METRICS_SQL),
    "metric_bucket_series": (alerts.metric_bucket_series, alerts.METRIC_BUCKET_SERIES_SQL),
    "iqr_bands": (alerts.iqr_bands, alerts.IQR_BANDS_SQL),
    "sigma_bands": (alerts.sigma_bands, alerts.SIGMA_BANDS_SQL),
    "bucket_deviation": (alerts.bucket_deviation, alerts.BUCKET_DEVIATION_SQL),
    "gap_filled_buckets": (alerts.gap_filled_buckets, alerts.GAP_FILLED_BUCKETS_SQL),
    "feed_anomaly_alerts": (alerts.feed_anomaly_alerts, alerts.FEED_ANOMALY_ALERTS_SQL),
    "feed_anomaly_alerts_gap_filled": (alerts.feed_anomaly_alerts_gap_filled, alerts.FEED_ANOMALY_ALERTS_GAP_FILLED_SQL),
    "app_anomaly_alerts": (alerts.app_anomaly_alerts, alerts.APP_ANOMALY_ALERTS_SQL),
    "alert_chart_series": (alerts.alert_chart_series, alerts.ALERT_CHART_SERIES_SQL),
    "cohort_slice_report": (cohort.cohort_slice_report, cohort.COHORT_SLICE_REPORT_SQL),
    "cohort_slices_all_days": (cohort.cohort_slices_all_days, cohort.COHORT_SLICES_ALL_DAYS_SQL),
    "cohort_report_receive_only": (cohort.cohort_report_receive_only, cohort.COHORT_REPORT_RECEIVE_ONLY_SQL),
    "cohort_report_latest_attributes": (cohort.cohort_report_latest_attributes, cohort.COHORT_REPORT_LATEST_ATTRIBUTES_SQL),
    "user_day_feed_activity": (cohort.user_day_feed_activity, cohort.USER_DAY_FEED_ACTIVITY_SQL),
    "user_day_messages_sent": (cohort.user_day_messages_sent, cohort.USER_DAY_MESSAGES_SENT_SQL),
    "user_day_messages_received": (cohort.user_day_messages_received, cohort.USER_DAY_MESSAGES_RECEIVED_SQL),
    "sender_attribute_tuples": (cohort.sender_attribute_tuples, cohort.SENDER_ATTRIBUTE_TUPLES_SQL),
    "user_day_activity": (cohort.user_day_activity, cohort.USER_DAY_ACTIVITY_SQL),
    "user_latest_attributes": (cohort.user_latest_attributes, cohort.USER_LATEST_ATTRIBUTES_SQL),
    "feed_daily_report": (daily.feed_daily_report, daily.FEED_DAILY_REPORT_SQL),
    "feed_chart_series": (daily.feed_chart_series, daily.FEED_CHART_SERIES_SQL),
    "app_kpi_comparison": (daily.app_kpi_comparison, daily.APP_KPI_COMPARISON_SQL),
    "new_users_comparison": (daily.new_users_comparison, daily.NEW_USERS_COMPARISON_SQL),
    "new_users_days_ago": (daily.new_users_days_ago, daily.NEW_USERS_DAYS_AGO_SQL),
    "daily_feed_metrics": (daily.daily_feed_metrics, daily.DAILY_FEED_METRICS_SQL),
    "daily_message_counts": (daily.daily_message_counts, daily.DAILY_MESSAGE_COUNTS_SQL),
    "daily_messenger_users": (daily.daily_messenger_users, daily.DAILY_MESSENGER_USERS_SQL),
    "daily_app_kpis": (daily.daily_app_kpis, daily.DAILY_APP_KPIS_SQL),
    "kpi_period_over_period": (daily.kpi_period_over_period, daily.KPI_PERIOD_OVER_PERIOD_SQL),
    "user_first_touch": (daily.user_first_touch, daily.USER_FIRST_TOUCH_SQL),
    "new_users_by_day_source": (daily.new_users_by_day_source, daily.NEW_USERS_BY_DAY_SOURCE_SQL),
    "new_users_period_over_period": (daily.new_users_period_over_period, daily.NEW_USERS_PERIOD_OVER_PERIOD_SQL),
    "rolling_active_users": (engagement.rolling_active_users, engagement.ROLLING_ACTIVE_USERS_SQL),
    "user_retention": (engagement.user_retention, engagement.USER_RETENTION_SQL),
    "user_sessions": (engagement.user_sessions, engagement.USER_SESSIONS_SQL),
    "weekly_user_flow": (engagement.weekly_user_flow, engagement.WEEKLY_USER_FLOW_SQL),
    "alert_breakdown": (engagement.alert_breakdown, engagement.ALERT_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, lake_small, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, lake_small), run_sql(lake_small, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, lake_odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, lake_odd), run_sql(lake_odd, sql))

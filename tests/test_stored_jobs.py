"""Jobs that write tables: compared with DuckDB statements of the table after the write."""

from pulsekit.plans import quality, runs
from pulsekit.plans import backtest
from pulsekit.sources import lake, loaders, tables
from pulsekit.streaming import incremental
from tests.frames import assert_same_rows, run_sql


def _report_copy(spark, lake_dir, scratch):
    path = f"{scratch}/cohort_slices"
    tables.copy_table(lake.cohort_slices(spark, lake_dir), path, ["event_date"])
    return path


def _outbox_copy(spark, lake_dir, scratch):
    path = f"{scratch}/notify_outbox"
    tables.copy_table(lake.notify_outbox(spark, lake_dir), path)
    return path


def test_cohort_report_upsert_replaces_only_the_day(spark, lake_small, scratch):
    table = _report_copy(spark, lake_small, scratch)
    once = runs.cohort_report_upsert(spark, lake_small, table)
    assert_same_rows(once, run_sql(lake_small, runs.COHORT_REPORT_UPSERT_SQL))
    twice = runs.cohort_report_upsert(spark, lake_small, table)
    assert_same_rows(twice, run_sql(lake_small, runs.COHORT_REPORT_UPSERT_SQL))


def test_cohort_report_backfill(spark, lake_small, scratch):
    table = _report_copy(spark, lake_small, scratch)
    result = runs.cohort_report_backfill(spark, lake_small, table, chunk_days=10)
    assert_same_rows(result, run_sql(lake_small, runs.COHORT_REPORT_BACKFILL_SQL))


def test_daily_report_run_counts_and_rerun(spark, lake_small, scratch):
    report, outbox = _report_copy(spark, lake_small, scratch), _outbox_copy(spark, lake_small, scratch)
    first = runs.daily_report_run(spark, lake_small, report, outbox, f"{scratch}/reports")
    assert_same_rows(first, run_sql(lake_small, runs.DAILY_REPORT_RUN_SQL))
    before = sorted(tables.read_outbox(spark, outbox).collect())
    second = {r.job: r.row_count for r in runs.daily_report_run(spark, lake_small, report, outbox, f"{scratch}/reports").collect()}
    assert second["notify_outbox"] == 0
    assert sorted(tables.read_outbox(spark, outbox).collect()) == before


def test_daily_report_run_with_maintained_user_tables(spark, lake_small, scratch):
    """The same reports and notifications as from all history."""
    users = {"first_touch_table": f"{scratch}/first", "sender_tuples_table": f"{scratch}/tuples"}
    incremental.merge_first_touch(spark, users["first_touch_table"], lake.feed_actions(spark, lake_small))
    incremental.merge_sender_tuples(spark, users["sender_tuples_table"], lake.message_actions(spark, lake_small))
    for name, options in (("plain", {}), ("kept", users)):
        runs.daily_report_run(spark, lake_small, f"{scratch}/{name}/slices", f"{scratch}/{name}/outbox", f"{scratch}/{name}/reports", **options)
    for table in ("slices", "outbox", "reports/new_users_comparison", "reports/feed_daily_report"):
        assert_same_rows(spark.read.parquet(f"{scratch}/kept/{table}"), spark.read.parquet(f"{scratch}/plain/{table}").toPandas())


def test_input_quality_summary(spark, lake_odd):
    assert_same_rows(quality.input_quality_summary(spark, lake_odd), run_sql(lake_odd, quality.INPUT_QUALITY_SUMMARY_SQL))


def test_load_feed_actions(spark, lake_odd, scratch):
    clean = loaders.load_feed_actions(spark, lake_odd, scratch)
    assert_same_rows(clean, run_sql(lake_odd, loaders.LOAD_FEED_ACTIONS_SQL))
    quarantined = spark.read.parquet(f"{scratch}/feed_actions_quarantine")
    assert clean.count() + quarantined.count() == lake.read_table(spark, lake_odd, "feed_actions").count()
    again = loaders.load_feed_actions(spark, lake_odd, scratch)
    assert_same_rows(again, run_sql(lake_odd, loaders.LOAD_FEED_ACTIONS_SQL))


def test_load_message_actions(spark, lake_odd, scratch):
    clean = loaders.load_message_actions(spark, lake_odd, scratch)
    assert_same_rows(clean, run_sql(lake_odd, loaders.LOAD_MESSAGE_ACTIONS_SQL))
    quarantined = spark.read.parquet(f"{scratch}/message_actions_quarantine")
    assert clean.count() + quarantined.count() == lake.read_table(spark, lake_odd, "message_actions").count()


def test_detector_backtest(spark, lake_small):
    assert_same_rows(backtest.detector_backtest(spark, lake_small), run_sql(lake_small, backtest.DETECTOR_BACKTEST_SQL))


def test_alert_run_replay(spark, lake_small):
    assert_same_rows(backtest.alert_run_replay(spark, lake_small), run_sql(lake_small, backtest.ALERT_RUN_REPLAY_SQL))


def test_backtest_computes_each_quartile_once(spark, lake_tiny):
    plan = backtest.detector_backtest(spark, lake_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("percentile(value") == 2 * len(backtest.WINDOW_SIZES)

"""Report days that lose all their rows, and sums beyond 32 bits."""

from datetime import datetime

from pyspark.sql import functions as F

from pulsekit.plans import cohort, runs
from pulsekit.sources import tables


def test_quiet_day_leaves_no_rows(spark, lake_tiny, scratch):
    quiet = datetime(2031, 1, 2)
    table, other = f"{scratch}/slices", f"{scratch}/existing"
    old = "DATE'2031-01-01' event_date, 'os' dimension, 'iOS' dimension_value"
    measures = ", ".join(f"3000000000 {m}" for m in tables.schemas.SLICE_MEASURES)
    large = spark.sql(f"SELECT {old}, {measures}")
    tables.replace_partition(tables.as_report_rows(large, tables.measure_type(spark, table)), table, "event_date", quiet.date())
    assert tables.read_report_table(spark, table, tables.measure_type(spark, table)).first().views == 3_000_000_000
    assert cohort.cohort_slice_report(spark, lake_tiny, quiet, table).count() == 0
    tables.create_report_table(spark, other)
    tables.replace_report_days(large.select("event_date", "dimension", "dimension_value", *[F.lit(1).alias(m) for m in tables.schemas.SLICE_MEASURES]), other)
    assert runs.cohort_report_upsert(spark, lake_tiny, other, quiet).count() == 0


def test_daily_run_without_events(spark, lake_tiny, scratch):
    runs_of = runs.daily_report_run(spark, lake_tiny, f"{scratch}/slices", f"{scratch}/outbox", f"{scratch}/reports", datetime(2031, 1, 2))
    counts = {r.job: r.row_count for r in runs_of.collect()}
    assert counts["cohort_slices"] == counts["feed_daily_report"] == 0


def test_a_rerun_without_rows_clears_the_run(spark, scratch):
    """Chart points of an alert that late events have cleared must not stay."""
    table = f"{scratch}/charts"
    point = spark.createDataFrame([("views", 1.5)], "metric string, value double")
    for run in (datetime(2025, 5, 1, 10, 30), datetime(2025, 5, 1, 10, 45)):
        tables.store_run_rows(point, table, "as_of", run)
    tables.store_run_rows(point.limit(0), table, "as_of", datetime(2025, 5, 1, 10, 30))
    assert [r.as_of for r in spark.read.parquet(table).collect()] == [datetime(2025, 5, 1, 10, 45)]

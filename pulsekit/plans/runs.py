"""Jobs that store their results: the slice report upsert and backfill, the outbox and the daily run.

Every write is idempotent, so a retried or repeated run leaves the stored
tables as one run would:

* the slice report replaces whole days (dynamic partition overwrite), and a
  measure that does not fit the table's 32-bit type fails the job before any
  partition is swapped;
* the outbox only receives ``(report, period, key)`` keys it does not hold;
* report tables are partitioned by report day and replaced per day.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit import DEFAULT_AS_OF
from pulsekit.functions.time import day_start, ntz_literal, report_day, time_between
from pulsekit.operators import activity as act
from pulsekit.operators import kpis
from pulsekit.operators.notes import alert_notes
from pulsekit.plans import alerts, cohort, daily, messages
from pulsekit.sources import lake, schemas, tables
from pulsekit.streaming import incremental


def run_notes(feed: DataFrame, msgs: DataFrame, as_of: datetime) -> DataFrame:
    """The notifications of the daily reports and the alerts, with ``created_at`` = the run time ``as_of``."""
    found = alert_notes(alerts.anomaly_alerts(alerts.window_series(feed, as_of)))
    return messages.daily_notes(feed, msgs, as_of).unionByName(found).withColumn("created_at", ntz_literal(as_of))


def upsert_report_day(
    spark: SparkSession, feed: DataFrame, msgs: DataFrame, report_table: str, as_of: datetime, tuples: DataFrame | None = None
) -> int:
    """Replace the report day in the slice table (creating it if absent); returns the rows written."""
    day = report_day(as_of)
    tables.create_report_table(spark, report_table)
    rows = tables.as_report_rows(cohort.slice_rows_for_day(feed, msgs, day, tuples))
    tables.replace_partition(rows, report_table, "event_date", day)
    return tables.read_report_table(spark, report_table).where(F.col("event_date") == F.lit(day)).count()


def cohort_report_upsert(spark: SparkSession, data_dir: str, report_table: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the report day's slices into an existing report table in place; returns the whole table."""
    upsert_report_day(spark, lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir), report_table, as_of)
    return tables.read_report_table(spark, report_table)


def outbox_append(spark: SparkSession, data_dir: str, outbox_table: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Store the run's notifications (daily ones and alerts) once each; returns the whole outbox."""
    feed, msgs = lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir)
    tables.append_notifications(spark, outbox_table, run_notes(feed, msgs, as_of))
    return tables.read_outbox(spark, outbox_table)


def store_report(df: DataFrame, path: str, day: date) -> None:
    """Store a report's rows for one run day, replacing that day's earlier rows."""
    tables.replace_partition(df.withColumn("report_day", F.lit(day)), path, "report_day", day)


def stored_report(spark: SparkSession, path: str, day: date) -> DataFrame:
    return spark.read.parquet(path).where(F.col("report_day") == F.lit(day))


DAILY_RUN_JOBS = ["cohort_slices", "feed_daily_report", "app_kpi_comparison", "new_users_comparison", "notify_outbox"]


def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    report_table: str,
    outbox_table: str,
    reports_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    first_touch_table: str | None = None,
    sender_tuples_table: str | None = None,
) -> DataFrame:
    """The daily run: slice report upsert, the three reports, and their four notifications.

    Each report is computed once; the notifications are written from its stored rows.
    With the two user tables that ``streaming.incremental`` maintains, the run reads only
    the days it reports on; without them it reads all history for users' first days and attributes.
    Steps run in order and each is idempotent, so after a failure the run can
    simply be repeated.  Returns ``(job, row_count)``: the rows each output
    received in this run (a repeated run appends no notifications).
    """
    feed, msgs = lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir)
    day = report_day(as_of)
    base = reports_dir.rstrip("/")
    tuples = incremental.read_sender_tuples(spark, sender_tuples_table) if sender_tuples_table else None
    first = incremental.read_first_touch(spark, first_touch_table) if first_touch_table else kpis.user_first_touch(feed)
    counts = {"cohort_slices": upsert_report_day(spark, feed, msgs, report_table, as_of, tuples)}
    outputs = {
        "feed_daily_report": daily.feed_report_rows(feed, as_of),
        "app_kpi_comparison": daily.comparison_kpis(feed, msgs, as_of),
        "new_users_comparison": kpis.new_users_comparison(kpis.new_users_by_day_source(first), day),
    }
    reports = []
    for name, rows in outputs.items():
        store_report(rows, f"{base}/{name}", day)
        reports.append(stored_report(spark, f"{base}/{name}", day))
        counts[name] = reports[-1].count()
    counts["notify_outbox"] = tables.deliver(spark, outbox_table, messages.report_notes(*reports, day), as_of)
    schema = T.StructType([T.StructField("job", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(job, int(counts[job])) for job in DAILY_RUN_JOBS], schema)


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def clear_report_days(spark: SparkSession, report_table: str, days) -> None:
    """Empty the given days of the report table: a rebuilt range can hold days without activity."""
    nothing = spark.createDataFrame([], schemas.COHORT_SLICES)
    for day in sorted(days):
        tables.clear_partition(nothing, report_table, "event_date", day)


def backfill_report(
    spark: SparkSession,
    feed: DataFrame,
    msgs: DataFrame,
    report_table: str,
    first_day: date,
    last_day: date,
    chunk_days: int = 7,
    max_chunks: int | None = None,
    name: str = "backfill",
) -> int:
    """Rebuild the report days ``first_day..last_day`` in chunks, resumably.

    Each chunk is one Spark job over the chunk's events (the time range is
    pushed to the scan) and commits its days at once; finished days are
    recorded under the backfill's ``name`` and skipped by a rerun of that name,
    so a stopped backfill resumes where it stopped and never rewrites a finished
    day.  A new name rebuilds the range, as after more events have arrived.
    ``max_chunks`` bounds the work of one invocation.  The senders' attribute
    tuples (all history) are computed once and checkpointed.  Returns the
    number of chunks processed.
    """
    progress_table = f"{report_table.rstrip('/')}_progress_{name}"
    tables.create_report_table(spark, report_table)
    done: set = set()
    if tables.path_exists(spark, progress_table):
        done = {r.event_date for r in spark.read.parquet(progress_table).select("event_date").distinct().toLocalIterator()}
    todo = [d for d in _days(first_day, last_day) if d not in done]
    chunks = [todo[i : i + chunk_days] for i in range(0, len(todo), chunk_days)]
    if max_chunks is not None:
        chunks = chunks[:max_chunks]
    if not chunks:
        return 0
    tuples = act.sender_attribute_tuples(msgs).checkpoint(eager=True)
    for chunk in chunks:
        start, end = day_start(chunk[0]), day_start(chunk[-1]) + timedelta(days=1)
        wanted = F.to_date("time").isin(*chunk)
        feed_c = feed.where(time_between(start, end) & wanted)
        msgs_c = msgs.where(time_between(start, end) & wanted)
        rows = act.slice_by_dimensions(act.user_day_activity(feed_c, msgs_c, tuples)).checkpoint(eager=True)
        active = {r.event_date for r in rows.select("event_date").distinct().toLocalIterator()}
        tables.replace_report_days(rows, report_table)
        clear_report_days(spark, report_table, [d for d in chunk if d not in active])
        spark.createDataFrame([(d,) for d in chunk], "event_date date").write.mode("append").parquet(progress_table)
    return len(chunks)


def cohort_report_backfill(
    spark: SparkSession,
    data_dir: str,
    report_table: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 4, 30),
    chunk_days: int = 7,
    name: str = "backfill",
) -> DataFrame:
    """Rebuild a range of days of an existing report table; returns the whole table.

    The same ``name`` resumes a stopped backfill, a new one starts over.
    """
    feed, msgs = lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir)
    backfill_report(spark, feed, msgs, report_table, first_day, last_day, chunk_days, name=name)
    return tables.read_report_table(spark, report_table)


# Reference SQL (DuckDB dialect): the stored tables after each job, for the default parameters.

_INT_MEASURES = ", ".join(
    f"CAST({m} AS INTEGER) AS {m}"
    for m in ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
)

COHORT_REPORT_UPSERT_SQL = (
    "SELECT * FROM cohort_slices WHERE event_date <> DATE '2025-04-30' UNION ALL "
    "SELECT event_date, dimension, dimension_value, " + _INT_MEASURES + " FROM (" + cohort.COHORT_SLICE_REPORT_SQL + ")"
)

COHORT_REPORT_BACKFILL_SQL = (
    "SELECT * FROM cohort_slices WHERE event_date NOT BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' UNION ALL "
    "SELECT event_date, dimension, dimension_value, " + _INT_MEASURES + " FROM (" + cohort.COHORT_SLICES_ALL_DAYS_SQL + ")"
    " WHERE event_date BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'"
)

DAILY_REPORT_RUN_SQL = (
    "SELECT 'cohort_slices' AS job, CAST(count(*) AS BIGINT) AS row_count FROM (" + cohort.COHORT_SLICE_REPORT_SQL + ")"
    " UNION ALL SELECT 'feed_daily_report', count(*) FROM (" + daily.FEED_DAILY_REPORT_SQL + ")"
    " UNION ALL SELECT 'app_kpi_comparison', 5"
    " UNION ALL SELECT 'new_users_comparison', 2"
    """ UNION ALL SELECT 'notify_outbox', count(*) FROM (
        VALUES ('feed_daily', 'all'), ('app_kpi', 'all'), ('new_users', 'ads'), ('new_users', 'organic')) k(report, key)
        WHERE NOT EXISTS (SELECT 1 FROM notify_outbox o WHERE o.report = k.report AND o.key = k.key
                          AND o.period = TIMESTAMP '2025-04-30 00:00:00')"""
)

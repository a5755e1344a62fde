"""Notification texts of the daily reports and the alerts, as outbox rows.

Each notification is a row ``(report, period, key, text)``; ``period`` is the
report day at midnight or the alert's bucket start.  Numbers are formatted in
Spark (comma grouping for counts, halves to even), and a missing value reads
``n/a``.  Texts are built for every row at once, never on the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions import text as tx
from pulsekit.functions.time import day_start, minute_label, ntz_literal
from pulsekit.operators.kpis import KPI_METRICS

NOTE_COLUMNS = ["report", "period", "key", "text"]

KPI_LABELS = {"dau": "DAU", "views": "Views", "likes": "Likes", "ctr": "CTR", "messages": "Messages sent"}


def _pick(df: DataFrame, cond, col: str):
    return F.max(F.when(cond, F.col(col))).alias(col)


def feed_report_note(report: DataFrame, day: date) -> DataFrame:
    """The feed summary of ``day``: always one row, ``n/a`` where the day has no data."""
    is_day = F.col("date") == F.lit(day)
    row = report.agg(*[_pick(report, is_day, c) for c in ["dau", "likes", "views", "ctr"]])
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Feed report for "), tx.long_date(F.lit(day)), F.lit(":")),
        F.concat(F.lit("DAU = "), tx.grouped_int("dau")),
        F.concat(F.lit("Likes = "), tx.grouped_int("likes")),
        F.concat(F.lit("Views = "), tx.grouped_int("views")),
        F.concat(F.lit("CTR = "), tx.fixed("ctr", 3)),
    )
    return row.select(F.lit("feed_daily").alias("report"), ntz_literal(day_start(day)).alias("period"),
                      F.lit("all").alias("key"), text.alias("text"))


def kpi_report_note(comparison: DataFrame, day: date) -> DataFrame:
    """The KPI summary of ``day``: one line per metric with its value and two changes."""
    cols = []
    for m in KPI_METRICS:
        is_m = F.col("metric") == F.lit(m)
        cols += [_pick(comparison, is_m, "value").alias(f"{m}_value"),
                 _pick(comparison, is_m, "pct_vs_week").alias(f"{m}_week"),
                 _pick(comparison, is_m, "pct_vs_month").alias(f"{m}_month")]
    row = comparison.agg(*cols)
    lines = [F.concat(F.lit("Key metrics for "), tx.iso_date(F.lit(day)), F.lit(" (value | vs week ago | vs month ago)"))]
    for m in ["dau", "likes", "views", "messages", "ctr"]:
        value = tx.fixed(f"{m}_value", 2) if m == "ctr" else tx.grouped_int(f"{m}_value")
        lines.append(F.concat(F.lit(f"{KPI_LABELS[m]}: "), value, F.lit(" | "), tx.percent(f"{m}_week"),
                              F.lit(" | "), tx.percent(f"{m}_month")))
    return row.select(F.lit("app_kpi").alias("report"), ntz_literal(day_start(day)).alias("period"),
                      F.lit("all").alias("key"), F.concat_ws("\n", *lines).alias("text"))


def new_users_notes(comparison: DataFrame, day: date) -> DataFrame:
    """One notification per acquisition source with its new users and two changes."""
    text = F.concat(
        F.lit("New users from "), F.col("source"), F.lit(" on "), tx.iso_date(F.lit(day)), F.lit(": "),
        tx.grouped_int("new_users"), F.lit(" | vs 6 days ago "), tx.percent("pct_vs_week"),
        F.lit(" | vs 27 days ago "), tx.percent("pct_vs_month"),
    )
    return comparison.select(F.lit("new_users").alias("report"), ntz_literal(day_start(day)).alias("period"),
                             F.col("source").alias("key"), text.alias("text"))


def alert_notes(alert_rows: DataFrame) -> DataFrame:
    """One notification per alert: metric, current value and deviation from the previous bucket."""
    text = F.concat(
        F.lit("Alert: metric "), F.col("metric"), F.lit(" at "), minute_label("ts"),
        F.lit("\ncurrent value "), tx.fixed("value", 2),
        F.lit("\ndeviation from the previous bucket "), tx.percent("deviation", 2, already_percent=False),
    )
    return alert_rows.select(F.lit("alert").alias("report"), F.col("ts").alias("period"),
                             F.col("metric").alias("key"), text.alias("text"))

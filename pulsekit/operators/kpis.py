"""Daily KPIs of the feed and messenger, first touches and new users, and period-over-period changes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.numeric import ctr, pct_change, round_half_even
from pulsekit.operators.activity import action_counts

KPI_METRICS = ["dau", "views", "likes", "ctr", "messages"]
SOURCES = ["ads", "organic"]


def _by_day(df: DataFrame) -> DataFrame:
    return df.where(F.col("time").isNotNull()).withColumn("date", F.to_date("time"))


def daily_feed_metrics(feed: DataFrame) -> DataFrame:
    """Per day with feed rows: DAU (distinct users, any action), likes, views and CTR."""
    return (
        _by_day(feed)
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias("dau"), *action_counts())
        .select("date", "dau", "likes", "views", ctr().alias("ctr"))
    )


def daily_message_counts(messages: DataFrame) -> DataFrame:
    """Messages per day, repeats, self-messages and NULL recipients included."""
    return _by_day(messages).groupBy("date").agg(F.count(F.lit(1)).alias("messages"))


def daily_messenger_users(messages: DataFrame) -> DataFrame:
    """Distinct senders per day."""
    return _by_day(messages).groupBy("date").agg(F.count_distinct("user_id").alias("messenger_users"))


def daily_app_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The app report's daily inputs, for days present in both logs (an inner join on the day)."""
    return (
        daily_feed_metrics(feed)
        .join(daily_message_counts(messages), "date", "inner")
        .select("date", "dau", "views", "likes", "ctr", "messages")
    )


def kpis_long(kpis: DataFrame, metrics=KPI_METRICS) -> DataFrame:
    """One row per ``(date, metric)`` with the value as a double."""
    return kpis.select("date", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        "date", list(metrics), "metric", "value"
    )


def with_changes(long: DataFrame, keys, offsets: dict, value: str = "value") -> DataFrame:
    """Add a percent change of ``value`` against the row ``k`` days earlier, per key.

    ``offsets`` maps an output column to a day offset.  The earlier value is
    read through an exact ``rangeBetween(-k, -k)`` frame over the day number,
    so a missing day gives NULL instead of shifting to another row.
    """
    w = Window.partitionBy(*keys).orderBy(F.unix_date("date"))
    out = long
    for name, k in offsets.items():
        base = F.first(value).over(w.rangeBetween(-k, -k))
        out = out.withColumn(name, pct_change(F.col(value), base))
    return out


def kpi_period_over_period(kpis: DataFrame, week: int = 7, month: int = 28, digits: int = 2) -> DataFrame:
    """Every day's KPIs with their changes against ``week`` and ``month`` days earlier, rounded."""
    long = with_changes(kpis_long(kpis), ["metric"], {"pct_vs_week": week, "pct_vs_month": month})
    return long.select(
        "date",
        "metric",
        round_half_even("value", digits).alias("value"),
        round_half_even("pct_vs_week", digits).alias("pct_vs_week"),
        round_half_even("pct_vs_month", digits).alias("pct_vs_month"),
    )


def kpi_comparison(kpis: DataFrame, day: date, week: int = 7, month: int = 28, digits: int = 2) -> DataFrame:
    """The five KPIs of ``day`` against ``day - week`` and ``day - month``: always five rows.

    ``kpis`` needs only the three days.  A single global aggregation picks each
    day's value by date (a missing day gives NULL), so the result never
    depends on which rows happen to exist.
    """
    days = {"cur": day, "week": day - timedelta(days=week), "month": day - timedelta(days=month)}
    picked = kpis.agg(
        *[
            F.max(F.when(F.col("date") == F.lit(d), F.col(m).cast("double"))).alias(f"{m}__{tag}")
            for m in KPI_METRICS
            for tag, d in days.items()
        ]
    )
    stacked = picked.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(f"{m}__cur").alias("cur"),
                        F.col(f"{m}__week").alias("week"),
                        F.col(f"{m}__month").alias("month"),
                    )
                    for m in KPI_METRICS
                ]
            )
        ).alias("r")
    ).select("r.*")
    return stacked.select(
        F.lit(day).alias("date"),
        "metric",
        round_half_even("cur", digits).alias("value"),
        round_half_even(pct_change("cur", "week"), digits).alias("pct_vs_week"),
        round_half_even(pct_change("cur", "month"), digits).alias("pct_vs_month"),
    )


def user_first_touch(feed: DataFrame) -> DataFrame:
    """Each user's earliest timed feed row: ``first_time``, ``start_day`` and its ``source``.

    Ties on the time go to the smallest source, NULL first.  The log is first
    hashed down to one time per user and source, so it is never sorted and a
    user with millions of rows costs no more than any other; ``min`` over the
    struct ``(time, source)`` then picks the row.
    """
    return (
        feed.where(F.col("time").isNotNull())
        .groupBy("user_id", "source")
        .agg(F.min("time").alias("time"))
        .groupBy("user_id")
        .agg(F.min(F.struct("time", "source")).alias("_first"))
        .select(
            "user_id",
            F.col("_first.time").alias("first_time"),
            F.to_date("_first.time").alias("start_day"),
            F.col("_first.source").alias("source"),
        )
    )


def new_users_by_day_source(first_touch: DataFrame) -> DataFrame:
    """Users per first day and source; a NULL source is its own group."""
    return first_touch.groupBy("start_day", "source").agg(F.count(F.lit(1)).alias("new_users"))


def new_users_comparison(counts: DataFrame, day: date, week: int = 6, month: int = 27, sources=SOURCES, digits: int = 2) -> DataFrame:
    """New users of ``day`` per source against ``day - week`` and ``day - month``: one row per source."""
    days = {"cur": day, "week": day - timedelta(days=week), "month": day - timedelta(days=month)}
    picked = counts.agg(
        *[
            F.coalesce(
                F.sum(F.when((F.col("start_day") == F.lit(d)) & (F.col("source") == F.lit(s)), F.col("new_users"))),
                F.lit(0),
            ).alias(f"{s}__{tag}")
            for s in sources
            for tag, d in days.items()
        ]
    )
    stacked = picked.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("source"),
                        F.col(f"{s}__cur").cast("long").alias("cur"),
                        F.col(f"{s}__week").alias("week"),
                        F.col(f"{s}__month").alias("month"),
                    )
                    for s in sources
                ]
            )
        ).alias("r")
    ).select("r.*")
    return stacked.select(
        F.lit(day).alias("date"),
        "source",
        F.col("cur").alias("new_users"),
        round_half_even(pct_change("cur", "week"), digits).alias("pct_vs_week"),
        round_half_even(pct_change("cur", "month"), digits).alias("pct_vs_month"),
    )


def new_users_period_over_period(counts: DataFrame, week: int = 6, month: int = 27, sources=SOURCES, digits: int = 2) -> DataFrame:
    """For every first-seen day, new users per source with changes against earlier days.

    The grid is every day that starts at least one user (any source) times
    the listed sources; absent counts are 0, so a change against a day without
    users is NULL (division by zero).
    """
    days = counts.select("start_day").distinct()
    grid = days.select(F.col("start_day").alias("date"), F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))
    n = counts.where(F.col("source").isin(*sources)).select(
        F.col("start_day").alias("date"), "source", F.col("new_users").alias("n")
    )
    filled = grid.join(n, ["date", "source"], "left").select("date", "source", F.coalesce("n", F.lit(0)).cast("long").alias("new_users"))
    changes = with_changes(filled, ["source"], {"pct_vs_week": week, "pct_vs_month": month}, value="new_users")
    # A base day with no row at all is a day without new users: its change is NULL either way.
    return changes.select(
        "date",
        "source",
        "new_users",
        round_half_even("pct_vs_week", digits).alias("pct_vs_week"),
        round_half_even("pct_vs_month", digits).alias("pct_vs_month"),
    )


def new_users_days_ago(counts: DataFrame, day: date, offsets=(0, 6, 27), sources=SOURCES) -> DataFrame:
    """The comparison days' rows, with ``days_ago = M - start_day + 1`` for the newest such day M.

    The filtered set holds at most ``len(offsets) * len(sources)`` rows
    (``(start_day, source)`` is unique), so the unpartitioned maximum runs
    over a handful of rows.
    """
    wanted = [day - timedelta(days=k) for k in offsets]
    rows = counts.where(F.col("start_day").isin(*wanted) & F.col("source").isin(*sources))
    newest = F.max("start_day").over(Window.partitionBy())
    return rows.select(
        "start_day",
        "source",
        "new_users",
        (F.datediff(newest, F.col("start_day")) + 1).cast("int").alias("days_ago"),
    )

"""How often people use the app: rolling audiences, retention, visits and weekly flows.

Every table is built from each user's distinct active days, weeks or time slots, whose
number depends on the time span. An account with very many events costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.time import bucket_start, epoch_micros
from pulsekit.operators.activity import action_counts
from pulsekit.operators.dealing import dealt, parts_for


def active_days(events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, date)`` with a timed row."""
    return events.where(F.col("time").isNotNull()).select("user_id", F.to_date("time").alias("date")).distinct()


def rolling_active_users(feed: DataFrame, messages: DataFrame, week: int = 7, month: int = 28) -> DataFrame:
    """Daily, weekly and monthly active users per product and day with activity.

    An active day keeps its user in a window of ``k`` days until the user's next active
    day takes over or ``k`` days have passed. Each active day therefore adds one start and
    one end per window, and running sums of both give the distinct users of every day.
    """
    days = active_days(feed).withColumn("product", F.lit("feed")).unionByName(
        active_days(messages).withColumn("product", F.lit("messenger"))
    )
    days = days.select("user_id", "date", F.explode(F.array("product", F.lit("app"))).alias("product")).distinct()
    following = F.lead("date").over(Window.partitionBy("product", "user_id").orderBy("date"))
    days = days.withColumn("following", following)

    def change(day, dau: int, wau: int, mau: int):
        return F.struct(day.alias("date"), *[F.lit(n).cast("long").alias(c) for n, c in ((dau, "dau"), (wau, "wau"), (mau, "mau"))])

    def end(k: int):
        return F.least("following", F.date_add("date", k))

    changes = F.explode(F.array(change(F.col("date"), 1, 1, 1), change(end(week), 0, -1, 0), change(end(month), 0, 0, -1)))
    daily = days.select("product", changes.alias("c")).groupBy("product", "c.date").agg(*[F.sum(f"c.{c}").alias(c) for c in ("dau", "wau", "mau")])
    so_far = Window.partitionBy("product").orderBy("date")
    return (
        daily.withColumn("wau", F.sum("wau").over(so_far)).withColumn("mau", F.sum("mau").over(so_far)).where("dau > 0")
        .select("date", "product", "dau", "wau", "mau", (F.col("dau") / F.col("mau")).alias("stickiness"))
    )


def user_retention(first_touch: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users of each first day and source who are active again ``days_since`` days later.

    All users of a cohort are active on its first day, so day 0 gives the cohort's size.
    """
    active = active_days(feed).union(active_days(messages)).distinct()
    since = F.datediff("date", "start_day").alias("days_since")
    counts = (
        active.join(first_touch.select("user_id", "start_day", "source"), "user_id").where("date >= start_day")
        .groupBy("start_day", "source", since).agg(F.count(F.lit(1)).alias("active_users"))
    )
    size = F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(Window.partitionBy("start_day", "source"))
    return counts.withColumn("cohort_users", size).select(
        "start_day", "source", "days_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def user_sessions(feed: DataFrame, messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: a user's events with no pause of more than ``gap_minutes`` (at least 1) between them.

    Events within one slot of ``gap_minutes`` always share a visit, so they are first reduced
    to one row; only these rows are put in order for each user.
    """
    events = feed.select("user_id", "time", "action", F.lit(0).alias("message")).unionByName(
        messages.select("user_id", "time", F.lit(None).cast("string").alias("action"), F.lit(1).alias("message"))
    )
    slots = (
        events.where(F.col("time").isNotNull()).groupBy("user_id", bucket_start("time", gap_minutes).alias("slot"))
        .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.sum("message").alias("messages"), *action_counts())
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = epoch_micros("first") - F.lag(epoch_micros("last")).over(in_order)
    opens = F.when(pause <= gap_minutes * 60_000_000, 0).otherwise(1)
    return (
        slots.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(in_order)).groupBy("user_id", "visit")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), *[F.sum(c).alias(c) for c in ("views", "likes", "messages")])
        .drop("visit")
    )


def weekly_user_flow(feed: DataFrame) -> DataFrame:
    """New, retained, returned and lost users of every week (from Monday) with feed rows."""
    weeks = active_days(feed).select("user_id", F.trunc("date", "week").alias("week_start")).distinct()
    in_order = Window.partitionBy("user_id").orderBy("week_start")
    before, after = F.lag("week_start").over(in_order), F.lead("week_start").over(in_order)
    next_week = F.date_add("week_start", 7)
    flow = weeks.select(
        "week_start",
        F.when(before.isNull(), "new_users").when(F.date_add(before, 7) == F.col("week_start"), "retained_users").otherwise("returned_users").alias("kind"),
        F.when(after.isNull() | (after > next_week), next_week).alias("lost_in"),
    )
    kinds = F.array(F.struct("week_start", "kind"), F.struct(F.col("lost_in").alias("week_start"), F.lit("lost_users").alias("kind")))
    present = flow.select(F.inline(kinds)).where(F.col("week_start").isNotNull())
    counted = present.groupBy("week_start").agg(
        F.count_if(F.col("kind") != "lost_users").alias("active_users"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("new_users", "retained_users", "returned_users", "lost_users")],
    )
    return counted.where("active_users > 0")


def alert_breakdown(feed: DataFrame, judged: DataFrame) -> DataFrame:
    """Per alert of ``judged`` (metric, ts, is_alert) and user attribute: the metric now and in the bucket before.

    Only the events of buckets that an alert compares are counted.
    """
    before = F.lag("ts").over(Window.partitionBy("metric").orderBy("ts"))
    alerts = judged.select("metric", "ts", "is_alert", before.alias("before")).where("is_alert = 1")
    sides = alerts.select("metric", "ts", F.explode(F.array("ts", "before")).alias("bucket"))
    events = feed.where(F.col("time").isNotNull()).withColumn("bucket", bucket_start("time"))
    attributes = ("gender", "os", "age", "source")
    compared = events.join(sides.select("bucket").distinct(), "bucket", "left_semi")
    users = dealt(compared, parts_for(feed), "bucket", "user_id").groupBy("bucket", "user_id", *attributes).agg(*action_counts())
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("dimension"), F.col(a).cast("string").alias("dimension_value")) for a in attributes]))
    keys = ["bucket", "dimension", "dimension_value"]
    parts = (
        users.select("bucket", "user_id", "views", "likes", values.alias("v")).select("bucket", "user_id", "views", "likes", "v.*")
        .groupBy(*keys, "user_id").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("users_feed"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    )
    measured = sides.join(parts, "bucket").withColumn("n", F.expr("CASE metric WHEN 'views' THEN views WHEN 'likes' THEN likes ELSE users_feed END"))
    now = F.col("bucket") == F.col("ts")
    return (
        measured.groupBy("metric", "ts", "dimension", "dimension_value")
        .agg(F.sum(F.when(now, F.col("n")).otherwise(0)).alias("value"), F.sum(F.when(now, 0).otherwise(F.col("n"))).alias("previous"))
        .withColumn("change", F.col("value") - F.col("previous"))
    )

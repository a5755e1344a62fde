"""Questions beyond the daily reports: top posts, replies, activation, a comparison of sources, and who may leave."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.functions.numeric import ctr
from pulsekit.functions.time import day_start, epoch_micros, literal, report_day, time_between
from pulsekit.operators.kpis import user_first_touch


def top_posts(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the most viewers of each day; ties go to the smaller post_id.

    Rows are first counted per post, day and user, so a pinned post is spread over its users.
    """
    views, likes = F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes")
    timed = feed.where(F.col("time").isNotNull() & F.col("post_id").isNotNull())
    by_user = timed.groupBy(F.to_date("time").alias("date"), "post_id", "user_id").agg(views, likes)
    posts = by_user.groupBy("date", "post_id").agg(F.count_if(F.col("views") > 0).alias("viewers"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("viewers"), "post_id"))
    ranked = posts.where("viewers > 0").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("date", "rank", "post_id", "viewers", "views", "likes", ctr().alias("ctr"))


def message_replies(messages: DataFrame) -> DataFrame:
    """Messages and their answers per day.

    The answer to a message from A to B is the earliest later one from B to A. Both directions of
    a pair are read together from the newest message back, so each message sees the next answer.
    """
    sent = messages.where(F.col("time").isNotNull() & (F.col("user_id") != F.col("receiver_id")))
    pair = [F.least("user_id", "receiver_id").alias("low"), F.greatest("user_id", "receiver_id").alias("high")]
    first = (F.col("user_id") < F.col("receiver_id")).alias("up")
    moments = sent.groupBy(*pair, first, F.to_date("time").alias("date"), epoch_micros().alias("at")).agg(F.count("*").alias("n"))
    later = Window.partitionBy("low", "high").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    answer = F.when(F.col("up"), F.min(F.when(~F.col("up"), F.col("at"))).over(later)).otherwise(F.min(F.when(F.col("up"), F.col("at"))).over(later))
    delays = moments.withColumn("delay", answer - F.col("at")).groupBy("date", "delay").agg(F.sum("n").alias("n"))
    answered = F.when(F.col("delay").isNotNull(), F.col("n"))
    return delays.groupBy("date").agg(
        F.sum("n").alias("messages"), F.coalesce(F.sum(answered), F.lit(0)).alias("answered"),
        (F.percentile("delay", 0.5, F.coalesce(answered, F.lit(0))) / 1e6).alias("median_reply_seconds"),
    ).select("date", "messages", "answered", (F.col("answered") / F.col("messages")).alias("reply_rate"), "median_reply_seconds")


def audit_slices(stored: DataFrame, right: DataFrame, measures: list[str]) -> DataFrame:
    """Defects of a stored slice report per day, measured against the ``right`` slices."""
    key = ["event_date", "dimension", "dimension_value"]
    ends = [end(m).alias(f"{m}_{name}") for m in measures for name, end in (("min", F.min), ("max", F.max))]
    held = stored.groupBy(*key).agg(F.count("*").alias("rows"), *ends)
    both = held.join(right.withColumn("known", F.lit(True)), key, "full")
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"{m}_min")) | ~F.col(m).eqNullSafe(F.col(f"{m}_max"))
    is_stored, is_right = F.col("rows").isNotNull(), F.col("known").isNotNull()
    counts = both.groupBy("event_date").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("stored_rows"), F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("repeated_rows"),
        F.count_if(~is_stored).alias("missing_slices"), F.count_if(~is_right).alias("extra_slices"), F.count_if(is_stored & is_right & differs).alias("wrong_slices"),
    )
    return counts.withColumn("needs_rebuild", F.expr("repeated_rows + missing_slices + extra_slices + wrong_slices > 0"))


def new_user_activation(feed: DataFrame, messages: DataFrame, days: int = 7) -> DataFrame:
    """How many new users view, like and write within ``days`` times 24 hours of their first touch, by day and source.

    No feed row lies before the first touch, so a user's earliest view and like decide. Messages may;
    a day's first and last message decide for the whole day, as a trial is no shorter than a day.
    """
    of = lambda action: F.min(F.when(F.col("action") == action, F.col("time"))).alias(action)
    acts = feed.groupBy("user_id").agg(of("view"), of("like"))
    sent = messages.where(F.col("time").isNotNull()).groupBy("user_id", F.to_date("time").alias("day")).agg(F.min("time").alias("a"), F.max("time").alias("b"))
    users = user_first_touch(feed).withColumn("end", F.col("first_time") + F.expr(f"INTERVAL {24 * days} HOURS"))
    wrote = sent.join(users.select("user_id", "first_time", "end"), "user_id").where("a >= first_time and a < end or b >= first_time and b < end")
    flags = users.join(acts, "user_id").join(wrote.select("user_id", F.lit(True).alias("wrote")).distinct(), "user_id", "left")
    viewed, liked, messaged = F.col("view") < F.col("end"), F.col("like") < F.col("end"), F.col("wrote")
    return flags.groupBy("start_day", "source").agg(
        F.count("*").alias("new_users"), F.count_if(viewed).alias("viewed"), F.count_if(liked).alias("liked"),
        F.count_if(messaged).alias("messaged"), F.count_if(viewed & liked & messaged).alias("activated"),
    )


def chance_of(t: float, freedom: float) -> float:
    """Probability that Student's t lies at least as far from 0 as ``t``, either way.

    With t = sqrt(freedom) tan(x) the density becomes a power of cos(x), integrated by Simpson's rule.
    """
    end = math.atan(abs(t) / math.sqrt(freedom))
    if freedom > 100:
        end = min(end, 40 / math.sqrt(freedom))  # nothing is left beyond
    x = np.linspace(0, end, 4001)
    weights = np.full(4001, 2.0)
    weights[1::2], weights[[0, -1]] = 4, 1
    scale = 2 / math.sqrt(math.pi) * math.exp(math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2))
    return min(1.0, max(0.0, 1 - scale * float(weights @ np.cos(x) ** (freedom - 1)) * end / 12000))


@F.pandas_udf(T.DoubleType())
def p_value(t: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else round(chance_of(a, b), 6) for a, b in zip(t, freedom)], dtype="float64")


def compare_sources(feed: DataFrame, messages: DataFrame, as_of: datetime) -> DataFrame:
    """Welch's t-test of last week's views, likes, messages and CTR between users won by ads and organic ones."""
    end = day_start(report_day(as_of)) + timedelta(days=1)
    week = time_between(end - timedelta(days=7), end)
    acts = feed.where(week).groupBy("user_id").agg(*(F.count_if(F.col("action") == a).cast("double").alias(f"{a}s") for a in ("view", "like")))
    sent = messages.where(week).groupBy("user_id").agg(F.count("*").cast("double").alias("messages"))
    source = user_first_touch(feed).where(F.col("source").isin("ads", "organic")).select("user_id", "source")
    users = acts.join(source, "user_id").join(sent, "user_id", "left").fillna(0.0, ["messages"])
    metrics = ["views", "likes", "messages", "ctr"]
    long = users.withColumn("ctr", ctr()).unpivot(["source"], metrics, "metric", "value").where("value is not null")
    of = lambda s: F.when(F.col("source") == s, F.col("value"))
    moments = [f(of(s)).alias(f"{name}_{s}") for s in ("ads", "organic") for name, f in (("users", F.count), ("mean", F.avg), ("var", F.var_samp))]
    names = feed.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    counts = ["users_ads", "users_organic"]
    found = names.join(long.groupBy("metric").agg(*moments), "metric", "left").fillna(0, counts)
    a, b = F.col("var_ads") / F.col("users_ads"), F.col("var_organic") / F.col("users_organic")
    known = (F.least(*counts) > 1) & (a + b > 0)
    tested = found.withColumn("t_statistic", F.when(known, (F.col("mean_ads") - F.col("mean_organic")) / F.sqrt(a + b))).withColumn(
        "freedom", F.when(known, (a + b) ** 2 / (a**2 / (F.col("users_ads") - 1) + b**2 / (F.col("users_organic") - 1)))
    )
    return tested.select("metric", *counts, "mean_ads", "mean_organic", "t_statistic", p_value("t_statistic", "freedom").alias("p_value"))


def churn_risk(feed: DataFrame, messages: DataFrame, as_of: datetime, weeks: int = 3) -> DataFrame:
    """For each user active in the 28 days before ``as_of``: how likely it stays away for the next seven days.

    The same question is put for the ends of each of the ``weeks`` weeks before, whose answers are
    known. The risk is the share of users that stayed away then, among those about as active per day
    since their first day. Small groups lean on a wider range of activity, and this on everyone.
    """
    events = feed.select("user_id", "time").union(messages.select("user_id", "time")).where(F.col("time") < literal(as_of))
    back = F.floor((epoch_micros(literal(as_of)) - epoch_micros() - 1) / F.lit(86_400_000_000)).cast("int")  # 0: the day before as_of
    days = events.groupBy("user_id", back.alias("back")).agg(F.count("*").alias("n"))
    first = days.groupBy("user_id").agg(F.max("back").alias("first"))
    asked = days.where(F.col("back") < 28 + 7 * weeks).withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks)))).withColumn("day", F.expr("back - 7 * week"))
    acts, returned = F.sum(F.when(F.col("day") >= 0, F.col("n"))).alias("acts"), F.count_if(F.col("day") < 0).alias("returned")
    users = asked.where("day between -7 and 27").groupBy("user_id", "week").agg(acts, returned).where("acts > 0").join(first, "user_id")
    rate = F.log2(F.col("acts") / F.least(F.lit(28), F.expr("first - 7 * week + 1")))
    users = users.select("user_id", "week", "returned", F.floor(rate).alias("level"), F.floor(3 * rate).alias("step"))
    known, stayed = users.where("week > 0"), F.avg((F.col("returned") == 0).cast("double"))
    overall = known.agg(F.coalesce(stayed, F.lit(0.5)).alias("overall"))
    levels = known.groupBy("level").agg(stayed.alias("level_share"), F.count("*").alias("level_n"))
    steps = known.groupBy("step").agg(stayed.alias("share"), F.count("*").alias("n"))
    now = users.where("week = 0").join(levels, "level", "left").join(steps, "step", "left").join(overall)
    lean = lambda share, n, wider: (F.coalesce(F.col(share) * F.col(n), F.lit(0.0)) + 5 * wider) / (F.coalesce(n, F.lit(0)) + 5)
    return now.select("user_id", lean("share", "n", lean("level_share", "level_n", F.col("overall"))).alias("churn_risk"))

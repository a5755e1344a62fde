"""Approximate distinct users per day or bucket for dashboards.

Uses mergeable HLL sketches (``hll_sketch_agg``): each task builds a sketch per
group and only sketches are shuffled, so there is no ``(group, user)``
shuffle as an exact distinct count needs.  While a group has few distinct
values the sketch stores them as a list of hashed coupons, which makes small
counts exact up to hash collisions; ``lg_k = 14`` keeps the relative standard
error near 0.8% for large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.time import BUCKET_MINUTES, bucket_start
from pulsekit.operators.activity import action_counts

DEFAULT_LG_K = 14


def approx_distinct(col: str, lg_k: int = DEFAULT_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("long")


def approx_daily_active_users(feed: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Approximate DAU per day with feed rows; only sketches are shuffled."""
    return feed.where(F.col("time").isNotNull()).groupBy(F.to_date("time").alias("date")).agg(approx_distinct("user_id", lg_k).alias("dau_approx"))


def approx_bucket_users(feed: DataFrame, lg_k: int = DEFAULT_LG_K, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Approximate distinct users with exact views and likes per non-empty bucket."""
    return (
        feed.where(F.col("time").isNotNull())
        .groupBy(bucket_start("time", minutes).alias("ts"))
        .agg(approx_distinct("user_id", lg_k).alias("users_approx"), *action_counts())
    )

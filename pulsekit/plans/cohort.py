"""The demographic slice report: per day, feed and messenger totals by gender, OS and age.

``cohort_slice_report`` is the daily job for yesterday; ``cohort_slices_all_days``
computes every day at once (as a backfill does).  Two variants change one
rule each: ``cohort_report_receive_only`` also credits users who only received
messages, and ``cohort_report_latest_attributes`` counts each user once under
the attributes it reported last.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit import DEFAULT_AS_OF
from pulsekit.functions.time import on_days, report_day
from pulsekit.operators import activity as act
from pulsekit.sources import lake, tables
from pulsekit.streaming import incremental


def slice_rows_for_day(feed: DataFrame, messages: DataFrame, day: date, sender_tuples: DataFrame | None = None) -> DataFrame:
    """The slice report rows of one day.

    Only the day's events are aggregated (the date predicate reaches the
    Parquet scan as a range); the senders' attribute tuples come from all
    message history, as the report's user dimension.  ``sender_tuples`` may be
    a stored tuple table kept current incrementally, which spares the daily
    job the scan of all message history.
    """
    feed_day = feed.where(on_days([day]))
    messages_day = messages.where(on_days([day]))
    tuples = act.sender_attribute_tuples(messages) if sender_tuples is None else sender_tuples
    return act.slice_by_dimensions(act.user_day_activity(feed_day, messages_day, tuples))


def slice_rows_receive_only(feed: DataFrame, messages: DataFrame, day: date) -> DataFrame:
    """Slice rows of one day that also credit users who received but did not send.

    Such a user's received counts attach, with zero sent counts, to every
    attribute tuple it reported in either log; senders keep their tuples from
    message history only.
    """
    feed_day = feed.where(on_days([day]))
    messages_day = messages.where(on_days([day]))
    facts = act.message_day_facts(messages_day, senders_only=False)
    sender_facts = facts.where(F.col("messages_sent").isNotNull()).join(act.sender_attribute_tuples(messages), "user_id")
    receive_only = facts.where(F.col("messages_sent").isNull())
    receive_facts = receive_only.join(act.reported_attribute_tuples(feed, messages), "user_id").select(
        "user_id", *act.ATTRIBUTES, "event_date", F.lit(0).cast("long").alias("messages_sent"),
        F.lit(0).cast("long").alias("users_sent"), "messages_received", "users_received",
    )
    message_facts = sender_facts.select(*receive_facts.columns).unionByName(receive_facts)
    return act.slice_by_dimensions(act.merge_user_day(act.user_day_feed_activity(feed_day), message_facts))


def slice_rows_latest_attributes(feed: DataFrame, messages: DataFrame, as_of: datetime) -> DataFrame:
    """Slice rows of the report day counting each active user once, under its latest attributes."""
    day = report_day(as_of)
    feed_day = act.timed(feed.where(on_days([day])))
    messages_day = act.timed(messages.where(on_days([day])))
    zero = F.lit(0).cast("long")
    feed_part = feed_day.groupBy("user_id").agg(*act.action_counts()).select(
        "user_id", "views", "likes", zero.alias("messages_sent"), zero.alias("users_sent")
    )
    sent_part = messages_day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent")
    ).select("user_id", zero.alias("views"), zero.alias("likes"), "messages_sent", "users_sent")
    active = feed_part.unionByName(sent_part).groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ["views", "likes", "messages_sent", "users_sent"]]
    )
    received = (
        messages_day.where(F.col("receiver_id").isNotNull())
        .groupBy(F.col("receiver_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received"))
    )
    attrs = act.latest_attributes(feed, messages, before=as_of).drop("last_seen")
    facts = (
        active.join(received, "user_id", "left")
        .fillna(0, act.RECEIVED_MEASURES)
        .join(attrs, "user_id")
        .withColumn("event_date", F.lit(day))
    )
    return act.slice_by_dimensions(facts)


def cohort_slice_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, report_table: str | None = None,
    sender_tuples_table: str | None = None,
) -> DataFrame:
    """Daily job: yesterday's slices, stored into the report table (created if absent).

    The day's partition of the table is replaced, also by nothing on a day
    without events; other days stay as they were. A new table has 64-bit
    measures, an existing 32-bit one keeps its type and refuses larger sums; the returned rows are the stored day read back.  With
    ``sender_tuples_table`` (maintained by the incremental tuple merge) the
    job reads only the day's events.
    """
    day = report_day(as_of)
    tuples = None
    if sender_tuples_table:
        tuples = incremental.read_sender_tuples(spark, sender_tuples_table)
    rows = slice_rows_for_day(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir), day, tuples)
    table = report_table or tables.new_table_path(spark, "cohort_slices")
    measures = tables.measure_type(spark, table)
    tables.replace_partition(tables.as_report_rows(rows, measures), table, "event_date", day)
    stored = tables.read_report_table(spark, table, measures).where(F.col("event_date") == F.lit(day))
    return stored.select(
        "event_date", "dimension", "dimension_value", *[F.col(m).cast("long").alias(m) for m in act.SLICE_MEASURES]
    )


def cohort_slices_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slice report for every day in the logs, in one aggregation."""
    feed, messages = lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir)
    return act.slice_by_dimensions(act.user_day_activity(feed, messages))


def cohort_report_receive_only(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return slice_rows_receive_only(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir), report_day(as_of))


def cohort_report_latest_attributes(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return slice_rows_latest_attributes(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir), as_of)


def user_day_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.user_day_feed_activity(lake.feed_actions(spark, data_dir))


def user_day_messages_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.user_day_messages_sent(lake.message_actions(spark, data_dir))


def user_day_messages_received(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.user_day_messages_received(lake.message_actions(spark, data_dir))


def sender_attribute_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.sender_attribute_tuples(lake.message_actions(spark, data_dir))


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = act.user_day_activity(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir))
    return merged.select("user_id", *act.ATTRIBUTES, "event_date", "views", "likes", "messages_sent",
                         "users_sent", "messages_received", "users_received")


def user_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.latest_attributes(lake.feed_actions(spark, data_dir), lake.message_actions(spark, data_dir))


# Reference SQL (DuckDB dialect) over the raw tables, for the default report day 2025-04-30.
# It states the merge as a full outer join with NULL-safe keys, independently of the job's
# union-and-aggregate formulation.

_SLICE_CTES = """
feed_day AS (
    SELECT user_id, os, gender, age, CAST(time AS DATE) AS event_date,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions WHERE time IS NOT NULL {feed_where} GROUP BY ALL),
tuples AS (SELECT DISTINCT user_id, os, gender, age FROM message_actions),
sent AS (
    SELECT user_id, CAST(time AS DATE) AS event_date, count(*) AS messages_sent,
           count(DISTINCT reciever_id) AS users_sent
    FROM message_actions WHERE time IS NOT NULL {msg_where} GROUP BY ALL),
recv AS (
    SELECT reciever_id AS user_id, CAST(time AS DATE) AS event_date, count(*) AS messages_received,
           count(DISTINCT user_id) AS users_received
    FROM message_actions WHERE time IS NOT NULL AND reciever_id IS NOT NULL {msg_where} GROUP BY ALL),
msg AS (
    SELECT t.user_id, t.os, t.gender, t.age, s.event_date, s.messages_sent, s.users_sent,
           coalesce(r.messages_received, 0) AS messages_received, coalesce(r.users_received, 0) AS users_received
    FROM sent s JOIN tuples t ON t.user_id = s.user_id
    LEFT JOIN recv r ON r.user_id = s.user_id AND r.event_date = s.event_date)
"""

_MERGE_CTE = """
merged AS (
    SELECT coalesce(f.user_id, m.user_id) AS user_id,
           CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE m.os END AS os,
           CASE WHEN f.user_id IS NOT NULL THEN f.gender ELSE m.gender END AS gender,
           CASE WHEN f.user_id IS NOT NULL THEN f.age ELSE m.age END AS age,
           coalesce(f.event_date, m.event_date) AS event_date,
           coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
           coalesce(m.messages_sent, 0) AS messages_sent, coalesce(m.users_sent, 0) AS users_sent,
           coalesce(m.messages_received, 0) AS messages_received, coalesce(m.users_received, 0) AS users_received
    FROM feed_day f FULL OUTER JOIN {msg} m
      ON f.user_id = m.user_id AND f.event_date = m.event_date AND f.os IS NOT DISTINCT FROM m.os
     AND f.gender IS NOT DISTINCT FROM m.gender AND f.age IS NOT DISTINCT FROM m.age)
"""

_SLICES = """
SELECT event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM (
    SELECT event_date, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value, * EXCLUDE (event_date)
    FROM merged WHERE gender IS NOT NULL
    UNION ALL
    SELECT event_date, 'os', os, * EXCLUDE (event_date) FROM merged WHERE os IS NOT NULL
    UNION ALL
    SELECT event_date, 'age', CAST(age AS VARCHAR), * EXCLUDE (event_date) FROM merged WHERE age IS NOT NULL)
GROUP BY event_date, dimension, dimension_value
"""

_DAY = "AND CAST(time AS DATE) = DATE '2025-04-30'"

COHORT_SLICE_REPORT_SQL = (
    "WITH " + _SLICE_CTES.format(feed_where=_DAY, msg_where=_DAY) + "," + _MERGE_CTE.format(msg="msg") + _SLICES
)

COHORT_SLICES_ALL_DAYS_SQL = (
    "WITH " + _SLICE_CTES.format(feed_where="", msg_where="") + "," + _MERGE_CTE.format(msg="msg") + _SLICES
)

USER_DAY_ACTIVITY_SQL = (
    "WITH " + _SLICE_CTES.format(feed_where="", msg_where="") + "," + _MERGE_CTE.format(msg="msg")
    + " SELECT user_id, os, gender, age, event_date, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,"
    " CAST(messages_sent AS BIGINT) AS messages_sent, CAST(users_sent AS BIGINT) AS users_sent,"
    " CAST(messages_received AS BIGINT) AS messages_received, CAST(users_received AS BIGINT) AS users_received FROM merged"
)

COHORT_REPORT_RECEIVE_ONLY_SQL = (
    "WITH " + _SLICE_CTES.format(feed_where=_DAY, msg_where=_DAY) + """,
all_tuples AS (
    SELECT DISTINCT user_id, os, gender, age FROM (
        SELECT user_id, os, gender, age FROM feed_actions
        UNION ALL SELECT user_id, os, gender, age FROM message_actions)),
receive_only AS (
    SELECT t.user_id, t.os, t.gender, t.age, r.event_date, 0 AS messages_sent, 0 AS users_sent,
           r.messages_received, r.users_received
    FROM recv r JOIN all_tuples t ON t.user_id = r.user_id
    WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.user_id = r.user_id AND s.event_date = r.event_date)),
msg_all AS (SELECT * FROM msg UNION ALL SELECT * FROM receive_only),"""
    + _MERGE_CTE.format(msg="msg_all") + _SLICES
)

COHORT_REPORT_LATEST_ATTRIBUTES_SQL = """
WITH rows_before AS (
    SELECT user_id, time, os, gender, age FROM feed_actions WHERE time IS NOT NULL AND time < TIMESTAMP '2025-05-01 00:00:00'
    UNION ALL
    SELECT user_id, time, os, gender, age FROM message_actions WHERE time IS NOT NULL AND time < TIMESTAMP '2025-05-01 00:00:00'),
attrs AS (
    SELECT user_id, os, gender, age FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, os ASC NULLS FIRST,
                                     gender ASC NULLS FIRST, age ASC NULLS FIRST) AS rn
        FROM rows_before) WHERE rn = 1),
f AS (SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
      FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-04-30' GROUP BY 1),
s AS (SELECT user_id, count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
      FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-04-30' GROUP BY 1),
r AS (SELECT reciever_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
      FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-04-30' AND reciever_id IS NOT NULL GROUP BY 1),
p AS (SELECT user_id FROM f UNION SELECT user_id FROM s),
merged AS (
    SELECT DATE '2025-04-30' AS event_date, a.os, a.gender, a.age,
           coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
           coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent,
           coalesce(r.messages_received, 0) AS messages_received, coalesce(r.users_received, 0) AS users_received
    FROM p JOIN attrs a ON a.user_id = p.user_id
    LEFT JOIN f ON f.user_id = p.user_id LEFT JOIN s ON s.user_id = p.user_id LEFT JOIN r ON r.user_id = p.user_id)
""" + _SLICES

USER_DAY_FEED_ACTIVITY_SQL = """
SELECT user_id, os, gender, age, CAST(time AS DATE) AS event_date,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions WHERE time IS NOT NULL GROUP BY ALL
"""

USER_DAY_MESSAGES_SENT_SQL = """
SELECT user_id, CAST(time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS messages_sent,
       CAST(count(DISTINCT reciever_id) AS BIGINT) AS users_sent
FROM message_actions WHERE time IS NOT NULL GROUP BY ALL
"""

USER_DAY_MESSAGES_RECEIVED_SQL = """
SELECT reciever_id AS receiver_id, CAST(time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS messages_received,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
FROM message_actions WHERE time IS NOT NULL AND reciever_id IS NOT NULL GROUP BY ALL
"""

SENDER_ATTRIBUTE_TUPLES_SQL = "SELECT DISTINCT user_id, os, gender, age FROM message_actions"

USER_LATEST_ATTRIBUTES_SQL = """
SELECT user_id, time AS last_seen, os, gender, age FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, os ASC NULLS FIRST,
                                 gender ASC NULLS FIRST, age ASC NULLS FIRST) AS rn
    FROM (SELECT user_id, time, os, gender, age FROM feed_actions WHERE time IS NOT NULL
          UNION ALL SELECT user_id, time, os, gender, age FROM message_actions WHERE time IS NOT NULL))
WHERE rn = 1
"""

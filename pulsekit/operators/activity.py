"""Per-user daily facts and the demographic slice report built from them.

The slice report sums, per day and per value of gender, operating system and
age, each user's feed views and likes and messenger counts.  Its rules:

* feed facts are kept per reported ``(user_id, os, gender, age)`` tuple;
* message facts exist only for users who sent on the day; they carry the
  messages the user sent and received that day and attach to *every* distinct
  attribute tuple the user ever sent with, so they repeat per tuple;
* feed and message facts merge on user, the three attributes and day, with
  NULL attributes matching each other; missing measures are 0;
* slices drop NULL dimension values and sum per-user distinct counts, so the
  ``users_*`` measures count sender-recipient pairs, not people.

All aggregation is pushed before the joins, so joins see one row per user-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.time import epoch_micros, event_date, ntz_literal
from pulsekit.operators.dealing import dealt, parts_for

ATTRIBUTES = ["os", "gender", "age"]
DIMENSIONS = ["gender", "os", "age"]
FEED_MEASURES = ["views", "likes"]
SENT_MEASURES = ["messages_sent", "users_sent"]
RECEIVED_MEASURES = ["messages_received", "users_received"]
USER_DAY_MEASURES = FEED_MEASURES + SENT_MEASURES + RECEIVED_MEASURES
SLICE_MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]


def timed(df: DataFrame) -> DataFrame:
    """Rows with an event time, tagged with their calendar day."""
    return df.where(F.col("time").isNotNull()).withColumn("event_date", event_date("time"))


def action_counts() -> list:
    """Views and likes, counting only the exact action values."""
    return [
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    ]


def user_day_feed_activity(feed: DataFrame) -> DataFrame:
    """Views and likes per ``(user_id, os, gender, age, event_date)``; other actions give zeros."""
    return timed(feed).groupBy("user_id", *ATTRIBUTES, "event_date").agg(*action_counts())


def feed_events(feed: DataFrame) -> DataFrame:
    """Each feed row under the keys of ``user_day_feed_activity``, with its own views and likes: 1 or 0."""
    of = lambda action: F.when(F.col("action") == action, 1).otherwise(0)
    return timed(feed).select("user_id", *ATTRIBUTES, "event_date", of("view").alias("views"), of("like").alias("likes"))


def user_day_messages_sent(messages: DataFrame) -> DataFrame:
    """Messages sent and distinct non-null recipients per sender and day."""
    return (
        timed(messages)
        .groupBy("user_id", "event_date")
        .agg(F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent"))
    )


def user_day_messages_received(messages: DataFrame) -> DataFrame:
    """Messages received and distinct senders per recipient and day.

    Popular recipients are hot keys; the distinct count is planned as an
    aggregation on ``(recipient, day, sender)`` first, so a hot recipient is
    spread over its senders before the final per-recipient merge.
    """
    return (
        timed(messages)
        .where(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id", "event_date")
        .agg(F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received"))
    )


def sender_attribute_tuples(messages: DataFrame, parts: int = 0) -> DataFrame:
    """Every distinct ``(user_id, os, gender, age)`` a sender reported, whatever the time."""
    return dealt(messages.select("user_id", *ATTRIBUTES), parts, "user_id").distinct()


def reported_attribute_tuples(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every distinct attribute tuple a user reported in either log, whatever the time."""
    return feed.select("user_id", *ATTRIBUTES).unionByName(messages.select("user_id", *ATTRIBUTES)).distinct()


def sender_day_facts(messages: DataFrame, tuples: DataFrame | None = None, parts: int = 0) -> DataFrame:
    """Message facts of each sender-day, repeated for each of the sender's attribute tuples.

    ``messages`` may be limited to the days being reported; ``tuples`` must
    cover all message history (by default derived from ``messages``). Counts and
    join are done in ``parts`` parts, or as Spark plans them for 0.
    """
    tuples = sender_attribute_tuples(messages, parts) if tuples is None else dealt(tuples, parts, "user_id")
    return dealt(message_day_facts(messages, parts=parts), parts, "user_id").join(tuples, "user_id")


def message_day_facts(messages: DataFrame, senders_only: bool = True, parts: int = 0) -> DataFrame:
    """Sent and received counts of every sender-day, from one pass over the messages.

    Each message is counted twice, once as its sender's (partner: the
    recipient) and once as its recipient's (partner: the sender).  Grouping on
    ``(user, day, role, partner)`` spreads a hot recipient over its senders;
    the second grouping folds the roles into one row per user-day and keeps
    the days the user sent on, received counts defaulting to 0.  This replaces
    two scans, two aggregations and their join with one scan and one chain.
    With ``senders_only=False`` days a user only received on are kept too,
    with NULL sent counts. Both groupings are done in ``parts`` parts, or as
    Spark plans them for 0.
    """
    sides = F.array(
        F.struct(F.col("user_id").alias("uid"), F.lit(True).alias("sent"), F.col("receiver_id").alias("partner")),
        F.struct(F.col("receiver_id").alias("uid"), F.lit(False).alias("sent"), F.col("user_id").alias("partner")),
    )
    roles = timed(messages).select("event_date", F.inline(sides)).where(F.col("uid").isNotNull())
    pair = ["uid", "event_date", "sent", "partner"]
    pairs = dealt(dealt(roles, parts, *pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("n")), parts, "uid", "event_date")
    sent, has_partner = F.col("sent"), F.col("partner").isNotNull()
    facts = pairs.groupBy(F.col("uid").alias("user_id"), "event_date").agg(
        F.sum(F.when(sent, F.col("n"))).alias("messages_sent"),
        F.when(F.count_if(sent) > 0, F.count_if(sent & has_partner)).alias("users_sent"),
        F.coalesce(F.sum(F.when(~sent, F.col("n"))), F.lit(0)).alias("messages_received"),
        F.count_if(~sent & has_partner).alias("users_received"),
    )
    return facts.where(F.col("messages_sent").isNotNull()) if senders_only else facts


def merge_user_day(feed_facts: DataFrame, message_facts: DataFrame, parts: int = 0) -> DataFrame:
    """Outer merge of feed and message facts on user, attributes and day.

    Written as a union followed by one aggregation: grouping treats NULL
    attributes as equal, missing measures become 0, and the merge costs a
    single shuffle instead of a full outer join's two. Either side may have
    several rows for the same keys; they are summed.
    """
    keys = ["user_id", *ATTRIBUTES, "event_date"]

    def padded(df: DataFrame) -> DataFrame:
        return df.select(
            *keys, *[(F.col(m) if m in df.columns else F.lit(0)).cast("long").alias(m) for m in USER_DAY_MEASURES]
        )

    return (
        dealt(padded(feed_facts).unionByName(padded(message_facts)), parts, *keys)
        .groupBy(*keys)
        .agg(*[F.sum(m).alias(m) for m in USER_DAY_MEASURES])
    )


def user_day_activity(feed: DataFrame, messages: DataFrame, tuples: DataFrame | None = None) -> DataFrame:
    """Merged feed and messenger facts per user, attribute tuple and day.

    ``feed`` and ``messages`` may be limited to the reported days; ``tuples``
    (the senders' attribute tuples over all history) defaults to the tuples of
    ``messages``, which is right only when ``messages`` is the whole log.
    """
    parts = parts_for(feed, messages)
    return merge_user_day(feed_events(feed), sender_day_facts(messages, tuples, parts), parts)


def slice_by_dimensions(user_day: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Sums of the six measures per day and value of each dimension, stacked in one table.

    One aggregation with grouping sets computes all slices in a single pass;
    the slice a row belongs to comes from ``grouping_id``, not from nullness,
    and NULL dimension values are dropped afterwards.
    """
    dims = list(dimensions)
    sets = [["event_date", d] for d in dims]
    grouped = user_day.groupingSets(sets, "event_date", *dims).agg(
        F.grouping_id().alias("_gid"), *[F.sum(m).alias(m) for m in SLICE_MEASURES]
    )
    # grouping_id over (event_date, *dims) sets bit (n-1-i) for each dimension i not grouped.
    n = len(dims)
    full = (1 << n) - 1
    label = None
    value = None
    for i, d in enumerate(dims):
        gid = full ^ (1 << (n - 1 - i))
        hit = F.col("_gid") == F.lit(gid)
        label = F.when(hit, F.lit(d)) if label is None else label.when(hit, F.lit(d))
        value = F.when(hit, F.col(d).cast("string")) if value is None else value.when(hit, F.col(d).cast("string"))
    return (
        grouped.select(
            "event_date",
            label.alias("dimension"),
            value.alias("dimension_value"),
            *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in SLICE_MEASURES],
        )
        .where(F.col("dimension_value").isNotNull())
    )


def latest_attributes(*logs: DataFrame, before=None) -> DataFrame:
    """Each user's most recently reported ``(os, gender, age)`` over the given logs.

    ``last_seen`` is the user's greatest event time (optionally only times
    before ``before``); ties on that time go to the smallest tuple, NULLs
    first.  Encoded as one ``min`` over a struct whose first field is the
    negated time, so the choice is a single partial-then-final aggregation and
    a hot user is reduced on the map side.
    """
    rows = None
    for log in logs:
        part = log.select("user_id", "time", *ATTRIBUTES)
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(F.col("time").isNotNull())
    if before is not None:
        rows = rows.where(F.col("time") < ntz_literal(before))
    rows = rows.groupBy("user_id", *ATTRIBUTES).agg(F.max("time").alias("time"))
    micros = epoch_micros("time")
    best = rows.groupBy("user_id").agg(
        F.min(F.struct((-micros).alias("neg_micros"), *[F.col(a) for a in ATTRIBUTES])).alias("_best"),
        F.max("time").alias("last_seen"),
    )
    return best.select("user_id", "last_seen", *[F.col(f"_best.{a}").alias(a) for a in ATTRIBUTES])

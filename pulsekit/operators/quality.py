"""Counts of the known defects of the raw logs: the validation report of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.dealing import dealt, parts_for

STANDARD_OS = ("Android", "iOS")


def _checks_table(df: DataFrame, table: str, checks: dict) -> DataFrame:
    """One aggregation computing every check, reshaped to ``(table_name, check_name, row_count)``.

    ``repeated_row`` is the row count minus the distinct row count; the
    distinct count runs over a struct of all columns, so NULLs compare equal.
    """
    aggs = [F.count_if(cond).alias(name) for name, cond in checks.items()]
    aggs.append((F.count(F.lit(1)) - F.count_distinct("_row")).alias("repeated_row"))
    names = list(checks) + ["repeated_row"]
    rows = dealt(df.select(F.struct(*df.columns).alias("_row")), parts_for(df), "_row").select("_row", "_row.*")
    row = rows.agg(*aggs).select(*[F.col(n).cast("long").alias(n) for n in names])
    return row.unpivot([], names, "check_name", "row_count").select(
        F.lit(table).alias("table_name"), "check_name", "row_count"
    )


def _os_checks() -> dict:
    return {
        "null_os": F.col("os").isNull(),
        "null_gender": F.col("gender").isNull(),
        "null_age": F.col("age").isNull(),
        "nonstandard_os": F.col("os").isNotNull() & ~F.col("os").isin(*STANDARD_OS),
    }


def feed_quality(feed: DataFrame) -> DataFrame:
    checks = {
        "null_time": F.col("time").isNull(),
        "unknown_action": F.col("action").isNull() | ~F.col("action").isin("view", "like"),
        **_os_checks(),
        "null_source": F.col("source").isNull(),
    }
    return _checks_table(feed, "feed_actions", checks)


def message_quality(messages: DataFrame) -> DataFrame:
    """Checks of the raw message log (recipient column ``reciever_id`` or ``receiver_id``)."""
    rcv = "reciever_id" if "reciever_id" in messages.columns else "receiver_id"
    checks = {
        "null_time": F.col("time").isNull(),
        "null_receiver": F.col(rcv).isNull(),
        "self_message": F.coalesce(F.col(rcv) == F.col("user_id"), F.lit(False)),
        **_os_checks(),
    }
    return _checks_table(messages, "message_actions", checks)


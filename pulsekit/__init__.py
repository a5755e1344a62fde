"""pulsekit: product analytics for a social app's feed and messenger event logs, on Spark.

The library computes the daily engagement reports (demographic slices, feed
summary, KPI comparisons, new users by acquisition source), fifteen-minute
anomaly alerts, their notification texts and chart series, and the streaming
and incremental versions of those jobs.  Every job is a Spark DataFrame plan:
operators take DataFrames and return DataFrames, and the plan-level jobs take a
lake folder holding the raw tables.
"""

from datetime import datetime

#: Default logical run time of the daily jobs; the report day is the day before.
DEFAULT_AS_OF = datetime(2025, 5, 1, 0, 0, 0)

__all__ = ["DEFAULT_AS_OF"]

"""Dealing large tables into parts of a bounded size, so that a task's memory does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of one part, about.
ROWS = 500_000
#: Rows of one part, about, in tables so large that parts have to grow.
MOST_ROWS = 5_000_000


def parts_for(*frames: DataFrame) -> int:
    """Number of parts for all rows of ``frames``; 0 if Spark's own partitions, at least one for each core, are small enough.

    Up to Spark's threshold for shuffles without sorting, a task passes rows on as it reads them; with more
    parts, it first holds its whole input in memory. So parts grow to ``MOST_ROWS`` before there are more of them.
    """
    context = frames[0].sparkSession.sparkContext
    rows, cores = sum(frame.count() for frame in frames), context.defaultParallelism
    parts, unsorted = -(-rows // ROWS), int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return max(min(parts, max(unsorted, cores)), -(-rows // MOST_ROWS)) if parts > cores else 0


def dealt(frame: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``frame`` in ``parts`` parts, rows with equal keys together; as it is for 0."""
    return frame.repartition(parts, *keys) if parts else frame


def dealt_in_order(frame: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Like ``dealt``, with neighbouring keys together, so that few parts hold rows of the same day."""
    return frame.repartitionByRange(parts, *keys) if parts else frame

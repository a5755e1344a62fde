"""Anomaly detectors over per-metric bucket series.

A series is a DataFrame of ``(metric, ts, value)`` (plus optional extra key
columns); rows are ordered by ``ts`` within a series and windows count rows,
not time, so empty buckets are simply absent.  Each detector gives *every*
row the verdict it would get if it were the newest bucket, which is what the
fifteen-minute alert job checks for its last bucket.

The interquartile detector: for row ``i`` with ``n`` rows before it,
``q25``/``q75`` are the linearly interpolated quartiles of rows ``i-n..i-1``;
the raw fences are ``q25 - a*iqr`` and ``q75 + a*iqr``.  The verdict band
averages the raw fences of rows ``i-2..i`` (the trailing half of a centred
five-row mean: later rows are not known when ``i`` is newest); the chart band
averages rows ``i-2..i+2``.  A value alerts when strictly outside the verdict
band.

Windows are partitioned by series and run on aggregated buckets, so their
size grows with the time span, not with the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.numeric import relative_deviation

SERIES_KEYS = ["metric"]


def _ordered(keys) -> Window:
    return Window.partitionBy(*keys).orderBy("ts")


def _breach(value: Column, low: Column, up: Column) -> Column:
    return F.when((value < low) | (value > up), F.lit(1)).otherwise(F.lit(0)).cast("int")


def quartiles(frame: Window, n: int) -> tuple[Column, Column]:
    """Interpolated quartiles of ``value`` over ``frame``; NULL unless the frame holds ``n`` rows."""
    full = F.count("value").over(frame) == F.lit(n)
    return F.when(full, F.percentile("value", 0.25).over(frame)), F.when(full, F.percentile("value", 0.75).over(frame))


def moments(frame: Window, n: int) -> tuple[Column, Column]:
    """Mean and sample deviation of ``value`` over ``frame``; NULL unless it holds ``n`` rows.

    The variance comes from sums, ``(n*sum(x^2) - sum(x)^2) / (n*(n-1))``:
    exact for count series and independent of the order rows are merged in.
    """
    full = F.count("value").over(frame) == F.lit(n)
    total = F.sum("value").over(frame)
    squares = F.sum(F.col("value") * F.col("value")).over(frame)
    variance = F.greatest(F.lit(0.0), F.lit(float(n)) * squares - total * total) / F.lit(float(n * (n - 1)))
    return F.when(full, total / F.lit(float(n))), F.when(full, F.sqrt(variance))


def iqr_raw_fences(series: DataFrame, a: float = 3.0, n: int = 5, keys=SERIES_KEYS) -> DataFrame:
    """Quartiles of the ``n`` previous rows and the raw fences; NULL until ``n`` rows exist."""
    q25, q75 = quartiles(_ordered(keys).rowsBetween(-n, -1), n)
    out = series.withColumn("q25", q25).withColumn("q75", q75).withColumn("iqr", F.col("q75") - F.col("q25"))
    return out.withColumn("raw_low", F.col("q25") - F.lit(float(a)) * F.col("iqr")).withColumn(
        "raw_up", F.col("q75") + F.lit(float(a)) * F.col("iqr")
    )


def smoothed_bands(fences: DataFrame, smooth: int = 5, keys=SERIES_KEYS) -> DataFrame:
    """Verdict band (trailing mean of raw fences) and chart band (centred mean)."""
    half = smooth // 2
    trailing = _ordered(keys).rowsBetween(-half, 0)
    centred = _ordered(keys).rowsBetween(-half, smooth - 1 - half)
    return (
        fences.withColumn("low", F.avg("raw_low").over(trailing))
        .withColumn("up", F.avg("raw_up").over(trailing))
        .withColumn("chart_low", F.avg("raw_low").over(centred))
        .withColumn("chart_up", F.avg("raw_up").over(centred))
    )


def iqr_bands(series: DataFrame, a: float = 3.0, n: int = 5, smooth: int = 5, keys=SERIES_KEYS) -> DataFrame:
    """Interquartile bands and a verdict for every row of every series."""
    bands = smoothed_bands(iqr_raw_fences(series, a, n, keys), smooth, keys)
    return bands.withColumn("is_alert", _breach(F.col("value"), F.col("low"), F.col("up")))


def sigma_bands(series: DataFrame, k: float = 3.0, n: int = 5, keys=SERIES_KEYS) -> DataFrame:
    """Mean plus or minus ``k`` sample deviations of the ``n`` previous rows, and a verdict."""
    mean, sd = moments(_ordered(keys).rowsBetween(-n, -1), n)
    out = series.withColumn("mean", mean).withColumn("sd", sd)
    out = out.withColumn("low", F.col("mean") - F.lit(float(k)) * F.col("sd")).withColumn(
        "up", F.col("mean") + F.lit(float(k)) * F.col("sd")
    )
    return out.withColumn("is_alert", _breach(F.col("value"), F.col("low"), F.col("up")))


def with_deviation(series: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """``previous`` value of the series and ``deviation = |1 - value / previous|``."""
    prev = F.lag("value", 1).over(_ordered(keys))
    return series.withColumn("previous", prev).withColumn("deviation", relative_deviation("value", "previous"))


def last_rows(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """The newest row of each series (the bucket an alert run judges)."""
    newest = F.max("ts").over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).where(F.col("ts") == F.col("_newest")).drop("_newest")


def judge_latest(series: DataFrame, a: float = 3.0, n: int = 5, smooth: int = 5, keys=SERIES_KEYS) -> DataFrame:
    """The last row of each series with its band and deviation, whether it alerts or not."""
    judged = with_deviation(iqr_bands(series, a, n, smooth, keys), keys)
    return last_rows(judged, keys)


ALERT_COLUMNS = ["metric", "ts", "value", "low", "up", "deviation"]


def alerts_of(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("is_alert") == 1).select(*ALERT_COLUMNS)

"""Detector evaluation over the whole feed history and the replay of every alert run.

``detector_backtest`` counts, per metric, how many buckets each detector
setting would have judged and flagged; all settings are computed in one
windowed pass over the bucket series.  ``detector_choice`` picks one setting
per metric from those counts.  ``alert_run_replay`` lists every alert the
fifteen-minute run would have sent at each quarter hour of a period.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.time import BUCKET_MINUTES, day_start, floor_to_bucket, ntz_literal, time_between
from pulsekit.operators import buckets as bk
from pulsekit.operators import detectors as det
from pulsekit.plans import alerts
from pulsekit.sources import lake

MULTIPLIERS = (2.0, 3.0)
WINDOW_SIZES = (5, 10)


def backtest(series: DataFrame, multipliers=MULTIPLIERS, window_sizes=WINDOW_SIZES, smooth: int = 5) -> DataFrame:
    """Judged buckets, alerts and alert rate per ``(metric, method, multiplier, window_size)``.

    The interquartile verdict band is the trailing mean of the raw fences over
    ``smooth // 2 + 1`` rows, as in the alert run; the sigma band is used as is.
    """
    w = Window.partitionBy("metric").orderBy("ts")
    trailing = w.rowsBetween(-(smooth // 2), 0)
    frames = {n: w.rowsBetween(-n, -1) for n in window_sizes}
    # Each statistic is a column of its own first, so that it is computed once for all settings.
    statistics = [
        c.alias(f"{name}_{n}") for n, frame in frames.items()
        for name, c in zip(("q25", "q75", "mean", "sd"), (*det.quartiles(frame, n), *det.moments(frame, n)))
    ]
    series = series.select("metric", "ts", "value", *statistics)
    cols, settings = [], []
    for n in window_sizes:
        q25, q75, mean, sd = (F.col(f"{name}_{n}") for name in ("q25", "q75", "mean", "sd"))
        for m in multipliers:
            tag = f"{n}_{int(m * 10)}"
            cols += [(q25 - F.lit(m) * (q75 - q25)).alias(f"iqr_rl_{tag}"), (q75 + F.lit(m) * (q75 - q25)).alias(f"iqr_ru_{tag}"),
                     (mean - F.lit(m) * sd).alias(f"sigma_l_{tag}"), (mean + F.lit(m) * sd).alias(f"sigma_u_{tag}")]
            settings.append((n, m, tag))
    raw = series.select("metric", "ts", "value", *cols)
    smoothed = raw.select(
        "metric", "ts", "value",
        *[F.avg(f"iqr_rl_{t}").over(trailing).alias(f"iqr_l_{t}") for _, _, t in settings],
        *[F.avg(f"iqr_ru_{t}").over(trailing).alias(f"iqr_u_{t}") for _, _, t in settings],
        *[F.col(f"sigma_l_{t}") for _, _, t in settings],
        *[F.col(f"sigma_u_{t}") for _, _, t in settings],
    )
    cases = []
    for n, m, t in settings:
        for method in ("iqr", "sigma"):
            cases.append(F.struct(F.lit(method).alias("method"), F.lit(float(m)).alias("multiplier"),
                                  F.lit(n).alias("window_size"), F.col(f"{method}_l_{t}").alias("low"),
                                  F.col(f"{method}_u_{t}").alias("up")))
    long = smoothed.select("metric", "value", F.explode(F.array(*cases)).alias("s")).select("metric", "value", "s.*")
    judged = F.col("low").isNotNull() & F.col("up").isNotNull()
    return (
        long.groupBy("metric", "method", "multiplier", "window_size")
        .agg(F.count_if(judged).alias("judged"),
             F.count_if((F.col("value") < F.col("low")) | (F.col("value") > F.col("up"))).alias("alerts"))
        .select("metric", "method", "multiplier", F.col("window_size").cast("int"), F.col("judged").cast("long"),
                F.col("alerts").cast("long"), F.try_divide(F.col("alerts").cast("double"), F.col("judged")).alias("alert_rate"))
    )


def detector_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(alerts.metric_bucket_series(spark, data_dir))


def choose_detectors(results: DataFrame, target_rate: float = 0.01) -> DataFrame:
    """Per metric, the setting whose alert rate is closest to ``target_rate``.

    An alert system should flag rare buckets: a rate far above the target
    means noisy alerts, far below means the detector is blind.  Ties prefer
    the setting that judges more buckets, then the robust interquartile
    method, then the wider band.
    """
    distance = F.abs(F.col("alert_rate") - F.lit(target_rate))
    w = Window.partitionBy("metric").orderBy(
        distance.asc_nulls_last(), F.col("judged").desc(), F.col("method").asc(), F.col("multiplier").desc(), F.col("window_size").asc()
    )
    ranked = results.where(F.col("judged") > 0).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank").withColumn("target_rate", F.lit(target_rate))


def detector_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return choose_detectors(detector_backtest(spark, data_dir))


def replay_alert_runs(
    series: DataFrame, first_run: datetime, last_run: datetime, a: float = 3.0, n: int = 5, smooth: int = 5,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Every alert of every run with ``as_of`` on a bucket boundary in ``[first_run, last_run]``.

    A run at ``as_of`` judges the buckets from midnight of the day before up
    to ``as_of``, so each bucket belongs to two run windows: those starting at
    its own midnight and at the midnight before.  The series is split into one
    segment per window start (each bucket copied twice); within a segment a
    bucket's band depends only on earlier buckets, so it is the same in every
    run of that window that sees it.  The bucket is the newest of the runs
    from just after its start up to the next bucket of the segment, so each
    alerting bucket expands into exactly the runs that would have sent it.
    """
    step = timedelta(minutes=minutes)
    first = floor_to_bucket(first_run, minutes)
    if first < first_run:
        first += step
    last = floor_to_bucket(last_run, minutes)
    keys = ["metric", "window_day"]
    seg = series.select(
        "*", F.explode(F.array(F.to_date("ts"), F.date_sub(F.to_date("ts"), 1))).alias("window_day")
    )
    judged = det.with_deviation(det.iqr_bands(seg, a=a, n=n, smooth=smooth, keys=keys), keys)
    judged = judged.withColumn("_next", F.lead("ts").over(Window.partitionBy(*keys).orderBy("ts")))
    interval = F.expr(f"INTERVAL {minutes} MINUTES")
    run_day = F.date_add("window_day", 1).cast("timestamp_ntz")
    last_of_day = run_day + F.expr(f"INTERVAL {24 * 60 - minutes} MINUTES")
    lo = F.greatest(F.col("ts") + interval, run_day, ntz_literal(first))
    hi = F.least(F.coalesce(F.col("_next"), last_of_day), last_of_day, ntz_literal(last))
    alerting = judged.where(F.col("is_alert") == 1).withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    return alerting.select(
        F.explode(F.sequence("_lo", "_hi", interval)).alias("as_of"), "metric", "ts", "value", "low", "up", "deviation"
    )


def alert_run_replay(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2025, 3, 2), last_run: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Every alert the runs from ``first_run`` to ``last_run`` would have sent; reads only the events those runs look at."""
    seen = time_between(day_start(first_run.date()) - timedelta(days=1), last_run + timedelta(minutes=BUCKET_MINUTES))
    series = bk.metric_series(bk.feed_bucket_counts(lake.feed_actions(spark, data_dir).where(seen)), bk.FEED_METRICS)
    return replay_alert_runs(series, first_run, last_run)


# Reference SQL (DuckDB dialect) over the raw tables, for the default settings.

def _backtest_sql() -> str:
    cols, cases = [], []
    for n in WINDOW_SIZES:
        frame = f"(PARTITION BY metric ORDER BY ts ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        full = f"count(value) OVER {frame} = {n}"
        q25 = f"CASE WHEN {full} THEN quantile_cont(value, 0.25) OVER {frame} END"
        q75 = f"CASE WHEN {full} THEN quantile_cont(value, 0.75) OVER {frame} END"
        mean = f"CASE WHEN {full} THEN sum(value) OVER {frame} / {n} END"
        sd = (f"CASE WHEN {full} THEN sqrt(greatest(0, {n} * sum(value * value) OVER {frame}"
              f" - pow(sum(value) OVER {frame}, 2)) / {n * (n - 1)}) END")
        cols += [f"{q25} AS q25_{n}", f"{q75} AS q75_{n}", f"{mean} AS mean_{n}", f"{sd} AS sd_{n}"]
        for m in MULTIPLIERS:
            t = f"{n}_{int(m * 10)}"
            trail = "(PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
            cases.append(f"SELECT metric, value, 'iqr' AS method, {m} AS multiplier, {n} AS window_size, "
                         f"avg(q25_{n} - {m} * (q75_{n} - q25_{n})) OVER {trail} AS low, "
                         f"avg(q75_{n} + {m} * (q75_{n} - q25_{n})) OVER {trail} AS up FROM w")
            cases.append(f"SELECT metric, value, 'sigma', {m}, {n}, mean_{n} - {m} * sd_{n}, mean_{n} + {m} * sd_{n} FROM w")
    return (
        "WITH " + alerts._FEED_BUCKETS_CTE.format(where="") + ", w AS (SELECT metric, ts, value, " + ", ".join(cols)
        + " FROM feed_series), s AS (" + " UNION ALL ".join(cases) + ")"
        + """ SELECT metric, method, CAST(multiplier AS DOUBLE) AS multiplier, CAST(window_size AS INTEGER) AS window_size,
        CAST(count(*) FILTER (WHERE low IS NOT NULL AND up IS NOT NULL) AS BIGINT) AS judged,
        CAST(count(*) FILTER (WHERE value < low OR value > up) AS BIGINT) AS alerts,
        count(*) FILTER (WHERE value < low OR value > up)
            / nullif(count(*) FILTER (WHERE low IS NOT NULL AND up IS NOT NULL), 0) AS alert_rate
        FROM s GROUP BY ALL"""
    )


DETECTOR_BACKTEST_SQL = _backtest_sql()

ALERT_RUN_REPLAY_SQL = (
    "WITH " + alerts._FEED_BUCKETS_CTE.format(where="") + """,
runs AS (SELECT unnest(generate_series(TIMESTAMP '2025-03-02 00:00:00', TIMESTAMP '2025-05-01 00:00:00', INTERVAL 15 MINUTE)) AS as_of),
run_series AS (
    SELECT runs.as_of, feed_series.metric, feed_series.ts, feed_series.value
    FROM runs JOIN feed_series
      ON feed_series.ts >= CAST(CAST(runs.as_of AS DATE) - 1 AS TIMESTAMP) AND feed_series.ts < runs.as_of),"""
    + alerts._IQR_CTE.format(series="run_series", part="as_of, metric").replace(
        "SELECT metric, ts, value,", "SELECT as_of, metric, ts, value,").replace(
        "SELECT metric, ts, value, q25, q75, iqr, previous,", "SELECT as_of, metric, ts, value, q25, q75, iqr, previous,")
    + " SELECT as_of, metric, ts, value, low, up, deviation FROM iqr_v WHERE from_end = 1 AND is_alert = 1"
)

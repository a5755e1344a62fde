"""Hand-worked cases for the rules that are easy to get wrong."""

from datetime import date, datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pulsekit.functions.numeric import round_half_even
from pulsekit.functions.time import bucket_start
from pulsekit.operators import buckets as bk
from pulsekit.operators import detectors as det
from pulsekit.operators import kpis
from pulsekit.plans import cohort
from pulsekit.sources import schemas

FEED_COLS = "user_id bigint, post_id bigint, action string, time timestamp_ntz, os string, gender int, age int, source string"
MSG_COLS = "user_id bigint, receiver_id bigint, time timestamp_ntz, os string, gender int, age int"
D = date(2024, 1, 30)


def ts(day, h=12, m=0, s=0):
    return datetime(2024, 1, day, h, m, s)


def series_df(spark, values, metric="views"):
    rows = [(metric, datetime(2024, 1, 30, 0, 0) + (i * (datetime(2024, 1, 1, 0, 15) - datetime(2024, 1, 1))), float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")


def by_row(df):
    rows = df.orderBy("ts").collect()
    return {i: r for i, r in enumerate(rows)}


@pytest.mark.parametrize(
    "values, expected",
    [
        (
            [10, 12, 11, 13, 12, 11, 12, 40, 12, 11],
            {
                5: (11, 11, 12, 8, 15, 8, 15, 0),
                6: (12, 11, 12, 8, 15, 8.25, 15.25, 0),
                7: (40, 11, 12, 8, 15, 9, 14.6, 1),
                8: (12, 12, 13, 8.3333, 15.3333, 9.25, 14.5, 0),
                9: (11, 12, 12, 9.6667, 14.3333, 9.6667, 14.3333, 0),
            },
        ),
        (
            [10, 10, 10, 10, 10, 10, 10, 20, 20, 20],
            {
                6: (10, 10, 10, 10, 10, 10, 10, 0),
                7: (20, 10, 10, 10, 10, 4, 18, 1),
                8: (20, 10, 10, 10, 10, 2.5, 20, 1),
                9: (20, 10, 20, 0, 23.3333, 0, 23.3333, 0),
            },
        ),
    ],
    ids=["spike", "step"],
)
def test_iqr_bands_hand_worked(spark, values, expected):
    rows = by_row(det.iqr_bands(series_df(spark, values)))
    for i in range(5):
        assert rows[i].low is None and rows[i].is_alert == 0
    for i, (value, q25, q75, low, up, chart_low, chart_up, alert) in expected.items():
        r = rows[i]
        got = (r.value, r.q25, r.q75, r.low, r.up, r.chart_low, r.chart_up, r.is_alert)
        want = (value, q25, q75, low, up, chart_low, chart_up, alert)
        assert [round(g, 4) for g in got[:-1]] == [round(w, 4) for w in want[:-1]], (i, got)
        assert got[-1] == want[-1], (i, got)


def test_spike_deviation_and_latest_verdict(spark):
    judged = det.judge_latest(series_df(spark, [10, 12, 11, 13, 12, 11, 12, 40]))
    (r,) = judged.collect()
    assert r.is_alert == 1 and abs(r.deviation - abs(1 - 40 / 12)) < 1e-12


def test_first_rows_and_empty_input_never_alert(spark):
    assert det.alerts_of(det.judge_latest(series_df(spark, [1, 100, 1, 100, 1]))).count() == 0
    assert det.alerts_of(det.judge_latest(series_df(spark, []))).count() == 0


def test_sigma_bands_need_n_rows_and_compare_strictly(spark):
    rows = by_row(det.sigma_bands(series_df(spark, [3, 3, 5, 5, 4, 1, 7, 8])))
    assert rows[4].mean is None and rows[4].is_alert == 0
    # Row 5: mean 4, sample deviation exactly 1, so the band is [1, 7] and 1 is not outside it.
    assert (rows[5].mean, rows[5].sd, rows[5].low, rows[5].up, rows[5].is_alert) == (4.0, 1.0, 1.0, 7.0, 0)


def test_rounding_ties_go_to_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.575,), (2.675,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [0.12, 1.01, 0.57, 2.68]


def kpi_rows(spark, with_week_messages=True):
    rows = [
        (date(2024, 1, 2), 80, 1000, 200, 200 / 1000, 50),
        (date(2024, 1, 23), 90, 800, 200, 200 / 800, 40),
        (date(2024, 1, 30), 100, 1200, 250, 250 / 1200, 45),
    ]
    if not with_week_messages:
        rows = [r for r in rows if r[0] != date(2024, 1, 23)]
    return spark.createDataFrame(rows, "date date, dau bigint, views bigint, likes bigint, ctr double, messages bigint")


def test_kpi_comparison_hand_worked(spark):
    got = {r.metric: (r.value, r.pct_vs_week, r.pct_vs_month) for r in kpis.kpi_comparison(kpi_rows(spark), D).collect()}
    assert got == {
        "dau": (100.0, 11.11, 25.0),
        "views": (1200.0, 50.0, 20.0),
        "likes": (250.0, 25.0, 25.0),
        "ctr": (0.21, -16.67, 4.17),
        "messages": (45.0, 12.5, -10.0),
    }
    missing = {r.metric: r for r in kpis.kpi_comparison(kpi_rows(spark, False), D).collect()}
    assert all(r.pct_vs_week is None for r in missing.values())
    assert missing["dau"].pct_vs_month == 25.0


def test_kpi_comparison_missing_day_gives_nulls(spark):
    empty = kpi_rows(spark).where(F.col("date") != F.lit(D))
    got = kpis.kpi_comparison(empty, D).collect()
    assert len(got) == 5 and all(r.value is None and r.pct_vs_week is None for r in got)


def test_new_users_first_touch_and_comparison(spark):
    rows = [
        (1, 1, "view", ts(3), "iOS", 1, 20, "ads"),
        (1, 1, "view", ts(30), "iOS", 1, 20, "organic"),
        (2, 1, "view", ts(24, 9), "iOS", 1, 20, "organic"),
        (2, 1, "view", ts(24, 10), "iOS", 1, 20, "ads"),
        (3, 1, "view", ts(30), "iOS", 1, 20, "ads"),
        (4, 1, "like", ts(30), "iOS", 1, 20, "ads"),
        (5, 1, "view", ts(24), "iOS", 1, 20, "ads"),
        (6, 1, "view", ts(23), "iOS", 1, 20, "ads"),
        (7, 1, "view", ts(30), "iOS", 1, 20, "organic"),
        # Odd rows: no time (counts nowhere) and a tie on the first time with a NULL source.
        (8, 1, "view", None, "iOS", 1, 20, "ads"),
        (9, 1, "view", ts(10), "iOS", 1, 20, "ads"),
        (9, 1, "view", ts(10), "iOS", 1, 20, None),
    ]
    feed = spark.createDataFrame(rows, FEED_COLS)
    first = {r.user_id: r for r in kpis.user_first_touch(feed).collect()}
    assert 8 not in first
    assert first[2].source == "organic" and first[9].source is None
    counts = kpis.new_users_by_day_source(kpis.user_first_touch(feed))
    got = {r.source: (r.new_users, r.pct_vs_week, r.pct_vs_month) for r in kpis.new_users_comparison(counts, D).collect()}
    assert got == {"ads": (2, 100.0, 100.0), "organic": (1, 0.0, None)}


def cohort_inputs(spark, older_android=False, null_os_user4=False):
    feed = [
        (1, 1, "view", ts(30, 9), "iOS", 1, 20, "ads"),
        (1, 1, "view", ts(30, 10), "iOS", 1, 20, "ads"),
        (1, 1, "like", ts(30, 11), "iOS", 1, 20, "ads"),
        (2, 1, "view", ts(30, 9), "Android", 0, 20, "ads"),
        (4, 1, "view", ts(30, 9), None if null_os_user4 else "iOS", 0, 30, "ads"),
        (4, 1, "like", ts(30, 10), None if null_os_user4 else "iOS", 0, 30, "ads"),
        # Rows outside the day: the next midnight and the second before the day.
        (1, 1, "view", datetime(2024, 1, 31, 0, 0, 0), "iOS", 1, 20, "ads"),
        (2, 1, "view", datetime(2024, 1, 29, 23, 59, 59), "Android", 0, 20, "ads"),
    ]
    messages = [
        (1, 2, ts(30, 9), "iOS", 1, 20),
        (1, 2, ts(30, 10), "iOS", 1, 20),
        (1, 3, ts(30, 11), "iOS", 1, 20),
        (3, 1, ts(30, 9), "Android", 1, 30),
        (3, 4, ts(30, 10), "Android", 1, 30),
        (2, 1, ts(29, 9), "Android", 0, 20),
    ]
    if older_android:
        messages.append((1, 3, ts(5), "Android", 1, 20))
    return spark.createDataFrame(feed, FEED_COLS), spark.createDataFrame(messages, MSG_COLS)


def slices(df):
    return {(r.dimension, r.dimension_value): (r.views, r.likes, r.messages_received, r.messages_sent, r.users_received, r.users_sent)
            for r in df.collect()}


def test_cohort_report_hand_worked(spark):
    feed, messages = cohort_inputs(spark)
    got = slices(cohort.slice_rows_for_day(feed, messages, D))
    assert got == {
        ("age", "20"): (3, 1, 1, 3, 1, 2),
        ("age", "30"): (1, 1, 1, 2, 1, 2),
        ("gender", "0"): (2, 1, 0, 0, 0, 0),
        ("gender", "1"): (2, 1, 2, 5, 2, 4),
        ("os", "Android"): (1, 0, 1, 2, 1, 2),
        ("os", "iOS"): (3, 2, 1, 3, 1, 2),
    }


def test_cohort_report_repeats_counts_per_historical_tuple(spark):
    feed, messages = cohort_inputs(spark, older_android=True)
    got = slices(cohort.slice_rows_for_day(feed, messages, D))
    assert sum(v[3] for (dim, _), v in got.items() if dim == "os") == 8


def test_cohort_report_drops_null_dimension_values(spark):
    feed, messages = cohort_inputs(spark, null_os_user4=True)
    got = slices(cohort.slice_rows_for_day(feed, messages, D))
    assert got[("os", "iOS")][:2] == (2, 1)
    assert all(value is not None for _, value in got)
    assert got[("age", "30")] == (1, 1, 1, 2, 1, 2) and got[("gender", "0")] == (2, 1, 0, 0, 0, 0)


def test_bucket_edges(spark):
    rows = [
        (1, 1, "view", datetime(2024, 1, 30, 10, 0, 0), "iOS", 1, 20, "ads"),
        (1, 1, "view", datetime(2024, 1, 30, 10, 14, 59, 999999), "iOS", 1, 20, "ads"),
        (2, 1, "like", datetime(2024, 1, 30, 10, 15, 0), "iOS", 1, 20, "ads"),
        (2, 1, "view", None, "iOS", 1, 20, "ads"),
        (3, 1, "view", datetime(1970, 1, 1, 0, 0, 0), "iOS", 1, 20, "ads"),
    ]
    feed = spark.createDataFrame(rows, FEED_COLS)
    got = {r.ts: (r.users_feed, r.views, r.likes, r.hm) for r in bk.feed_bucket_metrics(feed).collect()}
    assert got == {
        datetime(2024, 1, 30, 10, 0): (1, 2, 0, "10:00"),
        datetime(2024, 1, 30, 10, 15): (1, 0, 1, "10:15"),
        datetime(1970, 1, 1, 0, 0): (1, 1, 0, "00:00"),
    }

    def window(as_of):
        return {r.ts for r in bk.feed_bucket_counts(bk.in_alert_window(feed, as_of)).collect()}

    assert datetime(2024, 1, 30, 10, 15) not in window(datetime(2024, 1, 30, 10, 29, 59))
    assert datetime(2024, 1, 30, 10, 15) in window(datetime(2024, 1, 30, 10, 30, 0))


def test_bucket_start_before_epoch(spark):
    df = spark.createDataFrame([(datetime(1969, 12, 31, 23, 59, 0),)], "t timestamp_ntz")
    assert df.select(bucket_start("t").alias("b")).first().b == datetime(1969, 12, 31, 23, 45)


def test_declared_schema_is_checked(spark):
    from pulsekit.sources.lake import SchemaMismatch, conform

    bad = spark.createDataFrame([Row(user_id=1, time="x")])
    with pytest.raises(SchemaMismatch):
        conform(bad, schemas.FEED_ACTIONS)

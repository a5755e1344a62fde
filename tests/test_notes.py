"""Notification texts and the detector choice, on small hand-worked inputs."""

from datetime import date, datetime

from pulsekit.operators import notes
from pulsekit.plans import backtest

D = date(2025, 4, 30)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_feed_report_text_and_missing_day(spark):
    report = spark.createDataFrame(
        [(D, 12345, 2500, 10000, 0.25), (date(2025, 4, 29), 1, 1, 1, 1.0)],
        "date date, dau bigint, likes bigint, views bigint, ctr double",
    )
    row = _one(notes.feed_report_note(report, D))
    assert (row.report, row.period, row.key) == ("feed_daily", datetime(2025, 4, 30), "all")
    assert row.text == "Feed report for 30 April 2025:\nDAU = 12,345\nLikes = 2,500\nViews = 10,000\nCTR = 0.250"
    missing = _one(notes.feed_report_note(report, date(2025, 5, 1)))
    assert missing.text == "Feed report for 1 May 2025:\nDAU = n/a\nLikes = n/a\nViews = n/a\nCTR = n/a"


def test_kpi_report_text_rounds_halves_to_even(spark):
    comparison = spark.createDataFrame(
        [("dau", 1234.0, 2.5, -10.125), ("views", 10000.0, None, None), ("likes", 2000.0, 0.0, 100.0),
         ("ctr", 0.2, -0.005, 0.015), ("messages", 1234567.0, 12.345, -50.0)],
        "metric string, value double, pct_vs_week double, pct_vs_month double",
    )
    row = _one(notes.kpi_report_note(comparison, D))
    # Scaled values are rounded half to even as numpy does: 12.345 is stored just below the
    # half (12.34), 0.015 scales to 1.5 (0.02), -0.005 to -0.5, which keeps its sign (-0.00).
    assert row.text.split("\n") == [
        "Key metrics for 2025-04-30 (value | vs week ago | vs month ago)",
        "DAU: 1,234 | 2.50% | -10.12%",
        "Likes: 2,000 | 0.00% | 100.00%",
        "Views: 10,000 | n/a | n/a",
        "Messages sent: 1,234,567 | 12.34% | -50.00%",
        "CTR: 0.20 | -0.00% | 0.02%",
    ]


def test_new_users_text_per_source(spark):
    comparison = spark.createDataFrame(
        [("ads", 1500, 50.0, None), ("organic", 7, -12.5, 0.0)],
        "source string, new_users bigint, pct_vs_week double, pct_vs_month double",
    )
    got = {r.key: (r.report, r.period, r.text) for r in notes.new_users_notes(comparison, D).collect()}
    assert got == {
        "ads": ("new_users", datetime(2025, 4, 30), "New users from ads on 2025-04-30: 1,500 | vs 6 days ago 50.00% | vs 27 days ago n/a"),
        "organic": ("new_users", datetime(2025, 4, 30),
                    "New users from organic on 2025-04-30: 7 | vs 6 days ago -12.50% | vs 27 days ago 0.00%"),
    }


def test_alert_text(spark):
    rows = spark.createDataFrame(
        [("views", datetime(2025, 4, 30, 10, 15), 4185.0, 0.1666666), ("likes", datetime(2025, 4, 30, 0, 0), 0.0, None)],
        "metric string, ts timestamp_ntz, value double, deviation double",
    )
    got = {r.key: (r.report, r.period, r.text) for r in notes.alert_notes(rows).collect()}
    assert got == {
        "views": ("alert", datetime(2025, 4, 30, 10, 15),
                  "Alert: metric views at 2025-04-30 10:15\ncurrent value 4185.00\ndeviation from the previous bucket 16.67%"),
        "likes": ("alert", datetime(2025, 4, 30, 0, 0),
                  "Alert: metric likes at 2025-04-30 00:00\ncurrent value 0.00\ndeviation from the previous bucket n/a"),
    }


def test_detector_choice_closest_rate_and_tie_breaks(spark):
    results = spark.createDataFrame(
        [
            # users_feed: three settings hit the target exactly; the robust method, then the wider band win.
            ("users_feed", "sigma", 3.0, 5, 100, 1), ("users_feed", "iqr", 3.0, 5, 100, 1),
            ("users_feed", "iqr", 2.0, 5, 100, 1), ("users_feed", "iqr", 2.0, 10, 95, 5),
            # views: the sigma rate 1.2% is closer to 1% than a blind detector's 0%.
            ("views", "iqr", 2.0, 5, 1000, 0), ("views", "sigma", 2.0, 5, 1000, 12), ("views", "iqr", 3.0, 10, 0, 0),
            # likes: nothing judged, so no choice.
            ("likes", "iqr", 3.0, 5, 0, 0),
        ],
        "metric string, method string, multiplier double, window_size int, judged bigint, alerts bigint",
    ).selectExpr("*", "try_divide(CAST(alerts AS DOUBLE), judged) AS alert_rate")
    got = {r.metric: (r.method, r.multiplier, r.window_size) for r in backtest.choose_detectors(results).collect()}
    assert got == {"users_feed": ("iqr", 3.0, 5), "views": ("sigma", 2.0, 5)}


def test_detector_choice_prefers_more_judged_buckets_on_equal_rates(spark):
    results = spark.createDataFrame(
        [("views", "iqr", 3.0, 10, 200, 2), ("views", "sigma", 3.0, 5, 400, 4)],
        "metric string, method string, multiplier double, window_size int, judged bigint, alerts bigint",
    ).selectExpr("*", "try_divide(CAST(alerts AS DOUBLE), judged) AS alert_rate")
    got = [(r.method, r.window_size, r.target_rate) for r in backtest.choose_detectors(results).collect()]
    assert got == [("sigma", 5, 0.01)]

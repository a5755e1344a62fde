"""Approximate distinct users: exact for small groups, within 5% otherwise, same groups as the exact tables."""

import pytest

from pulsekit.plans import alerts, daily, quality


def _within(approx, exact):
    return (exact <= 100 and approx == exact) or (exact > 100 and abs(approx - exact) <= 0.05 * exact)


@pytest.mark.parametrize("lake_name", ["lake_small", "lake_odd"])
def test_approx_daily_active_users(spark, request, lake_name):
    lake_dir = request.getfixturevalue(lake_name)
    got = quality.approx_daily_active_users(spark, lake_dir).collect()
    exact = {r.date: r.dau for r in daily.daily_feed_metrics(spark, lake_dir).collect()}
    assert {r.date for r in got} == set(exact)
    assert all(_within(r.dau_approx, exact[r.date]) for r in got)


@pytest.mark.parametrize("lake_name", ["lake_small", "lake_odd"])
def test_approx_bucket_users(spark, request, lake_name):
    lake_dir = request.getfixturevalue(lake_name)
    got = quality.approx_bucket_users(spark, lake_dir).collect()
    exact = {r.ts: r for r in alerts.feed_bucket_metrics(spark, lake_dir).collect()}
    assert {r.ts for r in got} == set(exact)
    for r in got:
        e = exact[r.ts]
        assert (r.views, r.likes) == (e.views, e.likes)
        assert _within(r.users_approx, e.users_feed)

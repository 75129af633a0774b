"""Approximate reports against exact answers computed from the same rows."""

from __future__ import annotations

import bisect
import os

from pyspark.sql import functions as F

from lotwise.functions.columns import local_date
from lotwise.operators.events import valid_events
from lotwise.plans import queries


def _rank_ok(values, q, estimate):
    """Some rank the estimate occupies (1-based, ties spread) is within 1% of n of q*n."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, estimate) + 1
    hi = bisect.bisect_right(values, estimate)
    if lo > hi:
        return False
    target, slack = q * n, 0.01 * n
    return not (hi < target - slack or lo > target + slack)


def test_distinct_plates_within_five_percent(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    est = {r.day: r.plates_estimate for r in queries.daily_distinct_plates_approx(spark, d).collect()}
    exact = {r.day: r.n for r in queries.valid_events(spark, d)
             .groupBy(local_date(F.col("event_time")).alias("day"))
             .agg(F.count_distinct("license_plate").alias("n")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, day


def test_visit_duration_quantiles_hold_their_rank(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    minutes = [r[0] for r in queries.exit_charges(spark, d).select("parked_duration_minutes").collect()]
    rows = queries.visit_duration_quantiles_approx(spark, d).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.n == len(minutes)
        assert _rank_ok(minutes, r.q, r.minutes_estimate), r


def test_arrival_lag_quantiles_hold_their_rank(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    valid = valid_events(queries.event_envelope(spark, d), with_arrival=True)
    lags = [r[0] for r in valid.select(
        ((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6).alias("lag")).collect()]
    rows = queries.arrival_lag_quantiles_approx(spark, d).collect()
    for r in rows:
        assert r.n == len(lags) and r.max_lag == max(lags)
        assert _rank_ok(lags, r.q, r.lag_estimate), r

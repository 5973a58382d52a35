"""Level shifts, cab flows and drift on small made-up trips, beside plain versions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import flows, monitoring


def _plain_shifts(demand, start=0):
    """The same splits by their definition, one sum at a time."""
    n = len(demand)
    mean = sum(demand) / n
    spread = math.sqrt(sum((x - mean) ** 2 for x in demand) / n)
    sums = [abs(sum(x - mean for x in demand[:k])) for k in range(1, n)]
    if not sums or max(sums) <= 1.36 * spread * math.sqrt(n) + 1e-9:
        return []
    k = next(i for i, s in enumerate(sums, 1) if s >= max(sums) - 1e-9)
    return [*_plain_shifts(demand[:k], start), start + k, *_plain_shifts(demand[k:], start + k)]


@pytest.mark.parametrize("seed", range(10))
def test_shifts_are_those_of_the_definition(seed):
    r = np.random.default_rng(seed)
    demand = np.concatenate([r.poisson(r.integers(0, 30), r.integers(1, 90)) for _ in range(5)])
    assert monitoring.shift_days(demand) == _plain_shifts(demand.tolist())


def test_a_location_shifts_once(spark):
    # Made-up trips: location 1 has one a day, and three from June on; location 2 has one a day.
    days = [dt.datetime(2019, 1, 1, 12) + dt.timedelta(days=i) for i in range(365)]
    rows = [(1, d) for d in days for _ in range(3 if d.month >= 6 else 1)] + [(2, d) for d in days]
    found = monitoring.level_shifts(spark.createDataFrame(rows, "location_id int, pickup_ts timestamp_ntz"), 2019).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2019, 6, 1), 1.0, 3.0)]


def _trips(spark, pairs):
    noon = dt.datetime(2019, 5, 1, 12, 30)
    rows = [(a, b, noon, noon + dt.timedelta(hours=1)) for a, b in pairs]
    return spark.createDataFrame(rows, "location_id int, dropoff_location_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")


def test_flow_shares_solve_their_equations(spark):
    pairs = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (3, 1), (2, 9), (4, 1), (5, None)]  # 9 is never left, 4 never reached
    got = {r.location_id: r for r in flows.flow_shares(_trips(spark, pairs)).collect()}
    ids = [1, 2, 3, 4, 9]
    counts = np.array([[sum(p == (a, b) for p in pairs) for b in ids] for a in ids], float)
    out = counts.sum(1, keepdims=True)
    moves = np.where(out > 0, counts / np.maximum(out, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * moves.T, np.full(len(ids), 0.15 / len(ids)))
    assert got.keys() == set(ids) and [got[i].flow_share for i in ids] == pytest.approx(want, rel=1e-6)
    assert [(got[i].trips_out, got[i].trips_in) for i in ids] == [(3, 3), (2, 2), (2, 2), (1, 0), (0, 1)]
    assert flows.flow_shares(_trips(spark, pairs).limit(0)).count() == 0


def test_balance_counts_both_ends(spark):
    got = {(r.location_id, r.hour_start.hour): (r.pickups, r.dropoffs, r.balance) for r in flows.cab_balance(_trips(spark, [(1, 1), (1, 2), (2, None)])).collect()}
    assert got == {(1, 12): (2, 0, -2), (1, 13): (0, 1, 1), (2, 13): (0, 1, 1), (2, 12): (1, 0, -1)}


def test_drift_is_none_without_training_rows_and_whole_without_overlap(spark):
    rows = spark.createDataFrame([(dt.datetime(2019, m, 1), v) for m, v in ((9, 1), (9, 2), (10, 5), (11, 1), (11, 2))], "hour_start timestamp_ntz, demand long")
    drift = lambda df: {r.month.month: (r.month_rows, r.train_mean, r.month_mean, r.distance) for r in monitoring.distribution_drift(df, "2019-10-01 00:00:00", ("demand",)).collect()}
    assert drift(rows) == {10: (1, 1.5, 5.0, 1.0), 11: (2, 1.5, 1.5, 0.0)}
    assert drift(rows.filter(F.month("hour_start") > 9)) == {10: (1, None, 5.0, None), 11: (2, None, 1.5, None)}
    assert drift(rows.filter(F.month("hour_start") < 10)) == {}

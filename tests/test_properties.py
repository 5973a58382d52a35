"""Randomised checks of the feature rules against a brute-force computation."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hourcast import schemas
from hourcast.operators import demand, features as feat

START = dt.datetime(2019, 6, 1)

series = st.dictionaries(
    keys=st.integers(min_value=1, max_value=3),
    values=st.dictionaries(st.integers(min_value=0, max_value=80), st.integers(min_value=1, max_value=6),
                           min_size=1, max_size=40),
    min_size=1, max_size=3)


def _brute(by_loc):
    out = {}
    for loc, hours in by_loc.items():
        ordered = sorted(hours.items())
        for i, (h, d) in enumerate(ordered):
            prev = [x for _, x in ordered[max(0, i - 3):i]]
            out[(loc, h)] = (d, ordered[i - 1][1] if i >= 1 else None, ordered[i - 24][1] if i >= 24 else None,
                             sum(prev) / len(prev) if prev else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(by_loc=series)
def test_features_follow_the_row_rules(spark, by_loc):
    rows = [(START + dt.timedelta(hours=h), loc, "B", "Z", d) for loc, hs in by_loc.items() for h, d in hs.items()]
    got = {}
    for r in feat.demand_features(spark.createDataFrame(rows, schemas.HOURLY_DEMAND)).collect():
        h = int((r["hour_start"] - START).total_seconds() // 3600)
        got[(r["location_id"], h)] = (r["demand"], r["lag_1h"], r["lag_24h"], r["rolling_avg_3h"])
    want = _brute(by_loc)
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[:3] == w[:3]
        assert (g[3] is None and w[3] is None) or abs(g[3] - w[3]) < 1e-12


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(by_loc=series)
def test_gap_filling_keeps_totals_and_covers_every_hour(spark, by_loc):
    rows = [(START + dt.timedelta(hours=h), loc, "B", "Z", d) for loc, hs in by_loc.items() for h, d in hs.items()]
    filled = demand.fill_hour_gaps(spark.createDataFrame(rows, schemas.HOURLY_DEMAND)).collect()
    for loc, hs in by_loc.items():
        mine = {int((r["hour_start"] - START).total_seconds() // 3600): r["demand"] for r in filled if r["location_id"] == loc}
        assert sorted(mine) == list(range(min(hs), max(hs) + 1))
        assert sum(mine.values()) == sum(hs.values())
        assert all(mine[h] == hs.get(h, 0) for h in mine)

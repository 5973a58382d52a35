import datetime as dt

from pyspark.sql import functions as F

from hourcast.operators import demand, features as feat
from hourcast.operators.cleaning import clean_trips
from tests.fixtures import D, hourly_series, trips_df, zones_df


def _hourly(spark):
    return demand.hourly_demand(clean_trips(trips_df(spark), 2019), zones_df(spark))


def test_hour_start_is_timestamp_ntz_and_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        h = _hourly(spark)
        assert dict(h.dtypes)["hour_start"] == "timestamp_ntz"
        hours = sorted(r["hour_start"] for r in h.collect())
        assert hours[1] == D(2019, 1, 6, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_demand_sums_to_clean_trip_count(spark):
    total = _hourly(spark).agg(F.sum("demand")).first()[0]
    assert total == clean_trips(trips_df(spark), 2019).count()


def _features(spark, hours):
    rows = feat.feature_rows(hourly_series(spark, hours)).orderBy("hour_start").collect()
    return [(int((r["hour_start"] - D(2019, 3, 1)).total_seconds() // 3600), r["demand"], r["lag_1h"],
             r["lag_24h"], r["rolling_avg_3h"]) for r in rows]


def test_lags_count_rows_on_a_dense_series(spark):
    dense = [(i, i + 1) for i in range(27)]
    assert _features(spark, dense) == [(24, 25, 24, 1, 23.0), (25, 26, 25, 2, 24.0), (26, 27, 26, 3, 25.0)]


def test_lags_count_rows_not_hours_over_a_gap(spark):
    gap = [(i, i + 1) for i in range(27) if i != 24]
    got = _features(spark, gap)
    assert got[0] == (25, 26, 24, 1, 23.0)
    assert got[1][:4] == (26, 27, 26, 2) and abs(got[1][4] - 73 / 3) < 1e-12


def test_gap_filled_series_makes_lags_true_hours(spark):
    gap = hourly_series(spark, [(i, i + 1) for i in range(27) if i != 24])
    filled = demand.fill_hour_gaps(gap)
    assert filled.agg(F.sum("demand")).first()[0] == sum(i + 1 for i in range(27) if i != 24)
    rows = feat.feature_rows(filled).orderBy("hour_start").collect()
    got = [(r["demand"], r["lag_1h"], r["lag_24h"], r["rolling_avg_3h"]) for r in rows]
    assert got[0] == (0, 24, 1, 23.0)
    assert got[1][:3] == (26, 0, 2) and abs(got[1][3] - 47 / 3) < 1e-12
    assert got[2][:3] == (27, 26, 3) and abs(got[2][3] - 50 / 3) < 1e-12


def test_first_rows_have_partial_rolling_means(spark):
    rows = feat.demand_features(hourly_series(spark, [(0, 3), (1, 6), (2, 9), (3, 12)])).orderBy("hour_start").collect()
    assert [r["rolling_avg_3h"] for r in rows] == [None, 3.0, 4.5, 6.0]
    assert [r["lag_1h"] for r in rows] == [None, 3, 6, 9]


def test_locations_are_independent_and_unnamed_locations_are_dropped(spark):
    a = hourly_series(spark, [(i, 1) for i in range(30)], location_id=1)
    b = hourly_series(spark, [(i, 2) for i in range(30)], location_id=2).withColumn("zone", F.lit(None).cast("string"))
    rows = feat.feature_rows(a.unionByName(b))
    assert rows.filter("location_id = 2").count() == 0
    assert rows.filter("location_id = 1").count() == 30 - 24


def test_changing_a_row_never_changes_its_own_or_earlier_features(spark):
    base = [(i, (i * 7) % 5 + 1) for i in range(40)]
    changed = [(i, d + 100 if i == 30 else d) for i, d in base]
    f1 = {r[0]: r[2:] for r in _features(spark, base)}
    f2 = {r[0]: r[2:] for r in _features(spark, changed)}
    assert all(f1[i] == f2[i] for i in f1 if i <= 30)
    assert any(f1[i] != f2[i] for i in f1 if i > 30)


def test_split_at_cutoff(spark):
    dense = hourly_series(spark, [(i, i + 1) for i in range(27)])
    rows = feat.feature_rows(dense)
    cutoff = (D(2019, 3, 1) + dt.timedelta(hours=25)).strftime("%Y-%m-%d %H:%M:%S")
    train, test = feat.split_by_time(rows, cutoff)
    assert train.count() == 1 and test.count() == 2
    labels = {r["split"] for r in feat.label_split(rows, cutoff).collect()}
    assert labels == {"train", "test"}


def test_weekday_profile_means(spark):
    prof = demand.weekday_hour_profile(_hourly(spark)).filter("day_of_week = 1 AND hour_of_day = 10").first()
    assert (prof["trips"], prof["zone_hours"], prof["mean_demand"]) == (3, 2, 1.5)

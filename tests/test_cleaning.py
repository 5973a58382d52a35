from pyspark.sql import functions as F

from hourcast.operators import cleaning
from tests.conftest import plan_text
from tests.fixtures import CLEANING_CASES, trips_df


def _ids(df):
    return sorted(r["trip_id"] for r in df.select("trip_id").collect())


def test_clean_trips_keeps_exactly_the_valid_rows(spark):
    kept = _ids(cleaning.clean_trips(trips_df(spark), 2019))
    assert kept == [c[0] for c in CLEANING_CASES if c[6]]


def test_rules_in_any_order_equal_all_at_once(spark):
    trips = trips_df(spark)
    chained = cleaning.keep_year(cleaning.keep_not_null(cleaning.keep_positive(trips)), 2019)
    reordered = cleaning.keep_positive(cleaning.keep_not_null(cleaning.keep_year(trips, 2019)))
    assert _ids(chained) == _ids(reordered) == _ids(cleaning.clean_trips(trips, 2019))


def test_year_edges_to_the_microsecond(spark):
    trips = trips_df(spark)
    kept = _ids(cleaning.keep_year(trips, 2019))
    assert 2 in kept and 6 in kept and 7 in kept
    assert 8 not in kept and 9 not in kept and 10 not in kept


def test_nan_fare_passes_and_null_fails(spark):
    kept = _ids(cleaning.keep_positive(trips_df(spark)))
    assert 7 in kept and 13 not in kept and 15 not in kept


def test_rejected_rows_and_reasons_partition_the_input(spark):
    trips = trips_df(spark)
    rejected = cleaning.rejected_trips(trips, 2019)
    reasons = {r["trip_id"]: r["reasons"] for r in rejected.collect()}
    assert reasons[8] == ["year"] and reasons[10] == ["year"]
    assert reasons[11] == ["location"] and reasons[13] == ["passenger"]
    assert reasons[14] == ["distance"] and reasons[15] == ["fare"]
    kept = set(_ids(cleaning.clean_trips(trips, 2019)))
    assert kept.isdisjoint(reasons) and len(kept) + len(reasons) == trips.count()


def test_rejected_reasons_follow_rule_order(spark):
    import datetime as dt
    case = [(99, dt.datetime(2008, 1, 1), None, 0.0, -1.0, None, False)]
    row = cleaning.rejected_trips(trips_df(spark, case), 2019).first()
    assert row["reasons"] == ["passenger", "distance", "fare", "location", "year"]


def test_rule_counts_count_overlaps_under_each_rule(spark):
    counts = {r["rule"]: r["failing_rows"] for r in cleaning.cleaning_rule_counts(trips_df(spark), 2019).collect()}
    assert counts == {"passenger": 2, "distance": 1, "fare": 1, "location": 1, "year": 3, "clean": 8}


def test_pickup_year_keeps_misdated_years(spark):
    years = {r["trip_id"]: r["pickup_year"] for r in cleaning.with_pickup_year(trips_df(spark)).collect()}
    assert years[8] == 2020 and years[9] == 2018 and years[10] is None


def test_cleaning_filter_reaches_the_scan(spark, sf001):
    from hourcast.plans.common import clean
    plan = plan_text(clean(spark, sf001))
    assert "GreaterThanOrEqual(pickup_ts" in plan and "LessThan(pickup_ts" in plan
    assert "GreaterThan(fare_amount,0.0)" in plan


def test_duplicates_are_not_removed(spark):
    trips = trips_df(spark)
    assert cleaning.clean_trips(trips, 2019).filter(F.col("trip_id").isin(3, 4)).count() == 2

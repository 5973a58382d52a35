import os

import pytest
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.sources import (
    read_feature_store,
    read_table,
    read_trip_months,
    write_feature_store,
    write_predictions,
    write_table,
)
from hourcast.sources.files import read_feed_trips
from hourcast.sources.tables import MissingColumnsError, conform
from tests.fixtures import hourly_series, trips_df
from hourcast.operators import features as feat
from tests.conftest import plan_text


def test_table_round_trip_keeps_values_and_types(spark, scratch):
    trips = trips_df(spark)
    write_table(trips, f"{scratch}/t")
    back = read_table(spark, f"{scratch}/t", schemas.TRIPS)
    assert back.dtypes == trips.dtypes
    assert sorted(map(tuple, back.fillna(-1.0).collect()), key=str) == sorted(map(tuple, trips.fillna(-1.0).collect()), key=str)


def test_overwrite_replaces_earlier_contents(spark, scratch):
    write_table(trips_df(spark), f"{scratch}/t")
    write_table(trips_df(spark).limit(2), f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == 2


def test_feature_store_layout_type_and_no_stale_location(spark, scratch):
    store = f"{scratch}/store"
    rows = feat.feature_rows(hourly_series(spark, [(i, i + 1) for i in range(30)]))
    write_feature_store(rows.withColumn("location_id", F.lit(999999)), store)
    write_feature_store(rows, store)
    assert sorted(d for d in os.listdir(store) if not d.startswith(("_", "."))) == ["location_id=1"]
    back = read_feature_store(spark, store)
    assert back.columns == schemas.column_names(schemas.FEATURES)
    assert dict(back.dtypes)["location_id"] == "int" and back.count() == 6
    only = back.filter("location_id = 1")
    assert "PartitionFilters: [isnotnull(location_id" in plan_text(only)


def test_missing_feature_store_reads_as_empty(spark, scratch):
    back = read_feature_store(spark, f"{scratch}/nothing-here")
    assert back.count() == 0 and back.columns == schemas.column_names(schemas.FEATURES)


def test_predictions_keep_six_columns(spark, scratch):
    rows = feat.feature_rows(hourly_series(spark, [(i, 1) for i in range(30)])).withColumn("prediction", F.lit(1.0))
    write_predictions(rows, f"{scratch}/p")
    assert read_table(spark, f"{scratch}/p").columns == schemas.column_names(schemas.PREDICTIONS)


def test_months_are_picked_by_name_and_types_reconciled(spark, scratch):
    trips = trips_df(spark)
    write_table(trips.filter("trip_id <= 5"), f"{scratch}/trips_2019-01.parquet")
    drift = trips.filter("trip_id > 5 AND trip_id <= 10").withColumns(
        {"trip_id": F.col("trip_id").cast("string"), "passenger_count": F.col("passenger_count").cast("bigint")})
    write_table(drift, f"{scratch}/trips_2019-02.parquet")
    write_table(trips.filter("trip_id > 10"), f"{scratch}/trips_2019-04.parquet")
    got = read_trip_months(spark, scratch, 2019, [1, 2])
    assert got.dtypes == trips.dtypes
    assert sorted(r["trip_id"] for r in got.collect()) == list(range(1, 11))
    with pytest.raises(FileNotFoundError):
        read_trip_months(spark, scratch, 2019, [3])


def test_tables_of_a_pattern_are_read_by_kind(spark, scratch):
    trips = trips_df(spark)
    for month in (1, 2, 3, 4):
        part = trips.filter(F.col("trip_id") % 4 == month % 4)
        write_table(part.withColumn("trip_id", F.col("trip_id").cast("string")) if month == 2 else part, f"{scratch}/trips_2019-{month:02d}.parquet")
    for pattern, months in (("trips_2019-0[1-3].parquet", 3), ("trips_2019-{01,02}.parquet", 2), ("trips_2019-0?.parquet", 4)):
        got = read_feed_trips(spark, f"{scratch}/{pattern}")
        assert got.dtypes == trips.dtypes and plan_text(got).count("Location: InMemoryFileIndex") == 2
        want = [r.trip_id for r in trips.collect() if (r.trip_id % 4 or 4) <= months]
        assert sorted(r.trip_id for r in got.collect()) == sorted(want)


def test_required_columns_are_checked(spark):
    with pytest.raises(MissingColumnsError):
        conform(trips_df(spark).drop("pickup_ts"), schemas.TRIPS, schemas.TRIPS_REQUIRED)

import os

import pytest
from pyspark.sql import functions as F

from hourcast.operators import zones as zone_ops
from hourcast.operators.cleaning import clean_trips
from hourcast.sources import read_zones_csv
from tests.fixtures import ZONES_CSV, trips_df, zones_df
from tests.conftest import plan_text


def test_csv_lookup_keeps_text_and_reads_empty_as_null(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(ZONES_CSV)
    z = read_zones_csv(spark, path)
    assert dict(z.dtypes)["location_id"] == "int"
    rows = {r["location_id"]: (r["borough"], r["zone"]) for r in z.collect()}
    assert rows == {1: ("North", "Alpha"), 2: ("North", "Beta, East"), 3: ("South", "N/A"), 4: ("South", None)}
    assert "note" not in z.columns


def test_join_keeps_unmatched_trips_with_null_names(spark):
    named = zone_ops.with_zones(clean_trips(trips_df(spark), 2019), zones_df(spark))
    rows = {r["trip_id"]: (r["borough"], r["zone"]) for r in named.collect()}
    assert rows[5] == (None, None) and rows[1] == ("North", "Alpha") and rows[6] == ("North", "Beta, East")
    assert named.count() == clean_trips(trips_df(spark), 2019).count()


def test_small_lookup_is_broadcast(spark):
    named = zone_ops.with_zones(clean_trips(trips_df(spark), 2019), zones_df(spark))
    assert "BroadcastHashJoin" in plan_text(named)


def test_large_lookup_is_not_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        named = zone_ops.with_zones(clean_trips(trips_df(spark), 2019), zones_df(spark), max_broadcast_rows=2)
        plan = plan_text(named)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_repeated_zone_id_stops_ingest(spark):
    dup = zones_df(spark).unionByName(zones_df(spark).filter(F.col("location_id") == 2))
    with pytest.raises(zone_ops.DuplicateZoneError):
        zone_ops.require_unique_ids(dup)
    assert [(r["location_id"], r["row_count"]) for r in zone_ops.lookup_duplicates(dup).collect()] == [(2, 2)]


def test_unmatched_locations(spark):
    out = zone_ops.unmatched_locations(clean_trips(trips_df(spark), 2019), zones_df(spark))
    assert [(r["location_id"], r["trips"]) for r in out.collect()] == [(99, 1)]


def test_salted_join_equals_the_broadcast_join(spark):
    trips = clean_trips(trips_df(spark), 2019)
    a = zone_ops.with_zones(trips, zones_df(spark))
    b = zone_ops.with_zones(trips, zones_df(spark), max_broadcast_rows=2, salts=4)
    def rows(df):
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())
    assert rows(a) == rows(b)
    assert b.columns == a.columns


def test_borough_counts_without_broadcast_match(spark):
    from hourcast.operators import demand
    trips = clean_trips(trips_df(spark), 2019)
    a = demand.borough_hourly_demand(trips, zones_df(spark))
    b = demand.borough_hourly_demand(trips, zones_df(spark), max_broadcast_rows=2)
    def rows(df):
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())
    assert rows(a) == rows(b)

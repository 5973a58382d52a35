import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.streaming import current_hourly_demand, passed_trips, start_clean_ingest, start_dedup, start_hourly_demand, trip_stream
from hourcast.streaming import batches, merge_counts
from hourcast.streaming.feed import run_to_end
from hourcast.streaming.dedup import not_passed
from tests.conftest import plan_text
from tests.fixtures import zones_df

D = dt.datetime


def _trip(trip_id, pickup, received, loc=1, pax=1.0):
    return (trip_id, 1, pickup, pickup + dt.timedelta(minutes=10), pax, 1.0, 1, "N", loc, 1, 1, 5.0,
            0.0, 0.5, 0.0, 0.0, 0.3, 6.0, None, received)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TRIPS).coalesce(1).write.parquet(f"{folder}/{name}")


# made-up feed: a copy next to its original, a record 10 days late, an invalid record
PART_1 = [_trip(1, D(2019, 3, 1, 8, 5), D(2019, 3, 1, 8, 20)),
          _trip(1, D(2019, 3, 1, 8, 5), D(2019, 3, 1, 8, 20)),
          _trip(2, D(2019, 3, 1, 8, 40), D(2019, 3, 1, 8, 55)),
          _trip(3, D(2019, 3, 1, 9, 10), D(2019, 3, 1, 9, 25), loc=99)]
PART_2 = [_trip(4, D(2019, 3, 11, 9, 0), D(2019, 3, 11, 9, 20)),
          _trip(5, D(2019, 3, 1, 8, 30), D(2019, 3, 11, 9, 30)),
          _trip(6, D(2019, 3, 11, 9, 5), D(2019, 3, 11, 9, 40), pax=0.0)]


def _run_twice(spark, scratch, start):
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, feed, "part-1", PART_1)
    run_to_end(start(trip_stream(spark, feed), out, ckpt))
    _land(spark, feed, "part-2", PART_2)
    run_to_end(start(trip_stream(spark, feed), out, ckpt))
    run_to_end(start(trip_stream(spark, feed), out, ckpt))
    return out


def test_hourly_demand_counts_late_records_and_survives_restart(spark, scratch):
    out = _run_twice(spark, scratch, start_hourly_demand)
    got = {(r["location_id"], r["hour_start"]): r["demand"] for r in current_hourly_demand(spark, out).collect()}
    assert got == {(1, D(2019, 3, 1, 8)): 4, (99, D(2019, 3, 1, 9)): 1, (1, D(2019, 3, 11, 9)): 1}


def test_dedup_passes_each_trip_once_across_restarts(spark, scratch):
    out = _run_twice(spark, scratch, start_dedup)
    ids = sorted(r["trip_id"] for r in passed_trips(spark, out).collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_dedup_goes_on_after_a_file_without_rows(spark, scratch):
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    for name, rows in (("part-0", []), ("part-1", PART_1), ("part-2", PART_2)):
        _land(spark, feed, name, rows)
        run_to_end(start_dedup(trip_stream(spark, feed), out, ckpt))
    assert sorted(r.trip_id for r in passed_trips(spark, out).collect()) == [1, 2, 3, 4, 5, 6]


def test_clean_ingest_appends_each_clean_record_once(spark, scratch):
    zones = zones_df(spark)
    out = _run_twice(spark, scratch, lambda s, o, c: start_clean_ingest(s, zones, o, c))
    rows = spark.read.parquet(out)
    assert sorted(r["trip_id"] for r in rows.collect()) == [1, 1, 2, 3, 4, 5]
    assert rows.filter(F.col("trip_id") == 3).first()["zone"] is None
    assert rows.filter(F.col("trip_id") == 2).first()["zone"] == "Alpha"


def test_dedup_passes_records_whose_files_land_out_of_order(spark, scratch):
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    for name, part in (("late", PART_2), ("early", PART_1), ("again", [PART_1[2]])):
        _land(spark, feed, name, part)
        run_to_end(start_dedup(trip_stream(spark, feed), out, ckpt))
    assert sorted(r["trip_id"] for r in passed_trips(spark, out).collect()) == [1, 2, 3, 4, 5, 6]


def test_scoring_stream_matches_batch_features_across_restarts(spark, scratch):
    from hourcast.config import DemandConfig
    from hourcast.operators import demand, features as feat, model as mdl
    from hourcast.operators.cleaning import clean_trips
    from hourcast.streaming import scored_hours, start_scoring

    # made-up feed: location 1 has (h % 4) + 1 trips in each of 30 hours, each record received at pickup
    start = D(2019, 5, 1)
    rows, tid = [], 0
    for h in range(30):
        for k in range(h % 4 + 1):
            tid += 1
            t = start + dt.timedelta(hours=h, minutes=5 * k)
            rows.append(_trip(tid, t, t + dt.timedelta(minutes=15)))
    zones = zones_df(spark)
    trips = spark.createDataFrame(rows, schemas.TRIPS)
    batch = feat.feature_rows(demand.hourly_demand(clean_trips(trips, 2019), zones))
    model = mdl.fit_model(batch, DemandConfig(max_iter=2, min_leaf_share=0.0))
    mdl.save_model(model, f"{scratch}/model")

    # The feed lands in parts: the later hours first, then earlier ones, then every fifth trip that was held back.
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    late = [r for r in rows if r[0] % 5 == 0]
    second = [r for r in rows if r[0] % 5 and r[2] >= start + dt.timedelta(hours=26)]
    first = [r for r in rows if r[0] % 5 and r[2] < start + dt.timedelta(hours=26)]
    for name, part in (("part-1", second), ("part-2", first), ("part-3", late)):
        _land(spark, feed, name, part)
        run_to_end(start_scoring(trip_stream(spark, feed), zones, f"{scratch}/model", out, ckpt, merge_every=2))

    cols = ["hour_start", "demand", "lag_1h", "lag_24h", "rolling_avg_3h", "prediction"]
    values = lambda df: {r["hour_start"]: tuple(r[c] for c in cols) for r in df.collect()}
    want = values(mdl.score(model, batch))
    assert want and values(scored_hours(spark, out)) == want


def _demand(df):
    return {(r.location_id, r.hour_start): r.demand for r in df.collect()}


def test_merged_counts_stay_the_same_for_every_reader(spark, scratch):
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    want, readers, stored = {}, [], []
    for n in range(14):  # made-up feed: one trip in each batch, in one of three hours
        hour = D(2019, 3, 1, n % 3)
        _land(spark, feed, f"part-{n:02d}", [_trip(n, hour, hour)])
        run_to_end(start_hourly_demand(trip_stream(spark, feed), out, ckpt, merge_every=2))
        want[1, hour] = want.get((1, hour), 0) + 1
        readers.append((current_hourly_demand(spark, out), dict(want)))  # planned now, run up to two merges later
        assert _demand(current_hourly_demand(spark, out)) == want
        if n >= 3:
            late, then = readers[n - 3]
            assert _demand(late) == then
        stored.append(len(os.listdir(f"{out}/counts")) + len(os.listdir(f"{out}/counts_merged")) if n else 0)
    assert max(stored[-4:]) <= max(stored[:8])
    assert not merge_counts(spark, out)


def test_a_stopped_merge_and_a_replayed_batch_change_nothing(spark, scratch):
    path = f"{scratch}/counts"
    rows = lambda n: spark.createDataFrame([(1, D(2019, 3, 1), n)], "location_id int, hour_start timestamp_ntz, demand long")
    for n in range(3):
        batches.write_batch(rows(n + 1), path, n)

    def broken(counts):
        return counts.withColumn("demand", F.raise_error(F.lit("stopped for this test")).cast("long"))

    with pytest.raises(Exception, match="stopped for this test"):
        batches.merge_batches(spark, path, broken)
    os.makedirs(f"{path}_merged/through=1", exist_ok=True)  # what a killed writer leaves: a folder without a mark
    assert _demand(current_hourly_demand(spark, scratch)) == {(1, D(2019, 3, 1)): 6}
    assert merge_counts(spark, scratch)
    batches.write_batch(rows(3), path, 2)
    assert _demand(current_hourly_demand(spark, scratch)) == {(1, D(2019, 3, 1)): 6}
    batches.write_batch(rows(4), path, 3)
    assert _demand(current_hourly_demand(spark, scratch)) == {(1, D(2019, 3, 1)): 10}
    with pytest.raises(ValueError, match="merged"):
        current_hourly_demand(spark, scratch, 1)


def test_folders_of_other_processes_are_named_but_not_removed(spark, scratch, monkeypatch):
    path = f"{scratch}/counts"
    for n in range(4):
        batches.write_batch(spark.createDataFrame([(1, D(2019, 3, 1), 1)], "location_id int, hour_start timestamp_ntz, demand long"), path, n)
        monkeypatch.setattr(batches, "_written", set())
        merge_counts(spark, scratch)
    unused = batches.unused_folders(spark, path)
    assert f"{path}/batch_id=0" in unused and all(os.path.isdir(f) for f in unused)
    assert f"{path}/batch_id=3" not in unused and _demand(current_hourly_demand(spark, scratch)) == {(1, D(2019, 3, 1)): 4}


def test_dedup_compares_ids_without_sending_them_to_the_driver(spark):
    new, earlier = (spark.createDataFrame([(i,) for i in ids], "trip_id long") for ids in ((1, 2, 3), (2,)))
    left = not_passed(new, earlier)
    assert "Broadcast" not in plan_text(left)
    assert sorted(r.trip_id for r in left.collect()) == [1, 3]


def test_scoring_keeps_only_rows_near_the_changed_hours(spark, scratch, monkeypatch):
    from hourcast.config import DemandConfig
    from hourcast.operators import features as feat, model as mdl
    from hourcast.streaming import scored_hours, scoring, start_scoring
    from tests.fixtures import hourly_series

    # made-up feed: one trip in each of 100 hours, then one more in hour 50
    start = D(2019, 3, 1)
    rows = [_trip(h, start + dt.timedelta(hours=h), start + dt.timedelta(hours=h)) for h in range(100)]
    demand = [(h, 1 + (h == 50)) for h in range(100)]
    batch = feat.feature_rows(hourly_series(spark, demand))
    mdl.save_model(mdl.fit_model(batch, DemandConfig(max_iter=1, min_leaf_share=0.0)), f"{scratch}/model")
    kept, checkpointed = [], scoring.checkpointed

    def counted(df):
        kept.append(df.count())
        return checkpointed(df)

    monkeypatch.setattr(scoring, "checkpointed", counted)
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    for name, part in (("all", rows), ("late", [_trip(100, start + dt.timedelta(hours=50), start + dt.timedelta(hours=100))])):
        _land(spark, feed, name, part)
        run_to_end(start_scoring(trip_stream(spark, feed), zones_df(spark), f"{scratch}/model", out, ckpt))
    assert kept == [100, 49]
    cols = ["hour_start", "demand", "lag_1h", "lag_24h", "rolling_avg_3h"]
    assert sorted(map(tuple, scored_hours(spark, out).select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))

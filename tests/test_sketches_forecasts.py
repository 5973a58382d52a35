import datetime as dt


from hourcast.operators import forecasts as fc
from hourcast import schemas

D = dt.datetime


def _forecasts(spark):
    # made-up forecasts: a repeat, a late one, a NULL, a tie on issued_ts, a mis-typed version
    rows = [
        (1, 5, D(2019, 10, 1, 8), 3.0, "gbt-2019.09", D(2019, 9, 30)),
        (1, 5, D(2019, 10, 1, 8), 3.0, "gbt-2019.09", D(2019, 9, 30)),
        (2, 5, D(2019, 10, 1, 8), 4.0, "GBT-2019.09 ", D(2019, 10, 1, 7)),
        (3, 5, D(2019, 10, 1, 8), 9.0, "gbt-2019.09", D(2019, 10, 1, 9)),
        (4, 5, D(2019, 10, 1, 8), None, "gbt-2019.09", D(2019, 10, 1, 7, 30)),
        (5, 5, D(2019, 10, 1, 8), 6.0, "naive-weekly", D(2019, 10, 1, 7)),
        (6, 5, D(2019, 10, 1, 8), 7.0, "naive-weekly", D(2019, 10, 1, 7)),
        (7, 6, D(2019, 10, 1, 9), 2.0, "naive-weekly", D(2019, 10, 1, 9, 30)),
    ]
    return spark.createDataFrame(rows, schemas.FORECASTS)


def test_latest_forecast_before_the_hour(spark):
    out = {(r["location_id"], r["model_version"]): (r["forecast_id"], r["predicted_demand"])
           for r in fc.latest_before_hour(_forecasts(spark)).collect()}
    assert out == {(5, "gbt-2019.09"): (2, 4.0), (5, "naive-weekly"): (6, 7.0)}


def test_forecast_pairs_and_accuracy(spark):
    counts = spark.createDataFrame([(5, D(2019, 10, 1, 8), 5)], "location_id int, hour_start timestamp_ntz, demand bigint")
    pairs = fc.forecast_vs_actual(_forecasts(spark), counts)
    assert pairs.count() == 7
    by_id = {r["forecast_id"]: r for r in pairs.collect()}
    assert by_id[7]["actual_demand"] == 0 and by_id[4]["error"] is None and by_id[2]["model_version"] == "gbt-2019.09"
    acc = {r["model_version"]: r for r in fc.accuracy_by_version(pairs).collect()}
    g = acc["gbt-2019.09"]
    assert g["forecasts"] == 3 and abs(g["bias"] - ((3 - 5) + (4 - 5) + (9 - 5)) / 3) < 1e-12
    assert abs(g["mae"] - (2 + 1 + 4) / 3) < 1e-12

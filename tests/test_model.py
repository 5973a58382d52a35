import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hourcast.config import DemandConfig
from hourcast.operators import evaluation, features as feat, model as mdl
from hourcast import schemas


def seasonal_hourly(spark):
    """Three made-up locations with a clean daily and weekly pattern over 28 days."""
    rows = []
    start = dt.datetime(2024, 1, 1)
    for z in (1, 2, 3):
        for h in range(28 * 24):
            t = start + dt.timedelta(hours=h)
            weekend = t.weekday() >= 5
            demand = 10 * z + (20 if 7 <= t.hour <= 19 else 0) + (5 if weekend else 0)
            rows.append((t, z, "North", f"Z{z}", demand))
    return spark.createDataFrame(rows, schemas.HOURLY_DEMAND)


@pytest.fixture(scope="module")
def seasonal(spark):
    rows = feat.feature_rows(seasonal_hourly(spark)).cache()
    train, test = feat.split_by_time(rows, "2024-01-22 00:00:00")
    return rows, train, test


def test_model_learns_a_seasonal_pattern(spark, seasonal):
    _, train, test = seasonal
    model = mdl.fit_model(train, DemandConfig())
    m = evaluation.regression_metrics(mdl.score(model, test)).first()
    base = evaluation.baseline_metrics(test, ["lag_1h"]).first()
    assert m["row_count"] == 3 * 7 * 24
    assert m["rmse"] < 0.1 < base["rmse"]


def test_fit_is_repeatable_and_survives_save_and_load(spark, seasonal, scratch):
    rows, train, test = seasonal
    cfg = DemandConfig(max_iter=5)
    m1, m2 = mdl.fit_model(train, cfg), mdl.fit_model(train.repartition(3), cfg)
    keys = ["location_id", "hour_start"]
    p1 = {tuple(r[:2]): r[2] for r in mdl.score(m1, test).select(*keys, "prediction").collect()}
    p2 = {tuple(r[:2]): r[2] for r in mdl.score(m2, test).select(*keys, "prediction").collect()}
    assert p1 == p2
    path = f"{scratch}/model"
    mdl.save_model(m1, path)
    mdl.save_model(m1, path)
    p3 = {tuple(r[:2]): r[2] for r in mdl.score(mdl.load_model(path), test).select(*keys, "prediction").collect()}
    assert p3 == p1


def test_equal_inputs_get_equal_predictions(spark, seasonal):
    rows, train, _ = seasonal
    model = mdl.fit_model(train, DemandConfig(max_iter=3))
    scored = mdl.score(model, rows)
    spread = scored.groupBy(*DemandConfig().feature_columns).agg(F.countDistinct("prediction").alias("n"))
    assert spread.agg(F.max("n")).first()[0] == 1


def test_assembly_raises_on_null_input(spark):
    df = spark.createDataFrame([(1.0, None, 1.0, 1.0, 1.0)],
                               "hour_of_day double, day_of_week double, lag_1h double, lag_24h double, rolling_avg_3h double")
    with pytest.raises(Exception):
        mdl.assemble(df, DemandConfig().feature_columns).collect()


def test_empty_train_side_fails_clearly(spark, seasonal):
    _, train, _ = seasonal
    with pytest.raises(mdl.EmptySplitError):
        mdl.fit_model(train.filter("demand < 0"), DemandConfig())


def _exact_best_split(rows, cols):
    best = None
    for c in cols:
        values = sorted({r[c] for r in rows})
        for lo, hi in zip(values, values[1:]):
            t = (lo + hi) / 2
            left = [r["demand"] for r in rows if r[c] <= t]
            right = [r["demand"] for r in rows if r[c] > t]
            sse = sum((y - sum(left) / len(left)) ** 2 for y in left) + \
                sum((y - sum(right) / len(right)) ** 2 for y in right)
            if best is None or sse < best - 1e-9:
                best = sse
    return best


def test_stump_split_is_the_least_squares_split(spark, seasonal):
    _, train, _ = seasonal
    cfg = DemandConfig(max_iter=1, max_depth=1, min_leaf_share=0.0)
    model = mdl.fit_model(train, cfg)
    split = mdl.root_split(model, cfg.feature_columns)
    got = mdl.split_summary(train, split).first()
    rows = train.select(*cfg.feature_columns, "demand").collect()
    assert math.isclose(got["train_sse"], _exact_best_split(rows, cfg.feature_columns), rel_tol=1e-9)
    assert got["feature"] == split.feature


def test_saved_tree_nodes_reproduce_the_predictions(spark, seasonal, scratch):
    """Walks the stored trees (go left when value <= threshold) and sums weighted leaves."""
    import glob
    _, train, test = seasonal
    cfg = DemandConfig(max_iter=5, max_depth=3)
    model = mdl.fit_model(train, cfg)
    path = f"{scratch}/model"
    mdl.save_model(model, path)
    stage = glob.glob(f"{path}/stages/1_*")[0]
    nodes = {}
    for r in spark.read.parquet(f"{stage}/data").collect():
        n = r["nodeData"]
        nodes[(r["treeID"], n["id"])] = n
    # tree metadata rows are (tree id, metadata json, weight)
    weights = {r[0]: r[2] for r in spark.read.parquet(f"{stage}/treesMetadata").collect()}

    def predict(x):
        total = 0.0
        for tree, w in weights.items():
            node = nodes[(tree, 0)]
            while node["leftChild"] >= 0:
                s = node["split"]
                go_left = x[s["featureIndex"]] <= s["leftCategoriesOrThreshold"][0]
                node = nodes[(tree, node["leftChild"] if go_left else node["rightChild"])]
            total += w * node["prediction"]
        return total

    scored = mdl.score(model, test).select(*cfg.feature_columns, "prediction").limit(200).collect()
    for r in scored:
        x = [float(r[c]) for c in cfg.feature_columns]
        assert abs(predict(x) - r["prediction"]) < 1e-9


def test_next_hour_forecast_equals_the_model_on_the_same_inputs(spark, seasonal):
    from hourcast.plans.model import score_next_hour
    _, train, _ = seasonal
    cfg = DemandConfig(max_iter=5)
    model = mdl.fit_model(train, cfg)
    out = score_next_hour(model, seasonal_hourly(spark)).collect()
    assert len(out) == 3 and all(r["hour_start"] == dt.datetime(2024, 1, 29) for r in out)
    again = spark.createDataFrame([tuple(r[c] for c in cfg.feature_columns) for r in out],
                                  "hour_of_day int, day_of_week int, lag_1h bigint, lag_24h bigint, rolling_avg_3h double")
    preds = [r["prediction"] for r in mdl.score(model, again).collect()]
    assert preds == [r["prediction"] for r in out]

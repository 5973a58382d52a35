"""The stored-stage jobs: ingest, features, train, score, reports, end to end.

Stages hand over through stored tables under one run folder::

    raw trips + zone lookup -> ingest -> clean_trips/
    clean_trips/ -> features -> hourly_demand/, feature_store/location_id=*/
    hourly_demand/ + one month of clean trips -> append -> more rows in both
    feature_store/ -> train -> model/
    feature_store/ + model/ -> retrain -> model-*/ and its name in promotions/, if it is better
    feature_store/ + model/ -> score -> predictions/
    predictions/ -> reports -> reports/borough_ranking/, reports/zone_series/

Each stage reads its input with a declared schema, replaces its output
completely, and returns a small report of counts and metrics.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hourcast import schemas
from hourcast.config import DEFAULT, DemandConfig
from hourcast.functions.calendar import ntz
from hourcast.operators import cleaning, evaluation, features as feat, model as mdl, reports
from hourcast.operators.demand import fill_hour_gaps, hourly_demand, hourly_demand_named
from hourcast.operators.zones import require_unique_ids, with_zones
from hourcast.sources import (
    new_run_dir,
    read_feature_store,
    read_table,
    tables,
    write_feature_store,
    write_predictions,
    write_table,
)
from hourcast.plans.common import (
    FEATURES_CTE,
    HOURLY_DEMAND_CTE,
    NAMED_TRIPS_CTE,
    TEST_ROWS_CTE,
    test_rows,
    with_ctes,
)
from hourcast.sources.files import is_missing_path, read_feed_trips, read_feed_zones
from hourcast.sources.months import replace_month, write_months
from hourcast.sources.tables import table_path
from hourcast.sources.workspace import checkpointed


PROMOTIONS = "number long, folder string"


@dataclass(frozen=True)
class StagePaths:
    """Where each stage of one run keeps its output."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_trips"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_demand"

    @property
    def features(self) -> str:
        return f"{self.root}/feature_store"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def promotions(self) -> str:
        return f"{self.root}/promotions"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def borough_ranking(self) -> str:
        return f"{self.root}/reports/borough_ranking"

    @property
    def zone_series(self) -> str:
        return f"{self.root}/reports/zone_series"


@dataclass(frozen=True)
class IngestReport:
    raw_rows: int
    schema: list
    zone_rows: int


@dataclass(frozen=True)
class FeatureReport:
    demand_rows: int
    feature_rows: int


@dataclass(frozen=True)
class TrainReport:
    train_rows: int
    test_rows: int
    rmse: float | None
    r2: float | None


@dataclass(frozen=True)
class ScoreReport:
    prediction_rows: int
    rmse: float | None
    r2: float | None


# --- stages -------------------------------------------------------------------

def run_ingest(spark: SparkSession, trips_path: str, zones_path: str, paths: StagePaths,
               cfg: DemandConfig = DEFAULT, by_month: bool = False) -> IngestReport:
    """Raw feed and lookup to the stored clean-trips table with zone names.

    ``trips_path`` may be a pattern of monthly files, ``zones_path`` a CSV file.
    Stops before writing anything if a zone id repeats in the lookup. With
    ``by_month`` here and in :func:`run_features`, single months can be
    replaced later (:func:`run_redelivered_month`).
    """
    trips = read_feed_trips(spark, trips_path, cfg.feed_names)
    zones = read_feed_zones(spark, zones_path, cfg.feed_names)
    stats = require_unique_ids(zones)
    raw_rows = trips.count()
    schema = [(f.name, f.dataType.simpleString()) for f in trips.schema.fields]
    named = with_zones(cleaning.clean_trips(trips, cfg.year), zones, cfg.max_broadcast_rows, stats)
    if by_month:
        write_months(named, paths.clean, "pickup_ts")
    else:
        write_table(named, paths.clean)
    return IngestReport(raw_rows, schema, stats.rows)


def run_features(spark: SparkSession, paths: StagePaths, cfg: DemandConfig = DEFAULT,
                 gap_filled: bool = False, by_month: bool = False) -> FeatureReport:
    """Clean trips to the location-partitioned feature store.

    The hourly series (one row per zone-hour) is stored first: it is counted
    for the report, feeds the window stage without a second scan of the
    clean trips, cuts the lineage, and lets a later month be appended with
    lags that reach back past the rows the store drops. With ``gap_filled``
    every clock hour between a location's first and last trip becomes a
    row, so lags are true hours.
    """
    clean = read_table(spark, paths.clean, schemas.CLEAN_TRIPS)
    if by_month:
        write_months(hourly_demand_named(clean), paths.hourly, "hour_start")
    else:
        write_table(hourly_demand_named(clean), paths.hourly)
    hourly = read_table(spark, paths.hourly, schemas.HOURLY_DEMAND)
    demand_rows = hourly.count()
    series = fill_hour_gaps(hourly) if gap_filled else hourly
    write_feature_store(feat.feature_rows(series), paths.features)
    feature_rows = read_feature_store(spark, paths.features).count()
    return FeatureReport(demand_rows, feature_rows)


class StoredMonthDiffersError(ValueError):
    """A month is already stored with other counts than its trips give."""


@dataclass(frozen=True)
class AppendReport:
    month: str
    hourly_rows: int
    feature_rows: int


def _month_bounds(year: int, month: int) -> tuple[str, str]:
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"


def run_append_month(spark: SparkSession, paths: StagePaths, new_clean: DataFrame, year: int,
                     month: int, cfg: DemandConfig = DEFAULT) -> AppendReport:
    """Extends a stored run by one month of clean, named trips.

    The month's hourly rows are computed from ``new_clean`` (only pickups in
    the month count). Their lags and rolling means need each location's last
    24 earlier rows, which come from the stored hourly series, including rows
    the store dropped as a location's first 24. Only zone-hours that are not
    stored yet are appended, to either table; earlier files are never
    rewritten. So an append that stopped part-way is completed by the next,
    and a repeated one changes nothing. If an hour is stored with another
    count than the new trips give, nothing is written and an error raised.
    """
    start, end = _month_bounds(year, month)
    in_month = (F.col("hour_start") >= ntz(start)) & (F.col("hour_start") < ntz(end))
    keys = ["location_id", "hour_start"]
    history = read_table(spark, paths.hourly, schemas.HOURLY_DEMAND)
    store = read_feature_store(spark, paths.features)
    new_hourly = checkpointed(hourly_demand_named(
        new_clean.filter((F.col("pickup_ts") >= ntz(start)) & (F.col("pickup_ts") < ntz(end)))))
    for stored in (history, store):
        before = stored.filter(in_month).select(*keys, F.col("demand").alias("stored_demand"))
        changed = before.join(new_hourly, keys, "left").filter(~F.col("demand").eqNullSafe(F.col("stored_demand"))).first()
        if changed:
            raise StoredMonthDiffersError(f"location {changed.location_id}, {changed.hour_start}: {changed.stored_demand} trips are stored, {changed.demand or 0} arrived")

    recent = Window.partitionBy("location_id").orderBy(F.desc("hour_start"))
    tail = (history.filter(F.col("hour_start") < ntz(start))
            .withColumn("rn", F.row_number().over(recent))
            .filter(F.col("rn") <= 24).drop("rn"))
    series = tail.withColumn("is_new", F.lit(False)).unionByName(
        new_hourly.withColumn("is_new", F.lit(True)))
    rows = (feat.drop_incomplete(feat.demand_features(series, keep=("is_new",)))
            .filter("is_new").drop("is_new"))
    missing = checkpointed(rows.join(store.filter(in_month).select(*keys), keys, "left_anti").select(*rows.columns))
    if not missing.isEmpty():
        (missing.repartition("location_id").sortWithinPartitions("location_id", "hour_start")
         .write.mode("append").partitionBy("location_id").parquet(paths.features))
    missing = checkpointed(new_hourly.join(history.filter(in_month).select(*keys), keys, "left_anti").select(*new_hourly.columns))
    if not missing.isEmpty():
        missing.write.mode("append").parquet(paths.hourly)
    feature_rows = read_feature_store(spark, paths.features).filter(in_month).count()
    hourly_rows = read_table(spark, paths.hourly).filter(in_month).count()
    return AppendReport(f"{year:04d}-{month:02d}", hourly_rows, feature_rows)


@dataclass(frozen=True)
class RedeliveryReport:
    month: str
    clean_rows: int
    changed_locations: int


def run_redelivered_month(spark: SparkSession, paths: StagePaths, corrected: DataFrame, year: int, month: int) -> RedeliveryReport:
    """Replaces one month of a run stored by month with ``corrected`` clean, named trips, and updates the feature store.

    The month's trips and hourly counts are replaced as whole folders. Lags and
    means after the month, and which rows are a location's first 24, follow the
    new counts, so each location whose counts changed is rebuilt from its hourly
    series, and no other. The hourly counts are replaced last: a run that was
    stopped finds the same changed locations when it is repeated, and a repeated
    delivery finds none.
    """
    start, end = _month_bounds(year, month)
    within = lambda c: (F.col(c) >= ntz(start)) & (F.col(c) < ntz(end))
    replace_month(corrected.filter(within("pickup_ts")).select(*schemas.column_names(schemas.CLEAN_TRIPS)), paths.clean, year, month)
    clean = read_table(spark, paths.clean, schemas.CLEAN_TRIPS).filter(within("pickup_ts"))
    counts = checkpointed(hourly_demand_named(clean))
    hourly = read_table(spark, paths.hourly, schemas.HOURLY_DEMAND).select(*counts.columns)
    before = hourly.filter(within("hour_start"))
    changed = checkpointed(counts.exceptAll(before).unionByName(before.exceptAll(counts)).select("location_id").distinct())
    series = hourly.filter(~within("hour_start")).unionByName(counts).join(F.broadcast(changed), "location_id", "left_semi")
    rows = checkpointed(feat.feature_rows(series.select(*hourly.columns)))
    (rows.repartition("location_id").sortWithinPartitions("location_id", "hour_start")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("location_id").parquet(paths.features))
    stored, kept = (df.select("location_id").distinct() for df in (read_feature_store(spark, paths.features), rows))
    emptied = stored.join(changed, "location_id", "left_semi").join(kept, "location_id", "left_anti")
    for gone in emptied.collect():  # locations left with too few hours for any row
        rows.limit(0).drop("location_id").write.mode("overwrite").parquet(f"{paths.features}/location_id={gone.location_id}")
    replace_month(counts, paths.hourly, year, month)
    return RedeliveryReport(f"{year:04d}-{month:02d}", clean.count(), changed.count())


def _split(spark: SparkSession, paths: StagePaths, cfg: DemandConfig):
    store = read_feature_store(spark, paths.features)
    return feat.split_by_time(store, cfg.cutoff)


def _last_promotion(spark: SparkSession, paths: StagePaths) -> Row | None:
    try:
        return spark.read.schema(PROMOTIONS).parquet(paths.promotions).orderBy(F.desc("number")).first()
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return None


def current_model_path(spark: SparkSession, paths: StagePaths) -> str:
    """The folder of the model in use: the one promoted last, or else the one that training saved."""
    last = _last_promotion(spark, paths)
    return f"{paths.root}/{last.folder}" if last else paths.model


def promote_model(spark: SparkSession, paths: StagePaths, folder: str) -> None:
    """Makes the model saved in ``folder`` of the run the one in use.

    This adds one row to a table, so a stop leaves either the earlier model
    in use or the new one, and both stay whole.
    """
    last = _last_promotion(spark, paths)
    spark.createDataFrame([(last.number + 1 if last else 1, folder)], PROMOTIONS).coalesce(1).write.mode("append").parquet(paths.promotions)


def run_train(spark: SparkSession, paths: StagePaths, cfg: DemandConfig = DEFAULT) -> TrainReport:
    """Fits the model on rows before the cutoff, saves it, measures rows after it.

    Fails clearly when either side is empty. The save replaces an earlier model.
    """
    train, test = _split(spark, paths, cfg)
    train_rows = train.count()
    if train_rows == 0:
        raise mdl.EmptySplitError("train split has no rows")
    mdl.require_rows(test, "test split")
    model = mdl.fit_model(train, cfg, train_rows)
    mdl.save_model(model, paths.model, overwrite=True)
    if current_model_path(spark, paths) != paths.model:
        promote_model(spark, paths, "model")
    m = evaluation.regression_metrics(mdl.score(model, test)).first()
    return TrainReport(train_rows, int(m["row_count"]), m["rmse"], m["r2"])


def run_score(spark: SparkSession, paths: StagePaths, cfg: DemandConfig = DEFAULT) -> ScoreReport:
    """Loads the saved model, scores every feature row from the cutoff on and
    writes the predictions table; metrics come from the table as written.

    With no rows to score it fails and leaves earlier predictions as they are.
    """
    model = mdl.load_model(current_model_path(spark, paths))
    rows = feat.since(read_feature_store(spark, paths.features), cfg.cutoff)
    mdl.require_rows(rows, "scoring period")
    write_predictions(mdl.score(model, rows), paths.predictions)
    preds = read_table(spark, paths.predictions, schemas.PREDICTIONS)
    m = evaluation.regression_metrics(preds).first()
    return ScoreReport(int(m["row_count"]), m["rmse"], m["r2"])


def run_reports(spark: SparkSession, paths: StagePaths, cfg: DemandConfig = DEFAULT) -> None:
    """Predictions to the borough ranking and the report zone's series."""
    preds = read_table(spark, paths.predictions, schemas.PREDICTIONS)
    write_table(reports.rank_boroughs(reports.borough_mean_demand(preds)), paths.borough_ranking)
    write_table(reports.zone_series(preds, cfg.report_zone, cfg.report_rows), paths.zone_series)


def feature_fingerprint(df: DataFrame) -> tuple:
    """Row count and an order-free hash sum of feature rows, for comparing runs."""
    cols = [F.col(c) for c in schemas.column_names(schemas.FEATURES)]
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).first()
    return int(r["n"]), r["h"]


END_TO_END_SCHEMA = StructType([StructField(n, t, True) for n, t in (
    ("raw_rows", LongType()), ("clean_rows", LongType()), ("demand_rows", LongType()),
    ("feature_rows", LongType()), ("train_rows", LongType()), ("test_rows", LongType()),
    ("prediction_rows", LongType()), ("rmse", DoubleType()), ("r2", DoubleType()))])


def run_end_to_end(spark: SparkSession, trips_path: str, zones_path: str, root: str,
                   cfg: DemandConfig = DEFAULT, check_single_run: bool = True) -> dict:
    """Ingest, features, train, score and reports in order; returns each stage's numbers.

    With ``check_single_run`` the feature rows are also computed in one plan
    straight from the raw inputs and must equal the stored ones.
    """
    paths = StagePaths(root)
    ing = run_ingest(spark, trips_path, zones_path, paths, cfg)
    clean_rows = read_table(spark, paths.clean).count()
    fr = run_features(spark, paths, cfg)
    if check_single_run:
        single = feat.feature_rows(_single_run_hourly(spark, trips_path, zones_path, cfg))
        stored = read_feature_store(spark, paths.features)
        if feature_fingerprint(single) != feature_fingerprint(stored):
            raise RuntimeError("stored and single-run feature rows differ")
    tr = run_train(spark, paths, cfg)
    sc = run_score(spark, paths, cfg)
    run_reports(spark, paths, cfg)
    return {"raw_rows": ing.raw_rows, "clean_rows": clean_rows, "demand_rows": fr.demand_rows,
            "feature_rows": fr.feature_rows, "train_rows": tr.train_rows, "test_rows": tr.test_rows,
            "prediction_rows": sc.prediction_rows, "rmse": sc.rmse, "r2": sc.r2}


def _single_run_hourly(spark: SparkSession, trips_path: str, zones_path: str, cfg: DemandConfig) -> DataFrame:
    trips = read_feed_trips(spark, trips_path, cfg.feed_names)
    return hourly_demand(cleaning.clean_trips(trips, cfg.year), read_feed_zones(spark, zones_path, cfg.feed_names),
                         cfg.max_broadcast_rows)


# --- queries ------------------------------------------------------------------

def input_paths(data_dir: str) -> tuple[str, str]:
    """The trip and zone table paths of a data folder."""
    return table_path(data_dir, "taxi_trips"), table_path(data_dir, "taxi_zones")


def _ingested(spark: SparkSession, data_dir: str, name: str) -> StagePaths:
    paths = StagePaths(new_run_dir(spark, name))
    run_ingest(spark, *input_paths(data_dir), paths)
    return paths


def _featured(spark: SparkSession, data_dir: str, name: str, gap_filled: bool = False) -> StagePaths:
    paths = _ingested(spark, data_dir, name)
    run_features(spark, paths, DEFAULT, gap_filled)
    return paths


def _trained(spark: SparkSession, data_dir: str, name: str) -> tuple[StagePaths, TrainReport]:
    paths = _featured(spark, data_dir, name)
    return paths, run_train(spark, paths)


def job_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean-trips table with zone names."""
    paths = _ingested(spark, data_dir, "job_ingest")
    return read_table(spark, paths.clean, schemas.CLEAN_TRIPS)


def scan_parquet_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest stage's output folder read back as a table."""
    paths = _ingested(spark, data_dir, "scan_parquet_dir")
    return read_table(spark, paths.clean)


def job_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store built from the stored clean trips, read back."""
    return read_feature_store(spark, _featured(spark, data_dir, "job_features").features)


def scan_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store read with its declared schema; location from the folder names."""
    return read_feature_store(spark, _featured(spark, data_dir, "scan_feature_store").features)


def scan_feature_store_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location's rows (132) from the feature store; only its folder is read."""
    store = read_feature_store(spark, _featured(spark, data_dir, "scan_feature_store_location").features)
    return store.filter(F.col("location_id") == F.lit(132))


def job_features_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store over every clock hour, zero demand where no trips started."""
    return read_feature_store(spark, _featured(spark, data_dir, "job_features_gap_filled", True).features)


TRAIN_REPORT_SCHEMA = StructType([StructField("train_rows", LongType(), True),
                                  StructField("test_rows", LongType(), True),
                                  StructField("rmse", DoubleType(), True),
                                  StructField("r2", DoubleType(), True)])


def job_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test row counts and held-out RMSE and R² of the saved model."""
    _, rep = _trained(spark, data_dir, "job_train")
    return spark.createDataFrame([tuple(asdict(rep).values())], TRAIN_REPORT_SCHEMA)


def job_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions table written by scoring with the saved model."""
    paths, _ = _trained(spark, data_dir, "job_score")
    run_score(spark, paths)
    return read_table(spark, paths.predictions, schemas.PREDICTIONS)


def job_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored borough ranking of mean actual demand over the scored rows."""
    paths, _ = _trained(spark, data_dir, "job_reports")
    run_score(spark, paths)
    run_reports(spark, paths)
    return read_table(spark, paths.borough_ranking)


def job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage in order from the raw feed; one row of counts and metrics."""
    out = run_end_to_end(spark, *input_paths(data_dir), new_run_dir(spark, "job_end_to_end"))
    return spark.createDataFrame([tuple(out[f.name] for f in END_TO_END_SCHEMA.fields)], END_TO_END_SCHEMA)


def sink_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows written as the six-column predictions table and read back.

    The rows are scored by the naive forecaster (``rolling_avg_3h``).
    """
    path = new_run_dir(spark, "sink_predictions") + "/predictions"
    write_predictions(evaluation.naive_predictions(test_rows(spark, data_dir)), path)
    return read_table(spark, path, schemas.PREDICTIONS)


# --- SQL statements of the stored tables ----------------------------------------

JOB_INGEST_SQL = with_ctes(NAMED_TRIPS_CTE, "SELECT * FROM named")
JOB_FEATURES_SQL = with_ctes(FEATURES_CTE, "SELECT * FROM features")
FEATURE_STORE_LOCATION_SQL = with_ctes(FEATURES_CTE, "SELECT * FROM features WHERE location_id = 132")
SINK_PREDICTIONS_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT hour_start, location_id, borough, zone, demand, prediction FROM scored""")
JOB_FEATURES_GAP_FILLED_SQL = with_ctes(HOURLY_DEMAND_CTE + """,
bounds AS (
    SELECT location_id, any_value(borough) AS borough, any_value(zone) AS zone,
           min(hour_start) AS lo, max(hour_start) AS hi
    FROM hourly GROUP BY location_id
),
grid AS (
    SELECT location_id, borough, zone, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start
    FROM bounds
),
filled AS (
    SELECT g.hour_start, g.location_id, g.borough, g.zone, CAST(coalesce(h.demand, 0) AS BIGINT) AS demand
    FROM grid g LEFT JOIN hourly h ON g.location_id = h.location_id AND g.hour_start = h.hour_start
),
gf AS (
    SELECT hour_start, location_id, borough, zone, demand,
           CAST(hour(hour_start) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(hour_start) + 1 AS INTEGER) AS day_of_week,
           lag(demand, 1) OVER w AS lag_1h,
           lag(demand, 24) OVER w AS lag_24h,
           avg(demand) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_avg_3h
    FROM filled
    WINDOW w AS (PARTITION BY location_id ORDER BY hour_start)
)""", """
SELECT * FROM gf
WHERE borough IS NOT NULL AND zone IS NOT NULL AND lag_1h IS NOT NULL AND lag_24h IS NOT NULL
  AND rolling_avg_3h IS NOT NULL""")

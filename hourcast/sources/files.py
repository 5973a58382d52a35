"""File-level readers: monthly trip files, the zone CSV and stored stages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourcast import schemas
from hourcast.sources.tables import conform

# File name of one month of trips inside a trip folder.
MONTH_FILE = "trips_{year:04d}-{month:02d}.parquet"


def is_missing_path(exc: Exception) -> bool:
    """Whether a read failed because nothing is stored at its path."""
    return isinstance(exc, AnalysisException) and (exc.getCondition() or "").startswith("PATH_NOT_FOUND")


def read_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Every Parquet file matching ``pattern`` as one table (a ``UNION ALL``).

    Rows are neither filtered nor deduplicated; file order does not matter.
    """
    return conform(spark.read.parquet(pattern), schemas.TRIPS, schemas.TRIPS_REQUIRED, "trips")


def _month_path(folder: str, year: int, month: int, template: str) -> str:
    return f"{folder.rstrip('/')}/{template.format(year=year, month=month)}"


def read_trip_months(spark: SparkSession, folder: str, year: int, months: Iterable[int],
                     template: str = MONTH_FILE) -> DataFrame:
    """Only the chosen months' files of ``folder``, picked by file name.

    Each month is read on its own and cast to the declared trip schema before
    the union, so a month whose writer stored a column with another type (an
    id as digits, a count as an integer) still lines up. A missing month is
    an error. Rows are kept whatever their timestamps say.
    """
    frames = []
    for m in months:
        path = _month_path(folder, year, m, template)
        try:
            raw = spark.read.parquet(path)
        except AnalysisException as exc:
            if not is_missing_path(exc):
                raise
            raise FileNotFoundError(f"no trip file for {year:04d}-{m:02d} at {path}") from exc
        frames.append(conform(raw, schemas.TRIPS, schemas.TRIPS_REQUIRED, path))
    if not frames:
        raise ValueError("no months chosen")
    return reduce(DataFrame.unionByName, frames)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("mode", "FAILFAST").option("encoding", "UTF-8").csv(path))


def read_zones_csv(spark: SparkSession, path: str, schema: StructType = schemas.ZONES) -> DataFrame:
    """The zone lookup from a CSV file with a header row.

    Fields are read as text (RFC 4180 quoting, blanks inside fields kept, an
    empty unquoted field is NULL) and matched to ``schema`` by header name,
    then cast to the declared types. Extra columns are ignored.
    """
    return conform(_read_csv(spark, path), schema, schemas.ZONES_REQUIRED, path)


def _renamed(df: DataFrame, names: Iterable[tuple[str, str]]) -> DataFrame:
    """``df`` with the feed's column names replaced, where the library's own are not there already."""
    return df.withColumnsRenamed({theirs: ours for theirs, ours in names if theirs in df.columns and ours not in df.columns})


def read_feed_trips(spark: SparkSession, path: str, names: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Trip records as delivered: one Parquet table, or all that a pattern such as ``trips_2019-0[1-3].parquet`` matches.

    The types of a column may differ between tables. Those with the same
    columns and types are read together and cast to the declared types, so the
    plan has one part for each kind of table and not for each table. A missing
    column that cleaning needs is an error, any other is NULL.
    """
    if not set("*?[{") & set(path):
        kinds = [[path]]
    else:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        table = F.regexp_replace("path", r"(\.parquet)/[^/]*$", "$1")  # a table may be a folder of files
        by_schema: dict[str, list[str]] = {}
        for r in listed.filter(F.col("path").endswith(".parquet")).select(table.alias("table")).distinct().orderBy("table").toLocalIterator():
            by_schema.setdefault(spark.read.parquet(r.table).schema.json(), []).append(r.table)
        kinds = list(by_schema.values())
    if not kinds:
        raise FileNotFoundError(f"no trip files match {path}")
    return reduce(DataFrame.unionByName, [conform(_renamed(spark.read.parquet(*kind), names), schemas.TRIPS, schemas.TRIPS_REQUIRED, kind[0]) for kind in kinds])


def read_feed_zones(spark: SparkSession, path: str, names: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """The zone lookup from a CSV file (by its name) or a Parquet table."""
    raw = _read_csv(spark, path) if path.rstrip("/").lower().endswith(".csv") else spark.read.parquet(path)
    return conform(_renamed(raw, names), schemas.ZONES, schemas.ZONES_REQUIRED, path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored stage's output folder; with ``schema``, conformed to it."""
    df = spark.read.parquet(path)
    return conform(df, schema, (), path) if schema is not None else df


def read_feature_store(spark: SparkSession, path: str,
                       schema: StructType = schemas.FEATURES) -> DataFrame:
    """The location-partitioned feature store with its declared schema.

    ``location_id`` comes from the ``location_id=...`` folder names, typed as
    declared and put back in its declared place. Filters on it prune folders.
    A store that does not exist yet reads as no rows.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name) for f in schema.fields])

"""Readers and writers for every table the pipeline touches."""

from hourcast.sources.files import (
    read_feature_store,
    read_parquet_glob,
    read_table,
    read_trip_months,
    read_zones_csv,
)
from hourcast.sources.sinks import (
    write_feature_store,
    write_predictions,
    write_table,
)
from hourcast.sources.tables import (
    read_forecasts,
    read_trips,
    read_zones,
    table_path,
)
from hourcast.sources.workspace import work_root, new_run_dir

__all__ = [
    "new_run_dir",
    "read_feature_store",
    "read_forecasts",
    "read_parquet_glob",
    "read_table",
    "read_trip_months",
    "read_trips",
    "read_zones",
    "read_zones_csv",
    "table_path",
    "work_root",
    "write_feature_store",
    "write_predictions",
    "write_table",
]

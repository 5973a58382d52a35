"""Settings shared by every stage of the demand pipeline."""

from __future__ import annotations

from dataclasses import dataclass, replace


# The five model inputs, in the order they are packed into the feature vector.
FEATURE_COLUMNS = ("hour_of_day", "day_of_week", "lag_1h", "lag_24h", "rolling_avg_3h")

# Names that monthly trip files and zone lookups of the public feed give to the library's columns.
FEED_NAMES = (
    ("VendorID", "vendor_id"), ("tpep_pickup_datetime", "pickup_ts"), ("tpep_dropoff_datetime", "dropoff_ts"),
    ("RatecodeID", "ratecode_id"), ("PULocationID", "location_id"), ("DOLocationID", "dropoff_location_id"),
    ("LocationID", "location_id"), ("Borough", "borough"), ("Zone", "zone"),
)


@dataclass(frozen=True)
class DemandConfig:
    """Parameters of one pipeline run.

    ``year`` bounds the trips kept by cleaning; ``cutoff`` splits feature rows
    into train (before) and test (at or after) and starts the scoring period.
    The tree settings are the model's. Training rows get a layout that is a
    function of the input alone (hash partitioned by location and hour into
    ``max(fit_partitions, ceil(rows / rows_per_fit_partition))`` partitions,
    sorted by location and hour), so a refit on the same rows gives the same
    model while a larger training set still spreads over more tasks.

    ``min_leaf_share`` is the least share of the training zone-hours that a
    tree leaf holds. Where zones are sparse most hours see a single trip, and
    leaves of a handful of rows fit that noise. As a share it means the same
    for any number of rows, and half a percent still lets the trees isolate
    one hour of one weekday (1/168 of the rows). ``min_leaf_rows`` is a floor in
    rows beside it.
    """

    year: int = 2019
    cutoff: str = "2019-10-01 00:00:00"
    report_zone: str = "Market Square North"
    report_rows: int = 168
    feature_columns: tuple[str, ...] = FEATURE_COLUMNS
    label: str = "demand"
    max_iter: int = 50
    max_depth: int = 5
    step_size: float = 0.1
    min_leaf_share: float = 0.005
    min_leaf_rows: int = 1
    seed: int = 42
    feed_names: tuple[tuple[str, str], ...] = FEED_NAMES
    fit_partitions: int = 8
    rows_per_fit_partition: int = 100_000
    # Largest zone lookup (rows) that is shipped whole to every task.
    max_broadcast_rows: int = 1_000_000

    def with_(self, **changes) -> "DemandConfig":
        return replace(self, **changes)


DEFAULT = DemandConfig()

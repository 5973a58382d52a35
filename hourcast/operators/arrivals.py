"""Model inputs from only those trip records that had arrived when an hour began."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.calendar import hour_start, ntz

KNOWN = "location_id int, hour long, lag_1h long, lag_24h long, rolling_avg_3h double"


def _hour_number(ts: Column) -> Column:
    return F.timestamp_diff("HOUR", ntz("1970-01-01 00:00:00"), ts)


def _known_inputs(arrivals: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    """Follows one location's arrivals in time and looks back from every wanted hour."""
    arrivals, found = arrivals.sort_values("known_from"), []
    hours, place = np.unique(arrivals.hour.to_numpy(), return_inverse=True)
    trips, known_from, counts, done = arrivals.trips.to_numpy(), arrivals.known_from.to_numpy(), np.zeros(len(hours), np.int64), 0
    for hour in np.sort(wanted.hour.to_numpy()):
        arrived = np.searchsorted(known_from, hour, "right")
        np.add.at(counts, place[done:arrived], trips[done:arrived])
        done = arrived
        last = counts[np.flatnonzero(counts)[-24:]]
        if len(last) == 24:
            found.append((hour, last[-1], last[0], last[-3:].sum() / 3))
    known = pd.DataFrame(found, columns=["hour", "lag_1h", "lag_24h", "rolling_avg_3h"])
    return known.assign(location_id=wanted.location_id.iloc[0] if len(wanted) else 0)[["location_id", "hour", "lag_1h", "lag_24h", "rolling_avg_3h"]]


def known_features(clean: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the lags and the rolling mean as they were known at each row's ``hour_start``.

    A trip counts once both its pickup and its record's arrival lie before that
    time. Hours none of whose trips had arrived have no row in the series, and
    rows with fewer than 24 known earlier hours are left out. Trips are first
    counted per location, hour and hour of arrival, so that a task holds one
    location's counts and not its trips.
    """
    next_hour = hour_start(F.greatest("pickup_ts", "received_ts")) + F.expr("INTERVAL 1 HOUR")
    arrivals = (clean.select("location_id", hour_start(F.col("pickup_ts")).alias("picked_up"), "pickup_ts", "received_ts")
                .select("location_id", _hour_number(F.col("picked_up")).alias("hour"), next_hour.alias("known"))
                .groupBy("location_id", "hour", _hour_number(F.col("known")).alias("known_from")).agg(F.count(F.lit(1)).alias("trips")))
    hours = wanted.withColumn("hour", _hour_number(F.col("hour_start")))
    known = (arrivals.groupBy("location_id").cogroup(hours.select("location_id", "hour").groupBy("location_id"))
             .applyInPandas(_known_inputs, KNOWN))
    return hours.join(known, ["location_id", "hour"]).drop("hour")

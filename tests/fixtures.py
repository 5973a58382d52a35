"""Hand-made inputs. All trips, zones and forecasts here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hourcast import schemas

D = dt.datetime
NAN = float("nan")

# (trip_id, pickup_ts, location_id, passenger_count, trip_distance, fare_amount, kept)
CLEANING_CASES = [
    (1, D(2019, 1, 6, 10, 0), 1, 1.0, 1.0, 5.0, True),             # start of a bucket, a Sunday
    (2, D(2019, 1, 6, 10, 59, 59, 999999), 1, 2.0, 2.0, 8.0, True),  # end of the same bucket
    (3, D(2019, 1, 6, 11, 0), 1, 1.0, 1.0, 5.0, True),             # next bucket
    (4, D(2019, 1, 6, 11, 0), 1, 1.0, 1.0, 5.0, True),             # a repeated trip counts twice
    (5, D(2019, 1, 6, 10, 30), 99, 1.0, 1.0, 5.0, True),           # not in the lookup
    (6, D(2019, 12, 31, 23, 59, 59), 2, 1.0, 1.0, 5.0, True),      # end of the year
    (7, D(2019, 1, 1, 0, 0), 2, 1.0, 1.0, NAN, True),              # start of the year; NaN passes
    (8, D(2020, 1, 1, 0, 0), 1, 1.0, 1.0, 5.0, False),             # next year
    (9, D(2018, 12, 31, 23, 59, 59), 1, 1.0, 1.0, 5.0, False),     # previous year
    (10, None, 1, 1.0, 1.0, 5.0, False),                           # no timestamp
    (11, D(2019, 1, 6, 10, 0), None, 1.0, 1.0, 5.0, False),        # no location
    (12, D(2019, 1, 6, 10, 0), 1, 0.0, 1.0, 5.0, False),           # no passengers
    (13, D(2019, 1, 6, 10, 0), 1, None, 1.0, 5.0, False),          # unknown passengers
    (14, D(2019, 1, 6, 10, 0), 1, 1.0, 0.0, 5.0, False),           # zero distance
    (15, D(2019, 1, 6, 10, 0), 1, 1.0, 1.0, -5.0, False),          # negative fare
]

ZONES_CSV = 'location_id,borough,zone,note\n1,North,Alpha,x\n2,North,"Beta, East",x\n3,South,N/A,x\n4,South,,x\n'


def trips_df(spark: SparkSession, cases=CLEANING_CASES):
    rows = []
    for trip_id, ts, loc, pax, dist, fare, _ in cases:
        rows.append((trip_id, 1, ts, ts, pax, dist, 1, "N", loc, 1, 1, fare, 0.0, 0.5, 0.0, 0.0,
                     0.3, 6.0, None, ts))
    return spark.createDataFrame(rows, schemas.TRIPS)


def zones_df(spark: SparkSession):
    rows = [(1, "North", "Alpha", "Core"), (2, "North", "Beta, East", "Core"),
            (3, "South", "N/A", "Outer"), (4, "South", None, "Outer")]
    return spark.createDataFrame(rows, schemas.ZONES)


def hourly_series(spark: SparkSession, hours, location_id: int = 1, start=D(2019, 3, 1)):
    """One location's hourly demand rows; ``hours`` maps hour index to demand."""
    rows = [(start + dt.timedelta(hours=i), location_id, "North", "Alpha", d) for i, d in hours]
    return spark.createDataFrame(rows, schemas.HOURLY_DEMAND)

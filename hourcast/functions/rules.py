"""Trip cleaning rules as predicates.

A rule passes only when its predicate is TRUE: NULL fails. ``NaN`` compares
above every number in Spark, so a NaN fare passes the positive-fare rule.
The year rule is written as a half-open range on the bare column so that
both bounds are pushed into the Parquet scan (``year(ts) = y`` would not be).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.functions.calendar import ntz

# Rule names, in the order rejection reasons are listed.
RULE_NAMES = ("passenger", "distance", "fare", "location", "year")

POSITIVE_COLUMNS = ("passenger_count", "trip_distance", "fare_amount")


def in_year(ts: Column | str, year: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ntz(f"{year}-01-01 00:00:00")) & (ts < ntz(f"{year + 1}-01-01 00:00:00"))


def rule_predicates(year: int) -> dict[str, Column]:
    return {
        "passenger": F.col("passenger_count") > 0,
        "distance": F.col("trip_distance") > 0,
        "fare": F.col("fare_amount") > 0,
        "location": F.col("location_id").isNotNull(),
        "year": in_year("pickup_ts", year),
    }


def fails(predicate: Column) -> Column:
    """TRUE when the rule does not pass (FALSE or NULL)."""
    return ~F.coalesce(predicate, F.lit(False))


def passes_all(year: int) -> Column:
    preds = list(rule_predicates(year).values())
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out

"""Trip cleaning: the validity rules, quarantine of failing rows, rule counts.

Cleaning never deduplicates: a record sent twice is counted twice downstream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.calendar import year_of
from hourcast.functions.rules import (
    POSITIVE_COLUMNS,
    RULE_NAMES,
    fails,
    in_year,
    passes_all,
    rule_predicates,
)


def keep_positive(df: DataFrame, cols: Iterable[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Rows whose ``cols`` are all above zero (NULL fails, NaN passes, no upper bound)."""
    for c in cols:
        df = df.filter(F.col(c) > 0)
    return df


def keep_not_null(df: DataFrame, cols: Iterable[str] = ("location_id",)) -> DataFrame:
    for c in cols:
        df = df.filter(F.col(c).isNotNull())
    return df


def keep_year(df: DataFrame, year: int, ts: str = "pickup_ts") -> DataFrame:
    """Rows whose ``ts`` lies in ``[year-01-01, year+1-01-01)`` as wall-clock time."""
    return df.filter(in_year(ts, year))


def clean_trips(df: DataFrame, year: int) -> DataFrame:
    """All rules at once, as one filter that reaches the Parquet scan."""
    return df.filter(passes_all(year))


def with_pickup_year(df: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    return df.select("trip_id", ts, year_of(F.col(ts)).alias("pickup_year"))


def _reasons(year: int):
    preds = rule_predicates(year)
    return F.filter(
        F.array(*[F.when(fails(preds[name]), F.lit(name)) for name in RULE_NAMES]),
        lambda x: x.isNotNull())


def rejected_trips(df: DataFrame, year: int) -> DataFrame:
    """Rows failing at least one rule, with ``reasons`` in rule order.

    Together with :func:`clean_trips` this partitions the input.
    """
    return df.filter(fails(passes_all(year))).withColumn("reasons", _reasons(year))


def cleaning_rule_counts(df: DataFrame, year: int) -> DataFrame:
    """Rows failing each rule (overlaps counted under each), plus ``clean``.

    For ``clean`` the count is the rows failing at least one rule. One scan
    and one global aggregate of partial sums; the result is turned into
    rows with ``stack``.
    """
    preds = rule_predicates(year)
    sums = [F.sum(fails(preds[n]).cast("long")).alias(n) for n in RULE_NAMES]
    sums.append(F.sum(fails(passes_all(year)).cast("long")).alias("clean"))
    names = list(RULE_NAMES) + ["clean"]
    stack = "stack({n}, {pairs}) as (rule, failing_rows)".format(
        n=len(names), pairs=", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in names))
    return df.agg(*sums).selectExpr(stack)

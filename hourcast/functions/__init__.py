"""Column expressions used across the pipeline; all are Spark built-ins."""

from hourcast.functions.calendar import (
    day_of_week,
    hour_bucket,
    hour_of_day,
    hour_start,
    ntz,
    pickup_date,
    year_of,
)
from hourcast.functions.metrics import regression_metric_columns
from hourcast.functions.rules import RULE_NAMES, in_year, passes_all, rule_predicates

__all__ = [
    "RULE_NAMES",
    "hour_start",
    "in_year",
    "ntz",
    "passes_all",
    "pickup_date",
    "regression_metric_columns",
    "rule_predicates",
    "year_of",
]

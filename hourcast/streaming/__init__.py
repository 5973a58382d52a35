"""Structured Streaming versions of the feed-facing stages.

The trip feed lands as Parquet files in a folder; each stream reads it with
the declared trip schema and keeps its progress and state in a checkpoint
folder, so a stopped query resumes where it left off without losing or
repeating records.
"""

from hourcast.streaming.feed import trip_stream
from hourcast.streaming.dedup import passed_trips, start_dedup
from hourcast.streaming.hourly import current_hourly_demand, merge_counts, start_hourly_demand
from hourcast.streaming.ingest import start_clean_ingest
from hourcast.streaming.scoring import start_scoring, scored_hours

__all__ = [
    "current_hourly_demand",
    "merge_counts",
    "passed_trips",
    "scored_hours",
    "start_clean_ingest",
    "start_dedup",
    "start_hourly_demand",
    "start_scoring",
    "trip_stream",
]

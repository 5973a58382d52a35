"""The zone lookup: validation and the join that names pickup zones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateZoneError(ValueError):
    """A location id appears on more than one lookup row."""


def zone_names(zones: DataFrame) -> DataFrame:
    """The three lookup columns the join needs, values as stored."""
    return zones.select("location_id", "borough", "zone")


def lookup_duplicates(zones: DataFrame) -> DataFrame:
    """Location ids found on two or more lookup rows, with their row count."""
    return (zones.groupBy("location_id").agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


@dataclass(frozen=True)
class LookupStats:
    rows: int
    id_rows: int
    distinct_ids: int

    @property
    def has_duplicates(self) -> bool:
        return self.id_rows != self.distinct_ids


def lookup_stats(zones: DataFrame) -> LookupStats:
    """Row, non-NULL id and distinct id counts of the lookup in one small aggregate."""
    r = zones.agg(F.count(F.lit(1)).alias("n"), F.count("location_id").alias("k"),
                  F.count_distinct("location_id").alias("d")).first()
    return LookupStats(int(r["n"]), int(r["k"]), int(r["d"]))


def require_unique_ids(zones: DataFrame) -> LookupStats:
    """Stop when a location id repeats: it would multiply its trips in the join."""
    stats = lookup_stats(zones)
    if stats.has_duplicates:
        dups = [(r["location_id"], r["row_count"])
                for r in lookup_duplicates(zones).orderBy("location_id").limit(20).collect()]
        raise DuplicateZoneError(f"zone lookup repeats location ids: {dups}")
    return stats


def salted_left_join(rows: DataFrame, lookup: DataFrame, key: str, salts: int = 32) -> DataFrame:
    """Left join of ``rows`` to a lookup unique on ``key``, split ``salts`` ways.

    Each row gets a salt computed from its own values (so a retried task
    sends it to the same place), and the lookup is repeated once per salt.
    A key that holds a third of all rows is then spread over ``salts``
    tasks instead of one.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts)).cast("int")
    salted = rows.withColumn("_salt", salt)
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [key, "_salt"], "left").drop("_salt")


def with_zones(trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = 1_000_000,
               stats: LookupStats | None = None, salts: int = 32) -> DataFrame:
    """Left join of ``trips`` to zone names on ``location_id``; no match gives NULLs.

    The lookup is shipped whole to every task (no shuffle of the trips) when
    its measured row count is at most ``max_broadcast_rows``. A larger lookup
    is joined with salting, since a busy zone can hold a large share of all
    trips.
    """
    names = zone_names(zones)
    stats = stats or lookup_stats(zones)
    if stats.rows <= max_broadcast_rows:
        joined = trips.join(F.broadcast(names), "location_id", "left")
    else:
        joined = salted_left_join(trips, names, "location_id", salts)
    return joined.select(*trips.columns, "borough", "zone")


def unmatched_locations(clean: DataFrame, zones: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Pickup ids among ``clean`` that the lookup lacks, with their trip counts.

    Trips are counted per id first (partial aggregation), so the anti join
    only sees one row per id.
    """
    counts = clean.groupBy("location_id").agg(F.count(F.lit(1)).alias("trips"))
    ids = zones.select("location_id")
    if lookup_stats(zones).rows <= max_broadcast_rows:
        ids = F.broadcast(ids)
    return counts.join(ids, "location_id", "left_anti")

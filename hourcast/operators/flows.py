"""Where cabs go: drop-offs against pickups, and the zones that trips lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.calendar import hour_start
from hourcast.sources.workspace import checkpointed

#: The share of cabs that go on by trips; the others start anew anywhere.
DAMPING = 0.85
STEPS_A_ROUND = 5


def cab_balance(clean: DataFrame) -> DataFrame:
    """Pickups, drop-offs and their difference for each location and hour with either.

    Each trip counts at both of its ends in one pass, and is reduced to counts before anything is shuffled.
    """
    end = lambda place, time, pickups, dropoffs: F.struct(
        F.col(place).alias("location_id"), F.col(time).alias("time"), F.lit(pickups).alias("pickups"), F.lit(dropoffs).alias("dropoffs"))
    ends = F.explode(F.array(end("location_id", "pickup_ts", 1, 0), end("dropoff_location_id", "dropoff_ts", 0, 1)))
    return (clean.select(ends.alias("end")).select("end.*").filter("location_id IS NOT NULL")
            .groupBy("location_id", hour_start(F.col("time")).alias("hour_start"))
            .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")).withColumn("balance", F.col("dropoffs") - F.col("pickups")))


def flow_shares(clean: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """How often a cab that keeps taking trips ends up in each location, beside its trips out and in.

    Trips are counted by pair of locations once; each step then moves the shares
    along those counts. A round of steps cuts what is still missing by more than
    half, so once a round moves no share by more than ``tolerance`` of itself,
    later rounds would not add more than that.
    """
    trips = clean.filter("dropoff_location_id IS NOT NULL")
    flows = checkpointed(trips.groupBy(F.col("location_id").alias("src"), F.col("dropoff_location_id").alias("dst")).agg(F.count(F.lit(1)).alias("trips")))
    ends = flows.select(F.col("src").alias("location_id"), F.col("trips").alias("trips_out"), F.lit(0).alias("trips_in")).unionByName(
        flows.select(F.col("dst").alias("location_id"), F.lit(0).alias("trips_out"), F.col("trips").alias("trips_in")))
    places = checkpointed(ends.groupBy("location_id").agg(F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in")))
    n = places.count()
    if not n:
        return places.withColumn("flow_share", F.lit(None).cast("double"))
    links = checkpointed(flows.join(places, flows.src == places.location_id).select("src", "dst", (F.col("trips") / F.col("trips_out")).alias("part")))

    def step(shares: DataFrame) -> DataFrame:
        moved = links.join(shares, links.src == shares.location_id).groupBy("dst").agg(F.sum(F.col("flow_share") * F.col("part")).alias("moved"))
        # What doesn't arrive by trips, from zones that none leave too, spreads evenly.
        arrived = places.select("location_id").join(moved, F.col("location_id") == F.col("dst"), "left").select("location_id", (DAMPING * F.coalesce("moved", F.lit(0.0))).alias("moved"))
        rest = 1 - F.sum("moved").over(Window.partitionBy(F.lit(0)))  # a row for each location, not for each trip
        return arrived.select("location_id", (F.col("moved") + rest / n).alias("flow_share"))

    shares = places.select("location_id", F.lit(1 / n).alias("flow_share"))
    while True:
        before = shares
        for _ in range(STEPS_A_ROUND):
            shares = step(shares)
        shares = checkpointed(shares)
        change = (before.withColumnRenamed("flow_share", "old").join(shares, "location_id")
                  .agg(F.max(F.abs(F.col("flow_share") - F.col("old")) / F.col("flow_share"))).first()[0])
        if change <= tolerance:
            return places.join(shares, "location_id")

"""The quickest journeys over the route network, with changes of bus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import both_ends, sum_or_zero
from farebox.session import reliable_checkpoint


def quickest_journeys(starts: DataFrame, routes: DataFrame, change_min: int = 10, default_minutes: int = 45) -> DataFrame:
    """``from_stop, to_stop, minutes, changes, stops``: the quickest journey on active routes from every stop in
    ``starts`` (column ``from_stop``) to every other stop it can reach; of equally quick ones one with the fewest changes.

    Each round rides one route further, but only from stops that the round before reached sooner than any other."""
    minutes = F.when(F.col("duration_min") >= 1, F.col("duration_min")).otherwise(F.lit(default_minutes))
    rides = reliable_checkpoint(
        routes.where(both_ends() & (F.col("status") == "active") & (F.col("from_stop") != F.col("to_stop")))
        .groupBy(F.col("from_stop").alias("at"), F.col("to_stop").alias("next")).agg(F.min(minutes).alias("ride")))
    # The first ride needs no change, so a journey starts with one change less than none.
    start = F.struct(F.lit(-change_min).cast("long").alias("minutes"), F.lit(-1).cast("long").alias("changes"),
                     F.lit(0).alias("round"), F.array("from_stop").alias("stops"))
    best = reliable_checkpoint(starts.select("from_stop").distinct().select("from_stop", F.col("from_stop").alias("at"), start.alias("way")))
    number = 0
    while not best.where(F.col("way.round") == number).isEmpty():
        reached = best.where(F.col("way.round") == number).join(rides, "at")
        number += 1
        further = F.struct((F.col("way.minutes") + F.col("ride") + F.lit(change_min)).alias("minutes"),
                           (F.col("way.changes") + 1).alias("changes"), F.lit(number).alias("round"),
                           F.concat("way.stops", F.array("next")).alias("stops"))
        # Of equal ways the one of an earlier round stays, so only real gains are followed up.
        best = reliable_checkpoint(best.union(reached.select("from_stop", F.col("next").alias("at"), further.alias("way")))
                                   .groupBy("from_stop", "at").agg(F.min("way").alias("way")))
    return best.where("at <> from_stop").select("from_stop", F.col("at").alias("to_stop"), "way.minutes", "way.changes", "way.stops")


def plan_journeys(tickets: DataFrame, routes: DataFrame, change_min: int = 10, default_minutes: int = 45) -> DataFrame:
    """Every corridor in the tickets with its passengers and its quickest journey, null where the routes offer none."""
    corridors = reliable_checkpoint(tickets.where(both_ends()).groupBy("from_stop", "to_stop")
                                    .agg(sum_or_zero("passenger_count").alias("passenger_count")))
    found = quickest_journeys(corridors, routes, change_min, default_minutes)
    stays = F.col("from_stop") == F.col("to_stop")
    return corridors.join(found, ["from_stop", "to_stop"], "left").select(
        "from_stop", "to_stop", "passenger_count",
        *[F.when(stays, F.lit(0).cast("long")).otherwise(F.col(c)).alias(c) for c in ("minutes", "changes")],
        F.when(stays, F.array("from_stop")).otherwise(F.col("stops")).alias("stops"))


def passengers_without_journey(journeys: DataFrame) -> DataFrame:
    """One row: corridors that no journey serves, and their passengers."""
    return journeys.where("minutes is null").agg(F.count(F.lit(1)).alias("corridors"), sum_or_zero("passenger_count").alias("passengers"))

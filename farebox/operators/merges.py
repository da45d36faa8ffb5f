"""Which poorly filled routes to merge: pairs of routes that start close together and end close together, where the
passengers of both fit into the buses of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import MergeRules, OperatingCost
from farebox.functions.columns import both_ends, null_nan
from farebox.functions.matching import heavy_matching
from farebox.operators.trips import SEATS, completed_trips, with_capacity

KM_PER_DEGREE = 111.195


def route_loads(tickets: DataFrame, trips: DataFrame, routes: DataFrame, buses: DataFrame,
                cost: OperatingCost = OperatingCost(), default_capacity: int = SEATS) -> DataFrame:
    """Trips, seats, operating cost, passengers and revenue of every active route that ran. Tickets name a corridor,
    not a route: routes that join the same stops share its passengers and revenue by the seats they offer."""
    per_bus = completed_trips(trips).groupBy("bus_number", "route_code").agg(F.count(F.lit(1)).alias("_n"))
    ran = (with_capacity(per_bus, buses, default_capacity).groupBy("route_code")
           .agg(F.sum("_n").alias("trips_run"), F.sum(F.col("_n") * F.col("capacity")).alias("seats"))
           .join(routes.where(both_ends() & (F.col("status") == "active")), "route_code").where("seats > 0"))
    offered = ran.groupBy("from_stop", "to_stop").agg(F.sum("seats").alias("_seats"))
    sold = tickets.where(both_ends()).groupBy("from_stop", "to_stop").agg(
        F.sum("passenger_count").alias("_passengers"), F.sum(null_nan("fare")).alias("_revenue"))
    share = F.col("seats") / F.col("_seats")
    shared = ran.join(offered, ["from_stop", "to_stop"]).join(sold, ["from_stop", "to_stop"], "left")
    return shared.select(
        "route_code", "from_stop", "to_stop", "trips_run", "seats",
        (F.col("trips_run") * (F.coalesce("distance_km", F.lit(0.0)) * F.lit(cost.per_km) + F.lit(cost.per_trip))).alias("cost"),
        (F.greatest(F.coalesce("_passengers", F.lit(0)), F.lit(0)) * share).alias("passengers"),
        (F.coalesce("_revenue", F.lit(0.0)) * share).alias("revenue"))


def near_stops(stops: DataFrame, names: DataFrame, km: float) -> DataFrame:
    """``stop, other, km`` for stops at most ``km`` apart, each of ``names`` (a ``stop`` column) with itself included.
    Stops meet only those of neighbouring grid cells."""
    placed = stops.where((F.abs("lat") < 85) & (F.abs("lng") <= 180))
    size = F.lit(km / KM_PER_DEGREE)
    row = F.floor(F.col("lat") / size)

    def column(y):
        """Degrees of longitude shrink towards the poles; each row of cells is measured by its own latitude."""
        return F.floor(F.col("lng") * F.cos(F.radians(y * size)) / size)

    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    here = placed.select(F.col("name").alias("stop"), "lat", "lng", row.alias("y"), column(row).alias("x"))
    around = (placed.select("name", "lat", "lng", F.inline(steps)).withColumn("y", row + F.col("dy"))
              .select(F.col("name").alias("other"), F.col("lat").alias("lat2"), F.col("lng").alias("lng2"), "y",
                      (column(F.col("y")) + F.col("dx")).alias("x")))
    north = F.col("lat") - F.col("lat2")
    east = (F.col("lng") - F.col("lng2")) * F.cos(F.radians((F.col("lat") + F.col("lat2")) / 2))
    pairs = here.join(around, ["y", "x"]).select("stop", "other", (F.sqrt(north * north + east * east) * KM_PER_DEGREE).alias("km"))
    return (pairs.where((F.col("km") <= km) & (F.col("stop") != F.col("other")))
            .union(names.select("stop", F.col("stop").alias("other"), F.lit(0.0).alias("km")).distinct()))


def suggest_merges(loads: DataFrame, stops: DataFrame, rules: MergeRules = MergeRules()) -> DataFrame:
    """Pairs of routes to merge, no route in two of them, chosen for the greatest gain together. ``route_kept`` runs
    on as before and takes the passengers of ``route_dropped``; of those who have to walk to another stop some are
    lost. ``loads`` are the rows of ``route_loads``."""
    poor = loads.where(F.col("passengers") < F.col("seats") * rules.poor_load)
    names = poor.select(F.explode(F.array("from_stop", "to_stop")).alias("stop"))
    near = near_stops(stops, names, rules.walk_km)
    kept, dropped = (poor.select(*[F.col(c).alias(f"{side}_{c}") for c in poor.columns]) for side in ("kept", "dropped"))
    pairs = kept
    for end in ("from_stop", "to_stop"):
        pairs = pairs.join(near.select(F.col("stop").alias(f"kept_{end}"), F.col("other").alias(f"dropped_{end}"),
                                       F.col("km").alias(f"{end}_km")), f"kept_{end}")
    pairs = pairs.join(dropped, ["dropped_from_stop", "dropped_to_stop"]).where("kept_route_code <> dropped_route_code")

    walk = F.col("from_stop_km") + F.col("to_stop_km")
    stay = F.greatest(F.lit(1.0) - walk * F.lit(rules.lost_per_km), F.lit(0.0))
    passengers = F.col("kept_passengers") + F.col("dropped_passengers") * stay
    gain = F.col("dropped_cost") - F.col("dropped_revenue") * (F.lit(1.0) - stay)

    def loss(profit):
        return F.greatest(-profit, F.lit(0.0))

    kept_profit, dropped_profit = (F.col(f"{side}_revenue") - F.col(f"{side}_cost") for side in ("kept", "dropped"))
    merged_profit = kept_profit + F.col("dropped_revenue") * stay
    judged = pairs.where(passengers <= F.col("kept_seats") * rules.full_load).select(
        F.col("kept_route_code").alias("route_kept"), F.col("dropped_route_code").alias("route_dropped"),
        F.col("kept_from_stop").alias("from_stop"), F.col("kept_to_stop").alias("to_stop"), walk.alias("walk_km"),
        (F.col("kept_passengers") / F.col("kept_seats") * 100).alias("occupancy_kept_pct"),
        (F.col("dropped_passengers") / F.col("dropped_seats") * 100).alias("occupancy_dropped_pct"),
        F.round(passengers).cast("long").alias("projected_passengers"),
        (passengers / F.col("kept_seats") * 100).alias("projected_occupancy_pct"), gain.alias("revenue_gain"),
        (loss(kept_profit) + loss(dropped_profit) - loss(merged_profit)).alias("loss_reduction"))
    # Either route of a pair can be the one that stays; the better way round counts.
    u, v = F.least("route_kept", "route_dropped").alias("u"), F.greatest("route_kept", "route_dropped").alias("v")
    edges = (judged.groupBy(u, v).agg(F.max_by(F.struct(*judged.columns), F.struct("revenue_gain", "route_kept")).alias("pair"))
             .select("u", "v", F.col("pair.revenue_gain").alias("weight"), "pair"))
    return heavy_matching(edges).select("pair.*")

"""Fleet positions: the latest report per bus, search, the nearest bus to each stop, and keeping
the stop dimension complete.

``fleet_snapshot`` is one ``min_by`` aggregate per bus: a partial aggregate, so a bus that sends
a large share of all reports costs one partial row per task.

``nearest_vehicle`` is an exact nearest-neighbour search on a grid instead of comparing every
stop with every bus. At level ``k`` the cell size is ``base_cell * 2^k``; each unresolved stop is
matched with the buses in its own and the eight neighbouring cells (an equi-join on cell keys).
Any bus outside those nine cells is farther than one cell size, so a candidate at or below that
distance is the true nearest; stops without such a candidate go to the next, coarser level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint

_EPOCH_TEXT = "1970-01-01 00:00:00"


def fleet_snapshot(positions: DataFrame) -> DataFrame:
    """Each bus's latest report; among reports at the same time the smallest lat, then lng,
    route and status win (nulls last)."""
    cols = ["bus_number", "route", "status", "lat", "lng", "reported_at"]
    order = F.struct(
        (-F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), F.col("reported_at"))).alias("t"),
        F.col("lat").isNull().alias("a"), F.col("lat").alias("b"),
        F.col("lng").isNull().alias("c"), F.col("lng").alias("d"),
        F.col("route").isNull().alias("e"), F.col("route").alias("f"),
        F.col("status").isNull().alias("g"), F.col("status").alias("h"))
    best = positions.groupBy("bus_number").agg(F.min_by(F.struct(*cols[1:]), order).alias("r"))
    return best.select("bus_number", *[F.col(f"r.{c}").alias(c) for c in cols[1:]])


def search_vehicles(snapshot: DataFrame, query: str = "kor") -> DataFrame:
    """Buses whose number or route contains ``query``, ignoring case."""
    q = F.lower(F.lit(query))
    hit = F.lower("bus_number").contains(q) | F.coalesce(F.lower("route").contains(q), F.lit(False))
    return snapshot.where(hit)


_NEIGHBOURS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def nearest_vehicle(points: DataFrame, vehicles: DataFrame, base_cell: float = 0.01) -> DataFrame:
    """For every point (``stop, lat, lng``) the nearest vehicle (``bus_number, route, status,
    lat, lng``) by plain Euclidean distance in degrees; ties go to the smallest bus number. Points and
    vehicles without a finite position are left out. The grid gets coarser until every point has its
    answer, however far away that is."""
    spark = points.sparkSession
    # False for null, and for NaN, which Spark sorts above infinity.
    placed = (F.abs("lat") < float("inf")) & (F.abs("lng") < float("inf"))
    v = reliable_checkpoint(vehicles.where(placed)
                            .select("bus_number", "route", "status",
                                    F.col("lat").alias("v_lat"), F.col("lng").alias("v_lng")))
    pending = points.where(placed).select("stop", "lat", "lng")
    schema = "stop string, bus_number string, route string, status string, distance double"
    found = spark.createDataFrame([], schema)
    if v.limit(1).count() == 0:
        return found
    pending = reliable_checkpoint(pending)
    cell = float(base_cell)
    while not pending.isEmpty():
        size = F.lit(cell)
        vb = v.select("*", F.floor(F.col("v_lat") / size).alias("cy"), F.floor(F.col("v_lng") / size).alias("cx"))
        around = pending.select("stop", "lat", "lng", F.inline(F.array(*[
            F.struct((F.floor(F.col("lat") / size) + dy).alias("cy"), (F.floor(F.col("lng") / size) + dx).alias("cx"))
            for dy, dx in _NEIGHBOURS])))
        cand = around.join(vb, ["cy", "cx"]).withColumn(
            "distance", F.sqrt((F.col("lat") - F.col("v_lat")) ** 2 + (F.col("lng") - F.col("v_lng")) ** 2))
        best = cand.groupBy("stop").agg(
            F.min_by(F.struct("bus_number", "route", "status", "distance"),
                     F.struct("distance", "bus_number")).alias("b"))
        # A candidate within one cell size cannot be beaten by a bus outside the nine cells; the
        # small margin absorbs rounding of the cell keys.
        sure = reliable_checkpoint(best.where(F.col("b.distance") <= F.lit(cell * (1 - 1e-9)))
                                   .select("stop", "b.bus_number", "b.route", "b.status", "b.distance"))
        found = found.unionByName(sure)
        pending = reliable_checkpoint(pending.join(sure.select("stop"), "stop", "left_anti"))
        cell *= 2.0
    return found


def insert_missing_stops(stops: DataFrame, seen: DataFrame) -> DataFrame:
    """The stop dimension plus one new row (no code, no coordinates) per stop name in ``seen``
    (a ``stop`` column) that it lacks; existing rows unchanged."""
    existing = stops.select("name", "code", "lat", "lng", F.lit(False).alias("is_new"))
    new = (seen.select(F.col("stop").alias("name")).where(F.col("name").isNotNull()).distinct()
           .join(stops.select("name"), "name", "left_anti")
           .select("name", F.lit(None).cast("string").alias("code"), F.lit(None).cast("double").alias("lat"),
                   F.lit(None).cast("double").alias("lng"), F.lit(True).alias("is_new")))
    return existing.unionByName(new)


def fleet_status_summary(snapshot: DataFrame, silent_hours: int = 24) -> DataFrame:
    """Per latest status (as stored): buses, buses with a usable position (not null, not 0/0),
    the oldest and newest latest report, and buses gone silent - whose latest report is more
    than ``silent_hours`` before the newest report in the whole feed."""
    newest = snapshot.agg(F.max("reported_at")).scalar()
    silent_before = F.timestamp_add("HOUR", F.lit(-int(silent_hours)), newest)
    usable = (F.col("lat").isNotNull() & F.col("lng").isNotNull()
              & ~((F.col("lat") == 0) & (F.col("lng") == 0)))
    return snapshot.groupBy("status").agg(
        F.count(F.lit(1)).cast("long").alias("buses"),
        F.count_if(usable).cast("long").alias("with_position"),
        F.min("reported_at").alias("oldest_report"),
        F.max("reported_at").alias("newest_report"),
        F.count_if(F.col("reported_at") < silent_before).cast("long").alias("silent_buses"))

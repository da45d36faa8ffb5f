"""What the timetable needs and what became of it: the fewest buses that can run each day's trips, and the trips
that GPS reports belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import both_ends, clock_micros
from farebox.operators.trips import timed_trips
from farebox.session import reliable_checkpoint

MINUTE = 60_000_000


# ---------------------------------------------------------------- fewest buses

def trips_without_stops(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips that no bus can be planned for, because their route or one of its stops is not known."""
    return timed_trips(trips, routes).where(~both_ends()).select("trip_id", "route_code", "departure")


def _next_trips(trips: DataFrame) -> DataFrame:
    """``trip_id, before``: the trip whose bus goes on to run this one.

    At a stop any bus that is there can run the next trip, so each stop and date stands for itself. Whenever
    more trips have left than arrived, as never before that day, another bus has to start there. All other
    departures take the buses that arrived, in order of arrival. No plan needs fewer buses."""
    arrivals = trips.select("service_date", F.col("to_stop").alias("stop"), F.col("ends_at").alias("at"),
                            F.lit(False).alias("leaves"), "trip_id")
    departures = trips.select("service_date", F.col("from_stop").alias("stop"), F.col("departure").alias("at"),
                              F.lit(True).alias("leaves"), "trip_id")
    # At the same instant arrivals come first: their buses can leave again.
    day = Window.partitionBy("service_date", "stop").orderBy("at", "leaves", "trip_id")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (arrivals.union(departures)
               .withColumn("left", F.count_if("leaves").over(so_far))
               .withColumn("arrived", F.count_if(~F.col("leaves")).over(so_far))
               .withColumn("started", F.greatest(F.max(F.col("left") - F.col("arrived")).over(so_far), F.lit(0)))
               .withColumn("goes_on", F.col("started") == F.lag("started", 1, 0).over(day)))
    came = counted.where("not leaves").select("service_date", "stop", F.col("arrived").alias("n"), F.col("trip_id").alias("before"))
    went = counted.where("leaves and goes_on").select("service_date", "stop", (F.col("left") - F.col("started")).alias("n"), "trip_id")
    return went.join(came, ["service_date", "stop", "n"]).select("trip_id", "before")


def schedule_buses(trips: DataFrame, routes: DataFrame, default_minutes: int = 45) -> DataFrame:
    """Every trip with known stops, and the working - the trips that one bus runs in turn on a date - it is part of.
    A working is named after its first trip. Each date has the fewest workings possible."""
    timed = reliable_checkpoint(
        timed_trips(trips, routes, default_minutes).where(both_ends())
        .select("trip_id", F.to_date("departure").alias("service_date"), "from_stop", "to_stop", "departure", "ends_at"))
    # Each trip points to an earlier one of its working; every round doubles how far back.
    back = timed.select("trip_id").join(_next_trips(timed), "trip_id", "left").select(
        "trip_id", F.coalesce("before", "trip_id").alias("first"), F.col("before").isNotNull().cast("long").alias("steps"))
    while True:
        back = reliable_checkpoint(back)
        further = back.select(F.col("trip_id").alias("first"), F.col("first").alias("_first"), F.col("steps").alias("_steps"))
        if further.where("_steps > 0").join(back, "first", "left_semi").isEmpty():
            break
        back = back.join(further, "first").select("trip_id", F.col("_first").alias("first"), (F.col("steps") + F.col("_steps")).alias("steps"))
    return timed.join(back, "trip_id").select(*timed.columns, F.col("first").alias("working_id"), (F.col("steps") + 1).alias("position"))


def buses_needed(schedule: DataFrame) -> DataFrame:
    """Buses and trips per date."""
    return schedule.groupBy("service_date").agg(F.count_if(F.col("position") == 1).alias("buses"), F.count(F.lit(1)).alias("trips"))


# ---------------------------------------------------------------- GPS reports

def _hour(time: str) -> Column:
    return F.floor(clock_micros(time) / F.lit(60 * MINUTE))


def reports_with_trip(positions: DataFrame, trips: DataFrame, routes: DataFrame, default_minutes: int = 45) -> DataFrame:
    """Every GPS report once, with the ``trip_id`` under way on its bus: of several the one that departed last, then
    the highest id; null outside any trip. Reports meet only the trips of their bus in the same hour."""
    under_way = (timed_trips(trips, routes, default_minutes).select("trip_id", "bus_number", "departure", "ends_at")
                 .withColumn("hour", F.explode(F.sequence(_hour("departure"), _hour("ends_at")))))
    reports = positions.distinct().withColumn("hour", _hour("reported_at"))
    r, t = reports.alias("r"), under_way.alias("t")
    fits = F.expr("r.bus_number = t.bus_number and r.hour = t.hour and t.departure <= r.reported_at and r.reported_at < t.ends_at")
    return (r.join(t, fits, "left").groupBy(*[F.col(f"r.{c}") for c in positions.columns])
            .agg(F.max(F.when(F.col("t.trip_id").isNotNull(), F.struct("t.departure", "t.trip_id"))).alias("_trip"))
            .select(*positions.columns, F.col("_trip.trip_id").alias("trip_id")))


def track_trips(reports: DataFrame, trips: DataFrame, routes: DataFrame, default_minutes: int = 45) -> DataFrame:
    """Every trip with its GPS reports (rows of ``reports_with_trip``) counted, and the longest time without one
    between its departure and its end."""
    timed = timed_trips(trips, routes, default_minutes).select("trip_id", "bus_number", "departure", "ends_at")
    at = clock_micros("reported_at")
    in_turn = Window.partitionBy("trip_id").orderBy("reported_at")
    seen = (reports.where(F.col("trip_id").isNotNull()).select("trip_id", "reported_at", (at - F.lag(at).over(in_turn)).alias("_gap"))
            .groupBy("trip_id").agg(F.count(F.lit(1)).alias("reports"), F.min("reported_at").alias("first_report"),
                                    F.max("reported_at").alias("last_report"), F.max("_gap").alias("_gap")))
    start, end = clock_micros("departure"), clock_micros("ends_at")
    silence = F.greatest("_gap", F.coalesce(clock_micros("first_report"), end) - start, end - F.coalesce(clock_micros("last_report"), start))
    return timed.join(seen, "trip_id", "left").select(
        "trip_id", "bus_number", "departure", "ends_at", F.coalesce("reports", F.lit(0)).alias("reports"),
        "first_report", "last_report", (silence / F.lit(float(MINUTE))).alias("longest_silence_min"))

"""Crew: who drives and conducts each bus, daily trip schedules and the duty roster.

The crew table has at most one row per ``(bus_number, person_type)``; pivoting it to one row per
bus is a plain aggregate of conditional structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import TripPlan


def crew_by_bus(crew: DataFrame) -> DataFrame:
    """One row per bus with its driver and conductor structs (null when the role is absent)."""
    who = F.struct("person_id", "name", "rating")
    return crew.groupBy("bus_number").agg(
        F.max(F.when(F.col("person_type") == "driver", who)).alias("driver"),
        F.max(F.when(F.col("person_type") == "conductor", who)).alias("conductor"))


def crew_for_bus(buses: DataFrame, crew: DataFrame) -> DataFrame:
    """Driver and conductor for each bus of ``buses`` (a ``bus_number`` column). A bus with no
    crew row at all gets placeholder ids and names and zero ratings; a bus missing one role has
    nulls for that role."""
    b = buses.select("bus_number").distinct()
    joined = b.join(crew_by_bus(crew).withColumn("_has_crew", F.lit(True)), "bus_number", "left")
    none = F.col("_has_crew").isNull()
    return joined.select(
        "bus_number",
        F.when(none, F.lit("UNKNOWN")).otherwise(F.col("driver.person_id")).alias("driver_id"),
        F.when(none, F.lit("Driver information not available")).otherwise(F.col("driver.name")).alias("driver_name"),
        F.when(none, F.lit(0.0)).otherwise(F.col("driver.rating")).alias("driver_rating"),
        F.when(none, F.lit("UNKNOWN")).otherwise(F.col("conductor.person_id")).alias("conductor_id"),
        F.when(none, F.lit("Conductor information not available")).otherwise(F.col("conductor.name")).alias("conductor_name"),
        F.when(none, F.lit(0.0)).otherwise(F.col("conductor.rating")).alias("conductor_rating"),
    )


def driver_trip_schedule(crew: DataFrame, schedule_date: str = "2026-06-30",
                         plan: TripPlan = TripPlan()) -> DataFrame:
    """A day of ``plan.trips`` trips for every crew member, on the lowest-numbered bus they work
    on as driver or conductor, alternating between the two termini."""
    people = (crew.where(F.col("person_type").isin("driver", "conductor"))
              .groupBy("person_id").agg(F.min("bus_number").alias("bus_number")))
    hours, minutes = (int(x) for x in plan.first_departure.split(":"))
    day = F.lit(schedule_date).cast("date")
    start = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hours), F.lit(minutes), F.lit(0))
    trips = people.select("person_id", "bus_number",
                          F.explode(F.sequence(F.lit(0), F.lit(plan.trips - 1))).alias("i"))
    i = F.col("i")
    a_to_b = f"{plan.terminus_a} → {plan.terminus_b}"
    b_to_a = f"{plan.terminus_b} → {plan.terminus_a}"
    peak = (i >= plan.peak_trip_first) & (i <= plan.peak_trip_last)
    return trips.select(
        "person_id", (i + 1).cast("long").alias("trip_number"), "bus_number",
        F.timestamp_add("MINUTE", i * F.lit(plan.spacing_min), start).alias("departure"),
        F.when(i % 2 == 0, F.lit(a_to_b)).otherwise(F.lit(b_to_a)).alias("route"),
        F.lit(plan.duration_min).cast("long").alias("duration_min"),
        F.when(i < plan.completed_trips, F.lit("completed")).otherwise(F.lit("upcoming")).alias("status"),
        F.when(peak, F.lit(plan.peak_load_start_pct) + F.lit(plan.peak_load_step_pct) * i)
        .otherwise(F.lit(plan.base_load_pct)).cast("long").alias("expected_load_pct"),
    )


def duty_rows(crew: DataFrame, latest_positions: DataFrame, duty_date: str = "2026-06-30",
              shift_start: str = "06:00", shift_end: str = "14:00") -> DataFrame:
    """One scheduled duty per bus that has both a driver and a conductor; the route is the one
    of the bus's latest position report."""
    full = crew_by_bus(crew).where(F.col("driver").isNotNull() & F.col("conductor").isNotNull())
    routes = latest_positions.select("bus_number", "route")
    return full.join(routes, "bus_number", "left").select(
        "bus_number", F.lit(duty_date).cast("date").alias("duty_date"),
        F.col("driver.person_id").alias("driver_id"), F.col("driver.name").alias("driver_name"),
        F.col("conductor.person_id").alias("conductor_id"), F.col("conductor.name").alias("conductor_name"),
        "route", F.lit(shift_start).alias("shift_start"), F.lit(shift_end).alias("shift_end"),
        F.lit("scheduled").alias("status"))


def insert_if_absent(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``existing`` yet (the first row per key when ``new``
    repeats one); appending them keeps the key unique."""
    first = new.dropDuplicates(keys)
    return first.join(existing.select(*keys).distinct(), keys, "left_anti")

"""Jobs over the trip log: ``trips``, ``routes``, ``buses`` and what is booked on them in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.config import OperatingCost
from farebox.operators import journeys, merges, timetable, trips
from farebox.operators.complaints import enrich_complaints
from farebox.session import new_run_dir, reliable_checkpoint
from farebox.sources.sinks import write_parquet
from farebox.sources.tables import read_table


def assign_seats(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Give seat requests real seats in order of arrival; write the confirmed seats and the waiting list
    and return every request with its outcome."""
    tables = [read_table(spark, data_dir, name) for name in ("seat_requests", "trips", "buses")]
    out = output_dir or new_run_dir(spark, "assign_seats")
    decided = write_parquet(trips.assign_seats(*tables), f"{out}/requests")
    write_parquet(decided.where("decision = 'confirmed'"), f"{out}/seats")
    write_parquet(decided.where("decision = 'waitlisted'"), f"{out}/waiting_list")
    return decided


def trip_seat_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free seats on every timetabled trip, and bookings for which no trip runs."""
    return trips.trip_seat_plan(*[read_table(spark, data_dir, name)
                                  for name in ("trips", "routes", "buses", "booking_requests")])


def route_operating_result(spark: SparkSession, data_dir: str, cost_per_km: float = 8.0,
                           cost_per_trip: float = 500.0, output_dir: str | None = None) -> DataFrame:
    """What each corridor earns against the trips run on it; writes the completed trips that belong to
    no listed route and are therefore in no corridor's cost."""
    tickets, log, routes, buses = (read_table(spark, data_dir, n) for n in ("tickets", "trips", "routes", "buses"))
    out = output_dir or new_run_dir(spark, "route_operating_result")
    write_parquet(trips.trips_without_route(log, routes), f"{out}/trips_without_route")
    return trips.route_operating_result(tickets, log, routes, buses, OperatingCost(cost_per_km, cost_per_trip))


def crew_complaint_rate(spark: SparkSession, data_dir: str, start_date: str | None = None,
                        end_date: str | None = None) -> DataFrame:
    """Complaints per crew member for every hundred trips they ran in the period."""
    crew = read_table(spark, data_dir, "crew")
    complaints = enrich_complaints(read_table(spark, data_dir, "complaint_requests"), crew)
    return trips.crew_complaint_rate(complaints, read_table(spark, data_dir, "trips"), crew, start_date, end_date)


def crew_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew members who are on two trips at the same time."""
    return trips.crew_double_bookings(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "routes"))


def schedule_buses(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which trips one bus can run in turn, so that each day needs as few buses as possible; writes the buses
    needed per date and the trips left out for want of a route."""
    log, routes = read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "routes")
    out = output_dir or new_run_dir(spark, "schedule_buses")
    schedule = write_parquet(timetable.schedule_buses(log, routes), f"{out}/schedule")
    write_parquet(timetable.buses_needed(schedule), f"{out}/buses_needed")
    write_parquet(timetable.trips_without_stops(log, routes), f"{out}/trips_left_out")
    return schedule


def track_trips(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """On which trips GPS tracking failed; writes every report with its trip, those outside any trip included."""
    log, routes, positions = (read_table(spark, data_dir, n) for n in ("trips", "routes", "vehicle_positions"))
    out = output_dir or new_run_dir(spark, "track_trips")
    reports = write_parquet(timetable.reports_with_trip(positions, log, routes), f"{out}/reports")
    return timetable.track_trips(reports, log, routes)


def route_merge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of poorly filled routes to merge, with the passengers, gain and smaller losses to expect."""
    loads = merges.route_loads(*[read_table(spark, data_dir, name) for name in ("tickets", "trips", "routes", "buses")])
    return merges.suggest_merges(reliable_checkpoint(loads), read_table(spark, data_dir, "stops"))


def plan_journeys(spark: SparkSession, data_dir: str, change_min: int = 10, output_dir: str | None = None) -> DataFrame:
    """The quickest journey for every corridor that passengers use; writes how many passengers have none."""
    out = output_dir or new_run_dir(spark, "plan_journeys")
    planned = write_parquet(journeys.plan_journeys(read_table(spark, data_dir, "tickets"), read_table(spark, data_dir, "routes"),
                                                   change_min), f"{out}/journeys")
    write_parquet(journeys.passengers_without_journey(planned), f"{out}/without_journey")
    return planned

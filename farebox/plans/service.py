"""Service jobs: complaints, crew, fleet, stops and staff registrations, over the tables of
``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.joins import DEFAULT_HOT_ROWS
from farebox.operators import complaints, crew, demand, fleet, registrations
from farebox.session import new_run_dir, reliable_checkpoint
from farebox.sources.sinks import append_parquet, path_exists, publish_table, read_active, write_parquet
from farebox.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- complaints

def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = complaints.enrich_complaints(_t(spark, data_dir, "complaint_requests"), _t(spark, data_dir, "crew"))
    return complaints.complaint_store(enriched, _t(spark, data_dir, "incidents"))


def _updated_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.apply_complaint_updates(_store(spark, data_dir), _t(spark, data_dir, "complaint_updates"))


def enrich_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category check and crew name for every complaint request."""
    e = complaints.enrich_complaints(_t(spark, data_dir, "complaint_requests"), _t(spark, data_dir, "crew"))
    return e.select("seq", "accepted", "reject_reason", "complaint_id", "bus_number", "person_type",
                    "person_id", "person_name", "category", "timestamp", "status")


def complaint_intake(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Validate complaints, attach crew names, merge driver incidents; write the quarantined
    requests and the complaint store."""
    enriched = complaints.enrich_complaints(_t(spark, data_dir, "complaint_requests"), _t(spark, data_dir, "crew"),
                                            hot_rows=hot_rows)
    enriched = reliable_checkpoint(enriched)
    out = output_dir or new_run_dir(spark, "complaint_intake")
    write_parquet(complaints.quarantined(enriched), f"{out}/quarantine")
    return write_parquet(complaints.complaint_store(enriched, _t(spark, data_dir, "incidents")), f"{out}/store")


def apply_complaint_updates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply admin updates to the complaint store; write unknown-id updates and the new store."""
    store = reliable_checkpoint(_store(spark, data_dir))
    updates = _t(spark, data_dir, "complaint_updates")
    out = output_dir or new_run_dir(spark, "apply_complaint_updates")
    write_parquet(complaints.unknown_updates(store, updates), f"{out}/unknown_updates")
    updated = write_parquet(complaints.apply_complaint_updates(store, updates), f"{out}/store")
    return updated.select("source", "seq", "complaint_id", "status", "admin_notes", "updates_applied")


def complaint_queue(spark: SparkSession, data_dir: str, status: str | None = None) -> DataFrame:
    """The admin complaint list, newest first, with totals."""
    return complaints.complaint_queue(_updated_store(spark, data_dir), status)


def crew_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per crew member with counts by category."""
    return complaints.crew_scorecard(_store(spark, data_dir))


# ---------------------------------------------------------------- crew and fleet

def crew_for_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver and conductor of every bus in the position feed."""
    return crew.crew_for_bus(_t(spark, data_dir, "vehicle_positions"), _t(spark, data_dir, "crew"))


def driver_trip_schedule(spark: SparkSession, data_dir: str, schedule_date: str = "2026-06-30") -> DataFrame:
    """Eight-trip day schedule of every crew member."""
    return crew.driver_trip_schedule(_t(spark, data_dir, "crew"), schedule_date)


def duty_roster(spark: SparkSession, data_dir: str, duty_date: str = "2026-06-30",
                roster_path: str | None = None) -> DataFrame:
    """Insert one duty per fully crewed bus for the date into the roster table, skipping buses
    that already have one for that date, and return the roster rows of the date."""
    rows = crew.duty_rows(_t(spark, data_dir, "crew"), fleet.fleet_snapshot(_t(spark, data_dir, "vehicle_positions")),
                          duty_date)
    path = roster_path or f"{new_run_dir(spark, 'duty_roster')}/roster"
    if path_exists(spark, path):
        existing = spark.read.schema(rows.schema).parquet(path)
    else:
        existing = spark.createDataFrame([], rows.schema)
    append_parquet(crew.insert_if_absent(existing, rows, ["bus_number", "duty_date"]), path)
    return spark.read.schema(rows.schema).parquet(path).where(F.col("duty_date") == F.lit(duty_date).cast("date"))


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest GPS report of every bus."""
    return fleet.fleet_snapshot(_t(spark, data_dir, "vehicle_positions"))


def search_vehicles(spark: SparkSession, data_dir: str, query: str = "kor") -> DataFrame:
    """Buses whose number or route contains ``query``, ignoring case."""
    return fleet.search_vehicles(fleet.fleet_snapshot(_t(spark, data_dir, "vehicle_positions")), query)


def nearest_vehicle_to_stop(spark: SparkSession, data_dir: str, base_cell: float = 0.01) -> DataFrame:
    """The nearest bus, by latest position, to every mapped stop."""
    stops = _t(spark, data_dir, "stops").select(F.col("name").alias("stop"), "lat", "lng")
    snap = fleet.fleet_snapshot(_t(spark, data_dir, "vehicle_positions"))
    return fleet.nearest_vehicle(stops, snap, base_cell)


def insert_missing_stops(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Add every stop seen in tickets but missing from the stop dimension; publish the updated
    dimension as a new version, existing rows unchanged."""
    stops = _t(spark, data_dir, "stops")
    updated = fleet.insert_missing_stops(stops, demand.distinct_stops(_t(spark, data_dir, "tickets")))
    root = table_root or f"{new_run_dir(spark, 'insert_missing_stops')}/stops"
    publish_table(updated, root)
    return read_active(spark, root, updated.schema)


# ---------------------------------------------------------------- registrations

def _screened(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations.screen_registrations(_t(spark, data_dir, "registration_requests"))


def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations.apply_registration_decisions(_screened(spark, data_dir),
                                                      _t(spark, data_dir, "registration_decisions"))


def registration_screening(spark: SparkSession, data_dir: str, existing_usernames=(),
                           check_employee_id: bool = False, output_dir: str | None = None,
                           hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Screen sign-ups; write accepted registrations and return every request with its outcome."""
    judged = registrations.screen_registrations(_t(spark, data_dir, "registration_requests"),
                                                existing_usernames, check_employee_id, hot_rows)
    out = output_dir or new_run_dir(spark, "registration_screening")
    judged = write_parquet(judged, f"{out}/requests")
    write_parquet(judged.where("accepted"), f"{out}/registrations")
    return judged


def apply_registration_decisions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply decisions; write unknown decisions, staff accounts and the updated registrations."""
    screened = reliable_checkpoint(_screened(spark, data_dir))
    decisions = _t(spark, data_dir, "registration_decisions")
    out = output_dir or new_run_dir(spark, "apply_registration_decisions")
    write_parquet(registrations.unknown_decisions(screened, decisions), f"{out}/unknown_decisions")
    decided = write_parquet(registrations.apply_registration_decisions(screened, decisions), f"{out}/registrations")
    write_parquet(registrations.staff_accounts(decided), f"{out}/staff_accounts")
    return decided.select("registration_id", "seq", "username", "email", "designation", "employee_id",
                          "approval_status", "decided_at", "note", "role", "decision_count")


def approved_staff_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One active staff account per approved username."""
    return registrations.staff_accounts(_decided(spark, data_dir))


def registration_queue(spark: SparkSession, data_dir: str, status: str | None = None) -> DataFrame:
    """The admin registration list, newest first, with totals."""
    return registrations.registration_queue(_decided(spark, data_dir), status)


def fleet_status_summary(spark: SparkSession, data_dir: str, silent_hours: int = 24) -> DataFrame:
    """Buses per latest status, with usable positions and silent buses."""
    return fleet.fleet_status_summary(fleet.fleet_snapshot(_t(spark, data_dir, "vehicle_positions")), silent_hours)

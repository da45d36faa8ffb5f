"""Streaming jobs run to completion over the tables of ``data_dir``.

Each job starts its stream with an ``availableNow`` trigger - every file present is processed in
micro-batches and the query stops - and returns the published result. The same functions of
``farebox.streaming.totals`` run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.bookings import corridor_fares
from farebox.session import new_run_dir
from farebox.sources.sinks import list_complete, path_exists, publish_table, read_active
from farebox.sources.tables import read_table, table_path
from farebox.streaming import alerts, boardings, totals

#: Files in one micro-batch, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1000


def stream_od_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                     source: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Corridor passenger and fare totals, kept current while ticket files arrive."""
    out = run_dir or new_run_dir(spark, "stream_od_totals")
    stream = totals.read_ticket_stream(spark, source or table_path(data_dir, "tickets"), files_per_batch)
    q = totals.start_totals(totals.od_totals_aggregate(stream), f"{out}/checkpoint", f"{out}/published",
                            "od_totals")
    q.awaitTermination()
    return totals.od_totals_view(totals.latest_totals(spark, f"{out}/published", totals.OD_SCHEMA))


def stream_hourly_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         source: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hour-of-day passenger and fare totals, kept current while ticket files arrive."""
    out = run_dir or new_run_dir(spark, "stream_hourly_totals")
    stream = totals.read_ticket_stream(spark, source or table_path(data_dir, "tickets"), files_per_batch)
    q = totals.start_totals(totals.hourly_totals_aggregate(stream), f"{out}/checkpoint", f"{out}/published",
                            "hourly_totals")
    q.awaitTermination()
    return totals.hourly_totals_view(totals.latest_totals(spark, f"{out}/published", totals.HOURLY_SCHEMA))


def stream_booking_to_tickets(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                              source: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Route bookings appended to the ticket table as booking requests stream in, priced against
    a snapshot of corridor mean fares taken when the job first starts. A later run with the same
    ``run_dir`` goes on where the last one stopped, at the same prices."""
    out = run_dir or new_run_dir(spark, "stream_booking_to_tickets")
    snapshot = f"{out}/price_snapshot"
    if not list_complete(spark, snapshot):
        publish_table(corridor_fares(read_table(spark, data_dir, "tickets"))
                      .withColumnRenamed("_mean_fare", "mean_fare"), snapshot)
    prices = read_active(spark, snapshot)
    stream = totals.read_booking_stream(spark, source or table_path(data_dir, "booking_requests"),
                                        files_per_batch)
    rows = totals.booking_ticket_stream(stream, prices)
    q = totals.start_booking_appends(rows, f"{out}/checkpoint", f"{out}/ticket_appends")
    q.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{out}/ticket_appends")


def stream_shared_ticket_alerts(spark: SparkSession, data_dir: str, minutes: int = 10, run_dir: str | None = None,
                                source: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Alerts for tickets shown on another bus up to ``minutes`` before, raised as QR scans stream in. A later run
    with the same ``run_dir`` goes on where the last one stopped."""
    out = run_dir or new_run_dir(spark, "stream_shared_ticket_alerts")
    scans = totals.read_scan_stream(spark, source or table_path(data_dir, "ticket_scans"), files_per_batch)
    alerts.start_judging(scans, f"{out}/checkpoint_scans", f"{out}/found", minutes).awaitTermination()
    if not path_exists(spark, f"{out}/found"):
        return spark.createDataFrame([], alerts.ALERT)
    alerts.start_alerts(spark, f"{out}/found", f"{out}/checkpoint_alerts", f"{out}/alerts").awaitTermination()
    return spark.read.schema(alerts.ALERT).parquet(f"{out}/alerts")


def stream_boardings(spark: SparkSession, data_dir: str, gap_min: int = 5, run_dir: str | None = None,
                     source: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Passengers who get on a bus together, grouped as QR scans stream in: scans up to ``gap_min`` minutes apart.
    A later run with the same ``run_dir`` goes on where the last one stopped."""
    out = run_dir or new_run_dir(spark, "stream_boardings")
    scans = totals.read_scan_stream(spark, source or table_path(data_dir, "ticket_scans"), files_per_batch)
    boardings.start_slots(scans, f"{out}/checkpoint", f"{out}/slots", gap_min).awaitTermination()
    found = path_exists(spark, f"{out}/slots")
    slots = spark.read.schema(boardings.SLOT).parquet(f"{out}/slots") if found else spark.createDataFrame([], boardings.SLOT)
    return boardings.boardings(slots, gap_min)

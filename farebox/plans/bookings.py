"""Booking jobs over ``booking_requests``, ``ticket_scans`` and the ticket table of ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import DAY_PARTITION
from farebox.functions.columns import request_id
from farebox.functions.joins import DEFAULT_HOT_ROWS
from farebox.operators import bookings, passengers
from farebox.session import new_run_dir
from farebox.sources.sinks import add_to_active, append_parquet, read_added, write_parquet
from farebox.sources.tables import read_table, ticket_root


def _issued(spark: SparkSession, data_dir: str, priced: bool = True, phone: str | None = None,
            email: str | None = None) -> DataFrame:
    """Issued tickets of both kinds. Route tickets carry their price only when ``priced``; that
    needs the ticket history, which scan checks and id lookups do not. With ``phone`` or
    ``email`` only that passenger's requests are issued, and only the ticket history of the
    corridors they booked is read for prices."""
    requests = read_table(spark, data_dir, "booking_requests")
    selected = phone is not None or email is not None
    if phone is not None:
        requests = requests.where(F.col("passenger_phone") == F.lit(phone))
    if email is not None:
        requests = requests.where(F.col("passenger_email") == F.lit(email))
    if priced:
        routes = bookings.book_route_tickets(requests, read_table(spark, data_dir, "tickets"),
                                             requested_corridors_only=selected)
    else:
        routes = bookings.route_ticket_records(requests)
    return bookings.issued_tickets(routes, bookings.issue_fare_tickets(requests))


def book_route_tickets(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       ticket_table: str | None = None, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Price every route booking request against one snapshot of the ticket table, write the
    booking records, and append one ticket row per booking to the ticket table: the folder
    ``ticket_table``, else the published table that the session's jobs read (a booking that it already
    holds is not added again), else a folder of the run."""
    requests = read_table(spark, data_dir, "booking_requests")
    tickets = read_table(spark, data_dir, "tickets")
    out = output_dir or new_run_dir(spark, "book_route_tickets")
    records = write_parquet(bookings.book_route_tickets(requests, tickets, hot_rows=hot_rows), f"{out}/bookings")
    rows, root = bookings.booking_ticket_rows(records), ticket_root(spark)
    if ticket_table or not root:
        append_parquet(rows, ticket_table or f"{out}/ticket_appends")
        return records
    added = read_added(spark, root)
    add_to_active(rows if added is None else rows.join(added.select("seq"), "seq", "left_anti"), root)
    return records


def tickets_with_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket table with every route booking appended as a ticket row."""
    requests = read_table(spark, data_dir, "booking_requests")
    tickets = read_table(spark, data_dir, "tickets").drop(DAY_PARTITION)
    return bookings.append_bookings(tickets, bookings.book_route_tickets(requests, tickets))


def issue_fare_tickets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate fare-based requests; write accepted tickets to the booking records and return
    every request with its outcome."""
    requests = read_table(spark, data_dir, "booking_requests")
    out = output_dir or new_run_dir(spark, "issue_fare_tickets")
    judged = write_parquet(bookings.issue_fare_tickets(requests), f"{out}/requests")
    write_parquet(judged.where("accepted"), f"{out}/bookings")
    return judged


def verify_ticket_scans(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Every door scan checked against the issued tickets at the moment of the scan (or at
    ``as_of``, ``yyyy-MM-dd HH:mm:ss``, when given)."""
    return bookings.verify_ticket_scans(read_table(spark, data_dir, "ticket_scans"),
                                        _issued(spark, data_dir, priced=False), as_of)


def lookup_tickets(spark: SparkSession, data_dir: str, ticket_ids: list[str] | None = None) -> DataFrame:
    """Issued records for ``ticket_ids``, or else for the bare ticket ids seen in scans."""
    issued = _issued(spark, data_dir, priced=False)
    if ticket_ids is None:
        return bookings.lookup_tickets(read_table(spark, data_dir, "ticket_scans"), issued)
    ids = spark.createDataFrame([(i,) for i in ticket_ids], "ticket_id string")
    return bookings.ticket_records(ids, issued)


def seat_availability(spark: SparkSession, data_dir: str, capacity: int = 50,
                      trips_path: str | None = None) -> DataFrame:
    """Booked and free seats per bus, date and corridor; with a Parquet table of trips at
    ``trips_path``, for exactly those trips, booked or not."""
    trips = None if trips_path is None else spark.read.parquet(trips_path)
    return bookings.seat_availability(read_table(spark, data_dir, "booking_requests"), capacity, trips)


def overbooked_trips(spark: SparkSession, data_dir: str, capacity: int = 50) -> DataFrame:
    """Trips booked beyond the bus capacity, worst first."""
    avail = bookings.seat_availability(read_table(spark, data_dir, "booking_requests"), capacity)
    return bookings.overbooked_trips(avail)


def booking_history(spark: SparkSession, data_dir: str, phone: str | None = None,
                    email: str | None = None) -> DataFrame:
    """A passenger's tickets of both kinds, newest first (all tickets when no filter is given)."""
    return bookings.booking_history(_issued(spark, data_dir, phone=phone, email=email), phone, email)


def route_booking_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked route revenue per corridor and travel date."""
    requests = read_table(spark, data_dir, "booking_requests")
    tickets = read_table(spark, data_dir, "tickets")
    return bookings.route_booking_revenue(bookings.book_route_tickets(requests, tickets))


def ticket_record(spark: SparkSession, data_dir: str, ticket_id: str | None = None) -> DataFrame:
    """The full record of the ticket ``ticket_id`` (no row if there is none), or of every issued ticket.
    For one ticket only the history of its corridor is read."""
    requests = read_table(spark, data_dir, "booking_requests")
    if ticket_id is not None:
        requests = requests.where(request_id("TKT") == F.lit(ticket_id))
    routes = bookings.book_route_tickets(requests, read_table(spark, data_dir, "tickets"),
                                         requested_corridors_only=ticket_id is not None)
    return bookings.full_ticket_records(routes, bookings.issue_fare_tickets(requests))


def passenger_accounts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per passenger over all phones and email addresses they book with; writes which account
    each ticket belongs to."""
    out = output_dir or new_run_dir(spark, "passenger_accounts")
    issued = write_parquet(_issued(spark, data_dir), f"{out}/issued")
    tickets = write_parquet(passengers.ticket_accounts(issued), f"{out}/ticket_accounts")
    return passengers.passenger_accounts(tickets)


def active_passengers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Different passengers per day, week and month; writes the daily summaries, from which
    ``passengers.passengers_between`` answers any other period."""
    out = output_dir or new_run_dir(spark, "active_passengers")
    summaries = write_parquet(passengers.daily_passengers(_issued(spark, data_dir, priced=False)), f"{out}/daily_passengers")
    return passengers.active_passengers(summaries)

"""Limits, filters and counts of the service and fare jobs on small made-up rows."""

from __future__ import annotations

import datetime as dt

from helpers import as_dicts, table, tickets

from farebox.operators import bookings, complaints, demand, fleet, registrations
from farebox.plans import bookings as booking_jobs

DAY = dt.datetime(2026, 1, 1)


def _route(seq, bus, seats, to="B"):
    return {"seq": seq, "kind": "route", "bus_number": bus, "from_stop": "A", "to_stop": to, "seats": seats,
            "travel_date": dt.date(2026, 1, 5), "requested_at": DAY}


def test_overbooked_trips_and_trips_without_bookings(spark, scratch_dir):
    requests = table(spark, "booking_requests", [_route(1, "B1", 30), _route(2, "B1", 21), _route(2, "B1", 21),
                                                 _route(3, "B2", 50), _route(4, "B3", 60)])
    over = as_dicts(bookings.overbooked_trips(bookings.seat_availability(requests, 50)), ["rank"])
    assert [(r["rank"], r["bus_number"], r["overbooked_by"]) for r in over] == [(1, "B3", 10), (2, "B1", 1)]
    requests.write.parquet(f"{scratch_dir}/booking_requests.parquet")
    spark.createDataFrame([("B9", dt.date(2026, 1, 5), "A", "B"), ("B2", dt.date(2026, 1, 5), "A", "B")],
                          "bus_number string, travel_date date, from_stop string, to_stop string") \
        .write.parquet(f"{scratch_dir}/trips")
    free = booking_jobs.seat_availability(spark, scratch_dir, trips_path=f"{scratch_dir}/trips")
    assert {r["bus_number"]: r["available"] for r in free.collect()} == {"B9": 50, "B2": 0}
    ids = booking_jobs.lookup_tickets(spark, scratch_dir, ["TKT202601010000001", "TKT0", "TKT0"])
    assert {r["ticket_id"]: r["found"] for r in ids.collect()} == {"TKT202601010000001": True, "TKT0": False}
    assert ids.count() == 2


def test_complaint_queue_counts_after_its_status_filter(spark):
    rows = [("complaint", i, f"C{i}", "B1", "Name", "late", DAY + dt.timedelta(hours=h), s)
            for i, h, s in [(1, 1, "pending"), (2, 3, "resolved"), (3, 2, "pending"), (4, 3, None)]]
    store = spark.createDataFrame(rows, "source string, seq long, complaint_id string, bus_number string, "
                                        "person_name string, category string, timestamp timestamp_ntz, status string")
    every = as_dicts(complaints.complaint_queue(store), ["position"])
    assert [(r["seq"], r["queue_total"], r["queue_pending"]) for r in every] == [(n, 4, 2) for n in (2, 4, 3, 1)]
    some = as_dicts(complaints.complaint_queue(store, "resolved"), ["position"])
    assert [(r["position"], r["seq"], r["queue_total"], r["queue_pending"]) for r in some] == [(1, 2, 1, 0)]


def test_registration_queue_counts_all_pending_beside_its_filter(spark):
    rows = [(f"R{i}", i, f"u{i}", "e", s, DAY + dt.timedelta(hours=h))
            for i, h, s in [(1, 5, "pending"), (2, 1, "approved"), (3, 2, "approved"), (4, 9, None)]]
    decided = spark.createDataFrame(rows, "registration_id string, seq long, username string, email string, "
                                          "approval_status string, created_at timestamp_ntz")
    every = as_dicts(registrations.registration_queue(decided), ["position"])
    assert [(r["registration_id"], r["queue_total"], r["all_pending"]) for r in every] == [
        (n, 4, 1) for n in ("R4", "R1", "R3", "R2")]
    some = as_dicts(registrations.registration_queue(decided, "approved"), ["position"])
    assert [(r["position"], r["registration_id"], r["queue_total"], r["all_pending"]) for r in some] == [
        (1, "R3", 2, 1), (2, "R2", 2, 1)]


def test_scorecard_counts_by_category(spark):
    rows = [("complaint", 1, DAY, "P1", "Ann", "driver", "late"), ("complaint", 2, DAY, "P1", "Ann", "driver", "late"),
            ("complaint", 3, DAY, "P1", "Ann", "driver", "rude"), ("complaint", 4, DAY, None, "?", "driver", "late")]
    store = spark.createDataFrame(rows, "source string, seq long, requested_at timestamp_ntz, person_id string, "
                                        "person_name string, person_type string, category string")
    card, = as_dicts(complaints.crew_scorecard(store))
    assert (card["person_id"], card["total_complaints"], card["by_category"]) == ("P1", 3, {"late": 2, "rude": 1})


def test_booked_revenue_by_corridor_and_day(spark):
    t = tickets(spark, [("A", "B", None, 1, 20.0)])
    requests = table(spark, "booking_requests", [_route(1, "B1", 2), _route(2, "B1", 3), _route(3, "B1", 1, to=None)])
    row, = as_dicts(bookings.route_booking_revenue(bookings.book_route_tickets(requests, t)))
    assert (row["bookings"], row["seats"], row["revenue"]) == (2, 5, 100.0)


def test_corridor_report_and_summary_share_their_statistics(spark):
    t = tickets(spark, [("A", "B", None, 4, 10.0), ("A", "B", None, 2, 10.0), ("B", "A", None, 8, 5.0), (None, "A", None, 99, 1.0)])
    assert [(r["rank"], r["from_stop"], r["total_passengers"]) for r in as_dicts(demand.corridor_report(t, 5), ["rank"])] == [
        (1, "B", 8), (2, "A", 6)]
    assert as_dicts(demand.corridor_summary(t)) == [{"total_corridors": 2, "avg_corridor_demand": 7.0}]


def test_fleet_status_counts_silent_buses(spark):
    seen = [("B1", "active", 0), ("B2", "active", 30), ("B3", "idle", 1)]
    snapshot = fleet.fleet_snapshot(table(spark, "vehicle_positions", [
        {"bus_number": b, "status": s, "lat": 1.0, "lng": 1.0, "reported_at": DAY - dt.timedelta(hours=h)} for b, s, h in seen]))
    out = {r["status"]: r.asDict() for r in fleet.fleet_status_summary(snapshot, 24).collect()}
    assert {s: list(r.values())[1] for s, r in out.items()} == {"active": 2, "idle": 1}
    assert {s: r["silent_buses"] for s, r in out.items()} == {"active": 1, "idle": 0}

"""Booking boundaries, scan payloads, complaint updates, crew defaults and the idempotent
roster and stop-dimension jobs."""

from __future__ import annotations

import datetime as dt
import json

from helpers import as_dicts, table, tickets, ts
from pyspark.sql import functions as F

from farebox.operators import bookings, complaints, crew
from farebox.plans import service

# Made-up riders, phones and crew for the tests below.
RIDER = {"passenger_name": "Test Rider", "passenger_phone": "5550000000", "passenger_email": "t@example.org",
         "requested_at": dt.datetime(2025, 1, 1, 8, 0, 0), "travel_date": dt.date(2025, 1, 2)}


def test_fare_ticket_checks_in_order(spark):
    reqs = [dict(RIDER, seq=i, kind="fare", fare_amount=a, payment_method="upi")
            for i, a in enumerate([9.99, 10.0, 500.0, 500.01, None], start=1)]
    reqs += [dict(RIDER, seq=6, kind="fare", fare_amount=50.0, payment_method="upi", passenger_name="  "),
             dict(RIDER, seq=7, kind="fare", fare_amount=50.0, payment_method="upi", passenger_phone="55500000001"),
             dict(RIDER, seq=8, kind="fare", fare_amount=50.0, payment_method=None),
             dict(RIDER, seq=9, kind="fare", fare_amount=50.0, payment_method="cash", travel_date=None)]
    out = {r["seq"]: r for r in as_dicts(bookings.issue_fare_tickets(table(spark, "booking_requests", reqs)))}
    assert [out[i]["reject_reason"] for i in range(1, 10)] == [
        "fare_out_of_range", None, None, "fare_out_of_range", "fare_out_of_range", "missing_name", "bad_phone",
        "missing_payment", "missing_date"]
    qr = json.loads(out[2]["qr_data"])
    assert qr == {"ticket_id": "TKT202501010800002", "passenger": "Test Rider", "fare": 10.0, "distance_km": 5.0,
                  "valid_until": "2025-01-02T23:59:59", "payment": "upi"}
    assert out[1]["ticket_id"] is None and out[1]["qr_data"] is None


def test_route_booking_prices_and_seats(spark):
    reqs = table(spark, "booking_requests", [
        dict(RIDER, seq=1, kind="route", from_stop="A", to_stop="B", seats=3, travel_time="08:30", bus_number="B1"),
        dict(RIDER, seq=1, kind="route", from_stop="A", to_stop="B", seats=3, travel_time="08:30", bus_number="B1"),
        dict(RIDER, seq=2, kind="route", from_stop="X", to_stop="Y", seats=0, travel_time="08:30", bus_number="B1"),
        dict(RIDER, seq=3, kind="route", from_stop="Z", to_stop="Z", seats=1, travel_time="08:30", bus_number="B1"),
    ])
    t = tickets(spark, [("A", "B", None, 1, 20.0), ("A", "B", None, 1, float("nan")), ("A", "B", None, 1, 30.0),
                        ("Z", "Z", None, 1, 0.0)])
    out = {r["seq"]: r for r in as_dicts(bookings.book_route_tickets(reqs, t))}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["fare_per_seat"] == 25.0 and out[1]["total_fare"] == 75.0 and out[1]["distance_km"] == 10.0
    assert out[1]["seat_numbers"] == ["1A", "2A", "3A"]
    assert out[1]["qr_data"] == "BUSQR|TKT202501010800001|A|B|2025-01-02|3"
    assert out[2]["fare_per_seat"] == 30.0 and out[2]["seat_numbers"] == []
    assert out[3]["distance_km"] == 12.0
    appended = bookings.append_bookings(t, bookings.book_route_tickets(reqs, t))
    assert appended.count() == 4 + 3


def test_scan_payloads(spark):
    issued = bookings.issued_tickets(
        spark.createDataFrame([], bookings.book_route_tickets(table(spark, "booking_requests", []),
                                                              tickets(spark, [])).schema),
        bookings.issue_fare_tickets(table(spark, "booking_requests", [
            dict(RIDER, seq=1, kind="fare", fare_amount=20.0, payment_method="upi")])))
    tid = "TKT202501010800001"
    scans = [(1, f'{{"ticket_id": "{tid}"}}', "2025-01-02 23:59:58"), (2, tid, "2025-01-02 23:59:59"),
             (3, '{"ticket_id": 5}', "2025-01-02 10:00:00"), (4, "{broken", "2025-01-02 10:00:00"),
             (5, " " + tid, "2025-01-02 10:00:00"), (6, "TKT999", "2025-01-02 10:00:00"),
             (7, "", "2025-01-02 10:00:00"), (8, '{"fare": 20}', "2025-01-02 10:00:00")]
    sdf = table(spark, "ticket_scans", [{"seq": s, "payload": p, "scanned_at": ts(t), "bus_number": "B1"} for s, p, t in scans])
    out = {r["seq"]: r["result"] for r in bookings.verify_ticket_scans(sdf, issued).collect()}
    assert out == {1: "valid", 2: "expired_or_inactive", 3: "invalid_format", 4: "invalid_format",
                   5: "invalid_format", 6: "not_found", 7: "invalid_format", 8: "invalid_format"}
    later = {r["seq"]: r["result"] for r in bookings.verify_ticket_scans(sdf, issued, "2025-01-03 00:00:00").collect()}
    assert later[1] == "expired_or_inactive" and later[6] == "not_found"
    looked = {r["ticket_id"]: r["found"] for r in bookings.lookup_tickets(sdf, issued).collect()}
    assert looked == {tid: True, "TKT999": False}


def test_complaint_updates_latest_status_and_note(spark):
    store = spark.createDataFrame([
        ("complaint", 1, "CMP1", "pending", None), ("incident", 2, "INC1", "pending", "Incident reported by E1"),
        ("incident", 3, "INC1", "pending", "Incident reported by E2")],
        "source string, seq long, complaint_id string, status string, admin_notes string")
    for c in ("requested_at", "timestamp"):
        store = store.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    for c in ("bus_number", "person_type", "person_id", "person_name", "category", "description"):
        store = store.withColumn(c, F.lit(None).cast("string"))
    upd = table(spark, "complaint_updates", [
        {"seq": 1, "complaint_id": "CMP1", "status": "in_review", "notes": "first", "updated_at": ts("2025-01-01 00:00:00")},
        {"seq": 2, "complaint_id": "CMP1", "status": "", "notes": "", "updated_at": ts("2025-01-01 00:00:00")},
        {"seq": 3, "complaint_id": "INC1", "status": "resolved", "notes": None, "updated_at": ts("2025-01-01 00:00:00")},
        {"seq": 4, "complaint_id": "NOPE", "status": "resolved", "notes": "x", "updated_at": ts("2025-01-01 00:00:00")}])
    out = {(r["source"], r["seq"]): r for r in as_dicts(complaints.apply_complaint_updates(store, upd))}
    assert out[("complaint", 1)]["status"] == "" and out[("complaint", 1)]["admin_notes"] == "first"
    assert out[("incident", 2)]["status"] == "resolved" and out[("incident", 2)]["updates_applied"] == 1
    assert out[("incident", 3)]["status"] == "pending" and out[("incident", 3)]["updates_applied"] == 0
    assert [r["complaint_id"] for r in complaints.unknown_updates(store, upd).collect()] == ["NOPE"]


def test_crew_defaults(spark):
    cdf = table(spark, "crew", [{"bus_number": "B1", "person_type": "driver", "person_id": "E1", "name": "D", "rating": None}])
    buses = spark.createDataFrame([("B1",), ("B2",), ("B2",)], "bus_number string")
    out = {r["bus_number"]: r for r in as_dicts(crew.crew_for_bus(buses, cdf))}
    assert out["B1"]["driver_id"] == "E1" and out["B1"]["conductor_id"] is None and out["B1"]["driver_rating"] is None
    assert out["B2"]["driver_id"] == "UNKNOWN" and out["B2"]["conductor_rating"] == 0.0


def test_roster_and_stops_jobs_are_idempotent(spark, sf0001, scratch_dir):
    first = service.duty_roster(spark, sf0001, roster_path=f"{scratch_dir}/roster").count()
    second = service.duty_roster(spark, sf0001, roster_path=f"{scratch_dir}/roster").count()
    assert first == second > 0
    updated = service.insert_missing_stops(spark, sf0001, table_root=f"{scratch_dir}/stops")
    from farebox.operators import demand, fleet
    from farebox.sources.tables import read_table
    again = fleet.insert_missing_stops(updated.drop("is_new"), demand.distinct_stops(read_table(spark, sf0001, "tickets")))
    assert again.where("is_new").count() == 0 and again.count() == updated.count()


def test_history_for_one_passenger_equals_filtered_full_history(spark, sf001):
    from farebox.plans import bookings as booking_jobs

    full = booking_jobs.booking_history(spark, sf001)
    some = full.where("kind = 'route'").orderBy("seq").first()
    phone = some["passenger_phone"]
    one = booking_jobs.booking_history(spark, sf001, phone=phone)
    want = full.where(F.col("passenger_phone") == phone).drop("position").orderBy(F.col("booking_time").desc(), F.col("seq").desc())
    got = one.orderBy("position")
    assert [tuple(r) for r in got.drop("position").collect()] == [tuple(r) for r in want.collect()]
    assert [r["position"] for r in got.collect()] == list(range(1, one.count() + 1))
    issued = booking_jobs._issued(spark, sf001, phone=phone)
    assert "LeftSemi" in issued._jdf.queryExecution().executedPlan().toString()

"""Rules of reading uploads, scans and published tables on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import text_to_number
from farebox.operators.bookings import scan_ticket_id
from farebox.operators.fleet import nearest_vehicle
from farebox.operators.registrations import screen_registrations
from farebox.plans import uploads
from farebox.plans.streams import stream_booking_to_tickets
from farebox.sources import sinks

UPLOAD = "from_stop string, to_stop string, time string, passenger_count string, fare string"


def test_only_decimal_text_is_a_number(spark):
    texts = ["12d", "5f", "0x1p3", "inf", "Infinity", "1e3", " 12 ", "-2", ".5", "4.", "+7", "1 2", "NaN", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_number("t")).collect()
    assert [r[0] for r in rows] == [None] * 5 + [1000.0, 12.0, -2.0, 0.5, 4.0, 7.0, None, None, None]


def test_only_a_whole_json_object_carries_a_ticket_id(spark):
    payloads = {'{"ticket_id":"TKT1"}': "TKT1", ' {"ticket_id": "TKT1"} ': "TKT1", '{"ticket_id":"TKT1"} junk': None,
                '{"ticket_id":"TKT1"}]': None, '{"ticket_id":"TKT1"}, {}': None, '{"ticket_id":1}': None,
                "TKT9": "TKT9", "": None}
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string").select(scan_ticket_id()).collect()
    assert [r[0] for r in rows] == list(payloads.values())


def test_upload_job_reads_the_columns_that_the_file_has(spark, scratch_dir):
    rows = spark.createDataFrame([("A", "B", "2025-12-27 15:37:01", "2", "30", "x")], UPLOAD + ", note string")
    rows.write.parquet(f"{scratch_dir}/full/ticket_uploads.parquet")
    rows.drop("fare").write.parquet(f"{scratch_dir}/short/ticket_uploads.parquet")
    published = uploads.ingest_ticket_upload(spark, f"{scratch_dir}/full").collect()
    assert [(r["time"], r["note"]) for r in published] == [(dt.datetime(2025, 12, 27, 15, 37, 1), "x")]
    check = uploads.required_columns_check(spark, f"{scratch_dir}/short").first()
    assert (check["missing_columns"], check["passed"]) == (["fare"], False)
    assert check["found_columns"] == ["from_stop", "to_stop", "time", "passenger_count", "note"]
    with pytest.raises(ValueError, match="fare"):
        uploads.ingest_ticket_upload(spark, f"{scratch_dir}/short", table_root=f"{scratch_dir}/table")
    assert sinks.list_complete(spark, f"{scratch_dir}/table") == []


def test_half_written_version_is_not_active(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    sinks.publish_table(spark.range(3), root)
    spark.range(9).write.parquet(f"{root}/version=99999999-half")
    assert sinks.read_active(spark, root).count() == 3


def test_booking_stream_goes_on_after_a_restart(spark, scratch_dir):
    request = "kind string, seq long, from_stop string, to_stop string, travel_date date, travel_time string, seats long"
    day = dt.date(2026, 1, 5)
    spark.createDataFrame([("A", "B", 1, 40.0)], "from_stop string, to_stop string, passenger_count long, fare double") \
        .write.parquet(f"{scratch_dir}/tickets.parquet")
    feed, run = f"{scratch_dir}/booking_requests.parquet", f"{scratch_dir}/run"
    add = lambda seqs: spark.createDataFrame([("route", n, "A", "B", day, "09:30", 1) for n in seqs], request) \
        .coalesce(1).write.mode("append").parquet(feed)
    add([1, 2])
    first = {r["seq"]: r["fare"] for r in stream_booking_to_tickets(spark, scratch_dir, run_dir=run).collect()}
    add([2, 3])
    rows = stream_booking_to_tickets(spark, scratch_dir, run_dir=run).collect()
    assert sorted(r["seq"] for r in rows) == [1, 2, 3]
    assert {r["fare"] for r in rows} == set(first.values())


def test_far_stop_finds_its_bus_from_a_tiny_cell(spark):
    stops = spark.createDataFrame([("far", 80.0, 170.0), ("lost", float("nan"), 1.0)], "stop string, lat double, lng double")
    buses = spark.createDataFrame([("CB-1", None, "active", -80.0, -170.0)],
                                  "bus_number string, route string, status string, lat double, lng double")
    found = nearest_vehicle(stops, buses, base_cell=1.0).collect()
    assert [(r["stop"], r["bus_number"]) for r in found] == [("far", "CB-1")]


def test_chain_of_clashing_sign_ups_is_settled_to_its_end(spark):
    """Each request shares its email with the one before or its employee id with the one after."""
    n = 7
    rows = [(i, dt.datetime(2026, 1, 1), f"user{i}", "Name", f"mail{i // 2}", "1", "driver", f"id{(i + 1) // 2}")
            for i in range(n)]
    table = spark.createDataFrame(rows, "seq long, requested_at timestamp_ntz, username string, full_name string, "
                                        "email string, phone string, designation string, employee_id string")
    judged = screen_registrations(table, check_employee_id=True).select("seq", "accepted").collect()
    assert {r["seq"]: r["accepted"] for r in judged} == {i: i % 2 == 0 for i in range(n)}

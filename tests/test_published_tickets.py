"""The published ticket table as uploads, bookings and ticket jobs share it. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import table, tickets

from farebox.plans import analytics, bookings, exports, uploads
from farebox.sources.tables import TICKET_TABLE_CONF, read_table

UPLOAD = "from_stop string, to_stop string, time string, passenger_count string, fare string, distance_km string"


@pytest.fixture
def published(spark, scratch_dir):
    """A data folder with one ticket and two booking requests, and a session with a published table."""
    tickets(spark, [("Old", "Stop", "2025-01-01 08:00:00", 9, 9.0)]).write.parquet(f"{scratch_dir}/tickets.parquet")
    table(spark, "booking_requests", [
        {"seq": n, "kind": "route", "from_stop": "A", "to_stop": "B", "seats": 2, "travel_time": "09:30",
         "travel_date": dt.date(2026, 1, 5), "requested_at": dt.datetime(2026, 1, 1)} for n in (1, 2)]) \
        .write.parquet(f"{scratch_dir}/booking_requests.parquet")
    spark.conf.set(TICKET_TABLE_CONF, f"{scratch_dir}/published")
    yield scratch_dir
    spark.conf.unset(TICKET_TABLE_CONF)


def _upload(spark, folder, passengers, **options):
    path = f"{folder}/upload-{passengers}"
    spark.createDataFrame([("A", "B", "2026-01-04 10:00", str(passengers), "30", "7.5")], UPLOAD) \
        .write.option("header", True).csv(path)
    uploads.ingest_ticket_upload(spark, folder, upload_path=path, **options)


def _demand(spark, folder):
    return {(r["from_stop"], r["to_stop"]): r["passenger_count"] for r in analytics.od_matrix(spark, folder).collect()}


@pytest.mark.parametrize("by_day", [False, True])
def test_jobs_read_the_last_upload_and_each_booking_once(spark, published, by_day):
    _upload(spark, published, 5, partition_by_day=by_day)
    _upload(spark, published, 3, partition_by_day=by_day)
    assert _demand(spark, published) == {("A", "B"): 3}
    bookings.book_route_tickets(spark, published)
    bookings.book_route_tickets(spark, published)
    assert _demand(spark, published) == {("A", "B"): 3 + 2 * 2}
    rows = analytics.tickets_in_time_range(spark, published, "2026-01-04 00:00:00", "2026-01-05 23:00:00")
    assert sorted((r["passenger_count"], r["distance_km"], r["fare"]) for r in rows.collect()
                  if r["distance_km"]) == [(3, 7.5, 30.0)]
    assert rows.count() == 3 and rows.columns == exports.export_tickets_csv(spark, published).columns
    _upload(spark, published, 4, partition_by_day=by_day)
    assert _demand(spark, published) == {("A", "B"): 4}


def test_bookings_before_the_first_upload_join_the_stored_tickets(spark, published):
    assert read_table(spark, published, "tickets").count() == 1
    bookings.book_route_tickets(spark, published)
    assert _demand(spark, published) == {("Old", "Stop"): 9, ("A", "B"): 4}


def test_a_refresh_shows_all_its_rows_or_none(spark, published, monkeypatch):
    _upload(spark, published, 5)

    def stop(*_):
        raise RuntimeError("stopped")

    path = f"{published}/refreshed"
    spark.createDataFrame([("A", "B", "2026-01-04 10:00", "7", "30", "7.5")], UPLOAD).write.option("header", True).csv(path)
    with monkeypatch.context() as halfway:
        halfway.setattr(uploads.bookings, "book_route_tickets", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            uploads.refresh_ticket_table(spark, published, path)
    assert _demand(spark, published) == {("A", "B"): 5}
    for _ in range(2):
        row = uploads.refresh_ticket_table(spark, published, path).collect()
        assert [tuple(r) for r in row] == [("A", "B", 1, 2, 7 + 2 * 2, 3 * 30.0)]
        assert _demand(spark, published) == {("A", "B"): 7 + 2 * 2}

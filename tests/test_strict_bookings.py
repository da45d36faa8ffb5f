"""Blank passenger names, texts that only look like a scan's JSON object, and forecasts from a short history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import bookings, forecast
from helpers import table, tickets, ts

NAMES = {None: False, "": False, " ": False, "\t": False, "\r\n": False, "\u00a0": False, "\u2003 \u3000": False,
         "\x0b\x85": False, "Asha": True, "\u00a0B": True, ".": True}


def test_names_of_white_space_are_missing(spark):
    requests = table(spark, "booking_requests", [
        dict(seq=i, requested_at=ts("2026-01-01 08:00:00"), kind="fare", fare_amount=20.0, payment_method="upi", passenger_name=name,
             passenger_phone="0123456789", travel_date=dt.date(2026, 1, 2)) for i, name in enumerate(NAMES)])
    rows = bookings.issue_fare_tickets(requests).orderBy("seq").collect()
    assert [r.accepted for r in rows] == [*NAMES.values()]
    assert {r.reject_reason for r in rows} == {None, "missing_name"}


@pytest.mark.parametrize("payload, ticket_id", [
    ('{"ticket_id": "T1"}', "T1"), (' {"ticket_id": "T1", "a": [1, 2]} ', "T1"), ('{"ticket_id": 5}', None), ("TKT1", "TKT1"),
    ('{"ticket_id": "T1"}, "end of payload"', None), ('{"ticket_id": "T1"}, "end of payload", null', None),
    ('{"ticket_id": "T1"}, 1', None), ('{"ticket_id": "T1"}]', None), ("", None)])
def test_only_a_whole_object_carries_a_ticket(spark, payload, ticket_id):
    assert spark.range(1).select(bookings.scan_ticket_id(F.lit(payload))).first()[0] == ticket_id


@pytest.mark.parametrize("days", [1, 10, 21, 80])
def test_constant_demand_is_forecast_from_any_history(spark, days):
    rows = [("A", "B", f"{dt.date(2026, 1, 1) + dt.timedelta(d)} 09:00:00", 100, 5.0) for d in range(days)]
    found = forecast.corridor_demand_forecast(tickets(spark, rows)).collect()
    assert len(found) == 7 and {r.predicted_passengers for r in found} == {100.0}
    assert {r.test_prediction for r in found} == {100.0 if days > 7 else 0.0}

"""Seats, accounts, stop spellings, the daily refresh and the forecast, each against a plain rule applied
to the same rows one by one."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from farebox.operators import forecast, stop_names
from farebox.plans import analytics, bookings, trips, uploads
from farebox.sources.tables import read_table

BOTH = pytest.mark.parametrize("folder", ["sf001", "odd_dir"])


@BOTH
def test_seats_are_given_in_order_of_arrival(spark, folder, request):
    data = request.getfixturevalue(folder)
    capacity = {r.bus_number: r.capacity for r in read_table(spark, data, "buses").collect()}
    free = {}
    for t in read_table(spark, data, "trips").where("status <> 'cancelled'").collect():
        seats = capacity.get(t.bus_number)
        free[t.trip_id] = 50 if seats is None else seats
    size, expected = dict(free), {}
    asked = {r.seq: r for r in read_table(spark, data, "seat_requests").collect()}
    for seq, r in sorted(asked.items()):
        if r.seats is None or r.seats < 1:
            expected[seq] = ("invalid", [], None)
        elif r.trip_id not in free:
            expected[seq] = ("no_trip", [], None)
        elif r.seats <= free[r.trip_id]:
            first = size[r.trip_id] - free[r.trip_id] + 1
            free[r.trip_id] -= r.seats
            expected[seq] = ("confirmed", [f"{i}A" for i in range(first, first + r.seats)], free[r.trip_id])
        else:
            expected[seq] = ("waitlisted", [], free[r.trip_id])
    rows = trips.assign_seats(spark, data).collect()
    assert len(rows) == len(expected)
    assert {r.seq: (r.decision, r.seat_numbers, r.free_after) for r in rows} == expected


@BOTH
def test_accounts_join_all_linked_tickets(spark, folder, request):
    data = request.getfixturevalue(folder)
    issued = bookings.ticket_record(spark, data).collect()
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for t in issued:
        for contact in (("phone", t.passenger_phone), ("email", t.passenger_email)):
            if contact[1]:
                parent[root(contact)] = root(t.seq)
    groups = defaultdict(list)
    for t in issued:
        groups[root(t.seq)].append(t)
    expected = {min(t.seq for t in g): (len(g), len({t.passenger_phone for t in g} - {None, ""}),
                                        len({t.passenger_email for t in g} - {None, ""}),
                                        round(sum(t.amount or 0 for t in g), 4)) for g in groups.values()}
    rows = bookings.passenger_accounts(spark, data).collect()
    assert {r.account_id: (r.tickets, r.phones, r.emails, round(r.total_amount, 4)) for r in rows} == expected
    assert len(rows) == len(expected)


def test_one_ticket_is_found_by_its_exact_id(spark, sf0001):
    every = bookings.ticket_record(spark, sf0001)
    wanted = every.orderBy("seq").first()
    assert bookings.ticket_record(spark, sf0001, wanted.ticket_id).collect() == [wanted]
    assert bookings.ticket_record(spark, sf0001, wanted.ticket_id.lower()).count() == 0


@BOTH
def test_stop_spellings(spark, folder, request, scratch_dir):
    data = request.getfixturevalue(folder)

    def plain(name):
        return " ".join(unicodedata.normalize("NFC", name).lower().split())

    listed, ends = {s.name for s in read_table(spark, data, "stops").collect()}, defaultdict(int)
    tickets = read_table(spark, data, "tickets")
    for t in tickets.select("from_stop", "to_stop").collect():
        for stop in t:
            ends[stop] += 1
    ends.pop(None, None)
    expected = {}
    for name, n in ends.items():
        alike = [s for s in listed if plain(s) == plain(name)]
        kind = "exact" if name in listed else {0: "unknown", 1: "spelling"}.get(len(alike), "ambiguous")
        expected[name] = (name if kind == "exact" else alike[0] if kind == "spelling" else None, kind, n)
    rows = analytics.match_stop_names(spark, data, f"{scratch_dir}/out").collect()
    assert {r.spelling: (r.matched_stop, r.match, r.ticket_ends) for r in rows} == expected
    repaired = spark.read.parquet(f"{scratch_dir}/out/tickets")
    assert repaired.count() == tickets.count()
    again = stop_names.match_stop_names(repaired, read_table(spark, data, "stops"))
    assert again.where("match = 'spelling'").count() == 0


def test_refresh_twice_leaves_one_table(spark, sf0001, scratch_dir):
    first = uploads.refresh_ticket_table(spark, sf0001, table_root=f"{scratch_dir}/t").collect()
    second = uploads.refresh_ticket_table(spark, sf0001, table_root=f"{scratch_dir}/t").collect()
    key = lambda r: (r.from_stop, r.to_stop)
    counts = lambda rows: [tuple(r)[:5] for r in sorted(rows, key=key)]
    assert counts(first) == counts(second)
    requests = read_table(spark, sf0001, "booking_requests").where(
        "kind = 'route' AND from_stop IS NOT NULL AND to_stop IS NOT NULL")
    assert sum(r.booked_rows for r in second) == requests.select("seq").distinct().count()


def test_forecast_beats_the_repeated_week_and_ignores_it(spark, sf001):
    tickets = read_table(spark, sf001, "tickets")
    result = forecast.corridor_demand_forecast(tickets).cache()
    error = forecast.forecast_error(result).first()
    assert error.forecast_error <= error.repeated_week_error
    assert result.where("predicted_passengers IS NULL OR predicted_passengers < 0").count() == 0
    last = result.agg({"test_date": "max"}).first()[0]
    changed = tickets.selectExpr("from_stop", "to_stop", "time", f"""CASE WHEN time >= DATE'{last}' - 6
                                 THEN 1000 ELSE passenger_count END AS passenger_count""")
    keys = ["from_stop", "to_stop", "forecast_date", "test_prediction"]
    assert forecast.corridor_demand_forecast(changed).select(keys).exceptAll(result.select(keys)).count() == 0

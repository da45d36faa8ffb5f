"""Fewest buses and GPS tracking against plain searches over random and odd trips."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from farebox.operators import timetable
from farebox.plans import trips as jobs
from helpers import table, ts

DAY = ts("2026-03-01 00:00:00")
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def routes(spark):
    rows = [("r0", "A", "B", 30), ("r1", "B", "A", None), ("r2", "B", "C", 0), ("r3", "C", "A", 90), ("r4", "A", "A", 20),
            ("r5", None, "A", 10)]
    return table(spark, "routes", [dict(route_code=r, name=r, from_stop=a, to_stop=b, duration_min=m) for r, a, b, m in rows])


def random_trips(seed: int, n: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    rows = [dict(trip_id=i, departure=DAY + int(rng.integers(0, 96)) * 15 * MINUTE + int(rng.integers(0, 2)) * 1440 * MINUTE,
                 bus_number=f"b{rng.integers(0, 4)}", route_code=["r0", "r1", "r2", "r3", "r4", "r5", None][rng.integers(0, 7)],
                 status=["completed", "upcoming", "cancelled"][min(rng.integers(0, 9) // 4, 2)]) for i in range(n)]
    return [*rows, *rows[:5]]


def fewest_workings(trips: list) -> int:
    """Trips less the largest matching of each to a later one, by augmenting paths."""
    after = {a.trip_id: [b.trip_id for b in trips if b.from_stop == a.to_stop and b.departure >= a.ends_at] for a in trips}
    taken = {}

    def free(a, seen):
        for b in after[a]:
            if b not in seen:
                seen.add(b)
                if b not in taken or free(taken[b], seen):
                    taken[b] = a
                    return True
        return False

    return len(trips) - sum(free(a, set()) for a in after)


@pytest.mark.parametrize("seed", range(4))
def test_no_plan_needs_fewer_buses(spark, routes, seed):
    log = table(spark, "trips", random_trips(seed, 120))
    rows = timetable.schedule_buses(log, routes).collect()
    left_out = timetable.trips_without_stops(log, routes).count()
    assert len(rows) + left_out == len({r["trip_id"] for r in random_trips(seed, 120) if r["status"] != "cancelled"})
    by_date, workings = defaultdict(list), defaultdict(list)
    for row in rows:
        by_date[row.service_date].append(row)
        workings[row.working_id].append(row)
    for first, run in workings.items():
        run.sort(key=lambda row: row.position)
        assert [row.position for row in run] == [*range(1, len(run) + 1)] and run[0].trip_id == first
        for a, b in zip(run, run[1:]):
            assert (a.service_date, a.to_stop) == (b.service_date, b.from_stop) and b.departure >= a.ends_at
    needed = {r.service_date: r.buses for r in timetable.buses_needed(spark.createDataFrame(rows)).collect()}
    assert needed == {date: fewest_workings(trips) for date, trips in by_date.items()}


@pytest.mark.parametrize("seed", range(2))
def test_reports_go_to_the_trip_a_plain_search_finds(spark, routes, seed):
    rng = np.random.default_rng(seed)
    log = table(spark, "trips", random_trips(seed, 60))
    positions = [dict(bus_number=f"b{rng.integers(0, 5)}", status="on", lat=float(i) if i % 3 else None,
                      reported_at=DAY + int(rng.integers(-60, 3000)) * MINUTE + dt.timedelta(seconds=float(rng.integers(0, 3) * 20.5)))
                 for i in range(400)]
    reports = timetable.reports_with_trip(table(spark, "vehicle_positions", positions + positions[:50]), log, routes)
    trips = timetable.track_trips(reports, log, routes).collect()
    found = defaultdict(list)
    for report in positions:
        fits = [t for t in trips if t.bus_number == report["bus_number"] and t.departure <= report["reported_at"] < t.ends_at]
        found[max(fits, key=lambda t: (t.departure, t.trip_id)).trip_id if fits else None].append(report["reported_at"])
    assert reports.count() == 400 and reports.where("trip_id is null").count() == len(found[None])
    for trip in trips:
        times = sorted(found[trip.trip_id])
        line = [trip.departure, *times, trip.ends_at]
        longest = max((b - a) / MINUTE for a, b in zip(line, line[1:]))
        assert (trip.reports, trip.first_report, trip.last_report) == (len(times), *((times[0], times[-1]) if times else (None, None)))
        assert trip.longest_silence_min == pytest.approx(longest, abs=1e-9)


def test_jobs_write_their_reports(spark, odd_dir, scratch_dir):
    schedule = jobs.schedule_buses(spark, odd_dir, f"{scratch_dir}/schedule")
    assert spark.read.parquet(f"{scratch_dir}/schedule/buses_needed").agg({"trips": "sum"}).first()[0] == schedule.count()
    assert spark.read.parquet(f"{scratch_dir}/schedule/trips_left_out").count() > 0
    tracked = jobs.track_trips(spark, odd_dir, f"{scratch_dir}/tracking")
    reports = spark.read.parquet(f"{scratch_dir}/tracking/reports")
    assert tracked.agg({"reports": "sum"}).first()[0] == reports.where("trip_id is not null").count() < reports.count()

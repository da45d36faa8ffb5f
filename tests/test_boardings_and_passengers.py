"""Boardings from the scan stream, and counts of different passengers, against plain searches."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from farebox.operators import passengers
from farebox.plans import streams
from helpers import table, ts

START = ts("2026-03-29 00:00:00")


def made_up_scans(seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    payloads = ["TKT1", '{"ticket_id": "TKT1"}', "TKT2", "", "{}", '{"ticket_id": ""}', "x"]
    return [dict(seq=i, scanned_at=START + dt.timedelta(seconds=150 * int(rng.integers(0, 700))), bus_number=f"b{rng.integers(0, 2)}",
                 payload=payloads[rng.integers(7)]) for i in range(250)]


def groups(scans: list[dict], minutes: int) -> list[tuple]:
    found = []
    for s in sorted(scans, key=lambda s: (s["bus_number"], s["scanned_at"])):
        last = found[-1][-1] if found else None
        if last and last["bus_number"] == s["bus_number"] and s["scanned_at"] - last["scanned_at"] <= dt.timedelta(minutes=minutes):
            found[-1].append(s)
        else:
            found.append([s])
    return [(g[0]["bus_number"], g[0]["scanned_at"], g[-1]["scanned_at"], len(g),
             len({t for s in g for t in ("TKT1", "TKT2") if t in s["payload"]})) for g in found]


@pytest.mark.parametrize("seed, minutes, files, per_batch", [(0, 5, 1, 1000), (1, 5, 4, 1), (2, 2, 3, 2)])
def test_boardings_do_not_depend_on_arrival(spark, scratch_dir, seed, minutes, files, per_batch):
    scans, source = made_up_scans(seed), f"{scratch_dir}/scans"
    order = np.random.default_rng(9).permutation(len(scans))
    for part in np.array_split(order, files):
        # Some scans are delivered again later.
        table(spark, "ticket_scans", [scans[i] for i in [*part, *order[:20]]]).coalesce(1).write.mode("append").parquet(source)
    rows = streams.stream_boardings(spark, "", minutes, f"{scratch_dir}/run", source, per_batch).collect()
    assert sorted(map(tuple, rows)) == groups(scans, minutes)


def test_a_late_scan_joins_two_boardings_after_a_restart(spark, scratch_dir):
    source, run = f"{scratch_dir}/scans", f"{scratch_dir}/run"
    for minutes, expected in (([0, 10], 2), ([5], 1)):
        rows = [dict(seq=m, scanned_at=START + dt.timedelta(minutes=m), bus_number="b", payload="TKT1") for m in minutes]
        table(spark, "ticket_scans", rows).coalesce(1).write.mode("append").parquet(source)
        assert streams.stream_boardings(spark, "", 5, run, source).count() == expected


def test_passengers_of_any_period(spark):
    rng, day = np.random.default_rng(5), dt.date(2026, 1, 1)
    rows = [(day + dt.timedelta(days=int(d)), f"p{p}") for d, p in zip(rng.integers(0, 60, 40_000), rng.integers(0, 15_000, 40_000))
            if not 20 <= d < 45]
    issued = spark.createDataFrame([*rows, (day + dt.timedelta(days=100), ""), (day + dt.timedelta(days=101), None)],
                                   "travel_date date, passenger_phone string")
    summaries = passengers.daily_passengers(issued).cache()
    found = {r.travel_date: r for r in passengers.active_passengers(summaries).collect()}
    assert set(found) == {d for d, _ in rows} | {day + dt.timedelta(days=n) for n in (100, 101)}
    for date, r in found.items():
        for name, days in (("passengers_1d", 1), ("passengers_7d", 7), ("passengers_30d", 30)):
            true = len({p for d, p in rows if dt.timedelta(0) <= date - d < dt.timedelta(days=days)})
            assert abs(r[name] - true) <= 0.05 * true
        assert r.tickets == sum(d == date for d, _ in rows) or date > day + dt.timedelta(days=99)
    total = passengers.passengers_between(summaries, "2026-01-05", "2026-02-20").first()
    inside = [p for d, p in rows if dt.date(2026, 1, 5) <= d <= dt.date(2026, 2, 20)]
    assert total.tickets == len(inside) and total.passengers == pytest.approx(len(set(inside)), rel=0.05)
    assert tuple(passengers.passengers_between(summaries, "2030-01-01", "2030-02-01").first()) == (0, 0)

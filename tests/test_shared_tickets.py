"""Alerts for tickets shown on two buses: the same as a plain search, whatever the order and size of the files."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from farebox.plans import streams
from helpers import table, ts

START = ts("2026-03-29 01:00:00")  # a night on which many clocks change


def made_up_scans(seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    # One ticket has a third of all scans.
    ids = [f"TKT{0 if x < 3 else x}" for x in rng.integers(0, 9, 300)]
    payloads = [t if i % 2 else f'{{"ticket_id": "{t}"}}' for i, t in enumerate(ids)]
    payloads[:6] = ["", "x", '{"ticket_id": ""}', '{"ticket_id": ""}', "{}", "tkt1"]
    return [dict(seq=i, scanned_at=START + dt.timedelta(minutes=int(rng.integers(0, 900)), seconds=int(rng.integers(0, 2)) * 30),
                 bus_number=f"b{rng.integers(0, 3)}", payload=p) for i, p in enumerate(payloads)]


def suspicious(scans: list[dict], minutes: int) -> set[int]:
    ids = [(p["payload"].split('"')[3] if '"' in p["payload"] else p["payload"]) if "TKT" in p["payload"] else None for p in scans]
    span = dt.timedelta(minutes=minutes)
    return {a["seq"] for a, i in zip(scans, ids) for b, j in zip(scans, ids)
            if i and i == j and a["bus_number"] != b["bus_number"] and dt.timedelta(0) <= a["scanned_at"] - b["scanned_at"] <= span}


@pytest.mark.parametrize("seed, minutes, files, per_batch", [(0, 10, 1, 1000), (1, 10, 4, 1), (2, 3, 3, 2)])
def test_alerts_do_not_depend_on_arrival(spark, scratch_dir, seed, minutes, files, per_batch):
    scans = made_up_scans(seed)
    order = np.random.default_rng(9).permutation(len(scans))
    source = f"{scratch_dir}/scans"
    for part in np.array_split(order, files):
        # Some scans are delivered again later.
        table(spark, "ticket_scans", [scans[i] for i in [*part, *order[:20]]]).coalesce(1).write.mode("append").parquet(source)
    rows = streams.stream_shared_ticket_alerts(spark, "", minutes, f"{scratch_dir}/run", source, per_batch).collect()
    assert sorted(r.seq for r in rows) == sorted(suspicious(scans, minutes)) != []
    for r in rows:
        pair = [s for s in scans if s["bus_number"] == r.other_bus and abs(r.scanned_at - s["scanned_at"]) <= dt.timedelta(minutes=minutes)]
        assert r.other_bus != r.bus_number and pair


def test_a_restart_neither_loses_nor_repeats_alerts(spark, scratch_dir):
    scans, source, run = made_up_scans(4), f"{scratch_dir}/scans", f"{scratch_dir}/run"
    for upto in (100, 200, 300):
        table(spark, "ticket_scans", scans[upto - 100:upto]).coalesce(1).write.mode("append").parquet(source)
        rows = streams.stream_shared_ticket_alerts(spark, "", 10, run, source).collect()
        assert sorted(r.seq for r in rows) == sorted(suspicious(scans[:upto], 10))

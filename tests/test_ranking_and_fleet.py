"""Whole-table numbering against pandas, the fleet snapshot tie rules, and the grid search for
the nearest bus against a brute-force scan."""

from __future__ import annotations

import math
import random

from helpers import as_dicts, table, ts
from pyspark.sql import functions as F

from farebox.functions.numbering import number_rows
from farebox.operators import fleet


def test_number_rows_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, id long").repartition(7)
    numbered = number_rows(df, [F.col("k").desc(), "id"], "pos", partitions=5)
    got = [(r["pos"], r["k"], r["id"]) for r in numbered.orderBy("pos").collect()]
    want = sorted(rows, key=lambda x: (-x[0], x[1]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == want


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, ["k"], "pos").count() == 0


def test_snapshot_takes_latest_then_smallest_position(spark):
    rows = [
        {"bus_number": "B1", "route": "r1", "status": "active", "lat": 2.0, "lng": 1.0, "reported_at": ts("2025-01-01 10:00:00")},
        {"bus_number": "B1", "route": "r2", "status": "active", "lat": 1.0, "lng": 5.0, "reported_at": ts("2025-01-01 10:00:00")},
        {"bus_number": "B1", "route": "r3", "status": "active", "lat": None, "lng": 0.0, "reported_at": ts("2025-01-01 10:00:00")},
        {"bus_number": "B1", "route": "r0", "status": "idle", "lat": 0.0, "lng": 0.0, "reported_at": ts("2025-01-01 09:00:00")},
        {"bus_number": "B2", "route": None, "status": "active", "lat": None, "lng": None, "reported_at": ts("2025-01-01 08:00:00")},
    ]
    snap = {r["bus_number"]: r for r in as_dicts(fleet.fleet_snapshot(table(spark, "vehicle_positions", rows)))}
    assert snap["B1"]["route"] == "r2"
    assert snap["B2"]["lat"] is None
    found = as_dicts(fleet.search_vehicles(fleet.fleet_snapshot(table(spark, "vehicle_positions", rows)), "R2"))
    assert [r["bus_number"] for r in found] == ["B1"]


def _brute(points, buses):
    out = {}
    for name, plat, plng in points:
        best = None
        for bus, blat, blng in buses:
            d = math.sqrt((plat - blat) ** 2 + (plng - blng) ** 2)
            if best is None or (d, bus) < (best[1], best[0]):
                best = (bus, d)
        out[name] = best
    return out


def test_nearest_vehicle_equals_brute_force(spark):
    rnd = random.Random(3)
    points = [(f"S{i}", 23 + rnd.random(), 80 + rnd.random()) for i in range(60)]
    buses = [(f"B{i:03d}", 23 + rnd.random() * 0.2, 80 + rnd.random() * 0.2) for i in range(40)]
    buses += [("B900", 0.0, 0.0), ("B901", 23.5, 80.5), ("B902", 23.5, 80.5)]   # far bus and an exact tie
    pdf = spark.createDataFrame(points, "stop string, lat double, lng double")
    vdf = spark.createDataFrame([(b, "r", "active", la, ln) for b, la, ln in buses],
                                "bus_number string, route string, status string, lat double, lng double")
    got = {r["stop"]: (r["bus_number"], r["distance"]) for r in fleet.nearest_vehicle(pdf, vdf, 0.01).collect()}
    want = _brute(points, buses)
    assert set(got) == set(want)
    for k, (bus, d) in want.items():
        assert got[k][0] == bus and math.isclose(got[k][1], d, rel_tol=1e-12)


def test_nearest_vehicle_without_vehicles(spark):
    pdf = spark.createDataFrame([("S", 1.0, 1.0)], "stop string, lat double, lng double")
    vdf = spark.createDataFrame([], "bus_number string, route string, status string, lat double, lng double")
    assert fleet.nearest_vehicle(pdf, vdf).count() == 0


def test_exact_percentile_matches_numpy(spark):
    import numpy as np

    from farebox.functions.numbering import exact_percentile

    rnd = random.Random(11)
    for n in (1, 2, 5, 8, 13, 400):
        vals = [rnd.randint(0, 100) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x long").repartition(4)
        for q in (0.0, 0.25, 0.75, 1.0):
            got = exact_percentile(df, "x", q).first()[0]
            assert math.isclose(got, float(np.percentile(vals, q * 100)), rel_tol=1e-12, abs_tol=1e-12)
    empty = spark.createDataFrame([(None,)], "x long")
    assert exact_percentile(empty, "x", 0.75).first()[0] is None


def test_number_rows_with_adaptive_partitions(spark):
    rows = [(i % 37, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, id long").repartition(5)
    got = [(r["pos"], r["k"], r["id"]) for r in number_rows(df, ["k", F.col("id").desc()], "pos").orderBy("pos").collect()]
    want = sorted(rows, key=lambda x: (x[0], -x[1]))
    assert [g[0] for g in got] == list(range(1, 2001)) and [(g[1], g[2]) for g in got] == want

"""Demand rules on hand-made ticket rows: null ends, NaN fares, zero passengers, self-loops,
tier boundaries, hour ties and the heatmap grid."""

from __future__ import annotations

import math

from helpers import as_dicts, tickets

from farebox.operators import demand


def test_od_matrix_nulls_nan_and_zero(spark):
    t = tickets(spark, [
        ("A", "B", "2025-01-01 08:00:00", 10, 5.0),
        ("A", "B", "2025-01-01 08:00:00", 10, 5.0),          # repeated row counts twice
        ("A", "B", None, None, float("nan")),               # NaN fare is null
        ("B", "A", "2025-01-01 09:00:00", 0, 3.0),           # zero passengers: no fare per passenger
        (None, "B", "2025-01-01 09:00:00", 7, 1.0),          # null origin: not a corridor
        ("A ", "B", "2025-01-01 09:00:00", 1, 1.0),          # padded name is another stop
    ])
    rows = {(r["from_stop"], r["to_stop"]): r for r in as_dicts(demand.od_matrix(t))}
    assert set(rows) == {("A", "B"), ("B", "A"), ("A ", "B")}
    assert rows[("A", "B")]["passenger_count"] == 20 and rows[("A", "B")]["fare"] == 10.0
    assert rows[("A", "B")]["avg_fare"] == 0.5
    assert rows[("B", "A")]["avg_fare"] is None
    net = as_dicts(demand.network_summary(t))[0]
    assert net["total_passengers"] == 28 and net["total_revenue"] == 15.0
    assert net["unique_corridors"] == 3
    assert math.isclose(net["avg_fare"], 15.0 / 5)


def test_all_null_measure_sums_to_zero(spark):
    t = tickets(spark, [("A", "B", None, None, None)])
    r = as_dicts(demand.od_matrix(t))[0]
    assert r["passenger_count"] == 0 and r["fare"] == 0.0 and r["avg_fare"] is None


def test_demand_tier_boundaries(spark):
    t = tickets(spark, [("A", "B", None, 1000, 1.0), ("A", "C", None, 1001, 1.0),
                        ("A", "D", None, 500, 1.0), ("A", "E", None, 501, 1.0)])
    tiers = {r["to_stop"]: r["demand_tier"] for r in as_dicts(demand.corridor_demand_tiers(t))}
    assert tiers == {"B": "Medium", "C": "High Demand", "D": "Low", "E": "Medium"}


def test_self_loop_counts_twice_in_demand_once_in_peak_hour(spark):
    t = tickets(spark, [("A", "A", "2025-01-01 07:00:00", 5, 1.0),
                        ("A", "B", "2025-01-01 09:00:00", 6, 1.0),
                        ("B", None, "2025-01-01 10:00:00", 4, 1.0)])
    d = {r["stop"]: r for r in as_dicts(demand.stop_demand(t))}
    assert d["A"]["boarding"] == 11 and d["A"]["alighting"] == 5 and d["A"]["total_demand"] == 16
    assert d["B"]["boarding"] == 4 and d["B"]["alighting"] == 6
    peak = {r["stop"]: r for r in as_dicts(demand.stop_peak_hour(t))}
    assert peak["A"]["peak_hour"] == 9 and peak["A"]["peak_passengers"] == 6


def test_peak_hour_default_and_ties(spark):
    t = tickets(spark, [("A", "B", "2025-01-01 17:00:00", 5, 1.0), ("A", "B", "2025-01-02 06:00:00", 5, 1.0),
                        ("C", "D", None, 3, 1.0)])
    peak = {r["stop"]: r for r in as_dicts(demand.stop_peak_hour(t))}
    assert peak["A"]["peak_hour"] == 6
    assert peak["C"]["peak_hour"] == 8 and peak["C"]["peak_passengers"] is None
    hours = as_dicts(demand.peak_hours(t, 5), ["rank"])
    assert [h["hour"] for h in hours] == [6, 17]


def test_heatmap_is_dense_with_fewer_stops(spark):
    t = tickets(spark, [("B", "A", None, 2, 1.0), ("A", "A", None, 3, 1.0), ("C", None, None, 9, 1.0)])
    grid = as_dicts(demand.od_heatmap(t, 20), ["row_index", "col_index"])
    assert len(grid) == 9
    cell = {(g["from_stop"], g["to_stop"]): g["passenger_count"] for g in grid}
    assert cell[("A", "A")] == 3 and cell[("B", "A")] == 2 and cell[("A", "B")] == 0
    assert grid[0]["from_stop"] == "A" and grid[-1]["to_stop"] == "C"


def test_time_range_bounds_are_inclusive(spark):
    t = tickets(spark, [("A", "B", "2025-01-01 00:00:00", 1, 1.0), ("A", "B", "2025-01-02 00:00:00", 1, 1.0),
                        ("A", "B", None, 1, 1.0)])
    assert demand.filter_time_range(t, "2025-01-01 00:00:00", "2025-01-02 00:00:00").count() == 2
    assert demand.filter_time_range(t, None, None).count() == 3
    assert demand.filter_time_range(t, "2025-01-01 00:00:01", None).count() == 1


def test_demand_laws_at_scale(spark, sf001):
    from farebox.sources.tables import read_table
    from pyspark.sql import functions as F

    t = read_table(spark, sf001, "tickets")
    sd = demand.stop_demand(t).agg(F.sum("boarding"), F.sum("alighting")).first()
    with_origin = t.where(F.col("from_stop").isNotNull()).agg(F.sum("passenger_count")).first()[0]
    with_dest = t.where(F.col("to_stop").isNotNull()).agg(F.sum("passenger_count")).first()[0]
    assert sd[0] == with_origin and sd[1] == with_dest
    hourly = demand.hourly_demand(t).agg(F.sum("passenger_count")).first()[0]
    assert hourly == t.where(F.col("time").isNotNull()).agg(F.sum("passenger_count")).first()[0]
    a = sorted(map(tuple, demand.od_matrix(t).collect()))
    b = sorted(map(tuple, demand.od_matrix(t.repartition(13)).collect()))
    assert a == b

"""Route merges: near stops and matchings against plain searches, and what a merge of made-up routes is worth."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from farebox.functions.matching import heavy_matching
from farebox.operators import merges
from helpers import table, tickets


@pytest.mark.parametrize("seed", range(4))
def test_matching_is_worth_at_least_half_of_the_best(spark, seed):
    rng = np.random.default_rng(seed)
    edges = [(u, v, int(rng.integers(-1, 6))) for u, v in combinations(range(8), 2) if rng.random() < 0.5]
    taken = heavy_matching(spark.createDataFrame([*edges, (3, 3, 99)], "u long, v long, weight long")).collect()
    nodes = [n for e in taken for n in (e.u, e.v)]
    assert len(nodes) == len({*nodes}) and {tuple(e) for e in taken} <= {e for e in edges if e[2] > 0}

    def best(left, used=frozenset()):
        return max([0, *(w + best(left[i + 1:], used | {u, v}) for i, (u, v, w) in enumerate(left) if not {u, v} & used)])

    assert 2 * sum(e.weight for e in taken) >= best([e for e in edges if e[2] > 0])


@pytest.mark.parametrize("lat", [0.0, 17.4, -60.0])
def test_near_stops_are_those_of_a_plain_search(spark, lat):
    rng = np.random.default_rng(1)
    places = {f"s{i}": (lat + float(rng.normal(0, .02)), 78.0 + float(rng.normal(0, .02))) for i in range(150)}
    stops = table(spark, "stops", [dict(name=n, lat=y, lng=x) for n, (y, x) in places.items()] + [dict(name="unplaced")])
    names = spark.createDataFrame([("unplaced",), ("s1",)], "stop string")
    found = {(r.stop, r.other): r.km for r in merges.near_stops(stops, names, 1.0).collect()}

    def km(a, b):
        north, east = a[0] - b[0], (a[1] - b[1]) * math.cos(math.radians((a[0] + b[0]) / 2))
        return math.hypot(north, east) * merges.KM_PER_DEGREE

    expected = {(a, b): km(places[a], places[b]) for a in places for b in places if a != b and km(places[a], places[b]) <= 1}
    assert found == pytest.approx({**expected, ("unplaced", "unplaced"): 0.0, ("s1", "s1"): 0.0}) and len(expected) > 50


def test_a_merge_saves_the_dropped_route_and_loses_who_must_walk(spark):
    stops = table(spark, "stops", [dict(name=n, lat=17.0, lng=78.0 + x) for n, x in (("A", 0.0), ("A2", 0.005), ("B", 1.0), ("C", 2.0))])
    routes = table(spark, "routes", [dict(route_code=r, from_stop=a, to_stop=b, distance_km=10.0, status=s) for r, a, b, s in (
        ("r1", "A", "B", "active"), ("r2", "A2", "B", "active"), ("r3", "A", "C", "active"), ("r4", "A", "B", "suspended"))])
    trips = table(spark, "trips", [dict(trip_id=i, bus_number="b", route_code=f"r{i % 4 + 1}", status="completed") for i in range(40)])
    sold = tickets(spark, [("A", "B", None, 100, 900.0), ("A2", "B", None, 50, 500.0), ("A", "C", None, 450, 9000.0)])
    loads = merges.route_loads(sold, trips, routes, table(spark, "buses", []))
    assert {r.route_code: (r.seats, r.cost, r.passengers) for r in loads.collect()} == {
        "r1": (500, 5800.0, 100.0), "r2": (500, 5800.0, 50.0), "r3": (500, 5800.0, 450.0)}
    [merge] = merges.suggest_merges(loads, stops).collect()
    walk = 0.005 * math.cos(math.radians(17.0)) * merges.KM_PER_DEGREE
    assert (merge.route_kept, merge.route_dropped) == ("r1", "r2") and merge.walk_km == pytest.approx(walk)
    assert merge.revenue_gain == pytest.approx(5800 - 500 * 0.2 * walk) == merge.loss_reduction
    assert merge.projected_passengers == round(100 + 50 * (1 - 0.2 * walk))


def test_no_route_is_in_two_suggestions(spark, sf001):
    from farebox.plans.trips import route_merge_suggestions

    rows = route_merge_suggestions(spark, sf001).collect()
    named = [code for row in rows for code in (row.route_kept, row.route_dropped)]
    assert rows and len(named) == len({*named}) and all(row.revenue_gain > 0 for row in rows)

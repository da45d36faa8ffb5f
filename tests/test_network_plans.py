"""Journeys, fare plans and demand breaks against plain searches on made-up tables."""

from __future__ import annotations

import datetime as dt
import heapq

import numpy as np
import pytest

from farebox.operators import breaks, fares, journeys
from helpers import table, tickets


def shortest(rides: dict[str, list[tuple[str, int]]], start: str, change: int) -> dict[str, tuple[int, int]]:
    """Dijkstra's search: minutes and changes to every stop."""
    done, queue = {}, [(-change, -1, start)]
    while queue:
        minutes, changes, stop = heapq.heappop(queue)
        if stop not in done:
            done[stop] = (minutes, changes)
            for to, ride in rides.get(stop, []):
                heapq.heappush(queue, (minutes + ride + change, changes + 1, to))
    return done


@pytest.mark.parametrize("seed, change", [(0, 10), (1, 0), (2, 25)])
def test_journeys_are_the_quickest(spark, seed, change):
    rng = np.random.default_rng(seed)
    stops = [f"s{i}" for i in range(14)]
    routes = [dict(route_code=f"r{i}", name="", from_stop=stops[rng.integers(12)], to_stop=stops[rng.integers(12)],
                   duration_min=[None, 0, -3, 45, 5, 10, 20, 35][rng.integers(8)], status="active") for i in range(26)]
    routes += [dict(route_code="x", from_stop="s0", to_stop="s13", duration_min=1, status="suspended"),
               dict(route_code="y", from_stop=None, to_stop="s13", duration_min=1, status="active")]
    rides: dict = {}
    for r in routes:
        if r["status"] == "active" and r["from_stop"]:
            d = r["duration_min"]
            rides.setdefault(r["from_stop"], []).append((r["to_stop"], d if d and d > 0 else 45))
    sold = [(a, b, None, 2, 1.0) for a in stops for b in stops] + [("s0", "s1", None, None, 1.0), ("s0", None, None, 9, 1.0), ("?", "?", None, None, 1.0)]
    plan = journeys.plan_journeys(tickets(spark, sold), table(spark, "routes", routes), change)
    rows = plan.collect()
    assert len(rows) == len(stops) ** 2 + 1
    for r in rows:
        if r.from_stop == r.to_stop:
            assert (r.minutes, r.changes, r.stops) == (0, 0, [r.from_stop])
            continue
        assert (r.minutes, r.changes) == shortest(rides, r.from_stop, change).get(r.to_stop, (None, None))
        if r.stops:
            legs = [min(d for to, d in rides[a] if to == b) for a, b in zip(r.stops, r.stops[1:])]
            assert [r.stops[0], r.stops[-1]] == [r.from_stop, r.to_stop]
            assert (sum(legs) + change * (len(legs) - 1), len(legs) - 1) == (r.minutes, r.changes)
    missing = [r for r in rows if r.minutes is None]
    assert journeys.passengers_without_journey(plan).first() == (len(missing), 2 * len(missing)) and missing


def best_revenue(corridors: list[tuple[int, float]], loss: float) -> float:
    """The highest revenue of any plan, by trying all numbers of lost passengers corridor by corridor."""
    most = {0: 0.0}  # passengers times percent -> revenue
    for passengers, revenue in corridors:
        new: dict = {}
        for spent, so_far in most.items():
            for x in range(-50, 51):
                key, value = spent + passengers * x, so_far + revenue * (1 - x / 200) * (1 + x / 100)
                if value > new.get(key, -1):
                    new[key] = value
        most = new
    return max(v for spent, v in most.items() if spent <= 2 * loss * sum(p for p, _ in corridors))


@pytest.mark.parametrize("loss", [0, 5, 40])
def test_fare_plan_earns_the_most_within_the_limit(spark, loss):
    corridors = [(10, 100.0), (10, 100.0), (10, 100.0), (3, 90.0), (25, 60.0), (7, 7.0)]
    sold = [(f"a{i}", "b", None, p, r) for i, (p, r) in enumerate(corridors)]
    sold += [("a0", "b", None, None, float("nan")), ("free", "b", None, 5, 0.0), ("none", "b", None, -5, 9.0), (None, "b", None, 5, 9.0)]
    plan = fares.plan_fares(tickets(spark, sold), loss)
    rows = plan.collect()
    assert sorted((r.passengers, r.revenue) for r in rows) == sorted(corridors)
    assert all(-50 <= r.fare_change_pct <= 50 for r in rows)
    total = fares.plan_totals(plan).first()
    assert total.passengers_after >= total.passengers * (1 - loss / 100)
    assert total.revenue_after >= best_revenue(corridors, loss) - 0.01 * max(r for _, r in corridors)
    for r in rows:
        x = r.fare_change_pct
        assert (r.passengers_after, r.revenue_after) == pytest.approx((r.passengers * (1 - x / 200), r.revenue * (1 - x / 200) * (1 + x / 100)))


START = dt.date(2025, 3, 1)


def demand_rows(name: str, series: list[int]) -> list:
    return [(name, "z", f"{START + dt.timedelta(days=i)} 08:00:00", int(v), 1.0) for i, v in enumerate(series) if v]


def test_breaks_are_those_of_a_plain_search(spark):
    rng, days, least = np.random.default_rng(3), 90, 10
    series = {"step": [20] * 40 + [50] * 50, "sparse": list(rng.integers(0, 40, days) * (rng.random(days) < 0.1)),
              "noise": list(rng.integers(0, 9, days)), "flat": [7] * days, "late": [0] * 85 + [9] * 5, "early": [9] + [0] * 89,
              "refunds": list(rng.integers(-30, 31, days) * (rng.random(days) < 0.08))}
    rows = [r for name, s in series.items() for r in demand_rows(name, s)]
    found = {r.from_stop: r for r in breaks.corridor_demand_breaks(tickets(spark, rows + [("zero", "z", f"{START} 01:00:00", None, 1.0)]), least).collect()}
    assert set(found) == {*series, "zero"}
    assert found["flat"][2:] == found["zero"][2:] == (None,) * 4
    assert found["step"].break_date == START + dt.timedelta(days=40) and found["step"].explained_pct == pytest.approx(100)
    for name in set(series) - {"flat"}:
        x = np.array(series[name], float)
        explained = {k: 100 * (1 - (x[:k].var() * k + x[k:].var() * (days - k)) / (x.var() * days)) for k in range(least, days - least + 1)}
        k = (found[name].break_date - START).days
        assert found[name].explained_pct == pytest.approx(explained[k]) == pytest.approx(max(explained.values()))
        assert (found[name].before_avg, found[name].after_avg) == pytest.approx((x[:k].mean(), x[k:].mean()))


def test_a_short_history_has_no_breaks(spark):
    rows = breaks.corridor_demand_breaks(tickets(spark, demand_rows("a", [1] * 20 + [9] * 35))).collect()
    assert [tuple(r)[2:] for r in rows] == [(None,) * 4]

"""Profit thresholds, half-even margins, loss ordering and the recommendation clamps."""

from __future__ import annotations

from helpers import as_dicts, tickets

from farebox.functions.columns import round_half_even
from farebox.operators import profit, recommend


def test_round_half_even_matches_rint(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[:3] == [0.12, 0.14, 2.5] and got[4] is None


def test_loss_actions_and_order(spark):
    t = tickets(spark, [("A", "B", None, 1, 10.0), ("A", "C", None, 1, 100.0), ("A", "D", None, 1, 1000.0)])
    routes = profit.route_profitability(t)
    rows = {r["to_stop"]: r for r in as_dicts(routes)}
    for r in rows.values():
        if r["profit"] < 0:
            m = abs(r["profit_margin"])
            expected = "Discontinue" if m > 50 else "Optimize" if m > 25 else "Monitor"
            assert r["loss_action"] == expected
        else:
            assert r["loss_action"] is None
    mild = [r["to_stop"] for r in as_dicts(profit.loss_making_routes(routes, 15), ["rank"])]
    worst = [r["to_stop"] for r in as_dicts(profit.loss_making_routes(routes, 15, worst_first=True), ["rank"])]
    assert mild == list(reversed(worst))


def test_zero_revenue_margin_is_null(spark):
    t = tickets(spark, [("A", "B", None, 3, 0.0), ("A", "C", None, 3, 10.0)])
    rows = {r["to_stop"]: r for r in as_dicts(profit.route_profitability(t))}
    assert rows["B"]["profit_margin"] is None and rows["B"]["loss_action"] == "Monitor"


def test_fare_increase_is_clamped(spark):
    econ = spark.createDataFrame([
        ("A", "B", "A → B", 10, 1.0, 10.0, 100.0, 1.0, 30.0),     # 20 - 30 -> clamp to 5
        ("A", "C", "A → C", 10, 1.0, 10.0, 100.0, 1.0, 10.0),     # 20 - 10 = 10
        ("A", "D", "A → D", 10, 1.0, 10.0, 100.0, 1.0, -40.0),    # 20 + 40 -> clamp to 15
        ("A", "E", "A → E", 10, 1.0, 10.0, 100.0, 1.0, None),     # null margin -> 5
        ("Z", "Z", "Z → Z", 10, 9.0, 10.0, 100.0, 90.0, 0.0),     # above the mean: no pick
    ], "from_stop string, to_stop string, route_name string, total_passengers long, revenue_per_passenger double, "
       "avg_fare double, total_revenue double, avg_passengers double, profit_margin double")
    recs = {r["to_stop"]: r for r in as_dicts(recommend.recommend_fare(econ, None))}
    assert {k: v["change_pct"] for k, v in recs.items()} == {"B": 5.0, "C": 10.0, "D": 15.0, "E": 5.0}
    assert recs["D"]["priority"] == "high" and recs["C"]["priority"] == "medium"
    assert recs["C"]["expected_profit_impact"] == 100.0 * 10.0 / 200.0


def test_frequency_rule_limits_before_its_last_filter(spark):
    # Nine low routes and three high ones: the 75th percentile lies between them.
    rows = [("A", "B", 100, 10.0), ("A", "C", 100, 10.0), ("A", "D", 100, 50.0)] + \
        [("B", f"S{i}", 1, 1.0) for i in range(9)]
    econ = spark.createDataFrame(
        [(f, t, f"{f} → {t}", p, a, 1.0) for f, t, p, a in rows],
        "from_stop string, to_stop string, route_name string, total_passengers long, avg_passengers double, total_revenue double")
    # The first two candidates by name fail the load filter; the third would pass but is not taken.
    assert recommend.recommend_frequency(econ, 2).count() == 0
    assert [r["to_stop"] for r in as_dicts(recommend.recommend_frequency(econ, 3))] == ["D"]


def test_capacity_rule_threshold(spark):
    econ = spark.createDataFrame([("A", "B", "A → B", 25.0, 100.0, 600.0), ("A", "C", "A → C", 24.9, 100.0, 600.0)],
                                 "from_stop string, to_stop string, route_name string, avg_passengers double, "
                                 "total_revenue double, estimated_cost double")
    got = as_dicts(recommend.recommend_capacity(econ, 2))
    assert [r["to_stop"] for r in got] == ["C"] and got[0]["expected_profit_impact"] == 54000.0


def test_profit_identities_at_scale(spark, sf001):
    from pyspark.sql import functions as F

    from farebox.operators import demand
    from farebox.sources.tables import read_table

    t = read_table(spark, sf001, "tickets")
    routes = profit.route_profitability(t)
    bad = routes.where(F.abs(F.col("profit") - (F.col("total_revenue") - F.col("estimated_cost"))) > 1e-6).count()
    assert bad == 0
    summary = profit.profitability_summary(routes).first()
    revenue = demand.od_matrix(t).agg(F.sum("fare")).first()[0]
    assert abs(summary["total_revenue"] - revenue) < 1e-6
    assert abs(summary["net_profit"] - (summary["total_revenue"] - summary["total_cost"])) < 1e-3
    per_pax = profit.route_profitability_per_passenger(t).first()
    assert abs(per_pax["network_revenue"] - revenue) < 1e-6
    assert abs(per_pax["network_profit"] - (per_pax["network_revenue"] - per_pax["network_cost"])) < 1e-6
    econ = profit.route_economics(t)
    assert econ.where(F.abs(F.col("profit") - (F.col("total_revenue") - F.col("estimated_cost"))) > 1e-6).count() == 0


def test_consistent_baseline_makes_no_change_flat(spark, sf001):
    from farebox.operators import scenarios
    from farebox.sources.tables import read_table

    t = read_table(spark, sf001, "tickets")
    grid = scenarios.scenario_grid(spark)
    default = {r["scenario_id"]: r for r in scenarios.scenario_projection(t, grid).collect()}
    flat = {r["scenario_id"]: r for r in scenarios.scenario_projection(t, grid, consistent_baseline=True).collect()}
    no_change = 2 * 5 + 1            # fare step 0 and frequency step 0
    assert default[no_change]["revenue_change_pct"] != 0
    assert abs(flat[no_change]["revenue_change_pct"]) < 1e-9 and flat[no_change]["roi"] == 0.0
    assert all(flat[k]["revenue_after"] == default[k]["revenue_after"] for k in default)

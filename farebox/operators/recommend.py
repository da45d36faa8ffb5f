"""Rule-based service recommendations over the route economics table.

Three rules, each a filter over routes plus a short, ordered pick:

* fare: routes whose revenue per passenger is below the mean over routes get a fare increase of
  ``clamp(20 - margin, 5, 15)`` percent;
* frequency: routes above the 75th percentile of passengers (exact, linear interpolation, from
  routes numbered across partitions) get 25 % more trips, kept only when their mean load is above
  40 - the pick happens before that last filter;
* capacity: routes with a mean load below 25 move from 50 to 35 seats.

Picks take the first ``n`` routes in ``(from_stop, to_stop)`` order; ``n=None`` keeps all. The
route-level thresholds (mean, percentile) are scalar subqueries over the routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.config import RecommendationRules
from farebox.functions.numbering import exact_percentile, top_ranked

RULES = RecommendationRules()
_K = ["from_stop", "to_stop"]


def _pick(df: DataFrame, n: int | None) -> DataFrame:
    return top_ranked(df, _K, n)


def recommend_fare(econ: DataFrame, n: int | None = RULES.fare_n,
                   rules: RecommendationRules = RULES) -> DataFrame:
    """Fare-increase picks: first ``n`` routes by name whose revenue per passenger is below the
    mean over routes."""
    mean_rpp = econ.agg(F.avg("revenue_per_passenger")).scalar()
    cand = econ.where(F.col("revenue_per_passenger") < mean_rpp)
    inc = F.least(F.lit(rules.fare_max_increase),
                  F.greatest(F.lit(rules.fare_min_increase),
                             F.lit(rules.fare_target_margin) - F.col("profit_margin")))
    picked = _pick(cand, n).withColumn("change_pct", inc)
    return picked.select(
        "rank", "from_stop", "to_stop", "route_name",
        F.when(F.col("profit_margin") < 0, F.lit("high")).otherwise(F.lit("medium")).alias("priority"),
        "profit_margin", "change_pct",
        (F.col("avg_fare") * (F.lit(1.0) + F.col("change_pct") / F.lit(100.0))).alias("new_fare"),
        (F.col("change_pct") / F.lit(2.0)).alias("revenue_change_pct"),
        (-F.col("change_pct") / F.lit(2.0)).alias("passenger_change_pct"),
        (F.col("total_revenue") * F.col("change_pct") / F.lit(200.0)).alias("expected_profit_impact"),
        F.lit(rules.fare_confidence).alias("confidence"),
        "avg_fare", "total_revenue")


def recommend_frequency(econ: DataFrame, n: int | None = RULES.frequency_n,
                        rules: RecommendationRules = RULES) -> DataFrame:
    """Frequency picks: first ``n`` routes by name above the passenger percentile, then kept
    only with a high mean load."""
    p75 = exact_percentile(econ, "total_passengers", rules.frequency_percentile).scalar()
    cand = econ.where(F.col("total_passengers") > p75)
    picked = _pick(cand, n).where(F.col("avg_passengers") > F.lit(rules.frequency_min_avg_passengers))
    kept = picked.withColumn("rank", F.row_number().over(Window.orderBy("rank")).cast("long"))
    gain = rules.frequency_demand_gain
    return kept.select(
        "rank", "from_stop", "to_stop", "route_name", F.lit("high").alias("priority"),
        "total_passengers", "avg_passengers",
        F.lit(rules.frequency_increase).alias("change_pct"),
        F.lit(gain).alias("passenger_change_pct"),
        F.lit(gain).alias("revenue_change_pct"),
        (F.col("total_passengers") / F.col("avg_passengers") * F.lit(rules.frequency_increase / 100.0))
        .cast("long").alias("additional_trips"),
        (F.col("total_revenue") * F.lit(gain / 100.0)).alias("expected_profit_impact"),
        F.lit(rules.frequency_confidence).alias("confidence"),
        "total_revenue")


def recommend_capacity(econ: DataFrame, n: int | None = RULES.capacity_n,
                       rules: RecommendationRules = RULES) -> DataFrame:
    """Smaller-bus picks: first ``n`` routes by name with a low mean load."""
    cand = econ.where(F.col("avg_passengers") < F.lit(rules.capacity_max_avg_passengers))
    seats = float(rules.capacity_current_seats)
    return _pick(cand, n).select(
        "rank", "from_stop", "to_stop", "route_name", F.lit("medium").alias("priority"),
        "avg_passengers",
        (F.col("avg_passengers") / F.lit(seats) * F.lit(100.0)).alias("utilization_pct"),
        F.try_divide(F.lit(rules.capacity_margin_factor) * F.col("total_revenue"),
                     F.col("estimated_cost")).alias("margin_improvement_pct"),
        F.lit(rules.capacity_profit_impact).alias("expected_profit_impact"),
        F.lit(rules.capacity_confidence).alias("confidence"),
        "total_revenue")


def _fmt(x, digits=1):
    return F.format_string(f"%.{digits}f", F.round(x, digits))


def recommendations(econ: DataFrame, rules: RecommendationRules = RULES,
                    fare_n: int | None = RULES.fare_n, frequency_n: int | None = RULES.frequency_n,
                    capacity_n: int | None = RULES.capacity_n) -> DataFrame:
    """All rule outputs in one table: fare, then frequency, then capacity rows, stably sorted so
    that high priority comes first, and numbered."""
    fare = recommend_fare(econ, fare_n, rules).select(
        F.lit("fare_adjustment").alias("rule"), F.lit(0).alias("rule_order"), "rank", "priority",
        "from_stop", "to_stop", "route_name", F.lit("increase_fare").alias("action"),
        "change_pct", "expected_profit_impact", "confidence",
        F.array(
            F.concat(F.lit("Revenue per passenger is below the network mean; current margin "),
                     F.coalesce(_fmt(F.col("profit_margin")), F.lit("n/a")), F.lit("%")),
            F.concat(F.lit("A "), _fmt(F.col("change_pct")), F.lit("% fare increase brings the fare to "),
                     F.coalesce(_fmt(F.col("new_fare"), 2), F.lit("n/a"))),
            F.concat(F.lit("Expected demand change "), _fmt(F.col("passenger_change_pct")), F.lit("%")),
        ).alias("reasoning"))
    freq = recommend_frequency(econ, frequency_n, rules).select(
        F.lit("frequency_adjustment").alias("rule"), F.lit(1).alias("rule_order"), "rank", "priority",
        "from_stop", "to_stop", "route_name", F.lit("increase_frequency").alias("action"),
        "change_pct", "expected_profit_impact", "confidence",
        F.array(
            F.concat(F.lit("Passenger total "), F.col("total_passengers").cast("string"),
                     F.lit(" is in the top quarter of routes")),
            F.concat(F.lit("Mean load of "), _fmt(F.col("avg_passengers")),
                     F.lit(" passengers per trip is high")),
            F.concat(F.lit("Adds "), F.col("additional_trips").cast("string"), F.lit(" trips")),
        ).alias("reasoning"))
    cap = recommend_capacity(econ, capacity_n, rules).select(
        F.lit("capacity_adjustment").alias("rule"), F.lit(2).alias("rule_order"), "rank", "priority",
        "from_stop", "to_stop", "route_name", F.lit("reduce_bus_size").alias("action"),
        F.lit(None).cast("double").alias("change_pct"), "expected_profit_impact", "confidence",
        F.array(
            F.concat(F.lit("Mean load of "), _fmt(F.col("avg_passengers")),
                     F.lit(" passengers per trip is low")),
            F.concat(F.lit("Seat utilisation is "), _fmt(F.col("utilization_pct")), F.lit("%")),
            F.lit(f"Moving from {rules.capacity_current_seats} to {rules.capacity_new_seats} seats cuts running cost"),
        ).alias("reasoning"))
    allrecs = fare.unionByName(freq).unionByName(cap)
    prio = F.when(F.col("priority") == "high", F.lit(0)).otherwise(F.lit(1))
    # At most fare_n + frequency_n + capacity_n rows reach this window.
    numbered = allrecs.withColumn("position", F.row_number().over(
        Window.orderBy(prio, F.col("rule_order"), F.col("rank"))).cast("long"))
    return numbered.select("position", "rule", "priority", "from_stop", "to_stop", "route_name",
                           "action", "change_pct", "expected_profit_impact", "confidence",
                           "reasoning")


def recommendation_summary(econ: DataFrame, recs: DataFrame) -> DataFrame:
    """Counts of recommendations, routes analysed, mean margin, revenue, and the optimisation
    potential (the fare rule's impacts only, truncated)."""
    rec_stats = recs.agg(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("priority") == "high").alias("high"),
        F.coalesce(F.sum(F.when(F.col("rule") == "fare_adjustment", F.col("expected_profit_impact"))),
                   F.lit(0.0)).alias("potential")).alias("r")).scalar()
    return econ.agg(
        F.count(F.lit(1)).alias("total_routes_analyzed"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
    ).withColumn("_r", rec_stats).select(
        F.col("_r.n").cast("long").alias("total_recommendations"),
        F.col("_r.high").cast("long").alias("high_priority_count"),
        F.col("total_routes_analyzed").cast("long"),
        "avg_profit_margin", "total_revenue",
        F.col("_r.potential").cast("long").alias("optimization_potential"))

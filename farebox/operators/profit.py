"""Route profit under three cost models, and the bookable fare table.

* Revenue-based model (``route_profitability``): distance is the route's revenue divided by the
  network mean fare times 15 km; cost is 8 per km plus 500 per route.
* Per-passenger model (``route_profitability_per_passenger``): cost is 15 per passenger.
* Mean-fare model (``route_economics``): distance is the route's mean fare / 2.5; cost is 8 per
  km plus 500. It feeds the recommendation rules.

Network scalars (the mean fare, totals over routes) are scalar subqueries: Spark runs them once
and inlines the value, so no join or cross product is planned for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import FareSlabs, MeanFareCostModel, PassengerCostModel, RevenueCostModel
from farebox.functions.columns import round_half_even, route_name
from farebox.functions.numbering import top_ranked
from farebox.operators.demand import corridor_totals, corridors, ticket_measures


def network_mean_fare(tickets: DataFrame):
    """Scalar column: mean of all non-null fares over all rows (rows with null stops too). A
    one-column scan with a global partial aggregate: no shuffle of rows."""
    return ticket_measures(tickets).agg(F.avg("fare").alias("m")).scalar()


def route_profitability(tickets: DataFrame, model: RevenueCostModel = RevenueCostModel()) -> DataFrame:
    """Per corridor: revenue, distance and cost under the revenue-based model, profit, margin
    rounded half-even to 2 decimals, and an action for loss-making corridors."""
    m = network_mean_fare(tickets)
    routes = corridors(tickets).select("from_stop", "to_stop", F.col("pax").alias("passenger_count"),
                                       F.col("fare_sum").alias("total_revenue"))
    r = F.col("total_revenue")
    dist = F.try_divide(r, m) * F.lit(model.km_per_mean_fare)
    out = (routes.withColumn("estimated_distance", dist)
           .withColumn("estimated_cost", F.col("estimated_distance") * F.lit(model.per_km) + F.lit(model.fixed))
           .withColumn("profit", r - F.col("estimated_cost"))
           .withColumn("profit_margin",
                       round_half_even(F.try_divide(F.col("profit"), r) * F.lit(100.0), 2)))
    margin = F.abs(F.col("profit_margin"))
    action = F.when(F.col("profit") < 0,
                    F.when(margin > 50, F.lit("Discontinue"))
                    .when(margin > 25, F.lit("Optimize"))
                    .otherwise(F.lit("Monitor")))
    return out.select("from_stop", "to_stop", route_name().alias("route_name"), "passenger_count",
                      "total_revenue", "estimated_distance", "estimated_cost", "profit",
                      "profit_margin", action.alias("loss_action"))


def profitability_summary(routes: DataFrame) -> DataFrame:
    """Network revenue, cost and profit over the routes of ``route_profitability``."""
    return routes.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("estimated_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("net_profit"),
        F.count_if(F.col("profit") > 0).cast("long").alias("profitable_count"),
        F.count_if(F.col("profit") < 0).cast("long").alias("loss_making_count"),
        F.avg("profit_margin").alias("avg_profit_margin"),
    ).withColumn("is_profitable", F.col("net_profit") > 0)


def profitable_routes(routes: DataFrame, n: int | None = 15) -> DataFrame:
    """Profitable corridors, highest profit first, ranked."""
    ranked = top_ranked(routes.where(F.col("profit") > 0),
                        [F.col("profit").desc(), "from_stop", "to_stop"], n)
    return ranked.select("rank", "from_stop", "to_stop", "route_name", "total_revenue",
                         "estimated_cost", "profit", "profit_margin")


def loss_making_routes(routes: DataFrame, n: int | None = 15, worst_first: bool = False) -> DataFrame:
    """Loss-making routes; by default ordered by profit descending, i.e. the mildest losses
    first, which is how the loss list is reported. ``worst_first`` flips the order."""
    profit = F.col("profit").asc() if worst_first else F.col("profit").desc()
    ranked = top_ranked(routes.where(F.col("profit") < 0), [profit, "from_stop", "to_stop"], n)
    return ranked.select("rank", "from_stop", "to_stop", "route_name", "total_revenue",
                         "estimated_cost", "profit", "profit_margin", "loss_action")


def route_profitability_per_passenger(tickets: DataFrame,
                                      model: PassengerCostModel = PassengerCostModel()) -> DataFrame:
    """Per corridor: fare sum, cost per passenger, profit and margin, with network totals on
    every row."""
    routes = (corridors(tickets)
              .select("from_stop", "to_stop", F.col("fare_sum").alias("fare"),
                      F.col("pax").alias("passenger_count"))
              .withColumn("cost", F.col("passenger_count").cast("double") * F.lit(model.per_passenger))
              .withColumn("profit", F.col("fare") - F.col("cost"))
              .withColumn("margin", round_half_even(
                  F.try_divide(F.col("profit"), F.col("fare")) * F.lit(100.0), 2)))
    # Network totals over routes equal totals over the rows with both ends, so they come from a
    # global aggregate of the ticket table (no second shuffle by corridor).
    keyed = ticket_measures(tickets).where(F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull())
    revenue = F.coalesce(F.sum("fare"), F.lit(0.0))
    cost = F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("double") * F.lit(model.per_passenger)
    totals = keyed.agg(F.struct(revenue.alias("revenue"), cost.alias("cost"),
                                (revenue - cost).alias("profit")).alias("t")).scalar()
    return (routes.withColumn("_t", totals)
            .select("from_stop", "to_stop", "fare", "passenger_count", "cost", "profit", "margin",
                    F.col("_t.revenue").alias("network_revenue"),
                    F.col("_t.cost").alias("network_cost"),
                    F.col("_t.profit").alias("network_profit")))


def route_economics(tickets: DataFrame, model: MeanFareCostModel = MeanFareCostModel()) -> DataFrame:
    """Per corridor statistics with the mean-fare cost model and an unrounded margin."""
    r = F.col("total_revenue")
    return (corridors(tickets)
            .select("from_stop", "to_stop", route_name().alias("route_name"),
                    F.col("pax").alias("total_passengers"),
                    F.col("pax_mean").alias("avg_passengers"),
                    F.col("pax_std").alias("std_passengers"),
                    F.col("fare_sum").alias("total_revenue"),
                    F.col("fare_mean").alias("avg_fare"))
            .withColumn("revenue_per_passenger", F.try_divide(r, F.col("total_passengers")))
            .withColumn("estimated_distance", F.col("avg_fare") / F.lit(model.fare_per_km))
            .withColumn("estimated_cost",
                        F.col("estimated_distance") * F.lit(model.per_km) + F.lit(model.fixed))
            .withColumn("profit", r - F.col("estimated_cost"))
            .withColumn("profit_margin", F.try_divide(F.col("profit"), r) * F.lit(100.0)))


def slab_fare(distance_km, slabs: FareSlabs = FareSlabs()):
    """Fare for a distance by slabs, with a per-km surcharge above the last slab."""
    d = F.col(distance_km) if isinstance(distance_km, str) else distance_km
    expr = None
    for bound, fare in slabs.slabs:
        expr = (F.when(d <= bound, F.lit(fare)) if expr is None
                else expr.when(d <= bound, F.lit(fare)))
    last_bound, last_fare = slabs.slabs[-1]
    above = F.lit(last_fare) + F.lit(slabs.per_km_above) * (d - F.lit(last_bound))
    return F.when(d.isNotNull(), expr.otherwise(above))


def route_fare_catalog(tickets: DataFrame, slabs: FareSlabs = FareSlabs()) -> DataFrame:
    """Bookable routes: distance from the route's mean fare and the slab fare for it."""
    return (corridors(tickets)
            .select("from_stop", "to_stop", F.col("fare_mean").alias("mean_fare"),
                    F.col("pax").alias("passenger_count"))
            .withColumn("distance_km", F.col("mean_fare") / F.lit(slabs.fare_per_km))
            .withColumn("base_fare", slab_fare("distance_km", slabs)))


def dashboard_kpis(tickets: DataFrame, model: RevenueCostModel = RevenueCostModel()) -> DataFrame:
    """One row: volume, network totals and the profit counts of the revenue-based model, all
    from one pass over the corridor aggregate."""
    ct = corridor_totals(tickets)
    m = network_mean_fare(tickets)
    keyed = F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull()
    cost = (F.try_divide(F.col("fare_sum"), m) * F.lit(model.km_per_mean_fare)) * F.lit(model.per_km) + F.lit(model.fixed)
    profit = F.when(keyed, F.col("fare_sum") - cost)
    return ct.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("pax"), F.lit(0)).cast("long").alias("total_passengers"),
        F.coalesce(F.sum("fare_sum"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.sum("fare_sum"), F.sum("fare_n")).alias("avg_fare"),
        F.count_if(keyed).cast("long").alias("unique_corridors"),
        F.coalesce(F.sum(profit), F.lit(0.0)).alias("net_profit"),
        F.count_if(profit > 0).cast("long").alias("profitable_count"),
        F.count_if(profit < 0).cast("long").alias("loss_making_count"),
    )

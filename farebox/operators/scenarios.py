"""What-if projections for a table of fare, frequency and capacity scenarios.

The ticket table is reduced once to a single row of network figures (passengers, fare sum, mean
fare, passenger-weighted fare sum). That row is a scalar subquery over the scenario table, so the
projection is a plain projection of the scenarios: no join and no cross product.

Scenario columns: ``scenario_id``, ``fare_change_percent`` (f), ``frequency_change_percent`` (q),
``capacity_change`` (c).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import ScenarioModel
from farebox.functions.columns import round_half_even
from farebox.operators.demand import ticket_measures


def scenario_grid(spark: SparkSession, fare_steps=(-50, -25, 0, 25, 50),
                  frequency_steps=(-25, 0, 25, 50, 75),
                  capacity_steps=(-30, -15, 0, 15, 30)) -> DataFrame:
    """The planning grid: scenario ``5i + j`` takes the i-th fare and capacity step and the j-th
    frequency step."""
    nf, nq = len(fare_steps), len(frequency_steps)
    ids = spark.range(nf * nq).select(F.col("id").alias("scenario_id"))
    i = (F.col("scenario_id") / F.lit(nq)).cast("int")
    j = (F.col("scenario_id") % F.lit(nq)).cast("int")
    fares = F.array(*[F.lit(float(x)) for x in fare_steps])
    freqs = F.array(*[F.lit(float(x)) for x in frequency_steps])
    caps = F.array(*[F.lit(int(x)).cast("long") for x in capacity_steps])
    return ids.select("scenario_id",
                      F.element_at(fares, i + 1).alias("fare_change_percent"),
                      F.element_at(freqs, j + 1).alias("frequency_change_percent"),
                      F.element_at(caps, i + 1).alias("capacity_change"))


def network_figures(tickets: DataFrame):
    """Scalar struct column: P (passengers), V (fare sum), m (mean fare), W (fare x passengers)."""
    t = ticket_measures(tickets)
    return t.agg(F.struct(
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("P"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("V"),
        F.avg("fare").alias("m"),
        F.coalesce(F.sum(F.col("fare") * F.col("passenger_count")), F.lit(0.0)).alias("W"),
    ).alias("net")).scalar()


def _pct_change(after, before):
    return F.try_divide(after - before, before) * F.lit(100.0)


def verdict(roi):
    """Verdict text for an ROI: above 20, 10 and 0 the three better labels, else reconsider."""
    return (F.when(roi > 20, F.lit("Excellent investment opportunity"))
            .when(roi > 10, F.lit("Good return expected"))
            .when(roi > 0, F.lit("Moderate returns"))
            .otherwise(F.lit("Reconsider this scenario")))


def scenario_projection(tickets: DataFrame, scenarios: DataFrame,
                        model: ScenarioModel = ScenarioModel(),
                        consistent_baseline: bool = False) -> DataFrame:
    """Passengers, revenue, profit, utilisation and ROI before and after each scenario.

    Demand moves by ``(1 - 0.5 f/100)(1 + 0.3 q/100)``; revenue after is passengers after times
    the mean fare times ``(1 + f/100)`` while revenue before is the fare sum (so even the
    no-change scenario shows a revenue change); cost scales with frequency. With
    ``consistent_baseline`` the "before" revenue is the no-change projection (passengers times
    mean fare) instead, so a no-change scenario shows no change."""
    net = network_figures(tickets)
    f, q = F.col("fare_change_percent"), F.col("frequency_change_percent")
    s = scenarios.withColumn("_net", net)
    P, V, m = F.col("_net.P"), F.col("_net.V"), F.col("_net.m")
    if consistent_baseline:
        V = P.cast("double") * m
    d = (F.lit(1.0) - F.lit(model.fare_elasticity) * f / F.lit(100.0)) * \
        (F.lit(1.0) + F.lit(model.frequency_elasticity) * q / F.lit(100.0))
    cost = F.lit(model.operating_cost)
    out = (s.withColumn("_pd", P * d)
           .withColumn("_r2", F.col("_pd") * m * (F.lit(1.0) + f / F.lit(100.0)))
           .withColumn("_cost_after", cost * (F.lit(1.0) + q / F.lit(100.0)))
           .withColumn("profit_before", V - cost)
           .withColumn("profit_after", F.col("_r2") - F.col("_cost_after")))
    profit_change = F.col("profit_after") - F.col("profit_before")
    cost_change = F.abs(cost * q / F.lit(100.0))
    roi = F.when(q == 0, F.lit(0.0)).otherwise(F.try_divide(profit_change, cost_change) * F.lit(100.0))
    out = out.select(
        "scenario_id", "fare_change_percent", "frequency_change_percent", "capacity_change",
        P.alias("passengers_before"),
        F.col("_pd").cast("long").alias("passengers_after"),
        V.alias("revenue_before"),
        F.col("_r2").alias("revenue_after"),
        "profit_before", "profit_after",
        F.lit(int(model.utilization)).cast("long").alias("utilization_before"),
        (F.lit(int(model.utilization)) + F.col("capacity_change")).cast("long").alias("utilization_after"),
        F.try_divide(F.col("_pd") - P, P.cast("double")).alias("_pc"),
        F.try_divide(F.col("_r2") - V, V).alias("_rc"),
        profit_change.alias("profit_change"),
        roi.alias("roi"),
    )
    return (out.withColumn("passenger_change_pct", F.col("_pc") * F.lit(100.0))
            .withColumn("revenue_change_pct", F.col("_rc") * F.lit(100.0))
            .withColumn("verdict", verdict(F.col("roi")))
            .select("scenario_id", "fare_change_percent", "frequency_change_percent",
                    "capacity_change", "passengers_before", "passengers_after", "revenue_before",
                    "revenue_after", "profit_before", "profit_after", "utilization_before",
                    "utilization_after", "passenger_change_pct", "revenue_change_pct",
                    "profit_change", "roi", "verdict"))


def scenario_verdict(projection: DataFrame, model: ScenarioModel = ScenarioModel()) -> DataFrame:
    """Verdict by ROI, and profit and utilisation changes in percent of the signed before value."""
    base = F.lit(model.utilization)
    return projection.select(
        "scenario_id", "roi", verdict(F.col("roi")).alias("verdict"),
        _pct_change(F.col("profit_after"), F.col("profit_before")).alias("profit_change_pct"),
        ((F.col("utilization_after").cast("double") - base) / base * F.lit(100.0)).alias("utilization_change_pct"),
    )


def scenario_projection_weighted(tickets: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Variant that weights each fare by its passengers and passes frequency through in full:
    demand ``(1 - 0.5 f/100)(1 + q/100)``, revenue after ``W d (1 + f/100)``."""
    net = network_figures(tickets)
    f, q = F.col("fare_change_percent"), F.col("frequency_change_percent")
    s = scenarios.withColumn("_net", net)
    P, V, W = F.col("_net.P").cast("double"), F.col("_net.V"), F.col("_net.W")
    d = (F.lit(1.0) - F.lit(0.5) * f / F.lit(100.0)) * (F.lit(1.0) + q / F.lit(100.0))
    out = (s.withColumn("passengers_before", P)
           .withColumn("passengers_after", P * d)
           .withColumn("revenue_before", V)
           .withColumn("revenue_after", W * d * (F.lit(1.0) + f / F.lit(100.0))))
    return out.select(
        "scenario_id", "fare_change_percent", "frequency_change_percent",
        "passengers_before", "passengers_after", "revenue_before", "revenue_after",
        (F.col("revenue_after") - F.col("revenue_before")).alias("revenue_change"),
        round_half_even(_pct_change(F.col("revenue_after"), F.col("revenue_before")), 2).alias("revenue_change_pct"),
        (F.col("passengers_after") - F.col("passengers_before")).alias("passenger_change"),
        round_half_even(_pct_change(F.col("passengers_after"), F.col("passengers_before")), 2).alias("passenger_change_pct"),
    )

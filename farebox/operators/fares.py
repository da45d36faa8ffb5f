"""A fare plan for the whole network: the fare changes that earn the most while few passengers are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import both_ends, null_nan
from farebox.functions.numbering import running_total
from farebox.session import reliable_checkpoint

#: Fares change by at most so many percent.
MOST_CHANGE = 50


def plan_fares(tickets: DataFrame, max_loss_pct: float = 5.0, elasticity: float = 0.5) -> DataFrame:
    """A fare change in whole percent for every corridor with passengers and revenue. A fare raised by one percent loses
    ``elasticity`` percent of a corridor's passengers. Over all corridors at most ``max_loss_pct`` percent are lost, and
    no plan within that limit earns more, but for less than one percent of one corridor's revenue.

    Every corridor starts at the lowest fare. Each further percent earns less than the one before it, so the best plan takes
    the steps that earn most per passenger lost, over all corridors, until the limit is reached."""
    corridors = reliable_checkpoint(
        tickets.where(both_ends()).groupBy("from_stop", "to_stop")
        .agg(F.sum("passenger_count").alias("passengers"), F.sum(null_nan("fare")).alias("revenue"))
        .where("passengers > 0 and revenue > 0"))

    def stay(change):
        return F.lit(1.0) - change * F.lit(elasticity / 100)

    def earns(change):
        return stay(change) * (F.lit(1.0) + change / F.lit(100.0))

    step = F.col("step")
    steps = (corridors.withColumn("step", F.explode(F.sequence(F.lit(1 - MOST_CHANGE), F.lit(MOST_CHANGE))))
             .withColumn("worth", F.col("revenue") / F.col("passengers") * (earns(step) - earns(step - 1))).where("worth > 0"))
    # Slightly under the limit, so that it also holds for sums of rounded numbers.
    room = (MOST_CHANGE + max_loss_pct / elasticity) * (1 - 1e-10)
    limit = corridors.agg(F.sum("passengers")).scalar() * F.lit(room)
    taken = (running_total(steps.select("from_stop", "to_stop", "passengers", "worth"), [F.desc("worth"), "from_stop", "to_stop"],
                           "passengers", "lost")
             .where(F.col("lost") <= limit).groupBy("from_stop", "to_stop").agg(F.count(F.lit(1)).alias("_steps")))
    change = F.col("fare_change_pct")
    return (corridors.join(taken, ["from_stop", "to_stop"], "left")
            .withColumn("fare_change_pct", F.coalesce("_steps", F.lit(0)) - F.lit(MOST_CHANGE)).drop("_steps")
            .withColumns({"passengers_after": F.col("passengers") * stay(change), "revenue_after": F.col("revenue") * earns(change)}))


def plan_totals(plan: DataFrame) -> DataFrame:
    """Passengers and revenue of the whole network before and after."""
    return plan.agg(*[F.sum(c).alias(c) for c in ("passengers", "revenue", "passengers_after", "revenue_after")])

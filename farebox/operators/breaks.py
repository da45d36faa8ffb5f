"""The date on which daily demand on a corridor moved to another level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import both_ends, sum_or_zero
from farebox.session import reliable_checkpoint


def corridor_demand_breaks(tickets: DataFrame, min_days: int = 28) -> DataFrame:
    """Per corridor the date that best splits its daily passengers into two levels, at least ``min_days`` on each side;
    null if demand never varies or the table is too short.

    Only days with tickets are rows. Between two of them the passengers so far stay the same, and how well a date splits
    the series is then a simple function of the date: its best one is at either end, or at one known place between."""
    daily = reliable_checkpoint(
        tickets.where(F.col("time").isNotNull() & both_ends()).groupBy("from_stop", "to_stop", F.to_date("time").alias("day"))
        .agg(sum_or_zero("passenger_count").cast("double").alias("demand")))
    start, last = daily.agg(F.min("day")).scalar(), daily.agg(F.max("day")).scalar()
    corridor = Window.partitionBy("from_stop", "to_stop")
    in_turn = corridor.orderBy("at")
    series = (daily.select("from_stop", "to_stop", "demand", F.date_diff("day", start).alias("at"),
                           (F.date_diff(last, start) + 1).alias("days"))
              .withColumns({"total": F.sum("demand").over(corridor), "squares": F.sum(F.col("demand") * F.col("demand")).over(corridor),
                            "known": F.count(F.lit(1)).over(corridor), "least": F.min("demand").over(corridor),
                            "most": F.max("demand").over(corridor), "so_far": F.sum("demand").over(in_turn),
                            "next": F.lead("at").over(in_turn), "first": F.lag("at").over(in_turn).isNull()}))

    def stretch(so_far, low, high):
        """Splits after ``low`` to ``high`` days have the same passengers before them."""
        return F.struct(so_far.alias("before"), F.greatest(low, F.lit(min_days)).alias("low"),
                        F.least(high, F.col("days") - min_days).alias("high"))

    after = stretch(F.col("so_far"), F.col("at") + 1, F.coalesce("next", "days"))
    stretches = F.when(F.col("first"), F.array(stretch(F.lit(0.0), F.lit(1), F.col("at")), after)).otherwise(F.array(after))
    # With days of negative counts the best split can lie within a stretch.
    within = F.floor(F.coalesce(F.try_divide(F.col("before") * F.col("days"), 2 * F.col("before") - F.col("total")), F.lit(0.0)))

    def inside(place):
        return F.greatest("low", F.least("high", place)).cast("int")

    n, k = F.col("days"), F.col("k")
    off = F.col("before") - k * F.col("total") / n
    varies = (F.col("least") < F.col("most")) | ((F.col("known") < n) & (F.col("most") != 0))
    splits = (series.where(varies).select("*", F.inline(stretches)).where("low <= high")
              .withColumn("k", F.explode(F.array("low", "high", inside(within), inside(within + 1))))
              .withColumn("explained", off * off * n / (k * (n - k)) / (F.col("squares") - F.col("total") * F.col("total") / n) * 100))
    best = splits.groupBy("from_stop", "to_stop").agg(F.max(F.struct("explained", "k", "before", "total", "days")).alias("b"))
    return daily.select("from_stop", "to_stop").distinct().join(best, ["from_stop", "to_stop"], "left").select(
        "from_stop", "to_stop", F.date_add(start, F.col("b.k")).alias("break_date"), (F.col("b.before") / F.col("b.k")).alias("before_avg"),
        ((F.col("b.total") - F.col("b.before")) / (F.col("b.days") - F.col("b.k"))).alias("after_avg"), F.col("b.explained").alias("explained_pct"))

"""Daily passengers per corridor for the coming week.

A day's forecast lies halfway between the corridor's mean day and its mean for that day of the week, both
over the eight weeks before, or as many days as there are. One aggregate per corridor gives the forecast and its test on the last known
week; the test sees nothing of that week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import both_ends

WEEKS = 8


def corridor_demand_forecast(tickets: DataFrame) -> DataFrame:
    """Per corridor and day of the week after the last ticket date: the forecast, and for the same day one
    week earlier the demand, what this method forecast for it and what the week before had."""
    days = tickets.where(F.col("time").isNotNull() & both_ends()).withColumn("day", F.to_date("time"))
    last = days.agg(F.max("day")).scalar()
    # Days of the table, the last one included. A short history is averaged over the days it has.
    known = F.date_diff(last, days.agg(F.min("day")).scalar()) + F.lit(1)
    age = F.date_diff(last, F.col("day"))

    def passengers(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("passenger_count"))), F.lit(0))

    # ago0 holds the weeks up to the last date, ago7 those up to seven days before it.
    sums = []
    for ago in (0, 7):
        recent = F.col("age").between(ago, ago + 7 * WEEKS - 1)
        sums.append(F.array(*[passengers(recent & (F.col("age") % 7 == (7 - ahead) % 7)) for ahead in range(1, 8)]).alias(f"ago{ago}"))
        sums.append(F.array(*[passengers(F.col("age") == ago + 7 - ahead) for ahead in range(1, 8)]).alias(f"week{ago}"))
    corridors = days.withColumn("age", age).groupBy("from_stop", "to_stop").agg(*sums)
    by_day = corridors.select("from_stop", "to_stop", "ago0", "ago7", "week0", "week7",
                              F.explode(F.sequence(F.lit(1), F.lit(7))).alias("ahead"))

    def forecast(ago: int) -> Column:
        weekdays, end = f"ago{ago}", F.least(known, F.lit(ago + 7 * WEEKS))
        total = F.aggregate(weekdays, F.lit(0).cast("long"), lambda a, b: a + b)
        mean_day = F.try_divide(total, F.greatest(end - F.lit(ago), F.lit(0)))
        # The newest such weekday is so many days old, earlier ones 7 days more each.
        newest = F.lit(ago) + (F.lit(7) - F.col("ahead")) % 7
        times = F.greatest(F.ceil((end - newest) / F.lit(7.0)), F.lit(0))
        mean_weekday = F.try_divide(F.element_at(weekdays, F.col("ahead")), times)
        mean = (mean_day + F.coalesce(mean_weekday, mean_day)) / F.lit(2.0)
        return F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0))

    return by_day.select(
        "from_stop", "to_stop", F.date_add(last, F.col("ahead")).alias("forecast_date"),
        forecast(0).alias("predicted_passengers"), F.date_add(last, F.col("ahead") - F.lit(7)).alias("test_date"),
        F.element_at("week0", F.col("ahead")).alias("actual_passengers"), forecast(7).alias("test_prediction"),
        F.element_at("week7", F.col("ahead")).alias("week_before"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Squared error on the last known week: of the forecast, and of repeating the week before."""
    def squared(column: str) -> Column:
        return F.sum(F.pow(F.col(column) - F.col("actual_passengers"), F.lit(2.0)))

    return forecast.agg(squared("test_prediction").alias("forecast_error"),
                        squared("week_before").alias("repeated_week_error"))

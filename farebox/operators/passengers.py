"""Passengers: tickets that share a phone or an email address, however many tickets link them, and how many people
travel in any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import sum_or_zero
from farebox.functions.components import connected_components
from farebox.functions.joins import skew_safe_join
from farebox.session import reliable_checkpoint


def ticket_accounts(issued: DataFrame) -> DataFrame:
    """``issued`` tickets with the ``account_id`` of their passenger, the smallest ``seq`` among the
    passenger's tickets. Null and empty phones and emails link nothing.

    Each phone and each email stands for its first ticket. The links are the different pairs of a phone
    and an email used together, so a phone with a million tickets is still a handful of links."""
    def filled(name: str):
        return F.when(F.col(name) != "", F.col(name))

    t = issued.withColumn("_phone", filled("passenger_phone")).withColumn("_email", filled("passenger_email"))
    pairs = reliable_checkpoint(t.groupBy("_phone", "_email").agg(F.min("seq").alias("_seq")))
    for key in ("_phone", "_email"):
        first = pairs.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("_seq").alias(f"{key}_first"))
        pairs = skew_safe_join(pairs, first, [key], salt_from="_seq")
    linked = connected_components(pairs.select(F.col("_phone_first").alias("u"), F.col("_email_first").alias("v"))
                                  .dropna())
    pairs = pairs.withColumn("node", F.coalesce("_phone_first", "_email_first"))
    pairs = skew_safe_join(pairs, linked, ["node"], salt_from="_seq")
    # A pair of nulls says nothing about who the passenger is: each such ticket stands alone.
    known = pairs.where(F.col("node").isNotNull()).select(
        F.coalesce("_phone", F.lit("")).alias("_phone"), F.coalesce("_email", F.lit("")).alias("_email"),
        F.coalesce("component", "node").alias("_account"))
    t = t.fillna("", ["_phone", "_email"])
    return (skew_safe_join(t, known, ["_phone", "_email"])
            .withColumn("account_id", F.coalesce("_account", "seq")).drop("_phone", "_email", "_account"))


def passenger_accounts(tickets: DataFrame) -> DataFrame:
    """One row per passenger from ``ticket_accounts``: tickets, contacts, spending and booking times."""
    def different(name: str):
        return F.count_distinct(F.when(F.col(name) != "", F.col(name)))

    amount = F.when(F.col("kind") == "route", F.col("total_fare")).otherwise(F.col("fare_amount"))
    return tickets.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tickets"), different("passenger_phone").alias("phones"),
        different("passenger_email").alias("emails"), sum_or_zero(amount, 0.0).alias("total_amount"),
        F.min("booking_time").alias("first_booking"), F.max("booking_time").alias("last_booking"))


#: Size of a day's summary as a power of two. At 14 it takes 16 KB, and counts are within 5 % but for one in a billion.
SKETCH_SIZE = 14


def daily_passengers(issued: DataFrame) -> DataFrame:
    """One summary per travel date of ``issued`` tickets: their number, and a sketch of the different phones that
    can be merged with those of other dates."""
    phone = F.when(F.col("passenger_phone") != "", F.col("passenger_phone"))
    return (issued.where(F.col("travel_date").isNotNull()).groupBy("travel_date")
            .agg(F.count(F.lit(1)).alias("tickets"), F.hll_sketch_agg(phone, SKETCH_SIZE).alias("passengers")))


def passengers_between(summaries: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """One row: tickets and different passengers from one date to another, both included, from daily summaries."""
    days = summaries.where(F.col("travel_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))
    return days.agg(sum_or_zero("tickets").alias("tickets"),
                    F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("passengers")), F.lit(0)).alias("passengers"))


def active_passengers(summaries: DataFrame) -> DataFrame:
    """Different passengers per travel date, and in the 7 and 30 days that end with it, from daily summaries."""
    later = summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))

    def different(days: int):
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("passengers")))).alias(f"passengers_{days}d")

    # Only dates with tickets of their own are reported.
    return (later.groupBy(F.date_add("travel_date", F.col("age")).alias("travel_date"))
            .agg(F.sum(F.when(F.col("age") == 0, F.col("tickets"))).alias("tickets"), different(1), different(7), different(30))
            .where(F.col("tickets").isNotNull()))

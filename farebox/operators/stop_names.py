"""Repair of stop spellings against the stop list."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without differences in case, white space or the way accents are composed."""
    return names.map(lambda n: " ".join(unicodedata.normalize("NFC", n).lower().split()), na_action="ignore")


def match_stop_names(tickets: DataFrame, stops: DataFrame) -> DataFrame:
    """Every spelling of a stop in ``tickets`` with the listed stop it stands for: ``exact``, ``spelling``
    (one listed name is alike), ``ambiguous`` (several are) or ``unknown``."""
    spellings = (tickets.select(F.explode(F.array("from_stop", "to_stop")).alias("spelling"))
                 .where(F.col("spelling").isNotNull()).groupBy("spelling").agg(F.count(F.lit(1)).alias("ticket_ends")))
    listed = stops.select(F.col("name").alias("spelling"), F.lit(True).alias("_listed")).distinct()
    alike = (stops.select("name").distinct().withColumn("_plain", plain_name("name")).groupBy("_plain")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("name").alias("_name")))
    found = (spellings.withColumn("_plain", plain_name("spelling"))
             .join(listed, "spelling", "left").join(alike, "_plain", "left"))
    match = (F.when(F.col("_listed"), "exact").when(F.col("_n") == 1, "spelling")
             .when(F.col("_n") > 1, "ambiguous").otherwise("unknown"))
    return found.withColumn("match", match).select(
        "spelling", F.when(F.col("match") == "exact", F.col("spelling"))
        .when(F.col("match") == "spelling", F.col("_name")).alias("matched_stop"), "match", "ticket_ends")


def repair_stop_names(tickets: DataFrame, matches: DataFrame) -> DataFrame:
    """``tickets`` with the listed name in place of each matched spelling. Only spellings that change
    take part in the join."""
    changed = matches.where("match = 'spelling'")
    repaired = tickets
    for end in ("from_stop", "to_stop"):
        names = changed.select(F.col("spelling").alias(end), F.col("matched_stop").alias("_name"))
        repaired = repaired.join(names, end, "left").withColumn(end, F.coalesce("_name", end)).drop("_name")
    return repaired.select(*tickets.columns)

"""Joins that stay balanced when one key holds a large share of the rows.

``skew_safe_join`` joins a large table to a table with at most one row per key (prices per
corridor, the crew member per bus and role, the first request per email). A key with at least
``hot_rows`` rows on the large side is *hot*. A hot key with ``n`` rows is cut into
``ceil(n / hot_rows)`` pieces: each of its large-side rows gets a salt in that range taken from a
stable column (the request's ``seq``), and its one small-side row is copied once per salt value.
Every large-side row still meets exactly the one small-side row of its key, so the result equals
the plain join, while no task receives more than about ``hot_rows`` rows of one key - however
large the key grows.

The hot keys are found with a pre-aggregated count per key. There are at most
``rows / hot_rows`` of them, which bounds the broadcast of that list, and the copies of the small
side add at most ``2 * rows / hot_rows`` rows. Adaptive skew-join splitting cannot do this on its
own here: it needs a plain shuffle under both sides of the join, and the small side of these
joins is an aggregate whose output partitioning the join reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 2_000_000


def hot_keys(big: DataFrame, keys: list[str], hot_rows: int) -> DataFrame:
    """Keys with at least ``hot_rows`` rows and the number of pieces each is cut into (null keys
    never join, so they are left out)."""
    present = big
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(hot_rows))
            .select(*keys, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("long").alias("_pieces")))


def skew_safe_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "left",
                   salt_from: str = "seq", hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``big.join(small, keys, how)`` for ``small`` with at most one row per key, with each hot
    key of ``big`` cut into pieces of about ``hot_rows`` rows by a salt derived from the column
    ``salt_from``. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
    if how in ("left_semi", "left_anti"):
        marked = small.select(*keys).distinct().withColumn("_match", F.lit(True))
        joined = skew_safe_join(big, marked, keys, "left", salt_from, hot_rows)
        kept = F.col("_match").isNotNull() if how == "left_semi" else F.col("_match").isNull()
        return joined.where(kept).drop("_match")
    if how not in ("left", "inner"):
        raise ValueError("skew_safe_join supports left, inner, left_semi and left_anti joins")
    hot = F.broadcast(hot_keys(big, keys, hot_rows))
    salted_big = (big.join(hot, keys, "left")
                  .withColumn("_salt", F.when(F.col("_pieces").isNotNull(),
                                              F.pmod(F.xxhash64(F.col(salt_from)), F.col("_pieces")))
                              .otherwise(F.lit(0).cast("long")))
                  .drop("_pieces"))
    copies = F.when(F.col("_pieces").isNotNull(),
                    F.sequence(F.lit(0).cast("long"), F.col("_pieces") - F.lit(1))) \
        .otherwise(F.array(F.lit(0).cast("long")))
    salted_small = (small.join(hot, keys, "left")
                    .withColumn("_salt", F.explode(copies)).drop("_pieces"))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")

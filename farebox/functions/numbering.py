"""Ranked lists.

``top_ranked`` keeps the first ``n`` rows of a total order (planned as ``TakeOrderedAndProject``,
a bounded heap per task) and numbers that small result.

``number_rows`` numbers a whole table 1..N in a total order without an unpartitioned window:
the rows are range-partitioned by the order and sorted inside each partition, one count per
partition gives each partition its starting offset, and a row's number is that offset plus its
place inside the partition. Only one small row per partition ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint


def _sort_exprs(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_ranked(df: DataFrame, order: list, n: int | None, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows when ``n`` is None) numbered from 1."""
    if n is None:
        return number_rows(df, order, name)
    order = _sort_exprs(order)
    limited = df.orderBy(*order).limit(int(n))
    # The window below only ever sees the n rows kept by the limit.
    numbered = limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered


def number_rows(df: DataFrame, order: list, name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Number every row of ``df`` 1..N in ``order``. ``order`` should be a total order, ending in
    a unique column: range partitioning keeps equal keys together, so a unique tail is what lets
    a value shared by very many rows spread over partitions."""
    order = _sort_exprs(order)
    # Without a fixed count, adaptive execution may merge neighbouring ranges of a small table;
    # merged ranges stay in order, so partition ids still follow the sort order.
    ranged = (df.repartitionByRange(*order) if partitions is None
              else df.repartitionByRange(partitions, *order))
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn("_fb_part", F.spark_partition_id())
              .withColumn("_fb_row", F.monotonically_increasing_id()))
    # Materialise once so that the per-partition counts and the rows see the same layout.
    tagged = reliable_checkpoint(tagged)
    sizes = tagged.groupBy("_fb_part").agg(F.count(F.lit(1)).alias("_fb_n"),
                                           F.min("_fb_row").alias("_fb_first"))
    # One row per partition, so this window is small by construction.
    offsets = sizes.withColumn(
        "_fb_offset",
        F.coalesce(F.sum("_fb_n").over(
            Window.orderBy("_fb_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = (tagged.join(F.broadcast(offsets.select("_fb_part", "_fb_first", "_fb_offset")),
                            "_fb_part")
                .withColumn(name, (F.col("_fb_offset") + F.col("_fb_row") - F.col("_fb_first")
                                   + F.lit(1)).cast("long"))
                .drop("_fb_part", "_fb_row", "_fb_first", "_fb_offset"))
    return numbered


def running_total(df: DataFrame, order: list, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to each one in ``order``, as ``name``. Like the numbering, each
    range of rows is summed by itself and only one sum per range goes through a single task."""
    order = _sort_exprs(order)
    ranged = reliable_checkpoint(df.repartitionByRange(*order).withColumn("_fb_part", F.spark_partition_id()))
    parts = Window.orderBy("_fb_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_fb_part").agg(F.sum(value).alias("_fb_sum"))
              .select("_fb_part", F.coalesce(F.sum("_fb_sum").over(parts), F.lit(0)).alias("_fb_before")))
    inside = Window.partitionBy("_fb_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn(name, F.sum(value).over(inside)).join(F.broadcast(before), "_fb_part")
            .withColumn(name, F.col(name) + F.col("_fb_before")).drop("_fb_part", "_fb_before"))


def exact_percentile(df: DataFrame, column: str, q: float) -> DataFrame:
    """One-row DataFrame with the exact ``q`` percentile of ``column`` (nulls ignored): the value
    at 0-based position ``q * (k - 1)`` of the sorted values, interpolated linearly between the
    two neighbours. The values are numbered across partitions, so no task holds them all; only
    the two neighbouring rows reach the final aggregate. Null when there is no value."""
    # The row id breaks ties, so a value shared by many rows still spreads over partitions.
    values = (df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .withColumn("_tie", F.monotonically_increasing_id()))
    numbered = number_rows(values, ["_v", "_tie"], "_pos")
    k = numbered.agg(F.count(F.lit(1))).scalar()
    position = F.lit(float(q)) * (k - F.lit(1)).cast("double")
    lo, hi = F.floor(position) + F.lit(1), F.ceil(position) + F.lit(1)
    picked = numbered.where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return picked.agg(
        F.min_by("_v", "_pos").alias("_lo"), F.max_by("_v", "_pos").alias("_hi"),
        F.first(position - F.floor(position)).alias("_d"),
    ).select((F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_d")).alias("percentile"))

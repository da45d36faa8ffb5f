"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, as often over as it may repeat them. A copy's
virtual finish time is what its source has handed out by then, divided by the source's target; of the
copy itself half counts, so that the budget's end leaves a source as often just over its target as
just under. One queue ordered by finish time then serves every source in proportion to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Most rows of a source, or of a span of finish times, that one task sorts (about).
ROWS_AT_ONCE = 200_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], repeats: int) -> DataFrame:
    """``source, source_size, target`` for the columns ``source, size``. Sources in code-point order,
    null last, take the weights in turn and share the size of the whole corpus by them; a target
    stops at ``repeats`` times its source's size and the others share the excess by weight.

    With targets ``least(level * weight, limit)``, the level follows from the running sums over
    sources ordered by the level at which each reaches its limit. The windows see one row a source."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = (per_source
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                 (turn % len(weights) + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    levels = limits.withColumn("level", (
        F.sum("source_size").over(Window.partitionBy())
        - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    levels = levels.withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct(
        "full_at", "level"))).over(Window.partitionBy())["level"])
    return levels.select("source", "source_size",
                         F.least(F.col("level") * F.col("weight"), "limit").alias("target"))


def _running(rows: DataFrame, keys: list[str], slice_col: str, order: list[str]) -> DataFrame:
    """``rows`` with ``running``, the sum of ``size`` up to each row in order of ``slice_col`` and
    then ``order``, per ``keys``. Only sums per slice meet in one place; slices are summed apart."""
    slices = rows.groupBy(*keys, slice_col).agg(F.sum("size").alias("_in_slice"))
    earlier = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, slice_col, F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0))
                           .alias("_before"))
    within = (Window.partitionBy(*keys, slice_col).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_sum", F.sum("size").over(within)).join(slices, [*keys, slice_col])
            .withColumn("running", F.col("_before") + F.col("_sum")).drop("_before", "_sum", slice_col))


def mix_sources(docs: DataFrame, weights: list[float], repeats: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """For every row ``id_col, size, source_size, target, taken``: its words, those of its source,
    what the mix wants of its source, and the words that the mix takes of this row, which is its
    size times the number of copies (0 to ``repeats``).

    The mix holds as many words as the corpus. The order within a source is a hash of id and seed,
    so reruns agree. A null source is a source of its own, a null text has no words, and repeated
    rows count each. Other columns are ignored; an empty table gives an empty result."""
    sized = reliable_checkpoint(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 33).alias("place")))
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    slices = 2 * (repeats + 1) * (rows // ROWS_AT_ONCE + 1)
    targets = reliable_checkpoint(
        source_targets(sized, weights, repeats).withColumn("source_no", F.monotonically_increasing_id()))
    queued = (sized.withColumn("row", F.monotonically_increasing_id())
              .join(targets, sized["source"].eqNullSafe(targets["source"]))
              .drop("source").withColumn("slice", F.floor(F.col("place") * slices / F.lit(2.0 ** 31))))
    queued = _running(queued, ["source_no"], "slice", ["place", "id", "row"])
    finish = F.when(F.col("target") > 0, (F.col("copy") * F.col("source_size") + F.col("running")
                                           - F.col("size") / 2) / F.col("target")).otherwise(0.0)
    copies = (queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("finish", finish).withColumn("all", F.lit(0))
              # Spans of finish times, narrow where most copies are: from 0 to 1.
              .withColumn("span", F.floor(F.col("finish") / (F.col("finish") + 1) * slices * 2)))
    served = _running(copies, ["all"], "span", ["finish", "source_no", "place", "id", "row", "copy"])
    return (served.groupBy("row", "id", "size", "source_size", "target")
            .agg(F.sum(F.when(F.col("running") <= total, F.col("size")).otherwise(0)).alias("taken"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken"))


def repeat_documents(docs: DataFrame, weights: list[float], repeats: int = 3, id_col: str = "doc_id",
                     text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, with all its columns.
    Rows without words have nothing to take and stay once. Rows that share an id are all taken as
    often as the most taken one."""
    taken = (mix_sources(docs, weights, repeats, id_col, text_col, source_col)
             .withColumn("_times", F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(1))
             .groupBy(F.col(id_col).alias("_taken_id")).agg(F.max("_times").cast("int").alias("_times"))
             .where("_times > 0"))
    return (docs.join(taken, docs[id_col].eqNullSafe(taken["_taken_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*[docs[c] for c in docs.columns]))

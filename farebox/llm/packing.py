"""Packing tokenised documents into sequences of a fixed length by minimum bin slack.

Each sequence starts with the longest piece left; a bitset of reachable sums over the lengths still
available then finds the set of pieces that fills the rest best. How good a filling is depends only
on lengths, of which there are no more than the sequence holds tokens, so sequences are planned from
a count per length and each filling is used as often as the counts allow. The pieces themselves are
numbered per length and look up their places in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.encoding import Vocabulary
from farebox.session import reliable_checkpoint

#: Most pieces of one length that one task numbers (about).
ROWS_AT_ONCE = 200_000
PIECE = "piece int, start long, length long, ids_crc32 long"


def fullest_filling(counts: dict[int, int], capacity: int) -> Counter:
    """The lengths, with how many of each, that come closest to ``capacity``: the longest one that
    fits is set, the rest chosen by subset sums. ``counts`` says how many there are of each."""
    first = max(size for size in counts if size <= capacity)
    chosen, room = Counter([first]), capacity - first
    sums, steps, within = 1, [], (1 << room + 1) - 1
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, batch = min(counts[size] - (size == first), room // size), 1
        while left > 0 and not sums >> room:
            batch = min(batch, left)
            steps.append((sums, size, batch))
            sums |= sums << size * batch & within
            left, batch = left - batch, batch * 2
        if sums >> room:
            break
    at = sums.bit_length() - 1
    for before, size, batch in reversed(steps):
        if not before >> at & 1:
            chosen[size] += batch
            at -= size * batch
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: ``(length, from_rank, to_rank, each, sequence, offset)``. Pieces of a
    length are ranked from 0; those in the range fill, ``each`` to a sequence, the sequences from
    ``sequence`` on, starting at ``offset``."""
    left, used, plan, sequence = dict(counts), Counter(), [], 0
    while left:
        filling = fullest_filling(left, capacity)
        times, offset = min(left[size] // n for size, n in filling.items()), 0
        for size, n in filling.items():
            plan.append((size, used[size], used[size] + n * times, n, sequence, offset))
            used[size] += n * times
            offset += n * size
            left[size] -= n * times
            if not left[size]:
                del left[size]
        sequence += times
    return plan


def token_pieces(docs: DataFrame, rank_file: str | Path, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids_crc32`` for every piece of every row's token ids, which end
    in ``end_id``. ``rank_file`` is the vocabulary, read by the driver with the JSON file beside it that lists
    the special tokens; where a text contains one, it has that token's id. Only documents over ``capacity`` tokens are cut, counted from their end, so that
    just the first piece can be short."""
    vocabulary = Vocabulary.read(rank_file)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, out = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(vocabulary.ids(text.as_py() or ""), np.uint32(end_id))
                n = len(ids)
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    at.append(row)
                    out.append((piece, a, b - a, zlib.crc32(ids[a:b])))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3)))],
                ["id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, {PIECE}")


def pack_documents(docs: DataFrame, rank_file: str | Path, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every piece ``id_col, piece, start, length, ids_crc32, sequence_id, offset``: which tokens
    of which document it holds, and the sequence and place it is packed into.

    A null or empty text is the end id alone. Repeated rows are packed each. Ids may be null. Other
    columns are ignored; an empty table gives an empty result. The plan that the driver makes and
    every task reads has a few rows for each possible length, however many documents there are."""
    spark = docs.sparkSession
    pieces = reliable_checkpoint(token_pieces(docs, rank_file, capacity, end_id, id_col, text_col))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), (
        "length long, from_rank long, to_rank long, each long, sequence long, place long"))
    slices = max(counts.values(), default=0) // ROWS_AT_ONCE + 1
    pieces = pieces.withColumn("row", F.monotonically_increasing_id()) \
        .withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)))
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "slice").orderBy("row")
    ranked = (pieces.withColumn("number", F.row_number().over(within)).join(before, ["length", "slice"])
              .withColumn("rank", F.col("before") + F.col("number") - 1))
    p, r = F.broadcast(plan).alias("p"), ranked.alias("r")
    return r.join(p, F.expr("r.length = p.length and r.rank >= p.from_rank and r.rank < p.to_rank")).select(
        F.col("r.id").alias(id_col), "r.piece", "r.start", "r.length", "r.ids_crc32",
        F.expr("p.sequence + (r.rank - p.from_rank) div p.each").alias("sequence_id"),
        F.expr("p.place + (r.rank - p.from_rank) % p.each * r.length").alias("offset"))

"""Runs of words that occur more than once, wherever they begin.

Every run of ``min_words`` words has an anchor: the least hash of the shorter runs in it. Equal runs have
equal anchors, and neighbouring runs mostly share theirs: they form a stretch. Counting anchors is cheap and
finds every stretch with a run that can be repeated. Where all stretches with an anchor are equal, they are
compared as a whole; elsewhere the runs of each different stretch are compared, once for all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.marks import collect_marks, marks_of
from farebox.session import stored

#: Most runs in a stretch. Only texts that repeat themselves have longer ones.
LONGEST = 256
#: An anchor with more different stretches than this has its runs spread over all tasks.
CROWDED = 1000
_MIX = np.random.default_rng(12).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def join_halves(parts: np.ndarray, half: int, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words from those of all runs of ``half`` as many (rounded up)."""
    mixed = (parts[:len(parts) - size + half] * _MIX[size % 64]) ^ parts[size - half:]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[(size + 1) % 64]
    return mixed ^ (mixed >> np.uint64(29))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` neighbours in ``hashes``, put together from halves."""
    half = (size + 1) // 2
    return hashes if size == 1 else join_halves(hash_runs(hashes, half), half, size)


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    least, width = values, 1
    while width < size:
        step = min(width, size - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def runs_and_anchors(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``min_words`` words (case A-Z and white space aside) and its anchor."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    half = (min_words + 1) // 2
    parts = hash_runs(hashes, half)
    runs = join_halves(parts, half, min_words) if min_words > 1 else parts
    return runs, least_of(parts, min_words - half + 1)


def word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of ``text`` start and end and where its line breaks are, in characters."""
    signs = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.concatenate([[False], (signs != 32) & (signs - np.uint32(9) > 4), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2], np.flatnonzero(signs == 10)


def cut_stretches(runs: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first run of every stretch, how many runs it has, and a hash of them all."""
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    place = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    place %= LONGEST
    first = np.flatnonzero(place == 0)
    mixed = (runs ^ place.astype(np.uint64) * _MIX[0]) * _MIX[1]
    return first, np.diff(np.append(first, len(runs))), np.add.reduceat(mixed ^ mixed >> np.uint64(31), first)


def mark_anchors(rows: DataFrame, min_words: int) -> np.ndarray:
    """Marks of the anchors that occur more than once in ``rows`` (``id, text``): 1 if all their stretches are
    equal, 3 if they differ or repeat a run themselves."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.uint64)]
            for text in batch.column(0):
                runs, anchors = runs_and_anchors(text.as_py() or "", min_words)
                if not len(runs):
                    continue
                first, size, hashes = cut_stretches(runs, anchors)
                found.append(np.stack([anchors[first], hashes]))
                if (np.diff(np.sort(runs)) == 0).any():
                    stretch = np.repeat(np.arange(len(first)), size)
                    order = np.lexsort((runs, stretch))
                    again = (np.diff(runs[order]) == 0) & (np.diff(stretch[order]) == 0)
                    own = np.unique(stretch[order][1:][again])
                    # A second, different stretch makes its runs compared one by one.
                    found.append(np.stack([anchors[first[own]], ~hashes[own]]))
            anchor, stretch = np.concatenate(found, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(stretch)], ["anchor", "stretch"])

    return collect_marks(
        rows.select("text").mapInArrow(find, "anchor long, stretch long").groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("n > 1")
        .select(F.col("anchor").alias("value"), F.expr("if(a = b, 1L, 3L)").alias("mark")))


def find_stretches(rows: DataFrame, marks: np.ndarray, min_words: int) -> DataFrame:
    """Every stretch whose anchor is marked: its ``anchor``, ``stretch`` (a hash of its runs), ``id``, the place
    ``at`` of its first word, its ``size`` in runs, the ``line`` it starts in, ``turns`` (the runs before which a
    new line starts), and where it starts and ends in characters (``start, stop``). If its runs have to be compared
    one by one, also their hashes ``runs`` and where each starts and ends (``starts, stops``)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for number, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                runs, anchors = runs_and_anchors(text, min_words)
                if not len(runs):
                    continue
                first, size, hashes = cut_stretches(runs, anchors)
                mark = marks_of(marks, anchors[first])
                first, size, hashes, mark = (x[mark > 0] for x in (first, size, hashes, mark))
                if not len(first):
                    continue
                end = np.cumsum(size)
                begin = end - size
                place = np.arange(end[-1]) - np.repeat(begin, size)
                at = np.repeat(first, size) + place
                starts, ends, breaks = word_places(text)
                start, stop = starts[at], ends[at + min_words - 1]
                line = np.searchsorted(breaks, start)
                turns = np.where(place > 0, np.diff(line, prepend=0), 0)
                single = np.repeat(mark > 1, size)
                found.append((np.full(len(first), number), anchors[first], hashes, first, size, line[begin], start[begin],
                              stop[end - 1], np.add.reduceat(turns, begin), np.repeat(place, turns),
                              np.where(mark > 1, size, 0), runs[at[single]], start[single], stop[single]))
            if not found:
                continue
            number, anchor, stretch, *numbers, n_turns, turns, n_runs, runs, starts, stops = map(np.concatenate, zip(*found))

            def lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))

            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), batch.column(0).take(pa.array(number)),
                *(pa.array(c.astype(np.int32)) for c in numbers), lists(n_turns, turns.astype(np.int32)),
                lists(n_runs, runs.view(np.int64)), *(lists(n_runs, c.astype(np.int32)) for c in (starts, stops))],
                ["anchor", "stretch", "id", "at", "size", "line", "start", "stop", "turns", "runs", "starts", "stops"])

    return rows.mapInArrow(find, f"anchor long, stretch long, id {rows.schema['id'].dataType.simpleString()}, at int, "
                                 "size int, line int, start int, stop int, turns array<int>, runs array<long>, "
                                 "starts array<int>, stops array<int>")


def line_of(line: str, turns: str, run: str) -> Column:
    """The line in which a run of a stretch starts."""
    return F.expr(f"if(size({turns}) = 0, {line}, {line} + size(filter({turns}, t -> t <= {run})))")


def is_repeated(min_words: int) -> Column:
    """Whether what occurs ``n`` times from ``keep`` to ``last`` does more than overlap itself."""
    return (F.col("n") > 1) & (~F.col("keep.id").eqNullSafe(F.col("last.id"))
                               | (F.col("last.at") - F.col("keep.at") >= min_words))


def compare_runs(kinds: DataFrame, min_words: int) -> DataFrame:
    """The parts of different stretches ``kinds`` in which every run is repeated, with the same distance to its first
    occurrence: ``stretch``, its runs ``low`` to ``high``, ``keep`` (``id, at, line`` of the first occurrence of
    run ``low``) and ``n`` (most occurrences of a run in it)."""
    run = ["anchor", "run"]
    part = ["anchor", "stretch", "keep_id", "distance"]
    return (kinds.select("anchor", "stretch", "keep", "last", "n", F.posexplode("runs").alias("place", "run"))
            .withColumn("keep", F.struct("keep.id", (F.col("keep.at") + F.col("place")).alias("at"), line_of("keep.line", "keep.turns", "place").alias("line")))
            .withColumn("last", F.struct("last.id", (F.col("last.at") + F.col("place")).alias("at")))
            .select("anchor", "stretch", "place", F.min("keep").over(Window.partitionBy(*run)).alias("keep"),
                    F.max("last").over(Window.partitionBy(*run)).alias("last"),
                    F.sum("n").over(Window.partitionBy(*run)).alias("n"))
            .where(is_repeated(min_words))
            .withColumn("keep_id", F.col("keep.id")).withColumn("distance", F.col("keep.at") - F.col("place"))
            .withColumn("part", F.col("place") - F.row_number().over(Window.partitionBy(*part).orderBy("place")))
            .groupBy(*part, "part").agg(F.min("place").alias("low"), F.max("place").alias("high"),
                                        F.min("keep").alias("keep"), F.max("n").alias("n"))
            .select("stretch", "low", "high", "keep", "n"))


def repeated_runs(rows: DataFrame, min_words: int) -> DataFrame:
    """The longest passages of ``rows`` (``id, text``) in which every run of ``min_words`` words occurs
    elsewhere too: ``id, paragraph`` (the line it starts in), ``start, length`` in characters, ``keep_id,
    keep_paragraph`` (where its first occurrence starts), ``group_size`` (most occurrences of a run in it)
    and ``removed`` (whether it is a later occurrence). Runs that only overlap themselves are not repeated."""
    found = stored(find_stretches(rows, mark_anchors(rows, min_words), min_words), "stretches")
    kinds = stored(found.groupBy("stretch").agg(
        F.min(F.struct("id", "at", "line", "turns")).alias("keep"), F.max(F.struct("id", "at")).alias("last"),
        F.count(F.lit(1)).alias("n"), F.first("anchor").alias("anchor"), F.first("size").alias("size"),
        F.first("runs").alias("runs")), "stretch_kinds")
    whole = kinds.where((F.size("runs") == 0) & is_repeated(min_words)).select(
        "stretch", F.lit(0).alias("low"), (F.col("size") - 1).alias("high"),
        F.struct("keep.id", "keep.at", "keep.line").alias("keep"), "n")
    single = kinds.where(F.size("runs") > 0)
    crowded = F.broadcast(single.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor"))
    parts = (whole.union(compare_runs(single.join(crowded, "anchor", "left_anti").repartition("anchor"), min_words))
             .union(compare_runs(single.join(crowded, "anchor", "left_semi"), min_words)))
    later = F.col("first") - F.col("keep.at")
    same = F.col("id").eqNullSafe(F.col("keep.id"))
    places = (found.drop("anchor", "runs").join(parts, "stretch").withColumn("first", F.col("at") + F.col("low"))
              .where(~same | (later == 0) | (later >= min_words))
              .select("id", F.col("keep.id").alias("keep_id"), (~same | (later != 0)).alias("removed"), "first",
                      (F.col("at") + F.col("high")).alias("end"),
                      line_of("line", "turns", "low").alias("paragraph"),
                      F.coalesce(F.get("starts", "low"), "start").alias("start"),
                      F.coalesce(F.get("stops", "high"), "stop").alias("stop"),
                      F.col("keep.line").alias("keep_paragraph"), "n"))
    passage = ["id", "keep_id", "removed"]
    before = Window.partitionBy(*passage).orderBy("first", "end")
    return (places.withColumn("reached", F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("passage", F.count(F.when(F.col("first") > F.col("reached") + 1, 1))
                        .over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*passage, "passage")
            .agg(F.min(F.struct("first", "paragraph", "start", "keep_paragraph")).alias("first"),
                 F.max("stop").alias("stop"), F.max("n").alias("group_size"))
            .select("id", "first.paragraph", F.col("first.start").cast("long").alias("start"),
                    (F.col("stop") - F.col("first.start")).cast("long").alias("length"), "keep_id",
                    "first.keep_paragraph", "group_size", "removed"))

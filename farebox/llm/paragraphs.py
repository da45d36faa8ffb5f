"""Repeated passages across documents: paragraphs that are near copies of each other, and equal runs of words.

Every paragraph gets a MinHash signature over its word shingles, cut into bands. Paragraphs that agree
in a band meet, their exact Jaccard similarity decides, and linked paragraphs form a group of which one
stays. Large meetings are cut into blocks, and each pair of blocks is compared by itself with one matrix
product, so that no task holds a whole meeting and only links leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.components import connected_components
from farebox.llm.marks import collect_marks, marks_of
from farebox.llm.runs import repeated_runs
from farebox.session import stored

#: With these, 998 in 1000 pairs at a similarity of 0.8 share a band, and 4 in 10 at 0.5.
BANDS, ROWS = 16, 5
#: Paragraphs of a meeting in one block (about).
BLOCK = 128
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = _RANDOM.integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(words: list[bytes], shingle_words: int = 5) -> np.ndarray:
    """A 64-bit hash of every run of ``shingle_words`` words, or of all words if there are fewer."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(shingle_words, len(words))
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        mixed = (mixed ^ hashes[k:len(hashes) - n + 1 + k]) * _MIX[k % len(_MIX)]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a paragraph."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 256):
        least = np.minimum(least, (shingles[at:at + 256, None] * _FACTORS).min(0))
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each of ``signatures``."""
    least = (signatures >> np.uint64(7)).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), least.shape[:2])
    for k in range(ROWS):
        keys = (keys ^ least[:, :, k]) * _MIX[k]
        keys ^= keys >> np.uint64(31)
    return keys


def split_paragraphs(text: str, min_words: int) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """``line, start, length, words`` of every line of at least ``min_words`` words and of every run of
    shorter lines that has as many together."""
    start, short, first = 0, [], None
    for place, line in enumerate([*text.split("\n"), None]):
        words = [] if line is None else line.encode("utf-8", "surrogatepass").lower().split()
        if line is None or len(words) >= min_words:
            if len(short) >= min_words:
                yield first[0], first[1], end - first[1], short
            if line is None:
                return
            yield place, start, len(line), words
            short, first = [], None
        elif words:
            first, end = first or (place, start), start + len(line)
            short += words
        start += len(line) + 1


def paragraph_keys(texts: DataFrame, min_words: int, shingle_words: int) -> DataFrame:
    """The ``hash`` and band ``keys`` of every paragraph in the only column of ``texts``; copies may be left out."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text in batch.column(0):
                for *_, words in split_paragraphs(text.as_py() or "", min_words):
                    name = xxhash.xxh3_64_intdigest(b" ".join(words))
                    if name not in found:
                        found[name] = signature(shingle_hashes(words, shingle_words))
            keys = band_keys(np.array(list(found.values()), np.uint64)).reshape(-1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.fromiter(found, np.uint64, len(found)).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, BANDS), pa.int32()),
                                         pa.array(keys.view(np.int64)))], ["hash", "keys"])

    return texts.mapInArrow(find, "hash long, keys array<long>")


def find_paragraphs(rows: DataFrame, min_words: int, marks: np.ndarray) -> DataFrame:
    """Every paragraph of at least ``min_words`` words in ``rows`` (``id, text``): ``id, paragraph`` (its first line,
    from 0), ``start, length`` in characters, ``hash`` of its words and, where that is marked, the ``words``
    (lower-cased A-Z, one blank between them)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, out = [], []
            for row, text in enumerate(batch.column(1)):
                for place, start, length, words in split_paragraphs(text.as_py() or "", min_words):
                    joined = b" ".join(words)
                    at.append(row)
                    out.append((place, start, length, xxhash.xxh3_64_intdigest(joined), joined))
            place, start, length, hashes, joined = zip(*out) if out else [()] * 5
            hashes = np.array(hashes, np.uint64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at, pa.int64())), pa.array(place, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(hashes.view(np.int64)),
                pa.array(joined, pa.binary(), mask=marks_of(marks, hashes) == 0)],
                ["id", "paragraph", "start", "length", "hash", "words"])

    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, paragraph int, start long, "
                                 "length long, hash long, words binary")


def find_meetings(keys: DataFrame) -> DataFrame:
    """Which different paragraphs share a band key: ``meeting, hash`` and into how many ``blocks`` the meeting is
    cut. Keys shared by the same paragraphs make one meeting."""
    who = Window.partitionBy("key")
    members = [F.count("hash").over(who), F.min("hash").over(who), F.max("hash").over(who), F.bit_xor("hash").over(who)]
    return (keys.groupBy("hash").agg(F.first("keys").alias("keys")).select("hash", F.explode("keys").alias("key"))
            .select("hash", *(m.alias(f"_{k}") for k, m in enumerate(members))).where("_0 > 1")
            .select(F.xxhash64("_0", "_1", "_2", "_3").alias("meeting"), "hash",
                    F.ceil(F.col("_0") / BLOCK).cast("int").alias("blocks")).distinct())


def linked_rows(shingles: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set of shingles the first one it is linked to, directly or through others, by a Jaccard
    similarity of at least ``similarity``."""
    sets = [np.unique(s) for s in shingles]
    sizes = np.array([len(s) for s in sets], np.float32)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))[column >= 0]
    has = np.zeros((len(sets), max(1, int(shared.sum()))), np.float32)
    has[row, column[column >= 0]] = 1
    common = has @ has.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(linked, first[None, :], len(sets)).min(1)
        if (lower == first).all():
            return first
        first = lower


def compare_meetings(members: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Links ``u, v`` among ``members`` (``meeting, hash, words``, ``meeting`` sorted together)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, hashes, words = None, [], []

        def links() -> Iterator[tuple[int, int]]:
            if len(hashes) > 1:
                first = linked_rows([shingle_hashes(w.split(), shingle_words) for w in words], similarity)
                yield from ((hashes[i], hashes[k]) for i, k in enumerate(first) if i != k)

        for batch in batches:
            found = []
            for at, h, w in zip(*(c.to_pylist() for c in batch.columns)):
                if at != meeting:
                    found += links()
                    meeting, hashes, words = at, [], []
                hashes.append(h)
                words.append(w)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["u", "v"])
        found = list(links())
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["u", "v"])

    return members.select("meeting", "hash", "words").mapInArrow(compare, "u long, v long")


def repeated_passages(docs: DataFrame, min_words: int = 50, shingle_words: int = 5, similarity: float = 0.8,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All that documents share: near copies of paragraphs (see ``repeated_paragraphs``) and, with the same
    columns, equal runs of at least ``min_words`` words wherever they begin and end (see
    ``runs.repeated_runs``), unless a paragraph's row already says the same of them.

    Rows may overlap. Whatever is removed has an earlier occurrence, so one always stays."""
    alike = repeated_paragraphs(docs, min_words, shingle_words, similarity, id_col, text_col)
    equal = repeated_runs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), min_words)
    both = (alike.withColumn("whole", F.lit(True))
            .unionByName(equal.withColumnRenamed("id", id_col).withColumn("whole", F.lit(False))))
    before = Window.partitionBy(id_col).orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stop = F.col("start") + F.col("length")
    covered = F.greatest(F.max(F.when(F.col("whole") & F.col("removed"), stop)).over(before),
                         F.when(~F.col("removed"), F.max(F.when(F.col("whole"), stop)).over(before)))
    return both.withColumn("covered", F.coalesce(covered, F.lit(-1))).where(F.col("whole") | (F.col("covered") < stop)) \
        .drop("whole", "covered")


def repeated_paragraphs(docs: DataFrame, min_words: int = 50, shingle_words: int = 5, similarity: float = 0.8,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every paragraph that has a copy or near copy elsewhere: ``id_col, paragraph, start,
    length`` (where it is, in characters), ``keep_id, keep_paragraph`` (the one of its group that
    stays: the smallest id and place), ``group_size`` and ``removed``.

    Paragraphs are lines of at least ``min_words`` words, and runs of shorter lines that have as many
    together; case (A-Z) and white space do not matter.
    They are linked at a Jaccard similarity of ``similarity`` over runs of ``shingle_words`` words.
    Null and empty texts have no paragraphs, repeated rows are copies of each other, other columns are
    ignored, and an empty table gives an empty result. A 64-bit hash stands for a paragraph's words."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    meeting = stored(find_meetings(paragraph_keys(rows.select("text"), min_words, shingle_words)), "meetings")
    marks = collect_marks(meeting.select(F.col("hash").alias("value"), F.lit(1).cast("long").alias("mark")))
    found = stored(find_paragraphs(rows, min_words, marks), "paragraphs")
    words = found.where("words is not null").select("hash", "words").dropDuplicates(["hash"])
    own = F.pmod(F.xxhash64("hash"), F.col("blocks")).cast("int")
    members = (meeting.join(words, "hash").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.xxhash64("meeting", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
                       "hash", "words")
               .repartition("meeting").sortWithinPartitions("meeting", "hash"))
    linked = connected_components(compare_meetings(members, shingle_words, similarity))
    places = found.select("id", "paragraph", "start", "length", "hash")
    sets = stored(places.groupBy("hash").agg(F.min(F.struct("id", "paragraph")).alias("keep"), F.count(F.lit(1)).alias("n"))
                  .join(linked.withColumnRenamed("node", "hash"), "hash", "left")
                  .withColumn("component", F.coalesce("component", "hash")), "paragraph_sets")
    groups = (sets.groupBy("component").agg(F.min("keep").alias("keep"), F.sum("n").alias("group_size"))
              .where("group_size > 1"))
    groups = stored(sets.select("hash", "component").join(groups, "component").drop("component"), "paragraph_groups")
    return places.join(groups, "hash").select(
        F.col("id").alias(id_col), "paragraph", "start", "length", F.col("keep.id").alias("keep_id"),
        F.col("keep.paragraph").alias("keep_paragraph"), "group_size",
        (~F.struct("id", "paragraph").eqNullSafe(F.col("keep"))).alias("removed"))

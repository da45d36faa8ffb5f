"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints at most three bits apart meet half-way: with one third of the bits left out, each
emits itself and every variant with one bit flipped, and for at least one of the three ways to
leave out bits the two emit a common variant. So an equality join on variants finds every close
pair, and keys of over 40 bits keep chance meetings rare even among billions of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.components import connected_components
from farebox.session import reliable_checkpoint

MAX_BITS = 3
#: Words handled at a time, which bounds the memory that a very long text needs.
WORDS_AT_ONCE = 500_000
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, as an unsigned integer: a bit is set if it is
    set in over half of the shingles' XXH64 hashes (seed 42). A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle; a text without words, or null, gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, WORDS_AT_ONCE):
        part = words[at:min(n, at + WORDS_AT_ONCE) + shingle_words - 1]
        shingles = (zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words
                    else [part])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), "<u8")
        octets = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            counts[8 * k:8 * k + 8] += np.bincount(octets[:, k], minlength=256) @ _BITS_OF_BYTE
    return sum(1 << i for i in np.flatnonzero(2 * counts > n).tolist())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id, fp`` for every row, ``fp`` holding the 64 bits as a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                              np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))],
                                             ["id", "fp"])

    return rows.mapInArrow(of_batches, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def close_pairs(fps: DataFrame) -> DataFrame:
    """All pairs ``u < v`` of the different fingerprints in column ``fp`` at most three bits apart.

    Of the variants that a pair shares, only one counts as the meeting point: the fingerprints
    themselves if they agree outside the bits left out, else the variant where ``u`` flips the
    lower bit position (or none)."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    variants = []
    for part in range(3):
        kept = [b for b in range(64) if b % 3 != part]
        mask = signed(sum(1 << b for b in kept))
        variants += [F.struct(F.lit(part).cast("byte").alias("part"), F.lit(mask).alias("mask"),
                              F.lit(b).cast("byte").alias("flip"),
                              F.lit(signed(1 << b) if b >= 0 else 0).cast("long").alias("bit"))
                     for b in [-1, *kept]]
    # A fingerprint becomes over a hundred rows, so even a small table is spread over all tasks first.
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    emitted = (fps.select("fp").distinct().repartition(tasks).withColumn("x", F.explode(F.array(*variants)))
               .select("fp", F.col("x.part").alias("part"), F.col("x.flip").alias("flip"),
                       F.col("fp").bitwiseAND(F.col("x.mask")).bitwiseXOR(F.col("x.bit"))
                       .alias("variant")))
    # Before they become variants the fingerprints look small enough to broadcast; the variants are not.
    a, b = emitted.alias("a"), emitted.hint("merge").alias("b")
    return a.join(b, F.expr(f"""
        a.variant = b.variant and a.part = b.part and a.fp < b.fp
        and (a.flip < b.flip or a.flip = -1 and b.flip = -1)
        and bit_count(a.fp ^ b.fp) <= {MAX_BITS}""")) \
        .select(F.col("a.fp").alias("u"), F.col("b.fp").alias("v")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """For every row ``id_col, fingerprint, component_id``: documents whose fingerprints differ in
    at most three bits are linked, and ``component_id`` is the smallest id reachable over links.

    Null and empty texts have fingerprint zero and are linked like any other. A row with a null id
    belongs to its component but never names it. Repeated rows stay repeated. Other columns are
    ignored; an empty table gives an empty result."""
    rows = reliable_checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    groups = reliable_checkpoint(rows.groupBy("fp").agg(F.min("id").alias("least")))
    linked = connected_components(close_pairs(groups)).withColumnRenamed("node", "fp")
    groups = groups.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = reliable_checkpoint(groups.join(names, "component").select("fp", "component_id"))
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    A document is an id with its text, so different texts that share an id are judged apart; of those in
    one group, and of documents without an id in a group that has none, an arbitrary but fixed one stays.
    Rows that repeat both id and text stay or go together."""
    key = F.unhex(F.sha2(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("\n"),
                                  F.coalesce(F.col(text_col), F.lit(""))), 256))
    # Named by a struct, the smallest name of a group tells which document stays: ids first, null last.
    named = docs.select(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"),
                                 key.alias("key")).alias("row"), F.col(text_col).alias("text"))
    gone = near_duplicates(named, "row", "text").where(F.col("row.key") != F.col("component_id.key")) \
        .select(F.col("row.key").alias("_gone")).distinct()
    return docs.join(gone, key == gone["_gone"], "left_anti")

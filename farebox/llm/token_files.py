"""Token ids of a corpus as compressed files that can be read in parallel and from any place.

Ids are coded with a range asymmetric numeral system: one table of frequencies, shared by all blocks, gives
frequent ids short codes. Within a block neighbouring ids go to different lanes, which numpy codes together.
The lanes' states are saved at regular steps, with a checksum of the ids that follow, so that reading can
start at any of these checkpoints and notices damage.

A folder of token files holds two Parquet tables: ``frequencies`` (one row for each id) and ``blocks``. A
block holds whole documents, and blocks are independent of each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.encoding import Vocabulary
from farebox.session import new_run_dir

#: Ids coded together, steps from one checkpoint to the next, and ids after which a block ends with its document.
LANES, STEPS, BLOCK_IDS = 1024, 256, 1 << 20
#: States stay between this and 2**63; 32 bits move out of or into a state at a time.
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
#: A row of ``blocks``: the task that wrote it and its number there, the task's ids before it, its own number of
#: ids, its documents' keys and numbers of ids, and the coded ids.
BLOCK = ("part int, block long, before long, n long, keys array<{key}>, lengths array<long>, states binary, "
         "words_at array<long>, checksums array<long>, words binary")


class Block(NamedTuple):
    """Coded ids. ``states`` has a row of lane states for each checkpoint, ``words_at`` the place in
    ``words`` where each begins to read, ``checksums`` the CRC-32 of the ids up to the next one."""

    n: int
    states: np.ndarray
    words_at: np.ndarray
    checksums: np.ndarray
    words: np.ndarray


class Coder:
    """Codes ids below ``len(frequencies)``. Frequencies add up to a power of two; an id whose frequency
    is 0 cannot be coded."""

    def __init__(self, frequencies: np.ndarray):
        self._often = frequencies.astype(np.uint64)
        self._start = np.cumsum(self._often) - self._often
        slots = int(self._often.sum())
        self._bits, self._slot = np.uint64(slots.bit_length() - 1), np.uint64(slots - 1)
        self._id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> Block:
        lanes = min(LANES, len(ids) // STEPS + 1)
        state, words, n_words = np.full(lanes, LOWEST), [], 0
        states, words_left, checksums = [], [], []
        # Decoding runs forwards, so encoding runs backwards.
        for at in reversed(range(0, len(ids), lanes)):
            part = ids[at:at + lanes]
            often, x = self._often[part], state[:len(part)]
            full = x >= often << (np.uint64(63) - self._bits)
            words.append(x[full].astype(np.uint32))
            n_words += len(words[-1])
            x = np.where(full, x >> WORD, x)
            whole = x // often
            state[:len(part)] = (whole << self._bits) + x - whole * often + self._start[part]
            if at % (lanes * STEPS) == 0:
                states.append(state.copy())
                words_left.append(n_words)
                checksums.append(zlib.crc32(np.ascontiguousarray(ids[at:at + lanes * STEPS], "<u4")))
        return Block(len(ids), np.array(states[::-1], np.uint64).reshape(-1, lanes),
                     n_words - np.array(words_left[::-1], np.int64), np.array(checksums[::-1], np.int64),
                     np.concatenate([np.empty(0, np.uint32), *reversed(words)]))

    def decode(self, block: Block, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from place ``first`` up to ``last``, read from the checkpoint before ``first`` on."""
        last = block.n if last is None else min(last, block.n)
        apart = block.states.shape[1] * STEPS
        start = first // apart
        parts = [self._from_checkpoint(block, k) for k in range(start, -(-last // apart))]
        return np.concatenate([np.empty(0, np.uint32), *parts])[first - start * apart:last - start * apart]

    def _from_checkpoint(self, block: Block, k: int) -> np.ndarray:
        state, at = block.states[k].copy(), int(block.words_at[k])
        lanes = len(state)
        ids = np.empty(min(lanes * STEPS, block.n - k * lanes * STEPS), np.uint32)
        for i in range(0, len(ids), lanes):
            x = state[:len(ids) - i]
            slot = x & self._slot
            part = ids[i:i + lanes] = self._id_at[slot]
            x = self._often[part] * (x >> self._bits) + slot - self._start[part]
            low = np.flatnonzero(x < LOWEST)
            x[low] = x[low] << WORD | block.words[at:at + len(low)]
            at += len(low)
            state[:len(x)] = x
        if zlib.crc32(ids.astype("<u4", copy=False)) != block.checksums[k]:
            raise ValueError("token file is damaged: checksums differ")
        return ids


def scaled_frequencies(counts: np.ndarray, bits: int = 20) -> np.ndarray:
    """``counts`` scaled so that they add up to ``2**bits`` (more where the ids need it); ids that occur keep
    at least 1."""
    slots = 1 << max(bits, int(np.count_nonzero(counts) * 4).bit_length())
    scaled = np.maximum((counts / max(counts.sum(), 1) * slots).astype(np.int64), counts > 0)
    while (over := int(scaled.sum()) - slots) > 0:
        most = scaled.argmax()
        scaled[most] -= min(over, scaled[most] // 2)
    scaled[scaled.argmax()] -= over
    return scaled


def _id_type(rank_file: str | Path) -> str:
    """The shortest integers that hold all ids of a vocabulary."""
    vocabulary = Vocabulary.read(rank_file)
    return "<u2" if vocabulary.ranks.count("\n") + len(vocabulary.special) < 1 << 16 else "<u4"


def _token_ids(docs: DataFrame, rank_file: str | Path, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id, ids`` for every row: the ids of its text and ``end_id`` as bytes of 16-bit integers, or of 32-bit ones
    for large vocabularies (``_id_type``)."""
    vocabulary, id_type = Vocabulary.read(rank_file), _id_type(rank_file)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.append(vocabulary.ids(t.as_py() or ""), np.uint32(end_id)).astype(id_type).tobytes()
                   for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids binary")


def _count_ids(tokens: DataFrame, id_type: str) -> np.ndarray:
    """How often each id occurs; tasks count their rows, the driver gets one row for each id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.concatenate([np.frombuffer(ids.as_buffer(), id_type) for ids in batch.column(0)]),
                                minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    rows = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect()
    counts = np.zeros(max((token for token, _ in rows), default=0) + 1, np.int64)
    for token, n in rows:
        counts[token] = n
    return counts


def write_token_files(docs: DataFrame, rank_file: str | Path, folder: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every row, each ending in ``end_id``, to the new ``folder`` in ascending order of
    ``id_col``.

    A null or empty text is the end id alone. Null ids come first; rows that repeat an id are written each, in
    any order among themselves. Other columns are ignored; an empty table gives files without blocks."""
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'token_files')}/ids"
    _token_ids(docs, rank_file, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    tokens, id_type = spark.read.parquet(path), _id_type(rank_file)
    frequencies = scaled_frequencies(_count_ids(tokens, id_type))
    spark.createDataFrame([(token, int(n)) for token, n in enumerate(frequencies)], "token long, frequency long") \
        .coalesce(1).write.parquet(f"{folder}/frequencies")
    key = tokens.schema["id"].dataType.simpleString()
    (tokens.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
     .mapInArrow(_encode_blocks(frequencies, id_type), BLOCK.format(key=key))
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def _encode_blocks(frequencies: np.ndarray, id_type: str):
    """A task that turns rows ``id, ids, part`` into coded blocks of whole documents."""
    def whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("id", "ids", "part"))):
                rows.append(row)
                held += len(row[1].as_buffer()) // np.dtype(id_type).itemsize
                if held >= BLOCK_IDS:
                    yield rows
                    rows, held = [], 0
        if rows:
            yield rows

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before = Coder(frequencies), 0
        for number, rows in enumerate(whole_documents(batches)):
            keys, ids = [key.as_py() for key, _, _ in rows], [np.frombuffer(i.as_buffer(), id_type) for _, i, _ in rows]
            block = coder.encode(np.concatenate(ids).astype(np.uint32))
            yield pa.RecordBatch.from_arrays([
                pa.array([rows[0][2].as_py()], pa.int32()), pa.array([number]), pa.array([before]), pa.array([block.n]),
                pa.array([keys], pa.list_(rows[0][0].type)), pa.array([[len(i) for i in ids]]),
                pa.array([block.states.astype("<u8").tobytes()]), pa.array([block.words_at.tolist()]),
                pa.array([block.checksums.tolist()]), pa.array([block.words.astype("<u4").tobytes()])],
                ["part", "block", "before", "n", "keys", "lengths", "states", "words_at", "checksums", "words"])
            before += block.n

    return encode


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, ids`` for every document in ``folder``: the number of ids of all documents before it, and
    its own ids as unsigned 32-bit integers, lowest byte first. Damaged blocks stop the job."""
    frequencies = np.array([r["frequency"] for r in spark.read.parquet(f"{folder}/frequencies")
                            .orderBy("token").collect()])
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each task that wrote blocks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                words_at = row["words_at"].values.to_numpy()
                ids = coder.decode(Block(
                    row["n"].as_py(), np.frombuffer(row["states"].as_buffer(), "<u8").reshape(len(words_at), -1), words_at,
                    row["checksums"].values.to_numpy(), np.frombuffer(row["words"].as_buffer(), "<u4")))
                ends = np.cumsum(row["lengths"].values.to_numpy())
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, pa.array(starts + row["before"].as_py()),
                     pa.array([ids[a:b].astype("<u4", copy=False).tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    [id_col, "start", "ids"])

    key = blocks.schema["keys"].dataType.elementType.simpleString()
    return placed.select("before", "n", "keys", "lengths", "states", "words_at", "checksums", "words") \
        .mapInArrow(decode, f"`{id_col}` {key}, start long, ids binary")

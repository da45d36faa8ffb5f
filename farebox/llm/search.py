"""Ranked word search: which documents answer each of a stated set of queries best.

A document's score depends only on how often it holds the queries' words and on its length. Documents that agree in
both form a class. Classes are scored, each once, and only the best ones are taken apart into documents again. A class
is found by a hash and told from others by its content.

Scores are whole numbers, so they do not depend on the order in which they are added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import new_run_dir, reliable_checkpoint

#: Queries served by one pass over the documents. Tasks hold their words in memory.
QUERIES_AT_ONCE = 5000
#: Classes that a task scores together.
CLASSES_AT_ONCE = 256
#: Words are runs of letters and digits; of the signs outside ASCII all count as letters. Only A-Z are lower-cased.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, in order."""
    return text.translate(LETTERS).split()


class Queries(NamedTuple):
    """Queries as tasks receive them. ``number`` numbers their different words; the queries that hold word ``w``
    are ``holders[starts[w]:starts[w + 1]]``."""

    number: dict[bytes, int]
    starts: np.ndarray
    holders: np.ndarray
    n: int

    @staticmethod
    def of(texts: list[str | None]) -> "Queries":
        number, pairs = {}, []
        for query, text in enumerate(texts):
            pairs += [(number.setdefault(word, len(number)), query)
                      for word in sorted(set(words((text or "").encode())))]
        word, query = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        return Queries(number, np.searchsorted(word, np.arange(len(number) + 1)), query, len(texts))


def _word_bags(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``id, n, bag`` for every row: its number of words, and as bytes the numbers of those in ``number``, ascending,
    followed by how often each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1):
                found = words(text.as_py() or b"")
                bag = Counter(map(number.get, found))
                del bag[None]
                sizes.append(len(found))
                bags.append(np.array(sorted(bag.items()), np.uint32).reshape(-1, 2).T.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                                             ["id", "n", "bag"])

    return docs.mapInArrow(count, "id long, n long, bag binary")


def _holding_documents(bags: DataFrame, n_words: int) -> np.ndarray:
    """How many documents hold each numbered word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_words, np.int64)
        for batch in batches:
            held = [np.frombuffer(bag.as_buffer(), np.uint32).reshape(2, -1)[0] for bag in batch.column(0)]
            counts += np.bincount(np.concatenate([np.empty(0, np.uint32), *held]), minlength=n_words)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_words)), pa.array(counts)], ["word", "docs"])

    held = np.zeros(n_words, np.int64)
    for word, n in bags.select("bag").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs")).collect():
        held[word] = n
    return held


def _scores(queries: Queries, weights: np.ndarray, bags: list[np.ndarray], m: np.ndarray) -> np.ndarray:
    """The score of each bag (a row) for each query (a column)."""
    word, often = np.concatenate(bags, axis=1).astype(np.int64)
    of = np.repeat(np.arange(len(bags)), [bag.shape[1] for bag in bags])
    gain = weights[word] * (1_000_000_000 * often // (1000 * often + 20 * m[of]))
    first, holders = queries.starts[word], queries.starts[word + 1] - queries.starts[word]
    # Every word's gain goes to all queries that hold it.
    place = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders - first, holders)
    cell = np.repeat(of, holders) * queries.n + queries.holders[place]
    # Sums stay far below 2**53, where doubles hold whole numbers exactly.
    return np.bincount(cell, np.repeat(gain, holders), len(bags) * queries.n).astype(np.int64).reshape(-1, queries.n)


def _best_classes(classes: DataFrame, queries: Queries, weights: np.ndarray, k: int) -> DataFrame:
    """``query, score, first, code, m, bag``: for each query the ``k`` best classes of every task, equal scores by
    their smallest document id, ``first``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Columns: query, score, first, row in ``kept``; those of the best classes so far.
        best, kept, least = np.empty((0, 4), np.int64), [], np.ones(queries.n, np.int64)
        for rows in batched(chain.from_iterable(batch.to_pylist() for batch in batches), CLASSES_AT_ONCE):
            scores = _scores(queries, weights, [np.frombuffer(r["bag"], np.uint32).reshape(2, -1) for r in rows],
                             np.array([r["m"] for r in rows]))
            at, query = np.nonzero(scores >= least)
            first = np.array([r["first"] for r in rows])
            best = np.concatenate([best, np.stack([query, scores[at, query], first[at], at + len(kept)], axis=1)])
            best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
            place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
            best = best[place < k]
            full = best[place[place < k] == k - 1]
            least[full[:, 0]] = full[:, 1]
            used, new = np.unique(best[:, 3], return_inverse=True)
            kept = [kept[i] if i < len(kept) else rows[i - len(kept)] for i in used]
            best[:, 3] = new
        yield pa.RecordBatch.from_pylist(
            [{"query": q, "score": s, **kept[i]} for q, s, _, i in best.tolist()],
            pa.schema([("query", pa.int64()), ("score", pa.int64()), ("first", pa.int64()), ("code", pa.int64()),
                       ("m", pa.int64()), ("bag", pa.binary())]))

    return classes.select("first", "code", "m", "bag").mapInArrow(
        score, "query long, score long, first long, code long, m long, bag binary")


def _search(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query, rank, id, score`` for queries numbered by their place in ``texts``."""
    spark, queries = docs.sparkSession, Queries.of(texts)
    path = f"{new_run_dir(spark, 'word_bags')}/bags"
    _word_bags(docs, queries.number).write.parquet(path)
    bags = spark.read.parquet(path)
    n_docs, n_words = bags.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = _holding_documents(bags, len(queries.number))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)

    bags = bags.where("octet_length(bag) > 0") \
        .withColumn("m", F.expr(f"50 + 50 * n * {n_docs}L div {max(n_words, 1)}L")) \
        .withColumn("code", F.xxhash64("m", "bag"))
    classes = bags.groupBy("code", "m", "bag").agg(F.min("id").alias("first"))
    # The best k documents of a query are in its best k classes: each class before another has a better document.
    order = [F.col("score").desc(), "first"]
    best = reliable_checkpoint(_ranked(_best_classes(classes, queries, weights, k), "query", order, k))
    # At most k hashes for each query, so this list is small; rows that pass it are compared in full below.
    codes = F.broadcast(best.select("code").distinct())
    members = _ranked(bags.join(codes, "code", "left_semi"), ["code", "m", "bag"], ["id"], k)
    found = best.drop("rank").join(members.drop("rank"), ["code", "m", "bag"])
    return _ranked(found, "query", [F.col("score").desc(), "id"], k).select("query", "rank", "id", "score")


def _ranked(rows: DataFrame, group, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``. Tasks drop what cannot be among them before rows move."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text",
                     queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """``item_col, rank, id_col, score``: for every row of ``items`` the ``k`` documents that score highest, if above
    0; equal scores by ascending ``id_col``, a whole number.

    A word's weight falls with the number of documents that hold it. Each occurrence in a document adds less than the
    one before, and less in long documents. A null or empty text holds no words. Repeated rows rank each; a null id
    ranks last among equal scores. Other columns are ignored; an empty table gives an empty result. The driver takes
    ``queries_at_once`` rows of ``items`` at a time, and each such block is a pass over all documents."""
    spark = docs.sparkSession
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    item_type = asked.schema["item"].dataType.simpleString()
    result = spark.createDataFrame([], f"`{item_col}` {item_type}, rank int, `{id_col}` long, score long")
    for block in batched(asked.toLocalIterator(), queries_at_once):
        names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(block)], f"query long, item {item_type}")
        found = _search(rows, [row["text"] for row in block], k).join(F.broadcast(names), "query")
        result = result.union(found.select("item", "rank", F.nullif("id", last), "score"))
    return result

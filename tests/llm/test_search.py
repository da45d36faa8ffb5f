"""Ranked word search against a plain loop over all documents, on made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from farebox.llm import search

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bag(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").translate(A_TO_Z)))


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    bags = [(i, b) for i, b in ((i, bag(text)) for i, text in docs) if b]
    n_docs, n_words, held = len(bags), sum(b.total() for _, b in bags), Counter(w for _, b in bags for w in b)
    result = []
    for item, text in items:
        found = []
        for i, b in bags:
            m = 50 + 50 * b.total() * n_docs // n_words
            found.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                               * (10**9 * b[w] // (1000 * b[w] + 20 * m)) for w in bag(text) if w in b), i))
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1) if score < 0]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.4, int(n)) if x < 500) for n in rng.integers(1, 80, 300)]
    # Copies in different order of words and with other words that no item holds belong to one class.
    copies = [" ".join(reversed(texts[0].split()))] * 40 + [texts[1]] * 30
    return [*enumerate([*texts, *copies, None, "", "?! \x7f", "Élan ÉLAN élan", "W1-w2_W3", "w7 " * 40_000])]


ITEMS = [(1, "w1 w2 w3 w3"), (2, "W4, w5; w300"), (3, "Élan"), (4, None), (5, "--"), (6, "unseen"), (6, "w7 w8 w9")]


@pytest.mark.parametrize("k, at_once", [(50, 5000), (3, 2), (1, 5000)])
def test_ranks_are_those_of_a_plain_loop(spark, rows, k, at_once):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, bag string, n long")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = search.search_documents(docs, items, k, queries_at_once=at_once).collect()
    assert sorted(map(tuple, found)) == ranked(rows, ITEMS, k)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (9, "c"), (8, "c"), (7, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    found = search.search_documents(docs, items).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [5, 5, None]
    assert search.search_documents(docs.limit(0), items).collect() == []
    assert search.search_documents(docs, items.limit(0)).collect() == []

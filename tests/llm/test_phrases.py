"""Collocations against plain counting, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import phrases

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mined(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    often, n = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            often.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1)
                         for i in range(len(words) - k + 1))
    found = {p: a for p, a in often.items() if a >= least and len(p[1]) > 1}
    longer = Counter()
    for (lang, p), a in found.items():
        for i in range(len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p):
                    longer[lang, p[i:j]] = max(longer[lang, p[i:j]], a)
    by_lang = defaultdict(list)
    for (lang, p), a in found.items():
        if 100 * longer[lang, p] < 50 * a:
            score, k = min((10**6 * a * a // (often[lang, p[:k]] * often[lang, p[k:]]), k) for k in range(1, len(p)))
            by_lang[lang].append((-score, -a, " ".join(p).encode(), often[lang, p[:k]], often[lang, p[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, rows in by_lang.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    plain = [" ".join(f"{'Ww'[x % 2]}{x}" + "".join(rng.choice(["", ",", "\n", "\t"], 1, p=[.8, .1, .05, .05]))
                      for x in rng.zipf(1.5, 60) if x < 99) for _ in range(150)]
    odd = [None, "", " ", "a b c " * 200, "New York City!" * 30, "é è ç " * 12, "one two three four " * 15 + "\x0b" + "two three " * 3]
    return [([None, "en", "de"][i % 3], text) for i, text in enumerate([*plain, *odd, *odd])]


@pytest.mark.parametrize("longest, least, top, at_once", [(3, 10, 2000, 10**6), (3, 4, 7, 100), (4, 10, 50, 10**6)])
def test_phrases_are_those_of_plain_counting(spark, rows, monkeypatch, longest, least, top, at_once):
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", 2000)
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "lang string, text string, phrase string, a long")
    found = phrases.find_collocations(docs, longest, least, top, phrases_at_once=at_once).collect()
    assert sorted(map(tuple, found)) == mined(rows, longest, least, top) != []


def test_texts_are_read_as_often_however_many_phrases_are_frequent(spark, rows):
    reads = []
    for at_once in (10**6, 20):
        seen = spark.sparkContext.accumulator(0)

        def watched(batches, seen=seen):
            for batch in batches:
                seen.add(len(batch))
                yield batch

        docs = spark.createDataFrame(rows, "lang string, text string").mapInArrow(watched, "lang string, text string")
        phrases.find_collocations(docs, 3, 4, phrases_at_once=at_once).collect()
        reads.append(seen.value)
    assert reads[0] == reads[1] == 4 * len(rows)


@pytest.mark.parametrize("seed", range(5))
def test_trie_leads_to_its_phrases_only(seed):
    rng = np.random.default_rng(seed)
    some = [("en" if x % 2 else "de", [b"%d" % w for w in rng.zipf(1.3, x % 4) if w < 400]) for x in rng.integers(0, 99, 900)]
    some = [(lang, words) for i, (lang, words) in enumerate(some) if (lang, words) not in some[:i]]
    trie, states = phrases.build_trie(pa.table({"lang": [lang for lang, _ in some],
                                                 "phrase": [b" ".join(words).decode() for _, words in some]}))
    reached = {}
    for lang, words in some:
        state = np.zeros(1, np.int64)
        for number in (trie.languages[lang], *map(trie.number.get, words)):
            _, state = trie.step(state, np.array([number]))
        reached[lang, *words] = state.item()
    assert [*reached.values()] == states.tolist() and len({*reached.values()}) == len(some)
    for (lang, *words), state in reached.items():
        on, to = trie.step(np.full(len(trie.number) + 1, state), np.arange(len(trie.number) + 1))
        after = {tuple(w[:len(words) + 1]) for other, w in some if other == lang and w[:len(words)] == words and len(w) > len(words)}
        assert {trie.number[w[-1]] for w in after} == {*on.tolist()}


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []

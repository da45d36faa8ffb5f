"""Phrases whose words occur together far more often than apart, for each language.

Two steps find how often phrases occur. First every phrase adds to the tally of its hash, one length after the other;
a phrase takes part only if its first and its last words can be frequent themselves. A tally is never too low, so that
phrases whose tally stays under the limit can be left out safely. The rest are counted exactly: each text position gives
the longest phrase from there that can be frequent, equal ones are added up, and tasks move them through a trie over word
numbers, held in two arrays, one word at a time. So a phrase also counts for its beginnings, and the texts are read as often
however many phrases are frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.joins import skew_safe_join
from farebox.session import reliable_checkpoint

#: Phrases that a task puts into one trie.
PHRASES_AT_ONCE = 500_000
#: Bytes of text that a task looks at together.
TEXT_AT_ONCE = 2 << 20
#: Size of the filters of hashes that can be frequent. When they fill up, more phrases are counted, with the same result.
FILTER_BITS = 27
#: Slices in which the phrases of a language are ranked first.
SLICES = 64
#: Places tried together for the words that can follow a part of a phrase.
WINDOW = 4096
#: Phrases do not reach over these signs.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Marks a break. It cannot occur in UTF-8.
BREAK = b"\xff"
FOLDED = bytes.maketrans(BREAKS + b"\t", BREAK * len(BREAKS) + b" ").lower()
#: Odd, so that no part of a hash is lost when words are added to a phrase.
MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: list[bytes]) -> list[bytes]:
    """The words of texts in UTF-8, in order and with A-Z lower-cased, and ``BREAK`` wherever phrases end."""
    return BREAK.join(texts).translate(FOLDED).replace(BREAK, b" " + BREAK + b" ").split()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of many rows ``lang, text`` of one language at a time."""
    texts, sizes = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts[lang].append(text.as_py())
            sizes[lang] += len(texts[lang][-1])
            if sizes[lang] >= TEXT_AT_ONCE:
                yield lang, split_words(texts.pop(lang))
                del sizes[lang]
    for lang, rest in texts.items():
        yield lang, split_words(rest)


def _numbered(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The words as numbers, and the different words in order of these. ``BREAK`` is 0."""
    number = defaultdict(count(1).__next__, {BREAK: 0})
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words)), [*number]


def _hashes(lang: str, codes: np.ndarray, different: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words from one to ``longest``, where phrases of that length start and their hashes."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different))[codes]
    start = np.flatnonzero(codes)
    code = np.full(len(start), np.uint64(xxhash.xxh64_intdigest(lang)))
    for length in range(longest):
        inside = start + length < len(codes)
        inside[inside] = codes[start[inside] + length] != 0
        start, code = start[inside], code[inside]
        code = (code ^ code >> np.uint64(32)) * MIX + hashes[start + length]
        yield start, code


def _passes(code: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in a filter."""
    bit = code & np.uint64((1 << FILTER_BITS) - 1)
    return (known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _tallies(texts: DataFrame, length: int, shorter: np.ndarray | None) -> DataFrame:
    """``code, n`` for the lower halves of the hashes of phrases of ``length`` words, added up in each task first.
    ``shorter`` is the filter of the phrases with one word less."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            *_, before, (start, code) = [None, *_hashes(lang, *_numbered(words), length)]
            if length > 1:
                can_be = np.zeros(len(words), bool)
                can_be[before[0]] = _passes(before[1], shorter)
                code = code[can_be[start] & can_be[start + 1]]
            code, n = np.unique(code.astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int32)), pa.array(n)], ["code", "n"])

    return texts.mapInArrow(tally, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _frequent_hashes(texts: DataFrame, longest: int, least: int) -> list[np.ndarray]:
    """For each number of words a filter with the bits of all phrases that can occur ``least`` times."""
    filters, bit = [], F.col("code").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    for length in range(1, longest + 1):
        cells = (_tallies(texts, length, filters[-1] if filters else None).where(F.col("n") >= least)
                 .select(F.shiftright(bit, 6).cast("int").alias("cell"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
                 .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
        filters.append(np.zeros(1 << FILTER_BITS - 6, np.uint64))
        filters[-1][cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return filters


def _different_runs(codes: np.ndarray, start: np.ndarray, length: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """One index for each different run ``codes[start:start + length]``, and how often it is there. Codes are
    under ``words`` and, in runs, over 0."""
    key, most = np.zeros(len(start), np.int64), 1
    codes = np.append(codes, np.zeros(length.max(initial=0), np.int64))
    for k in range(length.max(initial=0)):
        if most > (1 << 62) // words:
            key, most = np.unique(key, return_inverse=True)[1], len(key)
        key, most = key * words + np.where(k < length, codes[start + k], 0), most * words
    return np.unique(key, return_index=True, return_counts=True)[1:]


def _longest_phrases(texts: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """``lang, phrase, n``: from each text position the longest phrase whose hash, like those of its beginnings, is in
    the filter for its length, and how often it comes up. Where there is none it is the phrase of no words."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            codes, different = _numbered(words)
            length = np.zeros(len(codes), np.int64)
            for size, ((start, code), known) in enumerate(zip(_hashes(lang, codes, different, len(shared.value)), shared.value)):
                length[start[(length[start] == size) & _passes(code, known)]] += 1
            start = np.flatnonzero(codes)
            first, n = _different_runs(codes, start, length[start], len(different))
            start, length = start[first], length[start[first]]
            ends = np.cumsum(length)
            places = np.repeat(start - ends + length, length) + np.arange(length.sum())
            split = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                             pa.array(different, pa.binary()).take(pa.array(codes[places])))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()),
                                              pc.binary_join(split, b" ").cast(pa.string()), pa.array(n)], ["lang", "phrase", "n"])

    return texts.mapInArrow(find, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


class Trie(NamedTuple):
    """A trie in two arrays. From state ``s``, word number ``w`` leads to state ``base[s] + w`` if ``parent`` says that
    this place belongs to ``s``. Languages are numbered like words and lead on from state 0."""

    number: dict[bytes, int]
    languages: dict[str, int]
    base: np.ndarray
    parent: np.ndarray

    def step(self, state: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the states have a next one for their number, and these next states."""
        to = self.base[state] + number
        on = np.flatnonzero(self.parent[to] == state)
        return on, to[on]


def build_trie(phrases: pa.Table) -> tuple[Trie, np.ndarray]:
    """The trie of the phrases in columns ``lang, phrase``, and each phrase's state."""
    split = pc.split_pattern(phrases["phrase"].cast(pa.binary()), b" ").combine_chunks()
    words = split.flatten().dictionary_encode()
    langs = phrases["lang"].combine_chunks().dictionary_encode()
    # Common words first: their numbers are close together then, which keeps the arrays dense. The phrase of no
    # words is split into an empty one.
    often = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
    place = np.empty(len(often), np.int64)
    place[np.argsort(-often, kind="stable")] = np.arange(1, len(often) + 1)
    number = dict(zip(words.dictionary.to_pylist(), place.tolist()))
    languages = {lang: i for i, lang in enumerate(langs.dictionary.to_pylist(), 1)}
    sizes = np.where(pc.equal(phrases["phrase"], "").to_numpy(), 0, np.diff(split.offsets.to_numpy()))
    # Symbols still to come start at ``at`` and stop at ``end``.
    at, symbols = split.offsets.to_numpy()[:-1].astype(np.int64), place[words.indices.to_numpy()]
    end = at + sizes
    # Nodes are numbered level by level; node 0 is the root.
    node, edges, n = np.zeros(len(phrases), np.int64), [], 0
    going, symbol = np.arange(len(phrases)), langs.indices.to_numpy().astype(np.int64) + 1
    while len(going):
        edge, which = np.unique(node[going] << 32 | symbol, return_inverse=True)
        node[going] = n + 1 + which
        edges.append(edge)
        n += len(edge)
        going = going[at[going] < end[going]]
        symbol = symbols[at[going]]
        at[going] += 1
    edges = np.concatenate([np.empty(0, np.int64), *edges])
    base, parent, state = _placed(edges >> 32, edges & 0xFFFFFFFF, max(len(number), len(languages)))
    return Trie(number, languages, base, parent), state[node]


def _placed(above: np.ndarray, symbols: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places for nodes ``1, 2, ...`` with these parents and symbols: ``base, parent`` and each node's state."""
    order = np.lexsort((symbols, above))
    nodes, first, size = np.unique(above[order], return_index=True, return_counts=True)
    free = np.ones(2 * (len(above) + most) + 2, bool)
    free[0] = False
    base_of, state, at = np.zeros(len(above) + 1, np.int64), np.zeros(len(above) + 1, np.int64), 1
    for family in np.argsort(-size, kind="stable"):
        if size[family] == 1:
            break
        children = order[first[family]:first[family] + size[family]]
        steps = symbols[children] - symbols[children[0]]
        while True:
            if at + steps[-1] + WINDOW > len(free):
                free = np.append(free, np.ones(len(free) + steps[-1] + WINDOW, bool))
            fits = free[at:at + WINDOW].copy()
            for step in steps[1:].tolist():
                fits &= free[at + step:at + step + WINDOW]
            if fits.any():
                break
            at += WINDOW
        places = at + int(fits.argmax()) + steps
        free[places] = False
        state[children + 1], base_of[nodes[family]] = places, places[0] - symbols[children[0]]
    # Families of one take whatever is left free.
    single = size == 1
    children = order[first[single]]
    free = np.append(free, np.ones(len(children), bool))
    places = np.flatnonzero(free)[:len(children)]
    state[children + 1], base_of[nodes[single]] = places, places - symbols[children]
    # Any number added to any base stays within the arrays; a negative place counts from their end, which is unused.
    base = np.zeros(state.max() + 2 * most + 2, np.int32)
    parent = np.full(len(base), -1, np.int32)
    base[state] = base_of
    parent[state[1:]] = state[above]
    return base, parent, state


def add_beginnings(phrases: pa.Table) -> pa.Table:
    """``lang, phrase, n`` for the given phrases and all their beginnings, down to the phrase of no words: how many
    of the ``n`` occurrences reach each one's state in the trie of the phrases."""
    trie, _ = build_trie(phrases)
    split = pc.split_pattern(phrases["phrase"], " ").combine_chunks()
    words, offsets = split.flatten(), split.offsets.to_numpy()
    # The phrase of no words is split into an empty one, which is a number that leads nowhere.
    encoded = words.dictionary_encode()
    codes = np.array([trie.number[w.encode()] for w in encoded.dictionary.to_pylist()], np.int64)[encoded.indices.to_numpy()]
    row, n = np.arange(len(phrases)), phrases["n"].to_numpy()
    _, state = trie.step(np.zeros(len(row), np.int64), np.array([*map(trie.languages.get, phrases["lang"].to_pylist())]))
    length, found = 0, []
    while len(row):
        # One of the phrases that reach a state spells it.
        _, first, which = np.unique(state, return_index=True, return_inverse=True)
        reached = np.zeros(len(first), np.int64)
        np.add.at(reached, which, n[row])
        at = row[first]
        places = offsets[at][:, None] + np.arange(length)
        spelled = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * length, pa.int32()), words.take(pa.array(places.ravel())))
        found.append(pa.table({"lang": phrases["lang"].take(pa.array(at)), "phrase": pc.binary_join(spelled, " "), "n": reached}))
        more = offsets[row] + length < offsets[row + 1]
        row, state = row[more], state[more]
        on, state = trie.step(state, codes[offsets[row] + length])
        row, length = row[on], length + 1
    return pa.concat_tables(found)


def count_phrases(texts: DataFrame, longest: int, least: int, phrases_at_once: int = PHRASES_AT_ONCE) -> DataFrame:
    """``lang, phrase, f`` for all phrases of up to ``longest`` words that occur ``least`` times or more in rows
    ``lang, text`` (without nulls, text as bytes). The phrase of no words counts all words of the language."""
    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows >= phrases_at_once:
                yield from add_beginnings(pa.Table.from_batches(waiting)).to_batches()
                waiting, rows = [], 0
        if rows:
            yield from add_beginnings(pa.Table.from_batches(waiting)).to_batches()

    found = _longest_phrases(texts, _frequent_hashes(texts, longest, least))
    return (found.mapInArrow(advance, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == "")))


def _parts(phrase: Column, first: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, lang_col: str = "lang",
                      text_col: str = "text", phrases_at_once: int = PHRASES_AT_ONCE) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two to ``longest`` words.

    ``a`` is how often the phrase occurs, ``n`` how many words the language has. Cut in two, the parts occur ``l`` and
    ``r`` times; the score ``1000000 * a * a / (l * r)``, rounded down, is that of the worst cut, ties to the first.
    Phrases that occur under ``least`` times are left out, and so are those that at least half the time are part of
    one longer phrase. Equal scores rank by ``a``, then by phrase.

    A null language is ``und``; null and empty texts have no words; repeated rows count each. Other columns are
    ignored; an empty table gives an empty result. A task counts about ``phrases_at_once`` phrases together."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = reliable_checkpoint(count_phrases(texts, longest, least, phrases_at_once)
                                 .withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))))
    phrases = counts.where("words > 1").withColumnRenamed("f", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    for name, part in (("l", _parts(F.col("phrase"), F.lit(1), F.col("k"))),
                       ("r", _parts(F.col("phrase"), F.col("k") + 1, F.col("words")))):
        cuts = skew_safe_join(cuts.withColumn("part", part), counts.select("lang", F.col("phrase").alias("part"), F.col("f").alias(name)),
                              ["lang", "part"], "inner", salt_from="phrase").drop("part")
    big = "cast({} as decimal(15, 0))".format
    cuts = cuts.withColumn("score", F.expr(f"1000000 * ({big('a')} * {big('a')}) div ({big('l')} * {big('r')})"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))

    # Every run of words inside a longer phrase, with the longer phrase's count.
    inside = (phrases.where("words > 2")
              .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
              .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
              .groupBy("lang", _parts(F.col("phrase"), F.col("first"), F.col("size")).alias("phrase"))
              .agg(F.max("a").alias("longer")))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    # Slices of a language are ranked first, so that no task gets all phrases of a common one.
    order = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    ranked = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
    for group in (["lang", "slice"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))) \
            .where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

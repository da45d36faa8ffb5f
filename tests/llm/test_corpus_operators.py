"""Operators on small made-up texts, each against a brute-force rule, with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import (exact, fingerprints, language, mixing, packing, paragraphs, simhash, tokens, toxicity,
                         urls)
from farebox.functions.components import connected_components
from farebox.llm.encoding import encoder

RANKS = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"
DOC = "doc_id long, text string, lang string, source string, n_chars long, id string, size string"


def words(seed: int, n: int, of: int = 4000) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, of, n)]


def texts() -> list[str | None]:
    long = words(1, 3000)
    return [None, "", " ", "one", "one", "one  two\tthree", "one two three", "One two three", "é ñ 中文 😀",
            " ".join(long), " ".join(long), " ".join([*long[:1500], "changed", *long[1501:]]), "x" * 9000,
            "x" * 9000 + "y", "a\n\nb\n", "12 ?! 34", *(" ".join(words(s, 60)) for s in range(2, 12))]


@pytest.fixture(scope="module")
def docs(spark):
    """The extra columns carry names that the operators use inside."""
    return spark.createDataFrame([(i, t, None, [None, "b", "a"][i % 3], None, "clash", "clash")
                                  for i, t in enumerate(texts())], DOC).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("block_bytes, hash_bits", [(4096, 64), (7, 64), (16, 4)])
def test_equal_texts_share_a_name_at_any_block_size(docs, block_bytes, hash_bits):
    found = {r["doc_id"]: r for r in exact.group_copies(docs, block_bytes=block_bytes, hash_bits=hash_bits).collect()}
    every = [normal(t) for t in texts()]
    assert len(found) == len(every)
    for i, text in enumerate(every):
        same = [k for k, other in enumerate(every) if other == text]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (same[0], len(same), i == same[0])
        assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_copies_keeps_whole_rows_once(docs):
    kept = exact.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(normal(r["text"]) for r in kept.collect()) == sorted({normal(t) for t in texts()})


def test_components_of_chains_and_stars(spark):
    chain = [(i + 1, i) for i in range(10, 40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    rows = connected_components(spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "u long, v long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {**{i: 10 for i in range(10, 41)},
                                                         **{i: 100 for i in range(100, 130)}}
    assert len(rows) == 61


def test_close_fingerprints_are_found_whichever_bits_differ(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 1 << 64, 40, dtype=np.uint64)]
    near = [b ^ sum(1 << int(k) for k in rng.choice(64, n % 6, replace=False)) for n, b in enumerate(base)]
    values = sorted({*base, *near, 0, 1 << 63, (1 << 64) - 1, (1 << 64) - 8})
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    found = simhash.close_pairs(spark.createDataFrame([(signed(v),) for v in values], "fp long")).collect()
    expected = {frozenset((signed(a), signed(b))) for a in values for b in values
                if a < b and (a ^ b).bit_count() <= 3}
    assert {frozenset(r) for r in map(tuple, found)} == expected and len(found) == len(expected) > 20


def test_variants_are_never_broadcast_however_small_their_fingerprints_look(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1m")
    try:
        pairs = simhash.close_pairs(spark.range(2000).select(F.xxhash64("id").alias("fp")))
        assert pairs.collect() == []
        final = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "BroadcastExchange" not in final
    finally:
        spark.conf.set(limit, before)


def test_fingerprints_are_spread_over_all_tasks_before_they_become_variants(spark):
    pairs = simhash.close_pairs(spark.range(50).withColumnRenamed("id", "fp"))
    assert pairs.collect() != []
    assert "Exchange RoundRobinPartitioning" in pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_near_duplicates_match_all_pairs(docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.fingerprint(t) for t in texts()]
    assert [found[i]["fingerprint"] for i in range(len(prints))] == [f"{p:016x}" for p in prints]
    label = list(range(len(prints)))
    for _ in label:
        label = [min(label[k] for k, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i]["component_id"] for i in range(len(prints))] == label
    assert found[11]["component_id"] == found[9]["component_id"] == 9


def test_fingerprint_does_not_depend_on_how_much_is_read_at_once(monkeypatch):
    text = " ".join(words(5, 1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 7)
    assert simhash.fingerprint(text) == whole


def test_one_document_of_each_near_group_stays_even_if_ids_repeat(spark):
    own, shared = words(3, 400), words(4, 4000)
    near = [*shared[:2000], "changed", *shared[2001:]]
    assert (simhash.fingerprint(" ".join(shared)) ^ simhash.fingerprint(" ".join(near))).bit_count() <= 3
    own, shared, near = map(" ".join, (own, shared, near))
    rows = [(1, own), (1, shared), (0, near), (None, shared), (None, None), (None, ""), (2, "alone in its group")]
    table = spark.createDataFrame([(i, t, None, None, None, "clash", "clash") for i, t in rows], DOC)
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    # Null and empty texts without an id are the same document, so both rows stay.
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in kept.collect()) == sorted(
        [(1, own), (-1, near), (-1, ""), (-1, ""), (2, "alone in its group")])


def test_mix_takes_each_source_near_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_AT_ONCE", 300)
    rows = [(i, " ".join(["w"] * (1 + i % 40)), ["a", "b", "c", None][min(3, i % 13)]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [r.asDict() for r in mixing.mix_sources(table, [5, 2, 1]).collect()]
    assert sorted(mixed, key=lambda r: r["doc_id"]) == sorted(
        (r.asDict() for r in mixing.mix_sources(table.repartition(5), [5, 2, 1]).collect()), key=lambda r: r["doc_id"])
    source, taken, sizes, targets = dict((i, s) for i, _, s in rows), {}, {}, {}
    for r in mixed:
        s = source[r["doc_id"]]
        assert r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"]
        taken[s], sizes[s], targets[s] = taken.get(s, 0) + r["taken"], r["source_size"], r["target"]
    total, level = sum(sizes.values()), {"a": 5, "b": 2, "c": 1, None: 5}
    full = {s for s in sizes if targets[s] == 3 * sizes[s]}
    rest = total - sum(3 * sizes[s] for s in full)
    for s in sizes:
        if s not in full:
            assert targets[s] == pytest.approx(rest * level[s] / sum(level[k] for k in sizes if k not in full))
            assert targets[s] <= 3 * sizes[s]
        assert abs(taken[s] - targets[s]) <= 40
    assert sum(targets.values()) == pytest.approx(total) and full


def test_packed_pieces_are_the_documents_tokens(docs):
    capacity = 64
    found = packing.pack_documents(docs.union(docs.limit(3)), RANKS, capacity).collect()
    encode, pieces, sequences = encoder(RANKS.read_text()).encode_ordinary, {}, {}
    for r in found:
        pieces.setdefault(r["doc_id"], set()).add((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts()):
        ids = array("I", [*encode(text or ""), 0])
        ends = list(range(len(ids), 0, -capacity))[::-1]
        starts = [0, *ends[:-1]]
        assert pieces[i] == {(k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(starts, ends))}
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
    rooms = []  # first fit, longest first
    for n in sorted((r["length"] for r in found), reverse=True):
        at = next((k for k, room in enumerate(rooms) if room >= n), None)
        if at is None:
            rooms.append(capacity - n)
        else:
            rooms[at] -= n
    assert len(sequences) <= len(rooms)


def test_filling_is_the_fullest_there_is():
    rng = np.random.default_rng(8)
    for _ in range(60):
        sizes = rng.integers(1, 30, 9).tolist()
        counts = {s: sizes.count(s) for s in sizes}
        chosen = packing.fullest_filling(counts, 40)
        first, sums = max(sizes), {0}
        rest = list(sizes)
        rest.remove(first)
        for s in rest:
            sums |= {x + s for x in sums if x + s <= 40 - first}
        assert sum(s * n for s, n in chosen.items()) == first + max(sums)
        assert all(n <= counts[s] for s, n in chosen.items())


def test_token_counts_match_greedy_longest_match(docs):
    import base64

    vocabulary = {base64.b64decode(line.split()[0]) for line in RANKS.read_text().splitlines()}

    def greedy(part: bytes) -> int:
        n = 0
        while part:
            part, n = part[next(k for k in range(len(part), 0, -1) if part[:k] in vocabulary):], n + 1
        return n

    found = {r["doc_id"]: r["tokens"] for r in tokens.count_tokens(docs, RANKS).collect()}
    assert found == {i: sum(greedy(p.encode()) for p in tokens.PARTS.findall(t or "")) for i, t in enumerate(texts())}


def test_repeated_passages_near_and_exact(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "BLOCK", 4)
    passage = words(20, 80)
    copies = [" ".join([*passage[:40], f"new{i}", *passage[41:]]) for i in range(12)]
    alone = [" ".join(words(30 + i, 80)) for i in range(5)]
    rows = [(i, f"short line\n{c}\nend") for i, c in enumerate(copies)] + [(50 + i, a) for i, a in enumerate(alone)]
    rows += [(70, alone[0].upper()), (71, None), (72, ""), (73, "same few words"), (74, "same few words")]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Two copies differ in one word each: 66 of 86 runs of five words are the same, below 0.8.
    sets = [set(zip(*(c.split()[k:] for k in range(5)))) for c in copies]
    alike = len(sets[0] & sets[1]) / len(sets[0] | sets[1]) >= 0.8
    expected = {50, 70} | (set(range(12)) if alike else set())
    assert {r["doc_id"] for r in found} == expected
    assert {r["doc_id"] for r in found if not r["removed"]} == {50} | ({0} if alike else set())
    text = dict(rows)
    for r in found:
        assert len(text[r["doc_id"]][r["start"]:r["start"] + r["length"]].split()) == 80


def test_linked_rows_follow_exact_similarity():
    rng = np.random.default_rng(4)
    sets = [rng.choice(30, 20, replace=False).astype(np.uint64) for _ in range(40)]
    label = list(range(40))
    alike = lambda a, b: len({*a} & {*b}) / len({*a} | {*b}) >= 0.6
    for _ in label:
        label = [min(label[k] for k, b in enumerate(sets) if k == i or alike(a, b)) for i, a in enumerate(sets)]
    assert paragraphs.linked_rows(sets, 0.6).tolist() == label


def test_fingerprints_locate_edits(spark):
    rows = [(1, "First. Second.\nThird line.\n\nLast.", "First. Second.\nThird row.\n\nLast."), (2, None, ""), (3, "a", "b"),
            (4, "a\n\nb", "a\nb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string")
    found = {r["doc_id"]: r for r in fingerprints.compare_versions(table, {"other": "other"}).collect()}
    assert found[1]["changed_other"] == [(0, 1, 1, 1)] and 0.5 < found[1]["near_other"] < 1
    assert found[2]["near_other"] == 1 and found[2]["fingerprint"] == found[2]["other_fingerprint"]
    assert found[3]["near_other"] == 0
    assert found[4]["fingerprint"] != found[4]["other_fingerprint"]


def test_url_rules_and_what_they_teach(spark):
    rules = [urls.Rule("net", "/", "block"), urls.Rule("example.net", "/en/", "allow"),
             urls.Rule("shop.org", "/ads/a", "block")]
    rows = ["HTTP://WWW.Example.NET/en/1?x#y", "http://example.net/En/1", "http://internet/a", "no url", None,
            "http://a.net", "http://a.net/x?y/z", *(f"http://shop.org/ads/a{i}" for i in range(30)),
            "http://shop.org/ads/77", "http://shop.org/news/77"]
    found = [tuple(r)[1:] for r in urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"),
                                                   rules).orderBy("page_id").collect()]
    assert found[:7] == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/En/1", "net/", "block"),
        ("internet", "/a", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "", None, "allow"),
        ("a.net", "/x", "net/", "block")]
    # Nearly all numbered pages under /ads are blocked by a rule, so the one that no rule covers is too.
    assert found[-2:] == [("shop.org", "/ads/77", None, "block"), ("shop.org", "/news/77", None, "allow")]


def test_language_of_held_out_texts(spark):
    """Made-up languages with letters of their own frequencies."""
    rng = np.random.default_rng(2)
    letters = {"xa": "aeiklmn", "xb": "ourstdg", "xc": "éèàçlmn"}
    rows = [(i, " ".join("".join(rng.choice(list(letters[name]), 5)) for _ in range(30)), name)
            for i, name in enumerate(sorted(letters) * 60)]
    table = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 !?", "xa")], "doc_id long, text string, lang string")
    model = language.fit_language(table.where("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r for r in language.identify_languages(table, model).collect()}
    held_out = [(i, name) for i, _, name in rows if i % 4 == 2]
    assert sum(found[i]["lang_pred"] == name for i, name in held_out) >= 0.95 * len(held_out)
    assert {(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901)} == {("und", 0.0)}


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {"in": rng.standard_normal((256, 6)), "back": rng.standard_normal((2, 6))}
    x, pull = rng.integers(0, 5, (4, 3)), rng.standard_normal((4, 3, 2)).astype(np.float32)
    kept = []
    language._read(x, weights, kept)
    grads = language._unroll(x, pull, weights, kept)
    for name, at in (("in", (2, 1)), ("in", (3, 5)), ("back", (0, 2)), ("back", (1, 4))):
        sides = []
        for step in (1e-3, -1e-3):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += step
            sides.append(float((language._read(x, moved) * pull).sum(dtype=np.float64)))
        assert grads[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-3, rel=0.02, abs=2e-3)


def test_language_sample_is_the_same_however_large_the_table(spark, monkeypatch):
    """The sample holds the documents with the lowest hashed ids, also when most have no text."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 50 = 0, concat('word ', id), '') AS text", "'en' AS lang")
    lowest = docs.where("text <> ''").orderBy(F.xxhash64("doc_id")).limit(20).collect()
    monkeypatch.setattr(language, "train", lambda windows, labels, languages: windows)
    found = {bytes(w).decode().strip() for w in language.fit_language(docs, sample_rows=20)}
    assert found == {r.text for r in lowest}


def test_toxic_texts_of_several_kinds(spark):
    """Two made-up languages with insults of their own; each toxic text has some of them."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(900):
        kind, toxic = i % 2, int(i % 7 == 0)
        text = [f"{'ab'[kind]}{x}" for x in rng.integers(0, 500, 40)]
        rude = [["grumblat", "snorkwit", "fozzle"], ["brakkumo", "zintel", "okkaru"]][kind]
        rows.append((i, " ".join(text + toxic * [*rng.choice(rude, 2, replace=False)]), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = F.col("doc_id") % 5 == 0
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where(~held_out))
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table.where(held_out), model).collect()}
    assert np.mean([found[i] == toxic for i, _, toxic in rows if i % 5 == 0]) >= 0.97
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r["predicted"] for r in toxicity.score_toxicity(odd, model).collect()] == [0, 0]
    assert sorted(r["doc_id"] for r in toxicity.drop_toxic(odd, model).collect()) == [1, 2]


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string")
    results = [
        exact.group_copies(empty), exact.drop_copies(empty), simhash.near_duplicates(empty),
        simhash.drop_near_duplicates(empty), mixing.mix_sources(empty, [5, 2, 1]),
        mixing.repeat_documents(empty, [5, 2, 1]), packing.pack_documents(empty, RANKS), tokens.count_tokens(empty, RANKS),
        paragraphs.repeated_paragraphs(empty), fingerprints.compare_versions(empty, {"x": "lang"}), urls.judge_urls(pages, []),
        language.identify_languages(empty, language.fit_language(empty)),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels))]
    assert [r.count() for r in results] == [0] * len(results)

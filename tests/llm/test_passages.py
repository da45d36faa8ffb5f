"""Passages that documents share across line breaks and inside longer lines, on made-up texts."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from farebox.llm import paragraphs, runs
from farebox.session import checkpoint_dir, output_root


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 4000, n)]


def lines(text: list[str], size: int) -> str:
    return "\n".join(" ".join(text[k:k + size]) for k in range(0, len(text), size))


def test_near_copies_over_several_short_lines(spark):
    passage = words(1, 160)
    near = [*passage[:45], "new", *passage[46:90], "new", *passage[91:135], "new", *passage[136:]]
    rows = [(1, lines(passage, 31)), (2, " ".join(words(2, 60)) + "\n" + lines(near, 20)), (3, lines(words(3, 160), 31))]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["keep_id"], r["removed"]) for r in found} == {
        (1, 0, 1, False), (2, 1, 1, True)}
    text = dict(rows)
    assert all(len(text[r["doc_id"]][r["start"]:r["start"] + r["length"]].split()) == 160 for r in found)


def test_equal_runs_are_found_wherever_they_begin(spark):
    shared, own = words(10, 50), [words(20 + i, 400) for i in range(6)]
    texts = {
        1: " ".join([*own[0][:170], *shared, *own[0][170:]]),  # inside a long line
        2: lines([*own[1][:33], *shared, *own[1][33:]], 31),  # over line breaks
        3: " ".join([*own[2], *shared[:49]]),  # a word too short
        4: "é " + "\n\n".join([" ".join(own[3]), " ".join(shared).upper()]),
        5: "again " * 120, 6: "once " * 60, 7: None, 8: " ".join(own[5])}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = paragraphs.repeated_passages(table).collect()
    part = lambda r: texts[r["doc_id"]][r["start"]:r["start"] + r["length"]].lower().split()
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["removed"]) for r in found if r["doc_id"] < 5} == {
        (1, 1, 3, False), (2, 1, 3, True), (4, 1, 3, True)}
    assert all(part(r) == shared for r in found if r["doc_id"] < 5)
    # A text that repeats itself keeps the first run and loses what follows it.
    assert sorted((len(part(r)), r["removed"]) for r in found if r["doc_id"] >= 5) == [(50, False), (70, True)]


def test_every_run_is_covered_as_by_brute_force(spark):
    rng = np.random.default_rng(5)
    source = words(40, 300)
    texts = []
    for i in range(40):
        text = words(50 + i, 100)
        for _ in range(3):
            a, n = rng.integers(0, 250), rng.integers(5, 40)
            text += source[a:a + n] + words(int(rng.integers(1000, 9999)), 5)
        texts.append(text)
    places = {}
    for i, text in enumerate(texts):
        for k in range(len(text) - 11):
            places.setdefault(tuple(text[k:k + 12]), []).append((i, k))
    expected = {(i, k + j) for same in places.values() if len(same) > 1 for i, k in same for j in range(12)}
    table = spark.createDataFrame([(i, lines(t, 17)) for i, t in enumerate(texts)], "id long, text string")
    covered = set()
    for r in runs.repeated_runs(table, 12).collect():
        before = len(lines(texts[r["id"]], 17)[:r["start"]].split())
        size = len(lines(texts[r["id"]], 17)[r["start"]:r["start"] + r["length"]].split())
        covered |= {(r["id"], before + j) for j in range(size)}
    assert covered == expected and len(expected) > 500


def test_no_documents_share_no_passages(spark):
    assert paragraphs.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_shared_passages_take_little_disk(spark):
    def size_on_disk() -> int:
        return sum(p.stat().st_size for root in {checkpoint_dir(spark), output_root(spark)}
                   for p in Path(root.removeprefix("file:")).rglob("*") if p.is_file())

    shared = words(70, 3000)
    rows = [(i, " ".join([*words(71 + i, 60), *shared[i:], *words(171 + i, 60)])) for i in range(40)]
    before = size_on_disk()
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(40))
    assert size_on_disk() - before < 2 * sum(len(text) for _, text in rows)


def test_stretches_with_many_neighbours_give_the_same_runs(spark, monkeypatch):
    shared = words(80, 20)
    texts = [[*words(81 + i, 30), *shared, *words(181 + i, 30), *["again"] * (i + 10)] for i in range(12)]
    table = spark.createDataFrame([(i, lines(t, 7)) for i, t in enumerate(texts)], "id long, text string")
    few = sorted(map(tuple, runs.repeated_runs(table, 12).collect()), key=repr)
    monkeypatch.setattr(runs, "CROWDED", 2)
    assert sorted(map(tuple, runs.repeated_runs(table, 12).collect()), key=repr) == few
    assert {r[0] for r in few} == set(range(12))

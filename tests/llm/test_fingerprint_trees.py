"""Edits located in fingerprint trees, and trees compared with a plain construction, on made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from farebox.llm import fingerprints

LINES = "a\nb\nc\nd"


@pytest.mark.parametrize("text, other, edits", [
    (LINES, LINES, []),
    (LINES, "a\nc\nb\nd", [(0, 1, 1, 1), (0, 2, 1, 1)]),  # swapped
    (LINES, "a\nb\nnew\nc\nd", [(0, 2, 0, 1)]),  # added
    (LINES, "a\nd", [(0, 1, 2, 0)]),  # removed
    ("a\na\nb", "a\nb", [(0, 1, 1, 0)]),  # one of two equal lines removed
    (f"{LINES}\n\nx\ny\n\nlast", f"new\nb\nc\nd\n\nx\ny\n\nlast\nmore", [(0, 0, 1, 1), (2, 1, 0, 1)]),
    ("a\n\nb", "a\n\nnew\nsection\n\nb", [(1, None, 0, 1)]),
    ("a\n\nb", "a\nb", [(0, None, 2, 1)]),
    (None, "a", [(0, 0, 1, 1)]),
    ("a b", "a  b", [(0, 0, 1, 1)]),
])
def test_edits_are_located(spark, text, other, edits):
    table = spark.createDataFrame([(1, text, other)], "doc_id long, text string, other string")
    row = fingerprints.compare_versions(table, {"other": "other"}).first()
    assert [tuple(e) for e in row["changed_other"]] == edits
    assert (row["near_other"] == 1) == (text == other) == (row["fingerprint"] == row["other_fingerprint"])


def plain_tree(text: str) -> tuple[str, set[str]]:
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    cut = lambda line: [sha(p) for p in re.findall(r"[^.!?]{0,48}[.!?]*[ \t\n\x0b\f\r]*", line) if p]
    leaves = [[cut(line) for line in section.split("\n")] for section in text.split("\n\n")]
    root = sha(",".join(sha(",".join(sha(",".join(p)) for p in section)) for section in leaves))
    return root, {p for section in leaves for line in section for p in line}


def test_trees_equal_a_plain_construction(spark):
    rng = np.random.default_rng(8)
    signs = [*"abc é中😀.!? \n\t", "\n\n", "word ", "A sentence. "]
    texts = ["", "\n", "\n\n\n", "word " * 200_000] + ["".join(rng.choice(signs, rng.integers(1, 300))) for _ in range(60)]
    rows = [(i, t, texts[i - 1][:len(t) // 2] + t[len(t) // 2:]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string")
    for r in fingerprints.compare_versions(table, {"other": "other"}).collect():
        (root, x), (other, y) = map(plain_tree, rows[r["doc_id"]][1:])
        assert (r["fingerprint"], r["other_fingerprint"]) == (root, other)
        assert r["near_other"] == pytest.approx(1 if root == other else 2 * len(x & y) / (len(x) + len(y) + 1))
        assert bool(r["changed_other"]) == (root != other)

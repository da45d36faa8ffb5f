"""Compressed token files: exact round trips, reading from checkpoints, damage, and made-up odd texts."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from farebox.llm import packing, token_files

RANKS = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"
TEXTS = [None, "", "one two", "one two", "don't  stop\n\n", "é 中文 😀", "<|endoftext|> ends", "x" * 30_000, "word " * 30_000]


def ids_of(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(str(RANKS.with_suffix(".json")))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("n", [0, 1, 257, 5_000, 600_000])
def test_ids_come_back_whole_and_from_any_place(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids, minlength=1)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    for first, last in ((0, 1), (n // 3, n // 2), (n // 2, n), (n, n)):
        assert (coder.decode(block, first, last) == ids[first:last]).all()


def test_rare_ids_keep_a_code_and_common_ones_get_short_codes():
    ids = np.append(np.zeros(1 << 19, np.uint32), np.arange(50_000, dtype=np.uint32))
    frequencies = token_files.scaled_frequencies(np.bincount(ids))
    assert frequencies.sum() == 1 << 20 and frequencies.min() == 1
    coder = token_files.Coder(frequencies)
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    assert 4 * len(block.words) < len(ids) * 4 / 8


def test_damaged_words_are_noticed():
    ids = np.arange(5_000, dtype=np.uint32)
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids)))
    block = coder.encode(ids)
    words = block.words.copy()
    words[len(words) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block._replace(words=words))


def test_files_hold_every_document_in_order_of_ids(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 10_000)
    # The extra columns carry names that the files use inside.
    docs = spark.createDataFrame([(100 - i, t, "clash", i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string, part long").repartition(3)
    token_files.write_token_files(docs, RANKS, f"{scratch_dir}/files")
    found = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist())
             for r in token_files.read_token_files(spark, f"{scratch_dir}/files").collect()}
    expected, start = {}, 0
    for i, text in reversed([*enumerate(TEXTS)]):
        expected[100 - i] = (start, ids_of(text))
        start += len(expected[100 - i][1])
    assert found == expected


def test_repeated_and_missing_ids_and_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([(None, "b"), (3, "a"), (3, "a")], "doc_id long, text string")
    token_files.write_token_files(docs, RANKS, f"{scratch_dir}/files")
    rows = token_files.read_token_files(spark, f"{scratch_dir}/files").orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in rows] == [(None, 0), (3, 2), (3, 4)]
    token_files.write_token_files(docs.limit(0), RANKS, f"{scratch_dir}/empty")
    assert token_files.read_token_files(spark, f"{scratch_dir}/empty").collect() == []


def test_a_million_blanks_are_encoded_and_packed(spark):
    """The fast encoder gives up on such texts."""
    text = "a" + " " * 1_200_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert sum(r["length"] for r in packing.pack_documents(docs, RANKS).collect()) == len(ids_of(text))

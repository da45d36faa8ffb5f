"""Packing of made-up texts that contain the vocabulary's special token."""

from __future__ import annotations

import os
import zlib
from array import array
from pathlib import Path

from farebox.llm import packing
from farebox.llm.encoding import encoder

RANKS = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"


def test_special_token_has_its_own_id(spark):
    plain = encoder(RANKS.read_text(encoding="ascii")).encode_ordinary
    table = spark.createDataFrame([(1, "one  <|endoftext|> two"), (2, "<|endoftext")], "doc_id long, text string")
    found = {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in packing.pack_documents(table, RANKS).collect()}
    expected = {1: [*plain("one  "), 50256, *plain(" two"), 0], 2: [*plain("<|endoftext"), 0]}
    assert found == {i: (len(ids), zlib.crc32(array("I", ids))) for i, ids in expected.items()}

"""Token counts of English contractions."""

from __future__ import annotations

import os
from pathlib import Path

from farebox.llm import tokens

RANKS = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"


def test_endings_of_contractions_are_one_piece():
    counter = tokens.PieceCounter.of(RANKS.read_text(encoding="ascii"))
    for ending in ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d"):
        assert counter.count(ending) == 1
        assert counter.count("it" + ending) == counter.count("it") + 1
    assert counter.count("don't") == 2

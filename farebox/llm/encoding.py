"""The byte-level BPE encoder that tasks share."""

from __future__ import annotations

import base64
import json
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a text is split before its parts are encoded.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def encoder(ranks: str, special: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """The encoder for the text of a rank file (a base64 token and its id on each line) and special
    tokens, built once for each worker process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PARTS, special_tokens=dict(special), mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=2)
def slow_encoder(definition: str) -> Tokenizer:
    """The encoder for the text of a JSON file. It gives the same ids and takes any text."""
    return Tokenizer.from_str(definition)


class Vocabulary(NamedTuple):
    """A vocabulary as tasks receive it: the text of its rank file, the special tokens (text and id) and
    the text of the JSON file that lists them."""

    ranks: str
    special: tuple[tuple[str, int], ...]
    definition: str

    @staticmethod
    def read(rank_file: str | Path) -> "Vocabulary":
        """Read a rank file and the JSON file of the same name beside it."""
        definition = Path(rank_file).with_suffix(".json").read_text(encoding="utf-8")
        special = tuple((token["content"], token["id"]) for token in json.loads(definition)["added_tokens"])
        return Vocabulary(Path(rank_file).read_text(encoding="ascii"), special, definition)

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text. Where it contains a special token, it has that token's id."""
        try:
            return encoder(self.ranks, self.special).encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Its pattern matching runs out of stack within white space of about a million characters.
            return np.array(slow_encoder(self.definition).encode(text, add_special_tokens=False).ids, np.uint32)

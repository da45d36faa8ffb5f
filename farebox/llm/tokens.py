"""Token counts by greedy longest match, in one pass over each word.

A trie over the vocabulary carries failure links. When no piece can grow by the next letter, the
link leads to what is left after the pieces matched so far are split off, and the node knows how
many these are. So a word's count needs one step a byte and no list of pieces.
"""

from __future__ import annotations

import base64
import re
from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Endings of English contractions; words, numbers and runs of other signs, each with the blank before it;
#: then other white space. Together they are the whole text. Each is cut into pieces by itself.
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")


class PieceCounter:
    """Counts the pieces of words for a vocabulary of ``pieces``. Single bytes are always pieces."""

    def __init__(self, pieces: Iterable[bytes], most: int = 500_000):
        self._next: list[dict[int, int]] = [{}]
        ends = set()
        for piece in {*pieces, *(bytes([b]) for b in range(256))}:
            node = 0
            for byte in piece:
                if byte not in self._next[node]:
                    self._next[node][byte] = len(self._next)
                    self._next.append({})
                node = self._next[node][byte]
            ends.add(node)
        # For each node, the node left and the number of pieces split off when it cannot grow.
        self._fail, self._split = [0] * len(self._next), [0] * len(self._next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self._next[parent].items():
                queue.append(node)
                if node in ends:
                    self._split[node] = 1
                    continue
                # Below the root there is a piece to split off first: every byte is one.
                back, split = self._fail[parent], self._split[parent]
                while byte not in self._next[back]:
                    split += self._split[back]
                    back = self._fail[back]
                self._fail[node], self._split[node] = self._next[back][byte], split
        self._known: dict[str, int] = {}
        self._most = most

    @staticmethod
    @lru_cache(maxsize=2)
    def of(ranks: str) -> "PieceCounter":
        """The counter for the text of a rank file (a base64 piece and its id on each line), built
        once for each worker process."""
        return PieceCounter(base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line)

    def count_word(self, word: str) -> int:
        """Pieces that greedy longest match cuts ``word`` into."""
        following, fail, split = self._next, self._fail, self._split
        node = count = 0
        for byte in word.encode("utf-8", "surrogatepass"):
            while byte not in following[node]:
                count += split[node]
                node = fail[node]
            node = following[node][byte]
        while node:
            count += split[node]
            node = fail[node]
        return count

    def count(self, text: str) -> int:
        """Pieces of a text. Counts of its parts are remembered, at most ``most`` at a time."""
        known, pieces = self._known, 0
        for word in PARTS.findall(text):
            n = known.get(word)
            if n is None:
                n = self.count_word(word)
                if len(known) >= self._most:
                    known.clear()
                known[word] = n
            pieces += n
        return pieces


def count_tokens(docs: DataFrame, rank_file: str | Path, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, tokens`` for every row, repeated ones too: how many pieces of the vocabulary greedy
    longest match cuts the whole text into. A null or empty text has none. Other columns are
    ignored; an empty table gives an empty result. The driver reads ``rank_file``."""
    ranks = Path(rank_file).read_text(encoding="ascii")

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = PieceCounter.of(ranks)
        return pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return docs.select(F.col(id_col), count(text_col).alias("tokens"))

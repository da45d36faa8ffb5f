"""Language identification with a small recurrent network over bytes.

Texts are cut into windows of bytes. A gated recurrent network reads each window in both directions
and labels every byte with a language; a document's probabilities are the mean over its letters.
The network is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes in a window, and windows read side by side.
WINDOW, AT_ONCE = 64, 4096
UNKNOWN = "und"
#: Bytes that can be part of a letter.
_COUNTS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)], np.float32)


def has_letter(text: str) -> bool:
    """Whether a text holds a letter of any script. Fractions, Roman numerals and the like are none."""
    return any(map(str.isalpha, text))


def windows_of(text: str) -> np.ndarray:
    """The text's bytes as rows of ``WINDOW``, the last filled up with blanks."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.append(data, np.full(-len(data) % WINDOW, 32, np.uint8)).reshape(-1, WINDOW)


def _gates(x: np.ndarray, h: np.ndarray, p: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Update gate, reset gate, candidate and the recurrent part of the candidate for one step. A
    logistic function is a tanh of half its argument, which numpy computes faster."""
    n = h.shape[1]
    inward, back = p["in"][x], h @ p["back"]
    both = np.tanh((inward[:, :2 * n] + back[:, :2 * n]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
    update, reset, part = both[:, :n], both[:, n:], back[:, 2 * n:]
    return update, reset, np.tanh(inward[:, 2 * n:] + reset * part), part


def _read(x: np.ndarray, p: dict[str, np.ndarray], keep: list | None = None) -> np.ndarray:
    """Hidden states ``(step, window, unit)`` for ``x`` as ``(step, window)``."""
    h = np.zeros((x.shape[1], p["back"].shape[0]), np.float32)
    states = np.empty((len(x), *h.shape), np.float32)
    for t, column in enumerate(x):
        update, reset, candidate, part = _gates(column, h, p)
        if keep is not None:
            keep.append((h, update, reset, candidate, part))
        h = candidate + update * (h - candidate)
        states[t] = h
    return states


def _unroll(x: np.ndarray, grads: np.ndarray, p: dict[str, np.ndarray], kept: list) -> dict[str, np.ndarray]:
    """Gradients of one direction's weights, from the gradients of its states."""
    out, carried = {k: np.zeros_like(v) for k, v in p.items()}, np.float32(0)
    for t in reversed(range(len(x))):
        h, update, reset, candidate, part = kept[t]
        g = grads[t] + carried
        g_candidate = g * (1 - update) * (1 - candidate ** 2)
        g_gates = np.hstack([g * (h - candidate) * update * (1 - update),
                             g_candidate * part * reset * (1 - reset)])
        np.add.at(out["in"], x[t], np.hstack([g_gates, g_candidate]))
        g_back = np.hstack([g_gates, g_candidate * reset])
        out["back"] += h.T @ g_back
        carried = g * update + g_back @ p["back"].T
    return out


@dataclass(frozen=True)
class LanguageModel:
    """A trained network: the languages it knows, a set of weights for each direction, and the
    weights ``out`` from both states to languages."""

    languages: list[str]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    out: np.ndarray

    def byte_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """``(step, window, language)`` for windows as rows."""
        x = np.ascontiguousarray(windows.T)
        n = len(self.forward["back"])
        logits = _read(x, self.forward) @ self.out[:n] + _read(x[::-1], self.backward)[::-1] @ self.out[n:-1]
        raised = np.exp(np.clip(logits + self.out[-1], -30, 30))
        return raised / raised.sum(2, keepdims=True)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred`` and ``score``, the language's share of the document's letters."""
        known = [has_letter(t or "") for t in texts]
        answers = pd.DataFrame({"lang_pred": [UNKNOWN] * len(known), "score": 0.0})
        pending, owners, size = [], [], 0
        sums = np.zeros((len(known), len(self.languages)))

        def flush() -> None:
            windows, owner = np.concatenate(pending), np.concatenate(owners)
            for at in range(0, len(windows), AT_ONCE):
                part = windows[at:at + AT_ONCE]
                weighed = np.einsum("tnl,nt->nl", self.byte_probabilities(part), _COUNTS[part])
                np.add.at(sums, owner[at:at + AT_ONCE], weighed)

        for row, text in enumerate(texts):
            if known[row] and self.languages:
                pending.append(windows_of(text))
                owners.append(np.full(len(pending[-1]), row))
                size += len(pending[-1])
                if size >= 4 * AT_ONCE:
                    flush()
                    pending, owners, size = [], [], 0
        if pending:
            flush()
        for row in np.flatnonzero(sums.sum(1) > 0):
            best = int(sums[row].argmax())
            answers.loc[row] = self.languages[best], float(sums[row, best] / sums[row].sum())
        return answers


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], units: int = 8, steps: int = 400,
          batch: int = 256, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Train on ``windows`` (rows of bytes) with the index of each one's language, by Adam on the
    mean cross-entropy of all letters."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    ways = [{"in": draw(256, 3 * units), "back": draw(units, 3 * units)} for _ in range(2)]
    out = draw(2 * units + 1, len(languages))
    weights = [*ways[0].values(), *ways[1].values(), out]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        x = np.ascontiguousarray(windows[pick].T)
        kept: tuple[list, list] = [], []
        states = np.concatenate([_read(x, ways[0], kept[0]), _read(x[::-1], ways[1], kept[1])[::-1]], axis=2)
        logits = states @ out[:-1] + out[-1]
        p = np.exp(logits - logits.max(2, keepdims=True))
        p /= p.sum(2, keepdims=True)
        p[:, np.arange(batch), labels[pick]] -= 1
        p *= (_COUNTS[x] / max(1.0, _COUNTS[x].sum()))[:, :, None]
        grads = p @ out[:-1].T
        per_way = (_unroll(x, grads[:, :, :units], ways[0], kept[0]),
                   _unroll(x[::-1], grads[::-1, :, units:], ways[1], kept[1]))
        out_grad = np.vstack([np.tensordot(states, p, ([0, 1], [0, 1])), p.sum((0, 1))[None]])
        for w, g, m, v in zip(weights, [*per_way[0].values(), *per_way[1].values(), out_grad], first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * min(1.0, 2 * (1 - step / (steps + 1))) * (m / (1 - 0.9 ** step)) / (
                np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return LanguageModel(languages, ways[0], ways[1], out)


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                 sample_rows: int = 4_000, windows_each: int = 6) -> LanguageModel:
    """Train on at most ``sample_rows`` documents with a language (those whose hashed ids come
    first), with ``windows_each`` windows spread over each whole text. Without such documents the
    model knows no language and answers ``und``."""
    @F.pandas_udf("binary")
    def some_windows(texts: pd.Series) -> pd.Series:
        cut = (windows_of(t) for t in texts)
        return pd.Series([w[np.linspace(0, len(w) - 1, min(len(w), windows_each)).astype(int)].tobytes()
                          for w in cut])

    known = docs.where(F.col(lang_col).isNotNull()).withColumn("_place", F.xxhash64(id_col))
    # Only the lowest hashes leave their tasks: twice as many rows as needed, more if too few have text.
    share = 2 * sample_rows / max(1, known.count())
    while True:
        low = known if share >= 1 else known.where(F.col("_place") < F.lit(int(share * 2 ** 64) - 2 ** 63))
        usable = low.where(F.length(text_col) > 0).select(
            F.col("_place").alias("place"), F.col(lang_col).alias("lang"), some_windows(text_col).alias("windows"))
        rows = sorted(map(tuple, usable.orderBy("place", "lang", "windows").limit(sample_rows).collect()))
        if len(rows) == sample_rows or share >= 1:
            break
        share *= 4
    languages = sorted({r[1] for r in rows})
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0), np.float32))
    cut = [np.frombuffer(bytes(r[2]), np.uint8).reshape(-1, WINDOW) for r in rows]
    labels = np.repeat([languages.index(r[1]) for r in rows], list(map(len, cut)))
    return train(np.concatenate(cut), labels, languages)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.predict(texts)

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row, repeated ones too. A text that is null or has no
    letter is ``und`` with score 0. Other columns are ignored; an empty table gives an empty result."""
    return docs.select(F.col(id_col), language(F.col(text_col), model).alias("_language")) \
        .select(id_col, "_language.lang_pred", "_language.score")

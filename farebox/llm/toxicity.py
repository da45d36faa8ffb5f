"""Toxic documents by weak supervision.

Many small voters, each a word or a word beginning, are picked because they are typical of labelled
toxic texts. None is reliable alone. A generative label model works out from their votes alone how
often each fires on toxic and on clean texts, and counts voters that repeat each other less. A
linear classifier is then trained on the labels it infers and scores any text in one pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint

#: Letters of the word beginnings that may vote, beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
_WORD = re.compile(r"\w+")


def terms(text: str | None) -> set[str]:
    """The different lower-case words of a text and, marked by a star, their beginnings."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) >= n}


@dataclass(frozen=True)
class ToxicityModel:
    """Voters with their weights in the linear classifier."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: pd.Series) -> pd.Series:
        """Probability that each text is toxic."""
        starts, get = {v[:min(BEGINNINGS)].rstrip("*") for v in self.weights}, self.weights.get
        first, margins = min(BEGINNINGS), np.empty(len(texts))
        for i, text in enumerate(texts):
            likely = {w for w in _WORD.findall((text or "").lower()) if w[:first] in starts}
            fired = [get(t) for t in likely | {w[:n] + "*" for w in likely for n in BEGINNINGS
                                               if len(w) >= n} if t in self.weights]
            margins[i] = self.bias + sum(sorted(fired))
        return pd.Series(1 / (1 + np.exp(-margins)))


def pick_voters(votes: np.ndarray, toxic: np.ndarray, most: int, least_surprise: float = 20.0) -> list[int]:
    """Columns of ``votes`` that are typical of toxic rows, the most surprising first (by
    log-likelihood ratio). A row that already has voters counts half as much for each, so that the
    voters cover many kinds of toxic text rather than repeat one."""
    on_toxic, on_clean = votes[toxic == 1], votes[toxic == 0].sum(0)
    share, open_rows, picked = (toxic == 1).mean(), np.ones(len(on_toxic)), []
    while len(picked) < min(most, votes.shape[1]):
        hits = open_rows @ on_toxic
        seen = hits + on_clean + 1e-9
        surprise = 2 * (hits * np.log((hits + 1e-9) / (seen * share))
                        + on_clean * np.log((on_clean + 1e-9) / (seen * (1 - share))))
        surprise[(hits < seen * share) | np.isin(np.arange(len(seen)), picked)] = 0
        best = int(surprise.argmax())
        if surprise[best] < least_surprise:
            break
        picked.append(best)
        open_rows *= np.where(on_toxic[:, best] > 0, 0.5, 1)
    return picked


def voter_families(votes: np.ndarray, together: float = 0.15) -> np.ndarray:
    """A family number for each voter. Voters that fire on the same rows, directly or through
    others, are one family; a family is typical of one kind of toxic text, such as one language."""
    both = votes.T @ votes
    linked = both > together * np.minimum.outer(both.diagonal(), both.diagonal())
    family = np.arange(len(both))
    for _ in family:
        joined = np.where(linked, family[None, :], len(both)).min(1, initial=len(both))
        if (joined >= family).all():
            break
        family = np.minimum(family, joined)
    return np.unique(family, return_inverse=True)[1]


def infer_labels(votes: np.ndarray, toxic_share: float, rounds: int = 50, most_on_clean: float = 0.003) -> np.ndarray:
    """Probability that each row is toxic, from which voters (columns) fire on it. Expectation
    maximisation over how often each voter fires on clean rows, at most ``most_on_clean``, and on
    each kind of toxic row, one for each family of voters. A voter that agrees with others more than
    the inferred kinds explain counts for less."""
    family = voter_families(votes)
    kinds = 1 + family.max(initial=-1) + 1
    member = np.eye(kinds)[:, 1 + family]
    belongs = votes @ member.T + 0.5 * (np.arange(kinds) == 0)
    belongs /= belongs.sum(1, keepdims=True)
    independent = np.ones(votes.shape[1])
    for step in range(rounds):
        rates = (belongs.T @ votes + 0.02) / (belongs.sum(0)[:, None] + 1)
        rates[0] = np.minimum(rates[0], most_on_clean)
        if step % 10 == 5:
            left = votes - belongs @ rates
            spread = np.sqrt((left ** 2).mean(0)) + 1e-6
            shared = np.clip((left.T @ left) / len(left) / np.outer(spread, spread), 0, 1)
            independent = 1 / np.where(shared > 0.2, shared, 0).sum(1).clip(1)
        share = belongs[:, 1:].sum(0) + 1
        prior = np.append(1 - toxic_share, toxic_share * share / share.sum())
        margins = (np.log(prior) + votes @ (np.log(rates / (1 - rates)) * independent).T
                   + (np.log(1 - rates) * independent).sum(1))
        belongs = np.exp(margins - margins.max(1, keepdims=True))
        belongs /= belongs.sum(1, keepdims=True)
    return 1 - belongs[:, 0]


def fit_line(features: np.ndarray, targets: np.ndarray, penalty: float = 0.02) -> np.ndarray:
    """Weights of a logistic regression on soft targets, the last for the constant one."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (p - targets) + ridge * w)
        w -= np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = 12_000, voters: int = 200,
                 candidates: int = 3_000) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents (those whose hashed ids come first)
    with at most ``voters`` voters, picked among the ``candidates`` terms that most toxic texts have.
    Texts that are the same count once. ``labels`` holds ``id_col`` and ``label_col`` (0 or 1); rows with
    a null in either are left out. Without any toxic or any clean text every score is the toxic
    share."""
    sample = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).dropna()
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(sample_rows))
    # The sample has a fixed size, so it may be sent to every task.
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    texts = reliable_checkpoint(texts.join(F.broadcast(sample), "_id").select("toxic", "text").dropDuplicates(["toxic", "text"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[toxic].update(terms(text.as_py()))
        every = list(found[0] | found[1])
        yield pa.RecordBatch.from_pydict({"term": pa.array(every, pa.string()), **{
            name: pa.array([found[k][t] for t in every], pa.int64()) for k, name in enumerate(("clean", "toxic"))}})

    rows = dict(texts.groupBy("toxic").count().collect())
    clean, toxic = rows.get(0, 0), rows.get(1, 0)
    if not clean or not toxic:
        share = (toxic + 0.5) / (clean + toxic + 1)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    share = toxic / (toxic + clean)
    found = [r["term"] for r in (
        texts.mapInArrow(count, "term string, clean long, toxic long").groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") / toxic > 20 * F.col("clean") / clean)
        .orderBy(F.desc(F.col("toxic") - F.col("clean")), F.length("term"), "term").limit(candidates).collect())]
    place = {t: i for i, t in enumerate(found)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = [sorted(place[t] for t in terms(text.as_py()) if t in place) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fired, pa.list_(pa.int32()))],
                                             ["toxic", "fired"])

    fired = sorted(map(tuple, texts.mapInArrow(vote, "toxic int, fired array<int>").collect()))
    votes = np.zeros((len(fired), len(found)), np.float32)
    for row, (_, columns) in enumerate(fired):
        votes[row, columns] = 1
    picked = pick_voters(votes, np.array([t for t, _ in fired]), voters)
    votes = votes[:, picked].astype(float)
    if not picked:
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    *weights, bias = fit_line(votes, infer_labels(votes, share)).tolist()
    return ToxicityModel({found[k]: w for k, w in zip(picked, weights)}, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; null and empty texts are scored as texts without a vote."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.scores(texts)

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """``id_col, score, predicted`` for every row, repeated ones too; ``predicted`` is 1 from
    ``threshold`` on. Other columns are ignored; an empty table gives an empty result."""
    return docs.select(F.col(id_col), toxicity(F.col(text_col), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.where(toxicity(F.col(text_col), model) < threshold)

"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up words one by one.  Here every term also has a small vector, and the
product of two terms' vectors is the weight of meeting both, so an insult counts for more next
to the mention of a group than in a text about insults.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import ship_package

BUCKETS = 1 << 26
FACTORS = 4
FIT_DOCS = 5000
"""Most labelled documents of each class the model is fitted on, chosen by a hash of their key."""
LEAST_DOCS = 3
"""Documents of the fitting sample a term has to occur in to get weights."""
LEAST_CONTRAST = 5.0
"""Standard errors by which a term's share of toxic and other documents must differ, so that rare words are not learned by heart."""
STEPS = 80
UNKNOWN = -5.0
"""The constant of a model that had nothing to learn from."""
KNOWN_CHARS = 20_000_000
"""Characters of the chunks of text whose terms a worker keeps."""

_TERM = re.compile(r"[^\W_]+")


STEMS = (4, 5)
"""Lengths of the word starts that count as terms too: inflected insults share their stem."""


def buckets(chunk: str) -> tuple[int, ...]:
    """The hashed terms of a text or a part of it: its runs of letters and digits in lower case, and their starts."""
    words = _TERM.findall(chunk.lower())
    stems = [f"^{word[:n]}" for word in words for n in STEMS if len(word) > n]
    return tuple(xxhash.xxh32_intdigest(term) % BUCKETS for term in words + stems)


def unlike(texts: list[list[int]], pairs: int = 3, seed: int = 11) -> np.ndarray:
    """Which texts to learn from so that near copies count once: those that share no pair of
    min-hashes over their terms with an earlier text."""
    keep, seen = np.zeros(len(texts), bool), set()
    factors = np.random.default_rng(seed).integers(1, 1 << 62, 2 * pairs, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for k, terms in enumerate(texts):
        if not len(terms):
            continue
        least = (np.asarray(terms, np.uint64)[:, None] * factors).min(axis=0).tolist()
        found = {(j, least[2 * j], least[2 * j + 1]) for j in range(pairs)}
        keep[k] = seen.isdisjoint(found)
        seen |= found
    return keep


class FactorizationMachine:
    """Logistic model with a weight and a vector for each known bucket.  Position 0 is the constant."""

    def __init__(self, known: np.ndarray, weights: np.ndarray, factors: np.ndarray):
        self.known, self.weights, self.factors = known, weights, factors

    @classmethod
    def fit(cls, texts: list[list[int]], labels: np.ndarray, importance: np.ndarray, seed: int = 7) -> FactorizationMachine:
        """``texts`` holds each document's distinct buckets; ``importance`` weighs the documents."""
        known = _telling_terms(texts, labels)
        rows = [np.concatenate(([0], 1 + _find(known, np.asarray(t, np.int64)))) for t in texts]
        flat, starts, sizes = _flatten(rows)
        of_row = np.repeat(np.arange(len(rows)), sizes)
        rng = np.random.default_rng(seed)
        weights, factors = np.zeros(len(known) + 1), rng.normal(0, 0.01, (len(known) + 1, FACTORS))
        importance = importance / importance.sum()
        moments = [np.zeros((2, *p.shape)) for p in (weights, factors)]
        for step in range(1, STEPS + 1):
            margin, sums = _margins(weights, factors, flat, starts)
            error = (_sigmoid(margin) - labels) * importance
            by_term = error[of_row]
            slopes = (
                np.bincount(flat, by_term, len(weights)) + 1e-5 * weights,
                np.stack([
                    np.bincount(flat, by_term * (sums[of_row, f] - factors[flat, f]), len(weights)) for f in range(FACTORS)
                ], axis=1) + 1e-4 * factors,
            )
            for value, slope, moment in zip((weights, factors), slopes, moments, strict=True):  # Adam
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.99 * moment[1] + 0.01 * slope**2
                value -= 0.05 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-6)
        return cls(known, weights, factors)

    def positions(self) -> dict[int, int]:
        """The position of each known bucket."""
        return {bucket: 1 + k for k, bucket in enumerate(self.known.tolist())}

    def score(self, rows: list[list[int]]) -> np.ndarray:
        """Probabilities for texts given as distinct positions, each with the constant."""
        if not rows:
            return np.zeros(0)
        flat, starts, _ = _flatten(rows)
        return _sigmoid(_margins(self.weights, self.factors, flat, starts)[0])


def _telling_terms(texts: list[list[int]], labels: np.ndarray) -> np.ndarray:
    """The buckets, in order, that are clearly more frequent in one class than in the other."""
    flat, _, sizes = _flatten(texts)
    seen, term = np.unique(flat, return_inverse=True)
    toxic, others = (np.bincount(term, np.repeat(labels == k, sizes), len(seen)) for k in (1, 0))
    n_toxic, n_others = max(1, (labels == 1).sum()), max(1, (labels == 0).sum())
    share = (toxic + others + 1) / (n_toxic + n_others + 2)
    contrast = np.abs(toxic / n_toxic - others / n_others) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_others))
    return seen[(toxic + others >= LEAST_DOCS) & (contrast >= LEAST_CONTRAST)]


def _find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where the values stand in the sorted array, without those that it lacks."""
    if not len(known):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at[known[at] == values]


def _flatten(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.int64, sizes.sum()), np.cumsum(sizes) - sizes, sizes


def _margins(weights: np.ndarray, factors: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chosen = factors[flat]
    sums = np.add.reduceat(chosen, starts)
    pairs = (sums**2).sum(axis=1) - np.add.reduceat((chosen**2).sum(axis=1), starts)
    return np.add.reduceat(weights[flat], starts) + pairs / 2, sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, usable: Column | str | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Fit on up to ``FIT_DOCS`` labelled documents of each class, weighted back to the share of their class.

    ``usable`` is a condition on ``labels`` for rows to learn from.  Without labels nothing
    is known to be toxic, and all texts score alike and low.
    """
    marked = labels if usable is None else labels.where(usable)
    marked = marked.select(marked[id_col].alias("id"), marked[label_col].cast("int").alias("label"))
    marked = marked.where("id is not null and label in (0, 1)").dropDuplicates(["id"])
    sizes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    chosen = [marked.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(FIT_DOCS) for k in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # FIT_DOCS bounds it
    ship_package(docs.sparkSession)

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "terms": [np.array(sorted(set(buckets(t or ""))), "<u4").tobytes() for t in batch["text"]]})

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(sample, "id").select("label", "text").dropDuplicates(["text"])
    found = texts.mapInPandas(terms, "label int, terms binary").toPandas()
    found["terms"] = [np.frombuffer(t, "<u4") for t in found["terms"]]  # four bytes a term, as FIT_DOCS may be long texts
    found = found[unlike(found["terms"].tolist())]
    if found.empty:
        return FactorizationMachine(np.zeros(0, np.int64), np.array([UNKNOWN]), np.zeros((1, FACTORS)))
    label = found["label"].to_numpy()
    importance = np.where(label == 1, sizes.get(1, 0) / max(1, label.sum()), sizes.get(0, 0) / max(1, (1 - label).sum()))
    return FactorizationMachine.fit(found["terms"].tolist(), label, importance)


def score_texts(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The documents with all their columns and ``score_col``, the probability that the whole text is toxic.

    Null and empty texts get the score of the constant alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, known, held = shared.value, {}, 0
        positions = model.positions()
        for batch in batches:
            rows = []
            for text in batch:
                chunks = set((text or "").split())
                if held > KNOWN_CHARS:
                    known.clear()
                    held = 0
                for chunk in chunks:
                    if chunk not in known:
                        known[chunk] = tuple(positions[b] for b in buckets(chunk) if b in positions)
                        held += len(chunk)
                rows.append([0, *set(chain.from_iterable(map(known.__getitem__, chunks)))])
            yield pd.Series(model.score(rows))

    return docs.withColumn(score_col, score(docs[text_col]))

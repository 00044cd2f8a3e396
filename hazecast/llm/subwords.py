"""A text classifier on learned subword embeddings.

Words and character n-grams are hashed to buckets, each with a learned vector.
A document is the average of its features' vectors; a softmax layer turns it
into class probabilities. Both are trained by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.ngrams import NGrams

BITS = 18


@dataclass
class SubwordModel:
    """Bucket vectors, the output layer, and its offsets, for classes 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    offsets: np.ndarray

    def contributions(self) -> np.ndarray:
        """What each bucket adds to the log-odds of class 1: averaging vectors or these gives the same."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)


def fit_subwords(texts: pa.Array, labels: np.ndarray, dim: int = 8, epochs: int = 6, rate: float = 0.3) -> SubwordModel:
    """Train on ``texts`` with ``labels`` 0 or 1. With no texts, every score is one half.

    Steps are divided by the squared length of a document's feature shares, so
    that long and short documents move their average equally. The classes weigh
    the same however many documents they have.
    """
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    output, offsets = rng.normal(0, 0.5, (dim, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    documents = NGrams(BITS).counted(texts)
    balance = len(labels) / np.maximum(2 * np.bincount(labels, minlength=2), 1)
    steps = epochs * len(documents)
    for step, at in enumerate(np.concatenate([rng.permutation(len(documents)) for _ in range(epochs)]) if steps else []):
        buckets, shares = documents[at]
        if not len(buckets):
            continue
        hidden = shares @ vectors[buckets]
        odds = hidden @ output + offsets
        odds = np.exp(odds - odds.max())
        error = -odds / odds.sum()
        error[labels[at]] += 1
        error *= np.float32(min(balance[labels[at]], 4.0) * rate * (1 - step / steps))
        vectors[buckets] += np.outer(shares / (shares @ shares), output @ error)
        output += np.outer(hidden, error)
        offsets += 0.1 * error
    return SubwordModel(vectors, output, offsets)


def score_texts(documents: DataFrame, model: SubwordModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability of class 1 of every whole text.

    An empty or null text has no features and gets the score of the offsets
    alone. All columns stay, except that an earlier ``score`` is replaced.
    """
    weights, offset = model.contributions(), float(model.offsets[1] - model.offsets[0])

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngrams = NGrams(BITS)
        for texts in batches:
            yield pa.array(1 / (1 + np.exp(-np.clip(ngrams.averages(texts, weights) + offset, -500, 500))))

    return documents.withColumn(score, probability(text))

"""Quality rules: fixed limits on text statistics, then a calibrated n-gram regression.

The regression is logistic, on hashed word and character n-grams. Its output is
calibrated on labelled rows that it has not seen, so that a fixed threshold on
the probability means the same from one training run to the next.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.ngrams import NGrams

BITS = 18
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts whose probability of good quality is lower are rejected.
KEEP_PROBABILITY = 0.5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class QualityModel:
    """Weights per bucket; slope and offset turn their average into calibrated log-odds."""

    weights: np.ndarray
    slope: float
    offset: float


def calibrate(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits ``labels`` best, by Newton steps with a slight penalty.

    Without scores the curve is flat at one half.
    """
    if not len(scores):
        return 0.0, 0.0
    spread = float(scores.std()) or 1.0
    inputs = np.column_stack([scores / spread, np.ones(len(scores))])
    curve = np.zeros(2)
    for _ in range(steps):
        odds = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (weights * (labels - odds)) - 0.1 * curve
        bend = (inputs * (weights * odds * (1 - odds))[:, None]).T @ inputs + 0.1 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return float(curve[0]) / spread, float(curve[1])


def fit_quality(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, epochs: int = 6, rate: float = 0.5) -> QualityModel:
    """Train on four fifths of the texts and calibrate on the rest; ``weights`` restore the true class shares.

    With no texts, every probability is one half.
    """
    rng = np.random.default_rng(0)
    ngrams, table = NGrams(BITS), np.zeros(1 << BITS, dtype=np.float32)
    aside = np.arange(len(labels)) % 5 == 0
    documents = ngrams.counted(texts.filter(pa.array(~aside)))
    known = labels[~aside]
    offset = 0.0
    steps = epochs * len(documents)
    for step, at in enumerate(np.concatenate([rng.permutation(len(documents)) for _ in range(epochs)]) if steps else []):
        buckets, shares = documents[at]
        if len(buckets):
            odds = 1 / (1 + np.exp(-np.clip(shares @ table[buckets] + offset, -30, 30)))
            error = (known[at] - odds) * rate * (1 - step / steps)
            table[buckets] += shares * np.float32(error / (shares @ shares))
            offset += 0.1 * error
    return QualityModel(table, *calibrate(ngrams.averages(texts.filter(pa.array(aside)), table), labels[aside], weights[aside]))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of ``STATISTICS``: words, characters in words, symbols, repeated lines, words in repeated triples.

    Words are separated by ASCII white space. A line counts as repeated if it has
    a word and equals an earlier line; a word, if it lies in three successive
    words that the text has more than once.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(counts := Counter(triples)) < len(triples):
        reach = 0
        for at, triple in enumerate(triples):
            if counts[triple] > 1:
                repeated += at + 3 - max(at, reach)
                reach = at + 3
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def apply_quality_rules(
    documents: DataFrame, model: QualityModel, keep_probability: float = KEEP_PROBABILITY, text: str = "text"
) -> DataFrame:
    """Add a struct ``quality`` with the statistics of every whole text, ``probability``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words or with more than half of
    its words in repeated triples; otherwise the model's probability decides. A
    null text has no words and fails. All columns stay, except that an earlier
    ``quality`` is replaced.
    """
    fields = [*((name, pa.int64()) for name in STATISTICS), ("probability", pa.float64())]

    @F.arrow_udf(", ".join(f"{n} {'double' if t == pa.float64() else 'long'}" for n, t in fields))
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngrams = NGrams(BITS)
        for texts in batches:
            counts = np.array([text_statistics(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(STATISTICS))
            odds = np.clip(model.slope * ngrams.averages(texts, model.weights) + model.offset, -500, 500)
            columns = [pa.array(c) for c in counts.T.copy()] + [pa.array(1 / (1 + np.exp(-odds)))]
            yield pa.StructArray.from_arrays(columns, names=[n for n, _ in fields])

    failed = (F.col("quality.n_words") < MIN_WORDS) | (
        100 * F.col("quality.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("quality.n_words")
    )
    return (
        documents.withColumn("quality", measure(text))
        .withColumn("quality", F.col("quality").withField("base_failed", failed))
        .withColumn(
            "quality",
            F.col("quality").withField("kept", ~F.col("quality.base_failed") & (F.col("quality.probability") >= keep_probability)),
        )
    )

"""Toxic passages of texts by maximum-scoring segments.

Every word has log-odds of standing in a toxic rather than a clean document,
less a constant that makes ordinary text score below zero. A linear scan finds
every maximal segment: the passages whose score no extension or cut improves.
How high such segments come in clean text by chance follows an extreme-value
law; a document's passages are weighed by how far they exceed it.

Log-odds have Dirichlet priors along the beginnings of a word: what is known of
"abcde" is the prior of "abcdef". Rare and unseen forms of a word thus inherit
from their stem, while a few chance sightings change little.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.quality import calibrate

#: Beginnings of a word that have counts of their own; the whole word comes last.
STEMS = (3, 4, 5, 6, 7, 8)
PRIOR_STRENGTH = 4.0
LEAST_SEEN = 3
#: Taken from each word's log-odds.
DRIFT = 2.0
TOXIC_PROBABILITY = 0.5
_REMEMBERED = 100_000


def _forms(word: str) -> list[str]:
    """The stems of a word without its punctuation and case, and the word itself, marked as whole."""
    letters = "".join(filter(str.isalpha, word.lower()))
    return [letters[:n] for n in STEMS if len(letters) >= n] + [letters + "$"] if letters else []


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of ``scores`` as (start, end, sum), end exclusive, in linear time."""
    before = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, float(before[at]), float(before[at + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                found.append((start, at + 1, low, high, lower))
                break
            start, _, low, _, further = found[lower]
            del found[lower:]
            lower = further
    return [(start, end, high - low) for start, end, low, high, _ in found]


class _WordScores(dict):
    """Scores of words as they stand in a text, worked out when first asked for."""

    def __init__(self, log_odds: dict[str, float]):
        super().__init__()
        self.log_odds = log_odds

    def __missing__(self, word: str) -> float:
        score = 0.0
        for form in _forms(word):
            score = self.log_odds.get(form, score)
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = score - DRIFT
        return self[word]

    def of(self, text: str) -> np.ndarray:
        """The score of each word of a text; one that only repeats the word before it adds nothing."""
        words = text.split()
        scores = np.fromiter(map(self.__getitem__, words), dtype=np.float64, count=len(words))
        for at in np.flatnonzero(scores > 0).tolist():
            if at and words[at] == words[at - 1]:
                scores[at] = -DRIFT
        return scores


@dataclass
class ToxicityModel:
    """Log-odds per word form; rate and decay of chance segments; slope and offset of the document probability."""

    log_odds: dict[str, float]
    rate: float = 1e-3
    decay: float = 1.0
    slope: float = 1.0
    offset: float = -1.0

    def passages(self, text: str, words: _WordScores) -> list[tuple[int, int, float]]:
        """Significant segments of a text as (first word, end, evidence).

        The evidence is minus the logarithm of how many segments as good are
        expected by chance in a clean text of this length; only positive ones count.
        """
        scores = words.of(text)
        if not (scores > 0).any():
            return []
        chance = np.log(self.rate * len(scores))
        found = [(start, end, self.decay * score - chance) for start, end, score in maximal_segments(scores)]
        return [segment for segment in found if segment[2] > 0]

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -500, 500))))


def _word_log_odds(texts: list[str], labels: np.ndarray) -> dict[str, float]:
    """Log-odds of each word form seen often enough.

    A form counts once for each different word before it. Copies of a document
    repeat their word pairs and so add nothing, while a toxic word stands in ever
    new company.
    """
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    totals = [1, 1]
    pairs: tuple[set[int], set[int]] = (set(), set())
    for text, label in zip(texts, labels.tolist()):
        words = text.split()
        new = {hash(pair): pair[1] for pair in zip(["", *words], words)}
        for pair in new.keys() - pairs[label]:
            counts[label].update(_forms(new[pair]))
        pairs[label].update(new)
        totals[label] = len(pairs[label]) or 1
    scale = max(totals) / totals[0], max(totals) / totals[1]
    shares: dict[str, float] = {}
    # Shorter forms come first, so that each finds its prior.
    for form in sorted(counts[0].keys() | counts[1].keys(), key=lambda f: (len(f), f)):
        clean, toxic = counts[0][form], counts[1][form]
        if clean + toxic < LEAST_SEEN:
            continue
        stem = form[:-1]
        while stem and stem not in shares:
            stem = stem[:-1]
        # A stem's counts include this form's, so it is never taken as certain.
        prior = min(max(shares.get(stem, 0.5), 0.1), 0.9)
        clean, toxic = clean * scale[0], toxic * scale[1]
        shares[form] = (toxic + PRIOR_STRENGTH * prior) / (toxic + clean + PRIOR_STRENGTH)
    return {form: float(np.log(share / (1 - share))) for form, share in shares.items()}


def fit_toxicity(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Learn word forms from two thirds of the texts, and the laws of chance and probability from the rest.

    ``labels`` are 1 for toxic; ``weights`` restore the true class shares. With
    one class only, there is nothing to tell apart and every score is low.
    """
    aside = np.arange(len(labels)) % 3 == 0
    if len(set(labels[aside])) < 2 or len(set(labels[~aside])) < 2:
        return ToxicityModel({})
    learned = texts.filter(pa.array(~aside)).to_pylist()
    model = ToxicityModel(_word_log_odds(learned, labels[~aside]))

    words, rest, known = _WordScores(model.log_odds), texts.filter(pa.array(aside)).to_pylist(), labels[aside]
    chance, n_words = [], 0
    for text, label in zip(rest, known):
        if not label:
            scores = words.of(text)
            chance += [score for _, _, score in maximal_segments(scores)]
            n_words += len(scores)
    # Excesses over any height fall off exponentially; one pseudo-segment of score 1 keeps the fit finite.
    model.decay = (len(chance) + 1) / (sum(chance) + 1)
    model.rate = (len(chance) + 1) / (n_words + 1)
    evidence = np.array([sum(e for _, _, e in model.passages(text, words)) for text in rest])
    model.slope, model.offset = calibrate(np.sqrt(evidence), known, weights[aside])
    # The laws hold for words learned from a part; more words can only make them clearer.
    model.log_odds = _word_log_odds(learned + rest, np.concatenate([labels[~aside], known]))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add a struct ``toxicity``: ``score`` (0 to 1) and ``passages`` of every whole text.

    A passage has ``start`` and ``end`` (code points, end exclusive) and its
    ``evidence``. A null or empty text has no passages and the lowest score. All
    columns stay, except that an earlier ``toxicity`` is replaced.
    """
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))])

    @F.arrow_udf("score double, passages array<struct<start: bigint, end: bigint, evidence: double>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _WordScores(model.log_odds)
        for texts in batches:
            rows = []
            for value in texts:
                text = value.as_py() or ""
                found = model.passages(text, words)
                spans = [m.span() for m in re.finditer(r"\S+", text)] if found else []
                rows.append(
                    {
                        "score": model.probability(np.sqrt(sum(e for _, _, e in found))),
                        "passages": [{"start": spans[a][0], "end": spans[b - 1][1], "evidence": e} for a, b, e in found],
                    }
                )
            yield pa.array(rows, kind)

    return documents.withColumn("toxicity", scan(text))

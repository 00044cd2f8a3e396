"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes from both sides and labels every
position with language probabilities; a document's probabilities pool those of
all its positions. It is trained by backpropagation through time. Texts are cut
into windows that are read side by side, so the work is a few array operations
per position of a window, whatever the number of texts.

Gates use a piecewise linear sigmoid and states are clipped instead of squashed,
which costs a fraction of the exponentials and is trained the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.ngrams import text_blocks

WINDOW = 64
STATES = 8
#: Windows read side by side.
LANES = 2048
UNDETERMINED = "und"


@dataclass
class Reader:
    """One direction's weights: input per byte and recurrent, for update gate, reset gate and candidate state."""

    input: np.ndarray
    recurrent: np.ndarray

    def step(self, byte: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what training needs to go back."""
        n = len(state)
        drive, pull = self.input[byte].T, self.recurrent @ state
        gates = np.clip(0.25 * (drive[: 2 * n] + pull[: 2 * n]) + 0.5, 0, 1)
        candidate = np.clip(drive[2 * n :] + gates[n:] * pull[2 * n :], -1, 1)
        return state + gates[:n] * (candidate - state), gates, candidate, pull[2 * n :]

    def states(self, bytes_: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        state = np.zeros((self.recurrent.shape[1], bytes_.shape[1]), dtype=np.float32)
        for byte in bytes_:
            before = state
            state, *rest = self.step(byte, before)
            if keep is not None:
                keep.append((byte, before, *rest))
            yield state

    def gradients(self, kept: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: gradients of the weights from those of every state."""
        n = self.recurrent.shape[1]
        d_input, d_recurrent = np.zeros_like(self.input), np.zeros_like(self.recurrent)
        d_state = np.zeros_like(errors[0])
        for (byte, before, gates, candidate, pull), error in zip(reversed(kept), errors[::-1]):
            d_state = d_state + error
            update, reset = gates[:n], gates[n:]
            d_candidate = d_state * update * (np.abs(candidate) < 1)
            d_gates = np.concatenate([d_state * (candidate - before), d_candidate * pull])
            d_gates *= 0.25 * ((gates > 0) & (gates < 1))
            d_drive = np.concatenate([d_gates, d_candidate])
            d_pull = np.concatenate([d_gates, d_candidate * reset])
            for k, row in enumerate(d_drive):
                d_input[:, k] += np.bincount(byte, row, 256)
            d_recurrent += d_pull @ before.T
            d_state = d_state * (1 - update) + self.recurrent.T @ d_pull
        return d_input, d_recurrent


@dataclass
class LanguageModel:
    """Both readers, the output layer over their states, and the languages in its order."""

    forward: Reader
    backward: Reader
    output: np.ndarray
    offsets: np.ndarray
    languages: list[str]

    def log_probabilities(self, bytes_: np.ndarray) -> np.ndarray:
        """Log-probabilities (position, language, lane) of every position of windows laid out as columns."""
        n = self.forward.recurrent.shape[1]
        odds = np.empty((len(bytes_), len(self.languages), bytes_.shape[1]), dtype=np.float32)
        for at, state in enumerate(self.forward.states(bytes_)):
            odds[at] = self.output[:, :n] @ state
        for at, state in enumerate(self.backward.states(bytes_[::-1])):
            odds[-1 - at] += self.output[:, n:] @ state
        odds += self.offsets[:, None]
        odds -= odds.max(axis=1, keepdims=True)
        return odds - np.log(np.exp(odds).sum(axis=1, keepdims=True))

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Language probabilities of each whole text: the normalised mean over all positions, sharpened by their number."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for data, starts, ends, owners in text_blocks(texts, WINDOW * LANES):
            per_piece = -(-(ends - starts) // WINDOW)
            owner = np.repeat(owners, per_piece)
            piece = np.repeat(np.arange(len(starts)), per_piece)
            begin = starts[piece] + WINDOW * (np.arange(len(piece)) - np.repeat(np.cumsum(per_piece) - per_piece, per_piece))
            at = begin + np.arange(WINDOW)[:, None]
            inside = at < ends[piece]
            windows = np.where(inside, data[np.minimum(at, len(data) - 1)], 0)
            found = (self.log_probabilities(windows) * inside[:, None, :]).sum(axis=0)
            np.add.at(sums, owner, found.T)
            np.add.at(counts, owner, inside.sum(axis=0))
        # Neighbouring positions say much the same, so they count as one in eight.
        odds = sums / np.maximum(counts, 1)[:, None] * np.minimum(np.maximum(counts / 8, 1), 50)[:, None]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language(texts: pa.Array, labels: list[str], steps: int = 250, lanes: int = 192, rate: float = 0.02) -> LanguageModel:
    """Train on random windows of ``texts``, each language as often as the others.

    One language alone is always predicted. A model trained without texts knows
    no language and leaves every text undetermined.
    """
    rng = np.random.default_rng(0)
    languages = sorted(set(labels))
    n, m = STATES, len(languages)

    def reader() -> Reader:
        return Reader(rng.normal(0, 0.3, (256, 3 * n)).astype(np.float32), rng.normal(0, 0.3, (3 * n, n)).astype(np.float32))

    model = LanguageModel(
        reader(), reader(), rng.normal(0, 0.3, (m, 2 * n)).astype(np.float32), np.zeros(m, dtype=np.float32), languages
    )
    data = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts.to_pylist()]
    by_language = [[d for d, label in zip(data, labels) if label == language and len(d)] for language in languages]
    weights = [model.forward.input, model.forward.recurrent, model.backward.input, model.backward.recurrent, model.output, model.offsets]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if m > 1 and all(by_language) else 1):
        known = rng.integers(0, m, lanes)
        windows = np.zeros((WINDOW, lanes), dtype=np.uint8)
        for lane, language in enumerate(known):
            text = by_language[language][rng.integers(len(by_language[language]))]
            start = rng.integers(0, max(len(text) - WINDOW, 0) + 1)
            part = text[start : start + WINDOW]
            windows[: len(part), lane] = part
        kept: tuple[list, list] = ([], [])
        states = np.concatenate(
            [
                np.stack(list(model.forward.states(windows, kept[0]))),
                np.stack(list(model.backward.states(windows[::-1], kept[1])))[::-1],
            ],
            axis=1,
        )
        odds = np.einsum("ls,tsb->tlb", model.output, states) + model.offsets[:, None]
        errors = np.exp(odds - odds.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        errors[:, known, np.arange(lanes)] -= 1
        errors *= (windows > 0)[:, None, :] / np.float32(windows.size)
        d_states = np.einsum("ls,tlb->tsb", model.output, errors)
        gradients = [
            *model.forward.gradients(kept[0], d_states[:, :n]),
            *model.backward.gradients(kept[1], d_states[::-1, n:]),
            np.einsum("tlb,tsb->ls", errors, states),
            errors.sum(axis=(0, 2)),
        ]
        for weight, gradient, mean, square in zip(weights, gradients, first, second):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
            weight -= size * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def predict_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add a struct ``language`` with the ``name`` and ``score`` (0 to 1) of every whole text's likeliest language.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    the model knows no language. All columns stay, except that an earlier ``language``
    is replaced.
    """
    if not model.languages:
        unknown = F.struct(F.lit(UNDETERMINED).alias("name"), F.lit(0.0).alias("score"))
        return documents.withColumn("language", unknown)

    @F.arrow_udf("name string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = model.pooled(texts)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            names = pc.if_else(lettered, pa.array(model.languages).take(pa.array(found.argmax(axis=1))), UNDETERMINED)
            scores = pc.if_else(lettered, pa.array(found.max(axis=1)), 0.0)
            yield pa.StructArray.from_arrays([names, scores], names=["name", "score"])

    return documents.withColumn("language", identify(text))

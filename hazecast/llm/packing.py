"""Packing token sequences into windows of a fixed length with little padding.

Documents longer than a window are cut into full windows; what is left of each,
its tail, is shorter than a window. The lengths of all tails form a histogram
of bounded size. Length combinations that fill a window exactly are enumerated
to a small depth, and non-negative least squares finds how often to repeat each
so that together they use up the histogram. The repeats are rounded. Tails
that no combination took are laid end to end and cut where a window is full.

Only the histogram reaches Spark's driver. Every tail then finds its window
from its length and its number among the tails of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.codes import library_encoder
from hazecast.session import cut_lineage

MOST_COMBINATIONS = 20_000


def fill_combinations(lengths: np.ndarray, window: int, limit: int = MOST_COMBINATIONS) -> np.ndarray:
    """Combinations of two to four of ``lengths`` that sum to ``window``, as rows padded with zeros.

    All pairs come first. Then come combinations of three and four, spread evenly
    over the lengths, until there are ``limit``.
    """
    present = np.zeros(window + 1, dtype=bool)
    present[lengths] = True
    present[0] = False
    lengths = np.flatnonzero(present)
    found = [np.stack([lengths, window - lengths], axis=1)]
    rng = np.random.default_rng(0)
    if len(lengths):
        for others in (2, 3):
            drawn = rng.choice(lengths, (limit * 4, others))
            last = window - drawn.sum(axis=1)
            found.append(np.column_stack([drawn, last])[last > 0])
    rows = np.zeros((sum(map(len, found)), 4), dtype=np.int64)
    at = 0
    for part in found:
        rows[at : at + len(part), : part.shape[1]] = part
        at += len(part)
    rows = rows[present[rows].sum(axis=1) == (rows > 0).sum(axis=1)]
    rows = np.sort(rows, axis=1)[:, ::-1]
    _, first = np.unique(rows, axis=0, return_index=True)
    return rows[np.sort(first)][:limit]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats of each combination whose lengths add up to ``histogram``.

    Accelerated projected gradient steps on the sparse system; each combination
    touches at most four lengths. Errors are weighed by the root of each count,
    so that rare lengths are used up as well as common ones.
    """
    used = combinations > 0
    weight = np.where(histogram > 0, 1 / np.sqrt(np.maximum(histogram, 1)), 0.0)
    scale = weight[combinations] * used

    def lengths_of(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(combinations.ravel(), (scale * repeats[:, None]).ravel(), len(histogram))

    # The largest eigenvalue, by a few power steps, bounds the step size.
    probe = np.ones(len(combinations))
    for _ in range(20):
        probe = (lengths_of(probe)[combinations] * scale).sum(axis=1)
        top = np.linalg.norm(probe)
        probe /= max(top, 1e-12)
    step = 1 / max(1.1 * top, 1e-12)
    target = histogram * weight
    x = ahead = np.zeros(len(combinations))
    momentum = 1.0
    for _ in range(steps):
        gradient = ((lengths_of(ahead) - target)[combinations] * scale).sum(axis=1)
        new = np.maximum(ahead - step * gradient, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


@dataclass
class PackingPlan:
    """Where the tails of each length go.

    A slot takes ``count`` tails of one length, numbered from ``first`` on, into
    as many successive windows from ``window`` on, at ``offset`` in each. Tails
    numbered ``taken[length]`` or higher lie on a line from ``line[length]`` on.
    """

    size: int
    keys: np.ndarray
    first: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    taken: np.ndarray
    line: np.ndarray
    line_window: int
    line_tokens: int

    def place(self, length: int, number: int) -> list[tuple[int, int, int, int]]:
        """(start in the tail, length, window, offset) of each piece of one tail."""
        if number < self.taken[length]:
            slot = int(np.searchsorted(self.keys, (length << 44) + number, side="right")) - 1
            return [(0, length, int(self.window[slot]) + number - int(self.first[slot]), int(self.offset[slot]))]
        at = int(self.line[length]) + (number - int(self.taken[length])) * length
        pieces, start = [], 0
        full = self.line_tokens // self.size
        while start < length:
            position = at + start
            window, begin, end = position // self.size, position // self.size * self.size, (position // self.size + 1) * self.size
            if window == full:
                # The end of the line is cut into powers of two, largest first.
                rest = self.line_tokens - begin
                while True:
                    part = 1 << (rest.bit_length() - 1)
                    if position < begin + part:
                        end = begin + part
                        break
                    begin, rest, window = begin + part, rest - part, window + 1
            taken = min(length - start, end - position)
            pieces.append((start, taken, self.line_window + window, position - begin))
            start += taken
        return pieces


def _rounded(repeats: np.ndarray) -> np.ndarray:
    """Whole numbers whose running sum follows that of ``repeats``, so that many small shares are not all lost."""
    return np.diff(np.floor(np.cumsum(repeats) + 1e-6), prepend=0).astype(np.int64)


def plan_packing(histogram: np.ndarray, size: int, first_window: int = 0) -> PackingPlan:
    """Plan for ``histogram[length]`` tails of each length below ``size``; windows are numbered from ``first_window``."""
    histogram = np.asarray(histogram, dtype=np.int64)
    left = histogram.copy()
    slots: list[tuple[int, int, int, int]] = []
    taken = np.zeros(size + 1, dtype=np.int64)
    window = first_window
    combinations = fill_combinations(np.flatnonzero(histogram), size)
    repeats = _rounded(solve_repeats(combinations, histogram)) if len(combinations) else []
    for lengths, wanted in zip(combinations.tolist(), repeats):
        lengths = [n for n in lengths if n]
        count = min(int(wanted), *(int(left[n]) // lengths.count(n) for n in lengths))
        if count <= 0:
            continue
        offset = 0
        for n in lengths:
            slots.append(((n << 44) + int(taken[n]), int(taken[n]), window, offset))
            taken[n] += count
            left[n] -= count
            offset += n
        window += count
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 4).T
    tokens = (left * np.arange(len(left)))[::-1]
    line = (np.cumsum(tokens) - tokens)[::-1]
    return PackingPlan(size, *table, taken, line, window, int(tokens.sum()))


def encode_documents(documents: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """Token ids of every whole text with ``end_id`` after them, and where each document stands in its task.

    Columns: ``doc_id``, ``ids`` (packed little-endian 32-bit), ``doc_tokens``,
    ``task``, ``tail`` (tokens beyond full windows), ``number`` (earlier tails of
    that length in the task) and ``windows`` (earlier full windows in the task).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        task, tails, windows = TaskContext.get().partitionId(), np.zeros(window, dtype=np.int64), 0
        for batch in batches:
            rows: list[list] = [[] for _ in range(5)]
            for text in batch["text"]:
                ids = np.frombuffer(encoder.packed(text.as_py() or ""), encoder.dtype).astype("<u4").tobytes() + end
                full, tail = divmod(len(ids) // 4, window)
                for column, value in zip(rows, (ids, len(ids) // 4, tail, int(tails[tail]), windows)):
                    column.append(value)
                tails[tail] += 1
                windows += full
            kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(batch), task, dtype=np.int32))]
                + [pa.array(values, kind) for values, kind in zip(rows, kinds)],
                names=["doc_id", "task", "ids", "doc_tokens", "tail", "number", "windows"],
            )
        # The worker outlives this task, and its next one may need the memory for other work.
        encoder.forget()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, task int, ids binary, doc_tokens long, tail int, number long, windows long"
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text is the end id alone; repeated rows are packed each on its own;
    an empty table gives no rows. Only the last few sequences may be shorter
    than ``window``; their lengths are powers of two, so nothing needs padding.

    One row per piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids`` (packed little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Each id lies in one piece.
    """
    encoded = cut_lineage(encode_documents(documents, tokenizer_path, end_id, window), "token-ids")
    # One row per task and tail length: small beside the ids, and the only thing that is counted.
    counts = cut_lineage(
        encoded.groupBy("task", "tail").agg(
            F.count("*").alias("tails"), F.sum(F.expr(f"doc_tokens div {window}")).alias("full")
        ),
        "tail-lengths",
    )
    histogram, n_full = np.zeros(window + 1, dtype=np.int64), 0
    for row in counts.groupBy("tail").agg(F.sum("tails").alias("tails"), F.sum("full").alias("full")).collect():
        histogram[row["tail"]], n_full = row["tails"] * (row["tail"] > 0), n_full + row["full"]
    plan = plan_packing(histogram, window, first_window=n_full)

    earlier = (Window.unboundedPreceding, -1)
    per_task = counts.groupBy("task").agg(F.sum("full").alias("full")).select(
        "task", F.coalesce(F.sum("full").over(Window.orderBy("task").rowsBetween(*earlier)), F.lit(0)).alias("full_before")
    )
    before = counts.select(
        "task",
        "tail",
        F.coalesce(F.sum("tails").over(Window.partitionBy("tail").orderBy("task").rowsBetween(*earlier)), F.lit(0)).alias(
            "tails_before"
        ),
    ).join(per_task, "task")
    numbered = encoded.join(before, ["task", "tail"]).select(
        "doc_id",
        "ids",
        "doc_tokens",
        "tail",
        (F.col("number") + F.col("tails_before")).alias("number"),
        (F.col("windows") + F.col("full_before")).alias("windows"),
    )
    return numbered.mapInArrow(
        _cut(plan), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def _cut(plan: PackingPlan) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            numbers = [batch[c].to_pylist() for c in ("doc_id", "doc_tokens", "tail", "number", "windows")]
            for ids, doc_id, total, tail, number, windows in zip(batch["ids"], *numbers):
                ids = ids.as_py()
                pieces = [(k * plan.size, plan.size, windows + k, 0) for k in range(total // plan.size)]
                if tail:
                    pieces += [(total - tail + start, *rest) for start, *rest in plan.place(tail, number)]
                for start, length, sequence, offset in pieces:
                    row = (doc_id, start, length, ids[4 * start : 4 * (start + length)], total, sequence, offset)
                    for column, value in zip(columns, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return cut

"""Exact top-k vector search with block pruning.

Vectors are stored in blocks: the vectors themselves as a forward index, with
the largest and smallest value of every component in the block. The sum of a
query's components times those extremes bounds every score in a block. A query
takes blocks in descending order of their bounds and stops when the next bound
is below its k-th best score so far, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.session import cut_lineage

BLOCK = 256
SHARD = 4096
QUERIES = 128
_PACKED = "ids binary, vectors binary, width int"


def _pack(rows: int, quantize: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs vectors into rows of ``rows`` vectors each, without those that are null or hold null or non-finite values."""

    def packed(ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
        width = max(map(len, vectors))
        table = np.zeros((len(vectors), width), dtype=np.int64)
        for row, vector in zip(table, vectors):
            row[: len(vector)] = vector
        # Vectors with the same dominant component stand together, which tightens the blocks' bounds.
        order = np.argsort(np.abs(table).argmax(axis=1), kind="stable") if width else np.arange(len(table))
        return pa.RecordBatch.from_pydict(
            {"ids": [np.array(ids, dtype=np.int64)[order].tobytes()], "vectors": [table[order].tobytes()], "width": pa.array([width], pa.int32())}
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        vectors: list[np.ndarray] = []
        for batch in batches:
            for vec_id, vector in zip(batch["id"].to_pylist(), batch["vector"]):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if not np.isfinite(values).all():
                    continue
                ids.append(vec_id)
                vectors.append(quantize(values).astype(np.int64))
                if len(ids) == rows:
                    yield packed(ids, vectors)
                    ids, vectors = [], []
        if ids:
            yield packed(ids, vectors)

    return pack


def _unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.int64).reshape(len(numbers), width)


def _exact_type(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest type in which every inner product of the two sets is exact."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(left.shape[1], 1)
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


class _Best:
    """The k best scores of each query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, dtype=np.int64)] * queries
        self.ids = [np.zeros(0, dtype=np.int64)] * queries

    def floor(self, query: int) -> float:
        """Scores below this can no longer be among the best."""
        return self.scores[query][-1] if len(self.scores[query]) == self.k else -np.inf

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        chosen = scores >= self.floor(query)
        if not chosen.any():
            return
        scores = np.concatenate([self.scores[query], scores[chosen].astype(np.int64)])
        ids = np.concatenate([self.ids[query], ids[chosen]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def _search(best: _Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Score the queries against one shard, block by block in the order of each query's bounds."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    kind = _exact_type(queries, vectors)
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    begins = np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(vectors, begins), np.minimum.reduceat(vectors, begins)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    # Queries whose next block is the same are scored together.
    for step in range(len(begins)):
        block = order[:, step]
        open_ = np.array([bounds[q, b] >= best.floor(q) for q, b in enumerate(block)])
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            chosen = np.flatnonzero(open_ & (block == b))
            rows = slice(begins[b], begins[b] + BLOCK)
            for q, scores in zip(chosen, queries[chosen] @ vectors[rows].T):
                own = ids[rows] != query_ids[q]
                best.add(q, scores[own], ids[rows][own])


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, quantize: Callable[[np.ndarray], np.ndarray] = np.rint
) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product, ties to the smaller id.

    Both tables have ``id`` (long) and ``vector`` (array of numbers); other
    columns are ignored. ``quantize`` turns a vector's values into whole numbers,
    on which scores are computed exactly (they must fit in 64 bits). A vector
    that is null or holds a null or non-finite value takes no part. Missing
    trailing components count as zero. A candidate with the query's own id is
    left out. Repeated candidates count each time, repeated query ids are asked
    once; an empty table gives no rows.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``. Queries meet the
    candidates in packed blocks of both; each task keeps its queries' best
    scores over all blocks that it sees, and only those are shuffled.
    """
    shards = cut_lineage(candidates.select("id", "vector").mapInArrow(_pack(SHARD, quantize), _PACKED), "vector-shards")
    once = queries.select("id", "vector").dropDuplicates(["id"])
    asked = cut_lineage(once.mapInArrow(_pack(QUERIES, quantize), _PACKED), "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[np.ndarray, np.ndarray, _Best]] = {}

        def results() -> pa.RecordBatch:
            rows = [(q, s, i) for ids, _, best in held.values() for q, s, i in zip(ids, best.scores, best.ids)]
            columns = [
                np.concatenate([np.full(len(s), q, dtype=np.int64) for q, s, _ in rows]),
                np.concatenate([i for _, _, i in rows]),
                np.concatenate([s for _, s, _ in rows]),
            ]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

        for batch in batches:
            for row in zip(*(batch[c] for c in ("q_ids", "q_vectors", "q_width", "ids", "vectors", "width"))):
                q_ids, q_vectors, q_width, *shard = (value.as_py() for value in row)
                if q_ids not in held:
                    if len(held) == 64:
                        yield results()
                    numbers, table = _unpack(q_ids, q_vectors, q_width)
                    held[q_ids] = (numbers, table, _Best(len(numbers), k))
                numbers, table, best = held[q_ids]
                _search(best, numbers, table, *_unpack(*shard))
        if held:
            yield results()

    renamed = asked.select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "width")))
    found = renamed.crossJoin(shards).mapInArrow(search, "query_id long, id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

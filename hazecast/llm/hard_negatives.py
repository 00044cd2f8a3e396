"""Hard negatives for contrastive training, found with R-trees.

Vectors are tiled into R-trees by sorting along one component after another
(sort-tile-recursive packing). Each node has its minimum bounding box; a box and
a query give an interval for every component's share of the inner product, and
the sum of these bounds all scores below the node. A query visits nodes in the
order of their highest possible score and skips boxes that lie outside its
score windows or strictly below the worst of the best found so far, so the
result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.session import cut_lineage

LEAF = 64
FANOUT = 8
#: Vectors in one tree.
TREE = 8192
#: Queries that are read together with a tree.
QUERIES = 64
_NO_LIMIT = 1 << 62
_TREES = "ids binary, labels binary, vectors binary"
_FOUND = "anchor_id long, target int, id long, score long"


def tile(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The order in which sort-tile-recursive packing puts ``vectors``: successive ones share a leaf."""

    def split(rows: np.ndarray, component: int) -> Iterator[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        open_ = vectors.shape[1] - component
        if leaves <= 1 or open_ <= 0:
            yield rows
            return
        rows = rows[np.argsort(vectors[rows, component], kind="stable")]
        slabs = leaves if open_ == 1 else int(np.ceil(round(leaves ** (1 / open_), 9)))
        # Slabs hold whole leaves, so that only the last leaf of all is not full.
        height = -(-leaves // slabs) * leaf
        for begin in range(0, len(rows), height):
            yield from split(rows[begin : begin + height], component + 1)

    return np.concatenate(list(split(np.arange(len(vectors)), 0))) if len(vectors) else np.arange(0)


@dataclass
class RTree:
    """Vectors in tiled order, with the bounding boxes of their leaves and of the nodes above, root last.

    ``children[n]`` is the range of nodes below ``n``, or of rows if ``n`` is a leaf.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list[tuple[int, int]]
    leaves: int

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF, fanout: int = FANOUT) -> RTree:
        begins = np.arange(0, len(ids), leaf)
        lows, highs = [np.minimum.reduceat(vectors, begins)], [np.maximum.reduceat(vectors, begins)]
        children = [(int(b), min(int(b) + leaf, len(ids))) for b in begins]
        first = 0
        while len(lows[-1]) > 1:
            count = len(lows[-1])
            groups = np.arange(0, count, fanout)
            children += [(first + int(g), first + min(int(g) + fanout, count)) for g in groups]
            first += count
            lows.append(np.minimum.reduceat(lows[-1], groups))
            highs.append(np.maximum.reduceat(highs[-1], groups))
        return cls(ids, labels, vectors, np.concatenate(lows), np.concatenate(highs), children, len(begins))


class Target:
    """The best ``k`` rows whose score lies in a window, ties to the smaller id."""

    def __init__(self, low: int, high: int, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def floor(self) -> int:
        """Lower scores are of no use."""
        return max(self.low, int(self.scores[-1])) if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        chosen = (scores >= self.floor()) & (scores <= self.high)
        if chosen.any():
            scores, ids = np.concatenate([self.scores, scores[chosen]]), np.concatenate([self.ids, ids[chosen]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]


def search(
    tree: RTree, query_id: int, label: int, query: np.ndarray, lowest: np.ndarray, highest: np.ndarray, same: bool, targets: list[Target]
) -> None:
    """Add to every target the tree's rows of the ``same`` label, or of others; ``lowest`` and ``highest`` bound each node's scores."""
    root = len(tree.children) - 1
    queue = [(-highest[root], root)]
    while queue:
        top, node = heapq.heappop(queue)
        floor = min(target.floor() for target in targets)
        if -top < floor:
            break
        if not any(target.floor() <= -top and lowest[node] <= target.high for target in targets):
            continue
        begin, end = tree.children[node]
        if node >= tree.leaves:
            for child in range(begin, end):
                if highest[child] >= floor:
                    heapq.heappush(queue, (-highest[child], child))
            continue
        chosen = (tree.labels[begin:end] == label) == same
        chosen &= tree.ids[begin:end] != query_id
        scores = (tree.vectors[begin:end] @ query)[chosen].astype(np.int64)
        for target in targets:
            target.add(scores, tree.ids[begin:end][chosen])


def _whole(batch: pa.RecordBatch, quantize: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers and whole-number vectors of the rows that take part."""
    for at, vector in enumerate(batch["vector"]):
        if batch["id"][at].is_valid and batch["label"][at].is_valid and vector.is_valid and not vector.values.null_count:
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(values).all():
                yield at, quantize(values).astype(np.int64)


def _table(vectors: list[np.ndarray]) -> np.ndarray:
    table = np.zeros((len(vectors), max(map(len, vectors))), dtype=np.int64)
    for row, vector in zip(table, vectors):
        row[: len(vector)] = vector
    return table


def _plant(quantize: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows into packed trees of at most ``TREE`` vectors."""

    def packed(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        ids, labels, vectors = zip(*rows)
        table = _table(list(vectors))
        order = tile(table)
        columns = (np.array(ids, dtype=np.int64)[order], np.array(labels, dtype=np.int64)[order], table[order])
        return pa.RecordBatch.from_pydict({n: [c.tobytes()] for n, c in zip(("ids", "labels", "vectors"), columns)})

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, np.ndarray]] = []
        for batch in batches:
            for at, vector in _whole(batch, quantize):
                rows.append((batch["id"][at].as_py(), batch["label"][at].as_py(), vector))
                if len(rows) == TREE:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)

    return plant


def _find(trees: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """For each of an anchor's ``windows`` (low, high), the best ``k`` rows of the same label or of others.

    ``anchors`` has ``id``, ``label``, ``vector`` (whole numbers) and ``windows``. Blocks
    of anchors meet the packed trees; a task keeps its anchors' best rows over all trees
    that it sees, and only those are returned: at most ``k`` per window and task.
    """
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), QUERIES):
                yield pa.RecordBatch.from_pydict({"anchors": [batch.slice(at, QUERIES).to_pylist()]}, pa.schema([("anchors", kind)]))

    window = pa.struct([("low", pa.int64()), ("high", pa.int64())])
    kind = pa.list_(pa.struct([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64())), ("windows", pa.list_(window))]))
    row = "struct<id: long, label: long, vector: array<long>, windows: array<struct<low: long, high: long>>>"
    blocks = cut_lineage(anchors.select("id", "label", "vector", "windows").mapInArrow(block, f"anchors array<{row}>"), "anchor-blocks")

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Target]] = {}
        for batch in batches:
            for anchors, ids, labels, vectors in zip(*(batch[c] for c in ("anchors", "ids", "labels", "vectors"))):
                asked = anchors.as_py()
                numbers = np.frombuffer(ids.as_py(), np.int64)
                table = np.frombuffer(vectors.as_py(), np.int64).reshape(len(numbers), -1)
                queries = _table([np.array(a["vector"], dtype=np.int64) for a in asked])
                width = min(queries.shape[1], table.shape[1])
                queries, table = queries[:, :width], table[:, :width]
                bound = float(np.abs(queries).max(initial=0)) * float(np.abs(table).max(initial=0)) * max(width, 1)
                # Products of floating-point matrices are faster, and exact up to here.
                exact = np.float64 if bound < 1 << 53 else np.int64
                queries, table = queries.astype(exact), table.astype(exact)
                tree = RTree.build(numbers, np.frombuffer(labels.as_py(), np.int64), table)
                above, below = np.maximum(queries, 0), np.minimum(queries, 0)
                lowest = above @ tree.low.T + below @ tree.high.T
                highest = above @ tree.high.T + below @ tree.low.T
                for at, anchor in enumerate(asked):
                    if anchor["id"] not in held:
                        held[anchor["id"]] = [Target(w["low"], w["high"], k) for w in anchor["windows"]]
                    if held[anchor["id"]]:
                        search(tree, anchor["id"], anchor["label"], queries[at], lowest[at].tolist(), highest[at].tolist(), same, held[anchor["id"]])
        rows = [(anchor, n, i, s) for anchor, targets in held.items() for n, t in enumerate(targets) for i, s in zip(t.ids.tolist(), t.scores.tolist())]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["anchor_id", "target", "id", "score"])

    found = blocks.crossJoin(trees).mapInArrow(seek, _FOUND)
    best = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int,
    negatives: int,
    low_percent: int,
    high_percent: int,
    quantize: Callable[[np.ndarray], np.ndarray] = np.rint,
) -> DataFrame:
    """Rows of other labels that score almost as high for an anchor as one of its positives.

    Both tables have ``id`` (long), ``label`` (whole number) and ``vector`` (array of
    numbers); other columns are ignored. Scores are inner products of the vectors as
    whole numbers, which ``quantize`` makes of them; higher ones come first, ties by
    smaller id. An anchor's positives are its best ``positives`` other rows of the same
    label. For each, the best ``negatives`` rows of other labels are returned whose
    score is between ``low_percent`` and ``high_percent`` of the positive's, ends
    included; a positive with a negative score has none.

    A row takes no part if its label or vector is null or the vector holds a null or
    non-finite value. Missing trailing components count as zero. Repeated rows count each
    time as positives and negatives, repeated anchors are asked once; empty tables give no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    # Trees along the first component; the id keeps copies of one vector apart.
    slabs = rows.select("id", F.col("label").cast("long").alias("label"), "vector").repartitionByRange(F.get("vector", F.lit(0)), "id")
    trees = cut_lineage(slabs.mapInArrow(_plant(quantize), _TREES), "vector-trees")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_whole(batch, quantize))
            kept = batch.take(pa.array([at for at, _ in found], pa.int64()))
            vectors = pa.array([vector for _, vector in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([kept["id"], kept["label"], vectors], names=["id", "label", "vector"])

    once = anchors.select("id", F.col("label").cast("long").alias("label"), "vector").dropDuplicates(["id"])
    asked = cut_lineage(once.mapInArrow(whole, "id long, label long, vector array<long>"), "anchors")

    def window(low: F.Column, high: F.Column) -> F.Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    first = asked.withColumn("windows", F.array(window(F.lit(-_NO_LIMIT), F.lit(_NO_LIMIT))))
    near = cut_lineage(_find(trees, first, positives, same=True).select("anchor_id", "rank", "id", "score"), "positives")
    # Bounds as whole numbers, the lower one rounded up. Only positives without a negative score have a window.
    least, most = F.expr(f"({low_percent} * score + 99) div 100"), F.expr(f"{high_percent} * score div 100")
    bounds = near.where("score >= 0").withColumn("window", window(least, most)).groupBy("anchor_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "window"))), lambda w: w["window"]).alias("windows")
    )
    found = _find(trees, asked.join(bounds, asked["id"] == bounds["anchor_id"]), negatives, same=False)
    known = near.select("anchor_id", (F.col("rank") - 1).alias("target"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

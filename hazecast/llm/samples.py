"""Bounded, class-balanced training samples drawn from labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICES = 1 << 30


def learning_fold(doc_id: Column) -> Column:
    """True for the four fifths of documents that models may learn from, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 50_000
) -> tuple[pa.Table, dict]:
    """Texts of about ``per_class`` labelled documents of each class, and each class's total.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left
    out. Which documents are taken depends on a hash of their ids alone.
    Of a document longer than ``max_chars``, a window of that length is taken,
    placed by the same hash, which bounds what reaches the driver. The sampled ids
    number a few times ``per_class``, so they are broadcast to the documents.

    Returns a table with the columns ``text`` and ``label``, ordered by id, and
    the number of labelled rows of each class.
    """
    rows = labels.select("doc_id", F.col(label).alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not totals:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}), {}
    share = F.lit(0)
    for value, count in totals.items():
        share = F.when(F.col("label") == F.lit(value), F.lit(int(_SLICES * min(1.0, per_class / count)))).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SLICES)) < share)
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - max_chars, F.lit(0)) + 1) + 1
    found = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where(F.length("text") > 0)
        .withColumn("text", F.substring("text", begin.cast("int"), F.lit(max_chars)))
        .toArrow()
    )
    return found.sort_by([("doc_id", "ascending"), ("label", "ascending")]).select(["text", "label"]), totals


def class_weights(labels: np.ndarray, totals: dict) -> np.ndarray:
    """One weight per sampled row that gives the sample the class shares of all labelled rows; the mean is 1."""
    weights = np.ones(len(labels))
    for value, total in totals.items():
        chosen = labels == value
        if chosen.any():
            weights[chosen] = total / chosen.sum()
    return weights / weights.mean() if len(weights) else weights

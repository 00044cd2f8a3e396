"""How text filters interact: what each removes in every order, and its fair share.

Removing documents is a game: filters join one after another, and a coalition
of filters is worth the documents that at least one of them rejects. How many
documents fail exactly which filters says everything about it. The potential of
a coalition (Hart and Mas-Colell) follows from its worth and the potentials of
the coalitions with one filter less; the potential of all filters minus that
without one is this filter's Shapley value. Differences in worth along an order
are what each step removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.session import cut_lineage

#: Few words, few different words, many capitals, symbols, and a text that an earlier document has.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes that go on with a character in UTF-8.
_CONTINUING = bytes(range(0x80, 0xC0))
_COPY = 1 << FILTERS.index("E")
_LAST_ID = (1 << 63) - 1
COUNTS = ("documents", "good", "toxic")


def failed_rules(text: bytes) -> int:
    """The filters A to D that a text in UTF-8 fails, as bits."""
    words = text.split()
    characters = len(text.translate(None, _CONTINUING))
    failures = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * characters,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(failed << bit for bit, failed in enumerate(failures))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or b"" for text in batch["text"]]
        failed = pa.array([failed_rules(text) for text in texts], pa.int32())
        digests = pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["part"], failed, digests], names=["id", "part", "failed", "digest"])


def failure_counts(documents: DataFrame, part: Column, marks: DataFrame) -> DataFrame:
    """Documents of each part by the filters they fail: ``part``, ``failed`` (bits) and the ``COUNTS``.

    ``documents`` needs ``doc_id`` and ``text``; ``marks`` has ``doc_id`` and the
    booleans ``good`` and ``toxic`` for some of them. A null text counts as an empty
    one and a null part as the empty string. A text is a copy if a row with a
    smaller id has it; rows without an id come last. An empty table gives no rows.

    Copies are found by counting, so one text may stand in any share of the rows:
    only each text's smallest id is looked up, and no two rows meet through their text.
    """
    numbered = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        F.col("text").cast("binary").alias("text"),
    )
    judged = cut_lineage(numbered.mapInArrow(_judge, "id long, part string, failed int, digest binary"), "judged-texts")
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = marks.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        *(F.max(F.coalesce(F.col(c), F.lit(False)).cast("int")).alias(c) for c in COUNTS[1:])
    )
    copies = F.when(F.col("first"), 0).otherwise(_COPY)
    joined = judged.join(first, ["id", "digest"], "left").join(known, "id", "left")
    return joined.groupBy("part", (F.col("failed") + copies).alias("failed")).agg(
        F.count("*").alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:])
    )


def coalition_worths(counts: np.ndarray) -> np.ndarray:
    """What each coalition removes: ``counts[f]`` documents fail exactly the filters ``f``; both are indexed by bits."""
    coalitions = np.arange(len(counts))
    return ((coalitions[:, None] & coalitions) > 0) @ counts


def potentials(worths: np.ndarray) -> np.ndarray:
    """The potential of every coalition times n! for n filters, which makes all of them whole numbers."""
    n = len(worths).bit_length() - 1
    found = [0] * len(worths)
    for coalition in range(1, len(worths)):
        members = [1 << bit for bit in range(n) if coalition >> bit & 1]
        found[coalition] = (factorial(n) * int(worths[coalition]) + sum(found[coalition - m] for m in members)) // len(members)
    return np.array(found, dtype=np.int64)


def audit_part(counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """Every step of every order of ``filters`` over one part's failure counts."""
    everything = (1 << len(filters)) - 1
    table = np.zeros((everything + 1, len(COUNTS)), dtype=np.int64)
    table[counts["failed"]] = counts[list(COUNTS)]
    worths = coalition_worths(table)
    potential = potentials(worths[:, 0])
    total = int(table[:, 0].sum())
    rows = []
    for order in permutations(filters):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << filters.index(letter)
            after = before | own
            removed, good, toxic = (worths[after] - worths[before]).tolist()
            failing, without = int(worths[own, 0]), everything - own
            rows.append(
                (
                    "".join(order), step, total - int(worths[after, 0]), removed, failing - removed,
                    int(worths[everything, 0] - worths[without, 0]), good, toxic, int(potential[everything] - potential[without]),
                )
            )
            before = after
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return pd.DataFrame(rows, columns=names)


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, in each part.

    ``counts`` is what ``failure_counts`` gives: at most one row for each part and set
    of failed filters, so a part's rows fit in one task however many documents it has.

    One row per ``part``, ``filter_order`` and ``step`` (from 1): documents ``kept``
    after it, ``removed`` by it, ``redundant`` (failing its filter, but removed
    earlier), ``unique_fails`` (failing this filter only), good and toxic documents
    among the removed, and ``shapley``: its filter's removals summed over all orders.
    """

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = audit_part(rows, filters)
        found.insert(0, "part", key[0])
        return found

    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    return counts.groupBy("part").applyInPandas(audit, schema + "good_lost long, toxic_lost long, shapley long")

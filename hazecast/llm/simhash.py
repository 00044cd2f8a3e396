"""Near-duplicate groups of documents by SimHash fingerprints.

Two fingerprints of eight bytes that differ in at most two bits agree in at
least six byte positions. An inverted index therefore lists fingerprints by
every choice of six positional bytes: sharing a list is having reached the
guaranteed number of matches. (Lists of single bytes would each hold a 256th of
all documents, and counting matches in them would take quadratic time.) What
meets in a list is verified on the bits that the list leaves open. A list can
hold at most 65,536 different fingerprints, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.components import connected_components
from hazecast.session import cut_lineage

SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: the bits that more than half of its shingles' XXH64 values have set.

    Words are separated by ASCII white space, with A-Z lower-cased. Repeated
    shingles count each time. A text with fewer words than a shingle is one
    shingle; one without words, or a null, has the fingerprint 0.
    """
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.frombuffer(b"".join([xxh64_digest(joined[s:e], SEED) for s, e in spans]), np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(hashes[i : i + _BLOCK], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), _BLOCK))
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document with an id."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def _open_bits(positions: tuple[int, ...]) -> int:
    return sum(0xFF << 8 * p for p in positions)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``node`` values of fingerprints that differ in at most ``max_bits`` (0 to 3) bits.

    ``prints`` has different values of ``fingerprint``, each with its ``node``.
    The links connect all that is near, through the smallest node of each
    connected part of a list; they are not all pairs.
    """
    choices = list(combinations(range(8), max_bits))
    flips = [
        np.array(
            [sum(1 << b for b in bits) for n in range(max_bits + 1) for bits in combinations([8 * p + i for p in c for i in range(8)], n)],
            dtype=np.uint64,
        )
        for c in choices
    ]
    lists = prints.select(
        "fingerprint",
        "node",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(~_open_bits(c) & (1 << 64) - 1))).alias("shared"))
                    for k, c in enumerate(choices)
                ]
            )
        ).alias("key"),
    ).select("key.choice", "key.shared", "fingerprint", "node")
    meeting = lists.groupBy("choice", "shared").agg(F.count("*").alias("members")).where("members > 1").drop("members")
    candidates = lists.join(meeting.hint("merge"), ["choice", "shared"]).groupBy("choice", "shared").agg(
        F.sort_array(F.collect_list(F.struct("node", "fingerprint"))).alias("members")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for choice, members in zip(batch["choice"].to_pylist(), batch["members"]):
                nodes = members.values.field("node").to_numpy()
                bits = members.values.field("fingerprint").to_numpy().view(np.uint64)
                order = np.argsort(bits)
                near = bits[None, :] ^ flips[choice][:, None]
                at = order[np.minimum(np.searchsorted(bits, near, sorter=order), len(bits) - 1)]
                # Nodes are in ascending order: the smallest reachable index is the smallest node.
                label, reach = np.arange(len(bits)), np.where(bits[at] == near, at, len(bits))
                while True:
                    new = np.append(label, len(bits))[reach].min(axis=0)
                    new = new[new]
                    if (new == label).all():
                        break
                    label = new
                linked = label != np.arange(len(bits))
                left.append(nodes[linked])
                right.append(nodes[label[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])

    return candidates.select("choice", "members").mapInArrow(verify, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most ``max_bits`` differing bits.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    without words, null ones included, share the fingerprint 0 and so a group.
    Rows without ``doc_id`` are left out; repeated rows stay, in one group. An
    empty table gives no rows.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` of the group. Copies are joined before anything is compared.
    No join sends a table through the driver, however many documents are near.
    """
    prints = cut_lineage(fingerprints(documents, shingle), "fingerprints")
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = nodes.join(connected_components(near_links(nodes, max_bits)).hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")

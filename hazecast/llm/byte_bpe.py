"""Byte-level BPE encoding and decoding from a table of token ranks.

A piece of text is encoded without replaying its merges. An automaton over the
token bytes, mapped to Latin-1 characters, finds the tokens that match at every
position. The encoder walks forward with the longest one and steps back to a
shorter match where two neighbours could not stand side by side: a sequence is
the exact merge result if and only if each adjacent pair is the merge result of
its own bytes. Answers for pairs are remembered, and no position is tried again
once it has failed, so the time is linear in the length of the piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.words import WordEncoder
from hazecast.llm.workers import worker_state

#: How text is cut before encoding; tokens never cross these matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What a worker remembers: answers for pairs of tokens, and words (see ``WordEncoder``).
PAIR_LIMIT = 250_000
WORD_LIMIT = 200_000
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Plain BPE: join the adjacent pair of lowest rank until none is left. Quadratic, for short pieces."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        options = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        best = min(options)
        if best == len(ranks):
            break
        at = options.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class ByteBPE:
    """Encodes and decodes with ``ranks``, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()

    def fits(self, left: int, right: int) -> bool:
        """True if the merges of both tokens' bytes give these two tokens again."""
        pair = (left, right)
        if pair not in self.pairs:
            if len(self.pairs) >= PAIR_LIMIT:
                self.pairs.clear()
            self.pairs[pair] = merge(self.tokens[left] + self.tokens[right], self.ranks) == [left, right]
        return self.pairs[pair]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern. A piece that is a token as a whole is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        # matches[i]: tokens that start at i, shortest first, as the automaton ends them in order.
        matches: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, (length, rank) in self.automaton.iter(piece.decode("latin-1")):
            matches[end - length + 1].append((length, rank))
        ids: list[int] = []
        lengths: list[int] = []
        at = 0
        while at < len(piece):
            # What is left in matches[at] has not been tried after these ids yet.
            while matches[at]:
                length, rank = matches[at].pop()
                open_end = at + length == len(piece) or matches[at + length]
                if open_end and (not ids or self.fits(ids[-1], rank)):
                    ids.append(rank)
                    lengths.append(length)
                    at += length
                    break
            else:
                if not ids:
                    raise ValueError("the ranks lack single bytes")
                ids.pop()
                at -= lengths.pop()
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; lone surrogates, which UTF-8 cannot hold, become U+FFFD."""
        return [i for piece in self.split(text) for i in self.encode_piece(piece.encode("utf-8", "replace"))]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _model(path: str) -> ByteBPE:
    return worker_state(("byte_bpe", path), lambda: ByteBPE(read_ranks(path)))


def _encoded(batches: Iterator[pa.Array], ranks_path: str) -> Iterator[list[bytes]]:
    """Packed ids of the texts, in lists of at most ``ROWS_AT_ONCE``, so that a worker never holds a whole batch of them."""
    model = _model(ranks_path)
    encoder = worker_state(
        ("byte_bpe_words", ranks_path), lambda: WordEncoder(model.encode, len(model.ranks), WORD_LIMIT)
    )
    for texts in batches:
        for at in range(0, len(texts), ROWS_AT_ONCE):
            packed = (encoder.packed(t.as_py() or "") for t in texts[at : at + ROWS_AT_ONCE])
            yield [np.frombuffer(p, encoder.dtype).astype("<u4").tobytes() for p in packed]


def encode_texts(documents: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the ids of every whole text as little-endian unsigned 32-bit numbers (binary).

    A null text is encoded like an empty one, to no ids. All columns stay, except
    that an earlier column named ``ids`` is replaced.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in _encoded(batches, ranks_path):
            yield pa.array(packed, pa.binary())

    return documents.withColumn(ids, encode(text))


def encode_and_decode(documents: DataFrame, ranks_path: str, text: str = "text", coded: str = "coded") -> DataFrame:
    """Add ``coded``: a struct of ``ids``, as ``encode_texts`` gives them, and ``decoded``, the bytes they stand for.

    For checking a round trip: one pass through one worker a task, where
    ``decode_ids`` on encoded texts takes two. Columns are treated as there.
    """

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(ranks_path)
        for packed in _encoded(batches, ranks_path):
            decoded = [model.decode(np.frombuffer(p, "<u4")) for p in packed]
            yield pa.StructArray.from_arrays(
                [pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"]
            )

    return documents.withColumn(coded, encode(text))


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that packed ids stand for, joined; null ids give null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(ranks_path)
        for packed in batches:
            yield pa.array(
                [model.decode(np.frombuffer(p.as_py(), "<u4")) if p.is_valid else None for p in packed], pa.binary()
            )

    return decode(ids)

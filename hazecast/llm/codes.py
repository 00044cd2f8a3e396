"""Token ids in directly addressable files.

A token store is a Parquet table of segments. Each segment holds the ids of a
run of whole documents as directly addressable codes: an id is cut into chunks
of eight bits, the lowest chunks of all ids stand in the first level, and one
bit per chunk says whether the id goes on in the next level. The number of set
bits before a position, its rank, is the id's position there. A rank directory
with one count per 512 bits makes the rank a short look-up, so that any single
token is read without decoding the others.

Segments are written in ascending ``doc_id`` order. Writing and reading go
through Spark, so a store can lie in any file system that Spark knows.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.words import WordEncoder
from hazecast.llm.workers import worker_state

MAGIC = b"DAC1"
RANK_BITS = 512
SEGMENT_TOKENS = 1 << 18
STORE_SCHEMA = (
    "part int, start long, n_tokens long, first_doc long, last_doc long, doc_ids binary, doc_tokens binary, codes binary"
)


class TokenCodes:
    """A sequence of unsigned 32-bit ids with random access.

    File layout, little-endian: ``DAC1``, the number of levels, then for each
    level its number of chunks, the chunks (a byte each), the continuation
    bitmap (lowest bit first, padded to whole rank blocks) and the rank
    directory (32-bit counts of set bits before each block of 512).
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def from_ids(cls, ids: np.ndarray) -> TokenCodes:
        rest, levels = np.asarray(ids, dtype=np.uint32), []
        while True:
            goes_on = rest > 255
            bits = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS, dtype=bool)
            bits[: len(rest)] = goes_on
            per_block = bits.reshape(-1, RANK_BITS).sum(axis=1)
            ranks = (np.cumsum(per_block) - per_block).astype("<u4")
            levels.append((rest.astype(np.uint8), np.packbits(bits, bitorder="little"), ranks))
            rest = rest[goes_on] >> 8
            if not len(rest):
                return cls(levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenCodes:
        if data[:4] != MAGIC:
            raise ValueError("not a file of token codes")
        (n_levels,) = struct.unpack_from("<I", data, 4)
        at, levels = 8, []
        for _ in range(n_levels):
            (n,) = struct.unpack_from("<Q", data, at)
            blocks = -(-n // RANK_BITS)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bitmap = np.frombuffer(data, np.uint8, blocks * RANK_BITS // 8, at + 8 + n)
            ranks = np.frombuffer(data, "<u4", blocks, at + 8 + n + len(bitmap))
            at += 8 + n + len(bitmap) + 4 * blocks
            levels.append((chunks, bitmap, ranks))
        return cls(levels)

    def to_bytes(self) -> bytes:
        parts = [MAGIC, struct.pack("<I", len(self.levels))]
        for chunks, bitmap, ranks in self.levels:
            parts += [struct.pack("<Q", len(chunks)), chunks.tobytes(), bitmap.tobytes(), ranks.tobytes()]
        return b"".join(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, position: int) -> int:
        """The id at ``position``, found by one rank look-up per further level."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = shift = 0
        for chunks, bitmap, ranks in self.levels:
            value |= int(chunks[position]) << shift
            byte, bit = divmod(position, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = position // RANK_BITS
            before = int.from_bytes(bitmap[block * RANK_BITS // 8 : byte].tobytes(), "little")
            before |= (int(bitmap[byte]) & ((1 << bit) - 1)) << 8 * (byte - block * RANK_BITS // 8)
            position = int(ranks[block]) + before.bit_count()
            shift += 8
        return value

    def ids(self) -> np.ndarray:
        """All ids at once."""
        values = np.zeros(0, dtype=np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            goes_on = np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)
            level = chunks.astype(np.uint32)
            level[goes_on] |= values << np.uint32(8)
            values = level
        return values


class _Spelling(dict):
    """How a tokenizer's model sees single characters, after normalising and splitting."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text, normalizer = chr(code), self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        self[code] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        return self[code]


def library_encoder(path: str) -> WordEncoder:
    """An encoder for a ``tokenizers`` file, kept by the worker; names of special tokens in a text are ordinary text.

    Most distinct words are plain runs of Western letters. Those are spelled
    character by character and given to the file's model directly, which leaves
    out the library's slow pattern search and changes no id.
    """

    def build() -> WordEncoder:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        model, spelling = tokenizer.model, _Spelling(tokenizer)

        def encode(text: str) -> list[int]:
            letters = text.removeprefix(" ")
            if letters.isalpha() and max(letters) <= "\xff":
                return [token.id for token in model.tokenize(text.translate(spelling))]
            return tokenizer.encode(text, add_special_tokens=False).ids

        return WordEncoder(encode, tokenizer.get_vocab_size())

    return worker_state(("tokenizers", path), build)


def _segment(part: int, start: int, docs: list[tuple[int | None, np.ndarray]]) -> dict:
    ids = np.concatenate([i for _, i in docs])
    return {
        "part": part,
        "start": start,
        "n_tokens": len(ids),
        "first_doc": docs[0][0],
        "last_doc": docs[-1][0],
        "doc_ids": np.array([d for d, _ in docs], dtype="<i8").tobytes(),
        "doc_tokens": np.array([len(i) for _, i in docs], dtype="<i8").tobytes(),
        "codes": TokenCodes.from_ids(ids).to_bytes(),
    }


def write_token_store(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write a token store to ``path``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text gives the end id alone. Rows without ``doc_id`` are left out,
    since nothing could address them; repeated ids are kept, each as its own
    document. An empty table gives an empty store.

    The texts are sorted before they are encoded, so that each task encodes a
    range of ids and writes it out at once; a lost task is simply run again. A
    segment is cut after the document that fills ``segment_tokens``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer_path), np.array([end_id], dtype=np.uint32)
        part, start, held, docs = TaskContext.get().partitionId(), 0, 0, []
        schema = pa.schema(
            [("part", pa.int32())]
            + [(c, pa.int64()) for c in ("start", "n_tokens", "first_doc", "last_doc")]
            + [(c, pa.binary()) for c in ("doc_ids", "doc_tokens", "codes")]
        )
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.frombuffer(encoder.packed(text.as_py() or ""), encoder.dtype).astype(np.uint32)
                docs.append((doc_id, np.concatenate([ids, end])))
                held += len(ids) + 1
                if held >= segment_tokens:
                    yield pa.RecordBatch.from_pylist([_segment(part, start, docs)], schema)
                    start, held, docs = start + held, 0, []
        if docs:
            yield pa.RecordBatch.from_pylist([_segment(part, start, docs)], schema)

    (
        documents.select("doc_id", "text")
        .where("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, STORE_SCHEMA)
        .write.parquet(path)
    )


def read_documents(spark: SparkSession, path: str, digest: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """The documents of a token store, read back from its files.

    Columns: ``doc_id``; ``start``, the number of ids of all documents before it;
    ``n_tokens``; and ``ids`` (array of long) or, if ``digest`` is given, its
    value for the ids as ``digest`` (long).
    """
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    result = ("ids", pa.list_(pa.int64())) if digest is None else ("digest", pa.int64())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, doc_ids, doc_tokens, codes in zip(*(batch[c] for c in batch.schema.names)):
                lengths = np.frombuffer(doc_tokens.as_py(), "<i8")
                ends = np.cumsum(lengths)
                ids = np.split(TokenCodes.from_bytes(codes.as_py()).ids(), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(lengths), part.as_py(), dtype=np.int32)),
                        pa.array(np.frombuffer(doc_ids.as_py(), "<i8")),
                        pa.array(start.as_py() + ends - lengths),
                        pa.array(lengths),
                        pa.array([i if digest is None else digest(i) for i in ids], result[1]),
                    ],
                    names=["part", "doc_id", "start", "n_tokens", result[0]],
                )

    documents = store.select("part", "start", "doc_ids", "doc_tokens", "codes").mapInArrow(
        decode, f"part int, doc_id long, start long, n_tokens long, {result[0]} {'array<long>' if digest is None else 'long'}"
    )
    # One row for each task that wrote, in the order of the ranges.
    parts = store.groupBy("part").agg(F.min("first_doc").alias("first"), F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("first", "part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return documents.join(parts.select("part", before.alias("before")), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", result[0]
    )


def read_token(spark: SparkSession, path: str, doc_id: int, position: int) -> int | None:
    """One token of one document, read from the only segment that holds it; None if there is none."""
    rows = (
        spark.read.schema(STORE_SCHEMA)
        .parquet(path)
        .where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
        .select("doc_ids", "doc_tokens", "codes")
        .orderBy("part", "start")
        .toLocalIterator()
    )
    for row in rows:
        at = np.flatnonzero(np.frombuffer(row["doc_ids"], "<i8") == doc_id)
        lengths = np.frombuffer(row["doc_tokens"], "<i8")
        if len(at) and 0 <= position < lengths[at[0]]:
            return TokenCodes.from_bytes(row["codes"])[int(lengths[: at[0]].sum()) + position]
    return None

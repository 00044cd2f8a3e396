"""The corpus operations over a folder of tables.

Each function takes a session and a folder holding ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, applies one operation to every
row, and returns identifiers with digests of the result, which are small enough
to compare between runs. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import (
    byte_bpe,
    codes,
    filter_audit,
    hard_negatives,
    language,
    packing,
    personal_data,
    quality,
    secrets,
    simhash,
    statistics,
    subwords,
    topk,
    toxicity,
)
from hazecast.llm.samples import class_weights, labelled_texts, learning_fold
from hazecast.session import scratch_path, table_path

SHINGLE_WORDS = 3
FINGERPRINT_BITS = 2
KEEP_SCORE = 0.3
#: Labelled documents of each class that a model is trained on, at most.
TRAINING_DOCUMENTS = 1500
TOXIC_TRAINING_DOCUMENTS = 1200
TRAINING_DOCUMENTS_PER_LANGUAGE = 500


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    return (~learning_fold(F.col("doc_id"))).alias("held_out")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, on components in 64ths."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = topk.top_k(vectors.where("id % 20 = 0"), vectors, 20, lambda values: np.floor(64 * values))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a token store, read it back, and locate and checksum each document."""
    path = scratch_path(spark, "token-store")
    codes.write_token_store(_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    documents = codes.read_documents(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    return documents.select("doc_id", "start", "n_tokens", F.col("digest").alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality by the subword classifier, learned from the labelled learning fold."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    sample, _ = labelled_texts(documents, labels.where(learning_fold(F.col("doc_id"))), "quality", TRAINING_DOCUMENTS)
    model = subwords.fit_subwords(sample["text"].combine_chunks(), sample["label"].to_numpy())
    scored = subwords.score_texts(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", _held_out(), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and where they stand."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = secrets.fit_markov(secrets.labelled_strings(documents))
    found = secrets.find_secrets(documents, ratios)

    def count(kind: int) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{secrets.KINDS[kind]}") for kind in range(3)),
        F.sha2(secrets.describe_spans(F.col("pattern_spans")), 256).alias("base_sha256"),
        secrets.describe_spans(F.col("secret_spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    sample, totals = labelled_texts(documents, labels, "quality", TRAINING_DOCUMENTS)
    known = sample["label"].to_numpy()
    model = quality.fit_quality(sample["text"].combine_chunks(), known, class_weights(known, totals))
    judged = quality.apply_quality_rules(documents.select("doc_id", "text"), model)
    return judged.select("doc_id", *(f"quality.{name}" for name in (*quality.STATISTICS, "base_failed", "kept", "probability")))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        F.expr("octet_length(coded.ids) div 4").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def learn_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a folder's labelled learning fold."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    fold = labels.where(learning_fold(F.col("doc_id")))
    sample, totals = labelled_texts(documents, fold, "toxic", TOXIC_TRAINING_DOCUMENTS)
    known = sample["label"].to_numpy()
    return toxicity.fit_toxicity(sample["text"].combine_chunks(), known, class_weights(known, totals))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity by its toxic passages, learned from the labelled learning fold."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, learn_toxicity(spark, data_dir))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", _held_out(), score.alias("score"), (score >= toxicity.TOXIC_PROBABILITY).cast("int").alias("predicted")
    )


def learn_language(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """The language model of the learning fold of a folder's documents."""
    documents = _table(spark, data_dir, "documents")
    fold = documents.where(learning_fold(F.col("doc_id"))).select("doc_id", "lang")
    sample, _ = labelled_texts(documents, fold, "lang", TRAINING_DOCUMENTS_PER_LANGUAGE)
    return language.fit_language(sample["text"].combine_chunks(), sample["label"].to_pylist())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the learning fold."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = language.predict_language(documents, learn_language(spark, data_dir))
    return found.select("doc_id", _held_out(), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language's documents, at every step of every order."""
    labels = _table(spark, data_dir, "labels")
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    counts = filter_audit.failure_counts(_table(spark, data_dir, "documents"), F.col("lang"), marks)
    return filter_audit.audit_filters(counts)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hard negatives for each of the five positives of every hundredth vector, on components in 256ths.

    Every seventh vector first moves on to the next of the ten labels, so that some vectors stand among others' neighbours.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), moved.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(
        rows.where("id % 100 = 0"), rows, positives=5, negatives=10, low_percent=30, high_percent=90, quantize=lambda values: np.floor(256 * values)
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by strict pattern, and where everything found stands."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = personal_data.fit_personal_data(personal_data.sample_texts(documents))
    found = personal_data.find_personal_data(documents, model)
    strict = F.filter("personal.spans", lambda s: s["pattern"])

    def count(kind: int) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.describe_spans(strict), 256).alias("base_sha256"),
        personal_data.describe_spans(F.col("personal.spans")).alias("spans"),
    )


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, characters and duplicates of every source and language."""
    return statistics.corpus_statistics(_table(spark, data_dir, "documents"))

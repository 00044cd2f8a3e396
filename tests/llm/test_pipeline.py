"""The corpus pipeline on a small folder of made-up tables."""

from __future__ import annotations

import os
import tempfile

import corpus_pipeline
import numpy as np
from hazecast.llm import language
from pyspark.sql import functions as F

from tests.llm.test_learned_operators import prose


def test_stages_drop_what_they_should_and_keep_clean_documents(spark):
    """Insults and the credential are made up."""
    rng = np.random.default_rng(7)
    syllables = {"aa": ["ba", "do", "ki", "lu"], "bb": ["ört", "ßen", "ück", "ach"]}
    documents, labels = [], []
    for i in range(300):
        lang = "ab"[i % 2] * 2
        words = prose(rng, 60, syllables[lang]).split()
        if toxic := i % 3 == 0:
            for _ in range(5):
                words.insert(int(rng.integers(0, 60)), str(rng.choice(["grumblok", "snarfel"])))
        documents.append((i, " ".join(words), lang, "s", 0))
        labels.append((i, 1, int(toxic)))
    clean = next(d for d in documents if d[0] % 3)
    documents += [(900, clean[1], "aa", "s", 0), (901, "12345 678", None, None, None), (902, None, None, None, None)]
    documents += [(903, prose(rng, 60, syllables["aa"]) + " password=hunter2hunter2", "aa", "s", 0)] * 2
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(folder, "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))

    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
    kept = {r["doc_id"]: r for r in docs.collect()}
    wanted = {i for i in range(300) if i % 3} | {903}
    assert len(kept.keys() & wanted) >= 0.98 * len(wanted)
    assert len(kept.keys() - wanted) <= 3 and not kept.keys() & {900, 901, 902}
    assert kept[903]["text"].endswith("[SECRET]") and kept[903]["n_chars"] == len(kept[903]["text"])
    assert docs.count() == len(kept)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == kept.keys()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_only_near_duplicates_are_dropped_whatever_their_ids(spark):
    rng = np.random.default_rng(8)
    a, b, c, d = (prose(rng, 60, ["ba", "do", "ki", "lu"]) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, d), (7, a), (3, c), (9, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "unused").collect()]
    assert sorted(kept, key=str) == sorted([(7, a), (None, b), (3, c), (5, d)], key=str)


def test_short_texts_of_uncertain_language_stay(spark, monkeypatch):
    """A model that finds four languages equally likely is uncertain of every text."""
    n = language.STATES
    reader = language.Reader(np.zeros((256, 3 * n), np.float32), np.zeros((3 * n, n), np.float32))
    model = language.LanguageModel(
        reader, reader, np.zeros((4, 2 * n), np.float32), np.zeros(4, np.float32), ["de", "en", "es", "fr"]
    )
    monkeypatch.setattr(corpus_pipeline.queries, "learn_language", lambda *_: model)
    docs = spark.createDataFrame([(1, "Die"), (2, "no."), (3, "word " * 40), (4, "42"), (5, None)], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 2]


def test_stages_keep_columns_of_any_name(spark):
    """Columns named like an operation's own results come back with their values; the credential is made up."""
    names = ["toxicity", "language", "row", "_row", "document", "pattern_spans", "secret_spans", "component_id", "fingerprint"]
    rng = np.random.default_rng(9)
    texts = [prose(rng, 60, ["ba", "do", "ki", "lu"]) for _ in range(4)] + ["token = abcdefgh12345678 " + prose(rng, 60, ["ba", "do", "ki"])]
    rows = [(i, text, "aa", *(f"{name} {i}" for name in names)) for i, text in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="tables-")
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert sorted(tuple(r)[2:] for r in kept.collect()) == sorted(r[2:] for r in rows), name
    assert corpus_pipeline.pack_sequences(spark, docs, folder).where("start = 0").count() == len(rows)


def test_no_documents_give_no_sequences(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0

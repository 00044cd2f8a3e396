"""Trained operators: held-out accuracy on made-up texts, and defined results for odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazecast.llm import language, quality, samples, subwords, toxicity

ODD_ROWS = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (4, "12345 !!", "x"), (5, "word " * 60_000, "x"), (5, "word " * 60_000, "x")]
SCHEMA = "doc_id long, text string, score string"


def prose(rng, n, syllables):
    """Made-up prose of ``n`` words over a few syllables."""
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n))


def labelled(seed, n=160):
    """Made-up good texts (1) and texts with a symbol after each word (0)."""
    rng = np.random.default_rng(seed)
    texts = [prose(rng, int(rng.integers(20, 90)), ["ba", "do", "ki", "lu"]) for _ in range(n)]
    labels = rng.integers(0, 2, n)
    return pa.array([t if y else t.replace(" ", "## ") for t, y in zip(texts, labels)]), labels


def test_subword_scores_separate_unseen_texts(spark):
    model = subwords.fit_subwords(*labelled(0))
    texts, labels = labelled(1)
    table = spark.createDataFrame(list(zip(range(len(texts)), texts.to_pylist(), ["x"] * len(texts))), SCHEMA)
    scores = [r["score"] for r in subwords.score_texts(table, model).orderBy("doc_id").collect()]
    assert ((np.array(scores) >= 0.5) == labels).mean() > 0.95


def test_subword_scores_of_odd_rows(spark):
    model = subwords.fit_subwords(pa.array([], pa.string()), np.zeros(0, dtype=np.int64))
    found = subwords.score_texts(spark.createDataFrame(ODD_ROWS, SCHEMA), model).collect()
    assert len(found) == len(ODD_ROWS) and all(0 <= r["score"] <= 1 for r in found)
    assert {r["score"] for r in found if not r["text"]} == {0.5}
    assert subwords.score_texts(spark.createDataFrame([], SCHEMA), model).count() == 0


def plain_statistics(text):
    words = (text or "").split()
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        repeated += bool(line.strip()) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated, len(inside)


@pytest.mark.parametrize("text", [None, "", "a", "a a a a", "a b c x a b c", "l m\nl m\n\n\nl m #1", "é ü é ü é ü |<>", "a b a b a b a"])
def test_text_statistics_equal_plain_counting(text):
    assert quality.text_statistics(text) == plain_statistics(text)


def test_quality_rules_keep_good_texts_and_reject_by_base_rules(spark):
    texts, labels = labelled(2, 400)
    model = quality.fit_quality(texts, labels, np.ones(len(labels)))
    rng = np.random.default_rng(3)
    good = prose(rng, 80, ["ba", "do", "ki", "lu"])
    cases = [(10, good, "x"), (11, good.replace(" ", "## "), "x"), (12, "too few words", "x"), (13, "same old words " * 40, "x"), *ODD_ROWS]
    found = {r["doc_id"]: r["quality"] for r in quality.apply_quality_rules(spark.createDataFrame(cases, SCHEMA), model).collect()}
    assert found[10]["kept"] and not found[11]["kept"] and not found[11]["base_failed"]
    assert all(found[i]["base_failed"] and not found[i]["kept"] for i in (1, 2, 3, 4, 5, 12, 13))


def test_maximal_segments_equal_the_recursive_definition():
    def plain(scores, a, b):
        best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        if best[0] <= 0:
            return []
        return plain(scores, a, best[3]) + [best[3:]] + plain(scores, best[4], b)

    rng = np.random.default_rng(4)
    for _ in range(200):
        scores = rng.uniform(-2, 1.5, rng.integers(0, 14))
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == plain(scores.tolist(), 0, len(scores))


def test_toxic_passages_are_found_where_they_stand(spark):
    """The insults are made up."""
    rng = np.random.default_rng(5)
    insults = ["grumblok", "grumbling", "snarfel", "snarfer"]

    def text(toxic):
        words = prose(rng, int(rng.integers(20, 120)), ["ba", "do", "ki", "lu", "me"]).split()
        for _ in range(4 * toxic):
            words.insert(int(rng.integers(0, len(words))), str(rng.choice(insults)))
        return " ".join(words)

    labels = rng.integers(0, 2, 500)
    model = toxicity.fit_toxicity(pa.array([text(y) for y in labels]), labels, np.ones(500))
    unseen = rng.integers(0, 2, 200)
    table = spark.createDataFrame([(i + 10, text(y), "x") for i, y in enumerate(unseen)] + ODD_ROWS, SCHEMA)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table, model).collect()}
    assert np.mean([(found[i + 10]["toxicity"]["score"] >= 0.5) == y for i, y in enumerate(unseen)]) > 0.95
    assert all(found[i]["toxicity"]["score"] < 0.5 and not found[i]["toxicity"]["passages"] for i in range(1, 6))
    passages = [r["text"][p["start"] : p["end"]] for r in found.values() for p in r["toxicity"]["passages"]]
    assert passages and np.mean([any(i in p for i in insults) for p in passages]) > 0.9


def test_toxicity_without_both_classes_finds_nothing(spark):
    model = toxicity.fit_toxicity(pa.array(["a b", "c d", "e f"]), np.zeros(3, dtype=np.int64), np.ones(3))
    assert toxicity.score_toxicity(spark.createDataFrame(ODD_ROWS, SCHEMA), model).where("toxicity.score >= 0.5").count() == 0


def test_language_of_unseen_and_odd_texts(spark):
    rng = np.random.default_rng(6)
    syllables = {"aa": ["ba", "do", "ki"], "bb": ["ört", "ßen", "ück"], "cc": ["lle", "ción", "que"]}
    texts = [(name, prose(rng, 30, parts)) for name, parts in syllables.items() for _ in range(40)]
    model = language.fit_language(pa.array([t for _, t in texts]), [n for n, _ in texts], steps=80, lanes=64)
    cases = [(i + 10, prose(rng, 12, parts), name) for i, (name, parts) in enumerate([*syllables.items()] * 10)]
    found = language.predict_language(spark.createDataFrame(cases + ODD_ROWS, SCHEMA), model).collect()
    assert np.mean([r["language"]["name"] == r["score"] for r in found if r["doc_id"] >= 10]) > 0.95
    assert {r["language"]["name"] for r in found if r["doc_id"] < 5} == {"und"}
    assert all(0 <= r["language"]["score"] <= 1 for r in found)


def test_samples_are_bounded_balanced_and_skip_nulls(spark):
    documents = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), F.lit(1).alias("label"))
    labels = documents.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).when(F.col("doc_id") % 10 < 9, 1).alias("good"))
    sample, totals = samples.labelled_texts(documents, labels, "good", 200)
    counts = Counter(sample["label"].to_pylist())
    assert totals == {0: 400, 1: 3200}
    assert all(130 < counts[c] < 270 for c in (0, 1))
    weights = samples.class_weights(sample["label"].to_numpy(), totals)
    assert weights[sample["label"].to_numpy() == 1].sum() == pytest.approx(8 * weights[sample["label"].to_numpy() == 0].sum())
    assert samples.labelled_texts(documents.limit(0), labels.limit(0), "good", 200)[0].num_rows == 0

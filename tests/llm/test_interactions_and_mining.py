"""Filter interactions, hard negatives and personal data against plain computations over small rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.llm import filter_audit, hard_negatives, personal_data
from hazecast.llm.boosting import fit_trees

DOCUMENTS = "doc_id long, text string, lang string, failed string"
MARKS = "doc_id long, good boolean, toxic boolean"


def _audit(spark, rows, marks=()):
    documents = spark.createDataFrame(rows, DOCUMENTS)
    counts = filter_audit.failure_counts(documents, F.col("lang"), spark.createDataFrame(list(marks), MARKS))
    return filter_audit.audit_filters(counts).toPandas()


def test_filters_are_judged_by_their_limits():
    varied = " ".join(f"w{i}" for i in range(100)).encode()
    assert filter_audit.failed_rules(varied) == 0
    assert filter_audit.failed_rules(varied[:-4]) == 0b0001
    assert filter_audit.failed_rules(b" ".join([b"same"] * 100)) == 0b0010
    assert filter_audit.failed_rules(varied.upper()) == 0b0100
    assert filter_audit.failed_rules(varied + b" |") == 0b1000
    # Accented letters are one character each, and no-break spaces are no white space.
    assert filter_audit.failed_rules("é É".encode()) == 0b0001
    assert filter_audit.failed_rules(b"") == 0b0001


def test_audit_equals_replaying_every_order(spark):
    rng = random.Random(3)
    long = [f"w{i}" for i in range(120)]
    kinds = ["", "too short", " ".join(long), " ".join(long[:30] * 5), " ".join(long).upper(), " ".join(long) + " #"]
    rows = [(i, rng.choice([*kinds, None]), rng.choice(["en", "de", None, ""]), "x") for i in range(80)] + [(None, kinds[2], "en", None), (7, kinds[3], "de", "")]
    marks = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 80, 2)] + [(4, None, True)]
    got = _audit(spark, rows, marks)

    known = {i: (good, toxic) for i, good, toxic in marks[:-1]} | {4: (False, True)}
    first: dict[str, float] = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", 1e30), 1e20 if i is None else i)
    parts: dict[str, list] = {}
    for i, text, lang, _ in rows:
        rules = filter_audit.failed_rules((text or "").encode())
        failed = {letter for bit, letter in enumerate("ABCD") if rules >> bit & 1}
        if first[text or ""] < (1e20 if i is None else i):
            failed.add("E")
        parts.setdefault(lang or "", []).append((failed, *known.get(i, (False, False))))
    assert len(got) == 600 * len(parts)
    for part, documents in parts.items():
        ours = got[got.part == part].set_index(["filter_order", "step"])
        removals = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = documents
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                removals[letter] += len(gone)
                row = ours.loc[("".join(order), step)]
                failing = sum(letter in d[0] for d in documents)
                want = (len(left), len(gone), failing - len(gone), sum(d[0] == {letter} for d in documents), sum(d[1] for d in gone), sum(d[2] for d in gone))
                assert tuple(row[["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]]) == want
        for (order, step), row in ours.iterrows():
            assert row.shapley == removals[order[step - 1]]


def test_audit_of_no_documents_is_empty(spark):
    assert len(_audit(spark, [])) == 0


def test_leaves_are_tiled_whole():
    vectors = np.random.default_rng(0).integers(-9, 9, (1000, 3))
    order = hard_negatives.tile(vectors, 16)
    assert sorted(order) == list(range(1000))
    boxes = [np.ptp(vectors[order[i : i + 16]], axis=0).prod() for i in range(0, 992, 16)]
    scattered = [np.ptp(vectors[i : i + 16], axis=0).prod() for i in range(0, 992, 16)]
    assert np.mean(boxes) < 0.1 * np.mean(scattered)
    assert len(hard_negatives.tile(vectors[:0])) == 0


def _plain_negatives(rows, anchors, positives, negatives, low, high):
    rows = [(i, label, np.rint(np.array(v)).astype(int)) for i, label, v in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for a in anchors:
        own = next((r for r in rows if r[0] == a), None)
        if own is None:
            continue
        scored = sorted((-int(v @ own[2]), i, label) for i, label, v in rows if i != a)
        for score, positive, _ in [s for s in scored if s[2] == own[1]][:positives]:
            inside = [s for s in scored if s[2] != own[1] and low * -score <= -100 * s[0] <= high * -score][:negatives]
            found += [(a, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [2, 40])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, spread):
    rng = np.random.default_rng(spread)
    # Small numbers make ties; odd rows take no part.
    rows = [(i, int(rng.integers(3)), rng.integers(-spread, spread, 5).astype(float).tolist()) for i in range(400)]
    rows += [(1000, None, [1.0] * 5), (1001, 1, None), (1002, 1, [1.0, None, 1.0, 1.0, 1.0]), (1003, 2, [float("nan")] * 5), (1004, 0, [float("inf")] * 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<double>, windows string").repartition(3)
    found = hard_negatives.hard_negatives(table.where("id % 20 = 0"), table, 3, 4, 30, 90)
    assert sorted(map(tuple, found.collect())) == _plain_negatives(rows, range(0, 1001, 20), 3, 4, 30, 90)
    nothing = hard_negatives.hard_negatives(table.limit(0), table, 3, 4, 30, 90)
    assert nothing.count() == 0
    assert hard_negatives.hard_negatives(table.where("id = 0"), table.limit(0), 3, 4, 30, 90).count() == 0


def test_trees_learn_what_one_feature_cannot_tell():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3000, 4))
    labels = ((rows[:, 1] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    trees = fit_trees(rows[:2000], labels[:2000])
    assert ((trees.log_odds(rows[2000:]) > 0) == labels[2000:]).mean() > 0.95


# Invented persons and numbers.
TEXTS = [
    "write to ann.b+c@mail.example.com. or a@b",
    "a@b.c+d@e.f and @x.y and p@q..r",
    "from 10.0.0.255 not 10.0.0.256 nor 1.2.3 but 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111  1111 1111 1111",
    "call +1 (212) 555-0100. or +12 34",
    "",
    "é😀 +1 212 555 0100 😀 x@y.example",
]


def test_patterns_find_what_plain_searches_find():
    import re

    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def passes(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == personal_data.CARD:
            return 14 <= len(digits) <= 19 and personal_data.luhn(digits)
        return [True, all(int(p) < 256 for p in value.split(".")) if kind == 1 else 0, 0, 10 <= len(digits) <= 15][kind]

    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("01259+-. ()@ax_%\n") for _ in range(60)) for _ in range(3000)]
    for text in texts:
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text) if passes(k, m[0]))
        assert personal_data.pattern_spans(text) == want, text


def test_long_texts_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1.1 " * 300_000, "@a" * 500_000):
        assert personal_data.pattern_spans(text) == []


def test_trees_add_other_forms_and_no_ordinary_numbers(spark):
    rng = random.Random(2)
    words = "the of and to in is that for it as was with be by on not he his but at are this have from".split()
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(200)]
    model = personal_data.fit_personal_data(texts)
    # Invented values.
    hidden = ["ring (212) 555-0188 today", "ask jo.doe (at) mail (dot) org please", "card 4111.1111.1111.1111 is mine"]
    plain = ["it was on 2024-05-17 at 12:30:15", "about 1234567.8901 of them", "from 1998-2005 he was", "number 4111.1111.1111.1112 of", "he was at home. The end"]
    rows = [(i, t, "x") for i, t in enumerate([*hidden, *plain, "mail a@b.example now", None, ""])]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "id int, text string, personal string"), model, redact=True)
    got = {r["id"]: r["personal"] for r in found.collect()}
    assert [got[i]["redacted"] for i in range(3)] == ["ring [PHONE] today", "ask [EMAIL] please", "card [CARD] is mine"]
    assert [got[i]["spans"] for i in range(3, 8)] == [[]] * 5
    assert got[8]["redacted"] == "mail [EMAIL] now" and got[8]["spans"][0]["pattern"]
    assert got[9]["spans"] == [] and got[9]["redacted"] is None and got[10]["redacted"] == ""

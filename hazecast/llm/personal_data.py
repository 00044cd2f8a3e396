"""Personal data in texts: strict patterns, and boosted trees over further candidates.

Strict patterns find e-mail and IP addresses, card and phone numbers in their
usual form; what they find is always reported. Generators then propose whatever
might be such a value in another form, as overlapping spans. Boosted trees judge
each proposal by its format and its context, and what exceeds its kind's
calibrated threshold is reported as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.boosting import BoostedTrees, fit_trees

#: Kinds in the order in which spans with the same start are reported.
KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which the first condition says outright.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Candidates: addresses with a spelled-out sign, and groups of digits with any usual separators.
_AT = re.compile(r"\x20?(?:@|\(at\)|\[at\])\x20?|\x20at\x20")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:(?:\.|\x20?\(dot\)\x20?|\x20?\[dot\]\x20?|\x20dot\x20)[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"(?<![A-Za-z0-9_])[0-9]++(?:[\x20()./:-]{1,3}[0-9]++)*+(?![A-Za-z0-9_])")
_GROUP = re.compile(r"[0-9]+")
#: Groups of digits that one number may have.
MOST_GROUPS = 7
#: At most this share of what a threshold lets through may be wrong, on examples kept aside.
MOST_WRONG = 0.01
_CUES = 4096
_NEARBY = 40
_TEXT_SAMPLE = 20_000


def _digits(value: str) -> str:
    return "".join(_GROUP.findall(value))


def luhn(digits: str) -> bool:
    """True if the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _byte_parts(value: str) -> bool:
    parts = [part.lstrip("0") for part in _GROUP.findall(value)]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _local_start(text: str, at: int, least: int) -> int:
    while at > least and text[at - 1] in _LOCAL:
        at -= 1
    return at


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the leftmost non-overlapping matches of each strict pattern that pass its check, in order."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start, domain = _local_start(text, at, last), _DOMAIN.match(text, at + 1)
        if start < at and domain:
            last = domain.end()
            found.append((start, EMAIL, last))
        at = text.find("@", at + 1)
    found += [(m.start(), IP, m.end()) for m in _IP.finditer(text) if _byte_parts(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), CARD, m.end()))
    found += [(m.start(), PHONE, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Everything that might be personal data, as overlapping (start, kind, end)."""
    for sign in _AT.finditer(text):
        start, host = _local_start(text, sign.start(), 0), _HOST.match(text, sign.end())
        if start < sign.start() and host:
            yield start, EMAIL, host.end()
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [m.span() for m in _GROUP.finditer(text, run.start(), run.end())]
        for first, (start, _) in enumerate(groups):
            total = 0
            while start and text[start - 1] in "+(" and start > groups[first][0] - 2:
                start -= 1
            for n, (begin, end) in enumerate(groups[first : first + MOST_GROUPS], 1):
                total += end - begin
                if total > 19:
                    break
                if n == 4 and total <= 12:
                    yield start, IP, end
                if total >= 12:
                    yield start, CARD, end
                if 7 <= total <= 15:
                    yield start, PHONE, end


def _cue(text: str, start: int) -> int:
    """A number for the word before a position."""
    words = re.findall(r"\w+", text[max(0, start - _NEARBY) : start])
    return crc32(words[-1].lower().encode("utf-8", "replace")) % _CUES if words else 0


def describe(text: str, span: tuple[int, int, int], cues: np.ndarray) -> list[float]:
    """Format and context of a candidate, as numbers."""
    start, kind, end = span
    value = text[start:end]
    groups = [len(g) for g in _GROUP.findall(value)] or [0]
    before, after = text[start - 1 : start], text[end : end + 1]
    return [
        kind,
        end - start,
        sum(groups),
        len(groups),
        groups[0],
        groups[-1],
        max(groups),
        min(groups),
        value.count(" "),
        value.count("-"),
        value.count("."),
        value.count("/") + value.count(":"),
        value.startswith("+") + 2 * value.startswith("00"),
        value.count("("),
        value.startswith("0"),
        luhn(_digits(value)) if kind == CARD else 0,
        _byte_parts(value) if kind == IP else 0,
        ("@" in value) + 2 * (" at " in value) if kind == EMAIL else 0,
        ("dot" in value) if kind == EMAIL else 0,
        # More digits on either side make a part of a longer number.
        bool(re.search(r"[0-9][^\w]{0,3}$", text[max(0, start - 4) : start])) + 2 * bool(re.match(r"[^\w]{0,3}[0-9]", text[end : end + 4])),
        before.isalnum() + 2 * after.isalnum(),
        before in ":=#",
        cues[_cue(text, start)],
    ]


@dataclass
class PersonalDataModel:
    """Boosted trees, the log-odds of words before a value, and the least log-odds of each kind."""

    trees: BoostedTrees
    cues: np.ndarray
    thresholds: np.ndarray


def _invent(kind: int, personal: bool, rng: np.random.Generator) -> str:
    """An invented value of a kind in one of its forms, or something like it that is none."""

    def number(length: int) -> str:
        return str(rng.integers(1, 10)) + "".join(map(str, rng.integers(0, 10, length - 1)))

    def one_of(*forms: str) -> str:
        return forms[rng.integers(len(forms))]

    if kind == EMAIL:
        name, host, end = ("".join(rng.choice(list("abcdefghiklmnoprstuvw"), n)) for n in (7, 6, 2))
        if personal:
            return one_of(f"{name} (at) {host} (dot) {end}", f"{name}[at]{host}.{end}", f"{name} at {host} dot {end}", f"{name}(at){host}.{end}")
        return one_of(f"{name} at {host}.{end}", f"{name} at {host}.{name}", f"{name} @ {host}.{name}")
    if kind == IP:
        parts = rng.integers(0, 256, 4) if personal else np.append(rng.integers(256, 1000, 2), rng.integers(0, 999, 2))
        # With other separators four short numbers are anything: times, sizes, scores.
        return one_of(".", " . ").join(map(str, parts)) if personal else one_of(".", " ", "-", ":", "/").join(map(str, parts))
    if kind == CARD:
        digits = number(int(rng.choice([13, 15, 16, 16, 16, 19])))
        digits = next(d for d in (digits[:-1] + str(last) for last in rng.permutation(10)) if luhn(d) == personal)
        sign = one_of(".", " ", "-", "  ", " - ")
        grouped = sign.join(re.findall(r".{1,4}", digits))
        return grouped if personal else one_of(digits, grouped)
    a, b, c = number(3), number(3), number(4)
    if personal:
        return one_of(f"({a}) {b}-{c}", f"00{number(2)} {a} {b} {c}", f"00{number(2)} ({a}) {b}-{c}", f"({a}) {b} {c}", f"{a}-{b}-{c}")
    year, month, day = rng.integers(1900, 2100), rng.integers(1, 13), rng.integers(1, 29)
    return one_of(
        f"{year}-{month:02}-{day:02}",
        f"{day:02}.{month:02}.{year}",
        f"{year}-{month:02}-{day:02} {day:02}:{month:02}:{day:02}",
        f"{year}-{year + 7}",
        f"{year} {c}",
        f"978-{day % 10}-{a}-{number(5)}-{month % 10}",
        f"{a} {b} {number(3)}",
        f"{a}.{b}.{number(3)}",
        f"{a}/{c}",
        f"{c} {number(4)} {number(4)}",
        f"{number(int(rng.integers(4, 8)))}.{c}",
        number(int(rng.integers(7, 16))),
    )


def fit_personal_data(texts: list[str], examples: int = 1500, seed: int = 0) -> PersonalDataModel:
    """Train on values of each kind in unusual forms, and on look-alikes, put into places of ``texts``.

    Values stand where the texts have one of their kind in its usual form, if there
    is such a place, so that the words before them are those that really stand there;
    look-alikes stand between any two words. Numbers that fail the check of their kind
    are further look-alikes. Without texts, values and look-alikes stand alone.
    """
    rng = np.random.default_rng(seed)
    texts = texts or [""]
    known = [(text, span) for text in texts for span in pattern_spans(text)]
    places = [[(text, start, end) for text, (start, k, end) in known if k == kind] for kind in range(len(KINDS))]
    rows: list[tuple[str, tuple[int, int, int], bool]] = []
    for kind in range(len(KINDS)):
        for n in range(examples):
            personal = n % 2 == 0
            if personal and places[kind]:
                text, start, end = places[kind][rng.integers(len(places[kind]))]
            else:
                text = texts[rng.integers(len(texts))]
                start = end = text.find(" ", rng.integers(0, len(text) + 1)) + 1
            value = _invent(kind, personal, rng)
            before, after = text[max(0, start - _NEARBY) : start], text[end : end + _NEARBY]
            if start == end:
                after = " " + after
            whole = before + value + after
            for span in candidates(whole):
                exact = span[0] == len(before) and span[2] == len(before) + len(value)
                # Parts of a value, and the same digits taken for another kind, are none.
                if len(before) <= span[0] and span[2] <= len(before) + len(value):
                    rows.append((whole, span, personal and exact and span[1] == kind))
    labels = np.array([label for *_, label in rows], dtype=np.float64)
    seen = np.zeros((2, _CUES))
    for text, span, label in rows:
        seen[int(label), _cue(text, span[0])] += 1
    share = (seen + 20 * (seen.sum(axis=1) / seen.sum())[:, None]) / (seen.sum(axis=0) + 20)
    cues = np.log(share[1] / share[0]) - np.log(seen[1].sum() / seen[0].sum())
    features = np.array([describe(text, span, cues) for text, span, _ in rows], dtype=np.float64)
    aside = rng.random(len(rows)) < 0.25
    trees = fit_trees(features[~aside], labels[~aside])
    odds, kinds = trees.log_odds(features[aside]), features[aside, 0]
    thresholds = np.zeros(len(KINDS))
    for kind in range(len(KINDS)):
        of_kind = kinds == kind
        order = np.argsort(-odds[of_kind])
        scores, right = odds[of_kind][order], labels[aside][of_kind][order]
        good = np.flatnonzero(np.cumsum(1 - right) <= MOST_WRONG * np.arange(1, len(right) + 1))
        # Never less likely than not.
        thresholds[kind] = max(scores[good[-1]] if len(good) else np.inf, 0.0)
    return PersonalDataModel(trees, cues, thresholds)


def sample_texts(documents: DataFrame, most_documents: int = 2000) -> list[str]:
    """About ``most_documents`` texts to train on, chosen by their contents; of very long ones, 20,000 characters."""
    slices = 1 << 30
    rows = documents.select("text").where("text IS NOT NULL")
    share = int(slices * min(1.0, most_documents / max(rows.count(), 1)))
    mark = F.xxhash64("text")
    begin = F.pmod(mark, F.greatest(F.length("text") - _TEXT_SAMPLE, F.lit(1))).cast("int") + 1
    chosen = rows.where(F.pmod(mark, F.lit(slices)) < share).dropDuplicates(["text"])
    return sorted(chosen.select(F.substring("text", begin, F.lit(_TEXT_SAMPLE)).alias("text")).toArrow()["text"].to_pylist())


def further_spans(texts: list[str], patterns: list[list[tuple[int, int, int]]], model: PersonalDataModel) -> list[list[tuple[int, int, int]]]:
    """Candidates of each text that the model accepts: likeliest first, none overlapping another or a pattern's span."""
    # Which characters of a text are part of a span already.
    taken = [bytearray(len(text)) for text in texts]
    for text, known in zip(taken, patterns):
        for start, _, end in known:
            text[start:end] = b"\1" * (end - start)
    proposed = [(at, span) for at, text in enumerate(texts) for span in candidates(text) if 1 not in taken[at][span[0] : span[2]]]
    above = []
    for begin in range(0, len(proposed), 4096):
        rows = np.array([describe(texts[at], span, model.cues) for at, span in proposed[begin : begin + 4096]], dtype=np.float64)
        above.append(model.trees.log_odds(rows) - model.thresholds[rows[:, 0].astype(int)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    odds = np.concatenate(above) if above else np.zeros(0)
    for n in np.argsort(-odds, kind="stable"):
        at, span = proposed[n]
        if odds[n] >= 0 and 1 not in taken[at][span[0] : span[2]]:
            taken[at][span[0] : span[2]] = b"\1" * (span[2] - span[0])
            found[at].append(span)
    return found


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping ones, the first stands for all."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(documents: DataFrame, model: PersonalDataModel, text: str = "text", redact: bool = False) -> DataFrame:
    """Add a struct ``personal``: the ``spans`` of personal data in every whole text and, if asked for, the ``redacted`` text.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (an index
    into ``KINDS``) and ``pattern``: true if a strict pattern found it. Spans come by
    start and kind; pattern spans of different kinds may overlap. A null or empty text
    has no spans, and a null one is redacted to null. All columns stay, except that an
    earlier ``personal`` is replaced.
    """
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())])
    kind = pa.struct([("spans", pa.list_(span)), ("redacted", pa.string())])

    @F.arrow_udf("spans array<struct<start: int, kind: int, end: int, pattern: boolean>>, redacted string")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            rows = []
            for begin in range(0, len(values), 256):
                given = values.slice(begin, 256).to_pylist()
                texts = [value or "" for value in given]
                patterns = [pattern_spans(value) for value in texts]
                for value, known, more in zip(given, patterns, further_spans(texts, patterns, model)):
                    spans = sorted([(*s, True) for s in known] + [(*s, False) for s in more])
                    clean = redacted(value, [s[:3] for s in spans]) if redact and value is not None else None
                    rows.append({"spans": [dict(zip(("start", "kind", "end", "pattern"), s)) for s in spans], "redacted": clean})
            yield pa.array(rows, kind)

    return documents.withColumn("personal", scan(text))


def describe_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )

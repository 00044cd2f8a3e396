"""Secrets in texts: fixed patterns, and character Markov models for the rest.

Two first-order Markov models, one of random strings and one of ordinary
identifiers, give every long run of key characters a log-likelihood ratio. Runs
that look random by it are secrets too, whatever stands before them.

Everything here is DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns in the order in which kinds are reported. Matches that fail the least length are dropped after matching.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 8
#: What the Markov models judge: runs of key characters with at least one letter. Numbers are no secrets by themselves.
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = r"[A-Za-z0-9+/_=-]{16,}"
#: A run is random if this many times likelier as such, as a logarithm.
RATIO = 10.0
#: Names and headings have capitals in places that are rare in texts. Without a digit, a run with capitals must
#: reach this logarithm for each pair of characters: long names seldom exceed 2, random letters seldom stay below.
CAPITALS_RATIO = 2.0
#: The weight of a character's general frequency, in pairs seen.
PRIOR_PAIRS = 10.0
MASK = "[SECRET]"
_SPAN = "array<struct<start: int, kind: int, end: int>>"


def _found(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Spans (start, kind, end) in code points of the leftmost non-overlapping matches whose ``group`` passes ``keep``.

    Splitting at the pattern gives the text between the matches; the lengths of
    both add up to the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        end = begin + F.coalesce(F.length(step["match"]), F.lit(0))
        passes = step["match"].isNotNull() if keep is None else F.coalesce(keep(step["value"]), F.lit(False))
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(passes, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(steps, start, add, lambda state: state["spans"])).otherwise(
        F.array().cast(_SPAN)
    )


def pattern_spans(text: Column) -> Column:
    """Spans that the fixed patterns find, by start and then kind."""
    return F.array_sort(
        F.concat(
            _found(text, ASSIGN, 0, lambda value: F.length(value) >= LEAST_ASSIGNED, group=2),
            _found(text, ACCESS, 1),
            _found(text, HEX, 2),
        )
    )


def labelled_strings(documents: DataFrame, most_documents: int = 3000) -> DataFrame:
    """Training samples (``value``, ``random``) for the Markov models from about ``most_documents`` texts.

    Ordinary strings are the texts' words that no fixed pattern touches. Random
    ones are the secrets that the patterns find, and digests of the words in
    hexadecimal and base64, which are random by construction.
    """
    rows = documents.where("text IS NOT NULL").select("doc_id", "text")
    slices = 1 << 30
    share = int(slices * min(1.0, most_documents / max(rows.count(), 1)))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(slices)) < share)
    bare = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), ACCESS, " "), HEX, " ")
    words = chosen.select(F.explode(F.regexp_extract_all(bare, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value"))
    words = words.groupBy("value").count().drop("count")
    digest = F.sha2("value", 256)
    secrets = [
        chosen.select(F.explode(F.regexp_extract_all("text", F.lit(p), F.lit(g))).alias("value"))
        for p, g in ((ASSIGN, 2), (ACCESS, 0), (HEX, 0))
    ]
    random = secrets[0].union(secrets[1]).union(secrets[2]).union(
        words.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("value"))
    )
    return words.select("value", F.lit(False).alias("random")).union(random.select("value", F.lit(True)))


def fit_markov(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of every two successive key characters, random against ordinary, as one flat table.

    Pairs are counted on the cluster; at most 67 x 67 counts of each class come
    back. What follows a character seldom seen is guessed from how common each
    character is. Without samples all ratios are 0.
    """
    size = len(KEY_CHARACTERS)
    pairs = samples.where(F.length("value") > 1).select(
        "random",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))).alias("pair"),
    )
    counts = {False: np.zeros((size, size)), True: np.zeros((size, size))}
    for row in pairs.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "pair").count().collect():
        first, second = map(KEY_CHARACTERS.index, row["pair"])
        counts[row["random"]][first, second] = row["count"]

    def log_transitions(seen: np.ndarray) -> np.ndarray:
        common = (seen.sum(axis=0) + 1) / (seen.sum() + size)
        return np.log((seen + PRIOR_PAIRS * common) / (seen.sum(axis=1, keepdims=True) + PRIOR_PAIRS))

    return (log_transitions(counts[True]) - log_transitions(counts[False])).ravel()


def log_ratio(value: Column, ratios: np.ndarray) -> Column:
    """How much likelier ``value`` is as a random string than as an ordinary one, as a logarithm."""
    table, alphabet = F.lit(ratios), F.lit(KEY_CHARACTERS)

    def place(at: Column) -> Column:
        return F.instr(alphabet, F.substring(value, at, F.lit(1))) - 1

    return F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1),
        F.lit(0.0),
        lambda total, at: total + F.get(table, place(at) * len(KEY_CHARACTERS) + place(at + 1)),
    )


def find_secrets(documents: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``secret_spans``: arrays of (start, kind, end) over every whole text.

    Positions are code points, ends exclusive, ``kind`` an index into ``KINDS``.
    ``secret_spans`` has the pattern spans and the random runs that lie in none of
    them as a whole, by start and kind; these may overlap. A null or empty text has no spans. All columns stay,
    except that earlier ones of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    # Paths and rulers have signs where words have none, so without a digit only pairs of letters count.
    size, signs = len(KEY_CHARACTERS), KEY_CHARACTERS.index("+")
    of_letters = ratios.reshape(size, size).copy()
    of_letters[signs:], of_letters[:, signs:] = 0, 0

    def is_random(value: Column) -> Column:
        least = F.when(value.rlike("[A-Z]"), F.greatest(F.lit(RATIO), CAPITALS_RATIO * (F.length(value) - 1))).otherwise(RATIO)
        lettered = value.rlike("[A-Za-z]") & (log_ratio(value, of_letters.ravel()) > least)
        return F.when(value.rlike("[0-9]"), value.rlike("[A-Za-z]") & (log_ratio(value, ratios) > RATIO)).otherwise(lettered)

    def adds(span: Column) -> Column:
        return ~F.exists("pattern_spans", lambda known: (known["start"] <= span["start"]) & (span["end"] <= known["end"]))

    return (
        documents.withColumn("pattern_spans", pattern_spans(whole))
        .withColumn("secret_spans", _found(whole, RUN, KINDS.index("random"), is_random))
        .withColumn("secret_spans", F.array_sort(F.concat("pattern_spans", F.filter("secret_spans", adds))))
    )


def describe_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by a mask; overlapping spans give one. ``spans`` are in order of their starts."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        masked = F.when(span["start"] >= state["at"], F.concat(state["text"], between, F.lit(MASK))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), masked.alias("text"))

    def rest(state: Column) -> Column:
        return F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, state, add, rest)).otherwise(text)

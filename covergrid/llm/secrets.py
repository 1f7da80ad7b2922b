"""Credentials in texts: known formats, and strings too random to be words.

Three formats are always reported: assignments to a password-like name, access key ids and long
hexadecimal strings. Other unbroken strings are candidates, and belong to the smallest character class
that holds them. A window slides over each candidate; the counts of the characters inside change by
one character in and one out at each step, and with them the sum from which Shannon's entropy of the
window follows. A candidate whose most random window exceeds the limit of its class is reported,
unless the allow list knows it as a harmless kind of string.

All of it is column expressions. Texts without any match or candidate cost one pattern test.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known formats: kind, pattern and the least length of what counts in a match.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 8
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
#: Characters of the sliding window, and so the least length of a candidate.
WINDOW = 20
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: Character classes from narrow to wide, with the bits of entropy that a window must exceed; numbers and words never do.
CLASSES = [("^[0-9-]+$", None), ("^[0-9a-fA-F-]+$", 3.0), ("^([a-z/_=+-]+|[A-Z/_=+-]+|[A-Z][a-z-]+)$", None), ("", 3.7)]
#: Harmless strings: unique ids, placeholders, runs of one character and of neighbours.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|placeholder|changeme|your[_-]|(.)\2{5}"
           "|0123456789|abcdefgh")


def located(text: Column, pattern: str) -> Column:
    """``array<struct<start, content>>`` of all matches of ``pattern``, left to right, counted in characters."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("content")))
    none = F.array().cast("array<struct<start:int,content:string>>")
    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), lambda state, step: F.struct(
        (state["at"] + step["gap"] + F.length(step["content"])).alias("at"),
        F.concat(state["found"], F.array(F.struct((state["at"] + step["gap"]).alias("start"), step["content"].alias("content"))))
        .alias("found")), lambda state: state["found"])


def _weight(count: Column) -> Column:
    """c * log2(c), with 0 for none."""
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def highest_entropy(candidate: Column) -> Column:
    """Entropy in bits of the most random window of a string; 0 for a string shorter than the window."""
    letters = F.split(candidate, "")
    kinds = F.array_distinct(letters)
    codes = F.transform(letters, lambda c: F.array_position(kinds, c).cast("int"))
    start = F.struct(F.transform(kinds, lambda c: F.lit(0)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(float(WINDOW * log2(WINDOW))).alias("least"), codes.alias("codes"))

    def step(state: Column, k: Column) -> Column:
        new, old = F.element_at(state["codes"], k), F.when(k > WINDOW, F.get(state["codes"], k - WINDOW - 1)).otherwise(0)
        grown = F.get(state["counts"], new - 1)
        shrunk = F.when(old > 0, F.get(state["counts"], old - 1) + F.when(old == new, 1).otherwise(0)).otherwise(0)
        total = (state["sum"] + _weight(grown + 1) - _weight(grown)
                 + F.when(old > 0, _weight(shrunk - 1) - _weight(shrunk)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda c, i: c + F.when(i == new - 1, 1).otherwise(0)
                             - F.when(i == old - 1, 1).otherwise(0))
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(k >= WINDOW, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
                        state["codes"].alias("codes"))

    return F.aggregate(F.sequence(F.lit(1), F.size(letters)), start, step,
                       lambda state: F.lit(log2(WINDOW)) - state["least"] / WINDOW)


def is_random(candidate: Column) -> Column:
    """Whether a candidate string exceeds the entropy limit of its class and isn't on the allow list."""
    limit = F.lit(None).cast("double")
    for members, bits in reversed(CLASSES):
        limit = F.when(candidate.rlike(members), F.lit(bits).cast("double")).otherwise(limit)
    return F.when(limit.isNotNull() & ~candidate.rlike(ALLOWED), highest_entropy(candidate) > limit).otherwise(F.lit(False))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` is an array of ``(start, kind, stop)`` in order, where ``kind`` numbers `KINDS` and positions count
    characters from 0, ``stop`` excluded. Matches of one known format don't overlap each other, but those of two formats may;
    random strings are added where they overlap no known format. Missing and empty texts have no spans, repeated rows are
    each reported, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def spans(kind: int, pattern: str, keep=None) -> Column:
        found = located(text, pattern)
        found = F.filter(found, keep) if keep else found
        shaped = F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), (m["start"] + F.length(m["content"])).alias("stop")))
        return F.when(text.rlike(pattern), shaped).otherwise(F.array().cast("array<struct<start:int,kind:int,stop:int>>"))

    known = F.concat(
        spans(0, ASSIGN, lambda m: F.length(F.regexp_extract(m["content"], ASSIGN, 2)) >= ASSIGNED_LENGTH),
        spans(1, ACCESS), spans(2, HEX))
    found = docs.select("doc_id", known.alias("known"), spans(3, CANDIDATE, lambda m: is_random(m["content"])).alias("random"))
    added = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"])))
    return found.select("doc_id", F.array_sort(F.concat("known", added)).alias("spans"))

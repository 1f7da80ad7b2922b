"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict formats are always reported. Beyond them, generous generators propose further spans that may
overlap: disguised addresses, numbers without a country code, cards next to each other. Boosted
trees learn what personal data looks like from the strict matches, rewritten to the form of proposals (without '@', '+'
and country code), and what it doesn't look like from numbers that nothing around or in them speaks for. Other
proposals have no label, so personal data isn't held against itself where it is common. A threshold for each kind,
calibrated on all labelled spans that the trees haven't seen, decides which proposals are reported too.

Texts are read once and never move; everything after works on the spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covergrid.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: Spans that the trees learn from at most, chosen by hash.
LEARNING_SPANS = 20_000
#: Share of strict matches among calibration spans above a threshold, at least.
PRECISION = 0.95
#: Steps that scores are counted in.
SCORE_STEPS = 1_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ZONE = re.compile(r"[+0-9][+0-9\x20().-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DISGUISED = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\x20?[(\[{]\x20?at\x20?[)\]}]\x20?[\w-]{1,64}"
                        r"(?:\x20?(?:\.|[(\[{]\x20?dot\x20?[)\]}])\x20?[\w-]{1,64}){1,5}", re.IGNORECASE)
_RUN = re.compile(r"[0-9]+(?:[\x20().-]{1,4}[0-9]+)*")
_GROUP = re.compile(r"[0-9]+")
_COUNTRY = re.compile(r"\+(?:[0-9]{1,3}[^0-9]+(?=(?:[^0-9]*[0-9]){7}))?")
_CUES = [re.compile(cue, re.IGNORECASE) for cue in
         (r"e-?mail|contact|write", r"\bip\b|address|host|server", r"\bcard|visa|credit|payment", r"phone|\btel\b|\bcall|mobile|\bfax")]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, stop`` of all strict matches, by kind and place."""
    found: list[tuple[int, int, int]] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            found.append((0, start, match.end()))
            done = match.end()
        at = text.find("@", max(done, at + 1))
    for zone in _ZONE.finditer(text):
        low, high = zone.span()
        if high - low < 7:
            continue
        for match in _IP.finditer(text, low, high):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                found.append((1, *match.span()))
        for match in _CARD.finditer(text, low, high):
            digits = _digits(match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *match.span()))
        for match in _PHONE.finditer(text, low, high):
            if 8 <= len(_digits(match[0])) <= 15:
                found.append((3, *match.span()))
    return sorted(found)


def proposed_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, stop`` of everything that might be personal data; a number may be proposed as two kinds."""
    found = [(0, *m.span()) for m in _DISGUISED.finditer(text)] if "at" in text.lower() else []
    for run in _RUN.finditer(text):
        groups = [m.span() for m in _GROUP.finditer(text, *run.span())]
        for k, (start, _) in enumerate(groups):
            size = 0
            for n, (low, stop) in enumerate(groups[k : k + 19], 1):
                size += stop - low
                if size > 19:
                    break
                dots = text.count(".", start, stop)
                found += [(kind, start, stop) for kind, fits in
                          ((1, dots == 3 and n == 4 and size <= 12), (2, size >= 13), (3, 7 <= size <= 15 and dots != 3)) if fits]
    return found


def _apart(spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that overlap none of the taken ones."""
    places = sorted((start, stop) for _, start, stop in taken)
    starts, reach = [p[0] for p in places], [0, *accumulate((p[1] for p in places), max)]
    return [s for s in spans if reach[bisect_left(starts, s[2])] <= s[1]]


def best_apart(scored: list[tuple[float, int, int, int]]) -> list[tuple[int, int, int]]:
    """Of ``score, kind, start, stop``, the spans without overlaps that have the highest sum of scores, by kind and place."""
    scored = sorted(scored, key=lambda s: (s[3], s))
    stops, best, came = [s[3] for s in scored], [(0.0, 0)], []
    for n, (score, _, start, stop) in enumerate(scored):
        before = bisect_right(stops, start, 0, n)
        taken = (best[before][0] + score, best[before][1] + stop - start)
        came.append(before if taken > best[-1] else -1)
        best.append(max(taken, best[-1]))
    kept, n = [], len(scored)
    while n:
        if came[n - 1] >= 0:
            kept.append(tuple(scored[n - 1][1:]))
        n = came[n - 1] if came[n - 1] >= 0 else n - 1
    return sorted(kept)


def span_features(text: str, kind: int, start: int, stop: int) -> list[float]:
    """Form and surroundings of a span; the last says whether its check digit or the range of its parts is right."""
    span = text[start:stop].lstrip("+")
    groups = re.findall(r"[0-9]+|[^\W\d_]+", span)
    before, after = text[max(0, start - 30) : start], text[stop : stop + 1]
    right = (kind == 1 and all(len(g) <= 3 and int(g) <= 255 for g in _GROUP.findall(span))
             or kind == 2 and len(_digits(span)) >= 16 and passes_luhn(_digits(span)))
    return [float(x) for x in (
        kind, len(_digits(span)), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        span.count(" "), span.count("."), span.count("-"), span.count("("), bool(_CUES[kind].search(before)),
        before[-1:].isalnum(), after.isalnum(), sum(c.isdigit() for c in before), right)]


def _as_proposed(text: str, kind: int, start: int, stop: int) -> tuple[str, int, int, int]:
    """A strict match with its surroundings, in the form that proposals have."""
    before, span = text[max(0, start - 30) : start], text[start:stop]
    if kind == 0:
        name, host = span.split("@", 1)
        span = f"{name} (at) {host.replace('.', ' (dot) ')}"
    elif kind == 3:
        span = _COUNTRY.sub("", span, count=1)
    return before + span + text[stop : stop + 1], kind, len(before), len(before) + len(span)


def _speaks_against(text: str, span: tuple[int, int, int], features: list[float]) -> bool:
    """Whether a proposal is an example of what isn't personal data: a number without any cue, or the end of a sentence."""
    kind, start, stop = span
    if kind == 0:
        return ". " in text[start:stop]
    return not features[-1] and not any(cue.search(text, max(0, start - 30), start) for cue in _CUES)


_SPAN = T.StructType([T.StructField(name, T.IntegerType()) for name in ("kind", "start", "stop")])


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("strict", T.BooleanType()), T.StructField("label", T.DoubleType()), T.StructField("span", _SPAN),
                                        T.StructField("features", T.ArrayType(T.DoubleType()))])))
def _candidates(texts: pd.Series) -> pd.Series:
    found = []
    for text in texts:
        text = text or ""
        strict = strict_spans(text)
        spans = [(True, 1.0, s, span_features(*_as_proposed(text, *s))) for s in strict]
        for s in _apart(proposed_spans(text), strict):
            features = span_features(text, *s)
            spans.append((False, 0.0 if _speaks_against(text, s, features) else None, s, features))
        found.append([{"strict": known, "label": label, "span": dict(zip(_SPAN.names, s)), "features": features}
                      for known, label, s, features in spans])
    return pd.Series(found, dtype=object)


@F.pandas_udf(T.ArrayType(_SPAN))
def _without_overlaps(scored: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(_SPAN.names, s)) for s in best_apart(
        [(x["score"], *(x["span"][name] for name in _SPAN.names)) for x in spans])] for spans in scored], dtype=object)


def _thresholds(counts: list) -> list[int]:
    """Lowest score step for each kind from which on enough calibration spans are strict matches; beyond the last if none is."""
    lowest = []
    for kind in range(len(KINDS)):
        hits, total, limit = 0, 0, SCORE_STEPS + 1
        for row in sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["step"]):
            hits, total = hits + row["hits"], total + row["total"]
            if hits >= PRECISION * total:
                limit = row["step"]
        lowest.append(limit)
    return lowest


def _select(candidates: DataFrame) -> DataFrame | None:
    """Proposals (``row, span, score``) that the trees select; None if there is nothing to learn from."""
    order = F.xxhash64("span", "features")
    labelled = candidates.where("label is not null").select(
        "label", F.col("span.kind").alias("kind"), array_to_vector("features").alias("vector"), order.alias("order"))
    held = F.pmod("order", F.lit(5)) == 0
    learning = cut_lineage(labelled.where(~held).orderBy("order").limit(LEARNING_SPANS))
    if learning.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=12, maxDepth=3, seed=1).fit(learning)
    score: Column = F.get(vector_to_array("probability"), F.lit(1))
    step = F.floor(score * SCORE_STEPS).cast("int")
    limits = _thresholds(model.transform(labelled.where(held)).groupBy("kind", step.alias("step")).agg(
        F.sum("label").alias("hits"), F.count("*").alias("total")).collect())
    scored = model.transform(candidates.where("not strict").withColumn("vector", array_to_vector("features")))
    limit = F.get(F.array(*map(F.lit, limits)), F.col("span.kind"))
    return scored.where(step >= limit).select("row", "span", score.alias("score"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, known, added`` for every row of ``docs`` (``doc_id, text``).

    Both are arrays of ``(kind, start, stop)`` by kind and place; ``kind`` numbers `KINDS`, positions count
    characters from 0, ``stop`` excluded. ``known`` has the strict matches, which never overlap within a kind, ``added`` the
    selected proposals; of those that overlap, the ones with the highest sum of scores stay. Missing and empty texts have no spans, repeated rows are each reported, and
    other columns are ignored. Without strict matches or without other proposals, nothing is added.
    """
    scanned = cut_lineage(docs.select("doc_id", _candidates("text").alias("candidates"), F.monotonically_increasing_id().alias("row")))
    strict = F.filter("candidates", lambda c: c["strict"])
    scanned = scanned.withColumn("known", F.transform(strict, lambda c: c["span"]))
    selected = _select(scanned.select("row", F.explode("candidates").alias("c")).select("row", "c.*"))
    empty = F.array().cast(T.ArrayType(_SPAN))
    if selected is None:
        return scanned.select("doc_id", "known", empty.alias("added"))
    chosen = selected.groupBy("row").agg(F.collect_list(F.struct("score", "span")).alias("all"))
    chosen = chosen.select("row", _without_overlaps("all").alias("added"))
    return scanned.join(chosen, "row", "left").select("doc_id", "known", F.coalesce("added", empty).alias("added"))

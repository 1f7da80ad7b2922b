"""Differences between sources, compared with a plain count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from covergrid.llm import source_terms
from covergrid.llm.source_terms import source_divergence

SCHEMA = "text string, lang string, source string, value int, `a.b` int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, least, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    result = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(number):
            total = sum(map(number, kept))
            return {t: 1 + 10**9 * (number(t) + 2) // (total + 2 * len(kept)) for t in kept}

        usual = shares(lambda t: sum(counts[lang, s][t] for s in names))
        own = {s: shares(lambda t: counts[lang, s][t]) for s in names}
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for s in names:
            pairs = [(-sum(differ(own[s][t], own[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(-differ(own[s][t], usual[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            result += [(lang, s, "pair", item.decode(), -v, k) for k, (v, item) in enumerate(sorted(pairs), 1)]
            result += [(lang, s, "term", item.decode(), -v, k) for k, (v, item) in enumerate(sorted(terms)[:top], 1)]
    return sorted(result)


def odd_documents():
    """Made-up texts: short, long and very long terms, white space of all kinds, missing values, repeated rows."""
    rng = random.Random(5)
    words = ["a", "Ab", "eightabc", "nineabcde", "sixteenabcdefgh", "seventeenabcdefghi", "x" * 33, "x" * 32 + "y", "ÉCOLE",
             "école", "straße", "漢字のテキスト", "z" * 5000, "ab"]
    rows = [(rng.choice([" ", "-", "\n", "1"]).join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "fr", None]),
             rng.choice(["one", "two", "é", None])) for _ in range(300)]
    return rows + rows[:40] + [(None, "en", "silent"), ("", "xx", "a"), ("rare words only", "xx", "b")]


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(source_terms, "SORTED_BYTES", 2000)
    rows = odd_documents()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA).repartition(3)
    found = source_divergence(docs, least_documents=10, top_terms=4)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 10, 4)
    assert dict(found.dtypes)["value"] == "bigint" and dict(found.dtypes)["rank"] == "int"


def test_shares_are_exact_beyond_64_bits(spark):
    count, total = 10**15 + 7, 3 * 10**15 + 1
    row = spark.range(1).select(source_terms._share(F.lit(count), F.lit(total), F.lit(5)).alias("p")).first()
    assert row["p"] == 1 + 10**9 * (count + 2) // (total + 10)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []

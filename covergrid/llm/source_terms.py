"""How the wording of each source differs from the other sources of its language.

Terms are counted per language and source. A task packs the terms of its texts by length: up to eight bytes become one
unsigned 64-bit word and up to sixteen two, which are radix-sorted and counted in runs; longer terms are sorted
as bytes, in a bucket for each power of two. Only counts leave the task. Spark adds them up, keeps the terms that
enough documents use, and turns counts into smoothed shares in parts per billion, all in exact whole numbers.

Two shares p and q of a term differ by ``(p - q)^2 / (p + q)``, rounded down. Summed over all kept terms this is the
divergence of two sources; a source's terms with the greatest difference from its language say what is special about it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covergrid.session import cut_lineage

#: Bytes of text whose terms are sorted together; a longer text is sorted on its own.
SORTED_BYTES = 16_000_000
#: Shares are whole numbers of this fraction.
BILLION = 1_000_000_000

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("docs", pa.int64())])


def _term_bytes() -> np.ndarray:
    """What each byte of a text becomes: letters and bytes from 128 on stay, A to Z in lower case; 0 ends a term."""
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    for small in b"abcdefghijklmnopqrstuvwxyz":
        table[small] = table[small - 32] = small
    return table


_TERM_BYTES = _term_bytes()


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by their words, the first word counting most; sixteen bits a pass."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Terms by length as ``(rows, order, bytes)``: the bucket's rows, their sorted order, and each row's bytes."""
    low = 0
    width = 8
    while low < sizes.max(initial=0):
        rows = np.flatnonzero((sizes > low) & (sizes <= width))
        if len(rows):
            raw = np.zeros((len(rows), width), np.uint8)
            for k in range(width):
                inside = slice(None) if k <= low else np.flatnonzero(sizes[rows] > k)
                raw[inside, k] = text[starts[rows[inside]] + k]
            if width <= 16:
                words = raw.view(">u8").astype(np.uint64)
                order = _radix_order(list(words.T))
            else:
                order = np.argsort(raw.view(f"S{width}").ravel(), kind="stable")
            yield rows, order, raw.view(f"S{width}").ravel()
        low, width = width, width * 2


def count_terms(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``group, term, occurrences, documents`` of each term; texts of a group must follow each other."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return
    text = _TERM_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    cut = np.zeros(len(text) + 1, bool)  # whether a text starts here
    cut[offsets] = True
    inside = np.concatenate([[False], text > 0, [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    document = np.searchsorted(offsets, starts, side="right") - 1
    for rows, order, raw in _buckets(text, starts, stops - starts):
        raw, doc = raw[order], document[rows[order]]
        group = groups[doc]
        new = np.concatenate([[True], (raw[1:] != raw[:-1]) | (group[1:] != group[:-1])])
        first = np.flatnonzero(new)
        new[1:] |= doc[1:] != doc[:-1]
        yield group[first], raw[first], np.diff(np.append(first, len(new))), np.add.reduceat(new.astype(np.int64), first)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = pa.table({"lang": batch["lang"], "source": batch["source"]})
        known = names.group_by(["lang", "source"]).aggregate([])
        # Each group gives one row without a term, so that groups without terms are known too.
        none = pa.nulls(len(known))
        yield pa.RecordBatch.from_arrays(
            [known["lang"].combine_chunks(), known["source"].combine_chunks(), none.cast(pa.string()),
             none.cast(pa.int64()), none.cast(pa.int64())], schema=_COUNTS)
        known = known.append_column("group", pa.array(np.arange(len(known))))
        group = (names.append_column("row", pa.array(np.arange(len(names))))
                 .join(known, ["lang", "source"]).sort_by("row")["group"].to_numpy())
        order = np.argsort(group, kind="stable")
        group = group[order]
        texts = batch["text"].take(pa.array(order))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SORTED_BYTES, side="right")))
            for of, term, n, docs in count_terms(texts.slice(start, stop - start), group[start:stop]):
                of = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [known["lang"].combine_chunks().take(of), known["source"].combine_chunks().take(of),
                     pa.array(term, pa.binary()).cast(pa.string()), pa.array(n), pa.array(docs)], schema=_COUNTS)
            start = stop


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts per billion, from 1 up; exact at any count."""
    exact = lambda value: value.cast("decimal(28,0)")
    above, below = F.lit(BILLION).cast("decimal(10,0)") * exact(count + 2), exact(total + 2 * terms)
    return F.call_function("div", above, below) + 1


def _add_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the differences of every two sources of a language over the task's terms."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        of = lang.indices.to_numpy()
        for k, name in enumerate(lang.dictionary.to_pylist()):
            shares = pc.list_flatten(batch["shares"].filter(pa.array(of == k))).to_numpy().reshape((of == k).sum(), -1).T
            total = sums.setdefault(name, np.zeros((len(shares), len(shares)), np.int64))
            for a in range(len(shares) - 1):
                p, q = shares[a], shares[a + 1 :]
                total[a, a + 1 :] += ((p - q) ** 2 // (p + q)).sum(axis=1)
    for name, total in sums.items():
        a, b = np.triu_indices(len(total), 1)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(a), pa.string()), pa.array(a, pa.int32()),
                                          pa.array(b, pa.int32()), pa.array(total[a, b])], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Differences between the sources of each language, and the terms that set each source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored, and missing values count as empty. Every row is
    a document of its own, also a repeated one. A term is a run of letters and non-ASCII characters, with only A to
    Z lower-cased; a language keeps those that ``least_documents`` of its documents hold. The result has ``lang, source, part, item, value,
    rank``: part ``pair`` has a row for each other source of the language with the divergence, and part ``term`` the ``top_terms`` kept terms
    that the source uses more than its language does. Equal values rank by item. An empty table gives no rows.
    """
    named = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = (named.mapInArrow(_count_batches, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    per_term = counts.groupBy("lang", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = cut_lineage(per_term.where(F.col("term").isNull() | (F.col("docs") >= least_documents)).drop("docs"))

    terms = kept.where(F.col("term").isNotNull())
    totals = terms.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = (kept.where(F.col("term").isNull()).select("lang", F.explode(F.map_keys("counts")).alias("source"))
               .join(totals, ["lang", "source"], "left").groupBy("lang")
               .agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources")))
    langs = cut_lineage(sources.join(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total")), "lang", "left"))

    shared = terms.join(langs, "lang").select("lang", "term", "counts", "sources", F.transform("sources", lambda s: _share(
        F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["n"], F.col("terms"))).alias("shares"),
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("usual"))
    sums = (shared.select("lang", "shares").mapInArrow(_add_differences, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("i", "one"))
             .select("lang", "i", "one", F.posexplode("sources").alias("k", "other")).where("i <> k")
             .withColumns({"a": F.least("i", "k"), "b": F.greatest("i", "k")}).join(sums, ["lang", "a", "b"], "left")
             .select("lang", F.col("one.source").alias("source"), F.lit("pair").alias("part"),
                     F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))
    p, q = F.col("share.share"), F.col("usual")
    special = (shared.select("lang", "term", "usual", F.explode(F.filter(F.zip_with(
        "sources", "shares", lambda s, share: F.struct(s["source"].alias("source"), share.alias("share"))),
        lambda s: F.map_contains_key("counts", s["source"]) & (s["share"] > F.col("usual")))).alias("share"))
        .select("lang", F.col("share.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                F.call_function("div", (p - q) * (p - q), p + q).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(special.withColumn("rank", rank).where(F.col("rank") <= top_terms))

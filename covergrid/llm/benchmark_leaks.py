"""Passages of benchmark items in a corpus, found although some characters differ.

An item may occur with up to k edits. Cut into k + 1 pieces, at least one piece then occurs
unchanged (the pigeonhole principle), and one pass over a text with an automaton of all pieces finds
every such place. The pieces are the leaves of a binary tree in which each inner node is a
longer part of the item with its own share of the budget. A hit is followed towards the root
for as long as the part around it is within its share, so chance hits cost little; at the root
the whole item is confirmed. Distances come from Myers' bit-parallel algorithm.

The benchmark is a reference list that goes to every executor, so its size is checked
first; a longer one is worked off in lists of that size. The corpus isn't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of benchmark items that the executors get at once.
LIST_CHARS = 5_000_000


def lowered(text: str | None) -> str:
    """Lower-case text in which every character keeps its place."""
    text = text or ""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def best_match(part: str, text: str) -> tuple[int, int]:
    """Least edits between ``part`` and any substring of ``text``, and where the first such substring ends."""
    places: dict[str, int] = {}
    for k, c in enumerate(part):
        places[c] = places.get(c, 0) | 1 << k
    return _scan(places, len(part), text)


def _scan(places: dict[str, int], length: int, text: str) -> tuple[int, int]:
    full, top = (1 << length) - 1, 1 << (length - 1)
    more, less, edits = full, 0, length
    best, end = length, 0
    for k, c in enumerate(text, 1):
        equal = places.get(c, 0)
        across = ((equal & more) + more ^ more) | equal | less
        up = less | full & ~(across | more)
        down = more & across
        if up & top:
            edits += 1
        elif down & top:
            edits -= 1
            if edits < best:
                best, end = edits, k
        up = up << 1 & full
        more = down << 1 & full | full & ~(equal | less | up)
        less = up & (equal | less)
    return best, end


@dataclass
class Part:
    """A stretch of an item with the edits it may have; ``above`` is the longer stretch it belongs to."""

    item: int
    start: int
    text: str
    edits: int
    above: Part | None
    places: dict[str, int] = field(default_factory=dict)
    bits: list[str] = field(default_factory=list)

    def within(self, text: str, item_start: int) -> tuple[int, int] | None:
        """Edits and end of the part in ``text``, near where the item seems to start; None beyond its share."""
        if not self.places:
            for k, c in enumerate(self.text):
                self.places[c] = self.places.get(c, 0) | 1 << k
            number = 4 * self.edits if self.edits <= 2 else 0
            cuts = [len(self.text) * k // number for k in range(number + 1)] if number else []
            self.bits = [self.text[a:b] for a, b in zip(cuts, cuts[1:])]
        low = max(0, item_start + self.start - self.edits)
        near = text[low : item_start + self.start + len(self.text) + self.edits]
        if sum(bit in near for bit in self.bits) < len(self.bits) - self.edits:  # each edit breaks one bit at most
            return None
        best, end = _scan(self.places, len(self.text), near)
        return (best, low + end) if best <= self.edits else None


def item_pieces(item: int, text: str, edits: int) -> list[Part]:
    """The ``edits + 1`` pieces of an item, each below the longer parts that contain it."""
    def cut(part: Part) -> list[Part]:
        if part.edits == 0:
            return [part]
        left = (part.edits - 1) // 2
        middle = len(part.text) * (left + 1) // (part.edits + 1)
        return [*cut(Part(item, part.start, part.text[:middle], left, part)),
                *cut(Part(item, part.start + middle, part.text[middle:], part.edits - 1 - left, part))]

    return cut(Part(item, 0, text, edits, None))


class LeakFinder:
    """All pieces of a list of ``(item_id, text)`` in one automaton; items below ``min_chars`` are whole words without edits."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, min_chars: int):
        self.items, self.min_chars = items, min_chars
        pieces: dict[str, list[Part]] = {}
        for k, (_, text) in enumerate(items):
            for part in item_pieces(k, text, int(len(text) * edit_share) if len(text) >= min_chars else 0):
                pieces.setdefault(part.text, []).append(part)
        self.automaton = ahocorasick.Automaton()
        for text, parts in pieces.items():
            self.automaton.add_word(text, (len(text), parts))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``item_id, start, end, edits`` of each occurrence in a text; overlapping ones of an item count once."""
        text = lowered(text) if self.items else ""
        if not text:
            return []
        found: dict[int, list[tuple[int, int, int]]] = {}
        for last, (length, parts) in self.automaton.iter(text):
            for part in parts:
                start = last + 1 - length - part.start
                if any(a - len(self.items[part.item][1]) < start < b for a, b, _ in found.get(part.item, ())):
                    continue
                if len(self.items[part.item][1]) < self.min_chars and (text[max(0, start - 1):start].isalnum() or text[last + 1:last + 2].isalnum()):
                    continue
                node, match = part, (0, last + 1)
                while match and node.above:
                    node = node.above
                    match = node.within(text, start)
                if match:
                    edits, end = match
                    whole = node.text[::-1]
                    _, back = best_match(whole, text[max(0, end - len(whole) - edits) : end][::-1])
                    found.setdefault(part.item, []).append((end - back, end, edits))
        return sorted((self.items[k][0], *hit) for k, hits in found.items() for hit in hits)


def _lists(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    rows, size = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null").distinct().toLocalIterator():
        text = lowered(row["text"]).strip()
        if text:
            rows.append((row["item_id"], text))
            size += len(text)
        if size >= LIST_CHARS:
            yield rows
            rows, size = [], 0
    yield rows


def _search(shared: Broadcast, hit: T.ArrayType):
    @F.pandas_udf(hit)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = LeakFinder(*shared.value)
        for texts in batches:
            yield pd.Series([[dict(zip(hit.elementType.names, h)) for h in finder.find(text)] for text in texts], dtype=object)

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, min_chars: int = 30) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for each benchmark item found in a text of ``docs``.

    An item (``item_id, text``) matches where at most ``edit_share`` of its characters are inserted, deleted or
    replaced; letter case doesn't count. Items shorter than ``min_chars`` are weak evidence, so they match only unchanged and
    as whole words. Positions count characters from 0, the end excluded. Items without a text or an id are left out. Missing and empty texts have no
    matches, repeated rows are each reported, and other columns are ignored.
    """
    hit = T.ArrayType(T.StructType([
        T.StructField("item_id", benchmark.schema["item_id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()), T.StructField("edits", T.IntegerType())]))
    found = None
    for items in _lists(benchmark):
        search = _search(docs.sparkSession.sparkContext.broadcast((items, edit_share, min_chars)), hit)
        part = docs.select("doc_id", F.inline(search("text")))
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    leaked = benchmark_leaks(docs, benchmark, edit_share).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")

"""Groups of near-identical texts by a join on parity sketches of their word shingles.

Two sets with a Jaccard similarity of at least t differ in at most (1 - t) / t of the
smaller one's size. So for each band of sizes there is a number d that no linked pair
with its smaller set in the band exceeds. Every set is cut by hash into d + 1 cells, and a
cell keeps the parity (exclusive or) of its shingles: a shingle that only one set
has flips one cell, the number of unequal cells is at most the number of differing
shingles, and so a linked pair agrees in at least one cell. Each cell's parity bits, one per
possible shingle, are kept as the exclusive or of 64-bit codes. A few more cells than
d + 1 make up for empty ones, which say nothing and are left out.

Differing shingles often share a cell, so that a linked pair agrees in a third of its cells and more.
Large sets therefore leave out cells of one or two shingles as well, in which texts agree that merely quote
the same passage; the chance that this hides a link is below one in a billion.

Texts that agree in a cell are only candidates. Connected candidates are brought
together once, and there real shingle sets decide every link. Three things keep large
groups in hand. Equal shingle sets are one node from the start; within a batch each cell
value leaves with one node only; and a candidate group is cut into blocks, of which
every two meet in a task of bounded size that returns a spanning forest of the links
and not all pairs.

The more texts there are, the more of them are chained together by passages that they quote, until
most are candidates of each other. So groups whose comparison would be long are first taken apart. Their texts get one bit for
the smallest shingle under each of 256 orders, in which linked texts nearly always agree; only those that agree
in a cell and in enough of these bits remain together. This hides a link with a chance below one in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covergrid.llm.words import mix, shingle_hashes
from covergrid.operators.components import connected_components
from covergrid.session import cut_lineage

#: Candidates whose list is sent to all executors instead of moving the texts (under 100 bytes each).
SENT_CANDIDATES = 500_000
#: Shingles of a candidate group that one block holds.
BLOCK_SHINGLES = 400_000
#: Comparisons (texts times shingles) up to which a candidate group isn't taken apart first.
EASY_COMPARISONS = 20_000_000
#: Orders of the shingles under which the smallest one gives a bit.
ORDERS = 256

#: Stands for a missing doc_id while ids travel as plain numbers.
_NO_ID = np.iinfo(np.int64).min

_CELLS = pa.schema([("part", pa.int32()), ("doc_ids", pa.binary()), ("sizes", pa.binary()), ("nodes", pa.binary()),
                    ("values", pa.binary()), ("owners", pa.binary()), ("pairs", pa.binary())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("node", pa.int64()), ("other", pa.int64())])


def set_code(shingles: np.ndarray) -> int:
    """One code for a whole set of shingles; equal for equal sets, 0 for the empty one."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0]) if len(shingles) else 0


def _signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def cell_values(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Codes of the non-empty cells under which a set meets every set it may be linked with.

    They cover two bands: the one where this set is the smaller of a pair and the one below it.
    """
    n = len(shingles)
    codes = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    band = int(np.log(n) / np.log(100 / percent) + 1e-9)
    values = []
    for low in (band - 1, band):
        largest = int((100 / percent) ** (low + 1) + 1e-6) + 1
        differing = largest * (100 - percent) // percent
        cells = differing + 2
        cells += int(2 * cells * np.exp(-largest * percent / 100 / cells))
        cell = (shingles >> np.uint64(20)) % np.uint64(cells)
        order = np.argsort(cell)
        starts = np.flatnonzero(np.diff(cell[order], prepend=np.uint64(cells)))
        parity = np.bitwise_xor.reduceat(codes[order], starts)
        full = np.diff(starts, append=n) >= (1 if cells < 64 else 2 if cells < 128 else 3)
        where, parity = cell[order][starts][full], parity[full]
        if cells < 64 and len(where) <= differing:  # a linked set may differ in all of them, and agree in an empty cell only
            blank = np.setdiff1d(np.arange(cells, dtype=np.uint64), where)
            where, parity = np.append(where, blank), np.append(parity, np.zeros(len(blank), np.uint64))
        values.append(mix(parity + mix(where + np.uint64((low + 2) << 32))))
    return np.concatenate(values)


def _sketch(width: int, percent: int, parts: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, nodes, values, owners = [], [], [], [], []
            seen = set()
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_hashes(text.as_py(), width)
                node = _signed(set_code(shingles))
                ids.append(_NO_ID if doc_id is None else doc_id)
                sizes.append(len(shingles))
                nodes.append(node)
                if len(shingles) and node not in seen:
                    seen.add(node)
                    values.append(cell_values(shingles, percent))
                    owners.append(np.full(len(values[-1]), node, np.int64))
            ids, sizes, nodes = (np.array(x, np.int64) for x in (ids, sizes, nodes))
            value = np.concatenate([np.zeros(0, np.uint64), *values])
            owner = np.concatenate([np.zeros(0, np.int64), *owners])
            order = np.lexsort((owner, value))
            value, owner = value[order], owner[order]
            first = np.diff(value, prepend=~value[:1]) != 0
            leader = owner[first][np.cumsum(first) - 1]
            pairs = np.unique(np.stack([owner, leader], 1)[owner != leader], axis=0)
            value, owner = value[first], owner[first]
            part = (value % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [{"part": k, "values": value[order[a:b]].tobytes(), "owners": owner[order[a:b]].tobytes()}
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            rows.append({"part": int(nodes.sum() % parts), "doc_ids": ids.tobytes(), "sizes": sizes.tobytes(), "nodes": nodes.tobytes(),
                         "pairs": pairs.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=_CELLS)

    return sketch


def _meet(table: pa.Table) -> pa.Table:
    """Documents of a part as they came, and one candidate pair for each further owner of a cell value."""
    column = lambda name, kind: np.frombuffer(b"".join(x for x in table[name].to_pylist() if x), kind)
    ids, sizes, nodes = (column(x, np.int64) for x in ("doc_ids", "sizes", "nodes"))
    value, owner = column("values", np.uint64), column("owners", np.int64)
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    first = np.diff(value, prepend=~value[:1]) != 0
    leader = owner[first][np.cumsum(first) - 1] if len(value) else owner
    pairs = np.concatenate([column("pairs", np.int64).reshape(-1, 2), np.stack([owner, leader], 1)[owner != leader]])
    pairs = np.unique(pairs, axis=0)
    blank = pa.nulls(len(pairs), pa.int64())
    return pa.concat_tables([
        pa.table([pa.array(ids, mask=ids == _NO_ID), pa.array(sizes), pa.array(nodes), pa.nulls(len(ids), pa.int64())], schema=_FOUND),
        pa.table([blank, blank, pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=_FOUND)])


_FACTORS = mix(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)


def minima_bits(shingles: np.ndarray) -> np.ndarray:
    """A bit for the smallest shingle under each order; two sets agree in (1 + Jaccard similarity) / 2 of them on average."""
    least = np.full(ORDERS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1000):
        least = np.minimum(least, (shingles[k : k + 1000, None] * _FACTORS).min(axis=0))
    return np.packbits(mix(least) & np.uint64(1) > 0).view(np.uint64)


def least_agreement(percent: int) -> int:
    """Bits in which linked sets agree at least, but for a chance below one in a billion."""
    same, missed = (1 + percent / 100) / 2, 0.0
    for bits in range(ORDERS + 1):
        missed += comb(ORDERS, bits) * same**bits * (1 - same) ** (ORDERS - bits)
        if missed > 1e-10:
            return bits
    return ORDERS


def _agree(bits: np.ndarray, other: np.ndarray, least: int) -> np.ndarray:
    return np.bitwise_count(bits ^ other).sum(axis=-1) <= ORDERS - least


def alike_pairs(group: np.ndarray, bits: np.ndarray, least: int) -> np.ndarray:
    """Pairs of positions that connect all members of a group that agree in enough bits; ``group`` is sorted."""
    first = np.flatnonzero(np.diff(group, prepend=~group[:1]))
    sizes = np.diff(first, append=len(group))
    leader = np.repeat(first, sizes)
    alike = _agree(bits, bits[leader], least)
    pairs = [np.stack([np.flatnonzero(alike), leader[alike]], 1)]
    mixed = ~np.logical_and.reduceat(alike, first) & (sizes > 2)
    for start, size in zip(first[mixed], sizes[mixed]):
        members = np.arange(start, start + size)
        rest, waiting = members[~alike[members]], members[alike[members]].tolist()[1:]
        while len(rest) and (waiting or len(rest) > 1):
            if not waiting:
                waiting, rest = [rest[0]], rest[1:]
            at = waiting.pop()
            near = _agree(bits[rest], bits[at], least)
            if near.any():
                pairs.append(np.stack([rest[near], np.full(near.sum(), at)], 1))
                waiting += rest[near].tolist()
                rest = rest[~near]
    pairs = np.concatenate(pairs)
    return pairs[pairs[:, 0] != pairs[:, 1]]


_MARKED = pa.schema([("part", pa.int32()), ("values", pa.binary()), ("owners", pa.binary()), ("bits", pa.binary())])


def _mark(width: int, percent: int, parts: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = {}
            for text in batch.column(0):
                shingles = shingle_hashes(text.as_py(), width)
                if len(shingles) and (node := _signed(set_code(shingles))) not in marked:
                    marked[node] = cell_values(shingles, percent), minima_bits(shingles)
            if not marked:
                continue
            value = np.concatenate([values for values, _ in marked.values()])
            row = np.repeat(np.arange(len(marked)), [len(values) for values, _ in marked.values()])
            owner, bits = np.array(list(marked), np.int64), np.stack([bits for _, bits in marked.values()])
            part = (value % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            yield pa.RecordBatch.from_pylist([
                {"part": k, "values": value[at].tobytes(), "owners": owner[row[at]].tobytes(), "bits": bits[row[at]].tobytes()}
                for k, at in enumerate(np.split(order, cuts[1:-1])) if len(at)], schema=_MARKED)

    return mark


def _match(percent: int):
    least = least_agreement(percent)

    def match(table: pa.Table) -> pa.Table:
        value, owner, bits = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (
            ("values", np.uint64), ("owners", np.int64), ("bits", np.uint64)))
        order = np.lexsort((owner, value))
        value, owner, bits = value[order], owner[order], bits.reshape(len(value), -1)[order]
        new = (np.diff(value, prepend=~value[:1]) != 0) | (np.diff(owner, prepend=~owner[:1]) != 0)
        value, owner, bits = value[new], owner[new], bits[new]
        pairs = np.unique(owner[alike_pairs(value, bits, least)], axis=0)
        return pa.table({"u": pa.array(pairs[:, 0]), "v": pa.array(pairs[:, 1])})

    return match


def linked_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between a set in `left` and one in `right` (positions in `sets`)."""
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    across = np.concatenate([codes[starts[k] : starts[k + 1]] for k in right])
    offsets = np.concatenate([[0], np.cumsum(sizes[right])[:-1]])
    group = np.arange(len(sets))
    marked = np.zeros(codes.max() + 1, np.int64)
    links = []
    for k in left:
        own = codes[starts[k] : starts[k + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[across], offsets)
        marked[own] = 0
        for other in right[100 * common >= percent * (sizes[k] + sizes[right] - common)]:
            if group[other] != group[k]:
                group[group == group[other]] = group[k]
                links.append((k, other))
    return links


def _verify(width: int, percent: int):
    def verify(table: pa.Table) -> pa.Table:
        sets = [shingle_hashes(text, width) for text in table["text"].to_pylist()]
        nodes = [_signed(set_code(s)) for s in sets]
        full = np.array([len(s) > 0 for s in sets])
        block = table["block"].to_numpy()
        left = np.flatnonzero(full & (block == table["low"][0].as_py()))
        right = np.flatnonzero(full & (block == table["high"][0].as_py()))
        links = linked_pairs(sets, left, right, percent) if len(left) and len(right) else []
        return pa.table({"u": pa.array([nodes[a] for a, _ in links], pa.int64()),
                         "v": pa.array([nodes[b] for _, b in links], pa.int64())})

    return verify


def _sent(small: DataFrame) -> DataFrame:
    return F.broadcast(small) if small.count() <= SENT_CANDIDATES else small


def _taken_apart(docs: DataFrame, grouped: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """``grouped`` with smaller groups (``area``) in place of those whose comparison would be long; texts left alone go."""
    long = cut_lineage(grouped.groupBy("area").agg(F.count(F.lit(1)).alias("texts"), F.sum("size").alias("shingles"))
                       .where(F.col("texts") * F.col("shingles") > EASY_COMPARISONS).select("area"))
    if long.isEmpty():
        return grouped
    members = cut_lineage(grouped.join(long, "area", "left_semi"))
    marked = docs.select(F.col("doc_id").cast("long"), "text").join(_sent(members.select("doc_id")), "doc_id", "left_semi").select(
        "text").mapInArrow(_mark(width, percent, parts), "part int, values binary, owners binary, bits binary")
    closer = connected_components(marked.groupBy("part").applyInArrow(_match(percent), "u long, v long"))
    apart = members.drop("area").join(closer.withColumnRenamed("component", "area"), "node")
    return cut_lineage(grouped.join(long, "area", "left_anti").unionByName(apart))


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, parts: int | None = None) -> DataFrame:
    """``doc_id, size, component`` for every row of ``docs`` (``doc_id, text``).

    ``size`` is the number of distinct shingles of ``width`` words, and ``component`` the smallest
    doc_id among the texts that links connect with this one. Two texts are linked when their
    sets share at least ``percent`` of their union; copies are linked. A text of fewer than ``width``
    words is one shingle. A text without words, or missing, has size 0 and is linked with nothing. A
    row without an id joins the component of an equal set that has one, and otherwise has none. Repeated rows are copies, and
    other columns are ignored. ``parts`` is how many tasks share the cells.
    """
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketch(width, percent, parts),
        "part int, doc_ids binary, sizes binary, nodes binary, values binary, owners binary, pairs binary")
    found = cut_lineage(cells.groupBy("part").applyInArrow(_meet, "doc_id long, size long, node long, other long"))
    members = found.where("other is null").select("doc_id", "size", "node")
    candidates = connected_components(found.where("other is not null").select(
        F.col("node").alias("u"), F.col("other").alias("v")))
    nodes = members.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
    grouped = candidates.join(nodes, "node").select("doc_id", "size", "node", F.col("component").alias("area"))
    grouped = _taken_apart(docs, cut_lineage(grouped), width, percent, parts)
    areas = grouped.groupBy("area").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = cut_lineage(grouped.join(areas, "area")
                         .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                         .select("doc_id", "area", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("o"))
                         .select("doc_id", "area", "block", F.least("block", "o").alias("low"),
                                 F.greatest("block", "o").alias("high")))
    links = (docs.select(F.col("doc_id").cast("long"), "text").join(_sent(placed), "doc_id").groupBy("area", "low", "high")
             .applyInArrow(_verify(width, percent), "u long, v long"))
    joined = connected_components(links)
    named = members.join(joined, "node", "left").withColumn("together", F.coalesce("component", "node"))
    smallest = named.where("size > 0").groupBy("together").agg(F.min("doc_id").alias("smallest"))
    return named.drop("component").join(smallest, "together", "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component"))

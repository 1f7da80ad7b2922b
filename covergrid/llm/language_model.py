"""Log probability of texts under a word bigram model with deleted interpolation.

The probability of a word is a mix of its share after the word before it, its share among all words, and
a uniform share. The weights depend on how often the word before was seen: for each such
bucket, expectation-maximisation fits them to the training texts, from whose counts each text's own
are deleted first.

The counts are never in one place. Texts are read once, where they lie, into blocks of bounded size that hold each
word as a number; only these are kept. Each block sends its distinct words and pairs, as hashes, to the tasks that
add them up over the corpus, gets the totals of just those words and pairs back, and scores its texts with
them. A frequent word thus costs each block one entry. Words have 64-bit hashes and are counted exactly unless two of
them collide; pairs have 40 bits within their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covergrid.llm.words import mix, split_words, word_hashes
from covergrid.session import cut_lineage

#: Bytes of text in a block, unless a single text has more, and tokens for each task that adds up counts.
BLOCK_BYTES, PART_TOKENS = 8_000_000, 3_000_000
_END = b"\n"
_BUCKETS, _BINS = 32, 128
_SENT = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("pairs", pa.binary()),
                   ("word_counts", pa.binary()), ("pair_counts", pa.binary())])


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the first byte of each, then the second of each, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size * width, codec="zstd", asbytes=True), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _numbered(table: pa.Table) -> dict:
    """A block of texts as the hashes of its distinct words, the most frequent first, and the number of each token's word."""
    texts = [word_hashes([*split_words(text), _END]) for text in table["text"].to_pylist()]
    words, word, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    order = np.argsort(-counts)
    number = np.empty(len(words), np.uint32)
    number[order] = np.arange(len(words), dtype=np.uint32)
    return {"training": table["training"].to_pylist(), "tokens": len(word),
            "sizes": _pack(np.array([len(t) for t in texts], np.uint32)), "words": _pack(words[order]), "numbers": _pack(number[word])}


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    """The rows of a partition in tables of about ``block_bytes`` bytes of text."""
    waiting, size = [], 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        start = 0
        while start < len(sizes):
            stop = start + 1 + int(np.searchsorted(np.cumsum(sizes[start:]), block_bytes - size))
            stop = min(stop, len(sizes))
            waiting.append(batch.slice(start, stop - start))
            size += int(sizes[start:stop].sum())
            start = stop
            if size >= block_bytes:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


class Block:
    """Tokens of some texts as positions among the block's distinct words and word pairs."""

    def __init__(self, row: dict, parts: int):
        self.training = np.array(row["training"], bool)
        self.sizes = _unpack(row["sizes"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        words = _unpack(row["words"], np.uint64)
        order = np.argsort(words)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        self.words, self.word = words[order], place[_unpack(row["numbers"], np.uint32)]
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = np.searchsorted(self.words, word_hashes([_END])[0])
        self.pairs, self.pair = np.unique(
            mix(self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word]), return_inverse=True)
        self.word_part = (self.words % np.uint64(parts)).astype(np.int64)
        self.pair_part = ((self.pairs & np.uint64(0xFFFFFF)) % np.uint64(parts)).astype(np.int64)

    def sent(self, parts: int) -> Iterator[dict]:
        """What each part gets: keys, and how often the block's training texts have them."""
        learned = self.training[self.doc]
        sides = []
        for name, keys, part, place in (("word", self.words, self.word_part, self.word),
                                        ("pair", self.pairs >> np.uint64(24), self.pair_part, self.pair)):
            counts = np.bincount(place[learned], minlength=len(keys)).astype(np.uint32)
            order = np.argsort(part, kind="stable")
            sides.append((name, keys[order], counts[order], np.searchsorted(part[order], np.arange(parts + 1))))
        for k in range(parts):
            if any(cuts[k] < cuts[k + 1] for *_, cuts in sides):
                yield {"part": k} | {name: value for kind, keys, counts, cuts in sides for name, value in (
                    (f"{kind}s", _pack_sorted(keys[cuts[k]:cuts[k + 1]])), (f"{kind}_counts", _pack(counts[cuts[k]:cuts[k + 1]])))}

    def receive(self, totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Corpus totals of the block's words and pairs, from what the parts sent back."""
        rows = sorted(totals.select(["part", "word_totals", "pair_totals"]).to_pylist(), key=lambda row: row["part"])
        answers = []
        for name, part in (("word_totals", self.word_part), ("pair_totals", self.pair_part)):
            total = np.zeros(len(part), np.int64)
            total[np.argsort(part, kind="stable")] = np.concatenate([_unpack(r[name], np.int64) for r in rows])
            answers.append(total)
        return answers[0], answers[1]


def _own_counts(doc: np.ndarray, place: np.ndarray, kinds: int) -> np.ndarray:
    """For each token, how often its text has it."""
    _, back, counts = np.unique(doc * kinds + place, return_inverse=True, return_counts=True)
    return counts[back]


def _tally(table: pa.Table) -> pa.Table:
    """Add up a part's counts and answer each block for the keys that it asked about."""
    columns, known, tokens = {}, 0, 0
    for name in ("word", "pair"):
        sent = [_unpack_sorted(keys) for keys in table[f"{name}s"].to_pylist()]
        counts = np.concatenate([_unpack(n, np.uint32) for n in table[f"{name}_counts"].to_pylist()])
        kinds, back = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.bincount(back, counts, len(kinds)).astype(np.int64)
        if name == "word":
            known, tokens = int((totals > 0).sum()), int(totals.sum())
        columns[f"{name}_totals"] = [_pack(x) for x in np.split(totals[back], np.cumsum([len(keys) for keys in sent])[:-1])]
    first = [k == 0 for k in range(len(table))]
    return pa.table({"part": table["part"], "block": table["block"], **columns,
                     "known": [known * f for f in first], "tokens": [tokens * f for f in first]})


def _bucket(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1.0).astype(np.int64), _BUCKETS - 1)


def _shares(word: np.ndarray, pair: np.ndarray, before: np.ndarray, tokens: int, known: int) -> np.ndarray:
    """Of each token: share after the word before, share among all words, and uniform share."""
    return np.stack([pair / np.maximum(before, 1), word / max(tokens, 1), np.full(len(word), 1 / (known + 1))])


def fit_weights(histogram: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of the three shares for each bucket, from counts of tokens by bucket and by two binned ratios.

    A ratio compares one of the first two shares with the uniform one; bin 0 stands for a share of zero. A
    bucket without tokens gets the weights of all tokens together.
    """
    ratio = np.append(0.0, 10 ** ((np.arange(1, _BINS) - 20 + 0.5) / 10))
    shares = np.stack(np.broadcast_arrays(ratio[:, None], ratio[None, :], np.ones((_BINS, _BINS))))

    def fit(counts: np.ndarray) -> np.ndarray:
        weights = np.full(3, 1 / 3)
        for _ in range(rounds):
            parts = weights[:, None, None] * shares
            weights = (parts / parts.sum(axis=0) * counts).sum(axis=(1, 2)) / max(counts.sum(), 1)
            weights = np.maximum(weights, 1e-6)
            weights /= weights.sum()
        return weights

    return np.array([fit(bucket if bucket.any() else histogram.sum(axis=0)) for bucket in histogram])


def score_texts(docs: DataFrame, training: Column, block_bytes: int = BLOCK_BYTES, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``), learning from those where ``training`` holds.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words between ASCII
    white space, A to Z lower-cased, and one end per text. ``score`` is the model's log10 probability of the text and ``base_score``
    that of single words with one added to each count. A missing or empty text is just its end; a very long one is a block of
    its own. Repeated rows count, and are scored, each; rows where ``training`` is unknown teach nothing; other columns are ignored.
    An empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, block_bytes):
            row = _numbered(table)
            ids = pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table["doc_id"].combine_chunks())
            yield pa.RecordBatch.from_arrays([ids, *[pa.array([row[c]]) for c in ("training", "tokens", "sizes", "words", "numbers")]],
                                             ["doc_ids", "training", "tokens", "sizes", "words", "numbers"])

    blocks = cut_lineage(
        docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
        .mapInArrow(read, f"doc_ids array<{id_type}>, training array<boolean>, tokens long, sizes binary, words binary, numbers binary")
        .withColumn("block", F.monotonically_increasing_id()))
    parts = max(1, -(-(blocks.agg(F.sum("tokens")).first()[0] or 0) // part_tokens))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pylist([sent | {"block": row["block"]} for sent in Block(row, parts).sent(parts)], schema=_SENT)

    sent = blocks.drop("doc_ids").mapInArrow(
        send, "part int, block long, words binary, pairs binary, word_counts binary, pair_counts binary")
    totals = cut_lineage(sent.groupBy("part").applyInArrow(
        _tally, "part int, block long, word_totals binary, pair_totals binary, known long, tokens long"))
    known, tokens = totals.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    answers = totals.select("part", "block", "word_totals", "pair_totals").groupBy("block")

    def tune(table: pa.Table, totals: pa.Table) -> pa.Table:
        block = Block(table.to_pylist()[0], parts)
        word, pair = block.receive(totals)
        own_word = _own_counts(block.doc, block.word, len(block.words))
        own_pair = _own_counts(block.doc, block.pair, len(block.pairs))
        first = np.zeros(len(block.doc), bool)
        first[block.starts] = True
        own_before = np.where(first, 1, np.roll(own_word, 1))
        learned = block.training[block.doc]
        before = (word[block.before] - own_before)[learned]
        shares = _shares((word[block.word] - own_word)[learned], (pair[block.pair] - own_pair)[learned], before, tokens, known)
        with np.errstate(divide="ignore"):
            bins = np.clip(np.floor(10 * np.log10(shares[:2] / shares[2])) + 20, 1, _BINS - 1)
        bins = np.where(shares[:2] > 0, bins, 0).astype(np.int64)
        cells, n = np.unique((_bucket(before) * _BINS + bins[0]) * _BINS + bins[1], return_counts=True)
        return pa.table({"cell": pa.array(cells, pa.int64()), "n": pa.array(n, pa.int64())})

    counted = blocks.drop("doc_ids").groupBy("block").cogroup(answers).applyInArrow(
        tune, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    histogram = np.zeros(_BUCKETS * _BINS * _BINS)
    for row in counted:
        histogram[row["cell"]] = row["n"]
    weights = fit_weights(histogram.reshape(_BUCKETS, _BINS, _BINS))

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        block = Block(table.drop_columns(["doc_ids"]).to_pylist()[0], parts)
        word, pair = block.receive(totals)
        before = word[block.before]
        shares = _shares(word[block.word], pair[block.pair], before, tokens, known)
        mixed = np.log10((weights[_bucket(before)].T * shares).sum(axis=0))
        base = np.log10((word[block.word] + 1) / (tokens + known + 1))
        total = lambda values: np.add.reduceat(values, block.starts)
        return pa.table({
            "doc_id": table["doc_ids"].combine_chunks().flatten(), "training": block.training, "n_tokens": pa.array(block.sizes, pa.int64()),
            "n_known": pa.array(total((word[block.word] > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(block.sizes), tokens, np.int64)), "base_score": total(base), "score": total(mixed)})

    return blocks.groupBy("block").cogroup(answers).applyInArrow(
        score, f"doc_id {id_type}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

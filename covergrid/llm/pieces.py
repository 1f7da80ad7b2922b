"""SentencePiece encoding and decoding for merge-ranked (BPE) models, as a batched Viterbi search.

A text's encoding is the one sequence of pieces in which every neighbouring pair is stable: merging the
characters of the pair by rank gives the pair back. So the encoding of a prefix extends that of
a shorter prefix, and a Viterbi search over end positions finds it. Words of equal
length advance through the search together: hashes of all their substrings are looked up among the sorted
hashes of the pieces, and at each position the best score among stable candidates
becomes the back pointer. Stability of a pair is worked out once and remembered, and so are the
pieces of frequent words. Characters that no piece has become bytes.

The ids equal those of the SentencePiece library for the same model. The model
(a few hundred kilobytes) is read on the driver and travels with the function.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct words that a worker remembers before it forgets those not met since it last did, and the logarithm of
#: its places for pairs, where a later pair may push out an earlier one.
REMEMBERED_WORDS, PAIR_BITS = 100_000, 21
#: Leading bits of a hash by which its place among the sorted hashes is looked up.
INDEX_BITS = 19
#: Characters of text, and of equal-length words, that are worked on at once.
TEXT_CHARS, WORD_CHARS = 2_000_000, 50_000
#: Texts that are Python strings at once.
TEXT_ROWS = 500

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN = -2
_START = -1


def _codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one column each."""
    raw = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.ascontiguousarray(np.frombuffer(raw, np.uint32).reshape(len(words), -1).T)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    hashes = np.zeros((len(codes) + 1, codes.shape[1]), np.uint64)
    for k, code in enumerate(codes):
        hashes[k + 1] = hashes[k] * _BASE + (code + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes


class PieceModel:
    """Pieces of a SentencePiece model with their ids and scores."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], texts: list[bytes]):
        self.pieces, self.byte_ids, self.texts = pieces, byte_ids, texts
        self.longest = max(map(len, pieces))
        by_length = defaultdict(list)
        for piece in pieces:
            by_length[len(piece)].append(piece)
        found = [(h, pieces[p][0]) for group in by_length.values()
                 for h, p in zip(_prefix_hashes(_codes(group))[-1].tolist(), group)]
        found.sort()
        self.hashes = np.array([h for h, _ in found], np.uint64)
        self.ids = np.array([i for _, i in found], np.int64)
        high = (self.hashes >> np.uint64(64 - INDEX_BITS)).astype(np.int64)
        self.first = np.searchsorted(high, np.arange(1 << INDEX_BITS))
        self.taken = np.bincount(high, minlength=1 << INDEX_BITS) > 0
        self.depth = int(np.bincount(high).max())
        self.hashes = np.append(self.hashes, np.zeros(self.depth, np.uint64))
        self.scores = np.zeros(len(texts))
        self.names = {}
        self.piece_scores = {piece: score for piece, (_, score) in pieces.items()}
        for piece, (i, score) in pieces.items():
            self.scores[i], self.names[i] = score, piece
        spans_words = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.pattern = re.compile(
            r"(?s).+" if spans_words else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if not any("\n" in p for p in pieces)
            else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.words: dict[str, bytes] = {}  # ids as 32-bit integers
        self.older_words: dict[str, bytes] = {}
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self.pair_stable = np.zeros(1 << PAIR_BITS, bool)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file on this machine."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids, texts = {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(name[3:5], 16)] = i
                texts.append(bytes([int(name[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                pieces[name] = (i, model.get_score(i))
                texts.append(name.encode())
        return cls(pieces, byte_ids, texts)

    def __reduce__(self):
        return _shared_model, (self.pieces, self.byte_ids, self.texts)

    def _stable(self, pair: int) -> bool:
        """Whether merging the characters of two pieces (or of one at the start of a word) gives them back."""
        before, piece = divmod(pair, len(self.texts))
        expected = [self.names[piece]] if before == len(self.texts) else [self.names[before], self.names[piece]]
        parts = list("".join(expected))
        border = len(expected[0]) if len(expected) > 1 else 0  # parts of the first piece
        score = lambda k: self.piece_scores.get(parts[k] + parts[k + 1], -np.inf)
        scores = [score(k) for k in range(len(parts) - 1)]
        while scores and (best := max(scores)) > -np.inf:
            at = scores.index(best)
            if at + 1 == border:
                return False
            border -= at < border
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(at - 1)
            if at < len(scores):
                scores[at] = score(at)
        return parts == expected

    def _are_stable(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        pairs = np.where(before < 0, len(self.texts), before) * len(self.texts) + piece
        slots = (pairs.astype(np.uint64) * _BASE >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        answers = self.pair_stable[slots]
        new = np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            missing, back = np.unique(pairs[new], return_inverse=True)
            answers[new] = np.array([self._stable(pair) for pair in missing.tolist()], bool)[back]
            self.pairs[slots[new]], self.pair_stable[slots[new]] = pairs[new], answers[new]
        return answers

    def _search(self, words: list[str]) -> None:
        """Find the pieces of equally long words."""
        hashes = _prefix_hashes(_codes(words))
        length, columns = len(hashes) - 1, np.arange(len(words))
        reach = min(self.longest, length)
        power = np.ones(1, np.uint64)
        found = np.full((length + 1, reach, len(words)), _START, np.int64)  # piece by its end and size
        for size in range(1, reach + 1):
            power = power * _BASE
            value = hashes[size:] - hashes[:-size] * power
            value = value.ravel()
            high = (value >> np.uint64(64 - INDEX_BITS)).astype(np.int64)
            near = np.flatnonzero(self.taken[high])
            at, value = self.first[high[near]], value[near]
            for _ in range(self.depth):
                hit = self.hashes[at] == value
                end, word = np.divmod(near[hit], len(words))
                found[end + size, size - 1, word] = self.ids[at[hit]]
                at = at + 1
        found[1:, 0][found[1:, 0] == _START] = _UNKNOWN
        last = np.full((length + 1, len(words)), _START, np.int64)
        taken = np.zeros((length + 1, len(words)), np.int64)
        for end in range(1, length + 1):
            sizes = np.arange(1, min(reach, end) + 1)
            piece = found[end, : len(sizes)]
            known = np.nonzero(piece >= 0)
            pieces = piece[known]
            score = np.where(piece == _UNKNOWN, -1e30, -np.inf)
            score[known] = np.where(self._are_stable(last[end - sizes[known[0]], known[1]], pieces), self.scores[pieces], -np.inf)
            best = score.argmax(axis=0)
            last[end], taken[end] = piece[best, columns], sizes[best]
        path, end = [], np.full(len(words), length)
        while end.any():
            path.append(last[end, columns])
            end = end - taken[end, columns]
        path = np.stack(path[::-1], 1)
        used = path != _START
        ids, stops = path[used].astype(np.int32).tobytes(), (4 * np.cumsum(used.sum(axis=1))).tolist()
        self.words.update(zip(words, [ids[start:stop] for start, stop in zip([0, *stops], stops)]))
        for k in np.flatnonzero((path == _UNKNOWN).any(axis=1)).tolist():
            self.words[words[k]] = self._with_bytes(words[k], last[:, k].tolist(), taken[:, k].tolist())

    def _with_bytes(self, word: str, ends: list[int], steps: list[int]) -> bytes:
        """Ids of a word in which some characters become bytes."""
        ids, end = [], len(word)
        while end:
            if ends[end] == _UNKNOWN:
                ids.extend(self.byte_ids[b] for b in reversed(word[end - 1].encode("utf-8", "replace")))
            else:
                ids.append(ends[end])
            end -= steps[end]
        return np.array(ids[::-1], np.int32).tobytes()

    def _learn(self, words: set[str]) -> None:
        new = words - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.older_words, self.words, new = self.words, {}, words
        known = new & self.older_words.keys()
        self.words.update((word, self.older_words[word]) for word in known)
        new = new - known
        by_length = defaultdict(list)
        for word in new:
            by_length[len(word)].append(word)
        for length, group in by_length.items():
            step = max(1, WORD_CHARS // length)
            for k in range(0, len(group), step):
                self._search(group[k : k + step])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty or missing one."""
        done: list[np.ndarray] = []
        waiting: list[list[str]] = []
        chars = 0
        for k, text in enumerate(texts, 1):
            waiting.append(self.pattern.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            chars += len(text or "")
            if chars >= TEXT_CHARS or k == len(texts):
                self._learn(set(chain.from_iterable(waiting)))
                done += [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in waiting]
                waiting, chars = [], 0
        return done


_LAST_MODEL: list[PieceModel] = []


def _shared_model(pieces: dict[str, tuple[int, float]], byte_ids: list[int], texts: list[bytes]) -> PieceModel:
    """The model that this process used last, with all it remembers, if it is the same one."""
    if not (_LAST_MODEL and (_LAST_MODEL[0].pieces, _LAST_MODEL[0].byte_ids, _LAST_MODEL[0].texts) == (pieces, byte_ids, texts)):
        _LAST_MODEL[:] = [PieceModel(pieces, byte_ids, texts)]
    return _LAST_MODEL[0]


def encoded(model: PieceModel, text: Column) -> Column:
    """Piece ids of a text column as ``array<int>``; empty for missing and empty texts."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts, sizes = [], [0]
        for k in range(0, len(texts), TEXT_ROWS):
            ids = model.encode(texts.slice(k, TEXT_ROWS).to_pylist())
            parts.append(np.concatenate(ids))
            sizes += map(len, ids)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(parts or [[]]), pa.int32()))

    return encode(text)


def decoded(model: PieceModel, ids: Column) -> Column:
    """Text of a column of piece ids; empty for missing and empty arrays.

    Spark joins the pieces' bytes itself, so ids don't go back to Python. Bytes that form no character
    become the replacement character.
    """
    pieces = F.split(F.lit(",".join(text.hex() for text in model.texts)), ",")
    joined = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), "")).cast("string")
    text = F.replace(F.make_valid_utf8(joined), F.lit(SPACE), F.lit(" "))
    return F.coalesce(F.regexp_replace(text, "^ ", ""), F.lit(""))


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``piece_ids``, the encoding of ``text``; a column of that name is replaced.

    All rows and other columns stay. Encoding keeps every character, so `decoded` restores the text, except
    that the model's own mark for a space (U+2581) comes back as a space.
    """
    return docs.withColumn("piece_ids", encoded(PieceModel.load(model_path), F.col("text")))

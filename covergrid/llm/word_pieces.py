"""Byte-pair encoding with word ends, equal to the tokenizers library's, with a lexicon of frequent words.

Most words of a corpus are few words used often. Spark counts all words once; the most frequent ones are merged on the driver and
compiled into a minimal acyclic automaton, in which words share their beginnings and their endings. Every arc carries the
number of words that sort before it, so the sum along a word's path is the word's place in a list of ids. The
automaton is one file of flat arrays that Spark hands to each executor, whose workers memory-map it. A batch's words walk through it
together, one byte a step. Words that it lacks are merged pair by pair. The lexicon only saves time: ids never depend on it.

Texts are normalised and split as the tokenizer's file says. Python does this for texts in characters
that have long been part of Unicode; for others the library's own normaliser and splitter do, since newer characters
may be unknown to one side.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from covergrid.session import cut_lineage, scratch_path

#: Words that the lexicon holds, at most, and the bytes of the longest.
LEXICON_WORDS, LONGEST_WORD = 100_000, 48
#: Characters of text that are worked on at once (a longer text is worked on alone), and words that a worker remembers.
TEXT_CHARS, REMEMBERED_WORDS = 1_000_000, 300_000

#: Characters that were part of Unicode, with the same properties, long before either library.
_SETTLED = re.compile("[\u0000-\u0557\u1e00-\u1eff\u2000-\u2063\u20a0-\u20b5\u2100-\u214d\u2190-\u23e7\u2500-\u269c"
                      "\u3041-\u3096\u30a0-\u30ff\u4e00-\u9fbb\uac00-\ud7a3\uff01-\uffbe]*")
#: Levels into which the histogram of word counts cuts each doubling.
COUNT_STEPS = 16
#: Bytes from which a word's pairs are kept in a heap.
LONG_WORD = 100
_SETTINGS = {"normalizers": ["NFC", "Replace", "Lowercase"], "pretokenizers": ["Split", "ByteLevel"]}


def _byte_characters() -> list[str]:
    """The visible character by which a byte-level vocabulary writes each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def _settled_pattern(pattern: str) -> re.Pattern:
    """A splitting pattern with its classes spelled out for settled characters, which Python's own module runs faster."""
    settled = [c for c in map(chr, range(0x10000)) if _SETTLED.fullmatch(c)]
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        codes = np.array([ord(c) for c in settled if regex.match(name, c)])
        runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
        pattern = pattern.replace(name, "".join(f"\\u{run[0]:04x}-\\u{run[-1]:04x}" for run in runs))
    return re.compile(pattern)


class Lexicon:
    """Words and their ids in one array of 32-bit numbers: an automaton, and the ids in the order of the words."""

    def __init__(self, numbers: np.ndarray):
        arcs, states, words = numbers[:3].tolist()
        ends = np.cumsum([3, arcs, arcs, arcs, states, words + 1]).tolist()
        self.arcs, self.targets, self.before, self.final, self.starts = (numbers[a:b] for a, b in zip(ends, ends[1:]))
        self.ids, self.root = numbers[ends[-1] :], states - 1

    @classmethod
    def compiled(cls, words: dict[bytes, list[int]]) -> Lexicon:
        """The smallest automaton that accepts exactly these words."""
        order = sorted(words)
        known: dict[tuple, int] = {}  # number of each state by whether a word ends there and its arcs
        path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
        last = b""
        for word in [*order, b""]:
            shared = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            while len(path) > shared + 1:
                final, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], known.setdefault((final[0], *arcs), len(known))))
            path += [([False], []) for _ in word[shared:]]
            path[-1][0][0] |= bool(word)
            last = word
        known[(False, *path[0][1])] = len(known)
        below: list[int] = []  # words that each state leads to
        keys, targets, before = [], [], []
        for state, (final, *arcs) in enumerate(known):
            count = int(final)
            for label, target in arcs:
                keys.append(state << 8 | label)
                targets.append(target)
                before.append(count)
                count += below[target]
            below.append(count)
        ids = [words[word] for word in order]
        starts = np.cumsum([0, *map(len, ids)])
        parts = [[len(keys), len(known), len(order)], keys, targets, before, [final for final, *_ in known], starts,
                 [i for word in ids for i in word]]
        return cls(np.concatenate([np.asarray(part, np.uint32) for part in parts]))

    def numbers(self) -> np.ndarray:
        head = np.array([len(self.arcs), len(self.final), len(self.starts) - 1], np.uint32)
        return np.concatenate([head, self.arcs, self.targets, self.before, self.final, self.starts, self.ids])

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the list of ids; -1 for words that it lacks."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        places = np.full(len(words), -1, np.int64)
        rows = np.flatnonzero((sizes > 0) & (sizes <= LONGEST_WORD))
        if not len(rows) or not len(self.arcs):
            return places
        text = np.array([words[k] for k in rows], f"S{LONGEST_WORD}").view(np.uint8).reshape(len(rows), LONGEST_WORD)
        state, place = np.full(len(rows), self.root, np.uint32), np.zeros(len(rows), np.int64)
        going = np.arange(len(rows))
        for k in range(sizes[rows].max()):
            going = going[sizes[rows[going]] > k]
            key = state[going] << np.uint32(8) | text[going, k]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            found = self.arcs[arc] == key
            sizes[rows[going[~found]]] = 0
            going, arc = going[found], arc[found]
            state[going] = self.targets[arc]
            place[going] += self.before[arc]
        ended = (sizes[rows] > 0) & (self.final[state] > 0)
        places[rows[ended]] = place[ended]
        return places

    def word_ids(self, place: int) -> bytes:
        return self.ids[self.starts[place] : self.starts[place + 1]].tobytes()


class WordPieces:
    """A byte-pair tokenizer with word ends, from its file on this machine."""

    def __init__(self, definition: str):
        self.definition = definition
        about = json.loads(definition)
        model, steps = about["model"], about["pre_tokenizer"]["pretokenizers"]
        if ([n["type"] for n in about["normalizer"]["normalizers"]], [s["type"] for s in steps]) != tuple(_SETTINGS.values()):
            raise ValueError("the tokenizer normalises or splits texts in another way")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = [ids[c] for c in _byte_characters()]
        self.last = [ids[c + end] for c in _byte_characters()]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged_ids = [ids[a + b] for a, b in model["merges"]]
        self.added = {token["content"]: token["id"] for token in about["added_tokens"]}
        names = {i: name for name, i in (ids | self.added).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.pattern = _settled_pattern(steps[0]["pattern"]["Regex"])
        self.marks = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.library = Tokenizer.from_str(definition)
        self.byte_of = {c: b for b, c in enumerate(_byte_characters())}
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordPieces:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self):
        return WordPieces, (self.definition,)

    def _plain_words(self, text: str) -> list[str]:
        # A capital sigma has one small form here, also at the end of a word.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if _SETTLED.fullmatch(text) and _SETTLED.fullmatch(plain):
            return self.pattern.findall(plain)
        split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, word)).decode() for word, _ in split]

    def words(self, text: str | None) -> list[str]:
        """Words of a text; added tokens are marked by a line break before them, which no word holds."""
        if not text:
            return []
        found, start = [], 0
        for mark in self.marks.finditer(text):
            found += self._plain_words(text[start : mark.start()])
            found.append("\n" + mark[0])
            start = mark.end()
        return found + self._plain_words(text[start:]) if start else self._plain_words(text)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word, by merging the neighbours of lowest rank, the first of them first."""
        parts = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]]
        if len(parts) >= LONG_WORD:
            return self._merge_long(parts)
        rank, never = self.ranks.get, len(self.merged_ids)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            k = ranks.index(least)
            parts[k : k + 2] = [self.merged_ids[least]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((parts[k - 1], parts[k]), never)
            if k < len(ranks):
                ranks[k] = rank((parts[k], parts[k + 1]), never)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same for a long word, without looking at all of its pairs for each merge."""
        parts.append(-1)
        rank, after, before = self.ranks.get, list(range(1, len(parts) + 1)), list(range(-1, len(parts)))
        waiting = [(r, k) for k, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            r, k = heapq.heappop(waiting)
            other = after[k]
            if parts[k] < 0 or rank((parts[k], parts[other])) != r:
                continue  # one of the two has been merged since
            parts[k], parts[other] = self.merged_ids[r], -1
            after[k] = after[other]
            before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if (r := rank((parts[a], parts[b]))) is not None:
                    heapq.heappush(waiting, (r, a))
        return [part for part in parts if part >= 0]

    def _learn(self, words: set[str], lexicon: Lexicon) -> None:
        new = words - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = words
        new = list(new)
        raw = [word.encode() for word in new]
        for word, text, place in zip(new, raw, lexicon.places(raw).tolist()):
            if place >= 0:
                self.known[word] = lexicon.word_ids(place)
            else:
                self.known[word] = np.array([self.added[word[1:]]] if word[0] == "\n" else self.merge(text), np.uint32).tobytes()

    def encode(self, texts: list[str | None], lexicon: Lexicon) -> list[bytes]:
        """Ids of each text as 32-bit numbers; none for an empty or missing one."""
        done: list[bytes] = []
        waiting: list[list[str]] = []
        chars = 0
        for k, text in enumerate(texts, 1):
            waiting.append(self.words(text))
            chars += len(text or "")
            if chars >= TEXT_CHARS or k == len(texts):
                self._learn(set().union(*waiting), lexicon)
                done += [b"".join(map(self.known.__getitem__, words)) for words in waiting]
                waiting, chars = [], 0
        return done


def frequent_words(docs: DataFrame, pieces: WordPieces, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, up to ``most``; words that occur once aren't frequent.

    A histogram of the counts tells from which count on there are few enough words, so only these reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(pieces.words(text.as_py()))
                if len(counts) > REMEMBERED_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(list(counts.values()))], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    short = (F.octet_length("word") <= LONGEST_WORD) & ~F.startswith("word", F.lit("\n"))
    counted = cut_lineage(docs.select("text").mapInArrow(count, "word string, n long").where(short)
                          .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
                          .withColumn("level", F.floor(F.log2("n") * COUNT_STEPS).cast("int")))
    least, total = 0, 0
    for level, words in sorted(counted.groupBy("level").count().collect(), reverse=True):
        total += words
        if total > most:
            least = level + 1
            break
    return [row["word"] for row in counted.where(F.col("level") >= least).orderBy(F.desc("n"), "word").collect()]


def _hand_out(spark: SparkSession, data: bytes, name: str) -> str:
    """Write a file to the shared folder and let Spark copy it to each executor; returns its name there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, name))
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(data)
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def encode_words(docs: DataFrame, model_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with ``token_ids``, the encoding of ``text``; a column of that name is replaced.

    All rows and other columns stay. Missing and empty texts have no ids. The tokenizer's added tokens are recognised in a text, as
    the library does by default; none is put around it.
    """
    pieces = WordPieces.load(model_path)
    lexicon = Lexicon.compiled({word.encode(): pieces.merge(word.encode()) for word in frequent_words(docs, pieces, lexicon_words)})
    name = _hand_out(docs.sparkSession, lexicon.numbers().tobytes(), "lexicon")

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shared = Lexicon(np.memmap(SparkFiles.get(name), np.uint32, "r"))
        for texts in batches:
            ids = pieces.encode(texts.to_pylist(), shared)
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return docs.withColumn("token_ids", encoded(F.col("text")))


def decoded_words(model_path: str, ids: Column) -> Column:
    """What the library decodes ids to: the names of the tokens, between spaces."""
    names = F.split(F.lit(" ".join(WordPieces.load(model_path).names)), " ")
    return F.array_join(F.transform(ids, lambda i: F.get(names, i)), " ")

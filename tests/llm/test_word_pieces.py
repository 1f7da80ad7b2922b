"""Word-piece ids, compared with those of the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from covergrid.llm import word_pieces
from covergrid.llm.word_pieces import Lexicon, WordPieces, decoded_words, encode_words, frequent_words

SCHEMA = "doc_id long, text string, token_ids string, `a.b` int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def pieces(path):
    return WordPieces.load(path)


def odd_texts(count):
    """Made-up strings of characters that are hard to normalise or split."""
    rng = random.Random(2)
    parts = [*"abcde stmrelv'LL12\n\t_.,!?Σσéİßŉ٣½", "<|endoftext|>", "<|startoftext|>", "<|", "́", "\0", "漢字", "가", "😀",
             "Ᲊ", "ɤ", "Ⱥ", "α", "\u0313", "\x1c", "\x85", "​", "�"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(count)]


def test_settled_characters_split_alike(pieces, library):
    names = word_pieces._byte_characters()
    for code in range(0x10000):
        text = f"a{chr(code)}B" if not 0xD800 <= code < 0xE000 else ""
        if text and word_pieces._SETTLED.fullmatch(text):
            split = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))
            assert ["".join(names[b] for b in w.encode()) for w in pieces.words(text)] == [w for w, _ in split], hex(code)


def test_merging_equals_the_library(pieces, library):
    texts = odd_texts(3000) + ["ab" * 40_000, "x" * 60_000, None]
    for text, ids in zip(texts, pieces.encode(texts, Lexicon.compiled({}))):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_lexicon_finds_exactly_its_words():
    rng = random.Random(4)
    words = {bytes(rng.choices(b"abc\xff", k=rng.randint(1, 7))): [rng.randint(0, 9) for _ in range(rng.randint(1, 3))] for _ in range(400)}
    lexicon = Lexicon(Lexicon.compiled(words).numbers())
    others = {bytes(rng.choices(b"abc\xff\0", k=rng.randint(0, 8))) for _ in range(400)} - words.keys() | {b"a" * 100}
    found = lexicon.places([*words, *others]).tolist()
    assert [np.frombuffer(lexicon.word_ids(k), np.uint32).tolist() for k in found[: len(words)]] == list(words.values())
    assert set(found[len(words) :]) == {-1}


def test_lexicon_shares_endings():
    lexicon = Lexicon.compiled({w: [1] for w in (b"nation", b"station", b"ration")})
    assert len(lexicon.final) == 8  # one state for each letter of "station", and the end


def test_documents_equal_the_library(spark, path, library):
    texts = odd_texts(300) + ["the cat sat", "the cat sat", "", None, "word " * 30_000, "q" * 50_000]
    rows = [(k if k % 7 else None, text, "x", 1) for k, text in enumerate(texts)]
    found = encode_words(spark.createDataFrame(rows, SCHEMA).repartition(3), path, lexicon_words=50)
    assert found.columns == ["doc_id", "text", "token_ids", "a.b"]
    decoded = found.select("text", "token_ids", decoded_words(path, F.col("token_ids"))).collect()
    assert len(decoded) == len(texts)
    for text, ids, back in decoded:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert back == library.decode(ids, skip_special_tokens=False)


def test_frequent_words_come_first(spark, pieces):
    docs = spark.createDataFrame([("b a c b",), ("B, a d <|endoftext|> <|endoftext|>",), (None,)], "text string")
    assert frequent_words(docs, pieces) == ["b", "a"]


def test_empty_table(spark, path):
    assert encode_words(spark.createDataFrame([], SCHEMA), path).collect() == []

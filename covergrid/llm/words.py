"""Words of a text as stable 64-bit hashes, for operators that compare texts word by word."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words that one worker remembers the hashes of; the memory is emptied when it is full.
REMEMBERED_WORDS = 400_000


class WordHashes(dict):
    """Hash of each word, computed once per distinct word while the worker remembers it."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with only A to Z lower-cased; no words for a missing text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word, in order."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words; a shorter text is one shingle, none without words."""
    hashes = word_hashes(split_words(text))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(total)])
    return np.unique(total)

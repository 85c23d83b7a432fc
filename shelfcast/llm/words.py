"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache

import numpy as np

from shelfcast.llm.arrays import expand_ranges, splitmix64_mix, lengths_to_offsets

HASH_BASE = 0x9E3779B97F4A7C15
MAX_LETTER_CODE_POINT = 0x3FFFF


@cache
def letters_and_digits() -> np.ndarray:
    """Return an alphabet that treats Unicode letters, marks and digits as word characters and lower-cases them."""
    alphabet = np.zeros(sys.maxunicode + 1, np.uint32)
    characters = map(chr, range(MAX_LETTER_CODE_POINT))
    alphabet[:MAX_LETTER_CODE_POINT] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    ]
    return alphabet


@cache
def ascii_separated() -> np.ndarray:
    """Return an alphabet that splits words only on non-alphanumeric ASCII and lower-cases only A-Z."""
    alphabet = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    alphabet[:128] = [
        ord(c.lower()) if c.isalnum() else 0 for c in map(chr, range(128))
    ]
    return alphabet


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class WordBatch:
    """The words in a batch of texts, which are concatenated with a line break before and after each.

    An alphabet maps each code point to its case-folded form, or to 0 for a word separator. `starts`, `ends` and
    `text_starts` are offsets into `characters`. Text `i` has the words from `first[i]` up to `first[i + 1]`.
    """

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        self.characters = to_code_points("\n".join(["", *texts, ""]))
        self.folded = alphabet.take(self.characters)
        is_word_char = self.folded != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.range_hashes(self.starts, self.ends)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of the case-folded characters in each range."""
        _, inverse_powers = _get_hash_powers(len(self.folded))
        return splitmix64_mix(
            (self._sums[ends - 1] - self._sums[starts - 1]) * inverse_powers[starts]
        )

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word n-grams, in order, as (text index, word offset within the text, hash)."""
        ngram_count = max(len(self.starts) - n + 1, 0)
        ngram_hashes = self.hashes[:ngram_count]
        for offset in range(1, n):
            ngram_hashes = (
                ngram_hashes * np.uint64(HASH_BASE)
                + self.hashes[offset : offset + ngram_count]
            )
        text_idx, word_idx = expand_ranges(
            self.first[:-1], np.maximum(self.counts - n + 1, 0)
        )
        return (
            text_idx,
            word_idx - self.first[text_idx],
            splitmix64_mix(ngram_hashes[word_idx]),
        )

    def spelled(
        self, text_idx: int, start: int = 0, end: int | None = None
    ) -> list[str]:
        """Return the case-folded words of one text, or a slice of them, as strings."""
        word_range = range(self.first[text_idx], self.first[text_idx + 1])[start:end]
        if not word_range:
            return []
        code_points = self.folded[
            self.starts[word_range[0]] : self.ends[word_range[-1]]
        ]
        return list(filter(None, code_points.tobytes().decode("utf-32-le").split("\0")))

    @cached_property
    def _sums(self) -> np.ndarray:
        powers, _ = _get_hash_powers(len(self.folded))
        terms = powers * self.folded
        return np.cumsum(terms, out=terms)


def _get_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverse_powers = _build_power_tables(max(count.bit_length(), 20))
    return powers[:count], inverse_powers[:count]


@lru_cache(maxsize=1)
def _build_power_tables(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(2**bits, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    )

"""Count the BPE tokens in every prefix of a text using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that encoding
the pair on its own yields the same two tokens. The encoding of a prefix is therefore the encoding of a shorter
prefix plus the unique compatible token that ends at this position, so

    count[end] = count[end - length of that token] + 1.

The end of a prefix is also a word boundary, which changes the word's last token. Each step therefore finds two
tokens: one with the end-of-word suffix, used for the count, and one without it, used to extend longer prefixes.
"""

import itertools
import json
import math
import operator
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shelfcast.llm.word_tokenizer import WordCache, WordTokenizer

CACHE_BYTES = 48 * 2**20
SHARED_PREFIX_BYTES = 5
WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]")
# When truncated to two characters, these contractions pre-tokenize into two pieces.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Any longer piece is a run of either letters or symbols, and its first two characters determine which.
MAX_CONTRACTION_LENGTH = 3
ZERO_DELTA = array("h", [0]).tobytes()


class PrefixCounter:
    """Computes prefix token counts for texts, caching each distinct word as per-character count deltas."""

    def __init__(self, definition: str):
        self._tokenizer = WordTokenizer(definition)
        self._pieces = _PieceCounter(json.loads(definition)["model"])
        self._changes = WordCache(self._word_changes, CACHE_BYTES)
        self._recent_piece_changes = lru_cache(2**16)(self._piece_changes)

    def counts(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array per text, where element `i` is the token count of its first `i` code points."""
        text_deltas = self._changes.joined(texts, ZERO_DELTA)
        return [
            np.cumsum(np.frombuffer(ZERO_DELTA + deltas, np.int16), dtype=np.int32)
            for deltas in text_deltas
        ]

    def _word_changes(self, word: str) -> bytes:
        if (pieces := self._tokenizer.plain_pieces(word)) is not None:
            return b"".join(map(self._recent_piece_changes, pieces))
        if WHITESPACE_PATTERN.search(word):
            return ZERO_DELTA.join(
                map(self._word_changes, WHITESPACE_PATTERN.split(word))
            )
        return _delta_encode(self._counts_around_specials(word))

    def _piece_changes(self, plain_piece: str) -> bytes:
        return _delta_encode(
            _byte_counts_to_char_counts(
                self._pieces.counts(self._tokenizer.in_bytes(plain_piece)), plain_piece
            )
        )

    def _counts_around_specials(self, word: str) -> list[int]:
        """Return prefix counts, treating a partial special token as plain text and a complete one as one token."""
        parts = self._tokenizer.special.split(word)
        counts = [0]
        for text, special_token in itertools.zip_longest(
            parts[::2], parts[1::2], fillvalue=""
        ):
            base_count, part_counts = counts.pop(), self._raw_counts(
                text + special_token[:-1]
            )
            counts += [base_count + count for count in part_counts]
            if special_token:
                counts.append(base_count + part_counts[len(text)] + 1)
        return counts

    def _raw_counts(self, text: str) -> list[int]:
        """Map prefix counts back to the raw text, since normalization may compose a letter with combining marks."""
        normalize = self._tokenizer.normalize
        normalized = normalize(text)
        counts, pieces = self._normal_counts(normalized)
        if len(normalized) == len(text) and unicodedata.is_normalized("NFC", text):
            return counts
        piece_starts = list(pieces)
        byte_offsets = _utf8_offsets(normalized)

        def count_with_suffix(prefix_len: int, suffix: str) -> int:
            """Count the tokens in `normalized[:prefix_len] + suffix`, in time independent of the run length."""
            n_started = bisect_left(piece_starts, prefix_len)
            start = piece_starts[max(n_started - 1, 0)]
            if prefix_len - start <= MAX_CONTRACTION_LENGTH:
                restart = piece_starts[max(n_started - 2, 0)]
                return (
                    counts[restart]
                    + self._normal_counts(normalized[restart:prefix_len] + suffix)[0][
                        -1
                    ]
                )
            head = normalized[start : start + 2]
            run, *others = (
                piece for piece, _ in self._tokenizer.pre_tokenize(head + suffix)
            )
            prefix_bytes = byte_offsets[prefix_len] - byte_offsets[start]
            run_count = self._pieces.count_with_ending(
                pieces[start], prefix_bytes, run[len(head.encode()) :]
            )
            return (
                counts[start]
                + run_count
                + sum(self._pieces.counts(other)[-1] for other in others)
            )

        result, prefix_len, cluster, suffix = [0], 0, "", ""
        for character in text:
            normalized_char = normalize(character)
            normalized_cluster = normalize(cluster + character)
            if (
                normalized_cluster == suffix + normalized_char
                and not unicodedata.combining(normalized_char[0])
            ):
                prefix_len, cluster, suffix = (
                    prefix_len + len(suffix),
                    character,
                    normalized_char,
                )
            else:
                cluster, suffix = cluster + character, normalized_cluster
            if normalized.startswith(suffix, prefix_len):
                result.append(counts[prefix_len + len(suffix)])
            else:
                result.append(count_with_suffix(prefix_len, suffix))
        return result

    def _normal_counts(self, normalized: str) -> tuple[list[int], dict[int, str]]:
        """Return prefix counts for normalized, whitespace-free text, and its pieces keyed by start offset."""
        counts, pieces = [0], {}
        for piece, (start, end) in self._tokenizer.pre_tokenize(normalized):
            base_count = counts.pop()
            counts += [
                base_count + count
                for count in _byte_counts_to_char_counts(
                    self._pieces.counts(piece), normalized[start:end]
                )
            ]
            pieces[start] = piece
        return counts, pieces


def _delta_encode(counts: list[int]) -> bytes:
    return array("h", map(operator.sub, counts[1:], counts)).tobytes()


def _byte_counts_to_char_counts(byte_counts: list[int], text: str) -> list[int]:
    if text.isascii():
        return byte_counts
    return [byte_counts[end] for end in _utf8_offsets(text)]


def _utf8_offsets(text: str) -> list[int]:
    return list(itertools.accumulate(map(len, map(str.encode, text)), initial=0))


class _PieceCounter:
    """Evaluates the recurrence within a single pre-tokenized piece, encoded as one character per byte."""

    def __init__(self, model: dict):
        merges = [
            tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge)
            for merge in model["merges"]
        ]
        self._merge_rank = {merge: rank for rank, merge in enumerate(merges)}
        self._origin = {
            left + right: (rank, left, right)
            for (left, right), rank in self._merge_rank.items()
        }
        if len(self._origin) < len(merges):
            raise ValueError(
                "prefix counts need a vocabulary in which each token comes from one merge"
            )
        reachable = {
            token
            for token in model["vocab"]
            if len(token.removesuffix(model["end_of_word_suffix"])) == 1
        }
        for rank, (left, right) in enumerate(merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(left + right)
        word_suffix = model["end_of_word_suffix"]
        self._inner = {
            token: token for token in reachable if not token.endswith(word_suffix)
        }
        self._final = {
            token.removesuffix(word_suffix): token
            for token in reachable
            if token.endswith(word_suffix)
        }
        self._may_follow = lru_cache(2**17)(self._stay_apart)
        self._likely = lru_cache(2**17)(self._likely_tokens)
        self._shared_table = lru_cache(2**15)(self._table)
        self._latest_table = lru_cache(1)(self._table)
        self._longest_token = max(map(len, reachable))

    def counts(self, piece: str) -> list[int]:
        """Return a list where element `i` is the token count of the first `i` bytes, treated as a complete word."""
        *_, counts = self._table(piece)
        return [0, 1, 2, counts[3]] if piece in LONG_CONTRACTIONS else counts

    def count_with_ending(self, piece: str, prefix_bytes: int, suffix: str) -> int:
        """Count the tokens in `piece[:prefix_bytes] + suffix`, recomputing only the suffix."""
        window_start = max(prefix_bytes - self._longest_token, 0)
        table_window = [
            column[window_start : prefix_bytes + 1]
            for column in self._latest_table(piece)
        ]
        *_, counts = self._continued(
            table_window, piece[window_start:prefix_bytes] + suffix
        )
        return counts[-1]

    def _table(self, piece: str) -> tuple[list[str], list[int], list[int]]:
        """Build the DP table: each prefix's last mid-word token, mid-word count and end-of-word count."""
        if not piece:
            return [""], [0], [0]
        return self._continued(
            self._shared_table(piece[: min(len(piece) - 1, SHARED_PREFIX_BYTES)]), piece
        )

    def _continued(
        self, prefix_table: Sequence[list], piece: str
    ) -> tuple[list[str], list[int], list[int]]:
        """Extend a copy of a prefix's DP table to cover the whole piece."""
        last_tokens, inner_counts, final_counts = map(list, prefix_table)
        for end in range(len(last_tokens), len(piece) + 1):
            inner_token, final_token, final_length = self._likely(
                last_tokens[-1], piece[end - 1]
            )
            start = end - final_length
            if not final_token or (
                0 < start < end - 1
                and not self._may_follow(last_tokens[start], final_token)
            ):
                start = self._last_start(piece, end, last_tokens, self._final)
            final_counts.append(inner_counts[start] + 1)
            start = end - len(inner_token)
            if not inner_token or (
                0 < start < end - 1
                and not self._may_follow(last_tokens[start], inner_token)
            ):
                start = self._last_start(piece, end, last_tokens, self._inner)
                inner_token = self._inner[piece[start:end]]
            inner_counts.append(inner_counts[start] + 1)
            last_tokens.append(inner_token)
        return last_tokens, inner_counts, final_counts

    def _likely_tokens(self, prev_token: str, byte: str) -> tuple[str, str, int]:
        """Return the next mid-word and end-of-word candidate tokens (empty if none), and the latter's length.

        If the single-byte token is compatible with the previous token, it is the correct one. Otherwise the
        candidate is the longest token that is a suffix of `prev_token + byte`, and it must still be validated
        against the token before it.
        """

        def find_candidate(vocab: dict[str, str]) -> str:
            if not prev_token or self._stay_apart(prev_token, vocab[byte]):
                return byte
            suffixes = (prev_token[start:] + byte for start in range(len(prev_token)))
            return next((suffix for suffix in suffixes if suffix in vocab), "")

        final_text = find_candidate(self._final)
        return (
            self._inner.get(find_candidate(self._inner), ""),
            self._final.get(final_text, ""),
            len(final_text),
        )

    def _last_start(
        self, piece: str, end: int, last_tokens: list[str], vocab: dict[str, str]
    ) -> int:
        for start in range(end - 1, 0, -1):
            token = vocab.get(piece[start:end])
            if token and self._may_follow(last_tokens[start], token):
                return start
        return 0

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing merges in reverse rank order."""
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origin.get(left, (-1, "", ""))
            right_rank, right_prefix, _ = self._origin.get(right, (-1, "", ""))
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

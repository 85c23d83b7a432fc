"""Word-level tokenisation for byte-pair vocabularies that use an end-of-word suffix and drop whitespace.

Tokens in such a vocabulary never span whitespace, so each word can be tokenised independently. Words repeat, so
caching them is many times faster than encoding each text.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.storage.location import Location

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Every lookup scans the whole cache, so texts are looked up in batches of about this size.
LOOKUP_BYTES = 2 * 2**20

# The preprocessing steps that a vocabulary file must declare before its merges.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin and Cyrillic letters, which never combine with each other and can be lower-cased independently.
SIMPLE_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x460)]))
)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a `tokenizers` JSON file. Defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    tokenizer_json = (
        Location(spark, path).read_text()
        if urlparse(path).scheme
        else Path(path).read_text("utf-8")
    )
    return spark.sparkContext.broadcast(tokenizer_json)


def supports_word_tokenization(tokenizer_json: str) -> bool:
    """Return whether a `tokenizers` definition can be applied word by word."""
    config = json.loads(tokenizer_json)
    normalizers = (config.get("normalizer") or {}).get("normalizers")
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers")
    has_word_suffix = bool(config["model"].get("end_of_word_suffix"))
    return has_word_suffix and (normalizers, pre_tokenizers) == (
        NORMALIZERS,
        PRE_TOKENIZERS,
    )


class WordTokenizer:
    """Applies the `tokenizers` pipeline to one word at a time."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.normalize = self.library.normalizer.normalize_str
        self.pre_tokenize = self.library.pre_tokenizer.pre_tokenize_str
        self.merge = self.library.model.tokenize
        special_tokens = sorted(
            (
                token.content
                for token in self.library.get_added_tokens_decoder().values()
            ),
            reverse=True,
        )
        self.special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        letters = [
            letter for letter in SIMPLE_LETTERS if letter.lower() in SIMPLE_LETTERS
        ]
        self._plain = re.compile(f"[!-~{''.join(letters)}]*")
        self._piece = re.compile(
            PIECE_PATTERN.replace(r"\p{L}", "".join(letters)).replace(r"\p{N}", "0-9")
        )
        self._bytes_of = {
            ord(letter): self.pre_tokenize(letter)[0][0] for letter in letters
        }

    def plain_pieces(self, word: str) -> list[str] | None:
        """Split a plain word (printable ASCII and simple letters) into pieces that are also plain, or return None."""
        if self._plain.fullmatch(word) and not self.special.search(word):
            return self._piece.findall(word.lower())
        return None

    def in_bytes(self, plain_piece: str) -> str:
        """Convert a piece to the vocabulary's byte-level representation, with one character per byte."""
        return (
            plain_piece
            if plain_piece.isascii()
            else plain_piece.translate(self._bytes_of)
        )

    def ids(self, word: str) -> list[int]:
        if (plain_pieces := self.plain_pieces(word)) is not None:
            pieces = map(self.in_bytes, plain_pieces)
        elif self.special.search(word):
            return self.library.encode(word, add_special_tokens=False).ids
        else:
            pieces = [piece for piece, _ in self.pre_tokenize(self.normalize(word))]
        return [token.id for piece in pieces for token in self.merge(piece)]


class WordCache:
    """A cache of per-word results, stored in Arrow arrays of about `max_bytes`. Only cache misses run in Python.

    When full, it evicts the most recently added half, since frequent words tend to be cached early.
    """

    def __init__(self, compute: Callable[[str], bytes], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = self._results = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._words)

    def joined(self, texts: pa.Array, separator: bytes = b"") -> list[bytes]:
        """Split each text on spaces and line feeds, and join the per-word results with `separator`."""
        words = pc.split_pattern(
            pc.replace_substring(texts.cast(pa.binary()), "\n", " "), " "
        )
        encoded = words.flatten().dictionary_encode()
        results = self._look_up(encoded.dictionary).take(encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, results), separator
        ).to_pylist()

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = (
                self._words[: len(self) // 2],
                self._results[: len(self) // 2],
            )
        query_idx = pc.index_in(self._words, value_set=distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[query_idx.drop_null()] = pc.indices_nonzero(query_idx.is_valid())
        new_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self) + np.arange(len(new_words))
        new_results = (
            self._compute(word.decode(errors="replace"))
            for word in new_words.to_pylist()
        )
        self._results = pa.concat_arrays(
            [self._results, pa.array(new_results, pa.binary())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._results.take(cache_idx)

import os
import unicodedata
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from shelfcast.llm.prefix_counter import PrefixCounter
from shelfcast.llm.token_counts import (
    prefix_token_counts,
    tokens_in_prefix,
    truncate_to_budget,
)
from shelfcast.llm.word_tokenizer import SIMPLE_LETTERS, WordCache, WordTokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    library_ids,
    library_tokenizer,
    generate_text,
    collect_tuples,
)

# Contractions, special tokens, unusual casing, whitespace variants, and characters that Unicode normalization composes or reorders.
EDGE_CASE_FRAGMENTS = [
    *"' 's 're 'LL 'v e r J 1 ² . < | ! İ ß Σ é É ǅ Ж × 青 😀 </w> ing the aaaa".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
    *" \n\t\x00\x1c\x7f\x85\xa0\u2003\u180e\u200b",
    *"\u0301\u030c\u0323\u0338\u0344\u0958\u0f73\u1100\u1161\u11a8\u212b",
]


@cache
def counter() -> PrefixCounter:
    return PrefixCounter(library_tokenizer().to_str())


@cache
def by_word() -> WordTokenizer:
    return WordTokenizer(library_tokenizer().to_str())


def count_prefix_tokens(text: str) -> list[int]:
    return [len(library_ids(text[:end])) for end in range(len(text) + 1)]


@settings(deadline=None, max_examples=600, derandomize=True)
@given(
    strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
        "".join
    )
    | strategies.text(max_size=20)
)
def test_prefix_counts_and_word_tokens_match_reference_tokenizer(text):
    assert counter().counts(pa.array([text]))[0].tolist() == count_prefix_tokens(text)
    assert [
        token
        for word in text.encode().split()
        for token in by_word().ids(word.decode())
    ] == library_ids(text)


@pytest.mark.parametrize(
    "text",
    [
        generate_text("prefixes", 80),
        generate_text("unbroken", 60).replace(" ", ""),
        unicodedata.normalize("NFD", "We'ré über-café 한국어 tiếng Việt"),
        unicodedata.normalize(
            "NFD",
            generate_text("decomposed", 60).replace(" ", "")
            + "tiếngViệt한국어" * 9
            + "''!≠" * 30,
        ),
        "a" * 200 + "=" * 200 + "ha" * 70,
        "Internationalisation isn't what they'd've called straightforward!!!",
    ],
    ids=lambda text: text[:12],
)
def test_prefix_counts_for_long_words_and_character_runs(text):
    assert counter().counts(pa.array([text]))[0].tolist() == count_prefix_tokens(text)


@settings(deadline=None, max_examples=600, derandomize=True)
@given(
    strategies.sampled_from(["word", "''!?", "?!!'", "青菜青菜"]),
    strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)),
)
def test_prefix_counts_with_trailing_combining_marks(prefix, suffix_fragments):
    text = prefix + unicodedata.normalize("NFD", "".join(suffix_fragments))
    assert counter().counts(pa.array([text]))[0].tolist() == count_prefix_tokens(text)


def test_counts_long_nfd_text_without_spaces_in_one_pass():
    text = unicodedata.normalize("NFD", generate_text("huge", 15_000).replace(" ", ""))
    counts = counter().counts(pa.array([text]))[0]
    mark_offsets = [
        end for end, char in enumerate(text) if unicodedata.combining(char)
    ][::1000]
    assert counts[mark_offsets].tolist() == [
        len(library_ids(text[:end])) for end in mark_offsets
    ]


def test_simple_letters_match_reference_tokenizer():
    words = [f"a{letter}." for letter in SIMPLE_LETTERS]
    assert list(map(by_word().ids, words)) == list(map(library_ids, words))


def test_word_cache_eviction_preserves_results():
    word_cache = WordCache(lambda word: word.upper().encode(), max_bytes=2_000)
    for seed in range(100):
        texts = [generate_text(seed % 30, 10), "", f" {generate_text(seed, 5)}  "]
        assert word_cache.joined(pa.array(texts), b" ") == [
            text.upper().encode() for text in texts
        ]
    assert 0 < len(word_cache) < 120


def test_counts_all_tokens_in_every_row(spark):
    rows = [*EDGE_CASE_ROWS, (1, "z" * 50_000)]
    counts_df = prefix_token_counts(create_documents_df(spark, rows)).withColumn(
        "in_ten", tokens_in_prefix(10)
    )
    expected = [
        (doc_id, len(library_ids(text)), len(library_ids((text or "")[:10])))
        for doc_id, text in rows
    ]
    assert collect_tuples(counts_df, "doc_id", "n_tokens", "in_ten") == sort_rows(
        expected
    )
    assert prefix_token_counts(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("budget", [0, 2, 17])
def test_truncation_keeps_longest_prefix_within_budget(spark, budget):
    rows = [
        (1, "the international photographer"),
        (2, generate_text("budget", 20) + " 😀"),
        (3, "😀 é" * 30),
        (4, ""),
    ]
    expected = []
    for doc_id, text in rows:
        end, count = max(
            (end, count)
            for end, count in enumerate(count_prefix_tokens(text))
            if count <= budget
        )
        expected.append((doc_id, text[:end], count))
    assert (
        collect_tuples(
            truncate_to_budget(
                prefix_token_counts(create_documents_df(spark, rows)), budget
            ),
            "*",
        )
        == expected
    )


def test_rejects_vocabulary_with_tokens_spanning_word_boundaries(spark):
    with pytest.raises(ValueError, match="word ends"):
        prefix_token_counts(
            create_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )

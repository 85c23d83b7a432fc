import hashlib
from collections import defaultdict

import pytest
from hypothesis import example, given, settings, strategies

from shelfcast.llm.exact_dedup import (
    TRIE_BYTES,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from shelfcast.llm.radix_trie import NODE_BYTES, RadixTrie
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    nulls_last,
    generate_text,
    collect_tuples,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((i, generate_text(i % 70, 9)) for i in range(200)),
    *((1000 + i, "a hot group") for i in range(150)),
    *enumerate(
        [
            "solo ",
            "Solo",
            "sol",
            "é",
            "e\N{COMBINING ACUTE ACCENT}",
            LONG_TEXT,
            LONG_TEXT[:-1] + "!",
        ],
        2000,
    ),
]
STRINGS = strategies.text("ab\x00", max_size=7).map(str.encode)


def aggregate_duplicates(entries) -> dict:
    groups = defaultdict(list)
    for text, doc_id, count in entries:
        groups[text] += [doc_id] * count
    return {
        text: (min(set(doc_ids) - {None}, default=None), len(doc_ids))
        for text, doc_ids in groups.items()
    }


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    strategies.lists(
        strategies.tuples(
            STRINGS,
            strategies.none() | strategies.integers(),
            strategies.integers(1, 3),
        )
    ),
    strategies.integers(0, 30),
)
@example([(b"aa", 1, 1), (b"aab", 1, 1), (b"b", 1, 1)], 1)
def test_trie_retains_only_complete_groups_and_spills_the_rest(entries, max_nodes):
    trie, spilled = RadixTrie(), []
    for entry in entries:
        spilled += (
            trie.spill(max_nodes * NODE_BYTES) if trie.insert(*entry) else [entry]
        )
    retained = list(trie.entries())
    assert aggregate_duplicates(retained + spilled) == aggregate_duplicates(entries)
    assert (
        len(retained) == len(aggregate_duplicates(retained))
        and not aggregate_duplicates(retained).keys()
        & aggregate_duplicates(spilled).keys()
    )
    assert min(len(entries), 1) <= len(retained) <= max(max_nodes, 1)


@pytest.mark.parametrize(
    ("keep", "trie_bytes"), [("smallest", TRIE_BYTES), ("largest", 2_000)]
)
def test_duplicate_groups_match_reference_with_and_without_spilling(
    spark, keep, trie_bytes
):
    ids_by_text = defaultdict(list)
    select_id = {"smallest": min, "largest": max}[keep]
    for doc_id, text in ROWS:
        ids_by_text[(text or "").encode()].append(doc_id)
    expected = [
        (
            doc_id,
            canonical_id,
            len(ids),
            doc_id == canonical_id,
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for canonical_id in [select_id(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]
    assert collect_tuples(
        find_exact_duplicate_groups(create_documents_df(spark, ROWS), keep, trie_bytes),
        "*",
    ) == sort_rows(expected)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, ROWS)
    first_row_by_text = {
        row[1] or "": row
        for row in sorted(ROWS, key=lambda row: nulls_last(row[0]), reverse=True)
    }
    deduped_df = drop_exact_duplicates(docs_df)
    assert (
        collect_tuples(deduped_df, "doc_id", "text")
        == sort_rows(first_row_by_text.values())
        and deduped_df.columns == docs_df.columns
    )


def test_empty_input_produces_no_groups(spark):
    assert find_exact_duplicate_groups(create_documents_df(spark, [])).collect() == []

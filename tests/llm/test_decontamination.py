import random
import re

import pytest

from shelfcast.llm.decontamination import (
    LeakSearchConfig,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.building import create_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_word_edits,
    sort_rows,
    generate_text,
    collect_tuples,
)

ITEMS = [
    (size, generate_text(("item", size), size))
    for size in (5, 6, 9, 14, 20, 21, 37, 70, 300)
]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "solo"),
    (None, generate_text("unnamed item", 12)),
    ITEMS[3],
    (4, ITEMS[3][1]),
]


def get_shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def compute_expected_leaks(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_shingles = [
        (item_id, get_shingles(text))
        for item_id, text in set(items)
        if get_shingles(text)
    ]
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    containments = (
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    )
    return sort_rows(leak for leak in containments if leak[2] >= 0.8)


def generate_contaminated_rows() -> list[tuple]:
    rng, texts = random.Random(2), []
    for size, item in [*ITEMS, EDGE_CASE_ITEMS[3]]:
        words = item.split()
        half = len(words) // 2
        split_passage = " ".join(
            [*words[: half + 4], generate_text("gap", 900), *words[half:]]
        )
        prefixes = [
            " ".join(words[: 4 + round((len(words) - 4) * fraction)])
            for fraction in (0.5, 0.7, 0.8, 0.9)
        ]
        for passage in (
            item,
            item.upper().replace(" ", ",\n"),
            apply_word_edits(item, size),
            split_passage,
            *prefixes,
        ):
            texts.append(
                f"{generate_text(len(texts), rng.randrange(400))} {passage} {generate_text(passage, rng.randrange(90))}"
            )
    return [
        *enumerate(texts),
        (8000, f"{LONG_TEXT} {ITEMS[0][1]}"),
        (None, ITEMS[1][1]),
        *[(8001, ITEMS[2][1])] * 2,
    ]


ROWS = [*generate_contaminated_rows(), *EDGE_CASE_ROWS]


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string, key string", items)


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=2_000)]
)
def test_find_leaks_matches_brute_force(spark, search):
    leaks_df = find_leaks(
        create_documents_df(spark, ROWS),
        create_benchmark_df(spark, ITEMS + EDGE_CASE_ITEMS),
        search,
    )
    expected = compute_expected_leaks(ROWS, ITEMS + EDGE_CASE_ITEMS)
    assert collect_tuples(leaks_df, "key.doc_id", "item_id", "containment") == expected
    assert (8000, 5, 1.0) in expected and any(
        containment == 0.8 for *_, containment in expected
    )


def test_reports_all_rows_and_drops_only_contaminated_rows(spark):
    docs_df = create_documents_df(spark, ROWS)
    benchmark_df = create_benchmark_df(spark, ITEMS)
    labeled_rows = [(row, bool(compute_expected_leaks([row], ITEMS))) for row in ROWS]
    report_df = build_contamination_report(docs_df, benchmark_df)
    assert collect_tuples(report_df, "doc_id", "contaminated") == sort_rows(
        (row[0], is_contaminated) for row, is_contaminated in labeled_rows
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_tuples(clean_df, "doc_id", "text") == sort_rows(
        row for row, is_contaminated in labeled_rows if not is_contaminated
    )
    assert clean_df.columns == docs_df.columns


def test_empty_inputs_produce_no_leaks(spark):
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        build_contamination_report(
            create_documents_df(spark, []), create_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )

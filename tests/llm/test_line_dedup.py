import random
from functools import cache

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm.line_dedup import dedup_lines, drop_duplicate_lines
from shelfcast.llm.line_groups import LineSimilarityConfig
from shelfcast.llm.line_simhash import (
    is_edit_similar,
    count_unmatched_segments,
    normalized_words,
    simhash,
    word_hashes,
)
from tests.building import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_word_edits,
    brute_force_connected_components,
    sort_rows,
    nulls_last,
    generate_text,
    collect_tuples,
)


def normalize_line(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


@cache
def fingerprint(form: str) -> int:
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in set(form.split())],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(63)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def is_similar(text: str, other: str) -> bool:
    other_chars = np.array(list(other))
    offsets = np.arange(len(other) + 1)
    distances = offsets
    for char in text:
        distances = np.minimum(
            distances + 1,
            np.append(distances[0] + 1, distances[:-1] + (other_chars != char)),
        )
        distances = np.minimum.accumulate(distances - offsets) + offsets
    return 5 * distances[-1] <= max(len(text), len(other))


def linked(form: str, other: str) -> bool:
    """Compare by edit similarity only. The length difference is a lower bound on the distance and prunes most pairs."""
    return 5 * abs(len(form) - len(other)) <= max(len(form), len(other)) and is_similar(
        form, other
    )


def compute_expected_dedup(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(set(rows), key=lambda row: nulls_last(row[0]))
    normalized_lines = {
        normalize_line(line)
        for _, text in sorted_rows
        for line in (text or "").split("\n")
    } - {""}
    groups = brute_force_connected_components(normalized_lines, linked)
    seen = set()
    results = {}
    for doc_id, text in sorted_rows:
        retained_lines, removed_indices = [], []
        for i, line in enumerate((text or "").split("\n")):
            (
                removed_indices.append(i)
                if normalize_line(line) in seen
                else retained_lines.append(line)
            )
            seen |= groups.get(normalize_line(line), set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            removed_indices,
        )
    return [results[row] for row in rows]


def generate_corpus() -> list[tuple]:
    """Generate documents with near-duplicate line clusters, reordered lines sharing a fingerprint, and boilerplate variants."""
    rng, lines = (
        random.Random(8),
        ["Share this page!", "  SHARE   this page\r", "share, this; page", "", "---"]
        * 6,
    )
    for cluster_id, size in enumerate((40, 8, 3, 2, 2)):
        lines += [
            apply_word_edits(generate_text(cluster_id, 50), (cluster_id, i), i % 3)
            for i in range(size)
        ]
    words = generate_text("rotated", 30).split()
    lines += [
        " ".join(words[shift:] + words[:shift]) for shift in (0, 2, 4, 6, 8, 18, 20)
    ]
    lines += [generate_text(("unique", i), rng.randint(1, 30)) for i in range(60)]
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::25])) for doc_id in range(25)]


def test_dedup_matches_brute_force_including_edge_cases(spark):
    rows = [*generate_corpus(), *EDGE_CASE_ROWS, *[(9100, "again\nagain\n")] * 2]
    deduped_df = dedup_lines(
        create_documents_df(spark, rows), LineSimilarityConfig(tile_rows=4)
    )
    expected = compute_expected_dedup(rows)
    assert collect_tuples(deduped_df, "doc_id", "text", "removed_lines") == sort_rows(
        expected
    )
    before, after = (
        {normalize_line(line) for row in dataset for line in (row[1] or "").split("\n")}
        for dataset in (rows, expected)
    )
    assert len(before - after) > 10


def add_typos(text: str, n_edits: int) -> str:
    """Simulate typos with random character substitutions, deletions and insertions."""
    rng, chars = random.Random(text), list(text)
    for position in rng.sample(range(len(chars)), n_edits):
        chars[position] = rng.choice(["x", "", chars[position] + "菜"])
    return "".join(chars)


def test_removes_similar_lines_regardless_of_fingerprint_distance(spark):
    rng, pairs = random.Random(4), []
    for n_words in range(5, 125, 5):
        reword_base, truncate_base, typo_base = (
            generate_text((kind, n_words), n_words)
            for kind in ("reworded", "cut", "typed")
        )
        pairs += [
            (reword_base, apply_word_edits(reword_base, n_words, n_words // 5)),
            (truncate_base, truncate_base[len(truncate_base) // 5 :]),
        ]
        pairs.append((typo_base, add_typos(typo_base, len(typo_base) // 12)))
    for length in range(5, 20):
        word = "".join(rng.choices("abcdefghijklmnopqrstuvwéü𠀀", k=length))
        pairs.append((word, add_typos(word, length // 5)))
    normalized_pairs = [
        (normalize_line(line), normalize_line(other)) for line, other in pairs
    ]
    expected = [
        (doc_id, [1] if is_similar(*pair) else [])
        for doc_id, pair in enumerate(normalized_pairs)
    ]
    deduped_df = dedup_lines(
        create_documents_df(
            spark, [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
        )
    )
    assert collect_tuples(deduped_df, "doc_id", "removed_lines") == sort_rows(expected)
    assert (
        sum(
            is_similar(*pair)
            and (fingerprint(pair[0]) ^ fingerprint(pair[1])).bit_count() > 10
            for pair in normalized_pairs
        )
        > 40
    )


def test_similarity_threshold_is_exact_at_every_line_length(spark):
    rng, rows = random.Random(6), []
    for length in range(5, 210):
        for extra_edits in (0, 1):
            line = "".join(rng.choices("abcdefghijklmnopqrstuvwéü𠀀", k=length))
            rows.append(
                (
                    2 * length + extra_edits,
                    f"{line}\n{line[length // 5 + extra_edits :]}",
                )
            )
    expected = [(doc_id, [] if doc_id % 2 else [1]) for doc_id, _ in rows]
    assert collect_tuples(
        dedup_lines(create_documents_df(spark, rows)), "doc_id", "removed_lines"
    ) == sort_rows(expected)


def test_preserves_columns_and_drops_only_fully_duplicated_documents(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a b\nc"),
            (2, "C\n\nA, b"),
            (3, "c\n\nd"),
            (4, None),
            (5, "\n"),
            (None, "d\ne"),
        ],
    )
    deduped_df = drop_duplicate_lines(docs_df)
    expected = [(1, "a b\nc"), (3, "\nd"), (4, None), (5, "\n"), (None, "e")]
    assert collect_tuples(deduped_df, "doc_id", "text", "lines") == [
        (*row, "lines") for row in expected
    ]
    assert deduped_df.columns == docs_df.columns


def test_empty_input_produces_empty_output(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []


def test_simhash_matches_reference_for_every_counter_width(spark):
    lines = [
        " ".join(f"w{i}" for i in range(size))
        for size in (1, 2, 3, 126, 127, 128, 511, 512, 3000)
    ]
    hashed_df = create_df(spark, "line string", zip(lines)).withColumn(
        "hashes", word_hashes(normalized_words(F.col("line")))
    )
    fingerprints_df = hashed_df.select("line", simhash(F.col("hashes")))
    assert dict(fingerprints_df.collect()) == {
        line: fingerprint(line) for line in lines
    }


def test_edit_similarity_fast_paths_match_reference(spark):
    rng, pairs = random.Random(3), []
    for seed in range(300):
        words = generate_text(seed, rng.randint(2, 12)).split()
        position = rng.randrange(len(words))
        edited_words = [
            *words[:position],
            *generate_text(-seed, rng.randint(0, 2)).split(),
            *words[position + rng.randint(0, 1) :],
        ]
        pairs.append(
            (
                " ".join(words),
                apply_word_edits(" ".join(edited_words), seed, rng.randint(0, 1)),
            )
        )
    result_df = create_df(spark, "a string, b string", pairs).withColumn(
        "close", is_edit_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert collect_tuples(result_df, "*") == sort_rows(
        (*pair, bool(is_similar(*pair))) for pair in pairs
    )


def test_segment_filter_prunes_unrelated_lines_without_computing_edit_distance(spark):
    pairs = [
        (generate_text(("one", size), size), generate_text(("other", size), size))
        for size in range(20, 120)
    ]
    unmatched_counts_df = create_df(spark, "a string, b string", pairs).withColumn(
        "lost", count_unmatched_segments(F.col("a"), F.col("b"), 0.8)
    )
    assert (
        unmatched_counts_df.filter("5 * lost > greatest(length(a), length(b))").count()
        >= 95
    )


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.9, 1.0])
def test_segment_filter_has_no_false_negatives(spark, similarity):
    rng, pairs = random.Random(7), []
    for length in (*range(1, 60), *range(60, 400, 7)):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwéü𠀀", k=length))
        for n_edits in {
            0,
            length // 10,
            length // 5,
            length // 5 + 1,
            length // 4,
            length // 2,
        }:
            shifted = [
                line[n_edits:] + "y" * n_edits,
                "y" * n_edits + line,
                line + "y" * n_edits,
            ]
            for other in (*shifted, add_typos(line, n_edits) or "x"):
                pairs += [(line, other), (other, line)]
    result_df = create_df(spark, "a string, b string", pairs).select(
        is_edit_similar(F.col("a"), F.col("b"), similarity).alias("found"),
        F.expr(
            f"levenshtein(a, b) <= (1 - {similarity}) * greatest(length(a), length(b))"
        ).alias("expected"),
    )
    assert set(result_df.collect()) == {(True, True), (False, False)}


@pytest.mark.parametrize("n_fingerprints", [10, 10**6, 10**9, 10**12])
def test_close_fingerprints_share_a_mask_at_every_corpus_size(n_fingerprints):
    rng = random.Random(5)
    masks = LineSimilarityConfig().masks(n_fingerprints)
    differences = (
        sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(3000)
    )
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )

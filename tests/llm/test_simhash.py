import random
import re

import numpy as np
import pytest
import xxhash

from shelfcast.llm.covering import (
    COVERING_RADIUS,
    Covering,
    find_hamming_edges,
    find_nearest_anchors,
    compute_syndromes,
)
from shelfcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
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

ORIGINAL = generate_text("original", 900)
ROWS = [
    *EDGE_CASE_ROWS,
    *((i, apply_word_edits(ORIGINAL, i, i % 4)) for i in range(60)),
    *((100 + i, generate_text(i, i)) for i in range(12)),
    (200, "Two\tWORDS"),
    (201, " two words\n"),
    (202, "É a b"),
    (203, "é a b"),
]


def compute_expected_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def within_hamming_distance(max_distance: int):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        (doc_id, compute_expected_fingerprint(text)) for doc_id, text in rows
    ]
    groups = brute_force_connected_components(
        {fingerprint for _, fingerprint in fingerprints}, within_hamming_distance(2)
    )
    members = {
        fingerprint: [doc_id for doc_id, other in fingerprints if other in group]
        for fingerprint, group in groups.items()
    }
    return [
        (
            doc_id,
            fingerprint,
            min(members[fingerprint], key=nulls_last),
            len(members[fingerprint]),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_groups_match_brute_force_including_edge_cases(spark):
    actual = find_near_duplicate_groups(create_documents_df(spark, ROWS)).collect()
    expected = compute_expected_groups(ROWS)
    assert sort_rows(
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual
    ) == sort_rows(expected)
    assert (
        len(
            {fingerprint for _, fingerprint, component, _ in expected if component == 0}
        )
        > 5
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component, _ in compute_expected_groups(ROWS)
        if doc_id == component
    }
    actual = [
        (doc_id, compute_expected_fingerprint(text))
        for doc_id, text in collect_tuples(deduped_df, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert deduped_df.columns == docs_df.columns and deduped_df.first()["key"] == "key"


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_fingerprint_maps_to_every_anchor_within_radius_plus_threshold():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 50, np.uint64)
    nearest_anchors = find_nearest_anchors(fingerprints)
    assert (
        not compute_syndromes(nearest_anchors).any()
        and np.bitwise_count(fingerprints ^ nearest_anchors).max() == COVERING_RADIUS
    )

    bit_flips = np.array([0, *(1 << bit for bit in range(64))], np.uint64)
    hamming_ball = np.unique(bit_flips[:, None, None] ^ bit_flips[:, None] ^ bit_flips)
    covering = Covering(threshold=2, district_bits=10)
    fingerprint_indices, buckets, counts = covering.districts(fingerprints)
    assignment_indices, anchors = covering.anchors(
        fingerprints[fingerprint_indices], buckets
    )
    assert len(anchors) == counts.sum()
    for i, fingerprint in enumerate(fingerprints):
        assert sorted(anchors[fingerprint_indices[assignment_indices] == i]) == sorted(
            (fingerprint ^ hamming_ball)[
                compute_syndromes(fingerprint ^ hamming_ball) == 0
            ]
        )


@pytest.mark.parametrize(
    ("threshold", "visits_per_ward"), [(1, 10**6), (2, 2_000), (3, 10**6)]
)
def test_edges_preserve_components_and_stay_sparse_when_skewed_buckets_are_split(
    spark, threshold, visits_per_ward
):
    rng, fingerprints = random.Random(threshold), set()
    for size in (250, 20, 20, 1):
        center = rng.getrandbits(64)
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(size)
        }
    signed = [fingerprint - 2**63 for fingerprint in fingerprints]
    edges = collect_tuples(
        find_hamming_edges(
            create_df(spark, "fingerprint bigint", zip(signed)),
            threshold,
            visits_per_ward,
        ),
        "a",
        "b",
    )
    symmetric_edges = {*edges, *(edge[::-1] for edge in edges)}
    assert len(edges) < 5 * len(fingerprints)
    expected = brute_force_connected_components(
        signed, within_hamming_distance(threshold)
    )
    assert (
        brute_force_connected_components(signed, lambda *pair: pair in symmetric_edges)
        == expected
    )

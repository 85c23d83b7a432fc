import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.linear_grouping import (
    plan_packing,
    round_up_in_groups,
    tightest_plan,
)
from shelfcast.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tests.building import collect_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    library_ids,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a " * 255),
    (2, "a " * 256),
    (3, "It's 12<|endoftext|>e\N{COMBINING ACUTE ACCENT}!\x85x"),
]
ROWS += [(10 + i, generate_text(i, i)) for i in range(120)]


def count_sequences(pieces: list[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences, asserting that their (sequence, offset, length) pieces are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(lengths: list[int], capacity: int, **options) -> int:
    placements = sorted(
        (
            rule.first_piece + rank,
            rule.first_sequence + sequence_index,
            rule.offset + slot * rule.length,
            rule.length,
        )
        for rule in (plan_packing if options else tightest_plan)(
            Counter(lengths), capacity, **options
        )
        for rank in range(rule.count)
        for sequence_index, slot in [divmod(rank, rule.per_sequence)]
    )
    assert [(piece[0], piece[-1]) for piece in placements] == list(
        enumerate(sorted(lengths, reverse=True))
    )
    return count_sequences([piece[1:] for piece in placements], capacity)


@settings(deadline=None, derandomize=True)
@given(
    strategies.lists(strategies.integers(1, 60), max_size=200),
    strategies.integers(1, 12),
    strategies.floats(0.05, 0.6),
)
def test_plan_places_each_piece_once_without_gaps_or_overflow(
    lengths, size_groups, large_share
):
    assert count_planned_sequences(
        lengths, 60, large_share=large_share, size_groups=size_groups
    ) <= len(lengths)


def test_lengths_are_rounded_up_within_groups_of_equal_cardinality():
    groups = round_up_in_groups({90: 1, 80: 3, 70: 1, 60: 3}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 2)],
    }


def test_plan_is_optimal_when_best_fit_is_suboptimal():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert count_planned_sequences(lengths, 100, large_share=1) == 1100
    assert count_planned_sequences(lengths, 100) == 900


def test_padding_and_plan_size_are_bounded_for_realistic_lengths():
    rng = random.Random(6)
    lengths = [min(int(rng.lognormvariate(6.4, 1)) + 1, 4096) for _ in range(60_000)]
    assert count_planned_sequences(lengths, 4096) <= 1.001 * sum(lengths) / 4096
    assert (
        len(
            tightest_plan(
                {length: 10**7 * count for length, count in Counter(lengths).items()},
                4096,
            )
        )
        < 30_000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        tightest_plan({11: 1}, 10)


def test_unpacked_sequences_match_reference_tokens_for_every_row(spark):
    pieces_df = tokenize_into_pieces(create_documents_df(spark, ROWS), 256).withColumns(
        {name: F.lit(0) for name in ("rank", "rule", "row")}
    )
    packed_df = pack_pieces(pieces_df, 256)
    packed_rows = records(packed_df)
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id")
    expected = [
        (doc_id, start // 256, start, ids[start : start + 256])
        for doc_id, ids in ((doc_id, [*library_ids(text), 1]) for doc_id, text in ROWS)
        for start in range(0, len(ids), 256)
    ]
    unpacked = []
    for row in packed_rows:
        ids = sequences[row["sequence_id"]]["ids"][
            row["offset"] : row["offset"] + row["length"]
        ]
        assert row["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        unpacked.append((row["doc_id"], row["piece"], row["start"], ids))
    assert sort_rows(unpacked) == sort_rows(expected)
    n_sequences = count_sequences(
        [(row["sequence_id"], row["offset"], row["length"]) for row in packed_rows], 256
    )
    assert n_sequences <= math.ceil(sum(row["length"] for row in packed_rows) / 256) + 3


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, []), with_ids=False)
        ).collect()
        == []
    )


def test_byte_level_tokenizer_round_trips_text_despite_truncation_config(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.enable_truncation(8)
    tokenizer.save(path := str(tmp_path / "vocabulary.json"))
    pieces = records(
        tokenize_into_pieces(
            create_documents_df(spark, EDGE_CASE_ROWS), 10**6, path, end_id=50256
        )
    )
    decoded = [
        (piece["doc_id"], tokenizer.decode(piece["ids"], skip_special_tokens=False))
        for piece in pieces
    ]
    assert sort_rows(decoded) == sort_rows(
        (doc_id, f"{text or ''}<|endoftext|>") for doc_id, text in EDGE_CASE_ROWS
    )

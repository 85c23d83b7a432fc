import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    nulls_last,
    generate_text,
    collect_tuples,
)

UNIFORM_ROWS = [(i, generate_text(i % 350, 1 + i % 350 * 7 % 90)) for i in range(400)]
SKEWED_ROWS = [
    *UNIFORM_ROWS,
    *((1000 + i, generate_text("hot", 40)) for i in range(200)),
]


def compute_min_capacity(
    sizes: list[int], n_shards: int, lone_groups_count: bool = False
) -> int:
    """Compute the minimum shard capacity by dynamic programming over all contiguous partitions."""
    prefix_sums = np.cumsum([0, *sizes])
    loads = np.where(
        prefix_sums[:, None] <= prefix_sums, prefix_sums - prefix_sums[:, None], np.inf
    )
    if not lone_groups_count:
        np.fill_diagonal(loads[:, 1:], 0)
    min_capacities = loads[0]
    for _ in range(n_shards - 1):
        min_capacities = np.maximum(min_capacities[:, None], loads).min(axis=0)
    return min_capacities[-1]


def compute_expected_manifest(rows: list[tuple], n_shards: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    encoded.sort(key=lambda row: (hashlib.sha256(row[1]).digest(), nulls_last(row[0])))
    sizes = {
        text: count * (len(text) + 1)
        for text, count in Counter(text for _, text in encoded).items()
    }
    capacity = compute_min_capacity(list(sizes.values()), n_shards)
    shard_by_text = {}
    shard = 0
    load = 0
    for text, size in sizes.items():
        shard, load = (
            (shard + 1, size)
            if load and load + size > capacity
            else (shard, load + size)
        )
        shard_by_text[text] = shard
    loads = np.bincount(list(shard_by_text.values()), list(sizes.values()), minlength=1)
    assert loads.max() == compute_min_capacity(
        list(sizes.values()), n_shards, lone_groups_count=True
    )
    slots, manifest = Counter(), []
    for doc_id, text in encoded:
        manifest.append(
            (
                doc_id,
                len(text) + 1,
                zlib.crc32(text),
                shard_by_text[text],
                slots[shard_by_text[text]],
            )
        )
        slots[shard_by_text[text]] += 1
    return sort_rows(manifest)


@pytest.mark.parametrize(
    ("rows", "n_shards", "probes"),
    [
        (UNIFORM_ROWS, 16, 256),
        (UNIFORM_ROWS, 5, 4),
        (SKEWED_ROWS, 7, 8),
        (EDGE_CASE_ROWS, 16, 256),
        (UNIFORM_ROWS[:3], 1, 2),
        ([], 4, 2),
    ],
    ids=["even", "few probes", "hot group", "odd rows", "one shard", "empty"],
)
def test_assigns_shards_greedily_at_minimum_capacity(spark, rows, n_shards, probes):
    manifest_df = assign_shards(
        create_documents_df(spark, rows), n_shards, probes_per_cut=probes
    )
    assert collect_tuples(
        manifest_df, "doc_id", "size", "text_crc32", "shard", "slot"
    ) == compute_expected_manifest(rows, n_shards)


def test_hot_key_is_isolated_in_its_own_shard():
    loads = Counter()
    for _, size, _, shard, _ in compute_expected_manifest(SKEWED_ROWS, 7):
        loads[shard] += size
    *other_loads, hot_load = sorted(loads.values())
    assert len(other_loads) == 6 and hot_load == 200 * (
        len(generate_text("hot", 40).encode()) + 1
    ) > 2 * max(other_loads)


def test_written_shards_contain_all_rows_and_colocate_custom_groups(spark, tmp_path):
    rows = [*UNIFORM_ROWS, UNIFORM_ROWS[0], (None, "no id")]
    docs_df = create_documents_df(spark, rows)
    write_shards(
        docs_df,
        assign_shards(docs_df, 4, group=F.col("doc_id") % 23),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_tuples(written_df, "doc_id", "text") == sort_rows(rows)
    assert written_df.select(F.col("doc_id") % 23, "shard").distinct().count() == 24
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import quantiles
from shelfcast.operators.ordering import with_distributed_row_number, with_rank
from shelfcast.storage.scratch import MAX_SUMMARY_ROWS
from tests.building import collect_by_key, create_df

LEVELS = {
    "lowest": 0,
    "p2_5": 0.025,
    "third": 1 / 3,
    "median": 0.5,
    "p99": 0.99,
    "highest": 1,
}


@pytest.fixture(params=["single pass", "two passes", "many passes"])
def passes(request, monkeypatch):
    """Patch thresholds so small tables also exercise the multi-pass code paths used for large tables."""
    if request.param != "single pass":
        monkeypatch.setattr(quantiles, "SINGLE_PASS_BYTES", -1)
    if request.param == "many passes":
        monkeypatch.setattr(quantiles, "SUBCELLS", 8)


def test_quantiles_match_numpy_on_edge_case_distributions(spark, passes):
    rng = random.Random(1)
    groups = {
        "single": [4.2],
        "constant": [7.0] * 50,
        "mostly zero": [0.0] * 300
        + [-0.0] * 50
        + [rng.gauss(0, 1) for _ in range(200)],
        "one cell": [1 + rng.random() * 1e-9 for _ in range(900)],
        "neighbours": [0.3, 0.1 + 0.2] * 40,
        "huge span": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-4, 300) for _ in range(500)
        ],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in (*values, None, float("nan"))
    ]
    values = create_df(spark, "name string, value double", [*rows, ("empty", None)])
    actual = collect_by_key(
        quantiles.exact_quantiles(values, F.col("value"), LEVELS, ["name"]), "name"
    )
    assert actual.keys() == groups.keys()
    for name, group in groups.items():
        assert actual[name]["n"] == len(group)
        expected = np.quantile(group, list(LEVELS.values()))
        assert [actual[name][level] for level in LEVELS] == pytest.approx(
            expected, rel=1e-13, abs=0
        )


def test_frequency_weights_are_equivalent_to_repeated_rows(spark, passes):
    rows = [(1 + value / 1e4, value % 7 + 1) for value in range(200)]
    values = create_df(spark, "value double, times bigint", rows)
    actual = quantiles.exact_quantiles(
        values, F.col("value"), LEVELS, frequency=F.col("times")
    ).first()
    assert actual[1:] == pytest.approx(
        np.quantile(np.repeat(*zip(*rows)), list(LEVELS.values())), 1e-13
    )


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(3000)
        .selectExpr("id", "if(id < 2900, 'large', 'small') AS name")
        .repartition(5)
    )
    numbered_df = with_distributed_row_number(
        df, [F.desc("id")], "position", by=["name"]
    )
    assert (
        numbered_df.filter("position = if(name = 'large', 2900, 3000) - id").count()
        == 3000
    )


@pytest.mark.parametrize("size", [7, MAX_SUMMARY_ROWS + 7])
def test_ranks_all_rows_regardless_of_input_size(spark, size):
    ranked_df = with_rank(spark.range(size), [F.desc("id")], "place")
    assert ranked_df.dtypes == [("id", "bigint"), ("place", "int")]
    assert ranked_df.filter(F.col("place") == size - F.col("id")).count() == size

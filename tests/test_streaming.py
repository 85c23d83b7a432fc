"""Streaming results must match the batch query regardless of arrival order, batch boundaries or restarts."""

import itertools
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError

from shelfcast.cli import main
from shelfcast.errors import ShelfcastError
from shelfcast.plans.statements import build_statement
from shelfcast.sources.tables import read_table
from shelfcast.storage import scratch
from shelfcast.storage.location import generate_unique_name
from shelfcast.streaming.demand import CsvDemandStore, DemandStore
from shelfcast.streaming.features import ForwardFeatureStore
from tests.building import collect_by_key, day, item_master, records, make_sale, table
from tests.comparing import assert_same_rows, run_sql
from tests.running import run_stream_with_crash


def test_streaming_demand_and_forward_features_match_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = ForwardFeatureStore(spark, str(tmp_path / "store"))
    run_stream_with_crash(
        spark, store, "till_records", awkward_dir, tmp_path / "landing", monkeypatch
    )
    item_days_df = store.item_days(read_table(spark, awkward_dir, "item_master"))
    assert_same_rows(
        records(item_days_df), run_sql(build_statement("item_day_demand"), awkward_dir)
    )
    expected_sql = f"SELECT * EXCLUDE (category_index) FROM ({build_statement('forward_features')})"
    assert_same_rows(records(store.features()), run_sql(expected_sql, awkward_dir))


def test_streaming_csv_ingestion_matches_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = CsvDemandStore(spark, str(tmp_path / "store"))
    run_stream_with_crash(
        spark, store, "csv_drops", awkward_dir, tmp_path / "landing", monkeypatch
    )
    item_days_df = store.item_days(read_table(spark, awkward_dir, "item_master"))
    assert_same_rows(
        records(item_days_df),
        run_sql(build_statement("stream_csv_intake"), awkward_dir),
    )
    (counts,) = run_sql(
        f"{build_statement('ingest_source_files')} WHERE source_name = 'transactions'",
        awkward_dir,
    )
    assert (
        store.held_back().select("file_id").distinct().count()
        == counts["files_received"] - counts["files_loaded"]
    )


def test_apply_batch_is_idempotent(spark, tmp_path):
    store = DemandStore(spark, str(tmp_path))
    january_sale = make_sale(date="2022-01-03")
    february_sale = make_sale(date="2022-02-03")
    store.apply(table(spark, "till_records", [january_sale, february_sale]), 1)

    late_df = table(
        spark,
        "till_records",
        [february_sale, make_sale(kg=-3.0, date="2022-01-03", kind="return")],
    )
    for batch_id in (3, 3, 1):
        store.apply(late_df, batch_id)
    store.apply(table(spark, "till_records", []), 4)

    days_df = store.item_days(item_master(spark), with_batches=True).orderBy("date")
    assert days_df.select("daily_demand_kg", "first_batch", "last_batch").collect() == [
        (-2.0, 1, 3),
        (1.0, 1, 1),
    ]
    with pytest.raises(ShelfcastError, match="cannot follow"):
        store.apply(late_df, 2)


def measure_max_shuffle_rows(spark, action) -> int:
    """Run `action` and return the maximum number of shuffle records written by any single stage."""
    sc = spark.sparkContext
    job_group = generate_unique_name("measured")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    shuffle_row_counts = []
    for stage in stages:
        # Spark may already have evicted a skipped stage from the status store.
        with suppress(Py4JJavaError):
            shuffle_row_counts.append(
                status_store.lastStageAttempt(stage).shuffleWriteRecords()
            )
    return max(shuffle_row_counts)


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_shuffled"), [(2**24, 45), (-1, 3 * 50 * 4)]
)
def test_incremental_batch_has_bounded_shuffle_and_is_append_only(
    spark, settings, monkeypatch, tmp_path, broadcast_bytes, most_shuffled
):
    history = [
        make_sale(item, 1.0, str(day(offset)), f"09:00:0{second}.000")
        for item, offset, second in itertools.product(range(50), range(150), range(4))
    ]
    store = ForwardFeatureStore(spark, str(tmp_path))
    store.apply(table(spark, "till_records", history), 0)

    def list_files_by_table() -> dict[str, set[str]]:
        return {
            name: set(store.tables().read(name).inputFiles()) for name in store.layouts
        }

    files_before = list_files_by_table()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    late_sale = make_sale(1, 5.0, str(day(28)))
    duplicate_sale = history[-1]
    new_sale = make_sale(2, 7.0, str(day(150)))
    batch_df = table(spark, "till_records", [late_sale, duplicate_sale, new_sale])
    assert (
        measure_max_shuffle_rows(spark, lambda: store.apply(batch_df, 1))
        <= most_shuffled
    )

    for name, paths in list_files_by_table().items():
        assert (
            paths > files_before[name]
            and spark.read.parquet(*(paths - files_before[name])).count() == 2
        )
    features = collect_by_key(store.features(), "item_code")
    assert features["1"]["item_expanding_mean_demand"] == pytest.approx(
        (150 * 4 + 5) / 150
    )
    assert (
        features["2"]["lag_1"],
        features["2"]["n_history_rows"],
        features["49"]["lag_1"],
    ) == (7.0, 151, 4.0)


def test_compaction_preserves_results_and_dedup_state_and_lists_superseded_dirs(
    spark, tmp_path, capsys
):
    store = ForwardFeatureStore(spark, str(tmp_path))
    for batch_id, sales in enumerate(
        [[make_sale(), make_sale(date="2021-01-04")], [make_sale(kg=2.0)]]
    ):
        store.apply(table(spark, "till_records", sales), batch_id)
    assert (
        main(["compact-stream", str(tmp_path)]) == 0
        and store.tables().superseded() == []
    )

    concurrent_writer = store.tables()
    store.update(
        concurrent_writer, table(spark, "till_records", [make_sale(kg=4.0)]), 2
    )
    store.compact(max_folders=1)
    assert len(store.tables().read("transactions").inputFiles()) == 2
    concurrent_writer.commit(2)

    assert main(["superseded", str(tmp_path)]) == 0
    superseded = capsys.readouterr().out.splitlines()
    active_files = [
        file
        for name in store.layouts
        for file in store.tables().read(name).inputFiles()
    ]
    assert len(superseded) == 6 and not any(
        f"{folder}/" in file for folder in superseded for file in active_files
    )
    store.apply(table(spark, "till_records", [make_sale(), make_sale(kg=4.0)]), 3)
    assert store.item_days(item_master(spark)).orderBy("date").select(
        "daily_demand_kg"
    ).collect() == [(1.0,), (7.0,)]
    assert store.tables().read("items").first().total_kg == 8.0
    assert store.tables().applied_batches() == [0, 1, 2, 3]


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    store = DemandStore(spark, str(tmp_path))
    first_writer = store.tables()
    second_writer = store.tables()
    first_writer.commit(1)
    with pytest.raises(FileExistsError):
        second_writer.commit(2)

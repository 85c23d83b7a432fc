"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from shelfcast.operators import cleaning, features
from shelfcast.operators.demand import ITEM_DAY_KEY
from shelfcast.plans import demand, intake
from shelfcast.storage import scratch
from shelfcast.streaming.demand import DemandStore


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_skewed_sales(spark) -> DataFrame:
    return spark.range(60_000, numPartitions=8).selectExpr(
        "'2022-01-03' AS sale_date",
        "CAST(id AS string) AS sale_time",
        "if(id % 2 = 0, 1, id) AS item_code",
        "1D AS quantity_kg",
        "4D AS unit_price",
        "'sale' AS sale_or_return",
        "'No' AS discount_flag",
    )


def create_uniform_sales(spark) -> DataFrame:
    """Create sales distributed evenly over 3,000 item-days across two calendar months."""
    row_id_sql = "CAST(sale_time AS int)"
    date_sql = f"CAST(date_add(DATE '2022-01-17', {row_id_sql} % 30) AS string)"
    return create_skewed_sales(spark).withColumns(
        {"sale_date": F.expr(date_sql), "item_code": F.expr(f"{row_id_sql} DIV 600")}
    )


def test_deduplication_distributes_hot_key_evenly_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        get_max_partition_share(
            cleaning.deduplicate_transactions(create_skewed_sales(spark))
        )
        < 0.15
    )


def test_large_table_deduplication_bounds_partition_size(spark, monkeypatch):
    sales_df = create_skewed_sales(spark).withColumn(
        "unit_price", F.expr("if(item_code % 3 = 0, NULL, 0D)")
    )
    duplicates_df = sales_df.withColumn(
        "unit_price", F.expr("coalesce(-unit_price, double('nan'))")
    )
    monkeypatch.setattr(
        cleaning, "STORED_BYTES_PER_PART", scratch.estimate_input_bytes(sales_df) // 20
    )
    deduped_df = cleaning.deduplicate_transactions(sales_df.union(duplicates_df))
    _, pre_shuffle_plan = get_final_plan(deduped_df).split("Exchange")
    assert (
        "Aggregate" not in pre_shuffle_plan
        and get_max_partition_share(deduped_df) < 0.03
    )
    assert deduped_df.count() == 60_000 and sales_df.exceptAll(deduped_df).isEmpty()


def test_partition_count_is_capped_unless_max_partition_size_is_exceeded(
    spark, monkeypatch
):
    sales_df = scratch.materialize(create_skewed_sales(spark))
    monkeypatch.setattr(
        cleaning,
        "STORED_BYTES_PER_PART",
        scratch.estimate_input_bytes(sales_df) // 1000,
    )
    assert cleaning.deduplicate_transactions(sales_df).rdd.getNumPartitions() == 200
    monkeypatch.setattr(
        cleaning,
        "MAX_STORED_BYTES_PER_PART",
        scratch.estimate_input_bytes(sales_df) // 300,
    )
    assert cleaning.deduplicate_transactions(sales_df).rdd.getNumPartitions() == 300


def test_large_item_master_uses_skew_join_instead_of_broadcast(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1024)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    item_master_df = spark.range(60_000).selectExpr(
        "id AS item_code",
        "'Kale' AS item_name",
        "7L AS category_code",
        "'Leaves' AS category_name",
    )
    plan = get_final_plan(
        cleaning.clean_transactions(create_skewed_sales(spark), item_master_df)
    )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_history_features_share_one_shuffle_and_one_sort(spark, small_dir):
    def count_nodes(operator: str, df: DataFrame) -> int:
        return len(re.findall(rf"\b{operator} ", get_final_plan(df)))

    item_days_df = demand.item_day_demand(spark, small_dir)
    features_df = features.with_history_features(item_days_df)
    assert count_nodes("Exchange", item_days_df) == 2
    assert (
        count_nodes("Exchange", features_df),
        count_nodes("Sort", features_df),
        count_nodes("Window", features_df),
    ) == (3, 1, 1)


def test_scans_prune_unused_columns(spark, small_dir):
    plan = get_final_plan(intake.unmatched_item_codes(spark, small_dir))
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*?)>", plan))
    assert read_schemas == {"sale_date:string,item_code:bigint", "item_code:bigint"}


def test_csv_transactions_load_without_shuffle(spark, small_dir):
    assert "hashpartitioning" not in get_final_plan(
        intake.csv_load_transactions(spark, small_dir)
    )


def test_large_table_deduplication_colocates_rows_by_item_day(spark, monkeypatch):
    sales_df = scratch.materialize(create_uniform_sales(spark))
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        cleaning,
        "STORED_BYTES_PER_PART",
        scratch.estimate_input_bytes(sales_df) // num_partitions,
    )
    deduped_df = cleaning.standardise(cleaning.deduplicate_transactions(sales_df))
    group_sizes = [
        row["count"]
        for row in deduped_df.groupBy(*ITEM_DAY_KEY, F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(group_sizes) == 60_000
        and 3_000 <= len(group_sizes) < 3_000 + num_partitions
    )


def test_large_first_batch_shuffles_once_and_later_duplicates_are_dropped(
    spark, tmp_path, monkeypatch
):
    sales_df = scratch.materialize(create_uniform_sales(spark))
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    store = DemandStore(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def write_and_count_shuffles(writer: DataFrameWriter, path: str) -> None:
        shuffle_counts.append(
            writer._df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        original_write(writer, path)

    monkeypatch.setattr(
        cleaning,
        "STORED_BYTES_PER_PART",
        scratch.estimate_input_bytes(sales_df) // num_partitions,
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_shuffles)
    store.apply(sales_df.filter("item_code > 0"), 1)
    assert shuffle_counts[0] == 1
    assert (
        len(list((tmp_path / "transactions").rglob("part-*.parquet")))
        <= num_partitions + 1
    )
    store.apply(sales_df.filter("item_code < 2"), 2)
    assert store.tables().read("item_days").groupBy(
        "transaction_count"
    ).count().collect() == [(20, 3_000)]


def test_dates_are_parsed_once_per_item_day_after_aggregation(spark, small_dir):
    post_agg_plan, pre_agg_plan = get_final_plan(
        demand.item_day_demand(spark, small_dir)
    ).split("HashAggregate", 1)
    assert post_agg_plan.count("RLIKE") == 1 and "RLIKE" not in pre_agg_plan

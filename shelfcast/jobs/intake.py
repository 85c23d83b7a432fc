"""Raw data ingestion and source profiling jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import profiling
from shelfcast.operators.cleaning import check_quantity_signs, standardise
from shelfcast.session import map_concurrently
from shelfcast.sources.csv_files import UNREADABLE, Delivery
from shelfcast.sources.schemas import CSV_LAYOUTS
from shelfcast.sources.tables import Sources
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle
from shelfcast.storage.scratch import materialize, create_summary_df


def ingest(delivery: Delivery, output_path: str) -> DataFrame:
    """Publish a bundle with one typed table per source and a `held_back` table of quarantined files.

    Input files are not modified. Returns per-source counts of received, rejected, unreadable and loaded files,
    and of records written.
    """
    spark = delivery.files.sparkSession
    load_results = dict(
        zip(CSV_LAYOUTS, map_concurrently(spark, delivery.load, CSV_LAYOUTS))
    )
    tables = {source: result.records for source, result in load_results.items()}
    bundle = Bundle(Location(spark, output_path))
    quarantined_df = bundle.publish(
        {**tables, "held_back": delivery.held_back(load_results.values())}
    )["held_back"]

    table_metadata = bundle.manifest()["tables"]
    record_counts = (
        {"source_name": source, "records_loaded": table_metadata[source]["row_count"]}
        for source in CSV_LAYOUTS
    )
    files_df = delivery.files.join(
        quarantined_df.select("file_id", "reason"), "file_id", "left"
    )
    reason = F.col("reason")
    file_counts_df = files_df.groupBy("source_name").agg(
        F.count("*").alias("files_received"),
        F.count_if(reason != UNREADABLE).alias("files_rejected"),
        F.count_if(reason == UNREADABLE).alias("files_unreadable"),
        F.count_if(reason.isNull()).alias("files_loaded"),
    )
    record_counts_df = create_summary_df(
        spark, record_counts, "source_name string, records_loaded bigint"
    )
    return (
        record_counts_df.join(file_counts_df, "source_name", "left")
        .fillna(0)
        .select(*file_counts_df.columns, "records_loaded")
    )


def profile(sources: Sources, output_path: str) -> dict[str, DataFrame]:
    """Publish a profiling report for the raw sources, with their schemas in the manifest.

    Transactions are scanned twice: once to pre-aggregate them for all report tables, and once to count duplicates.
    """
    aggregated_df = materialize(profiling.condense(sources.till_records))
    tables = {
        "sources": profiling.source_profile(sources, aggregated_df),
        "missing_values": profiling.missing_source_values(
            sources._replace(till_records=aggregated_df)
        ),
        "flag_frequencies": profiling.flag_frequencies(aggregated_df),
        "sign_counts": check_quantity_signs(standardise(aggregated_df)),
        "categories": profiling.listed_categories(sources.item_master),
        "unlisted_items": profiling.unlisted_items(aggregated_df, sources.item_master),
    }
    schemas = {
        table_name: dict(df.dtypes) for table_name, df in sources._asdict().items()
    }
    return Bundle(Location(aggregated_df.sparkSession, output_path)).publish(
        tables, columns=schemas
    )

"""Pin a run to a snapshot of the till records without copying them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import DataQualityError
from shelfcast.sources.schemas import TRANSACTION_COLUMNS


def pin_records(records_df: DataFrame) -> tuple[DataFrame, dict]:
    """Return the records received so far and their fingerprint: latest arrival time, row count and checksum."""
    fingerprint = _compute_fingerprint(records_df)
    return _filter_by_arrival_cutoff(records_df, fingerprint), fingerprint


def get_pinned_records(records_df: DataFrame, fingerprint: dict | None) -> DataFrame:
    """Return the pinned records from a source that may have grown since.

    Raises `DataQualityError` if the fingerprint is missing or the records no longer match it.
    """
    if (
        fingerprint is None
        or _compute_fingerprint(_filter_by_arrival_cutoff(records_df, fingerprint))
        != fingerprint
    ):
        raise DataQualityError(
            "source_changed",
            "the till records are not those that the run began with; start a new run",
        )
    return _filter_by_arrival_cutoff(records_df, fingerprint)


def _arrival_micros(records_df: DataFrame) -> Column:
    """Return the arrival time in epoch microseconds. CSV records have none, so they get 0 and pass any cutoff."""
    received_at = (
        F.col("received_at")
        if "received_at" in records_df.columns
        else F.lit(None).cast("timestamp")
    )
    return F.coalesce(F.unix_micros(received_at), F.lit(0))


def _filter_by_arrival_cutoff(records_df: DataFrame, fingerprint: dict) -> DataFrame:
    return records_df.filter(
        _arrival_micros(records_df) <= fingerprint["last_arrival_micros"]
    )


def _compute_fingerprint(records_df: DataFrame) -> dict:
    stats_df = records_df.agg(
        F.max(_arrival_micros(records_df)).alias("last_arrival_micros"),
        F.count("*").alias("rows"),
        F.bit_xor(F.xxhash64(*TRANSACTION_COLUMNS)).alias("checksum"),
    )
    return stats_df.first().asDict()

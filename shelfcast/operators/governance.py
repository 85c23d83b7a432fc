"""Data governance checks: category representation shift after cleaning, and PII column detection."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import percent
from shelfcast.operators.cleaning import attach_item_details
from shelfcast.operators.stacking import union_by_name
from shelfcast.storage.scratch import materialize_summary

SHIFT_THRESHOLD_PP = 2.0

# Phrases that flag a column name as PII. "name" alone is excluded because it would also match item names.
PII_PHRASES = (
    "customer id",
    "loyalty id",
    "receipt id",
    "payment card",
    "card number",
    "phone",
    "email",
    "customer address",
    "billing address",
    "shipping address",
    "national id",
    "passport",
    "customer name",
    "cardholder name",
)


def compute_representation_shift(
    raw_sales: DataFrame,
    cleaned: DataFrame,
    item_master: DataFrame,
    threshold_pp: float = SHIFT_THRESHOLD_PP,
) -> DataFrame:
    """Compare each category's share of transactions before and after cleaning, flagging shifts above `threshold_pp`.

    Items missing from the item master have no category before cleaning and the unknown category after, so they
    appear as a shift. Both inputs are pre-aggregated per item before the join to the item master.
    """
    raw_counts = (
        raw_sales.groupBy("item_code")
        .agg(F.count("*").alias("raw"))
        .join(item_master, "item_code")
    )
    clean_counts = attach_item_details(
        cleaned.groupBy("item_code").agg(F.count("*").alias("cleaned")), item_master
    )
    counts = union_by_name(
        [
            raw_counts.select("category_name", "raw"),
            clean_counts.select("category_name", "cleaned"),
        ]
    )
    category_counts = materialize_summary(
        counts.filter("category_name IS NOT NULL")
        .groupBy("category_name")
        .agg(
            *(
                F.coalesce(F.sum(stage), F.lit(0)).alias(f"{stage}_rows")
                for stage in ("raw", "cleaned")
            )
        )
    )
    raw_share, cleaned_share = (
        F.coalesce(
            percent(F.col(count_col), category_counts.agg(F.sum(count_col)).scalar()),
            F.lit(0.0),
        )
        for count_col in ("raw_rows", "cleaned_rows")
    )
    change_pp = cleaned_share - raw_share
    return category_counts.withColumns(
        {
            "raw_share_pct": F.bround(raw_share, 3),
            "cleaned_share_pct": F.bround(cleaned_share, 3),
            "change_pp": F.bround(change_pp, 3),
            "flagged": F.abs(change_pp) > threshold_pp,
        }
    )


def find_pii_columns(column_names: Iterable[str]) -> list[str]:
    """Return the column names that contain a PII phrase, ignoring case and treating underscores as spaces."""
    return [
        name
        for name in column_names
        if any(phrase in name.lower().replace("_", " ") for phrase in PII_PHRASES)
    ]


def scan_headers(files: DataFrame) -> DataFrame:
    """Flag PII column names in each input file's `header`, using the same rule as `find_pii_columns`."""
    header_fields = files.select(
        "file_id", F.posexplode("header").alias("index", "column_name")
    )
    is_pii = F.col("column_name").rlike(
        "(?i)" + "|".join(PII_PHRASES).replace(" ", "[ _]")
    )
    return header_fields.select(
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        is_pii.alias("is_pii"),
    )

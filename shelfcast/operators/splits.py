"""Time-based train/hold-out splits, validation folds and data leakage checks."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError
from shelfcast.functions.numbers import GRAMS_PER_KG, sum_grams
from shelfcast.operators.features import LAGS, MODEL_FEATURES, TARGET
from shelfcast.operators.stacking import explode_segments, union_with_label
from shelfcast.storage.scratch import create_summary_df

HOLDOUT_DAYS = 90
REQUIRED_FEATURES = ("lag_1", "lag_7", "lag_14", "price_lag_1")
LAG_TOLERANCE = 1e-6


class Split(NamedTuple):
    """Training rows up to and including `cutoff_date`, and hold-out rows after it. Empty input has no cutoff."""

    train: DataFrame
    holdout: DataFrame
    cutoff_date: datetime.date | None

    def labelled(self) -> DataFrame:
        return union_with_label(
            {"train": self.train, "holdout": self.holdout}, "split_name"
        )


class Fold(NamedTuple):
    """A validation period with inclusive bounds. The fold is trained on all earlier rows."""

    fold: int
    val_start: datetime.date
    val_end: datetime.date
    fit_rows: int = 0
    val_rows: int = 0

    def fits_on(self) -> Column:
        return F.col("date") < _date_literal(self.val_start)

    def validates_on(self) -> Column:
        return F.col("date").between(
            _date_literal(self.val_start), _date_literal(self.val_end)
        )


def split_by_time(df: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> Split:
    """Hold out the latest days of a materialized table, with one cutoff for all items and no random sampling."""
    cutoff = df.agg(F.date_sub(F.max("date"), holdout_days)).first()[0]
    is_train = F.col("date") <= _date_literal(cutoff)
    return Split(df.filter(is_train), df.filter(~is_train), cutoff)


def describe_split(split: Split) -> DataFrame:
    """Return the size, date range and total demand of the training and hold-out sets, omitting empty sets."""
    return (
        split.labelled()
        .groupBy("split_name")
        .agg(
            _date_literal(split.cutoff_date).alias("cutoff_date"),
            F.count("*").alias("row_count"),
            F.count_distinct("item_code").alias("item_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (sum_grams(F.col(TARGET)) / GRAMS_PER_KG).alias("total_demand_kg"),
        )
    )


def build_rolling_origin_folds(
    train: DataFrame, num_folds: int = 3, min_fit_days: int = 180, val_days: int = 30
) -> list[Fold]:
    """Build evenly spaced expanding-window folds, skipping any without training or validation rows."""
    min_date, max_date = train.agg(F.min("date"), F.max("date")).first()
    max_offset_days = (
        (max_date - min_date).days - min_fit_days - val_days if min_date else -1
    )
    if max_offset_days < 0:
        raise InsufficientDataError(
            f"validation folds need a training period of {min_fit_days + val_days} days"
        )

    folds = []
    for index in range(num_folds):
        steps = max(num_folds - 1, 1)
        val_start = min_date + datetime.timedelta(
            min_fit_days + (max_offset_days * index + steps - 1) // steps
        )
        folds.append(
            Fold(index + 1, val_start, val_start + datetime.timedelta(val_days - 1))
        )
    row_counts = train.agg(
        *(F.array(F.count_if(f.fits_on()), F.count_if(f.validates_on())) for f in folds)
    ).first()
    return [
        fold._replace(fit_rows=fit, val_rows=val)
        for fold, (fit, val) in zip(folds, row_counts)
        if fit and val
    ]


def get_validation_rows(train: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return each row once per validation period that contains it, labelled with the `fold` number."""
    fold_exprs = [F.when(fold.validates_on(), fold.fold) for fold in folds] or [
        F.lit(None).cast("int")
    ]
    return explode_segments(train, "fold", *fold_exprs)


def describe_folds(train: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return each fold's dates, row counts and number of distinct items in its validation set."""
    schema = "fold int, val_start date, val_end date, fit_rows bigint, val_rows bigint"
    folds_df = create_summary_df(
        train.sparkSession, (fold._asdict() for fold in folds), schema
    )
    item_counts_df = (
        get_validation_rows(train, folds)
        .groupBy("fold")
        .agg(F.count_distinct("item_code").alias("val_items"))
    )
    return folds_df.join(item_counts_df, "fold")


def check_leakage(
    train: DataFrame, holdout: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Check that the materialized training set precedes the hold-out set and that lag features match past demand."""
    labelled_df = Split(train, holdout, None).labelled()
    dates_df = labelled_df.groupBy("date").agg(
        F.expr("bool_or(split_name = 'train') AS in_train"),
        F.expr("bool_or(split_name = 'holdout') AS in_holdout"),
    )
    date_checks_df = dates_df.selectExpr(
        "(max(if(in_train, date, NULL)) < min(if(in_holdout, date, NULL))) IS TRUE AS train_before_holdout",
        "count_if(in_train AND in_holdout) = 0 AS no_shared_dates",
    )
    lag_checks = _check_lags(labelled_df)
    results = {
        **date_checks_df.first().asDict(),
        "target_not_an_input": TARGET not in feature_cols,
        "required_inputs_present": all(
            name in feature_cols and name in train.columns and name in holdout.columns
            for name in REQUIRED_FEATURES
        ),
        "all_lags_match": all(check["passed"] for check in lag_checks),
    }
    checks = [
        {"check_name": name, "passed": passed} for name, passed in results.items()
    ] + lag_checks
    schema = (
        "check_name string, passed boolean, rows_compared bigint, mismatches bigint"
    )
    return create_summary_df(train.sparkSession, checks, schema)


def _check_lags(df: DataFrame) -> list[dict]:
    item_window = Window.partitionBy("item_code").orderBy("date")
    mismatch_exprs = {}
    for lag in LAGS:
        actual = F.col(f"lag_{lag}") if f"lag_{lag}" in df.columns else F.lit(None)
        expected = F.lag(TARGET, lag).over(item_window)
        mismatch_exprs[f"lag_{lag}_matches"] = F.abs(
            actual - expected
        ) > LAG_TOLERANCE * (1 + F.abs(expected))
    counts = (
        df.withColumns(mismatch_exprs)
        .agg(*(F.array(F.count(name), F.count_if(name)) for name in mismatch_exprs))
        .first()
    )
    return [
        {
            "check_name": name,
            "passed": compared > 0 and mismatches == 0,
            "rows_compared": compared,
            "mismatches": mismatches,
        }
        for name, (compared, mismatches) in zip(mismatch_exprs, counts)
    ]


def _date_literal(date: datetime.date | None) -> Column:
    return F.lit(date).cast("date")

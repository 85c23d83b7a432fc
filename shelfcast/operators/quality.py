"""Data quality rules that an item-day table must pass before it is published."""

import datetime
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATE_TYPES = ("date", "timestamp", "timestamp_ntz")


@dataclass(frozen=True)
class QualityBounds:
    """The expected date range and row count limits of a table.

    The upper limit scales with the number of items: it is the greater of `max_rows` and one row per item
    per day in the date range.
    """

    first_date: datetime.date = datetime.date(2020, 7, 1)
    last_date: datetime.date = datetime.date(2023, 6, 30)
    min_rows: int = 1_000
    max_rows: int = 300_000

    @property
    def days(self) -> int:
        return (self.last_date - self.first_date).days + 1


class _Rule(NamedTuple):
    """A SQL check on table-level aggregates. It passes when `observed` is 0, unless `success` overrides that."""

    name: str
    observed: str
    success: str | None = None
    blocking: bool = True

    @property
    def passed(self) -> str:
        return f"({self.success or f'{self.observed} <=> 0'})"


def validate(
    item_days: DataFrame, bounds: QualityBounds = QualityBounds()
) -> DataFrame:
    """Evaluate the quality rules and return one row per rule, each including the overall suite result.

    Eleven rules block publishing. The twelfth only counts rows with negative demand, which is valid data.
    A rule whose column is missing or has an unsupported type fails with a null observed value.
    """
    dtypes = dict(item_days.dtypes)
    rules = _build_rules(dtypes, bounds)
    blocking_rules = [rule for rule in rules if rule.blocking]
    pass_count_sql = " + ".join(
        f"CAST({rule.passed} AS int)" for rule in blocking_rules
    )
    stack_args = ", ".join(
        f"'{rule.name}', {rule.blocking}, CAST({rule.observed} AS bigint), {rule.passed}"
        for rule in rules
    )
    return _compute_totals(item_days, dtypes, bounds).selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (rule, blocking, observed, success)",
        f"100 * ({pass_count_sql}) / {len(blocking_rules)} AS suite_success_pct",
        f"{pass_count_sql} = {len(blocking_rules)} AS suite_success",
    )


def _build_rules(dtypes: dict[str, str], bounds: QualityBounds) -> list[_Rule]:
    def schema_rule(name: str, is_valid: bool) -> _Rule:
        return _Rule(name, "0" if is_valid else "1")

    def row_rule(name: str, count_col: str, can_evaluate: bool) -> _Rule:
        return _Rule(name, count_col if can_evaluate else "NULL")

    has_date = "date" in dtypes
    has_item = "item_code" in dtypes
    max_rows_sql = f"greatest({bounds.max_rows}, {bounds.days} * items)"
    return [
        schema_rule("date_exists", has_date),
        schema_rule("item_code_exists", has_item),
        schema_rule("demand_exists", "daily_demand_kg" in dtypes),
        schema_rule("item_code_is_string", dtypes.get("item_code") == "string"),
        schema_rule("demand_is_double", dtypes.get("daily_demand_kg") == "double"),
        row_rule("date_not_null", "null_dates", has_date),
        row_rule("item_code_not_null", "null_items", has_item),
        row_rule("item_code_not_empty", "empty_items", has_item),
        row_rule("key_unique", "repeated_rows", has_date and has_item),
        row_rule("date_in_range", "stray_dates", dtypes.get("date") in DATE_TYPES),
        _Rule(
            "row_count",
            "all_rows",
            f"all_rows BETWEEN {bounds.min_rows} AND {max_rows_sql}",
        ),
        _Rule("negative_demand", "negative_rows", "true", blocking=False),
    ]


def _compute_totals(
    item_days: DataFrame, dtypes: dict[str, str], bounds: QualityBounds
) -> DataFrame:
    """Compute all aggregates used by the rules in a single scan of three columns."""
    out_of_range = f"CAST(date AS date) NOT BETWEEN DATE'{bounds.first_date}' AND DATE'{bounds.last_date}'"
    demand = "daily_demand_kg"
    if dtypes.get(demand) != "double":
        demand = (
            f"try_cast(CAST({demand} AS string) AS double)"
            if demand in dtypes
            else "NULL"
        )
    key_counts = (
        item_days.selectExpr(
            "date" if "date" in dtypes else "CAST(NULL AS date) AS date",
            f"CAST({'item_code' if 'item_code' in dtypes else 'NULL'} AS string) AS item_code",
            f"{demand} < 0 AS negative",
        )
        .groupBy("date", "item_code")
        .agg(F.count("*").alias("size"), F.count_if("negative").alias("negative"))
    )
    conditions = {
        "all_rows": "true",
        "null_dates": "date IS NULL",
        "null_items": "item_code IS NULL",
        "empty_items": "item_code = ''",
        "repeated_rows": "size > 1",
        "stray_dates": out_of_range if dtypes.get("date") in DATE_TYPES else "false",
    }
    return key_counts.selectExpr(
        *(
            f"coalesce(sum(if({condition}, size, 0)), 0) AS {name}"
            for name, condition in conditions.items()
        ),
        "coalesce(sum(negative), 0) AS negative_rows",
        "count(DISTINCT item_code) AS items",
    )

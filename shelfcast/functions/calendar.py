"""Delivery schedule and calendar features for the model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekdays are numbered from Monday = 0.
DELIVERY_DAYS = {"Mon": 0, "Wed": 2, "Sat": 5}
WEEKEND_DAYS = {"Sat": 5, "Sun": 6}
# The refresh runs at this hour, in UTC, on the evening before each delivery.
REFRESH_HOUR = 18


def weekday_features(day_of_week: Column) -> dict[str, Column]:
    """Return the day of week with its weekend and replenishment-day flags."""
    return {
        "day_of_week": day_of_week,
        "is_weekend": day_of_week.isin(*WEEKEND_DAYS.values()).cast("int"),
        "is_replenishment_day": day_of_week.isin(*DELIVERY_DAYS.values()).cast("int"),
    }


def calendar_inputs(date: Column) -> dict[str, Column]:
    """Return the six calendar features for a date. Week numbers follow ISO-8601."""
    return {
        **weekday_features(F.weekday(date)),
        "month": F.month(date),
        "day_of_year": F.dayofyear(date),
        "week_of_year": F.weekofyear(date),
    }


def next_delivery_day(date: Column) -> Column:
    """Return the first delivery day strictly after `date`."""
    return F.least(*(F.next_day(date, day) for day in DELIVERY_DAYS))


def last_delivery_day(date: Column) -> Column:
    """Return the latest delivery day on or before `date`."""
    week_before = F.date_sub(date, 7)
    return F.greatest(*(F.next_day(week_before, day) for day in DELIVERY_DAYS))

"""Calendar features and elapsed time since a store's competition and promotion start dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def calendar_parts(day: Column) -> dict[str, Column]:
    """Extract the calendar year, month and ISO week from a date."""
    return {
        "sale_year": F.year(day),
        "sale_month": F.month(day),
        "week_of_year": F.weekofyear(day),
    }


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def strictly_between(day: Column, start: date, end: date) -> Column:
    """Return whether ``day`` is between ``start`` and ``end``, both exclusive."""
    return (day > F.lit(start)) & (day < F.lit(end))


def months_since_competition_open() -> Column:
    """Return the months since the nearest competitor opened, negative for earlier dates."""
    years = F.col("sale_year").cast("double") - F.col("competition_since_year")
    return 12 * years + F.col("sale_month") - F.col("competition_since_month")


def months_since_promo_start() -> Column:
    """Return the months since the store joined the long-running promotion (promo2).

    Four weeks count as one month, and earlier dates give negative values. The calendar year is
    paired with the ISO week, so the value drops on late-December dates that fall in week 1.
    Precomputed scoring features follow the same convention.
    """
    years = F.col("sale_year").cast("double") - F.col("promo2_since_year")
    weeks = F.col("week_of_year").cast("double") - F.col("promo2_since_week")
    return 12 * years + weeks / 4


def arrived_late(received_at: Column, day: Column, grace_days: int = 1) -> Column:
    """Return whether the UTC arrival date is more than ``grace_days`` after ``day``.

    The result does not depend on the session time zone.
    """
    deadline = (F.unix_date(day).cast("bigint") + grace_days + 1) * SECONDS_PER_DAY
    return F.unix_seconds(received_at) >= deadline

"""Chronological holdouts and expanding-window folds that prevent look-ahead leakage.

Splits count distinct dates, not rows. Only per-date counts are collected to the driver, at most
one per calendar day. Each split is then a date range filter that Spark pushes down to the scan.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """Consecutive observed dates of a table, with the row count for each."""

    dates: tuple[date, ...]
    rows_per_date: tuple[int, ...]
    column: str = "sale_date"

    @classmethod
    def of(cls, rows: DataFrame, column: str = "sale_date") -> "Period":
        """Build a period from the distinct non-null dates in ``rows``."""
        counts = sorted(
            rows.where(F.col(column).isNotNull()).groupBy(column).count().collect()
        )
        return cls(
            tuple(day for day, _ in counts), tuple(count for _, count in counts), column
        )

    def __len__(self) -> int:
        return len(self.dates)

    def __getitem__(self, part: slice) -> "Period":
        return Period(self.dates[part], self.rows_per_date[part], self.column)

    @property
    def first(self) -> date:
        return self.dates[0]

    @property
    def last(self) -> date:
        return self.dates[-1]

    @property
    def row_count(self) -> int:
        return sum(self.rows_per_date)

    def holds(self) -> Column:
        """Return a predicate that matches the rows in this period."""
        return (
            F.col(self.column).between(self.first, self.last)
            if self.dates
            else F.lit(False)
        )

    def select(self, rows: DataFrame) -> DataFrame:
        return rows.where(self.holds())

    def split(self, holdout_fraction: float) -> tuple["Period", "Period"]:
        """Split chronologically into training and holdout periods. Either may be empty."""
        train_size = int(len(self) * (1 - holdout_fraction))
        return self[:train_size], self[train_size:]

    def expanding_folds(self, num_folds: int) -> list["Fold"]:
        """Build expanding-window folds from ``num_folds + 1`` equal chunks of dates.

        Fold i trains on the first i chunks and validates on the next. Remaining dates are unused.
        With fewer dates than chunks there are no folds.
        """
        if num_folds < 1:
            raise ValueError("the number of folds must be at least 1")
        size = len(self) // (num_folds + 1)
        return [
            Fold(number, self[: number * size], self[number * size :][:size])
            for number in range(1, num_folds + 1)
            if size
        ]


@dataclass(frozen=True)
class Fold:
    """A training period and the validation period that immediately follows it."""

    number: int
    fit: Period
    valid: Period


def require_folds(training: Period, num_folds: int) -> list[Fold]:
    """Return the expanding folds of ``training``; raise ``ValueError`` if it has too few dates."""
    folds = training.expanding_folds(num_folds)
    if not folds:
        raise ValueError(
            f"{len(training)} training dates are too few for {num_folds} folds"
        )
    return folds


def validation_fold(folds: list[Fold]) -> Column:
    """Return the number of the fold whose validation period contains the row's date, or null."""
    fold_numbers = [F.when(fold.valid.holds(), fold.number) for fold in folds]
    return F.coalesce(*fold_numbers, F.lit(None).cast("int"))


def semi_join_on_dates(
    rows: DataFrame, other: DataFrame, column: str = "sale_date"
) -> DataFrame:
    """Return the rows whose date occurs in ``other``."""
    return rows.join(_distinct_dates(other, column), column, "left_semi").select(
        *rows.columns
    )


def anti_join_on_dates(
    rows: DataFrame, other: DataFrame, column: str = "sale_date"
) -> DataFrame:
    """Return the rows whose date does not occur in ``other``."""
    return rows.join(_distinct_dates(other, column), column, "left_anti").select(
        *rows.columns
    )


def _distinct_dates(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct dates. One row per calendar day is always small enough to broadcast."""
    return F.broadcast(rows.select(F.col(column).cast("date")).distinct())

"""Estimate sales missing due to reporting gaps, to distinguish an outage from a real decline.

A store's sales on a date are modelled as a store factor times a date factor, fitted so that the
reported days reproduce every store's and every date's total (iterative proportional fitting).
Store factors are derived from the date factors row by row, so each iteration is one pass over the
stores, and each pass transfers only one value per date between the driver and the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.literals import literal_array
from tillcast.sources.scratch import stage
from tillcast.sources.tables import create_small_dataframe

MAX_ITERATIONS = 1000
RESCALING_ITERATIONS = 4
NEWTON_DAMPING = 0.01
MAX_LOG_STEP = 2.0
# Relative residual at which the conjugate gradient solve for a Newton step stops.
STEP_TOLERANCE = 0.01

StoreSumsFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def estimate_unreported_sales(history: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Return each date's reported sales, count of stores in a gap, and their estimated sales."""
    reports = history.where(F.col("sales") >= 0).select("store", "sale_date", "sales")
    daily_totals = sorted(reports.groupBy("sale_date").agg(F.sum("sales")).collect())
    calendar = create_small_dataframe(
        history.sparkSession,
        ((day, *date_total) for day, date_total in enumerate(daily_totals)),
        "day int, sale_date date, reported_sales bigint",
    )
    patterns = ReportingPatterns.of(reports.join(F.broadcast(calendar), "sale_date"))
    targets = np.array([sales for _, sales in daily_totals], dtype=float)
    factors = fit_date_factors(targets, patterns.store_factor_sums, tolerance)
    date_factor = F.get(literal_array(factors.tolist(), "double"), "day")
    return (
        calendar.join(F.broadcast(patterns.absences(factors)), "day", "left")
        .fillna(0, ["absent_stores", "absent_factor"])
        .withColumn("estimated_sales", date_factor * F.col("absent_factor"))
        .select("sale_date", "reported_sales", "absent_stores", "estimated_sales")
    )


@dataclass(frozen=True)
class ReportingPatterns:
    """Stores grouped by the ``days`` on which they reported, since their factors are additive."""

    rows: DataFrame

    @classmethod
    def of(cls, reports: DataFrame) -> "ReportingPatterns":
        per_store = reports.groupBy("store").agg(
            F.sort_array(F.collect_set("day")).alias("days"),
            F.sum("sales").alias("sales"),
        )
        per_pattern = per_store.groupBy("days").agg(
            F.count("*").alias("stores"), F.sum("sales").alias("sales")
        )
        return cls(stage(per_pattern, "reporting-patterns"))

    def store_factor_sums(
        self, date_factors: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Sum the factors of the stores that reported on each day.

        Each store's factor is multiplied by its mean of ``shifts``, weighted by the date factors.
        """
        mean_shift = F.try_divide(
            _sum_over_days(date_factors * shifts), F.col("strength")
        )
        per_day = self._per_day(F.col("days"), date_factors, mean_shift).select(
            "day", "factor"
        )
        return np.array([factor for _, factor in sorted(per_day.collect())])

    def absences(self, date_factors: np.ndarray) -> DataFrame:
        """Return the count and summed factors of the stores in a reporting gap on each day.

        A store is in a gap if it reported before and after that day, but not on it.
        """
        gap_days = F.array_except(
            F.sequence(F.array_min("days"), F.array_max("days")), "days"
        )
        daily_gaps = self._per_day(gap_days, date_factors, F.lit(1))
        return daily_gaps.toDF("day", "absent_stores", "absent_factor")

    def _per_day(
        self, days: Column, date_factors: np.ndarray, multiplier: Column
    ) -> DataFrame:
        factor = F.coalesce(F.try_divide("sales", "strength") * multiplier, F.lit(0.0))
        return (
            self.rows.withColumn("strength", _sum_over_days(date_factors))
            .withColumn("factor", factor)
            .select("stores", "factor", F.explode(days).alias("day"))
            .groupBy("day")
            .agg(F.sum("stores").alias("stores"), F.sum("factor").alias("factor"))
        )


def _sum_over_days(daily_values: np.ndarray) -> Column:
    """Sum ``daily_values`` at the indices in each row's ``days`` array."""
    values = literal_array(daily_values.tolist(), "double")
    return F.aggregate("days", F.lit(0.0), lambda acc, day: acc + F.get(values, day))


def fit_date_factors(
    targets: np.ndarray, store_factor_sums: StoreSumsFn, tolerance: float
) -> np.ndarray:
    """Fit date factors that match every date's target within a relative ``tolerance``.

    Rescaling each date to its target converges in a few passes on a dense panel, but slowly when
    stores share few dates. Once it stops halving the error, the solver switches to Newton steps.
    """
    active = targets > 0
    factors = targets.copy()
    prev_error = np.inf
    use_newton = False

    def compute_store_offset(log_changes: np.ndarray | float) -> np.ndarray:
        """Return how much of the change in each date's total is offset by the store factors."""
        shifts = np.zeros(len(factors))
        shifts[active] = log_changes
        return (factors * store_factor_sums(factors, shifts))[active]

    for iteration in range(MAX_ITERATIONS):
        fitted = compute_store_offset(1.0)
        error = np.abs(targets[active] / fitted - 1).max(initial=0.0)
        if error <= tolerance:
            return factors
        use_newton = use_newton or (
            iteration >= RESCALING_ITERATIONS and error > prev_error / 2
        )
        prev_error = error
        if use_newton:
            damping = NEWTON_DAMPING * min(error, 1.0) * targets[active]
            step = _newton_step(
                fitted + damping, compute_store_offset, targets[active] - fitted
            )
            factors[active] *= np.exp(step)
        else:
            factors[active] *= targets[active] / fitted
    raise RuntimeError(
        f"store and date factors did not settle in {MAX_ITERATIONS} iterations"
    )


def _newton_step(
    diagonal: np.ndarray, offset_fn: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Compute the Newton step in log factors, scaled so its range is at most ``MAX_LOG_STEP``.

    Solves ``diagonal * step - offset_fn(step) = rhs`` by preconditioned conjugate gradients, which
    take one pass over the stores per search direction and never materialize the matrix.
    """
    step, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    threshold = STEP_TOLERANCE * np.abs(direction).max()
    for _ in range(2 * len(rhs)):
        matvec = diagonal * direction - offset_fn(direction)
        norm_sq = residual @ (residual / diagonal)
        curvature = direction @ matvec
        if curvature <= 0:
            break
        step = step + norm_sq / curvature * direction
        residual = residual - norm_sq / curvature * matvec
        if np.abs(residual / diagonal).max() <= threshold:
            break
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / norm_sq * direction
        )
    return step / max(1.0, np.ptp(step) / MAX_LOG_STEP)

"""Lag feature definitions shared by training, forecasting and streaming."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.measures import mean_ignoring_nulls

LAGS = (1, 7)
ROLLING_WINDOW_SIZES = (3, 7)


def lookback_rows(diff_shift: int) -> int:
    """Return the number of preceding rows needed to compute a row's lag features."""
    return max(max(LAGS) + diff_shift, *ROLLING_WINDOW_SIZES)


def build_lag_features(
    get_lag: Callable[[int], Column], diff_shift: int
) -> dict[str, Column]:
    """Build lags, rolling means and differences from ``get_lag(k)``, the value k rows earlier.

    ``get_lag(0)`` is the current row's value and is only used when ``diff_shift`` is 0.
    """
    lagged = [
        get_lag(lag).cast("double") for lag in range(lookback_rows(diff_shift) + 1)
    ]
    return {
        **{f"lag{lag}": lagged[lag] for lag in LAGS},
        **{
            f"rolling_{size}": mean_ignoring_nulls(lagged[1 : size + 1])
            for size in ROLLING_WINDOW_SIZES
        },
        **{f"diff{lag}": lagged[diff_shift] - lagged[diff_shift + lag] for lag in LAGS},
    }


def build_next_lag_features(
    recent_values: Column, diff_shift: int
) -> dict[str, Column]:
    """Build lag features for the next row of a series from its recent values, newest first."""
    return build_lag_features(lambda lag: F.get(recent_values, lag - 1), diff_shift)

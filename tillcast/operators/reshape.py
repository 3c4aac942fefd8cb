"""Helpers to unpivot expressions for a single shared aggregation and to fill in missing keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.sources.tables import create_small_dataframe


def stack(
    rows: DataFrame,
    exprs: Mapping[str, Column],
    name_col: str,
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one name/value row per input row and expression, retaining the ``keep`` columns.

    The expressions must share a common type. Nulls are preserved.
    """
    computed = [expr.alias(f"_{i}") for i, expr in enumerate(exprs.values())]
    labelled = [F.col(f"_{i}").alias(label) for i, label in enumerate(exprs)]
    return rows.select(*keep, *computed).unpivot(
        list(keep), labelled, name_col, value_col
    )


def fill_missing_keys(
    summary: DataFrame, keys: Sequence[str], expected: Iterable[tuple]
) -> DataFrame:
    """Add a row of nulls for each ``expected`` key that is missing from ``summary``.

    The summary may hold only expected keys, once each, which bounds its size for the broadcast.
    """
    expected_df = create_small_dataframe(
        summary.sparkSession, expected, summary.select(*keys).schema.toDDL()
    )
    return expected_df.coalesce(1).join(F.broadcast(summary), list(keys), "left")

"""Time-series features for panel data, with one series of reports per store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.execution import get_shuffle_partitions
from tillcast.functions.bitsets import word_index, bitset_agg
from tillcast.functions.calendar import (
    calendar_parts,
    months_since_competition_open,
    months_since_promo_start,
)
from tillcast.functions.lags import (
    ROLLING_WINDOW_SIZES,
    build_lag_features,
    lookback_rows,
)
from tillcast.functions.measures import mean_ignoring_nulls
from tillcast.operators.blocks import BLOCK, Blocks
from tillcast.operators.joins import join_aggregates, lookup_join
from tillcast.operators.membership import KeySet
from tillcast.operators.sequences import earlier, top_n_per_group, with_lagged_values
from tillcast.settings import FeatureSettings
from tillcast.sources.scratch import stage

SAME_DAY_ORDER = ("row_id",)
REPORT_ORDER = ("sale_date", *SAME_DAY_ORDER)


def with_store_attributes(
    rows: DataFrame,
    stores: DataFrame,
    keys_like: DataFrame | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Left join the columns of ``stores``; they are null for unmatched stores."""
    return lookup_join(rows, stores, ["store"], "left", keys_like, blocks)


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add year, month and ISO week of ``sale_date``, without overwriting existing columns."""
    parts = calendar_parts(F.col("sale_date").cast("date"))
    existing = set(rows.columns)
    return rows.withColumns(
        {name: part for name, part in parts.items() if name not in existing}
    )


def with_durations(rows: DataFrame) -> DataFrame:
    """Add calendar columns and months since the competitor opened and the long promotion began."""
    durations = {
        "competition_open": months_since_competition_open(),
        "promo_open": months_since_promo_start(),
    }
    return with_calendar(rows).withColumns(durations)


def build_lag_blocks(reports: DataFrame, settings: FeatureSettings) -> Blocks:
    """Plan blocks of consecutive reports by store, with the lookback rows that lags require."""
    return Blocks.plan(
        reports, ["store", *REPORT_ORDER], lookback_rows(settings.diff_shift)
    )


def with_lag_inputs(
    rows: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    measure: str = "sales",
    entity: str = "store",
    order: Sequence[str] = REPORT_ORDER,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add row-based lags, rolling means and differences of ``measure`` for each entity.

    Given ``blocks`` from :func:`build_lag_blocks`, the result is partitioned by them and includes
    the ``BLOCK`` column.
    """
    lookback = lookback_rows(settings.diff_shift)
    if settings.across_stores:
        lagged = with_lagged_values(
            rows, [entity, measure], [], [entity, *order], lookback, blocks
        )
        features = build_lag_features(
            partial(_lag_within_entity, measure, entity), settings.diff_shift
        )
        features |= {
            f"rolling_{size}": _cross_entity_rolling_mean(measure, entity, size)
            for size in ROLLING_WINDOW_SIZES
        }
    else:
        lagged = with_lagged_values(rows, [measure], [entity], order, lookback, blocks)
        features = build_lag_features(partial(earlier, measure), settings.diff_shift)
    base_cols = [*rows.columns, BLOCK] if blocks else rows.columns
    return lagged.select(
        *base_cols, *(value.alias(name) for name, value in features.items())
    )


def compare_rolling_means(
    rows: DataFrame,
    measure: str = "sales",
    entity: str = "store",
    order: Sequence[str] = REPORT_ORDER,
) -> DataFrame:
    """Add ``lag1`` and both kinds of rolling mean, ``across_*`` and ``within_*``, in one pass.

    ``across_*`` runs over the whole table in entity order, so an entity's first rows include the
    previous entity's last values. Comparing the two shows which rows are affected.
    """
    lookback = max(ROLLING_WINDOW_SIZES)
    lagged = with_lagged_values(rows, [entity, measure], [], [entity, *order], lookback)
    entity_features = build_lag_features(
        partial(_lag_within_entity, measure, entity), diff_shift=0
    )
    return lagged.select(
        *rows.columns,
        entity_features["lag1"].alias("lag1"),
        *(
            _cross_entity_rolling_mean(measure, entity, size).alias(f"across_{size}")
            for size in ROLLING_WINDOW_SIZES
        ),
        *(
            entity_features[f"rolling_{size}"].alias(f"within_{size}")
            for size in ROLLING_WINDOW_SIZES
        ),
    )


def _lag_within_entity(
    measure: str, entity: str, steps: int, seen_from: int = 0
) -> Column:
    """Return the value at lag ``steps``, or null unless its entity matches at lag ``seen_from``."""
    return F.when(
        earlier(entity, steps) == earlier(entity, seen_from), earlier(measure, steps)
    )


def _cross_entity_rolling_mean(measure: str, entity: str, window_size: int) -> Column:
    return mean_ignoring_nulls(
        [_lag_within_entity(measure, entity, i + 1, i) for i in range(window_size)]
    )


def select_tails_with_lookback(
    series: DataFrame,
    dates: DataFrame,
    lookback: int,
    order: Sequence[str] = REPORT_ORDER,
) -> DataFrame:
    """Select the rows needed to compute each store's lags from its earliest date in ``dates``.

    These are the rows on or after that date, flagged ``in_tail``, and the preceding ``lookback``
    rows. They are selected without shuffling the rest of the history, then staged.
    """
    start_dates = dates.groupBy("store").agg(F.min("sale_date").alias("_start"))
    flagged = join_aggregates(series, start_dates, ["store"]).select(
        *series.columns, (F.col("sale_date") >= F.col("_start")).alias("in_tail")
    )
    desc_order = [F.desc(name) for name in order]
    preceding = top_n_per_group(
        flagged.where(~F.col("in_tail")), lookback, "_age", ["store"], desc_order
    )
    return stage(
        flagged.where("in_tail").unionByName(preceding.drop("_age")), "series-tails"
    )


def find_days_for_lag_refresh(
    series: DataFrame, edits: DataFrame, lookback: int
) -> DataFrame:
    """Find the store-days needed to recompute lags of up to ``lookback`` rows after edits.

    ``edits`` lists the stores and dates with inserted, updated or deleted rows. Those days and the
    next ``lookback`` days with data are ``affected``; the preceding ``lookback`` are inputs only.
    Days are shuffled as bitsets, since one row per day would be as many rows as the series has.
    """
    keys = ["store", "sale_date"]
    candidates = KeySet(edits.select("store").distinct()).candidates(
        series.select(*keys)
    )
    flagged = candidates.withColumn("is_edit", F.lit(False)).unionByName(
        edits.select(*keys, F.lit(True).alias("is_edit"))
    )
    epoch_day = F.unix_date("sale_date")
    is_edit = F.col("is_edit")
    bitsets = flagged.groupBy("store", word_index(epoch_day).alias("word")).agg(
        F.coalesce(bitset_agg(F.when(~is_edit, epoch_day)), F.lit(0)).alias("reported"),
        F.coalesce(bitset_agg(F.when(is_edit, epoch_day)), F.lit(0)).alias("edited"),
    )
    days = (
        bitsets.repartition(get_shuffle_partitions(series.sparkSession), "store")
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .select(
            "store",
            F.date_from_unix_date(64 * F.col("word") + F.col("place")).alias(
                "sale_date"
            ),
            F.bit_get("reported", "place").alias("reported"),
            (F.bit_get("edited", "place") == 1).alias("edited"),
        )
        .where("reported = 1 OR edited")
    )

    def is_near_edit(sort_order: Column) -> Column:
        """Check for a gap under ``lookback`` reported days since the last edit in this order."""
        window = Window.partitionBy("store").orderBy(sort_order)
        last_edit = F.last(F.when(F.col("edited"), F.col("extent")), True).over(window)
        extent = F.col("extent")
        gap = F.greatest(
            extent["start"] - last_edit["end"], last_edit["start"] - extent["end"]
        )
        return F.coalesce(gap < lookback, F.lit(False))

    end = F.sum("reported").over(Window.partitionBy("store").orderBy("sale_date"))
    start = end - F.col("reported")
    indexed_days = days.withColumn(
        "extent", F.struct(start.alias("start"), end.alias("end"))
    )
    refresh_flags = indexed_days.select(
        *keys,
        is_near_edit(F.asc("sale_date")).alias("affected"),
        is_near_edit(F.desc("sale_date")).alias("leads_in"),
    )
    return refresh_flags.where("affected OR leads_in").drop("leads_in")


def union_history_future(history: DataFrame, future: DataFrame) -> DataFrame:
    """Union both tables by column name and add an ``is_future`` flag; missing columns are null."""
    return history.withColumn("is_future", F.lit(False)).unionByName(
        future.withColumn("is_future", F.lit(True)), allowMissingColumns=True
    )


def with_horizon_lags(
    future: DataFrame,
    history: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    tiebreakers: Sequence[str] = SAME_DAY_ORDER,
) -> DataFrame:
    """Add lag features to each forecast day from the history that precedes it.

    Future rows enter the series with null sales, so more features are null further into the
    horizon. History sorts before future rows on the same date. The ``tiebreakers`` columns, which
    include ``row_id``, order a store's reports within a date.
    """
    actuals = history.select(*tiebreakers, "store", "sale_date", "sales")
    if not settings.across_stores:
        lookback = lookback_rows(settings.diff_shift)
        actuals = select_tails_with_lookback(
            actuals, future, lookback, ("sale_date", *tiebreakers)
        ).drop("in_tail")
    series = union_history_future(
        actuals, future.withColumnRenamed("future_id", "row_id")
    )
    lagged = with_lag_inputs(
        series, settings, order=("sale_date", "is_future", *tiebreakers)
    )
    horizon = lagged.where("is_future").drop("is_future", "sales")
    return horizon.withColumnRenamed("row_id", "future_id")


def calendar_lag_features(
    rows: DataFrame, lag_days: Sequence[int] = (7, 14, 28, 364), window_days: int = 28
) -> DataFrame:
    """Return one row per store and day, with lags and rolling statistics over calendar days.

    Gaps and duplicate reports do not shift the offsets. Reports are summed per day first, so even
    the largest store has only one row per date in its window partition.
    """
    daily_sales = rows.groupBy("store", "sale_date").agg(
        F.sum("sales").alias("day_sales")
    )
    window = Window.partitionBy("store").orderBy("_day")
    trailing_window = window.rangeBetween(-window_days, -1)
    return daily_sales.withColumn("_day", F.unix_date("sale_date")).select(
        *daily_sales.columns,
        *(
            F.max("day_sales")
            .over(window.rangeBetween(-lag, -lag))
            .alias(f"lag_{lag}d")
            for lag in lag_days
        ),
        F.count("day_sales")
        .over(trailing_window)
        .cast("int")
        .alias(f"days_{window_days}d"),
        F.avg("day_sales").over(trailing_window).alias(f"mean_{window_days}d"),
        F.stddev_samp("day_sales").over(trailing_window).alias(f"std_{window_days}d"),
    )

"""Tables updated incrementally from a stream of daily reports, each under a ``root`` directory."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.bitsets import word_index, bitset_agg
from tillcast.functions.calendar import arrived_late
from tillcast.functions.lags import lookback_rows, build_next_lag_features
from tillcast.functions.measures import total
from tillcast.operators import cleaning
from tillcast.operators.features import REPORT_ORDER, with_store_attributes
from tillcast.operators.sequences import top_n_per_group
from tillcast.operators.versions import latest_per_key
from tillcast.schemas import LAG_INPUTS, STORE_ATTRIBUTES, STORE_DAYS, ddl
from tillcast.settings import CleaningRules
from tillcast.sources.appended import AppendOnlyTables
from tillcast.sources.versioned import (
    SINGLE_PARTITION,
    VersionedTable,
    partition_by_day,
    partition_by_store,
)
from tillcast.streaming.sinks import merge_batch, is_batch_applied, start


class ReportSink(ABC):
    """Base class for sinks under ``root`` that consume ``COLUMNS`` from each report micro-batch."""

    COLUMNS: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root

    def follow(self, reports_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream; see :func:`tillcast.streaming.sinks.start` for ``every``."""
        return start(
            reports_df.select(*self.COLUMNS), self.add_batch, self._root, every
        )

    @abstractmethod
    def add_batch(self, reports_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping it if it has already been applied."""


class CleanHistory(ReportSink):
    """Sink that adds store attributes and writes cleaned and dropped reports to separate tables."""

    COLUMNS = STORE_DAYS.columns

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stores: DataFrame,
        rules: CleaningRules = CleaningRules(),
    ) -> None:
        super().__init__(spark, root)
        self._stores, self._rules = stores, rules

    def add_batch(self, reports_df: DataFrame, batch_id: int) -> None:
        tables = open_cleaned_reports(self._spark, self._root)
        if is_batch_applied(tables.last_batch, batch_id):
            return
        enriched_df = with_store_attributes(
            cleaning.with_cleaning_outcome(reports_df, self._rules), self._stores
        )
        is_dropped = F.col("outcome").isin(
            cleaning.DROPPED_SALES, cleaning.DROPPED_CUSTOMERS
        )
        table_dfs = {
            "cleaned": cleaning.clean(enriched_df, self._rules),
            "dropped": cleaning.cast_category(
                enriched_df.where(is_dropped), "state_holiday"
            ),
        }
        tables.append(table_dfs, batch_id)


def open_cleaned_reports(spark: SparkSession, root: str) -> AppendOnlyTables:
    """Open the ``cleaned`` and ``dropped`` tables that :class:`CleanHistory` writes to ``root``."""
    schema = f"{ddl([*STORE_DAYS.columns, *STORE_ATTRIBUTES])}, outcome string"
    return AppendOnlyTables(
        spark, f"{root}/reports", {"cleaned": schema, "dropped": schema}
    )


class IncrementalTable(ReportSink):
    """Base class for sinks that merge each micro-batch into a table with schema ``SCHEMA``.

    A batch rewrites only the affected day or store bucket partitions. For small tables, set
    ``span`` at creation to group several days or buckets into each partition.
    """

    SCHEMA: str

    def __init__(self, spark: SparkSession, root: str, span: int = 1) -> None:
        super().__init__(spark, root)
        self._span = span

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._root}/table", self.SCHEMA, self._partitioning()
        )

    def _partitioning(self) -> str:
        return partition_by_day(self._span)


class LatestReports(IncrementalTable):
    """The most recently received report per store and day, with a count of all reports received."""

    COLUMNS = (
        "store",
        "sale_date",
        "row_id",
        "sales",
        "customers",
        "is_open",
        "received_at",
    )
    SCHEMA = f"{ddl(COLUMNS)}, report_count bigint"

    def add_batch(self, reports_df: DataFrame, batch_id: int) -> None:
        updates_df = reports_df.select(*self.COLUMNS, F.lit(1).alias("report_count"))
        merge_batch(self._table(), updates_df, batch_id, self._keep_latest)

    @staticmethod
    def _keep_latest(df: DataFrame) -> DataFrame:
        report_count = F.sum("report_count").alias("report_count")
        return latest_per_key(
            df, ["store", "sale_date"], ["received_at", "row_id"], report_count
        )


class DailyTotals(IncrementalTable):
    """Chain-wide totals and the exact distinct count of reporting stores for each trading day.

    Each day's reporting stores are tracked in bitsets, one per range of 64 store IDs. Bitsets
    merge losslessly and use one bit per store instead of one row per (store, day) pair.
    """

    COLUMNS = ("store", "sale_date", "sales", "customers", "received_at")
    SCHEMA = (
        "sale_date date, row_count bigint, reporting_stores bigint, total_sales bigint, "
        "total_customers bigint, late_rows bigint"
    )
    _SUMS = ("row_count", "total_sales", "total_customers", "late_rows")
    _RANGES_SCHEMA = "sale_date date, store_range bigint, stores bigint, " + ", ".join(
        f"{name} bigint" for name in _SUMS
    )

    def add_batch(self, reports_df: DataFrame, batch_id: int) -> None:
        totals_table = self._table()
        if is_batch_applied(totals_table.last_batch, batch_id):
            return
        store = F.col("store")
        updates_df = reports_df.groupBy(
            "sale_date", word_index(store).alias("store_range")
        ).agg(
            bitset_agg(store).alias("stores"),
            F.count("*").alias("row_count"),
            total("sales").alias("total_sales"),
            total("customers").alias("total_customers"),
            F.count_if(arrived_late(F.col("received_at"), F.col("sale_date"))).alias(
                "late_rows"
            ),
        )
        ranges_table = VersionedTable(
            self._spark,
            f"{self._root}/store_ranges",
            self._RANGES_SCHEMA,
            partition_by_day(self._span),
        )
        affected_partitions = merge_batch(
            ranges_table, updates_df, batch_id, self._merge_ranges
        )
        recomputed_df = (
            ranges_table.read(affected_partitions)
            .groupBy("sale_date")
            .agg(F.sum(F.bit_count("stores")).alias("reporting_stores"), *self._sums())
        )
        unchanged_df = totals_table.read().where(
            ~ranges_table.belongs_to(affected_partitions)
        )
        totals_table.replace(unchanged_df.unionByName(recomputed_df), batch=batch_id)

    def _partitioning(self) -> str:
        """Use a single partition, since the totals table has only one row per day."""
        return SINGLE_PARTITION

    def _merge_ranges(self, df: DataFrame) -> DataFrame:
        store_bitset = F.bit_or("stores").alias("stores")
        return df.groupBy("sale_date", "store_range").agg(store_bitset, *self._sums())

    def _sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self._SUMS]


class NextDayInputs(IncrementalTable):
    """Lag features for each store's next forecast, independent of report arrival order.

    The table also keeps each store's cleaned reports within the lookback window, which is all
    the state needed to recompute the features when a report arrives late.
    """

    COLUMNS = ("store", "sale_date", "row_id", "sales", "customers")
    SCHEMA = (
        f"store bigint, row_count bigint, last_date date, {ddl(LAG_INPUTS)}, "
        "recent array<struct<sale_date: date, row_id: bigint, sales: int>>"
    )
    _DIFF_SHIFT = 1

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: CleaningRules = CleaningRules(),
        span: int = 1,
    ) -> None:
        super().__init__(spark, root, span)
        self._rules = rules

    def add_batch(self, reports_df: DataFrame, batch_id: int) -> None:
        cleaned_df = cleaning.clean(reports_df, self._rules).select(
            "store", *REPORT_ORDER, "sales"
        )
        descending_order = [F.desc(name) for name in REPORT_ORDER]
        recent_df = top_n_per_group(
            cleaned_df,
            lookback_rows(self._DIFF_SHIFT),
            "age",
            ["store"],
            descending_order,
        )
        updates_df = (
            recent_df.groupBy("store")
            .agg(F.collect_list(F.struct(*REPORT_ORDER, "sales")).alias("recent"))
            .join(
                cleaned_df.groupBy("store").agg(F.count("*").alias("row_count")),
                "store",
            )
        )
        merge_batch(self._table(), updates_df, batch_id, self._merge_stores)

    def _partitioning(self) -> str:
        return partition_by_store(self._span)

    def _merge_stores(self, df: DataFrame) -> DataFrame:
        sorted_reports = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
        merged_df = df.groupBy("store").agg(
            F.sum("row_count").alias("row_count"),
            F.slice(sorted_reports, 1, lookback_rows(self._DIFF_SHIFT)).alias("recent"),
        )
        lag_features = build_next_lag_features(
            F.col("recent")["sales"], self._DIFF_SHIFT
        )
        return merged_df.withColumns(
            {"last_date": F.col("recent")[0]["sale_date"], **lag_features}
        )

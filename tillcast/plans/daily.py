"""Daily job that ingests delivered files and corrections, then exports forecasts.

All state is stored under one root directory. Each step commits independently and tracks the input
it has already processed, so an interrupted job can safely be rerun.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.execution import run_concurrently
from tillcast.plans import corrections, forecasting, ingest
from tillcast.plans.training import TrainingRun
from tillcast.schemas import (
    FUTURE_DAYS,
    HISTORY_FILE,
    REPORT_COLUMNS,
    STORES,
    TableSpec,
)
from tillcast.sources.appended import AppendOnlyTables
from tillcast.sources.commits import CommitLog
from tillcast.sources.scratch import scratch_scope
from tillcast.sources.versioned import VersionedTable, choose_partition_span

log = logging.getLogger(__name__)

DELIVERY_LAYOUTS = {"history": HISTORY_FILE, "stores": STORES, "future": FUTURE_DAYS}
DISPLAY_INPUTS = ("store_type", "lag1", "lag7", "rolling_7")

# Nulls sort first, so within a date, reports with a row_id precede lines ingested from files.
_SAME_DAY_ORDER = ("file_id", "line_no", "row_id")


@dataclass(frozen=True)
class DailyTables:
    """The history, store and forecast request tables under ``root``.

    Mappings of DataFrames use the same keys as ``DELIVERY_LAYOUTS``.
    """

    spark: SparkSession
    root: str

    def loads(self, kind: str) -> AppendOnlyTables:
        """Open the accepted ``rows``, ``quarantine`` and ``files`` ledger tables for ``kind``."""
        return ingest.open_ingest_tables(
            self.spark, f"{self.root}/{kind}", DELIVERY_LAYOUTS[kind]
        )

    def history(self) -> DataFrame:
        """Return the corrected reports and accepted sales lines, each with a stable ``report_id``.

        Corrections may use any ``row_id``, so one generated for a line could collide. Lines are
        identified by file id and line number instead.
        """
        corrected = self._table("history").read()
        lines = self.loads("history").read("rows")
        report_id = F.when(
            F.col("row_id").isNull(),
            F.format_string("file-%d-line-%d", "file_id", "line_no"),
        ).otherwise(F.format_string("row-%d", "row_id"))
        reports = corrected.unionByName(lines, allowMissingColumns=True)
        return reports.select(
            report_id.alias("report_id"), *_SAME_DAY_ORDER, *REPORT_COLUMNS
        )

    def stores(self) -> DataFrame:
        return self._table("stores").read().select(*STORES.columns)

    def future(self) -> DataFrame:
        return self._table("future").read().select(*FUTURE_DAYS.columns)

    def forecasts(self) -> CommitLog:
        """Open the log of completed runs, whose directories hold ``table`` and ``csv`` outputs."""
        return CommitLog(self.spark, f"{self.root}/forecasts", "forecast")

    def take_in(
        self,
        start: Mapping[str, DataFrame],
        lines: Mapping[str, DataFrame],
        updates: DataFrame | None = None,
    ) -> None:
        """Ingest delivered ``lines`` and corrections, regardless of arrival order or batching.

        A table that does not exist yet is initialized from its entry in ``start``, which is
        otherwise not read.
        """
        if unknown := sorted({*start, *lines} - DELIVERY_LAYOUTS.keys()):
            raise ValueError(f"unknown kinds {unknown}; use {list(DELIVERY_LAYOUTS)}")
        for kind in DELIVERY_LAYOUTS:
            if kind not in start and not self._table(kind).version:
                raise ValueError(
                    f"{self.root} holds no {kind} yet; name a table to start from"
                )
        ingest_table = partial(self._take_in, start=start, lines=lines, updates=updates)
        run_concurrently(self.spark, ingest_table, DELIVERY_LAYOUTS)

    def _take_in(
        self,
        kind: str,
        start: Mapping[str, DataFrame],
        lines: Mapping[str, DataFrame],
        updates: DataFrame | None,
    ) -> None:
        layout = DELIVERY_LAYOUTS[kind]
        table = self._table(kind)
        if not table.version:
            to_table_schema = (
                corrections.as_originals if kind == "history" else ingest.as_undelivered
            )
            table = self._table(kind, choose_partition_span(start[kind]))
            table.replace(table.gathered(to_table_schema(start[kind])))
        elif kind in start:
            log.info(
                "%s already holds %s, so the table to start from is not read",
                self.root,
                kind,
            )
        if kind in lines:
            ingest.load_lines(lines[kind], layout, f"{self.root}/{kind}")
        if kind != "history":
            ingest.apply_loads(table, self.loads(kind), layout)
        elif updates is not None:
            corrections.merge_updates(table, updates)

    def _table(self, kind: str, span: int = 1) -> VersionedTable:
        if kind == "history":
            return corrections.open_history_table(
                self.spark, f"{self.root}/corrected", span
            )
        return ingest.open_current_table(
            self.spark, f"{self.root}/{kind}", DELIVERY_LAYOUTS[kind], span
        )


def run_daily_forecast(
    tables: DailyTables,
    run: TrainingRun,
    start: Mapping[str, DataFrame],
    lines: Mapping[str, DataFrame],
    updates: DataFrame | None = None,
) -> DataFrame:
    """Update the tables, then forecast every requested day and export the forecasts.

    Uses the cleaning and feature settings saved with ``run``. Each prediction includes selected
    inputs before imputation, which show whether the store and its recent sales were available.
    """
    tables.take_in(start, lines, updates)
    commit_log = tables.forecasts()
    draft_path = commit_log.draft()
    with scratch_scope():
        scored = forecasting.score_horizon(
            run, tables.future(), tables.history(), tables.stores(), _SAME_DAY_ORDER
        )
        output = scored.select(
            "future_id", "store", "sale_date", *DISPLAY_INPUTS, "prediction"
        )
        forecasts = forecasting.export_forecasts(output, draft_path)
    commit_log.publish(draft_path, {"model": run.name})
    log.info("exported the forecasts of model %s to %s", run.name, draft_path)
    return forecasts

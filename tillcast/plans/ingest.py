"""Ingest source CSV files into typed tables and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.execution import cached
from tillcast.operators.joins import lookup_join
from tillcast.operators.sequences import with_row_number
from tillcast.operators.versions import latest_per_key
from tillcast.schemas import REPORT_COLUMNS, STORES, TableSpec
from tillcast.sources.appended import AppendOnlyTables
from tillcast.sources.deliveries import is_data_line, parse_lines, summarise_files
from tillcast.sources.scratch import scratch_scope, stage
from tillcast.sources.versioned import (
    VersionedTable,
    partition_by_key,
    choose_partition_span,
)

LOADS = "loads"
CURRENT = "current"

_ORIGIN_SCHEMA = "arrived_at timestamp, file_id bigint, line_no int"
_QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, line_no int, line string, reason string"
)
_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp, absent_headers string, "
    "data_lines bigint, bad_lines bigint, file_no bigint"
)


def open_ingest_tables(
    spark: SparkSession, root: str, layout: TableSpec
) -> AppendOnlyTables:
    """Open the ingest tables under ``root``: typed ``rows``, ``quarantine`` and ``files``."""
    schemas = {
        "rows": f"{layout.schema}, {_ORIGIN_SCHEMA}",
        "quarantine": _QUARANTINE_SCHEMA,
        "files": _LEDGER_SCHEMA,
    }
    return AppendOnlyTables(spark, f"{root}/{LOADS}", schemas)


def load_lines(lines: DataFrame, layout: TableSpec, root: str) -> AppendOnlyTables:
    """Append only the files not yet ingested under ``root``, so reruns are idempotent."""
    ingest_tables = open_ingest_tables(lines.sparkSession, root, layout)
    if ingest_tables.version:
        lines = lookup_join(
            lines,
            ingest_tables.read("files").select("file_id"),
            ["file_id"],
            "left_anti",
        )
    with scratch_scope(), cached(parse_lines(lines, layout)) as parsed:
        if parsed.count():
            ingest_tables.append(
                {
                    "rows": parsed.where(is_data_line() & F.col("reason").isNull()),
                    "quarantine": parsed.where(F.col("reason").isNotNull()),
                    "files": _number_new_files(summarise_files(parsed), ingest_tables),
                }
            )
    return ingest_tables


def _number_new_files(files: DataFrame, ingest_tables: AppendOnlyTables) -> DataFrame:
    """Assign ``file_no`` in arrival order, continuing from the files already ingested."""
    offset = ingest_tables.read("files").count() if ingest_tables.version else 0
    arrival_order = ["arrived_at", "file_name", "file_id"]
    numbered = with_row_number(stage(files, "new-files"), "file_no", [], arrival_order)
    return numbered.withColumn("file_no", F.col("file_no") + offset)


def get_line_outcomes(ingest_tables: AppendOnlyTables, layout: TableSpec) -> DataFrame:
    """Return every ingested data line with an ``accepted`` flag and, if accepted, its values."""
    accepted = ingest_tables.read("rows").withColumn("accepted", F.lit(True))
    rejected = ingest_tables.read("quarantine").withColumn("accepted", F.lit(False))
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.select("file_id", "line_no", "accepted", *layout.columns)


def loads_to_history(ingest_tables: AppendOnlyTables) -> DataFrame:
    """Convert ingested sales lines to history records, with row ids ordered by load, file and line.

    File numbers are assigned once at ingestion, so row ids are stable across later loads.
    """
    file_numbers = ingest_tables.read("files").select("file_id", "file_no")
    return lookup_join(
        ingest_tables.read("rows"), file_numbers, ["file_id"], "inner"
    ).select(
        (F.shiftleft("file_no", 32) + F.col("line_no")).alias("row_id"),
        *REPORT_COLUMNS,
        F.col("arrived_at").alias("received_at"),
    )


def deduplicate_by_arrival(rows: DataFrame, key: str) -> DataFrame:
    """Keep each key's last line from its latest file. Columns are not merged across rows."""
    return latest_per_key(rows, [key], ["arrived_at", "file_id", "line_no"])


def upsert_stores(lines: DataFrame, root: str) -> DataFrame:
    """Upsert store files into the current stores table under ``root`` and return its rows."""
    table = open_current_table(
        lines.sparkSession, root, STORES, choose_partition_span(lines)
    )
    apply_loads(table, load_lines(lines, STORES, root), STORES)
    return table.read()


def apply_loads(
    table: VersionedTable, ingest_tables: AppendOnlyTables, layout: TableSpec
) -> None:
    """Upsert pending loads into ``table``, rewriting only the affected partitions.

    The table stores each row's lineage, so files can be loaded in any order. It also records the
    last applied batch, so a job interrupted after ingestion catches up on the next run.
    """
    applied_version = table.last_batch or 0
    if ingest_tables.version > applied_version:
        pending = ingest_tables.read("rows", after_version=applied_version)
        partitions = table.partitions_of(pending)
        merged = deduplicate_by_arrival(
            table.read(partitions).unionByName(pending), layout.keys[0]
        )
        table.replace(table.gathered(merged), partitions, batch=ingest_tables.version)


def as_undelivered(rows: DataFrame) -> DataFrame:
    """Add null lineage columns, so any ingested row with the same key takes precedence."""
    lineage_schema = StructType.fromDDL(_ORIGIN_SCHEMA)
    return rows.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in lineage_schema}
    )


def read_current_rows(spark: SparkSession, root: str, layout: TableSpec) -> DataFrame:
    """Return the latest row per key under ``root``, including loads not yet applied."""
    ingest_tables = open_ingest_tables(spark, root, layout)
    table = open_current_table(spark, root, layout)
    applied_version = table.last_batch or 0
    if ingest_tables.version <= applied_version:
        return table.read()
    pending = ingest_tables.read("rows", after_version=applied_version)
    return deduplicate_by_arrival(table.read().unionByName(pending), layout.keys[0])


def open_current_table(
    spark: SparkSession, root: str, layout: TableSpec, span: int = 1
) -> VersionedTable:
    """Open the table under ``root`` that holds the latest row per key and its lineage."""
    schema = f"{layout.schema}, {_ORIGIN_SCHEMA}"
    return VersionedTable(
        spark, f"{root}/{CURRENT}", schema, partition_by_key(layout.keys[0], span)
    )

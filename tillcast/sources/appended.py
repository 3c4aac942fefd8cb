"""Append-only tables with atomic multi-table batch commits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.execution import run_concurrently
from tillcast.sources.commits import CommitLog
from tillcast.sources.tables import read_parquet_dirs


class AppendOnlyTables:
    """A group of Parquet tables, defined by name and schema, that commit each batch atomically.

    This keeps accepted and quarantined rows consistent even if a job fails partway through. An
    append fails if another job has appended since this instance was opened.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._schemas = schemas
        self._log = CommitLog(spark, root, "batch")
        latest_commit = next(self._log.newest_first(), None)
        self.version = latest_commit.number if latest_commit else 0
        self.last_batch: int | None = (
            latest_commit.details["batch"] if latest_commit else None
        )

    def append(
        self, table_dfs: Mapping[str, DataFrame], batch_id: int | None = None
    ) -> None:
        """Append rows to every table. Streaming callers pass their micro-batch ID."""
        staging_path = self._log.draft()

        def stage_table(table_name: str) -> None:
            columns = StructType.fromDDL(self._schemas[table_name]).names
            table_dfs[table_name].select(*columns).write.parquet(
                f"{staging_path}/{table_name}"
            )

        run_concurrently(self._spark, stage_table, self._schemas)
        self.version = self._log.publish(
            staging_path, {"batch": batch_id}, after=self.version
        ).number
        self.last_batch = batch_id

    def read(self, table_name: str, after_version: int = 0) -> DataFrame:
        """Read a table, optionally limited to rows appended after ``after_version``."""
        paths = [
            f"{batch_dir}/{table_name}"
            for batch_dir in self._log.paths(after_version, self.version)
        ]
        return read_parquet_dirs(self._spark, paths, self._schemas[table_name])

"""A versioned Parquet table whose partitions can be overwritten safely during concurrent reads."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.execution import estimate_source_bytes
from tillcast.sources.commits import CommitLog
from tillcast.sources.files import Folder
from tillcast.sources.tables import read_parquet_dirs

MIN_PARTITION_BYTES = 16 << 20
# Approximate partition count at the finest granularity: all hash buckets, or three years of days.
MAX_PARTITIONS = 1024
MAX_SPAN = 128
SINGLE_PARTITION = "'all'"

_PARTITION = "partition"


def partition_by_day(span: int = 1) -> str:
    """Return a partition expression that groups every ``span`` days under their start date."""
    return f"date_sub(sale_date, pmod(unix_date(sale_date), {span}))"


def partition_by_store(span: int = 1) -> str:
    """Return a partition expression with ``span`` store hash buckets per partition."""
    return partition_by_key("store", span)


def partition_by_key(key: str, span: int = 1) -> str:
    """Return a partition expression with ``span`` hash buckets of ``key`` per partition."""
    return f"pmod(hash({key}), {MAX_PARTITIONS}) div {span}"


def choose_partition_span(df: DataFrame) -> int:
    """Choose a partition span for ``df``: 1, or larger if needed to avoid small files."""
    span = MIN_PARTITION_BYTES * MAX_PARTITIONS // (estimate_source_bytes(df) + 1)
    return min(max(span, 1), MAX_SPAN)


class VersionedTable:
    """A Parquet table with atomic dynamic partition overwrite.

    Each version maps every partition to a directory. A write creates new directories for the
    affected partitions and reuses the rest, so the previous version stays readable until the new
    one is committed. ``partitioning`` is an SQL expression, such as ``partition_by_day()``, and is
    fixed by the first write. An instance is pinned to the version it opened or last wrote, and
    its next write fails if another job has committed since.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partitioning: str = SINGLE_PARTITION,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._log = CommitLog(spark, root, "table version")
        self.root = self._log.root
        latest_commit = next(self._log.newest_first(), None)
        self.version = latest_commit.number if latest_commit else 0
        self.last_batch: int | None = (
            latest_commit.details["last_batch"] if latest_commit else None
        )
        self._folders: Mapping[str, str] = (
            latest_commit.details["folders"] if latest_commit else {}
        )
        self._partitioning = (
            latest_commit.details["partitioning"] if latest_commit else partitioning
        )
        self._partition = F.expr(self._partitioning).cast("string")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        paths = sorted(
            f"{self.root.path}/{relative_dir}"
            for partition, relative_dir in self._folders.items()
            if partitions is None or partition in partitions
        )
        return read_parquet_dirs(self._spark, paths, self._schema)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``, bounded by the day or bucket count."""
        return {
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        }

    def belongs_to(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return self._partition.isin(list(partitions))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so small partitions get one file and large ones split across tasks."""
        with_partition_df = df.withColumn(_PARTITION, self._partition)
        return with_partition_df.hint("rebalance", _PARTITION).drop(_PARTITION)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically overwrite ``partitions``, or the whole table, with ``df``.

        Streaming callers pass their micro-batch ID as ``batch``; it is recorded in the same commit.
        """
        staging_path = self._log.draft()
        written_dirs = self._write(
            df.select(*StructType.fromDDL(self._schema).names), staging_path
        )
        if partitions is None:
            unchanged_dirs = {}
        elif written_dirs.keys() <= set(partitions):
            unchanged_dirs = {
                name: path
                for name, path in self._folders.items()
                if name not in partitions
            }
        else:
            raise ValueError(
                f"rows of {sorted(written_dirs)} cannot replace only {sorted(partitions)}"
            )
        partition_dirs = {**unchanged_dirs, **written_dirs}
        last_batch = self.last_batch if batch is None else batch
        details = {
            "folders": partition_dirs,
            "last_batch": last_batch,
            "partitioning": self._partitioning,
        }
        self.version = self._log.publish(
            staging_path, details, after=self.version
        ).number
        self._folders, self.last_batch = partition_dirs, last_batch

    def _write(self, df: DataFrame, staging_path: str) -> dict[str, str]:
        relative_dir = staging_path.rsplit("/", 1)[-1]
        df.withColumn(_PARTITION, self._partition).write.partitionBy(
            _PARTITION
        ).parquet(staging_path)
        return {
            name.removeprefix(f"{_PARTITION}="): f"{relative_dir}/{name}"
            for name in Folder(self._spark, staging_path).names()
            if name.startswith(f"{_PARTITION}=")
        }

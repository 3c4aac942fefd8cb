"""Batch and streaming I/O for Parquet tables with declared schemas."""

import re
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillcast.functions.measures import nan_to_null
from tillcast.schemas import COLUMN_TYPES, TableSpec, require_columns
from tillcast.sources.files import Folder

DEFAULT_FILES_PER_BATCH = 1000


def table_path(data_dir: str, layout: TableSpec) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{layout.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, layout: TableSpec) -> DataFrame:
    """Read a table using its declared schema, unvalidated, to avoid a schema inference job."""
    raw_df = spark.read.schema(layout.schema).parquet(table_path(data_dir, layout))
    return _replace_nans_with_nulls(raw_df, layout)


def read_checked(spark: SparkSession, path: str, layout: TableSpec) -> DataFrame:
    """Read Parquet and cast to the declared schema. Raise ``ValueError`` on a missing column."""
    raw_df = spark.read.parquet(path)
    require_columns(raw_df, layout.columns, path)
    typed_df = raw_df.select(
        *(F.col(name).cast(COLUMN_TYPES[name]) for name in layout.columns)
    )
    return _replace_nans_with_nulls(typed_df, layout)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that limits files per micro-batch and never skips old files."""
    # By default, Spark skips files modified more than a week before the newest file.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_files(
    spark: SparkSession,
    path: str,
    layout: TableSpec,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet data from ``path``, which may be a directory or a single file."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so wrap a single file name in a glob.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    stream_df = (
        create_file_stream_reader(spark, files_per_batch)
        .schema(layout.schema)
        .parquet(path)
    )
    return _replace_nans_with_nulls(stream_df, layout)


def _replace_nans_with_nulls(df: DataFrame, layout: TableSpec) -> DataFrame:
    double_columns = [name for name in layout.columns if COLUMN_TYPES[name] == "double"]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in double_columns})


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checksum(df: DataFrame) -> int:
    """Compute a checksum that is sensitive to values and duplicate rows, but not to row order."""
    return int(
        df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))).first()[0] or 0
    )


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read zero or more Parquet directories with partition discovery disabled."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. fold bounds or scores) via Arrow, avoiding Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

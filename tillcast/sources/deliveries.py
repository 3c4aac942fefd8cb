"""Read incoming CSV files as numbered lines and parse them into typed rows.

Input is either a DataFrame with a text ``body`` column or a directory of files. Both produce the
same columns: ``file_id``, ``file_name``, ``arrived_at``, ``line_no`` and ``line``, plus a mapping
from the table spec's columns to header positions. Line 0 is the header; data lines start at 1.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.execution import estimate_size_bytes, get_shuffle_partitions
from tillcast.functions.csv_text import (
    nonempty_lines,
    parse_value,
    split_fields,
    missing_to_null,
)
from tillcast.functions.literals import literal_array
from tillcast.operators.joins import join_aggregates
from tillcast.schemas import COLUMN_TYPES, CSV_HEADERS, TableSpec
from tillcast.sources.tables import create_file_stream_reader

FILE_COLUMNS = ("file_id", "file_name", "arrived_at")
LINES_PER_CHUNK = 256
MIN_BYTES_PER_TASK = 200_000

_BINDING = ("_field_count", "_positions")
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_lines_from_bodies(files_df: DataFrame, layout: TableSpec) -> DataFrame:
    """Explode each ``body`` into lines, repartitioned by chunk to parse large files in parallel."""
    line_arrays_df = files_df.select(
        *FILE_COLUMNS, nonempty_lines(F.col("body")).alias("_lines")
    )
    with_header_df = _bind_header(line_arrays_df, F.get("_lines", 0), layout)
    lines_df = with_header_df.select(
        *FILE_COLUMNS, *_BINDING, F.posexplode_outer("_lines").alias("line_no", "line")
    ).fillna({"line_no": 0})
    chunk_id = F.floor(F.col("line_no") / LINES_PER_CHUNK)
    num_partitions = min(
        get_shuffle_partitions(files_df.sparkSession),
        1 + estimate_size_bytes(files_df) // MIN_BYTES_PER_TASK,
    )
    return lines_df.repartition(num_partitions, "file_id", chunk_id)


def read_lines_from_path(
    spark: SparkSession, path: str | list[str], layout: TableSpec
) -> DataFrame:
    """Read the files at ``path`` as numbered lines. Large files are read in parallel splits."""
    lines_df = (
        spark.read.text(path, lineSep="\n")
        .select(
            *_file_metadata_columns(),
            F.col("_metadata.file_block_start").alias("_split"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
        .where(F.col("line") != "")
        .withColumn("_read_order", F.monotonically_increasing_id())
    )
    splits_df = lines_df.groupBy("file_id", "_split").agg(
        F.count("*").alias("_lines"),
        F.min_by("line", "_read_order").alias("_first_line"),
    )
    file_window = Window.partitionBy("file_id").orderBy("_split")
    offsets_df = splits_df.select(
        "file_id",
        "_split",
        (F.sum("_lines").over(file_window) - F.col("_lines")).alias("_lines_before"),
        F.first("_first_line").over(file_window).alias("_header_line"),
    )
    with_header_df = _bind_header(offsets_df, F.col("_header_line"), layout).drop(
        "_header_line"
    )
    split_window = Window.partitionBy("file_id", "_split").orderBy("_read_order")
    line_no = F.col("_lines_before") + F.row_number().over(split_window) - 1
    return join_aggregates(lines_df, with_header_df, ["file_id", "_split"]).select(
        *FILE_COLUMNS, *_BINDING, line_no.cast("int").alias("line_no"), "line"
    )


def stream_file_paths(spark: SparkSession, path: str) -> DataFrame:
    """Stream the paths of files arriving at ``path`` without opening the files."""
    listing_df = (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .load(path)
    )
    return listing_df.select("path")


def read_lines_from_batch(files_df: DataFrame, layout: TableSpec) -> DataFrame:
    """Read numbered lines from a micro-batch of file bodies or file paths.

    Collecting the paths is safe because the stream limits files per batch. The files themselves
    are read in splits.
    """
    if "body" in files_df.columns:
        return read_lines_from_bodies(files_df, layout)
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in files_df.collect()
    ]
    return read_lines_from_path(files_df.sparkSession, escaped_paths, layout)


def _file_metadata_columns() -> list[Column]:
    """Return the file ID (a hash of path, size and mtime), file name and arrival time (mtime)."""
    metadata = F.col("_metadata")
    modified_at = metadata["file_modification_time"]
    return [
        F.xxhash64(metadata["file_path"], metadata["file_size"], modified_at).alias(
            "file_id"
        ),
        metadata["file_name"].alias("file_name"),
        modified_at.alias("arrived_at"),
    ]


def _bind_header(df: DataFrame, header_line: Column, layout: TableSpec) -> DataFrame:
    """Add the header's field count and each declared column's index in it (-1 if missing)."""
    header = F.col("_header")
    positions = [
        F.coalesce(F.array_position(header, CSV_HEADERS[name]).cast("int"), F.lit(0))
        - 1
        for name in layout.columns
    ]
    return df.withColumn("_header", split_fields(header_line)).select(
        *df.columns,
        F.size(header).alias("_field_count"),
        F.array(*positions).alias("_positions"),
    )


def parse_lines(lines: DataFrame, layout: TableSpec) -> DataFrame:
    """Parse lines into typed columns. ``reason`` holds a data line's first error, or null if valid.

    Columns missing from the file are null, and line 0 lists their headers in ``absent_headers``.
    """
    actual_count = F.size("_fields")
    expected_count = F.col("_field_count")
    count_error = F.format_string(
        "%d fields instead of %d", actual_count, expected_count
    )
    parsed_columns = {}
    errors = [F.when(actual_count != expected_count, count_error)]
    for index, name in enumerate(layout.columns):
        raw_value = missing_to_null(F.get("_fields", F.col("_positions")[index]))
        parsed_columns[name] = parse_value(raw_value, COLUMN_TYPES[name])
        type_error = f"{CSV_HEADERS[name]} is not a valid {COLUMN_TYPES[name]}"
        errors.append(
            F.when(parsed_columns[name].isNull() & raw_value.isNotNull(), type_error)
        )
    for key in layout.keys:
        errors.append(
            F.when(parsed_columns[key].isNull(), f"{CSV_HEADERS[key]} is missing")
        )
    return lines.withColumn("_fields", split_fields(F.col("line"))).select(
        *FILE_COLUMNS,
        "line_no",
        "line",
        *(column.alias(name) for name, column in parsed_columns.items()),
        F.when(is_data_line(), F.coalesce(*errors)).alias("reason"),
        F.when(~is_data_line(), _missing_headers(layout)).alias("absent_headers"),
    )


def _missing_headers(layout: TableSpec) -> Column:
    # The lambda also disables whole-stage codegen for the entire projection. With codegen, it
    # would become one method too large for the JVM to compile, making parsing three times slower.
    headers = literal_array([CSV_HEADERS[name] for name in layout.columns], "string")
    missing = F.filter(headers, lambda _, index: F.get("_positions", index) < 0)
    return F.array_join(F.sort_array(missing), ",")


def is_data_line() -> Column:
    return F.col("line_no") > 0


def summarise_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with missing headers, data and bad line counts, and first error."""
    bad_line_no = F.when(F.col("reason").isNotNull(), F.col("line_no"))
    return parsed_df.groupBy(*FILE_COLUMNS).agg(
        F.max("absent_headers").alias("absent_headers"),
        F.count_if(is_data_line()).alias("data_lines"),
        F.count("reason").alias("bad_lines"),
        F.min(bad_line_no).alias("first_bad_line"),
        F.min_by("reason", bad_line_no).alias("first_reason"),
    )

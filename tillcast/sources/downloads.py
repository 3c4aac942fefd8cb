"""Export predictions as CSV, with one directory per input file."""

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import get_shuffle_partitions, make_task_function
from tillcast.sources.files import Folder

LINES_PER_OUTPUT_CHUNK = 20_000

_COLUMNS = ("line_no", "prediction")


def export_predictions_by_file(predictions: DataFrame, path: str) -> None:
    """Write ``line_no`` and ``prediction`` to a new directory, partitioned by ``file_id``.

    A small input produces one output file; a large one is split across tasks. A ``_SUCCESS``
    marker indicates that the export is complete.
    """
    spark = predictions.sparkSession
    chunked_df = predictions.withColumn(
        "chunk", F.floor(F.col("line_no") / LINES_PER_OUTPUT_CHUNK)
    )
    # Creating many small files is slow regardless of data size, so use a fixed partition count.
    repartitioned_df = chunked_df.repartition(
        get_shuffle_partitions(spark), "file_id", "chunk"
    )
    mounted_path = Folder(spark, path).mounted_path()
    if mounted_path:
        _write_to_mounted_dir(repartitioned_df, Path(mounted_path))
    else:
        sorted_df = repartitioned_df.select("file_id", *_COLUMNS).sortWithinPartitions(
            "file_id", "line_no"
        )
        sorted_df.write.partitionBy("file_id").csv(path, header=True)


def _write_to_mounted_dir(chunked_df: DataFrame, root: Path) -> None:
    """Write files to a mounted directory directly from the tasks, bypassing Spark's writer.

    Without Hadoop's native library, Spark's writer spawns a ``chmod`` process for every directory,
    file and checksum on a mounted path. The driver then moves the directories into place serially.
    """
    lines = F.collect_list(
        F.struct("line_no", F.to_csv(F.struct(*_COLUMNS)).alias("line"))
    )
    csv_chunks_df = chunked_df.groupBy("file_id", "chunk").agg(
        F.array_join(F.sort_array(lines)["line"], "\n").alias("text")
    )
    root.mkdir(parents=True)
    csv_chunks_df.mapInArrow(
        make_task_function(_write_chunks, root=root), "files long"
    ).collect()
    (root / "_SUCCESS").touch()


def _write_chunks(
    batches: Iterator[pa.RecordBatch], root: Path
) -> Iterator[pa.RecordBatch]:
    """Write each chunk atomically under a deterministic name, so task retries are idempotent."""
    file_count = 0
    for batch in batches:
        for row in batch.to_pylist():
            partition_dir = root / f"file_id={row['file_id']}"
            partition_dir.mkdir(exist_ok=True)
            temp_path = partition_dir / f".{uuid.uuid4().hex}.tmp"
            temp_path.write_bytes(f"{','.join(_COLUMNS)}\n{row['text']}\n".encode())
            temp_path.replace(partition_dir / f"part-{row['chunk']:05d}.csv")
        file_count += len(batch)
    yield pa.record_batch({"files": [file_count]})

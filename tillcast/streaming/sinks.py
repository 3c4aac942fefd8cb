"""Streaming sink helpers that provide exactly-once processing across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillcast.sources.files import Folder
from tillcast.sources.scratch import scratch_scope
from tillcast.sources.versioned import VersionedTable


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint under ``root``.

    ``trigger_interval`` is a processing-time interval, such as '30 seconds'. If it is None, the
    query processes all available data and stops. Scratch tables are removed after each batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    entries = Folder(stream_df.sparkSession, root).names()
    if entries and "checkpoint" not in entries:
        raise ValueError(
            f"{root} has content but no checkpoint, so rows would be added twice"
        )
    trigger_options = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).trigger(
        **trigger_options
    )
    return writer.option("checkpointLocation", f"{root}/checkpoint").start()


def merge_batch(
    table: VersionedTable,
    batch_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> set[str]:
    """Merge a micro-batch into ``table`` and return the names of the affected partitions.

    ``merge_fn`` reduces the union of existing and new rows to the updated partition contents. The
    table is the stream's only state, so late data is never dropped and no state accumulates in
    memory. The batch ID is committed with the data, so a replayed batch is detected and skipped.
    """
    affected_partitions = table.partitions_of(batch_df)
    if not is_batch_applied(table.last_batch, batch_id):
        combined_df = table.read(affected_partitions).unionByName(
            batch_df, allowMissingColumns=True
        )
        table.replace(
            table.gathered(merge_fn(combined_df)), affected_partitions, batch_id
        )
    return affected_partitions


def is_batch_applied(last_batch_id: int | None, batch_id: int) -> bool:
    """Return whether the batch is a replay of the last one committed before the stream stopped."""
    if last_batch_id is not None and batch_id < last_batch_id:
        raise RuntimeError(
            f"the table is at batch {last_batch_id} but the stream at {batch_id}: "
            "its checkpoint was lost or belongs to another table"
        )
    return batch_id == last_batch_id

"""Pack tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths is collected to the driver, where ``patterns`` builds a packing
plan from it. Pieces are then numbered within each length, and that row number determines each
piece's sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import make_task_function
from tillcast.llm.corpus import Corpus, working_space
from tillcast.llm.offsets import with_row_numbers
from tillcast.llm.patterns import Pattern, plan_patterns
from tillcast.llm.ragged import Ragged, concat_ranges
from tillcast.llm.tokens import Encoding
from tillcast.sources.tables import create_small_dataframe

_PIECES_SCHEMA = "key long, doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "length long, first long, stop long, copies long, first_sequence long, first_offset long"


@dataclass(frozen=True)
class PackingResult:
    """Two DataFrames with one row per piece and the join keys ``key`` and ``piece``.

    ``pieces`` has ``doc_id``, ``start`` (the token offset within the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). ``places`` has ``sequence_id`` and
    ``offset``. Piece numbers, sequence ids and offsets are zero-based and leave no gaps.
    """

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence: its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
        assigned_pieces = self.pieces.join(self.places, ["key", "piece"])
        sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
        return (
            assigned_pieces.groupBy("sequence_id")
            .agg(sorted_parts.alias("parts"))
            .select(
                "sequence_id",
                F.aggregate(
                    "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
                ).alias("ids"),
                F.col("parts.doc_id").alias("doc_ids"),
                F.col("parts.offset").alias("offsets"),
            )
        )


def pack_documents(
    docs: DataFrame, encoding: Encoding, capacity: int = 2048
) -> PackingResult:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full length. A null or empty text yields a piece containing only the end-of-text
    token, and duplicate rows are packed separately. See ``tillcast.llm.corpus`` for other edge
    cases.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    split_fn = make_task_function(
        _split_into_pieces, encoding=encoding, capacity=capacity
    )
    texts = Corpus.of(docs).rows.select("key", "doc_id", "text")
    with working_space(docs.sparkSession) as stage_result:
        pieces = stage_result(texts.mapInArrow(split_fn, _PIECES_SCHEMA), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count

    slots = create_small_dataframe(
        docs.sparkSession, _iter_slots(plan_patterns(histogram)), _SLOTS_SCHEMA
    )
    key_cols = ["key", "piece"]
    numbered_pieces = with_row_numbers(
        pieces.select(*key_cols, "length"),
        "number",
        "length",
        key_cols,
        int(histogram.sum()),
    )
    matched = numbered_pieces.join(F.broadcast(slots), "length").where(
        "first <= number AND number < stop"
    )
    assignments = matched.selectExpr(
        *key_cols,
        "first_sequence + (number - first) div copies AS sequence_id",
        "first_offset + (number - first) % copies * length AS offset",
    )
    return PackingResult(pieces, assignments)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch, token_ids in encoding.encode(batches):
        n_pieces = -(-token_ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        ends = (
            token_ids.lengths[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices),
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": Ragged.of_lengths(token_ids.values, lengths).to_binary(),
            }
        )


def _iter_slots(plan: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the piece number range and its target position for each length in each pattern."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for pattern in plan:
        offset = 0
        for length, copies in pattern.copies.items():
            first = assigned_counts[length]
            assigned_counts[length] += copies * pattern.repeats
            yield length, first, assigned_counts[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += pattern.repeats

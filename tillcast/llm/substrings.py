"""Exact substring deduplication using a distributed merge sort of suffixes.

A window is a substring of length ``min_bytes``. Sorting one suffix per window would shuffle
``min_bytes`` times the corpus size, so a sparse suffix array is used that still finds every match:

1. Each window has an anchor (minimizer), the position of its smallest hash. Identical windows have
   their anchors at the same offset, and adjacent windows usually share an anchor.
2. Anchors whose prefix is unique in the corpus cannot be in a repeated window and are skipped.
3. Each chunk sorts the suffixes at its remaining anchors and emits them as front-coded runs,
   partitioned by prefix, along with the few bytes preceding each suffix.
4. Each partition merges its runs with a loser tree, producing its slice of the suffix array and
   the longest common prefix (LCP) array. Duplicate windows are identified from those arrays.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillcast.execution import make_task_function
from tillcast.llm.corpus import Corpus, required_partitions
from tillcast.llm.frequencies import Chunks, Frequencies, fold
from tillcast.llm.ragged import (
    Ragged,
    run_start_mask,
    group_by_label,
    lengths_to_offsets,
)
from tillcast.llm.suffix_runs import front_code, merge_runs

PART_ANCHORS = 200_000

_WORD = 8
# Positions within a block fit in 16 bits, including the window that extends past its end.
_BLOCK = 1 << 15
_MAX_WINDOW = 1 << 12

_SUFFIX = np.dtype(
    [
        ("key", "<i8"),
        ("position", "<u4"),
        ("shared", "<u2"),
        ("rest", "<u2"),
        ("before", "<u2"),
    ]
)
_SPAN = np.dtype([("key", "<i8"), ("start", "<i8"), ("end", "<i8")])
_RUNS = "part long, suffixes binary, rests binary, befores binary, spans binary"
_RESULT = (
    "key long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
)


class _Anchors(NamedTuple):
    """Anchors and the spans covered by their windows, as byte offsets into a chunk."""

    position: np.ndarray
    start: np.ndarray
    end: np.ndarray
    fingerprint: np.ndarray


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that has an earlier occurrence.

    Texts are compared as UTF-8 bytes. An earlier occurrence starts in an earlier document or
    earlier in the same document, in which case the two may overlap. Substrings never cross document
    boundaries and are matched against the original input, so the first occurrence is kept.

    Returns one row per document: ``doc_id``, ``n_bytes``, the remaining bytes as ``kept``, and
    the maximal ``removed`` byte ranges, end exclusive. A range may split a multi-byte character.
    Nothing is removed from null, empty or short texts, and duplicate rows keep their text only in
    the first copy. See ``tillcast.llm.corpus`` for other edge cases.
    """
    if not _WORD <= min_bytes <= _MAX_WINDOW:
        raise ValueError(f"min_bytes must be from {_WORD} to {_MAX_WINDOW}")
    corpus = Corpus.of(docs)
    chunks = Chunks.of(corpus)
    anchor_spacing = (min_bytes - _anchor_length(min_bytes) + 2) / 2
    build_runs = partial(
        _build_sorted_runs,
        window=min_bytes,
        n_parts=required_partitions(chunks.n_bytes / anchor_spacing, PART_ANCHORS),
        hot_count=PART_ANCHORS,
    )
    compute_fingerprints = partial(_anchor_fingerprints, window=min_bytes)
    runs = chunks.map_with_frequencies(
        compute_fingerprints, anchor_spacing, build_runs, _RUNS
    )
    spans = runs.groupBy("part").applyInArrow(
        make_task_function(_merge_partition, window=min_bytes),
        "key long, start long, end long",
    )
    deduplicated = corpus.with_ids(chunks.map_with_rows(spans, _remove_spans, _RESULT))
    return deduplicated.select("doc_id", "n_bytes", "kept", "removed")


def _anchor_length(window: int) -> int:
    """Return the anchor length in bytes: long enough to be rare, short enough for wide spacing."""
    return max(_WORD, window * 2 // 5 // _WORD * _WORD)


def _anchor_fingerprints(texts: pa.Table, window: int) -> np.ndarray:
    return _find_anchors(Ragged.of_column(texts["text"]), window).fingerprint


def _find_anchors(texts: Ragged, window: int) -> _Anchors:
    n_windows = len(texts.values) - window + 1
    if n_windows <= 0:
        return _Anchors(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))
    words = np.ndarray(len(texts.values) - _WORD + 1, "<u8", texts.values, strides=(1,))
    n_candidates = window - _anchor_length(window) + 1
    block_anchors = []
    for base in range(0, n_windows, _BLOCK):
        stop = min(base + _BLOCK, n_windows) + n_candidates - 1
        minimizers = _leftmost_minima(words[base:stop], n_candidates)
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        block_anchors.append(np.stack([minimizers[run_starts], run_starts]) + base)
    anchors = np.concatenate(block_anchors, axis=1)
    position, start = anchors[:, run_start_mask(anchors[0])]
    end = np.append(start[1:], n_windows) - 1 + window
    doc_indices = np.searchsorted(texts.offsets, position, "right") - 1
    start = np.maximum(start, texts.offsets[doc_indices])
    end = np.minimum(end, texts.offsets[doc_indices + 1])
    fits_window = end - start >= window
    fingerprint = 0
    for offset in range(0, _anchor_length(window), _WORD):
        fingerprint = fold(fingerprint, words[position[fits_window] + offset])
    return _Anchors(
        position[fits_window], start[fits_window], end[fits_window], fingerprint
    )


def _leftmost_minima(words: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of ``width`` words."""
    packed = fold(0, words).astype(np.uint32) & 0xFFFF0000 | np.arange(
        len(words), dtype=np.uint32
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered += step
    return packed & 0xFFFF


def _build_sorted_runs(
    chunk: pa.Table, frequencies: Frequencies, window: int, n_parts: int, hot_count: int
) -> pa.Table:
    """Return one front-coded run per partition, plus the duplicate spans found within the chunk.

    Identical spans are deduplicated before the shuffle. To avoid skew, an anchor that is still too
    frequent for one partition is replaced by one suffix per window, partitioned by window hash.
    """
    texts = Ragged.of_column(chunk["text"])
    content = texts.values.tobytes()
    anchors = _find_anchors(texts, window)
    counts = frequencies.of(anchors.fingerprint)
    runs: dict[int, dict[tuple[bytes, bytes], int]] = defaultdict(dict)
    hot_spans: dict[bytes, int] = {}
    duplicate_spans: list[tuple[int, int]] = []

    def add_suffix(partition_key: int, start: int, position: int, end: int) -> None:
        entry = content[position:end], content[start:position]
        if runs[partition_key % n_parts].setdefault(entry, position) != position:
            duplicate_spans.append((start, end))

    columns = (column[counts > 1].tolist() for column in (*anchors, counts))
    for position, start, end, fingerprint, count in zip(*columns):
        if count <= hot_count:
            add_suffix(fingerprint, start, position, end)
        elif hot_spans.setdefault(content[start:end], start) != start:
            duplicate_spans.append((start, end))
        else:
            for i in range(start, end - window + 1):
                add_suffix(
                    xxhash.xxh3_64_intdigest(content[i : i + window]), i, i, i + window
                )

    locate = partial(_locate, keys=chunk["key"].to_numpy(), offsets=texts.offsets)
    rows = [
        {"part": part, **_serialize_run(run, locate), "spans": b""}
        for part, run in runs.items()
    ]
    starts, ends = np.array(duplicate_spans, np.int64).reshape(-1, 2).T
    keys, local_starts = locate(starts)
    spans = _merge_spans(keys, local_starts, local_starts + ends - starts)
    parts, spans_by_part = group_by_label(spans["key"] % n_parts, spans)
    empty_run = {"suffixes": b"", "rests": b"", "befores": b""}
    for part, part_spans in zip(parts.tolist(), spans_by_part.rows()):
        rows.append({"part": part, **empty_run, "spans": part_spans.tobytes()})
    schema = pa.schema(
        {"part": pa.int64(), **dict.fromkeys([*empty_run, "spans"], pa.binary())}
    )
    return pa.Table.from_pylist(rows, schema)


def _locate(
    places: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert chunk byte offsets to document keys and document-relative offsets."""
    doc_indices = np.searchsorted(offsets, places, "right") - 1
    return keys[doc_indices], places - offsets[doc_indices]


def _serialize_run(
    run: dict[tuple[bytes, bytes], int], locate: Callable
) -> dict[str, bytes]:
    entries = sorted(run)
    suffixes, befores = zip(*entries)
    lcps, tails = zip(*front_code(suffixes))
    packed = np.empty(len(entries), _SUFFIX)
    packed["key"], packed["position"] = locate(
        np.array([run[entry] for entry in entries])
    )
    packed["shared"] = lcps
    packed["rest"] = list(map(len, tails))
    packed["before"] = list(map(len, befores))
    return {
        "suffixes": packed.tobytes(),
        "rests": b"".join(tails),
        "befores": b"".join(befores),
    }


def _split(content: bytes, lengths: np.ndarray) -> Iterator[bytes]:
    return (
        content[start:stop]
        for start, stop in pairwise(lengths_to_offsets(lengths).tolist())
    )


def _merge_partition(part: pa.Table, window: int) -> pa.Table:
    suffixes = Ragged.of_column(part["suffixes"], _SUFFIX)
    spans = Ragged.of_column(part["spans"], _SPAN).values
    if len(suffixes.values):
        runs = [
            zip(run["shared"].tolist(), _split(tails, run["rest"]))
            for run, tails in zip(suffixes.rows(), part["rests"].to_pylist())
            if len(run)
        ]
        merged = np.fromiter(merge_runs(runs), [("run", "i4"), ("shared", "i4")])
        # Runs are stored contiguously, and the merge preserves the order within each run.
        ranks = np.argsort(merged["run"], kind="stable")
        befores = Ragged.of_column(part["befores"]).values.tobytes()
        repeats = _find_repeated_spans(
            suffixes.values, befores, ranks, merged["shared"].copy(), window
        )
        spans = np.concatenate([spans, repeats])
    return pa.table({name: np.ascontiguousarray(spans[name]) for name in _SPAN.names})


def _find_repeated_spans(
    suffixes: np.ndarray,
    befores: bytes,
    ranks: np.ndarray,
    shared: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the spans covered by each suffix's windows that also occur at an earlier suffix.

    Two windows starting ``lookback`` bytes before their anchors are equal if every LCP between
    their ``ranks`` is at least ``window - lookback``, and their reversed preceding bytes have an
    LCP of at least ``lookback``.
    """
    backward_ranks, backward_lcps = _sort_reversed_strings(befores, suffixes["before"])
    order = np.lexsort((suffixes["position"], suffixes["key"]))
    suffixes = suffixes[order]
    ranks = ranks[order]
    backward_ranks = backward_ranks[order]
    max_lookback = suffixes["before"].astype(np.int32)
    min_lookback = window - suffixes["shared"].astype(np.int32) - suffixes["rest"]
    nearest = np.full(len(suffixes), window)
    farthest = np.full(len(suffixes), -1)
    for lookback in range(max_lookback.max() + 1):
        candidates = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        forward_groups = np.cumsum(shared < window - lookback)[ranks[candidates]]
        backward_groups = np.cumsum(backward_lcps < lookback)[
            backward_ranks[candidates]
        ]
        duplicates = candidates[
            pd.Index(forward_groups << 32 | backward_groups).duplicated()
        ]
        nearest[duplicates] = np.minimum(nearest[duplicates], lookback)
        farthest[duplicates] = lookback
    matched = farthest >= 0
    positions = suffixes["position"][matched]
    return _merge_spans(
        suffixes["key"][matched],
        positions - farthest[matched],
        positions - nearest[matched] + window,
    )


def _sort_reversed_strings(
    content: bytes, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort ranks and LCP array of the reversed, zero-padded strings."""
    width = int(lengths.max()) + 1
    strings = np.fromiter(
        (string[::-1] for string in _split(content, lengths)), f"S{width}"
    )
    order = np.argsort(strings)
    byte_matrix = strings[order].view(np.uint8).reshape(-1, width)
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    return np.argsort(order), np.append(0, mismatches.argmax(axis=1))


def _merge_spans(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them in document order."""
    order = np.lexsort((starts, keys))
    # Texts are shorter than 2 ** 32 bytes, so this gives each document a disjoint offset range.
    doc_bases = np.cumsum(run_start_mask(keys[order])) << 32
    max_ends = np.maximum.accumulate(doc_bases + ends[order])
    is_start = doc_bases + starts[order] > np.append(0, max_ends)[:-1]
    spans = np.empty(np.count_nonzero(is_start), _SPAN)
    spans["key"], spans["start"] = keys[order[is_start]], starts[order[is_start]]
    spans["end"] = (max_ends - doc_bases)[np.roll(is_start, -1)]
    return spans


def _remove_spans(chunk: pa.Table, found: pa.Table) -> pa.Table:
    keys = chunk["key"].to_numpy()
    texts = Ragged.of_column(chunk["text"])
    spans = _merge_spans(*(found[name].to_numpy() for name in _SPAN.names))
    doc_indices = np.searchsorted(keys, spans["key"])
    starts = np.ascontiguousarray(spans["start"])
    ends = np.ascontiguousarray(spans["end"])
    boundaries = (np.stack([starts, ends]) + texts.offsets[doc_indices]).T.ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_removed = np.bincount(doc_indices, ends - starts, len(keys)).astype(np.int64)
    remaining = Ragged.of_lengths(texts.values[keep_mask], texts.lengths - n_removed)
    removed = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(keys))).astype(
            np.int32
        ),
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )
    return pa.table(
        {
            "key": keys,
            "n_bytes": texts.lengths,
            "kept": remaining.to_binary(),
            "removed": removed,
        }
    )

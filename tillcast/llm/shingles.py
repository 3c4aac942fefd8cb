"""Compute word shingles of texts as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.frequencies import fold
from tillcast.llm.ragged import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)


def shingle_sets(texts: pa.ChunkedArray, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes = _hash_words(texts.combine_chunks())
    n_words = word_hashes.lengths
    offsets = lengths_to_offsets(np.where(n_words > 0, np.maximum(n_words, width), 0))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes.values
    hashes = 0
    for shift in range(width):
        hashes = fold(hashes, padded[shift : shift + offsets[-1]])
    n_shingles = np.maximum(np.diff(offsets) - width + 1, 0)
    shingles = Ragged.of_lengths(
        hashes[concat_ranges(offsets[:-1], n_shingles)], n_shingles
    )
    for row in shingles.rows():
        row.sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.offsets[:-1][n_shingles > 0]] = True
    return shingles.where(distinct_mask)


def _hash_words(texts: pa.Array) -> Ragged:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashed = Ragged.of_lengths(
        hashes[encoded.indices.to_numpy()], word_lists.value_lengths().to_numpy()
    )
    return hashed.where(pc.binary_length(words).to_numpy() > 0)

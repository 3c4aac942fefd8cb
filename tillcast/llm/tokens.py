"""Convert texts to token ids using a ``tokenizers`` file.

These tokenizers split a text into words and encode each independently, and most words repeat.
Texts are therefore pre-split at boundaries the tokenizer would use anyway. Each new word is
encoded by the library once, and later occurrences are served from a cache.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillcast.llm.ragged import Ragged, rebatch_by_text_size

TOKEN = np.dtype("<u4")
SLICE_BYTES = 2 << 20
MEMORY_BYTES = 64 << 20

_OTHER, _SPACE, _NEWLINE, _VISIBLE, _LETTER, _MARK, _LEAD = range(7)
_KINDS = {
    **dict.fromkeys(range(0x21, 0x7F), _VISIBLE),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(b",.;:!?", _MARK),
    # Lead bytes of the two-byte UTF-8 ranges that contain no whitespace.
    **dict.fromkeys(range(0xC3, 0xE0), _LEAD),
    ord(" "): _SPACE,
    ord("\n"): _NEWLINE,
}
_KIND_OF_BYTE = bytes(_KINDS.get(byte, _OTHER) for byte in range(256))
_PROBES = ("The", "of", "é", "7", "'s", ".", ",", ";", ":", "!", "?", " ", "\n")


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer and its end-of-document token id."""

    shared: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoding":
        """Broadcast the tokenizer file at ``path``, which only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(spark.sparkContext.broadcast({"definition": definition}), end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield batch slices with the token ids of each ``text``, including the end token."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(Tokenizer.from_str(state["definition"]))
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            ids = state["encoder"].encode(Ragged.of_column(batch["text"]))
            terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
            yield batch, Ragged.of_lengths(terminated_ids, ids.lengths + 1)


class WordEncoder:
    """Cached equivalent of ``tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    Caches up to ``MEMORY_BYTES`` of words and their token ids. Falls back to encoding whole texts
    if pre-splitting changes the result for a probe string covering every kind of word boundary.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._forget()
        self.cuts_words = True
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "".join(map("".join, product(_PROBES, repeat=3)))
        probe += "".join(f"a {token} a{token}.\n{token}\na" for token in added_tokens)
        probe_ids = self.encode(Ragged.of_column(pa.array([probe]))).values.tolist()
        self.cuts_words = (
            probe_ids == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text, given as UTF-8 bytes."""
        if (
            self._words.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > MEMORY_BYTES
        ):
            self._forget()
        boundaries = (
            _word_boundaries(texts) if self.cuts_words else np.unique(texts.offsets)
        )
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = Ragged.of_lengths(np.empty(0, TOKEN), [])

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, caching any misses. ``words`` must be distinct."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        values = [self._ids.values]
        offsets = [self._ids.offsets]
        for batch in batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), 256
        ):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            values.append(np.array(encoded.ids, TOKEN))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._ids = Ragged(np.concatenate(values), np.concatenate(offsets))
        self._words = pa.concat_arrays([self._words, words])


def _word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries and of safe split points for a BPE tokenizer.

    It is safe to split before whitespace that follows a visible character, between a letter and a
    punctuation mark, and after a single newline between visible characters.
    """
    kinds = np.frombuffer(texts.values.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    is_visible = kinds >= _VISIBLE
    is_visible[1:] |= kinds[:-1] == _LEAD
    is_newline = kinds == _NEWLINE
    is_boundary = np.zeros(len(kinds) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((kinds[1:] == _SPACE) | is_newline[1:])
    is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)

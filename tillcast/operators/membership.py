"""Semi and anti joins against a key set that avoid shuffling most non-matching rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import fits_broadcast
from tillcast.sources.scratch import stage

BITS_PER_KEY = 12
# Each Bloom filter page has 16 words of 64 bits, so this caps the filter at 64 MB.
MAX_PAGES = 2**19

_WORDS = 16
_HASH = "_key_hash"
_MAYBE = "_maybe_listed"


class KeySet:
    """The set of keys in ``keys_df``, which must have only key columns. Null keys never match.

    Key sets too large to broadcast use a bounded-size Bloom filter to prefilter rows before the
    join. A saturated filter yields more false positives but does not change join results.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self._listed = keys_df
        self._keys = keys_df.columns
        self._filter = None
        if not fits_broadcast(keys_df):
            num_pages = min(
                keys_df.count() * BITS_PER_KEY // (64 * _WORDS) + 1, MAX_PAGES
            )
            self._page = F.pmod(F.shiftright(_HASH, 22), num_pages)
            words = [
                F.bit_or(F.when(_word_index() == i, _bits())) for i in range(_WORDS)
            ]
            hashes = keys_df.select(self._hash()).repartition(self._page)
            pages = hashes.groupBy(self._page.alias("_page")).agg(
                F.array(*words).alias("_words")
            )
            self._filter = F.broadcast(stage(pages, "key-filter"))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows, possibly with false positives, without a shuffle."""
        if self._filter is None:
            return rows.join(F.broadcast(self._listed), self._keys, "left_semi")
        return self._marked(rows).where(_MAYBE).drop(_MAYBE)

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set (semi join)."""
        prefiltered = rows if self._filter is None else self.candidates(rows)
        return prefiltered.join(self._listed, self._keys, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set (anti join)."""
        unshuffled, shuffled = self.outside_in_parts(rows)
        return unshuffled.unionByName(shuffled)

    def outside_in_parts(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`outside` split into unshuffled rows and shuffled false positives."""
        if self._filter is None:
            return rows.join(
                F.broadcast(self._listed), self._keys, "left_anti"
            ), rows.limit(0)
        unshuffled = self._marked(rows).where(~F.col(_MAYBE)).drop(_MAYBE)
        return unshuffled, self.candidates(rows).join(
            self._listed, self._keys, "left_anti"
        )

    def _hash(self) -> Column:
        key_cols = (
            F.col(field.name).try_cast(field.dataType) for field in self._listed.schema
        )
        return F.xxhash64(*key_cols).alias(_HASH)

    def _marked(self, rows: DataFrame) -> DataFrame:
        hashed = rows.select("*", self._hash()).withColumn("_page", self._page)
        might_contain = (
            F.get("_words", _word_index()).bitwiseAND(_bits()).eqNullSafe(_bits())
        )
        joined = hashed.join(self._filter, "_page", "left")
        return joined.select(*rows.columns, might_contain.alias(_MAYBE))


def _hash_bits(shift: int, modulus: int) -> Column:
    return F.shiftright(_HASH, shift).bitwiseAND(modulus - 1).cast("int")


def _word_index() -> Column:
    return _hash_bits(18, _WORDS)


def _bits() -> Column:
    """Return a key's bitmask within its word, built from three hash-derived bit positions."""
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, _hash_bits(shift, 64)) for shift in (0, 6, 12)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

"""Pre-filter rows by approximate key membership, without shuffling them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName

# Maximum number of 64-bit words in the bitmap, which also caps the number of rows broadcast.
WORDS = 2**20

_HASH_COL = "_sieve_hash"
_PASSES_FILTER_COL = "_passes"


@dataclass(frozen=True)
class Sieve:
    """A null-safe, single-hash Bloom filter. It has false positives but no false negatives.

    Its size is bounded: more keys only raise the false positive rate, by about 1.5% per million.
    Rows with the same key always get the same result, provided the key types match everywhere.
    """

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[ColumnOrName]) -> "Sieve":
        """Build a filter from the keys in ``df``."""
        word_index, bit_mask = _place(xxhash64(*keys))
        return cls(
            df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
        )

    def marked(
        self, rows: DataFrame, keys: Sequence[ColumnOrName], name: str
    ) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row passes the filter."""
        word_index, bit_mask = _place(col(_HASH_COL))
        hashed = rows.withColumn(_HASH_COL, xxhash64(*keys))
        joined = hashed.join(broadcast(self.words), word_index == col("_word"), "left")
        might_contain = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
        return joined.withColumn(name, might_contain).drop(_HASH_COL, "_word", "_bits")

    def passing(self, rows: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return (
            self.marked(rows, keys, _PASSES_FILTER_COL)
            .filter(_PASSES_FILTER_COL)
            .drop(_PASSES_FILTER_COL)
        )

    def held_back(self, rows: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return (
            self.marked(rows, keys, _PASSES_FILTER_COL)
            .filter(~col(_PASSES_FILTER_COL))
            .drop(_PASSES_FILTER_COL)
        )


def _place(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftrightunsigned(key_hash, 6).bitwiseAND(WORDS - 1), bit_mask

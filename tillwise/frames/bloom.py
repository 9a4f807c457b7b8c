"""Blocked Bloom filters built from DataFrame aggregates: each hash sets a few bits in one 64-bit word.

A filter only determines which rows are shuffled. It has no false negatives and is always followed by an exact
check, so an undersized filter affects performance but not correctness.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    floor,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillwise.frames.scratch import materialize, materialize_with_aggregates

# Filters are folded to at most this many words before broadcast: 128 MB, enough for about 100 million hashes.
MOST_WORDS = 2**24

_BITS_PER_HASH = 3
_WORDS_PER_PAGE = 16

# Maximum hashes per word during duplicate detection and in the returned filter, respectively.
_SEEN_PER_WORD, _KEPT_PER_WORD = 2, 4


class BloomFilter(NamedTuple):
    """A Bloom filter of `size` words, stored in `pages` as one array of words per row."""

    pages: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, row_count: int, max_words: int = MOST_WORDS
    ) -> "BloomFilter":
        """Build a filter of all `key` values in `df`, sized for `row_count` rows."""
        key_hash = xxhash64(key)
        words_df = df.select(key_hash.alias("word"), _bit_mask(key_hash).alias("bits"))
        return cls._folded(
            words_df, min(_next_power_of_two(row_count // _KEPT_PER_WORD), max_words)
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_words: int = MOST_WORDS
    ) -> "BloomFilter":
        """Build a filter of the duplicate keys in `df`.

        The filter of all keys grows with the input and stays distributed; its words are combined map-side before
        the shuffle. Only the sparse filter of bits set more than once is folded and returned.
        """
        hashes_df, row_count = materialize_with_aggregates(
            df.select(xxhash64(key).alias("hash")), F.count("*")
        )
        num_words = _next_power_of_two(row_count // _SEEN_PER_WORD)
        mask = _bit_mask(col("hash"))
        word_stats_df = hashes_df.groupBy(
            pmod("hash", lit(num_words)).alias("word")
        ).agg(
            bit_or(mask).alias("once"),
            bit_xor(mask).alias("odd"),
            F.sum(bit_count(mask)).alias("hits"),
        )
        # Bits with an even hit count were set at least twice. If there are extra hits, any bit may have had three.
        even_bits = col("once").bitwiseXOR(col("odd"))
        duplicate_bits = when(
            col("hits") == bit_count("once") + bit_count(even_bits), even_bits
        ).otherwise(col("once"))
        words_df, nonzero_count = materialize_with_aggregates(
            word_stats_df.select("word", duplicate_bits.alias("bits")).filter(
                "bits != 0"
            ),
            F.count("*"),
        )
        return cls._folded(
            words_df,
            min(
                _next_power_of_two(nonzero_count // _KEPT_PER_WORD),
                num_words,
                max_words,
            ),
        )

    @classmethod
    def _folded(cls, words_df: DataFrame, num_words: int) -> "BloomFilter":
        page, offset = _word_address(col("word"), num_words)
        page_words = (
            bit_or(when(offset == i, col("bits")).otherwise(0))
            for i in range(_WORDS_PER_PAGE)
        )
        return cls(
            materialize(
                words_df.groupBy(page.alias("_page")).agg(
                    array(*page_words).alias("_words")
                )
            ),
            num_words,
        )

    def divide(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`, without a shuffle."""
        probed_df, may_match = self.probe(df, key)
        return probed_df.filter(may_match).select(*df.columns), probed_df.filter(
            ~may_match
        ).select(*df.columns)

    def probe(self, df: DataFrame, key: Column) -> tuple[DataFrame, Column]:
        """Return `df` with helper columns, and a predicate on them that is true if `key` may be in the filter."""
        (page, offset), mask = _word_address(col("_hash"), self.size), _bit_mask(
            col("_hash")
        )
        probed_df = df.withColumn("_hash", xxhash64(key)).join(
            broadcast(self.pages), page == col("_page"), "left"
        )
        may_match = coalesce(get("_words", offset), lit(0)).bitwiseAND(mask) == mask
        return probed_df, may_match


def _next_power_of_two(count: int) -> int:
    """Return the smallest power of two above `count`, so that a larger filter can be folded into a smaller one."""
    return 1 << count.bit_length()


def _word_address(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    word_index = pmod(key_hash, lit(num_words))
    return floor(word_index / _WORDS_PER_PAGE), (word_index % _WORDS_PER_PAGE).cast(
        "int"
    )


def _bit_mask(key_hash: Column) -> Column:
    """Build a word's bit mask from the high bits of the hash. The low bits select the word."""
    positions = (
        shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_HASH)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

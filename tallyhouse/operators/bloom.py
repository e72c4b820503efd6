"""A Bloom filter for key sets that are too large to broadcast."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.sources.scratch import materialize

_BITS_PER_KEY = 16
# A block is 64 words of 64 bits, so six hash bits select a word or a bit.
_BITS_PER_BLOCK = 64
# Caps the filter at 32 MB. Beyond that capacity, the false positive rate increases.
_MAX_BLOCKS = 2**16


class BloomFilter:
    """Identifies most rows with no match in ``keys``, without shuffling the probed DataFrame."""

    def __init__(self, keys: DataFrame):
        self._types = set(keys.dtypes)
        required_blocks = math.ceil(keys.count() * _BITS_PER_KEY / _BITS_PER_BLOCK**2)
        key_hash = xxhash64(*keys.columns)
        self._word, *bit_positions = (
            shiftright(key_hash, 6 * n).bitwiseAND(_BITS_PER_BLOCK - 1).cast("int")
            for n in range(5)
        )
        bit_masks = (
            call_function("shiftleft", lit(1).cast("bigint"), bit)
            for bit in bit_positions
        )
        self._mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
        self._block = shiftrightunsigned(key_hash, 30) % min(
            max(required_blocks, 1), _MAX_BLOCKS
        )

        key_masks = keys.select(self._block, self._word, self._mask).toDF(
            "block", "word", "mask"
        )
        words = key_masks.repartition("block").groupBy("block", "word")
        words = words.agg(bit_or("mask").alias("mask"))
        sparse_words = map_from_entries(collect_list(struct("word", "mask"))).alias(
            "filled"
        )
        word_indices = sequence(lit(0), lit(_BITS_PER_BLOCK - 1))
        dense_words = transform(
            word_indices, lambda i: zero_if_null(try_element_at("filled", i))
        )
        blocks = words.groupBy("block").agg(sparse_words).select("block", dense_words)
        self._blocks = materialize(blocks.toDF("bloom_block", "bloom_words"))

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (definite non-matches, possible matches)."""
        probed = self._probed(df)
        might_match = self._passes(df)
        columns = df.columns
        return probed.filter(~might_match).select(*columns), probed.filter(
            might_match
        ).select(*columns)

    def thin(self, df: DataFrame, spared: Column) -> DataFrame:
        """Drop definite non-matches from ``df``, except rows where ``spared`` is true."""
        return self._probed(df).filter(spared | self._passes(df)).select(*df.columns)

    def _probed(self, df: DataFrame) -> DataFrame:
        blocks = broadcast(self._blocks)
        return df.withColumn("bloom_block", self._block).join(
            blocks, "bloom_block", "left"
        )

    def _passes(self, df: DataFrame) -> Column:
        # Equal values of different types hash differently, so pass all rows on a type mismatch.
        if not self._types <= set(df.dtypes):
            return lit(True)
        return (
            get("bloom_words", self._word).bitwiseAND(self._mask).eqNullSafe(self._mask)
        )

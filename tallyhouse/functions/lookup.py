"""Constant lookup tables inlined in column expressions to avoid the cost of a join."""

from collections.abc import Callable, Collection, Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    call_function,
    from_json,
    get,
    greatest,
    least,
    lit,
)

# Bits in a bigint, excluding the sign bit.
_BITS_PER_WORD = 63


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array. Unlike ``lit``, this avoids a JVM call per element."""
    return from_json(lit(str(list(values))), "array<bigint>")


def build_rank_lookup(members: Collection[int]) -> Callable[[Column], Column]:
    """Return a function that counts the ``members`` (e.g. day numbers) at or below a value.

    Members are encoded as a bitmap over their range, with a cumulative count per word. Lookups
    take constant time, whereas a large CASE expression would exceed code generation limits.
    """
    base, max_member = min(members) - 1, max(members)
    words = [0] * ((max_member - base) // _BITS_PER_WORD + 1)
    for member in members:
        word_idx, bit_idx = divmod(member - base, _BITS_PER_WORD)
        words[word_idx] |= 1 << bit_idx
    bitmap = integer_array(words)
    prefix_counts = integer_array(accumulate(map(int.bit_count, words), initial=0))

    def rank(value: Column) -> Column:
        offset = least(greatest(value, lit(base)), lit(max_member)) - base
        word_idx = (offset / _BITS_PER_WORD).cast("int")
        bit_idx = (offset % _BITS_PER_WORD).cast("int")
        shifted_word = call_function(
            "shiftleft", get(bitmap, word_idx), _BITS_PER_WORD - bit_idx
        )
        return get(prefix_counts, word_idx) + bit_count(shifted_word)

    return rank

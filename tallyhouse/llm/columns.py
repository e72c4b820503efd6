"""Column expressions and DataFrame helpers shared by the corpus operators. All run in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    get,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.lookup import integer_array
from tallyhouse.operators.ranking import get_top_n

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: ColumnOrName = "text") -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def hash_key(*cols: ColumnOrName) -> Column:
    """Return a non-null 128-bit hash key that distinguishes null inputs from all other values."""
    hash_inputs = [part for col in cols for part in (isnull(col), as_column(col))]
    return concat_ws(
        "-", *(F.hex(xxhash64(lit(seed), *hash_inputs)) for seed in (1, 2))
    )


def uniform(*cols: ColumnOrName) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2**53


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element of an array whose lambda references it.
    """
    return transform(array(value), lambda x: func(x))[0]


def count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ascending ``sorted_values`` that are at most ``value``, using binary search."""
    if not sorted_values:
        return lit(0)
    sorted_array = integer_array(sorted_values)
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            return acc + when(
                get(sorted_array, acc + step - 1) <= target, step
            ).otherwise(0)

        return aggregate(steps, lit(0), advance)

    return bind(value, binary_search)


def wrap_rows_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Return ``row_key`` and a ``row`` struct that nests all columns to avoid name collisions."""
    return df.select(key.alias("row_key"), struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Keep an arbitrary row per key, in ``wrap_rows_with_key`` format. Joins on the key need no reshuffle."""
    return get_top_n(wrap_rows_with_key(df, key), 1, ["row_key"], per=["row_key"]).drop(
        "place"
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, selected and ordered by hash.

    A plain top-N would send ``limit`` rows from every task to a single task. Filtering first
    reduces this to about twice ``limit`` rows across all tasks.
    """
    sample_key = uniform(*df.columns)
    return (
        df.filter(sample_key * df.count() < 2 * limit + 20)
        .distinct()
        .orderBy(sample_key)
        .limit(limit)
    )

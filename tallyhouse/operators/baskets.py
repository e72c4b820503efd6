"""Exact co-occurrence counts for frequent item pairs in baskets of any size.

Items below the minimum support cannot be part of a frequent pair and are pruned first.

Enumerating pairs is cheap only for small baskets. Large baskets go through a prefix filter
(Chaudhuri et al., ICDE 2006): a pair that shares k baskets must share one outside the k - 1 largest
of both items. Each item's k - 1 largest baskets are therefore held out of pair generation and only
probed for candidates found elsewhere. Even a basket containing every item costs only a lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.joins import (
    look_up,
    prepare_for_skew_join,
    repartition_by_keys,
    sum_by,
    sum_sparse,
    estimate_task_count,
)
from tallyhouse.operators.ranking import get_top_n
from tallyhouse.sources.scratch import materialize, temporary_tables

# Maximum number of items whose pairs are enumerated in one step.
BLOCK_SIZE = 32

_PAIR_COLUMNS = ["item_a", "item_b"]
# Estimated pairs per input row, used to size tasks.
_PAIRS_PER_ROW = 4
# Lanes are hash buckets of baskets, which are in turn hash-partitioned across tasks. With only one
# per task, collisions would give some tasks several and leave others idle.
_LANES_PER_TASK = 16


class Baskets:
    """Market basket analysis over (``basket``, ``item``) rows. Duplicate rows are ignored."""

    def __init__(self, rows: DataFrame, block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        self._rows = materialize(rows.distinct())
        self._item_counts = materialize(self._rows.groupBy("item").count())

    def count(self) -> int:
        return self._rows.select("basket").distinct().count()

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the ``count`` of baskets that contain it."""
        return self._item_counts

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return pairs ``item_a`` < ``item_b`` with basket count ``together`` >= ``min_support``."""
        with temporary_tables() as retained:
            small_basket_rows, large_basket_rows = self._by_basket_size(min_support)
            largest = get_top_n(
                large_basket_rows,
                min_support - 1,
                [desc("size"), "basket"],
                per=["item"],
            )
            held_out = largest.groupBy("item").agg(collect_list("basket").alias("held"))
            held_out = materialize(held_out)
            prefix_rows = look_up(
                large_basket_rows, held_out, "item", ["basket"], "left"
            )
            prefix_rows = prefix_rows.filter(
                ~array_contains("held", col("basket")).eqNullSafe(True)
            )
            prefix_rows = materialize(prefix_rows.select("basket", "item"))

            tasks = estimate_task_count(self._rows, growth=_PAIRS_PER_ROW)
            tiled_pairs = self._pairs_by_tile(prefix_rows).withColumn(
                "together", lit(1)
            )
            partial_counts = self._pairs_of_small(small_basket_rows, tasks).union(
                tiled_pairs
            )
            pair_counts = sum_by(
                repartition_by_keys(partial_counts, _PAIR_COLUMNS, tasks),
                _PAIR_COLUMNS,
                ["together"],
            )
            # Nearly all pairs are below the minimum support, and can reach it only if both items
            # have held-out baskets.
            for item_col in _PAIR_COLUMNS:
                held_out_filter = BloomFilter(
                    held_out.select(col("item").alias(item_col))
                )
                pair_counts = held_out_filter.thin(
                    pair_counts, spared=col("together") >= min_support
                )
            candidates = pair_counts = materialize(pair_counts)
            for side in "ab":
                item_col, held_col = f"item_{side}", f"held_{side}"
                held_out_lookup = held_out.toDF(item_col, held_col)
                candidates = look_up(
                    candidates,
                    held_out_lookup,
                    item_col,
                    _PAIR_COLUMNS,
                    "left",
                    pair_counts,
                    sized=True,
                )
                candidates = candidates.filter(
                    col("together") + zero_if_null(array_size(held_col)) >= min_support
                )
            candidates = materialize(candidates)

            held_out_counts = self._shared_held_out(candidates, large_basket_rows)
            totals = sum_by(
                candidates.select(*_PAIR_COLUMNS, "together").union(held_out_counts),
                _PAIR_COLUMNS,
                ["together"],
            )
            retained.append(materialize(totals.filter(col("together") >= min_support)))
        return retained[0]

    def _by_basket_size(self, min_support: int) -> tuple[DataFrame, DataFrame]:
        """Drop items below ``min_support`` and return (small-basket rows, large-basket rows)."""
        frequent_items = self._item_counts.filter(col("count") >= min_support).select(
            "item"
        )
        rows = materialize(
            look_up(self._rows, frequent_items, "item", ["basket"], sized=True)
        )
        basket_sizes = sum_sparse(
            rows.withColumn("size", lit(1)), ["basket"], [], ["size"]
        )
        large_baskets = materialize(basket_sizes.filter(col("size") > self._block_size))
        joined = look_up(rows, large_baskets, "basket", ["item"], "left", sized=True)
        return joined.filter(isnull("size")), materialize(
            joined.filter(isnotnull("size"))
        )

    def _pairs_of_small(self, rows: DataFrame, tasks: int) -> DataFrame:
        """Pre-aggregate pair counts by lane, so even a hot pair yields at most one row per lane."""
        lane = pmod(xxhash64("basket"), lit(tasks * _LANES_PER_TASK))
        baskets = repartition_by_keys(
            rows.withColumn("lane", lane), ["lane"], tasks
        ).groupBy("lane", "basket")
        baskets = baskets.agg(sort_array(collect_list("item")).alias("items"))
        exploded = baskets.select(
            "lane", "items", posexplode("items").alias("index", "item_a")
        )
        subsequent_items = F.slice("items", col("index") + 2, size("items"))
        pairs = exploded.select(
            "lane", "item_a", explode(subsequent_items).alias("item_b")
        )
        return (
            pairs.groupBy("lane", *_PAIR_COLUMNS)
            .agg(F.count("*").alias("together"))
            .drop("lane")
        )

    def _pairs_by_tile(self, rows: DataFrame) -> DataFrame:
        """Hash each basket's items into blocks and generate item pairs per tile (pair of blocks)."""
        num_blocks = ceil(F.count("*") / self._block_size).alias("blocks")
        blocks = (
            look_up(
                rows,
                prepare_for_skew_join(rows.groupBy("basket").agg(num_blocks)),
                "basket",
                ["item"],
            )
            .groupBy(
                "basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block")
            )
            .agg(collect_list("item").alias("items"))
        )
        tile_row = least("block", "other")
        tile_col = greatest("block", "other")
        tiles = (
            blocks.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
            .groupBy(
                "basket", tile_row, tile_col, (tile_row != tile_col).alias("two_blocks")
            )
            .agg(collect_list("items").alias("sides"))
            .filter(
                col("two_blocks") == (size("sides") == 2)
            )  # Hashing may leave a block empty
        )
        pairs = tiles.withColumn("x", explode(element_at("sides", 1)))
        pairs = pairs.withColumn("y", explode(element_at("sides", -1)))
        is_unique_pair = col("two_blocks") | (col("x") < col("y"))
        return (
            pairs.filter(is_unique_pair)
            .select(least("x", "y"), greatest("x", "y"))
            .toDF(*_PAIR_COLUMNS)
        )

    def _shared_held_out(
        self, pairs: DataFrame, large_basket_rows: DataFrame
    ) -> DataFrame:
        """Emit a count of 1 for each basket that is held out for either item and contains both."""
        probes = pairs.withColumn("basket", explode(array_union("held_a", "held_b")))
        is_held_out_for_a = array_contains("held_a", col("basket"))
        probe_item = when(is_held_out_for_a, col("item_b")).otherwise(col("item_a"))
        join_key = to_json(struct("basket", "item")).alias("row")
        probes = probes.withColumn("item", probe_item).select(*_PAIR_COLUMNS, join_key)
        return look_up(
            probes, large_basket_rows.select(join_key), "row", _PAIR_COLUMNS
        ).select(*_PAIR_COLUMNS, lit(1))

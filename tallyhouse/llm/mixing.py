"""Mixes sources to target weights by weighted fair queueing, using only built-in functions.

Each source is a queue of shuffled documents, repeated for a few epochs. A document's virtual finish
time is its source's cumulative word count divided by the source's weight. Sorting by that time
interleaves the sources so that every range of the mix has the target proportions, and the mix is
truncated at the word budget. An exhausted source's share is redistributed to the others.

All running totals are range-partitioned, so a dominant source is spread over many tasks, and
neither documents nor sources are collected to the driver.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import hash_key, deduplicate_by_key, word_count
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.ranking import add_row_numbers, add_running_totals
from tallyhouse.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Approximate minimum words per partition, to avoid over-partitioning a small mix.
_LEAST_TASK_WORDS = 250_000


def weights_by_source(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Assigns weights by source name. Unlisted sources and the null source get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        names = lit(list(weights)).cast("array<string>")
        weight_map = map_from_arrays(
            names, lit([float(weight) for weight in weights.values()])
        )
        weight = coalesce(try_element_at(weight_map, "source"), lit(float(default)))
        return sources.withColumn("weight", weight)

    return add_weights


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assigns ``weights`` round-robin to the sources in code point order, with nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, "place", [asc_nulls_last("source")], start=0
        )
        weight_index = (col("place") % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. It holds keys and sizes only; ``documents`` fetches the texts."""

    docs: DataFrame
    # One row per input row, with its word count and its source's target.
    queued: DataFrame
    # One row per selected copy of a document, with the mix's inclusive cumulative word count.
    picks: DataFrame
    # Maximum number of words in the mix.
    budget: int

    def usage(self) -> DataFrame:
        """Returns doc_id, size, source_size, target, taken (words), source, copies per input row."""
        copy_counts = self.picks.groupBy("ticket").agg(count("*").alias("copies"))
        copies = coalesce("copies", lit(0))
        return self.queued.join(copy_counts, "ticket", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Returns the input rows in mix order, once per selected copy.

        Partitions cover equal word ranges of the mix. A global sort would sample its range bounds,
        so a rerun would produce different partitions, which would pack into different windows.
        """
        unique_docs = deduplicate_by_key(
            self.docs, hash_key("doc_id", "source", "text")
        )
        selected_keys = self.picks.select("row_key", "mixed_words")
        selected_docs = look_up(selected_keys, unique_docs, "row_key", ["mixed_words"])
        max_partitions = int(
            self.docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(max_partitions, self.budget // _LEAST_TASK_WORDS + 1)
        partition_id = floor(
            col("mixed_words") / (self.budget // n_partitions + 1)
        ).cast("int")
        ordered = selected_docs.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("mixed_words")
        return ordered.select("row.*")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plans a mix of ``share`` times the total word count of ``docs`` (doc_id, source, text).

    Documents are selected whole, at most ``max_copies`` times, and the budget is never exceeded.
    Documents with no words are never selected. Null is treated as a regular source. Duplicate rows
    count as separate documents, and rows with the same id, source and text are interchangeable. The
    plan, including tie-breaking, depends only on the rows and seed. Empty input gives an empty mix.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count().alias("size"),
            hash_key("source").alias("queue"),
            hash_key("doc_id", "source", "text").alias("row_key"),
            monotonically_increasing_id().alias("ticket"),
        )
    )
    sources = weight_fn(
        doc_sizes.groupBy("queue", "source").agg(F.sum("size").alias("source_size"))
    )
    targets, budget = _compute_word_targets(sources.drop("source"), share, max_copies)

    random_order = [xxhash64(lit(seed), "row_key"), "ticket"]
    queued = add_running_totals(doc_sizes, random_order, per=["queue"], sent="size")
    queued = look_up(queued, targets, "queue", ["ticket"])

    candidates = queued.filter((col("size") > 0) & (col("weight") > 0))
    candidates = candidates.withColumn(
        "lap", explode(sequence(lit(0), lit(max_copies - 1)))
    )
    finish_time = (col("lap") * col("source_size") + col("sent")) / col("weight")
    candidates = candidates.select(
        "ticket", "row_key", "size", finish_time.alias("finish")
    )
    interleaved = add_running_totals(
        candidates, ["finish", "row_key"], mixed_words="size"
    )
    return MixPlan(
        docs, queued, interleaved.filter(col("mixed_words") <= budget), budget
    )


def _compute_word_targets(
    sources: DataFrame, share: float, max_copies: int
) -> tuple[DataFrame, int]:
    """Returns each source's ``target`` word count and the total budget, using water-filling.

    A target is ``water_level * weight``, capped at the source's supply. Assuming that only the k
    sources with the most supply per unit weight are uncapped underestimates the level unless k is
    correct, so the true level is the maximum over all k.
    """
    supply = when(col("weight") > 0, col("source_size") * max_copies).otherwise(0)
    sources = materialize(sources.withColumn("supply", supply))
    total_words, total_supply = (
        n or 0 for n in sources.agg(F.sum("source_size"), F.sum("supply")).first()
    )
    budget = min(round(share * total_words), total_supply)
    running_totals = add_running_totals(
        sources.filter(col("weight") > 0),
        [(col("supply") / col("weight")).desc(), "queue"],
        open_supply="supply",
        open_weight="weight",
    )
    remaining_budget = col("open_supply") + (budget - total_supply)
    water_level = (
        running_totals.agg(F.max(remaining_budget / col("open_weight"))).first()[0]
        or 0.0
    )
    target = least(col("supply").cast("double"), col("weight") * water_level)
    return (
        sources.select("queue", "source_size", "weight", target.alias("target")),
        budget,
    )

"""Traverse ``node``/``parent`` hierarchies of any depth, allowing for missing parents and cycles.

Both operators use pointer doubling: each iteration doubles the distance to the ancestor a node
points at. A chain of depth d takes about log2(d) iterations over one row per node, without building
the transitive closure. Pointers quickly converge on a few roots, so ancestor lookups are salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import look_up, prepare_for_skew_join, sum_by
from tallyhouse.sources.scratch import materialize, replace_materialized

TOP, BROKEN, LOOP = "top", "broken", "loop"


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each node's root, returning ``node``, ``outcome``, ``end`` and ``depth``.

    The outcome is ``top`` if the chain ends at a node without a parent, ``broken`` if it ends at
    one whose parent is unknown, and ``loop``, with null end and depth, if it enters a cycle.
    """
    parent_keys = nodes.select(col("node").alias("parent"), lit(True).alias("goes_on"))
    state = look_up(nodes, parent_keys, "parent", ["node"], "left").select(
        "node",
        when(isnull("parent"), TOP).when(isnull("goes_on"), BROKEN).alias("outcome"),
        when(col("goes_on"), col("parent")).otherwise(col("node")).alias("end"),
        isnotnull("goes_on").cast("bigint").alias("depth"),
    )
    # An acyclic chain resolves at least one more node per iteration, so an iteration with no
    # progress means that all remaining nodes lead into cycles.
    state = materialize(state)
    prev_unresolved_count = None
    while True:
        unresolved = state.filter(isnull("outcome"))
        if (unresolved_count := unresolved.count()) in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        ancestors = state.toDF("end", "outcome", "next_end", "further")
        updated = look_up(unresolved.drop("outcome"), ancestors, "end", ["node"])
        updated = updated.select(
            "node", "outcome", "next_end", col("depth") + col("further")
        )
        state = replace_materialized(
            state, state.filter(isnotnull("outcome")).union(updated)
        )
    resolved_columns = (
        when(isnotnull("outcome"), col(name)).alias(name) for name in ("end", "depth")
    )
    return state.select(
        "node", coalesce("outcome", lit(LOOP)).alias("outcome"), *resolved_columns
    )


def aggregate_subtrees(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each node and its descendants, returning ``node`` and the sums.

    Each node is counted once, so nodes in a cycle share the total of the cycle and its descendants.
    ``nodes`` is read multiple times.
    """
    state = nodes.withColumns({"ahead": col("parent"), "least": col("node")})
    # Once doubling the distance reaches the same nodes, only cycles remain and all other nodes have
    # complete totals. Once the labels stop decreasing, each cycle is labelled by its minimum node.
    prev_reached_count = None
    while True:
        state = replace_materialized(state, _pointer_jump(state, measures))
        reached_count, relabelled_count = state.select(
            count_if("reached"), count_if("relabelled")
        ).first()
        if reached_count == 0:
            return state.select("node", *measures)
        if reached_count == prev_reached_count and relabelled_count == 0:
            break
        prev_reached_count = reached_count

    cycle_nodes = state.filter("reached").select("node", col("least").alias("loop"))
    cycle_lookup = cycle_nodes.toDF("ahead", "loop")
    node_to_cycle = look_up(
        state.select("node", "ahead"), cycle_lookup, "ahead", ["node"]
    )
    cycle_totals = sum_by(node_to_cycle.join(nodes, "node"), ["loop"], measures)
    cycle_node_totals = look_up(
        cycle_nodes, prepare_for_skew_join(cycle_totals), "loop", ["node"]
    ).select("node", *measures)
    return (
        state.filter(~col("reached")).select("node", *measures).union(cycle_node_totals)
    )


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one pointer doubling iteration, extending each pointer from n hops to 2n.

    Each node tracks its nth ancestor (``ahead``), the minimum node on the path before that ancestor
    (``least``), and the sums over descendants fewer than n hops away. This step adds the sums held
    by descendants exactly n hops away.
    """
    ancestors = state.select("node", "ahead", "least").toDF(
        "ahead", "next_ahead", "next_least"
    )
    descendant_sums = sum_by(state, ["ahead"], measures).toDF(
        "node", *(f"gained_{m}" for m in measures)
    )
    descendant_sums = descendant_sums.withColumn("gained", lit(True))
    return (
        look_up(state, ancestors, "ahead", ["node"], "left")
        .join(descendant_sums, "node", "left")
        .select(
            "node",
            col("next_ahead").alias("ahead"),
            least("least", "next_least").alias("least"),
            *(
                (col(name) + zero_if_null(f"gained_{name}")).alias(name)
                for name in measures
            ),
            isnotnull("gained").alias("reached"),
            (col("gained") & (col("next_least") < col("least"))).alias("relabelled"),
        )
    )

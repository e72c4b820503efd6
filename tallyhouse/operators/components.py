"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of edges never grows, and the number of iterations scales with the logarithm of a
component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import look_up, prepare_for_skew_join
from tallyhouse.sources.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, its minimum reachable node.

    The minimum node of each component is omitted, and edges with a null endpoint are ignored.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(edges.filter(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        edges = replace_materialized(
            edges, _small_star(_large_star(edges), usage=edges)
        )
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(edges.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = look_up(
        edges, _find_min_neighbours(edges).toDF("low", "least"), "low", ["high"], "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, usage: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours.

    ``usage`` is a materialized edge list with the same ``high`` endpoints, used to detect hot keys
    more cheaply.
    """
    joined = look_up(edges, _find_min_neighbours(edges), "high", ["low"], usage=usage)
    other_endpoint = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(
        other_endpoint.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()

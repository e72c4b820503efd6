"""Recommend products that a customer has not purchased yet but is likely to.

A product's score for a customer is its buyer count times the customer's affinity for its product
line, so all customers rank the products within a line identically. Instead of scoring every
customer-product pair, candidates come from the popularity ranking of each line the customer buys
from, plus the overall ranking. Each ranking is scanned just deep enough to guarantee the top N
unpurchased products. The result is identical to scoring the full cross join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    every,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import look_up, sum_by, sum_by_attributes, union_all
from tallyhouse.operators.ranking import add_running_totals, get_top_n
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize

# Smoothing prior: pseudo-purchases added per customer, distributed like the average customer's.
PRIOR_PURCHASES = 10
# Key of the overall ranking. Product line rankings use a prefixed name to avoid collisions.
_ALL_PRODUCTS = "all"
# Chunk size for ranking scans, so that a very large customer's scan is spread across tasks.
_PIECE = 1_000


def generate_recommendations(
    warehouse: Warehouse, products: DataFrame, cutoff: date, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` unpurchased products per customer, based on sales before ``cutoff``."""
    sales = warehouse.lines().filter(col("date_key") < cutoff)
    purchases = materialize(sales.select("customer_key", "product_key").distinct())
    product_lines = products.select(
        col("product_code").alias("product_key"), "product_line"
    )
    popularity = purchases.groupBy("product_key").agg(count("*").alias("buyers"))
    ranking_key = concat_ws(":", lit("line"), "product_line").alias("chart")
    popularity = materialize(
        popularity.join(product_lines, "product_key", "left").select(
            *popularity.columns, ranking_key
        )
    )

    entries = popularity.withColumn(
        "chart", explode(array("chart", lit(_ALL_PRODUCTS)))
    )
    order_by = [desc("buyers"), "product_key"]
    rankings = add_running_totals(entries, order_by, per=["chart"], position=lit(1))
    rankings = materialize(
        rankings.select(_ranking_entry_key("position"), "product_key", "buyers")
    )

    # All customers join to the top entries of a few rankings, so those keys are salted by customer.
    affinities = _compute_customer_affinities(purchases, popularity).withColumn(
        "depth", col("own") + top_n
    )
    affinities = materialize(_with_score_lower_bound(materialize(affinities), rankings))
    key_usage = _explode_ranking_entries(_split_into_chunks(affinities))
    candidate_keys = _explode_ranking_entries(
        _split_into_chunks(affinities).repartition("customer_key", "start")
    )
    candidates = look_up(
        candidate_keys, rankings, "entry", ["customer_key"], usage=key_usage
    )
    scored = candidates.filter(_score() >= col("floor")).select(
        *purchases.columns, _score().alias("score")
    )
    # A product can appear in two rankings; its product line's ranking has the correct affinity.
    max_scores = union_all([scored, purchases]).groupBy(*purchases.columns)
    max_scores = max_scores.agg(
        F.max("score").alias("score"), every(isnotnull("score")).alias("new")
    )
    top_products = get_top_n(
        max_scores.filter("new"),
        top_n,
        [desc("score"), "product_key"],
        ["customer_key"],
    )
    return top_products.select(
        col("customer_key").alias("customer_number"), "place", "product_key"
    )


def _compute_customer_affinities(
    purchases: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Compute the purchased product count (``own``) and affinity (``liking``) per customer and ranking."""
    purchase_counts = purchases.withColumn("own", lit(1))
    per_line = sum_by_attributes(
        purchase_counts, popularity, "product_key", ["customer_key", "chart"], ["own"]
    )
    share = F.sum("buyers") / popularity.select(F.sum("buyers")).scalar()
    line_shares = materialize(popularity.groupBy("chart").agg(share.alias("share")))
    per_line = look_up(per_line, line_shares, "chart", ["customer_key"])
    affinity = col("own") / col("share") + PRIOR_PURCHASES
    overall = sum_by(purchase_counts, ["customer_key"], ["own"]).withColumns(
        {"chart": lit(_ALL_PRODUCTS), "liking": lit(float(PRIOR_PURCHASES))}
    )
    return union_all([per_line.withColumn("liking", affinity), overall])


def _score() -> Column:
    return col("liking") * col("buyers")


def _with_score_lower_bound(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add ``floor``, a lower bound on the scores of a customer's recommendations.

    The top ``depth`` entries of a ranking contain enough unpurchased products, each scoring at
    least as high as the last entry. Candidates below the highest such score can be pruned.
    """
    last_entries = look_up(
        affinities.select("*", _ranking_entry_key("depth")),
        rankings,
        "entry",
        ["customer_key"],
        "left",
    )
    lower_bound = zero_if_null(F.max(_score()).over(Window.partitionBy("customer_key")))
    return last_entries.select(*affinities.columns, lower_bound.alias("floor"))


def _ranking_entry_key(position: str) -> Column:
    """Build the join key for a position within a ranking."""
    return concat_ws(" ", position, "chart").alias("entry")


def _split_into_chunks(affinities: DataFrame) -> DataFrame:
    return affinities.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(_PIECE)))
    )


def _explode_ranking_entries(pieces: DataFrame) -> DataFrame:
    """Explode each chunk into one row per ranking ``entry``, up to position ``depth``."""
    end = least(col("start") + (_PIECE - 1), "depth")
    positions = pieces.withColumn("position", explode(sequence("start", end)))
    return positions.select(
        "customer_key", "liking", "floor", _ranking_entry_key("position")
    )

"""Data skew tests: a hot key with half of all rows must be spread across tasks, even without AQE."""

from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id, xxhash64

from tallyhouse import LiveWarehouse
from tallyhouse.analytics import customers, products
from tallyhouse.learning import recommend
from tallyhouse.model import operational as op
from tallyhouse.model import star
from tallyhouse.operators import baskets, hierarchy
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import look_up
from tallyhouse.plans import dimensions
from tallyhouse.quality import audits
from tallyhouse.sources.tables import OverlaySource
from tests.support import (
    NO_BROADCAST,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
    watching_writes,
)

ROWS = 20_000
HALF = ROWS // 2
# Even IDs share the hot key 0; odd IDs each get a unique key.
SKEWED_KEY_EXPR = "if(id % 2 = 0, 0, id)"
MAX_PARTITION_SHARE = 0.25


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def written_shares():
    """Record the largest partition's share of rows for each write (zero for small tables)."""
    shares = []
    with watching_writes(
        lambda df: shares.append(largest_partition_share(df, among=HALF))
    ):
        yield shares


@pytest.fixture
def joined_shares(monkeypatch):
    """Record the largest partition's share of rows per lookup join key, ignoring small joins."""
    shares = {}

    def look_up_spy(df, dimension, on, *args, **kwargs):
        joined_df = look_up(df, dimension, on, *args, **kwargs)
        shares[on] = max(
            shares.get(on, 0), largest_partition_share(joined_df, among=HALF // 2)
        )
        return joined_df

    for module in (baskets, customers, products, recommend):
        monkeypatch.setattr(module, "look_up", look_up_spy)
    return shares


def largest_partition_share(df, among: int = 1) -> float:
    """Return the fraction of rows in the largest partition, or zero if ``df`` has fewer than ``among`` rows."""
    # Hash every column so that the optimizer cannot eliminate any join.
    partition_ids_df = df.select(
        spark_partition_id().alias("task"), xxhash64(*df.columns)
    )
    row_counts = Counter(partition_ids_df.toArrow()["task"].to_pylist())
    return (
        max(row_counts.values()) / row_counts.total()
        if row_counts.total() >= among
        else 0
    )


def generate_rows(spark, **column_exprs: str):
    ids_df = spark.range(ROWS, numPartitions=8)
    return ids_df.select(
        *(expr(expression).alias(name) for name, expression in column_exprs.items())
    )


def orders(spark):
    return generate_rows(
        spark, order_number="id", customer_number="1L", order_date="DATE '2025-01-01'"
    )


def test_lookup_without_hot_keys_preserves_join_key_partitioning(spark):
    joined_df = look_up(
        generate_rows(spark, key="id", n="id"),
        generate_rows(spark, key="id"),
        "key",
        ["n"],
    )
    assert (
        get_physical_plan(joined_df.groupBy("key").sum("n")).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize(
    "stamp",
    [
        lambda source: dimensions.validate_dimension_rows(
            source, star.DIM_ORDER_DETAILS
        ),
        lambda source: LiveWarehouse(source).lines(),
        lambda source: LiveWarehouse(source).lines_with_customer(),
    ],
    ids=["refresh", "live", "live with customer"],
)
def test_order_line_enrichment_handles_skewed_order_number(spark, shop, stamp):
    lines_df = generate_rows(
        spark,
        order_number=SKEWED_KEY_EXPR,
        product_code="string(id)",
        quantity_ordered="1",
        price_each="2.00",
    )
    enriched_df = stamp(
        OverlaySource(
            shop, {op.ORDERDETAILS: lines_df, op.ORDER_HEADERS: orders(spark)}
        )
    )
    assert enriched_df.count() == ROWS
    assert largest_partition_share(enriched_df) < MAX_PARTITION_SHARE


@pytest.mark.parametrize(
    ("check_number", "findings"),
    [
        ("CHK-0", [("late", ROWS), ("unpaid", HALF - 1)]),
        ("GIRO", [("late", HALF), ("no_order", HALF), ("unpaid", HALF)]),
    ],
)
def test_payment_audit_handles_skewed_check_number(spark, check_number, findings):
    payments_df = generate_rows(
        spark,
        customer_number="id",
        check_number=f"if(id % 2 = 0, '{check_number}', 'CHK-' || string(id))",
        payment_date="DATE '2025-01-02'",
    )
    audit_df = audits.find_payment_date_mismatches(orders(spark), payments_df)
    assert collect_sorted_tuples(audit_df.groupBy("finding").count()) == findings
    assert largest_partition_share(audit_df) < MAX_PARTITION_SHARE


def test_hierarchy_handles_skewed_parent(spark, written_shares):
    employees_df = generate_rows(
        spark, node="id", parent="if(id = 0, NULL, if(id % 2 = 0, 0, id - 1))"
    )
    root_counts_df = (
        hierarchy.resolve_roots(employees_df).groupBy("outcome", "end", "depth").count()
    )
    subtrees_df = hierarchy.aggregate_subtrees(
        employees_df.withColumn("size", lit(1)), ["size"]
    )
    assert collect_sorted_tuples(root_counts_df) == [
        ("top", 0, 0, 1),
        ("top", 0, 1, HALF),
        ("top", 0, 2, HALF - 1),
    ]
    assert collect_sorted_tuples(subtrees_df.groupBy("size").count()) == [
        (1, HALF),
        (2, HALF - 1),
        (ROWS, 1),
    ]
    assert max(written_shares) < MAX_PARTITION_SHARE


def test_subtree_aggregation_handles_cycle_of_all_nodes(spark):
    employees_df = spark.range(2000).selectExpr(
        "id AS node", "(id + 1) % 2000 AS parent", "1 AS size"
    )
    subtrees_df = hierarchy.aggregate_subtrees(employees_df, ["size"])
    assert collect_sorted_tuples(subtrees_df.groupBy("size").count()) == [(2000, 2000)]
    assert largest_partition_share(subtrees_df) < MAX_PARTITION_SHARE


def test_duplicate_detection_handles_skewed_name_and_postal_code(spark, written_shares):
    accounts_df = generate_rows(
        spark,
        customer_number="id",
        phone="string(id)",
        customer_name=f"string({SKEWED_KEY_EXPR})",
        postal_code="'1'",
    )
    groups_df = customers.find_duplicate_accounts(accounts_df)
    assert collect_sorted_tuples(groups_df.groupBy("group_size").count()) == [
        (1, HALF),
        (HALF, HALF),
    ]
    assert (
        max(largest_partition_share(groups_df), *written_shares) < MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize("hub", [0, ROWS])
def test_salting_hub_node_preserves_connected_component(spark, hub):
    components_df = connected_components(generate_rows(spark, a="id", b=f"{hub}L"))
    assert collect_sorted_tuples(components_df) == [
        (node, 0) for node in range(1, max(ROWS, hub + 1))
    ]


def test_salting_baskets_preserves_frequent_pairs(spark):
    small_basket_df = spark.range(2).selectExpr("9L AS basket", "id AS item")
    salted_baskets = Baskets(
        generate_rows(spark, basket="id % 2", item="id DIV 2").union(small_basket_df)
    )
    assert collect_sorted_tuples(salted_baskets.frequent_pairs(3)) == [(0, 1, 3)]


def test_hot_key_threshold_scales_with_shuffle_partitions(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 80 = 0, 0, id) AS key", "id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "250"}):
        joined_df = look_up(df, spark.range(200_000).toDF("key"), "key", ["id"])
        assert largest_partition_share(joined_df) < 2 / 250


def test_duplicate_detection_handles_single_large_component(spark, joined_shares):
    accounts_df = generate_rows(
        spark,
        customer_number="id",
        phone="string(id DIV 2)",
        customer_name=f"string({SKEWED_KEY_EXPR})",
        postal_code="'1'",
    )
    assert collect_sorted_tuples(
        customers.find_duplicate_accounts(accounts_df).select("group_size").distinct()
    ) == [(ROWS,)]
    assert 0 < joined_shares["group_number"] < MAX_PARTITION_SHARE


def test_frequent_pairs_handle_skewed_product(spark, joined_shares):
    lines_df = generate_rows(
        spark, order_number="id DIV 2", product_key="if(id % 2 = 0, 0, id % 10000)"
    )
    pairs_df = products.find_frequent_product_pairs(
        SimpleNamespace(lines=lambda: lines_df), min_orders=2
    )
    assert collect_sorted_tuples(
        pairs_df.groupBy("product_a", "orders_together").count()
    ) == [(0, 2, HALF // 2)]
    assert all(
        0 < joined_shares[key] < MAX_PARTITION_SHARE
        for key in ("item", "item_a", "product_a")
    )


def test_recommendations_avoid_skew_when_all_customers_share_one_ranking(
    spark, joined_shares
):
    product_key_expr = "string(if(id % 3 = 0, id % 7, 0))"
    lines_df = generate_rows(
        spark,
        customer_key="id",
        product_key=product_key_expr,
        date_key="DATE '2024-01-01'",
    )
    products_df = spark.range(7).selectExpr(
        "string(id) AS product_code", "'Tools' AS product_line"
    )
    warehouse = SimpleNamespace(lines=lambda: lines_df)
    assert (
        recommend.generate_recommendations(
            warehouse, products_df, date(2025, 1, 1), 1
        ).count()
        == ROWS
    )
    assert all(
        0 < joined_shares[key] < MAX_PARTITION_SHARE for key in ("chart", "entry")
    )

"""Warehouse star schema: five dimension tables and five fact tables. All columns are NOT NULL."""

from tallyhouse.model.table import (
    BIGINT,
    DATE,
    INT,
    PRICE,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    TINYINT,
    TOTAL,
    Field,
    Partitioning,
    Table,
)

FACT_ID = "fact_id"

_BY_YEAR = Partitioning.by_year("date_key")

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", DATE),
        Field("year", SMALLINT),
        Field("quarter", TINYINT),
        Field("half_year", TINYINT),
        Field("month", TINYINT),
        Field("month_name", TEXT, 12),
        Field("quarter_label", TEXT, 10),
        Field("half_label", TEXT, 12),
    ),
    key=("date_key",),
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", TEXT, 15),
        Field("product_name", TEXT, 70),
        Field("product_line", TEXT, 50),
        Field("quantity_in_stock", INT),
        Field("buy_price", PRICE),
        Field("msrp", PRICE),
    ),
    key=("product_key",),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", BIGINT),
        Field("customer_name", TEXT, 50),
        Field("city", TEXT, 50),
        Field("country", TEXT, 50),
        Field("office_key", TEXT, 10),
    ),
    key=("customer_key",),
)

DIM_OFFICE = Table(
    "dim_office",
    (
        Field("office_key", TEXT, 10),
        Field("city", TEXT, 50),
        Field("country", TEXT, 50),
    ),
    key=("office_key",),
)

# One row per order line. Despite its name, this is the atomic-grain source of all five facts.
DIM_ORDER_DETAILS = Table(
    "dim_order_details",
    (
        Field("order_number", BIGINT),
        Field("customer_key", BIGINT),
        Field("date_key", DATE),
        Field("product_key", TEXT, 15),
        Field("quantity_ordered", INT),
        Field("price_each", PRICE),
    ),
    partitioning=_BY_YEAR,
    plain=("order_number", "customer_key", "product_key"),
)

FACT_STOCK_HEALTH = Table(
    "fact_stock_health",
    (
        Field("product_key", TEXT, 15),
        Field("product_name", TEXT, 70),
        Field("product_line", TEXT, 50),
        Field("quantity_in_stock", INT, default=0),
        Field("buy_price", PRICE, default=0),
        Field("msrp", PRICE, default=0),
        Field("total_ordered", BIGINT, default=0),
        Field("remaining_stock", BIGINT, default=0),
        Field("remaining_value", TOTAL, default=0),
        Field("status", TEXT, 20, default="Healthy"),
    ),
    key=("product_key",),
)

_DAILY_FACT_FIELDS = (Field(FACT_ID, BIGINT), Field("date_key", DATE))
_REVENUE = Field("total_revenue", TOTAL, default=0)
_UNITS = Field("units_sold", BIGINT, default=0)
_ORDERS = Field("order_count", BIGINT, default=0)
_CUSTOMERS = Field("customer_count", BIGINT, default=0)

FACT_CITY_SALES = Table(
    "fact_city_sales",
    (
        *_DAILY_FACT_FIELDS,
        Field("customer_key", BIGINT),
        Field("city", TEXT, 50),
        Field("country", TEXT, 50),
        _REVENUE,
        _ORDERS,
    ),
    key=("date_key", "customer_key"),
    partitioning=Partitioning.by_year(
        "date_key", together=("country", "city", "customer_key")
    ),
)

FACT_PRODUCTLINE_SALES = Table(
    "fact_productline_sales",
    (*_DAILY_FACT_FIELDS, Field("product_line", TEXT, 50), _REVENUE, _UNITS),
    key=("date_key", "product_line"),
    partitioning=_BY_YEAR,
)

FACT_PRODUCT_SALES = Table(
    "fact_product_sales",
    (
        *_DAILY_FACT_FIELDS,
        Field("product_key", TEXT, 15),
        Field("product_name", TEXT, 70),
        Field("product_line", TEXT, 50),
        _REVENUE,
        _UNITS,
    ),
    key=("date_key", "product_key"),
    partitioning=Partitioning.by_year("date_key", together=("product_key",)),
    plain=("product_key",),
)

FACT_OFFICE_SALES = Table(
    "fact_office_sales",
    (
        *_DAILY_FACT_FIELDS,
        Field("office_key", TEXT, 10),
        Field("city", TEXT, 50),
        Field("country", TEXT, 50),
        _REVENUE,
        _ORDERS,
        _CUSTOMERS,
    ),
    key=("date_key", "office_key"),
    partitioning=_BY_YEAR,
)

# The date dimension is append-only; a refresh fully overwrites these four.
RELOADED_DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_OFFICE, DIM_ORDER_DETAILS)
DIMENSIONS = (DIM_DATE, *RELOADED_DIMENSIONS)
DAILY_FACTS = (
    FACT_CITY_SALES,
    FACT_PRODUCTLINE_SALES,
    FACT_PRODUCT_SALES,
    FACT_OFFICE_SALES,
)
FACTS = (FACT_STOCK_HEALTH, *DAILY_FACTS)
WAREHOUSE_TABLES = (*DIMENSIONS, *FACTS)

# The latest change applied to each order and customer, including deletes. Merges use these tables
# to detect stale, late-arriving changes. They exist only between a merge and the next refresh.
_APPLIED_CHANGE_FIELDS = (Field("changed_at", TIMESTAMP), Field("change_id", BIGINT))
APPLIED_ORDER_CHANGES = Table(
    "applied_order_changes",
    (Field("order_number", BIGINT), *_APPLIED_CHANGE_FIELDS),
    key=("order_number",),
    partitioning=Partitioning.by_number_block("order_number"),
)
APPLIED_CUSTOMER_CHANGES = Table(
    "applied_customer_changes",
    (Field("customer_number", BIGINT), *_APPLIED_CHANGE_FIELDS),
    key=("customer_number",),
)


def get_measure_columns(fact: Table) -> list[str]:
    """Return the measure columns of a daily fact, which are summed across days."""
    return [f.name for f in fact.fields if f in (_REVENUE, _UNITS, _ORDERS, _CUSTOMERS)]


def get_attribute_columns(fact: Table) -> list[str]:
    """Return the date, dimension key and descriptive attribute columns of a daily fact."""
    return [
        name
        for name in fact.columns
        if name not in (FACT_ID, *get_measure_columns(fact))
    ]

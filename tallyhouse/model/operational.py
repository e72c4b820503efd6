"""Table definitions for the operational database and its related feeds."""

from pyspark.sql.types import ArrayType, StructType

from tallyhouse.model.table import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DATE,
    INT,
    PRICE,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
)

PRODUCTLINES = Table(
    "productlines",
    (
        Field("product_line", TEXT, 50),
        Field("text_description", TEXT, 4000),
        Field("html_description", TEXT),
        Field("image", BINARY),
    ),
    key=("product_line",),
)

OFFICES = Table(
    "offices",
    (
        Field("office_code", TEXT, 10),
        Field("city", TEXT, 50),
        Field("phone", TEXT, 50),
        Field("address_line1", TEXT, 50),
        Field("address_line2", TEXT, 50),
        Field("state", TEXT, 50),
        Field("country", TEXT, 50),
        Field("postal_code", TEXT, 15),
        Field("territory", TEXT, 50),
    ),
    key=("office_code",),
)

EMPLOYEES = Table(
    "employees",
    (
        Field("employee_number", BIGINT),
        Field("last_name", TEXT, 50),
        Field("first_name", TEXT, 50),
        Field("extension", TEXT, 10),
        Field("email", TEXT, 100),
        Field("office_code", TEXT, 10),
        Field("reports_to", BIGINT),
        Field("job_title", TEXT, 50),
    ),
    key=("employee_number",),
    foreign_keys={"office_code": OFFICES},
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_number", BIGINT),
        Field("customer_name", TEXT, 50),
        Field("contact_last_name", TEXT, 50),
        Field("contact_first_name", TEXT, 50),
        Field("phone", TEXT, 50),
        Field("address_line1", TEXT, 50),
        Field("address_line2", TEXT, 50),
        Field("city", TEXT, 50),
        Field("state", TEXT, 50),
        Field("postal_code", TEXT, 15),
        Field("country", TEXT, 50),
        Field("sales_rep_employee_number", BIGINT),
        Field("credit_limit", PRICE),
    ),
    key=("customer_number",),
    foreign_keys={"sales_rep_employee_number": EMPLOYEES},
)

PRODUCTS = Table(
    "products",
    (
        Field("product_code", TEXT, 15),
        Field("product_name", TEXT, 70),
        Field("product_line", TEXT, 50),
        Field("product_scale", TEXT, 10),
        Field("product_vendor", TEXT, 50),
        Field("product_description", TEXT),
        Field("quantity_in_stock", SMALLINT),
        Field("buy_price", PRICE),
        Field("msrp", PRICE),
    ),
    key=("product_code",),
    foreign_keys={"product_line": PRODUCTLINES},
)

ORDER_HEADERS = Table(
    "order_headers",
    (
        Field("order_number", BIGINT),
        Field("order_date", DATE),
        Field("required_date", DATE),
        Field("shipped_date", DATE),
        Field("status", TEXT, 15),
        Field("comments", TEXT),
        Field("customer_number", BIGINT),
    ),
    key=("order_number",),
    foreign_keys={"customer_number": CUSTOMERS},
)

ORDERDETAILS = Table(
    "orderdetails",
    (
        Field("order_number", BIGINT),
        Field("product_code", TEXT, 15),
        Field("quantity_ordered", INT),
        Field("price_each", PRICE),
        Field("order_line_number", SMALLINT),
    ),
    key=("order_number", "product_code"),
    foreign_keys={"order_number": ORDER_HEADERS, "product_code": PRODUCTS},
)

PAYMENTS = Table(
    "payments",
    (
        Field("customer_number", BIGINT),
        Field("check_number", TEXT, 50),
        Field("payment_date", DATE),
        Field("amount", PRICE),
    ),
    key=("customer_number", "check_number"),
    foreign_keys={"customer_number": CUSTOMERS},
)

# Parent tables are always in an earlier tier, so the tables within a tier can load in parallel.
LOAD_TIERS = (
    (PRODUCTLINES, OFFICES),
    (EMPLOYEES, PRODUCTS),
    (CUSTOMERS,),
    (ORDER_HEADERS, PAYMENTS),
    (ORDERDETAILS,),
)
OPERATIONAL_TABLES = tuple(table for tier in LOAD_TIERS for table in tier)

# Target tables for staged text rows.
STAGING_TARGETS = (CUSTOMERS, ORDER_HEADERS, ORDERDETAILS, PAYMENTS)

_CHANGE_FIELDS = (
    Field("change_id", BIGINT),
    Field("changed_at", TIMESTAMP),
    Field("logged_at", TIMESTAMP),
)

_CHANGED_LINE_SCHEMA = (
    StructType()
    .add("product_code", TEXT)
    .add("quantity_ordered", INT)
    .add("price_each", PRICE)
)

# Each CDC record contains the full after-image of one order or customer.
ORDER_CHANGES = Table(
    "order_changes",
    (
        *_CHANGE_FIELDS,
        Field("order_number", BIGINT),
        Field("is_deleted", BOOLEAN),
        Field("order_date", DATE),
        Field("customer_number", BIGINT),
        Field("order_lines", ArrayType(_CHANGED_LINE_SCHEMA)),
    ),
)

CUSTOMER_CHANGES = Table(
    "customer_changes",
    (
        *_CHANGE_FIELDS,
        Field("customer_number", BIGINT),
        Field("is_deleted", BOOLEAN),
        Field("customer_name", TEXT),
        Field("city", TEXT),
        Field("country", TEXT),
        Field("sales_rep_employee_number", BIGINT),
    ),
)

# Unvalidated text rows. If column_list is null, the values follow the target's column order.
STAGED_ROWS = Table(
    "staged_rows",
    (
        Field("row_id", BIGINT),
        Field("target_table", TEXT),
        Field("column_list", ArrayType(TEXT)),
        Field("field_values", ArrayType(TEXT)),
    ),
    key=("row_id",),
)

# Saved dashboard settings, stored as raw user input.
REPORT_REQUESTS = Table(
    "report_requests",
    (
        Field("request_id", BIGINT),
        Field("view_name", TEXT),
        Field("date_from", TEXT),
        Field("date_to", TEXT),
        Field("country", TEXT),
    ),
    key=("request_id",),
)

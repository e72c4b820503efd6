"""Synthetic shop dataset, small enough to calculate expected results by hand.

Sales total 111 units and 622.00: 114.00 in 2025 Q1, 352.00 in Q2, 150.00 in Q3 and 6.00 in 2026 Q1.
"""

from tallyhouse.model import operational as op
from tallyhouse.model.table import Table
from tallyhouse.sources.tables import OverlaySource, Tables
from tests.support import make_dataframe, make_records

SHOP = {
    op.PRODUCTLINES: make_records("product_line", ("Tools",), ("Parts",), ("Art",)),
    op.OFFICES: make_records(
        "office_code city country",
        ("O1", "Oslo", "Norway"),
        ("O2", "Lima", "Peru"),
        ("O3", "Graz", "Austria"),
    ),
    op.EMPLOYEES: make_records(
        "employee_number office_code", (1, "O1"), (2, "O2"), (3, "O3")
    ),
    op.CUSTOMERS: make_records(
        "customer_number customer_name city country sales_rep_employee_number",
        (1, "Alder", "Bergen", "Norway", 1),
        (2, "Birch", "Bergen", "Norway", 2),  # sales rep is based in another country
        (3, "Cedar", "Cordoba", "Spain", 1),
        (4, "Dune", "Cordoba", "Argentina", 2),  # same city name, different country
        (5, "Elm", "Cusco", "Peru", 2),  # has no orders
    ),
    op.PRODUCTS: make_records(
        "product_code product_name product_line quantity_in_stock buy_price msrp",
        ("A", "Anvil", "Tools", 10, "5.00", "12.00"),
        ("B", "Bolt", "Tools", 5, "1.00", "3.00"),
        ("C", "Cable", "Parts", 100, "2.00", "5.00"),
        ("D", "Cable", "Parts", 10, "2.00", "5.00"),  # same name and product line as C
        ("E", "Easel", "Art", 10, "20.00", "40.00"),
        ("F", "Frame", "Art", 0, "3.00", "6.00"),
        ("G", "Glue", "Art", 8, "1.50", "4.00"),
    ),
    op.ORDER_HEADERS: make_records(
        "order_number order_date status customer_number",
        (1, "2025-03-31", "dispatched", 1),
        (2, "2025-03-31", "open", 1),  # same customer and date as order 1
        (3, "2025-04-01", "dispatched", 1),
        (4, "2025-06-30", "dispatched", 2),
        (5, "2025-07-01", "withdrawn", 3),
        (6, "2026-01-01", "dispatched", 4),
        (7, "2026-02-01", "open", 4),  # has no order lines
    ),
    op.ORDERDETAILS: make_records(
        "order_number product_code quantity_ordered price_each",
        (1, "A", 4, "10.00"),
        (1, "B", 7, "2.00"),
        (2, "A", 6, "10.00"),
        (3, "C", 80, "4.00"),
        (4, "D", 8, "4.00"),
        (5, "E", 5, "30.00"),
        (6, "C", 1, "6.00"),  # above MSRP, and a second distinct price for C
    ),
    op.PAYMENTS: make_records(
        "customer_number check_number payment_date amount",
        (1, "CHK-1", "2025-03-31", "54.00"),
        (1, "CHK-2", "2025-03-31", "60.00"),
        (1, "CHK-3", "2025-04-01", "300.00"),  # underpaid by 20.00
        (2, "CHK-4", "2025-07-04", "32.00"),  # four days late
        (4, "CHK-6", "2026-01-01", "6.00"),
        (5, "CHK-99", "2025-12-31", "9.00"),  # no matching order
    ),
}


def with_extra_rows(source: Tables, table: Table, *rows: dict) -> Tables:
    """Return an overlay of ``source`` with ``rows`` appended to ``table``."""
    return OverlaySource(
        source,
        {table: source.read(table).union(make_dataframe(source.spark, table, rows))},
    )


def with_filtered_table(source: Tables, table: Table, condition: str) -> Tables:
    return OverlaySource(source, {table: source.read(table).filter(condition)})


def make_order_change(
    change_id: int,
    hour: int,
    order_number: int,
    order_date=None,
    customer_number=None,
    lines=(),
) -> dict:
    """Build an order CDC record timestamped at ``hour``. Omit ``order_date`` for a delete."""
    timestamp = f"2026-03-01 {hour:02d}:00"
    return {
        "change_id": change_id,
        "changed_at": timestamp,
        "logged_at": timestamp,
        "order_number": order_number,
        "is_deleted": order_date is None,
        "order_date": order_date,
        "customer_number": customer_number,
        "order_lines": make_records("product_code quantity_ordered price_each", *lines),
    }

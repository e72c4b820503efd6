"""Generate a small random dataset in which nearly every row exercises an edge case.

All names, phone numbers and malformed values are synthetic. The data satisfies only the constraints
that the source guarantees: primary keys and the change logs' metadata columns.
"""

from datetime import datetime, timedelta
from random import Random

from pyspark.sql.types import DateType, NumericType

from tallyhouse.model import operational as op
from tallyhouse.model.table import Field, Table

DATES = (
    "1582-10-10 2020-02-29 2023-02-14 2023-02-15 2023-12-31 2024-01-01 2024-01-27 2024-01-28 "
    "2024-01-31 2024-02-01 2024-02-29 2024-03-31 2024-06-30 2024-07-01 2024-12-31 2025-01-01 "
    "2025-05-15 2025-05-16 2025-06-30 2025-07-01 2025-09-30 2025-11-30 2025-12-01 9999-12-31"
).split()
COUNTRIES = ["Velmarra", "Velmarra", "velmarra", "Tal'Moresh", "", "all", "Ждарния"]
COUNTRIES += [
    "Brévanne",
    "Bre\N{COMBINING ACUTE ACCENT}vanne",
    "BREVANNE  ",
    " Brévanne",
]
# The last two values sort differently by code point than by UTF-16 code unit.
CITIES = [
    "Åsby",
    "A\N{COMBINING RING ABOVE}sby",
    "asby ",
    " Asby",
    "",
    "Dorn",
    "～",
    "📦",
]
LINES = ["Tools", "tools", "Heating/Cooling", "Potter's, Fine", "", "all"]
TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    "\\\\N",
    "\\n",
    'say "hi", twice',
    "a\nb\r\nc\r",
    "tail\\",
    '"',
]
TEXTS += [
    '""',
    "\t#",
    "\N{BYTE ORDER MARK}mark",
    "nul\0byte",
    "\N{LINE SEPARATOR}\x85",
    "📦" * 3,
]
TEXTS += ["long " * 5_000]
PRICES = ["0.00", "0.01", "2.50", "2.50", "10.00", "10.00", "-3.00"]
QUANTITIES = [0, 1, 1, 1, 2, 4, 5, -1, -4]
LARGEST_PRICE = "99999999.99"
LARGEST_QUANTITY = 2**31 - 1

BAD_NUMBERS = [
    "",
    "-",
    "+1",
    " 1",
    "1 ",
    "1\n",
    "1e3",
    "1.",
    ".5",
    "1.005",
    "١٢",
    "0x1",
    "--1",
]
EDGE_NUMBERS = [
    "-0",
    "007",
    "0" * 40 + "3",
    "32767",
    "32768",
    "-32768",
    "-32769",
    "2147483648",
]
EDGE_NUMBERS += [
    "-2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "9" * 45,
    "1.5",
]
EDGE_NUMBERS += [
    "-9223372036854775808",
    "99999999.99",
    "-100000000",
    "000000001",
    "32767.9",
]
EDGE_CASE_DATES = [
    "2023-02-29",
    "2024-1-05",
    "0999-12-31",
    "1000-01-01",
    "2024-01-01 ",
    "2024-13-01",
]
EDGE_CASE_DATES += ["2024-01-01T00", "20240101", "", "2024-01-01\n"]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.offices = ["O1", "O2", "O3", "o1", "O1 ", "O6"]
        self.employees = list(range(-2, 40))
        self.customers = [*range(-1, 45), 2**63 - 1]
        self.products = [f"P{n}" for n in range(40)] + [
            "p1",
            "P1 ",
            "",
            "～",
            "\U0001f4e6",
        ]
        self.orders = [*range(300), -7, 2**40, 10**18 - 1, 2**63 - 1]

    def pick(self, values, null_probability: float = 0.06):
        return (
            None
            if self.random.random() < null_probability
            else self.random.choice(values)
        )

    def rows(self, key: str, key_values: list, **choices) -> list[dict]:
        return [
            {key: k, **{name: self.pick(v) for name, v in choices.items()}}
            for k in key_values
        ]

    def tables(self) -> dict[Table, list[dict]]:
        customer_choices = {
            "customer_name": ["", *(f"Firm {n}" for n in range(5))],
            "city": CITIES,
            "country": COUNTRIES,
            "sales_rep_employee_number": [*self.employees, 99],
        }
        customer_numbers = [*self.customers[:35], *[1] * 15, 999]
        return {
            op.PRODUCTLINES: self.rows(
                "product_line",
                LINES[:-1],
                html_description=TEXTS,
                image=[b"", b"\x00\xff\n"],
            ),
            op.OFFICES: self.rows(
                "office_code", self.offices, city=CITIES, country=COUNTRIES[:4]
            ),
            op.EMPLOYEES: self.rows(
                "employee_number",
                self.employees,
                office_code=[*self.offices, *self.offices, "gone"],
                reports_to=[*self.employees, 98, 99],
            ),
            op.CUSTOMERS: self.rows(
                "customer_number",
                self.customers,
                phone=["", " ", *map(str, range(50))],
                postal_code=["", *map(str, range(8))],
                credit_limit=[*PRICES, LARGEST_PRICE],
                **customer_choices,
            ),
            op.PRODUCTS: self.rows(
                "product_code",
                self.products,
                product_name=["Saw", "saw", "Saw ", "", "Kiln", "Axe", "Vice"],
                product_line=LINES,
                quantity_in_stock=[-5, 0, 10, 20, 25, 40, 50, 32767],
                buy_price=PRICES,
                msrp=[*PRICES, LARGEST_PRICE],
            ),
            op.ORDER_HEADERS: self.rows(
                "order_number",
                self.orders,
                order_date=DATES,
                required_date=DATES,
                shipped_date=DATES,
                status=["open", "withdrawn", ""],
                comments=TEXTS,
                customer_number=customer_numbers,
            ),
            op.ORDERDETAILS: self.order_lines(),
            op.PAYMENTS: self.payments(customer_numbers),
            op.ORDER_CHANGES: self.log(
                "order_number",
                [*self.orders[:40], 500, 501, 2**50],
                order_date=[*DATES, "2026-01-05"],
                customer_number=customer_numbers,
                order_lines=[
                    [self.line(self.pick(self.products[:6])) for _ in range(n % 5)]
                    for n in range(30)
                ],
            ),
            op.CUSTOMER_CHANGES: self.log(
                "customer_number", [*customer_numbers[:20], 999], **customer_choices
            ),
            op.STAGED_ROWS: [self.staged_row(row_id) for row_id in range(1500)],
            op.REPORT_REQUESTS: self.rows(
                "request_id",
                list(range(120)),
                view_name=["annual", "semi", "quarterly", "Semi", ""],
                date_from=[*DATES[:16], "", "0001-01-01", *EDGE_CASE_DATES[:5]],
                date_to=[*DATES[6:], "", "", *EDGE_CASE_DATES[5:]],
                country=[*COUNTRIES, "all", "all", "ALL", "x' OR '1'='1"],
            ),
        }

    def line(self, product_code: str | None) -> dict:
        use_max_values = self.random.random() < 0.004
        return {
            "product_code": product_code,
            "quantity_ordered": (
                LARGEST_QUANTITY if use_max_values else self.pick(QUANTITIES)
            ),
            "price_each": LARGEST_PRICE if use_max_values else self.pick(PRICES),
        }

    def order_lines(self) -> list[dict]:
        product_codes = [*self.products[3:], "unknown"]
        return [
            {"order_number": order_number, **self.line(product_code)}
            for order_number in [*self.orders, 500, 777]
            for product_code in self.random.sample(
                product_codes, self.random.choice([0, 1, 2, 3, 4] * 8 + [38])
            )
        ]

    def payments(self, customer_numbers: list) -> list[dict]:
        check_formats = ["CHK-{}"] * 8
        check_formats += [
            "CHK-00{}",
            "chk-{}",
            "CHK-{}\n",
            "CHK-{}/2",
            " CHK-{}",
            "CHK-٣{}",
        ]
        payment_keys = {
            (
                self.random.choice(customer_numbers),
                self.random.choice(check_formats).format(order_number),
            )
            for order_number in self.random.choices([*self.orders, 777, 888], k=600)
        }
        return [
            {
                "customer_number": customer_number,
                "check_number": check_number,
                "payment_date": self.pick(DATES),
                "amount": self.pick([*PRICES, "20.00", "50.00", "75.00"]),
            }
            for customer_number, check_number in sorted(payment_keys)
        ]

    def log(self, key: str, key_values: list, **choices) -> list[dict]:
        """Generate changes with timestamp ties, late arrivals and duplicates around DST start."""
        changes = []
        for change_id in range(3 * len(key_values)):
            changed_at = datetime(2026, 3, 8, 1) + timedelta(
                minutes=30 * self.random.randrange(5)
            )
            delay = timedelta(
                seconds=self.random.choice([-0.5, 0, 3600, 3600.000001, 432_000.9])
            )
            is_deleted = self.random.random() < 0.2
            (change,) = self.rows(
                key, [self.random.choice(key_values)], **({} if is_deleted else choices)
            )
            change |= {"change_id": change_id, "is_deleted": is_deleted}
            changes.append(
                change | {"changed_at": changed_at, "logged_at": changed_at + delay}
            )
        changes += self.random.choices(changes, k=len(key_values))
        return self.random.sample(changes, len(changes))

    def staged_row(self, row_id: int) -> dict:
        table = self.random.choice(op.STAGING_TARGETS)
        has_column_names = self.random.random() < 0.6
        fields = list(table.fields)
        if has_column_names:
            fields = self.random.sample(
                fields, len(fields) - self.random.choice([0, 0, 0, 1, 4])
            )
        columns = [f.name for f in fields] if has_column_names else None
        values = [self.staged_value(f) for f in fields]
        if self.random.random() < 0.12:
            values = self.pick([values[1:], [*values, "x" * 60], [*values, "1"]], 0.1)
            columns = columns and [
                *columns,
                self.pick([columns[0], "Amount", "nothing"], 0.2),
            ]
        target_table = self.pick(
            [table.name] * 40 + [table.name.upper(), "products"], 0.01
        )
        return dict(
            zip(
                op.STAGED_ROWS.columns,
                (row_id, target_table, columns, values),
                strict=True,
            )
        )

    def staged_value(self, field: Field) -> str | None:
        use_edge_case = self.random.random() < 0.08
        if isinstance(field.type, DateType):
            return self.pick(EDGE_CASE_DATES if use_edge_case else DATES)
        if isinstance(field.type, NumericType):
            value_range = (
                range(270, 330) if field.name == "order_number" else range(20, 60)
            )
            return self.pick(
                BAD_NUMBERS + EDGE_NUMBERS
                if use_edge_case
                else [str(n) for n in value_range]
            )
        max_length = field.max_length or 70
        valid_values = (
            self.products[:8]
            if field.name == "product_code"
            else ["CHK-1", "CHK-2", "", " x"]
        )
        return self.pick(
            ["📦" * max_length, "x" * max_length + " ", "é" * max_length]
            if use_edge_case
            else valid_values
        )

import json

import pytest

from tallyhouse.cli import EXIT_REJECTED, main
from tallyhouse.model import operational as op
from tests.shop import SHOP, make_order_change
from tests.support import collect_sorted_tuples, write_extract


@pytest.fixture
def run(spark):
    def run_cli(*args, **options):
        flags = (
            token
            for name, value in options.items()
            for token in (f"--{name}", str(value))
        )
        return main([*args, *flags])

    return run_cli


def test_end_to_end_from_extract_to_dashboard(spark, run, tmp_path, capsys):
    staged_order_line = {
        "row_id": 1,
        "target_table": "orderdetails",
        "field_values": list("7G231"),
    }
    feeds = {
        op.STAGED_ROWS: [staged_order_line],
        op.ORDER_CHANGES: [make_order_change(1, 9, 6)],
    }
    extract = write_extract(tmp_path / "extract", SHOP | feeds)
    database, warehouse, output = (
        tmp_path / name for name in ("database", "warehouse", "output")
    )

    assert run("setup-source", source=extract, database=database) == 0
    assert run("load-staged", source=extract, database=database) == 0
    assert run("create-warehouse", warehouse=warehouse) == 0
    assert (
        run("refresh", "--run-id", "first", source=database, warehouse=warehouse) == 0
    )
    assert run("merge-orders", source=extract, warehouse=warehouse) == 0
    assert run("merge-customers", source=extract, warehouse=warehouse) == 0
    assert (
        run("dashboard", "--period", "2026", "Q1", warehouse=warehouse, output=output)
        == 0
    )

    page = json.loads(
        "".join(path.read_text() for path in output.glob("product_sales/*.json"))
    )
    assert [(entry["product_name"], entry["revenue"]) for entry in page["entries"]] == [
        ("Glue", 6)
    ]

    statement = "SELECT status FROM fact_stock_health WHERE product_key = :key"
    run(
        "sql",
        statement,
        "--bind",
        "key",
        "C",
        warehouse=warehouse,
        output=tmp_path / "rows",
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "rows"))) == [
        ("Watch out",)
    ]

    capsys.readouterr()
    run("unused-folders", store=warehouse)
    assert "/tables/dim_order_details/" in capsys.readouterr().out


def test_rejected_strict_refresh_sets_exit_code(run, extracts, tmp_path):
    assert (
        run("refresh", "--strict", source=extracts["awkward"], warehouse=tmp_path)
        == EXIT_REJECTED
    )


def test_query_command_prints_results(run, shop, capsys):
    assert run("query", "audit_price_band", source=shop.folder) == 0
    assert "above_list" in capsys.readouterr().out

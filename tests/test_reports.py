"""Reports, loads and refreshes on a few rows made up for the test, with results worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from tillroll import schema as S
from tillroll.operators import analytics as A
from tillroll.sources.tables import Database

DAY = datetime(2010, 1, 5)


@pytest.fixture()
def db(spark):
    return Database(
        spark.createDataFrame([(1, "France"), (2, "Spain"), (3, "Malta")], "customer_id bigint, country string"),
        spark.createDataFrame([("85048", "STAR"), ("20001", None)], "stock_code string, description string"),
        spark.createDataFrame(
            [("10", DAY, 1, False), ("11", DAY, 2, False), ("C12", DAY, 1, True), ("13", DAY, None, False), ("14", DAY, 9, False)],
            "invoice_no string, invoice_date timestamp_ntz, customer_id bigint, is_cancelled boolean",
        ),
        spark.createDataFrame(
            [(no, code, n, Decimal(price)) for no, code, n, price in [
                ("10", "85048", 2, "1.50"), ("10", "20001", 1, "4.00"), ("11", "20001", 3, "5.00"), ("11", "20001", 3, "0.00"),
                ("C12", "85048", -2, "1.50"), ("13", "85048", 9, "9.00"), ("14", "85048", 9, "9.00"), ("10", "gone", 7, "1.00"),
            ]],
            "invoice_no string, stock_code string, quantity int, unit_price decimal(10,2)",
        ),
    )


def test_line_reports(db):
    lines = [(r.invoice_no, r.stock_code, float(r.line_total)) for r in A.sales_detail(db, register=False).collect()]
    assert sorted(lines) == [("10", "20001", 4), ("10", "85048", 3), ("11", "20001", 0), ("11", "20001", 15), ("C12", "85048", -3)]
    assert [(r.country, float(r.line_total)) for r in A.top_line_items(db, 3).collect()] == [("Spain", 15), ("France", 4), ("France", 3)]
    assert [tuple(r) for r in A.product_buyers(db).collect()] == [(1, "France")]


def test_lifetime_value(db):
    value = A.customer_lifetime_value(db, register=False)
    expected = [(2, "Spain", 1, Decimal("15.00")), (1, "France", 1, Decimal("14.00"))]
    assert [tuple(r) for r in A.top_customers(value).collect()] == expected


def export(spark, *numbers):
    rows = [(str(n), "85048", "STAR", "1", "2011-06-01 10:00:00", "2.5", "1.0", "France", "a.csv", n, DAY) for n in numbers]
    return spark.createDataFrame(rows, S.EXPORT)

"""A thirteen-line export file with the shapes a real export carries:
quoted commas and doubled quotes, empty versus missing fields, lower-case
and padded codes, three-decimal prices, guest, cancelled and bad-debt
lines.  All values are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import analytics as A
from tillroll.operators import normalize as N
from tillroll.operators import profiling as P
from tillroll.operators.layout import in_range
from tillroll.sources.staging import read_export_csv, to_staging

GOLDEN = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
100001,85048,STAR LIGHTS,2,2010-01-05 09:00:00,5.00,12001.0,France
100001,85048,STAR LIGHTS,2,2010-01-05 09:00:00,5.00,12001.0,France
100001,85048,damaged,2,2010-01-05 09:01:00,5.0,12001.0,France
100001,20001A,"7"" TIN, RED",4,2010-01-05 09:00:00,2.555,12001.0,France
100002,20001a,"7"" tin, red ",1,2010-01-31 00:00:00,3.00,12001.0,belgium
100003,85048,STAR LIGHTS,10,2010-01-31 10:00:00,6.00,,Spain
C100004,85048,STAR LIGHTS,-1,2010-02-01 11:00:00,5.00,12001.0,France
100005,30001,MUG,3,2010-02-02 12:00:00,4.00,12002.0,Austria
100005,30001,CUP,1,2010-02-02 12:00:00,0.001,,Austria
100006,40001,,-5,2010-02-03 13:00:00,0.0,12002.0,Denmark
A100007,B,Write-off,1,2010-02-04 14:00:00,-100.00,,Spain
A100008,B,Write-off,1,2010-02-04 14:05:00,100.00,,Spain
C100009,30001,,-2,2010-02-05 15:00:00,4.00,12003,Italy
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "export-20100205.csv").write_text(GOLDEN)
    stg = to_staging(read_export_csv(spark, str(folder))).cache()
    built = N.build_database(stg)
    purged, removed = N.purge_bad_debt(built)
    return stg, built, purged, removed


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_csv_reads_quotes_and_empty_fields(golden):
    stg = golden[0]
    assert one(P.staging_row_count(stg)) == {"row_count": 13}
    rows = {r["line_no"]: r for r in stg.collect()}
    assert rows[4]["description"] == '7" TIN, RED'
    assert rows[5]["description"] == '7" tin, red '
    assert rows[10]["description"] == ""
    assert rows[6]["customer_id"] == ""


def test_built_tables(golden):
    _, built, purged, removed = golden
    customers = {r["customer_id"]: r["country"] for r in built.customers.collect()}
    assert customers == {12001: "France", 12002: "Denmark", 12003: "Italy"}
    products = {r["stock_code"]: r["description"] for r in built.products.collect()}
    assert products == {
        "85048": "STAR LIGHTS",
        "20001A": '7" TIN, RED',
        "30001": "CUP",
        "B": "Write-off",
        "40001": None,
    }
    invoices = {r["invoice_no"]: r for r in built.invoices.collect()}
    assert invoices["100001"]["invoice_date"] == dt.datetime(2010, 1, 5, 9, 1)
    assert invoices["100003"]["customer_id"] is None
    assert invoices["100005"]["customer_id"] == 12002
    assert invoices["C100004"]["is_cancelled"] and not invoices["100001"]["is_cancelled"]
    assert one(N.table_row_counts(built)) == {
        "customer_rows": 3,
        "product_rows": 5,
        "invoice_rows": 9,
        "invoice_item_rows": 11,
    }
    assert one(N.final_audit(purged)) == {
        "customer_rows": 3,
        "product_rows": 4,
        "invoice_rows": 7,
        "invoice_item_rows": 9,
        "leftover_bad_debt_invoices": 0,
    }
    assert {r["table_name"]: r["rows_removed"] for r in removed.collect()} == {
        "invoices": 2,
        "invoice_items": 2,
        "products": 1,
    }
    assert one(N.purge_leftovers(purged)) == {"bad_debt_invoices": 0, "bad_debt_items": 0, "bad_debt_products": 0}


def test_reports(golden):
    db = golden[2]
    assert one(A.total_revenue(db.invoice_items)) == {"total_revenue": Decimal("82.24")}
    top = A.top_priced_matches(db, "LIGHTS", 10).collect()
    assert [(r["invoice_no"], r["unit_price"]) for r in top] == [("100003", Decimal("6.00")), ("100001", Decimal("5.00"))]
    assert sorted((r["country"], r["customer_count"]) for r in A.customers_by_country(db.customers).collect()) == [
        ("Denmark", 1),
        ("France", 1),
        ("Italy", 1),
    ]
    totals = [r["line_total"] for r in A.top_line_items(db, 10).collect()]
    assert totals == [Decimal(x) for x in ("12.00", "10.24", "10.00", "3.00", "0.00", "0.00")]
    assert len(A.above_average_price(db.invoice_items, 10).collect()) == 5
    assert [tuple(r) for r in A.product_buyers(db, "85048", 5).collect()] == [(12001, "France")]
    assert one(A.avg_line_value(db.invoice_items)) == {"avg_line_value": Decimal("9.137778")}
    assert one(A.avg_invoice_value(db)) == {"avg_invoice_total": Decimal("19.048000")}
    assert A.sales_detail(db, register=False).count() == 8
    clv = sorted(tuple(r) for r in A.customer_lifetime_value(db, register=False).collect())
    assert clv == [(12001, "France", 2, Decimal("23.24")), (12002, "Denmark", 1, Decimal("12.00"))]
    jan = sorted(r["invoice_no"] for r in in_range(db.invoices, "2010-01-01", "2010-01-31").collect())
    assert jan == ["100001", "100002"]


def test_crlf_file_reads_the_same(spark, tmp_path):
    (tmp_path / "export-crlf.csv").write_text(GOLDEN.replace("\n", "\r\n"))
    rows = to_staging(read_export_csv(spark, str(tmp_path))).orderBy("line_no").collect()
    assert len(rows) == 13
    assert rows[4]["description"] == '7" tin, red '
    assert rows[12]["country"] == "Italy"


def test_header_only_file(spark, tmp_path):
    (tmp_path / "empty.csv").write_text(GOLDEN.splitlines()[0] + "\n")
    stg = to_staging(read_export_csv(spark, str(tmp_path)))
    assert one(P.staging_row_count(stg)) == {"row_count": 0}
    assert one(P.missing_values(stg)) == {"missing_description": 0, "missing_customer_id": 0}
    assert one(P.date_range(stg)) == {"earliest": None, "latest": None}


def test_large_file_numbered_across_splits(spark, tmp_path):
    """A file read in several splits keeps its line order in line_no."""
    body = "".join(
        f"{700000 + i},C{i % 7},ITEM {i},1,2011-06-01 10:00:00,1.00,{12000 + i % 5}.0,France\n" for i in range(20000)
    )
    (tmp_path / "big.csv").write_text(GOLDEN.splitlines()[0] + "\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_export_csv(spark, str(tmp_path))
        rows = df.select("invoice", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(int(r["invoice"]) - 700000 + 1 == r["line_no"] for r in rows)

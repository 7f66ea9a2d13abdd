"""Changes that must be refused leave everything as it was.  Rows are made
up for the test."""

from decimal import Decimal

import pytest

from tillroll.operators import integrity as K
from tillroll.operators import normalize as N
from tillroll.sources.tables import Database


@pytest.fixture()
def db(spark):
    customers = spark.createDataFrame([(12001, "France"), (12002, "Unspecified ")], "customer_id bigint, country string")
    products = spark.createDataFrame([("85048", "STAR"), ("B", "Write-off")], "stock_code string, description string")
    invoices = spark.createDataFrame(
        [("100001", None, 12001, False), ("A100002", None, None, False), ("100003", None, None, False)],
        "invoice_no string, invoice_date timestamp_ntz, customer_id bigint, is_cancelled boolean",
    )
    items = spark.createDataFrame(
        [("100001", "85048", 1, Decimal("1.00")), ("A100002", "B", 1, Decimal("-5.00"))],
        "invoice_no string, stock_code string, quantity int, unit_price decimal(10,2)",
    )
    return Database(customers, products, invoices, items)


def test_purge_removes_bad_debt(db):
    purged, removed = N.purge_bad_debt(db)
    assert {r[0]: r[1] for r in removed.collect()} == {"invoices": 1, "invoice_items": 1, "products": 1}
    assert N.purge_leftovers(purged).first().asDict() == {
        "bad_debt_invoices": 0,
        "bad_debt_items": 0,
        "bad_debt_products": 0,
    }


def test_purge_refuses_while_b_is_sold_elsewhere(spark, db):
    extra = spark.createDataFrame([("100003", "b ", 1, Decimal("2.00"))], db.invoice_items.schema)
    dirty = db.replace(invoice_items=db.invoice_items.unionByName(extra))
    with pytest.raises(N.ReferencedParentError):
        N.purge_bad_debt(dirty)


def test_restricted_delete_counts_references(db):
    pred = K.fold_key("country") == "UNSPECIFIED"
    counts, kept = K.delete_restrict_plan(db.customers, pred, db.invoices, "customer_id", "customer_id")
    assert counts.first().asDict() == {"matched": 1, "referenced": 0}
    assert [r["customer_id"] for r in kept.collect()] == [12001]
    pred = K.fold_key("country") == "FRANCE"
    counts, _ = K.delete_restrict_plan(db.customers, pred, db.invoices, "customer_id", "customer_id")
    assert counts.first().asDict() == {"matched": 1, "referenced": 1}


def test_cascade_keeps_guest_invoices(db):
    from pyspark.sql import functions as F

    kept, items, counts = K.delete_cascade_frames(db.invoices, db.invoice_items, F.col("customer_id") == 12001)
    assert counts.first().asDict() == {"invoices_deleted": 1, "items_deleted": 1}
    assert sorted(r["invoice_no"] for r in kept.collect()) == ["100003", "A100002"]
    assert [r["invoice_no"] for r in items.collect()] == ["A100002"]

"""Data layouts that let range and lookup queries skip data.

A B-tree index has no Parquet equivalent; its job is done by how the files
are cut.  Invoices written in month directories let a date range read only
the months it touches (partition pruning).  Invoices range-partitioned and
sorted by (customer_id, is_cancelled) give every file a narrow customer
range in its row-group statistics, so a customer lookup skips most files;
a lookup by the flag alone cannot skip, as with a composite index whose
leading column is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH = "invoice_month"


def with_month(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn(MONTH, F.date_format("invoice_date", "yyyy-MM"))


def range_bounds(start: str, end: str) -> tuple[F.Column, F.Column]:
    """Inclusive bounds; a bare date means midnight of that day."""
    return F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")


def months_touched(start: str, end: str) -> list[str]:
    """'yyyy-MM' of every month between two bounds, both included."""
    a = dt.datetime.fromisoformat(start)
    b = dt.datetime.fromisoformat(end)
    out, y, m = [], a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def in_range(invoices: DataFrame, start: str, end: str) -> DataFrame:
    lo, hi = range_bounds(start, end)
    return invoices.where(F.col("invoice_date").between(lo, hi))


def in_range_on_month_layout(layout: DataFrame, start: str, end: str) -> DataFrame:
    """The range on the month layout: the month predicate prunes directories,
    the time predicate keeps the exact rows."""
    return in_range(layout.where(F.col(MONTH).isin(months_touched(start, end))), start, end)


def by_customer_order(invoices: DataFrame, partitions: int) -> DataFrame:
    """Range-partition and sort on (customer_id, is_cancelled, invoice_no).

    The trailing invoice number lets range boundaries fall inside one
    customer, so a customer holding a large share of invoices spreads over
    several files instead of one oversized task.
    """
    keys = ["customer_id", "is_cancelled", "invoice_no"]
    return invoices.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)

"""Jobs that write invoice layouts and query through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll import storage
from tillroll.functions.rows import side_by_side
from tillroll.operators import layout as L
from tillroll.operators.analytics import customer_invoice_lookup as customer_invoices
from tillroll.sources.tables import read_table

JANUARY_2010 = ("2010-01-01", "2010-01-31")
MONTH_LAYOUT = T.StructType([*S.INVOICES, T.StructField(L.MONTH, T.StringType(), True)])
# Invoices in a file of the customer layout (tens of megabytes), and the files that a small table gets.
INVOICES_PER_FILE = 2_000_000
FEWEST_FILES = 8


def write_month_layout(spark: SparkSession, invoices: DataFrame, path: str) -> DataFrame:
    """Write invoices in month directories and return them read back.

    A rebalance on the month gives each month directory few files, and
    adaptive execution splits a month too large for one task into several.
    """
    df = L.with_month(invoices).hint("rebalance", L.MONTH)
    df.write.mode("errorifexists").partitionBy(L.MONTH).parquet(path)
    return spark.read.schema(MONTH_LAYOUT).parquet(path)


def write_customer_layout(spark: SparkSession, invoices: DataFrame, path: str) -> DataFrame:
    """Write invoices in customer order, in as many files as their number asks for."""
    files = max(FEWEST_FILES, -(-invoices.count() // INVOICES_PER_FILE))
    L.by_customer_order(invoices, files).write.mode("errorifexists").parquet(path)
    return spark.read.schema(S.INVOICES).parquet(path)


def layout_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoices written in month parts and read back."""
    out = storage.run_dir(spark, "layout_by_date")
    return write_month_layout(spark, read_table(spark, data_dir, "invoices"), out + "/invoices_by_month")


def layout_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoices written in customer order and read back."""
    out = storage.run_dir(spark, "layout_by_customer")
    return write_customer_layout(spark, read_table(spark, data_dir, "invoices"), out + "/invoices_by_customer")


def invoices_in_range(spark: SparkSession, data_dir: str, layout_path: str | None = None) -> DataFrame:
    """Invoices dated from 2010-01-01 to 2010-01-31 (midnight), inclusive.

    Reads only that month of the month layout at `layout_path`, which is written
    first if none is given.
    """
    if layout_path:
        layout = spark.read.schema(MONTH_LAYOUT).parquet(layout_path)
    else:
        layout = layout_by_date(spark, data_dir)
    return L.in_range_on_month_layout(layout, *JANUARY_2010).select("invoice_no", "invoice_date")


def customer_invoice_lookup(spark: SparkSession, data_dir: str, layout_path: str | None = None) -> DataFrame:
    """Non-cancelled invoices of the wholesale customer 10007.

    Looks them up in the customer layout at `layout_path`, written first if none
    is given; files without the customer are skipped.
    """
    layout = spark.read.schema(S.INVOICES).parquet(layout_path) if layout_path else layout_by_customer(spark, data_dir)
    return customer_invoices(layout, 10007, is_cancelled=False)


def layout_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a January 2010 range examines on the month layout, against the whole."""
    layout = layout_by_date(spark, data_dir)
    start, end = JANUARY_2010
    candidates = layout.where(F.col(L.MONTH).isin(L.months_touched(start, end)))
    lo, hi = L.range_bounds(start, end)
    return side_by_side(
        layout.agg(F.count(F.lit(1)).alias("total_rows")),
        candidates.agg(
            F.count(F.lit(1)).alias("candidate_rows"),
            F.count_if(F.col("invoice_date").between(lo, hi)).cast("bigint").alias("matching_rows"),
        )
    )


def write_invoice_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layouts; report the invoices in each month part."""
    out = storage.run_dir(spark, "write_invoice_layouts")
    invoices = read_table(spark, data_dir, "invoices")
    by_month = write_month_layout(spark, invoices, out + "/invoices_by_month")
    write_customer_layout(spark, invoices, out + "/invoices_by_customer")
    return by_month.groupBy(L.MONTH).agg(F.count(F.lit(1)).alias("row_count"))

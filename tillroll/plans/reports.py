"""Report jobs over the stored database tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import analytics as A
from tillroll.sources.staging import to_staging
from tillroll.sources.tables import read_database, read_export, read_table


def top_priced_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-priced non-cancelled sales of LIGHTS products."""
    return A.top_priced_matches(read_database(spark, data_dir), "LIGHTS", 10)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue over lines with a positive price."""
    return A.total_revenue(read_table(spark, data_dir, "invoice_items"))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per country."""
    return A.customers_by_country(read_table(spark, data_dir, "customers"))


def customer_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five customers with their invoices, in a fixed order."""
    return A.customer_invoices(read_database(spark, data_dir), 5)


def top_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest non-cancelled lines of identified customers."""
    return A.top_line_items(read_database(spark, data_dir), 10)


def above_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten lines priced above the mean unit price."""
    return A.above_average_price(read_table(spark, data_dir, "invoice_items"), 10)


def product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five customers who bought product 85048."""
    return A.product_buyers(read_database(spark, data_dir), "85048", 5)


def avg_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line value (not an order value)."""
    return A.avg_line_value(read_table(spark, data_dir, "invoice_items"))


def avg_invoice_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value of non-cancelled invoices."""
    return A.avg_invoice_value(read_database(spark, data_dir))


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalized lines of identified customers (view vw_sales_detail)."""
    return A.sales_detail(read_database(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per customer (view vw_customer_lifetime_value)."""
    return A.customer_lifetime_value(read_database(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime revenue."""
    return A.top_customers(A.customer_lifetime_value(read_database(spark, data_dir)), 10)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and line count of every invoice with items."""
    return A.invoice_totals(read_database(spark, data_dir))


def guest_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue split between identified, guest and unknown buyers."""
    return A.guest_revenue_share(read_database(spark, data_dir))


def invoice_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice 500000 with all of its lines."""
    return A.invoice_by_number(read_database(spark, data_dir), "500000")


def customer_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and cancellations per customer."""
    return A.customer_cancellation_rates(read_table(spark, data_dir, "invoices"))


def product_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price range of each product over valid sales."""
    return A.product_price_range(read_database(spark, data_dir))


def repeated_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines repeated under several item ids."""
    return A.repeated_stored_lines(read_table(spark, data_dir, "invoice_items"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and cancellations per month."""
    return A.monthly_revenue(read_database(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales revenue and buyers per country."""
    return A.revenue_by_country(read_database(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the highest valid revenue."""
    return A.top_products(read_database(spark, data_dir), 20)


def export_lines_for_stored_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored invoices that receive more lines in the export."""
    return A.export_lines_for_stored_invoices(
        to_staging(read_export(spark, data_dir)), read_table(spark, data_dir, "invoices")
    )


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and taken back per product."""
    return A.product_return_rate(read_database(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cancelled invoices by number of distinct products."""
    return A.basket_size_distribution(read_database(spark, data_dir))


def customer_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and returning customers per month."""
    return A.customer_activity_by_month(read_database(spark, data_dir))

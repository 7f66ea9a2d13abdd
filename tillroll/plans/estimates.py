"""Estimate jobs over the export and the stored database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import estimates as X
from tillroll.sources.staging import to_staging
from tillroll.sources.tables import read_database, read_export


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per folded country."""
    return X.approx_distinct_customers_by_country(to_staging(read_export(spark, data_dir)))


def approx_daily_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct invoices per invoice day."""
    return X.approx_daily_distinct_invoices(to_staging(read_export(spark, data_dir)))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least one percent of the export lines, with estimated counts."""
    return X.approx_frequent_products(to_staging(read_export(spark, data_dir)))


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles and 90th percentile of non-cancelled order value."""
    return X.approx_invoice_value_quantiles(read_database(spark, data_dir))

"""Reading the export and the stored database from a folder of Parquet tables.

A data folder holds one Parquet dataset per table, named `<table>.parquet`.
Tables are always read with their declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export exactly as it landed, re-delivered files included."""
    return read_table(spark, data_dir, "retail_export")


@dataclass(frozen=True)
class Database:
    """The four normalized tables, as DataFrames."""

    customers: DataFrame
    products: DataFrame
    invoices: DataFrame
    invoice_items: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Database":
        cur = {n: self.table(n) for n in DATABASE_TABLES}
        cur.update(tables)
        return Database(**cur)


DATABASE_TABLES = ("customers", "products", "invoices", "invoice_items")


def read_database(spark: SparkSession, data_dir: str) -> Database:
    """The stored database tables of a data folder."""
    return Database(*(read_table(spark, data_dir, n) for n in DATABASE_TABLES))

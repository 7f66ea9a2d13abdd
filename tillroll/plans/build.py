"""Jobs that turn the export into the four normalized tables.

The full job (`build_retail_tables`) loads staging, builds the tables,
checks keys and references, counts, purges bad debt, numbers the invoice
lines, writes the four tables and the quarantine, and returns the audit row
computed from the written tables.  The smaller jobs expose each step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll import storage
from tillroll.operators import analytics as A
from tillroll.operators import integrity as K
from tillroll.operators import normalize as N
from tillroll.operators.validation import line_violations
from tillroll.sources.loader import load_export
from tillroll.sources.staging import shared_staging, to_staging
from tillroll.sources.tables import Database, read_export


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_staging(read_export(spark, data_dir))


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with the alphabetically last country seen."""
    return N.build_customers(staging(spark, data_dir))


def modal_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent non-blank description per stock code."""
    return N.modal_descriptions(staging(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock code once, named by its modal description."""
    return N.build_products(staging(spark, data_dir))


def build_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice: latest time, customer, cancellation flag."""
    return N.build_invoices(staging(spark, data_dir))


def add_cancelled_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices built without the flag, then given it."""
    return N.add_cancelled_flag(N.build_invoices_unflagged(staging(spark, data_dir)))


def build_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed invoice lines."""
    return N.build_invoice_items(staging(spark, data_dir))


def assign_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed lines numbered 1..n."""
    return N.assign_item_ids(N.build_invoice_items(staging(spark, data_dir)))


def retype_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging with integer, decimal, timestamp and numeric-id columns."""
    return N.retype_staging_columns(staging(spark, data_dir))


def _shared(spark: SparkSession, data_dir: str) -> DataFrame:
    # Staging read by all four tables at once: one shared exchange.
    return shared_staging(read_export(spark, data_dir), S.EXPORT_TEXT_COLUMNS)


def trace_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging line with the invoice item it became, or why it became none."""
    return N.trace_lines(staging(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four built tables before the purge."""
    return N.table_row_counts(N.build_database(_shared(spark, data_dir)))


def _purged(spark: SparkSession, data_dir: str) -> tuple[Database, DataFrame]:
    return N.purge_bad_debt(N.build_database(_shared(spark, data_dir)))


def purge_bad_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed per table by the bad-debt purge, after writing the purged tables."""
    out = storage.run_dir(spark, "purge_bad_debt")
    # The built tables are written first, so the purge and its counts read files.
    written = write_built_tables(spark, staging(spark, data_dir), out)
    purged, removed = N.purge_bad_debt(written)
    _write_database(spark, purged, out + "/purged", with_ids=False)
    return removed


def purge_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-debt rows left after the purge: all zero."""
    purged, _ = _purged(spark, data_dir)
    return N.purge_leftovers(purged)


def final_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four tables after the purge."""
    purged, _ = _purged(spark, data_dir)
    return N.final_audit(purged)


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging line and rule it breaks, written as the quarantine table."""
    out = storage.run_dir(spark, "quarantine_invalid_lines")
    return storage.write_and_read(spark, line_violations(staging(spark, data_dir)), out + "/quarantine")


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a fresh staging table; rerunning adds nothing."""
    out = storage.run_dir(spark, "load_export_files")
    return load_export(spark, read_export(spark, data_dir), out + "/staging")


# ------------------------------------------------------------ the full job
TYPED = {
    "customers": S.CUSTOMERS,
    "products": S.PRODUCTS,
    "invoices": S.INVOICES,
    "invoice_items": S.INVOICE_ITEMS,
}


def _typed(df: DataFrame, name: str, with_ids: bool = True) -> DataFrame:
    schema = TYPED[name]
    fields = [f for f in schema.fields if with_ids or f.name != "item_id"]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def _write_database(spark: SparkSession, db: Database, path: str, with_ids: bool = True) -> Database:
    tables = {
        name: storage.write_and_read(spark, _typed(db.table(name), name, with_ids), f"{path}/{name}")
        for name in ("customers", "products", "invoices", "invoice_items")
    }
    return Database(**tables)


def write_built_tables(spark: SparkSession, stg: DataFrame, out: str) -> Database:
    """Parse staging once into typed lines, write them, then build and
    write the four tables (before the purge) from the written lines."""
    typed = storage.write_and_read(spark, N.typed_lines(stg), out + "/typed_lines")
    return _write_database(spark, N.build_database(typed), out + "/built", with_ids=False)


class IntegrityError(RuntimeError):
    """Built tables break a key; nothing is written."""


@dataclass(frozen=True)
class BuildResult:
    database: Database
    audit: DataFrame
    before_purge: DataFrame
    quarantine: DataFrame
    orphans: DataFrame
    path: str


def build_tables_from_staging(spark: SparkSession, stg: DataFrame, out: str) -> BuildResult:
    """Build, check, count, purge, number and write the four tables.

    Primary keys must hold (they do by construction; a failure stops the
    job before anything is written).  Orphan references are possible in a
    dirty export (an invoice whose customer never had a country, a line of
    an invoice without a readable time) and are written as a report.
    """
    built = write_built_tables(spark, stg, out)
    dup = K.check_primary_key(built.customers, "customers", "customer_id").unionByName(
        K.check_primary_key(built.products, "products", "stock_code")
    ).unionByName(K.check_primary_key(built.invoices, "invoices", "invoice_no"))
    if dup.limit(1).count():
        raise IntegrityError("built tables repeat a primary key")
    before = storage.write_and_read(spark, N.table_row_counts(built), out + "/counts_before_purge")
    purged, _ = N.purge_bad_debt(built)
    purged = purged.replace(invoice_items=N.assign_item_ids(purged.invoice_items))
    final = _write_database(spark, purged, out + "/tables")
    orph = storage.write_and_read(spark, K.check_foreign_keys(final), out + "/orphans")
    quarantine = storage.write_and_read(spark, line_violations(stg), out + "/quarantine")
    audit = N.final_audit(final)
    return BuildResult(final, audit, before, quarantine, orph, out + "/tables")


def build_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export → staging → four audited tables; returns the audit row."""
    out = storage.run_dir(spark, "build_retail_tables")
    stg = load_export(spark, read_export(spark, data_dir), out + "/staging")
    return build_tables_from_staging(spark, stg, out).audit


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw export, the ten customers with the highest lifetime revenue."""
    out = storage.run_dir(spark, "report_top_customers")
    stg = load_export(spark, read_export(spark, data_dir), out + "/staging")
    db = build_tables_from_staging(spark, stg, out).database
    return A.top_customers(A.customer_lifetime_value(db, register=False), 10)

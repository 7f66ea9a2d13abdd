"""Normalizing staging into customers, products, invoices and invoice items.

Rules carried by the load:

* a line without a customer id is a guest order and is kept;
* a product is named by its most frequent non-blank description;
* an invoice number starting with C is a cancellation, kept and flagged;
* a customer's country is the alphabetically last one seen;
* invoice lines that agree on invoice, product, quantity and price are one line;
* bad-debt write-offs (invoice prefix A, stock code B) are purged after the load.

Every build is a grouped aggregation keyed on the folded business key, so it
runs as a partial aggregate, one hash exchange and a final aggregate.  A hot
key (a wholesale customer holding a large share of the lines) is absorbed by
the partial aggregation before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.rows import side_by_side
from tillroll.functions.text import (
    converted,
    fold_key,
    fold_text,
    is_blank,
    parse_customer_id,
    parse_datetime,
    parse_price,
    parse_quantity,
)
from tillroll.sources.tables import Database

ITEM_KEY = ["invoice_no", "stock_code", "quantity", "unit_price"]

TYPED_MARK = "fcountry"


def typed_columns(values: dict[str, F.Column] | None = None) -> list[str | F.Column]:
    values = values or converted()
    return [
        "source_file",
        "line_no",
        fold_key("invoice").alias("invoice_no"),
        fold_key("stock_code").alias("stock_code"),
        F.when(~is_blank("description"), fold_text("description")).alias("fdesc"),
        F.when(~is_blank("description"), F.rtrim("description")).alias("desc_spelling"),
        values["quantity"].alias("quantity"),
        values["price"].alias("unit_price"),
        values["invoice_date"].alias("invoice_date"),
        F.when(~is_blank("customer_id"), F.rtrim("customer_id")).alias("customer_text"),
        parse_customer_id("customer_id").alias("customer_id"),
        fold_text("country").alias(TYPED_MARK),
        F.rtrim("country").alias("country_spelling"),
    ]


def typed_lines(stg: DataFrame) -> DataFrame:
    """Every staging line parsed and folded once.

    All four tables are aggregations of these columns, so the regular
    expressions, casts and folding run once per line instead of once per
    table; written out, the typed lines are a compact columnar input from
    which each table reads only its own columns.
    """
    if TYPED_MARK in stg.columns:
        return stg
    return stg.select(*typed_columns())


# ---------------------------------------------------------------- customers
def customer_partials(stg: DataFrame) -> DataFrame:
    """Per customer, the greatest (folded country, spelling) pair of its lines.

    The pair is a mergeable partial: the maximum of partials is the partial
    of the union, which lets a stream fold batches into the same answer.
    """
    t = typed_lines(stg)
    return (
        t.where(F.col("customer_id").isNotNull() & (F.col(TYPED_MARK) != ""))
        .select(
            "customer_id",
            F.struct(F.col(TYPED_MARK).alias("folded"), F.col("country_spelling").alias("spelling")).alias("pick"),
        )
        .groupBy("customer_id")
        .agg(F.max("pick").alias("pick"))
    )


def customers_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("customer_id").agg(F.max("pick").alias("pick")).select(
        "customer_id", F.col("pick.spelling").alias("country")
    )


def build_customers(stg: DataFrame) -> DataFrame:
    """One row per customer id with the alphabetically last folded country,
    written as its byte-wise greatest spelling."""
    return customer_partials(stg).select("customer_id", F.col("pick.spelling").alias("country"))


# ----------------------------------------------------------------- products
def description_counts(stg: DataFrame, with_blank: bool = False) -> DataFrame:
    """Lines per (folded code, folded non-blank description), with the
    smallest original spelling.  Counts add up across batches.  With
    `with_blank`, codes whose lines have no description also get a row
    (fdesc NULL), so the counts double as the list of codes seen."""
    t = typed_lines(stg)
    keep = F.col("stock_code").isNotNull() & (F.lit(with_blank) | F.col("fdesc").isNotNull())
    return (
        t.where(keep)
        .select("stock_code", "fdesc", F.col("desc_spelling").alias("spelling"))
        .groupBy("stock_code", "fdesc")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("spelling").alias("spelling"))
    )


def modal_from_counts(counts: DataFrame) -> DataFrame:
    merged = counts.where(F.col("fdesc").isNotNull()).groupBy("stock_code", "fdesc").agg(
        F.sum("lines").alias("lines"), F.min("spelling").alias("spelling")
    )
    # Most lines wins; ties go to the smaller folded description.
    return merged.groupBy("stock_code").agg(
        F.min_by(
            F.col("spelling"), F.struct(-F.col("lines"), F.col("fdesc"))
        ).alias("description")
    )


def modal_descriptions(stg: DataFrame) -> DataFrame:
    """Each folded code's most frequent non-blank description, before any
    deduplication of lines."""
    return modal_from_counts(description_counts(stg))


def stock_codes(stg: DataFrame) -> DataFrame:
    return typed_lines(stg).select("stock_code").where(F.col("stock_code").isNotNull()).distinct()


def products_from(codes: DataFrame, modal: DataFrame) -> DataFrame:
    """Every code once: named by its modal description, else NULL."""
    return codes.distinct().join(modal, "stock_code", "left").select("stock_code", "description")


def build_products(stg: DataFrame) -> DataFrame:
    return products_from(stock_codes(stg), modal_descriptions(stg))


# ----------------------------------------------------------------- invoices
def invoice_partials(stg: DataFrame) -> DataFrame:
    """Per folded invoice: latest valid time and greatest non-blank customer
    text.  Both are maxima, so partials of batches merge by max."""
    return (
        typed_lines(stg)
        .select("invoice_no", "invoice_date", "customer_text")
        .groupBy("invoice_no")
        .agg(F.max("invoice_date").alias("invoice_date"), F.max("customer_text").alias("customer_text"))
    )


def invoices_from_partials(partials: DataFrame, with_flag: bool = True) -> DataFrame:
    merged = partials.groupBy("invoice_no").agg(
        F.max("invoice_date").alias("invoice_date"), F.max("customer_text").alias("customer_text")
    )
    return _finish_invoices(merged, with_flag)


def _finish_invoices(agg: DataFrame, with_flag: bool) -> DataFrame:
    out = agg.where(F.col("invoice_date").isNotNull()).select(
        "invoice_no",
        "invoice_date",
        parse_customer_id("customer_text").alias("customer_id"),
    )
    return add_cancelled_flag(out) if with_flag else out


def build_invoices_unflagged(stg: DataFrame) -> DataFrame:
    """Invoices as first built, before the cancellation flag column exists."""
    return _finish_invoices(invoice_partials(stg), with_flag=False)


def add_cancelled_flag(invoices: DataFrame, prefix: str = "C") -> DataFrame:
    """Add a non-null flag, false for every existing row, then true for the prefix."""
    flagged = invoices.withColumn("is_cancelled", F.lit(False))
    return flagged.withColumn(
        "is_cancelled",
        F.col("is_cancelled") | F.coalesce(fold_key("invoice_no").startswith(prefix), F.lit(False)),
    )


def build_invoices(stg: DataFrame) -> DataFrame:
    """One row per folded invoice: latest real time, its customer, the flag.

    The time and the customer are chosen independently; an invoice with no
    line carrying a real time is left out.
    """
    return _finish_invoices(invoice_partials(stg), with_flag=True)


# ------------------------------------------------------------ invoice items
def typed_items(stg: DataFrame) -> DataFrame:
    return (
        typed_lines(stg)
        .select(*ITEM_KEY)
        .where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    )


def build_invoice_items(stg: DataFrame) -> DataFrame:
    """Typed lines, then one row per distinct (invoice, code, quantity, price)."""
    return typed_items(stg).distinct()


def assign_item_ids(items: DataFrame, start: int = 1, buckets: int = 4096) -> DataFrame:
    """Number distinct lines start, start+1, ... with no gaps.

    A global row_number would pull every line into one task.  Instead each
    line falls in a hash bucket of its own key; lines are numbered within
    their bucket in key order, and each bucket is shifted by the number of
    lines in the buckets before it.  The bucket sizes are one small row per
    bucket (at most `buckets` rows), so that table alone is broadcast.  The
    numbering depends only on the data, so a recomputed task after a lost
    executor gives every line the same id again.
    """
    keyed = items.withColumn("_bucket", F.pmod(F.xxhash64(*ITEM_KEY), F.lit(buckets)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_before"),
    ).fillna(0, subset=["_before"])
    w = Window.partitionBy("_bucket").orderBy(*[F.asc_nulls_first(c) for c in ITEM_KEY])
    numbered = keyed.withColumn("_rn", F.row_number().over(w))
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        (F.lit(start - 1) + F.col("_before") + F.col("_rn")).cast("bigint").alias("item_id"),
        *ITEM_KEY,
    )


def trace_lines(stg: DataFrame, invoice_prefix: str = "A") -> DataFrame:
    """What became of every staging line: source_file, line_no, outcome, item_file, item_line.

    `untyped` lines make no invoice item, as their quantity or price does not
    convert; `bad_debt` lines make one that the purge removes; `repeated` lines
    make the same one as an earlier line; all others are `item`.  The last two
    name the first line that makes their item.
    """
    first = F.struct("received_at", "source_file", "line_no")
    # a code can be missing, and missing codes are equal
    code = F.concat(F.lit("="), F.col("stock_code"))
    lines = stg.select(*typed_columns(), "received_at").select(
        "invoice_no",
        F.coalesce(code, F.lit("")).alias("stock_code"),
        "quantity",
        "unit_price",
        "invoice_date",
        first.alias("line"),
    )
    written_off = lines.where(F.col("invoice_no").startswith(invoice_prefix) & F.col("invoice_date").isNotNull())
    doomed = written_off.select("invoice_no").distinct().withColumn("doomed", F.lit(True))
    firsts = lines.groupBy(*ITEM_KEY).agg(F.min("line").alias("first"))
    traced = lines.join(firsts, ITEM_KEY, "left").join(doomed, "invoice_no", "left")
    outcome = (
        F.when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "untyped")
        .when(F.col("doomed"), "bad_debt")
        .when(F.col("line") > F.col("first"), "repeated")
        .otherwise("item")
    )
    makes_item = F.col("outcome").isin("item", "repeated")
    return traced.withColumn("outcome", outcome).select(
        "line.source_file",
        "line.line_no",
        "outcome",
        F.when(makes_item, F.col("first.source_file")).alias("item_file"),
        F.when(makes_item, F.col("first.line_no")).alias("item_line"),
    )


# ---------------------------------------------------------------- retyping
def retype_staging_columns(stg: DataFrame) -> DataFrame:
    """Staging with its target types; values that do not convert become NULL."""
    return stg.select(
        "source_file",
        "line_no",
        fold_key("invoice").alias("invoice"),
        fold_key("stock_code").alias("stock_code"),
        "description",
        parse_quantity("quantity").alias("quantity"),
        parse_datetime("invoice_date").alias("invoice_date"),
        parse_price("price").alias("unit_price"),
        parse_customer_id("customer_id").alias("customer_id"),
        "country",
    )


# ------------------------------------------------------------ whole build
def build_database(stg: DataFrame) -> Database:
    """The four tables before the bad-debt purge (items without ids yet).

    Accepts staging or its typed lines."""
    stg = typed_lines(stg)
    return Database(
        customers=build_customers(stg),
        products=build_products(stg),
        invoices=build_invoices(stg),
        invoice_items=build_invoice_items(stg),
    )


def table_row_counts(db: Database) -> DataFrame:
    """Row counts of the four tables in one row."""
    c = db.customers.agg(F.count(F.lit(1)).alias("customer_rows"))
    p = db.products.agg(F.count(F.lit(1)).alias("product_rows"))
    i = db.invoices.agg(F.count(F.lit(1)).alias("invoice_rows"))
    t = db.invoice_items.agg(F.count(F.lit(1)).alias("invoice_item_rows"))
    return side_by_side(c, p, i, t)


class ReferencedParentError(RuntimeError):
    """A delete would leave child rows naming a missing parent."""


def purge_bad_debt(db: Database, invoice_prefix: str = "A", code: str = "B") -> tuple[Database, DataFrame]:
    """Delete prefixed invoices with their items, then the bad-debt product.

    Raises ReferencedParentError, changing nothing, if any remaining item
    still sells the product.  Customers are untouched.  Returns the purged
    tables and one row per table with the number of rows removed.
    """
    from tillroll.operators.integrity import delete_cascade_frames, restrict_violations

    doomed = fold_key("invoice_no").startswith(invoice_prefix)
    invoices, items, deleted = delete_cascade_frames(db.invoices, db.invoice_items, doomed)
    product_doomed = fold_key("stock_code") == code
    if restrict_violations(items, "stock_code", db.products.where(product_doomed), "stock_code").limit(1).count():
        raise ReferencedParentError(f"product {code} is still sold by remaining invoice lines")
    products = db.products.where(~F.coalesce(product_doomed, F.lit(False)))
    purged = db.replace(invoices=invoices, invoice_items=items, products=products)
    removed = (
        deleted.select(F.lit("invoices").alias("table_name"), F.col("invoices_deleted").alias("rows_removed"))
        .unionByName(
            deleted.select(F.lit("invoice_items").alias("table_name"), F.col("items_deleted").alias("rows_removed"))
        )
        .unionByName(
            db.products.agg(
                F.lit("products").alias("table_name"),
                F.sum(F.when(product_doomed, 1).otherwise(0)).cast("bigint").alias("rows_removed"),
            )
        )
    )
    return purged, removed


def purge_leftovers(db: Database, invoice_prefix: str = "A", code: str = "B") -> DataFrame:
    """What survives of the bad debt: all zero after a successful purge."""
    inv = db.invoices.agg(
        F.count_if(fold_key("invoice_no").startswith(invoice_prefix)).cast("bigint").alias("bad_debt_invoices")
    )
    items = db.invoice_items.agg(F.count_if(fold_key("stock_code") == code).cast("bigint").alias("bad_debt_items"))
    prods = db.products.agg(F.count_if(fold_key("stock_code") == code).cast("bigint").alias("bad_debt_products"))
    return side_by_side(inv, items, prods)


def final_audit(db: Database, invoice_prefix: str = "A") -> DataFrame:
    """Row counts after the purge, plus invoices still carrying the prefix."""
    left = db.invoices.agg(
        F.count_if(fold_key("invoice_no").startswith(invoice_prefix)).cast("bigint").alias(
            "leftover_bad_debt_invoices"
        )
    )
    return side_by_side(table_row_counts(db), left)

"""Sales questions over the four normalized tables.

Each metric has its own population (guests, cancellations, zero prices), so
no shared "valid sales" filter exists; every function states what it keeps.

Plans are shaped for large item tables: lines are reduced to one row per
invoice (a partial aggregate before the exchange) before they meet the
invoice and customer tables, so joins move invoices, not lines, and skewed
customers are absorbed by map-side aggregation.  Top-k answers use
orderBy+limit, which Spark plans as a per-partition top-k and a merge, never
a full sort.  The small dimension tables are left to Spark's runtime size
check (adaptive execution) to decide between broadcast and shuffle joins.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold_key, fold_text
from tillroll.sources.tables import Database

MONEY = "decimal(31,2)"


def line_total() -> F.Column:
    """quantity * unit_price, exact: decimal(21,2)."""
    return (F.col("quantity") * F.col("unit_price")).alias("line_total")


def folded_equals(column: str, value: str) -> F.Column:
    """Folded equality with a pushable pre-filter.

    `upper(rtrim(c)) = V` cannot reach a Parquet scan, but it implies that c
    starts with V in some letter case, which can.  For keys with few letters
    the case variants are spelled out as prefix predicates.
    """
    target = value.rstrip(" ").upper()
    exact = fold_key(column) == F.lit(target)
    letters = [i for i, ch in enumerate(target) if ch.isalpha()]
    if len(letters) > 3:
        return exact
    variants = set()
    for combo in itertools.product((str.upper, str.lower), repeat=len(letters)):
        chars = list(target)
        for i, f in zip(letters, combo):
            chars[i] = f(chars[i])
        variants.add("".join(chars))
    pre = None
    for v in sorted(variants):
        p = F.col(column).startswith(v)
        pre = p if pre is None else (pre | p)
    return pre & exact


# ------------------------------------------------------------ line queries
def top_priced_matches(db: Database, text: str = "LIGHTS", n: int = 10) -> DataFrame:
    """Highest unit prices among non-cancelled, positively priced lines of
    products whose name contains the text (case ignored)."""
    products = db.products.where(F.upper("description").contains(text.upper())).select(
        "stock_code", "description"
    )
    items = db.invoice_items.where(F.col("unit_price") > 0).select(
        "invoice_no", "stock_code", "quantity", "unit_price"
    )
    invoices = db.invoices.where(~F.col("is_cancelled")).select("invoice_no", "invoice_date")
    rows = items.join(products, "stock_code").join(invoices, "invoice_no")
    return (
        rows.select("invoice_no", "invoice_date", "stock_code", "description", "quantity", "unit_price")
        .orderBy(
            F.desc("unit_price"),
            F.asc_nulls_first("invoice_no"),
            F.asc_nulls_first("invoice_date"),
            F.asc_nulls_first("stock_code"),
            F.asc_nulls_first("description"),
            F.asc_nulls_first("quantity"),
        )
        .limit(n)
    )


def total_revenue(items: DataFrame) -> DataFrame:
    """Net revenue: every line priced above zero, returns subtracting."""
    return items.where(F.col("unit_price") > 0).agg(F.sum(line_total()).cast(MONEY).alias("total_revenue"))


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers per folded country, shown by its smallest spelling."""
    return (
        customers.groupBy(fold_text("country").alias("_f"))
        .agg(F.min("country").alias("country"), F.count(F.lit(1)).alias("customer_count"))
        .drop("_f")
    )


def customer_invoices(db: Database, n: int = 5) -> DataFrame:
    """Customers joined to their invoices, the first n in a fixed order."""
    rows = db.customers.join(db.invoices, "customer_id").select(
        "country", "customer_id", "invoice_no", "invoice_date"
    )
    return rows.orderBy(
        *[F.asc_nulls_first(c) for c in ("country", "customer_id", "invoice_no", "invoice_date")]
    ).limit(n)


def top_line_items(db: Database, n: int = 10) -> DataFrame:
    """Largest non-cancelled lines of identified customers, any price."""
    inv = db.invoices.where(~F.col("is_cancelled")).join(db.customers, "customer_id").select(
        "invoice_no", "invoice_date", "country"
    )
    rows = (
        db.invoice_items.join(inv, "invoice_no")
        .join(db.products.select("stock_code", "description"), "stock_code")
        .select(
            "country",
            "invoice_no",
            "invoice_date",
            "description",
            "quantity",
            "unit_price",
            line_total(),
        )
    )
    return rows.orderBy(
        F.desc("line_total"),
        *[F.asc_nulls_first(c) for c in ("country", "invoice_no", "invoice_date", "description", "quantity", "unit_price")],
    ).limit(n)


def above_average_price(items: DataFrame, n: int = 10) -> DataFrame:
    """Lines priced above the unweighted mean price of all lines.

    The mean is an uncorrelated scalar subquery, computed once.
    """
    mean = items.agg(F.avg("unit_price")).scalar()
    return (
        items.where(F.col("unit_price") > mean)
        .select("invoice_no", "stock_code", "quantity", "unit_price")
        .orderBy(*[F.asc_nulls_first(c) for c in ("invoice_no", "stock_code", "quantity", "unit_price")])
        .limit(n)
    )


def product_buyers(db: Database, code: str = "85048", n: int = 5) -> DataFrame:
    """Customers with any line of the product, each once (semi join)."""
    invoices_with_code = db.invoice_items.where(F.col("stock_code") == code).select("invoice_no").distinct()
    buyers = db.invoices.join(invoices_with_code, "invoice_no", "left_semi").select("customer_id")
    return (
        db.customers.join(buyers, "customer_id", "left_semi")
        .select("customer_id", "country")
        .orderBy("customer_id")
        .limit(n)
    )


def avg_line_value(items: DataFrame) -> DataFrame:
    """Mean line total over all lines: a per-line figure, not an order value."""
    return items.agg(F.avg(line_total()).cast("decimal(25,6)").alias("avg_line_value"))


def invoice_line_sums(items: DataFrame, positive_only: bool = False) -> DataFrame:
    """One row per invoice_no of the items: line count and exact total."""
    src = items.where(F.col("unit_price") > 0) if positive_only else items
    return src.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(line_total()).cast(MONEY).alias("invoice_total")
    )


def invoice_totals(db: Database) -> DataFrame:
    """Total and line count of every invoice that has items."""
    sums = invoice_line_sums(db.invoice_items)
    return db.invoices.select("invoice_no", "is_cancelled").join(sums, "invoice_no").select(
        "invoice_no", "is_cancelled", "line_count", "invoice_total"
    )


def avg_invoice_value(db: Database) -> DataFrame:
    """Mean total of non-cancelled invoices with at least one item."""
    totals = invoice_totals(db).where(~F.col("is_cancelled"))
    return totals.agg(F.avg("invoice_total").cast("decimal(35,6)").alias("avg_invoice_total"))


# ------------------------------------------------------------------- views
def sales_detail(db: Database, register: bool = True) -> DataFrame:
    """Denormalized lines of identified customers, with no filter."""
    # Invoices meet their customers first, so that lines never gather on a large customer's key.
    invoices = db.invoices.join(db.customers, "customer_id")
    df = (
        db.invoice_items.join(invoices, "invoice_no")
        .join(db.products, "stock_code")
        .select(
            "customer_id",
            "country",
            "invoice_no",
            "invoice_date",
            "is_cancelled",
            "stock_code",
            "description",
            "quantity",
            "unit_price",
            line_total(),
        )
    )
    if register:
        df.createOrReplaceTempView("vw_sales_detail")
    return df


def valid_invoice_revenue(db: Database) -> DataFrame:
    """Per non-cancelled invoice with a positively priced line: its customer
    and the exact revenue of those lines.  Lines are aggregated per invoice
    before meeting the invoices table."""
    per_invoice = (
        db.invoice_items.where(F.col("unit_price") > 0)
        .groupBy("invoice_no")
        .agg(F.sum(line_total()).alias("revenue"))
    )
    return (
        db.invoices.where(~F.col("is_cancelled"))
        .select("invoice_no", "customer_id", "invoice_date")
        .join(per_invoice, "invoice_no")
    )


def customer_lifetime_value(db: Database, register: bool = True) -> DataFrame:
    """Orders and revenue per identified customer over valid sales."""
    per_invoice = valid_invoice_revenue(db).where(F.col("customer_id").isNotNull())
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("revenue").cast(MONEY).alias("lifetime_revenue")
    )
    df = db.customers.join(per_customer, "customer_id").select(
        "customer_id", "country", "total_orders", "lifetime_revenue"
    )
    if register:
        df.createOrReplaceTempView("vw_customer_lifetime_value")
    return df


def top_customers(clv: DataFrame, n: int = 10) -> DataFrame:
    return clv.orderBy(F.desc("lifetime_revenue"), F.asc("customer_id")).limit(n)


# -------------------------------------------------------- further reports
def guest_revenue_share(db: Database) -> DataFrame:
    """Valid sales split between identified, guest and unknown buyers."""
    per_invoice = valid_invoice_revenue(db)
    known = db.customers.select("customer_id", F.lit(True).alias("_known")).distinct()
    # Guest invoices never meet the join: a NULL key would otherwise pile
    # into one shuffle partition.
    named = per_invoice.where(F.col("customer_id").isNotNull()).join(known, "customer_id", "left").select(
        F.when(F.col("_known"), F.lit("identified")).otherwise(F.lit("unknown")).alias("buyer_type"),
        "invoice_no",
        "revenue",
    )
    guests = per_invoice.where(F.col("customer_id").isNull()).select(
        F.lit("guest").alias("buyer_type"), "invoice_no", "revenue"
    )
    by_type = named.unionByName(guests).groupBy("buyer_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    total = by_type.agg(F.sum("revenue")).scalar()
    return by_type.select(
        "buyer_type",
        "orders",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("revenue_share"),
    )


def invoice_by_number(db: Database, invoice_no: str = "500000") -> DataFrame:
    """One invoice with all of its lines, matched folded."""
    inv = db.invoices.where(folded_equals("invoice_no", invoice_no)).select(
        fold_key("invoice_no").alias("_k"), "invoice_date", "customer_id", "is_cancelled"
    )
    items = db.invoice_items.where(folded_equals("invoice_no", invoice_no)).withColumn("_k", fold_key("invoice_no"))
    return items.join(inv, "_k").select(
        "invoice_no", "invoice_date", "customer_id", "is_cancelled", "item_id", "stock_code", "quantity", "unit_price"
    )


def customer_cancellation_rates(invoices: DataFrame) -> DataFrame:
    """Per customer: orders placed, orders cancelled and the cancelled share."""
    return (
        invoices.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(~F.col("is_cancelled")).cast("bigint").alias("orders"),
            F.count_if(F.col("is_cancelled")).cast("bigint").alias("cancellations"),
            F.count(F.lit(1)).alias("_all"),
        )
        .select(
            "customer_id",
            "orders",
            "cancellations",
            (F.col("cancellations") / F.col("_all")).cast("double").alias("cancelled_share"),
        )
    )


def product_price_range(db: Database) -> DataFrame:
    """Range of prices each product sold at on valid, non-cancelled lines.

    First and last prices come from the earliest and latest invoice dates;
    on a tie the lowest price is first and the highest is last.
    """
    rows = db.invoice_items.where(F.col("unit_price") > 0).join(
        db.invoices.where(~F.col("is_cancelled")).select("invoice_no", "invoice_date"), "invoice_no"
    )
    stamp = F.struct(F.col("invoice_date"), F.col("unit_price"))
    return rows.groupBy("stock_code").agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count_distinct("unit_price").alias("distinct_prices"),
        F.min(stamp)["unit_price"].alias("first_price"),
        F.max(stamp)["unit_price"].alias("last_price"),
    )


def repeated_stored_lines(items: DataFrame) -> DataFrame:
    """Stored lines equal in invoice, code, quantity and price under several ids."""
    return (
        items.groupBy("invoice_no", "stock_code", "quantity", "unit_price")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("item_id").alias("min_item_id"),
            F.max("item_id").alias("max_item_id"),
        )
        .where(F.col("occurrences") > 1)
    )


def monthly_revenue(db: Database) -> DataFrame:
    """Gross revenue, cancelled value, net revenue, orders and cancellations
    per calendar month of invoice date."""
    per_invoice = db.invoice_items.groupBy("invoice_no").agg(
        F.sum(F.when(F.col("unit_price") > 0, line_total())).alias("_pos")
    )
    rows = db.invoices.join(per_invoice, "invoice_no").select(
        F.date_format("invoice_date", "yyyy-MM").alias("invoice_month"),
        "is_cancelled",
        F.coalesce(F.col("_pos"), F.lit(0)).alias("_pos"),
    )
    zero = F.lit(0).cast(MONEY)
    agg = rows.groupBy("invoice_month").agg(
        F.coalesce(F.sum(F.when(~F.col("is_cancelled"), F.col("_pos"))).cast(MONEY), zero).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(F.col("is_cancelled"), F.col("_pos"))).cast(MONEY), zero).alias("cancelled_value"),
        F.count_if(~F.col("is_cancelled")).cast("bigint").alias("orders"),
        F.count_if(F.col("is_cancelled")).cast("bigint").alias("cancellations"),
    )
    return agg.select(
        "invoice_month",
        "gross_revenue",
        "cancelled_value",
        (F.col("gross_revenue") + F.col("cancelled_value")).cast(MONEY).alias("net_revenue"),
        "orders",
        "cancellations",
    )


def revenue_by_country(db: Database) -> DataFrame:
    """Valid sales per country of the invoice's customer; guests and unknown
    customers under a NULL country."""
    per_invoice = valid_invoice_revenue(db)
    per_customer = (
        per_invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    named = per_customer.join(db.customers.select("customer_id", "country"), "customer_id", "left").select(
        "country",
        "revenue",
        "orders",
        F.when(F.col("country").isNotNull(), F.col("customer_id")).alias("_cust"),
    )
    guests = per_invoice.where(F.col("customer_id").isNull()).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    ).where(F.col("orders") > 0).select(
        F.lit(None).cast("string").alias("country"), "revenue", "orders", F.lit(None).cast("bigint").alias("_cust")
    )
    return (
        named.unionByName(guests)
        .groupBy("country")
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.count("_cust").alias("customers"),
            F.sum("orders").cast("bigint").alias("orders"),
        )
    )


def top_products(db: Database, n: int = 20) -> DataFrame:
    """Products with the highest valid sales revenue."""
    rows = db.invoice_items.where(F.col("unit_price") > 0).join(
        db.invoices.where(~F.col("is_cancelled")).select("invoice_no"), "invoice_no"
    )
    # Per (code, invoice) first: the distinct order count then needs no
    # separate distinct aggregation.
    per_pair = rows.groupBy("stock_code", "invoice_no").agg(
        F.sum(line_total()).alias("revenue"), F.sum("quantity").alias("units")
    )
    per_code = per_pair.groupBy("stock_code").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )
    top = per_code.orderBy(F.desc("revenue"), F.asc("stock_code")).limit(n)
    return top.join(db.products.select("stock_code", "description"), "stock_code", "left").select(
        "stock_code", "description", "revenue", "units", "orders"
    )


def export_lines_for_stored_invoices(stg: DataFrame, invoices: DataFrame) -> DataFrame:
    """Stored invoices that receive more lines in the export."""
    per_invoice = stg.groupBy(fold_key("invoice").alias("invoice_no")).agg(
        F.count(F.lit(1)).alias("export_lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return invoices.select("invoice_no", F.col("invoice_date").alias("stored_invoice_date")).join(
        per_invoice, "invoice_no"
    ).select("invoice_no", "stored_invoice_date", "export_lines", "first_received_at", "last_received_at")


def customer_invoice_lookup(invoices: DataFrame, customer_id: int = 10007, is_cancelled: bool = False) -> DataFrame:
    """Invoices of one customer with one cancellation flag."""
    return invoices.where(
        (F.col("customer_id") == F.lit(customer_id)) & (F.col("is_cancelled") == F.lit(is_cancelled))
    ).select("invoice_no", "invoice_date")


# ------------------------------------------------------- added domain reports
def product_return_rate(db: Database) -> DataFrame:
    """Per stock code as stored: units sold on non-cancelled positive lines,
    units taken back on negative lines (cancellations and returns), and the
    share taken back (NULL when nothing was sold)."""
    rows = db.invoice_items.join(db.invoices.select("invoice_no", "is_cancelled"), "invoice_no")
    sold = F.when(~F.col("is_cancelled") & (F.col("quantity") > 0), F.col("quantity"))
    back = F.when(F.col("quantity") < 0, -F.col("quantity"))
    agg = rows.groupBy("stock_code").agg(
        F.coalesce(F.sum(sold), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(back), F.lit(0)).cast("bigint").alias("units_returned"),
    )
    return agg.withColumn(
        "return_rate",
        F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold")).cast("double"),
    )


BASKET_BUCKETS = ((1, 1, "1"), (2, 5, "2-5"), (6, 10, "6-10"), (11, 20, "11-20"), (21, None, "21+"))


def basket_size_distribution(db: Database) -> DataFrame:
    """Non-cancelled invoices with items, bucketed by distinct products on
    the invoice: invoices per bucket and their total value (any price)."""
    per_invoice = (
        db.invoice_items.join(db.invoices.where(~F.col("is_cancelled")).select("invoice_no"), "invoice_no")
        .groupBy("invoice_no")
        .agg(F.count_distinct("stock_code").alias("_n"), F.sum(line_total()).alias("_v"))
    )
    bucket = None
    for lo, hi, label in BASKET_BUCKETS:
        cond = (F.col("_n") >= lo) & ((F.col("_n") <= hi) if hi is not None else F.lit(True))
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return per_invoice.groupBy(bucket.alias("basket_size")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("_v").cast(MONEY).alias("invoice_value")
    )


def customer_activity_by_month(db: Database) -> DataFrame:
    """Per calendar month: identified customers with a non-cancelled order,
    those ordering for the first time, and those who had ordered before."""
    orders = db.invoices.where(~F.col("is_cancelled") & F.col("customer_id").isNotNull()).select(
        "customer_id", F.date_format("invoice_date", "yyyy-MM").alias("invoice_month")
    )
    active = orders.distinct()
    first = orders.groupBy("customer_id").agg(F.min("invoice_month").alias("_first"))
    return (
        active.join(first, "customer_id")
        .groupBy("invoice_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("invoice_month") == F.col("_first")).cast("bigint").alias("new_customers"),
            F.count_if(F.col("invoice_month") > F.col("_first")).cast("bigint").alias("returning_customers"),
        )
    )

"""Data-quality profiling of staging before any cleaning.

Each figure is a conditional count.  `validation_summary` fuses the one-row
figures into a single partial-then-final aggregate, so the profile costs one
scan of staging plus one exchange per grouped figure (variants, duplicates,
malformed ids), and no figure is capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rows import side_by_side
from tillroll.functions.text import (
    converted,
    fold_key,
    fold_text,
    is_blank,
    parse_datetime,
)
from tillroll.sources.staging import LINE_KEY, repeated_files, split_by_file

DUPLICATE_COLUMNS = (
    "invoice",
    "stock_code",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def staging_row_count(stg: DataFrame) -> DataFrame:
    return stg.agg(F.count(F.lit(1)).alias("row_count"))


def _counts(conditions: dict[str, F.Column]) -> list[F.Column]:
    return [_count_if(condition).alias(name) for name, condition in conditions.items()]


def _missing() -> dict[str, F.Column]:
    return {"missing_description": is_blank("description"), "missing_customer_id": is_blank("customer_id")}


def missing_values(stg: DataFrame) -> DataFrame:
    return stg.agg(*_counts(_missing()))


def _cancelled(prefix: str = "C"):
    return _count_if(F.upper(F.col("invoice")).startswith(prefix.upper())).alias(
        "cancelled_invoice_rows"
    )


def cancelled_rows(stg: DataFrame, prefix: str = "C") -> DataFrame:
    """Lines (not invoices) whose invoice starts with the prefix in either case."""
    return stg.agg(_cancelled(prefix))


def _invalid_amounts(values: dict[str, F.Column] | None = None) -> dict[str, F.Column]:
    values = values or converted()
    # numbers too large for their column are judged by their text
    return {
        "negative_quantity_rows": F.coalesce(values["quantity"] < 0, F.col("quantity").rlike(r"^-0*[1-9][0-9]*\z")),
        "zero_or_negative_price_rows": F.coalesce(values["price"] <= 0, F.col("price").rlike(r"^-[0-9]+(\.[0-9]+)?\z")),
    }


def invalid_amounts(stg: DataFrame) -> DataFrame:
    """Negative quantities and prices that round to zero or below (0.001 counts)."""
    return stg.agg(*_counts(_invalid_amounts()))


def _date_range():
    d = F.when(~is_blank("invoice_date"), F.col("invoice_date"))
    return [F.min(d).alias("earliest"), F.max(d).alias("latest")]


def date_range(stg: DataFrame) -> DataFrame:
    """Smallest and largest date text, compared as text."""
    return stg.agg(*_date_range())


def _variant_counts(stg: DataFrame) -> DataFrame:
    return (
        stg.select(
            fold_text("stock_code").alias("stock_code"),
            fold_text("description").alias("fdesc"),
        )
        .groupBy("stock_code")
        .agg(F.count_distinct("fdesc").alias("description_variants"))
        .where(F.col("description_variants") > 1)
    )


def description_variants(stg: DataFrame, n: int | None = 10) -> DataFrame:
    """Codes with more than one distinct folded description, most first.

    The empty string is a variant; NULL is not.
    """
    out = _variant_counts(stg).orderBy(F.desc("description_variants"), "stock_code")
    return out.limit(n) if n is not None else out


def _duplicate_groups(stg: DataFrame) -> DataFrame:
    return (
        stg.select(*[fold_text(c).alias(c) for c in DUPLICATE_COLUMNS])
        .groupBy(*DUPLICATE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_rows(stg: DataFrame, n: int | None = 10) -> DataFrame:
    """Most repeated lines, compared on every column except the description."""
    out = _duplicate_groups(stg).orderBy(
        F.desc("occurrences"), *[F.asc_nulls_first(c) for c in DUPLICATE_COLUMNS]
    )
    return out.limit(n) if n is not None else out


def _malformed(stg: DataFrame) -> DataFrame:
    t = F.rtrim("customer_id")
    return stg.where(~is_blank("customer_id") & ~t.endswith(".0")).select(t.alias("customer_id")).distinct()


def malformed_customer_ids(stg: DataFrame, n: int | None = None) -> DataFrame:
    """Distinct non-blank id texts that lack the trailing '.0'."""
    out = _malformed(stg)
    return out.orderBy("customer_id").limit(n) if n is not None else out


def validation_summary(stg: DataFrame) -> DataFrame:
    """Every profile figure in one row, with uncapped group totals."""
    scalars = stg.agg(
        F.count(F.lit(1)).alias("row_count"),
        *_counts(_missing()),
        _cancelled(),
        *_counts(_invalid_amounts()),
        *_date_range(),
    )
    variants = _variant_counts(stg).agg(F.count(F.lit(1)).alias("codes_with_variants"))
    dups = _duplicate_groups(stg).agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("rows_in_duplicate_groups"),
    )
    bad = _malformed(stg).agg(F.count(F.lit(1)).alias("malformed_customer_ids"))
    row = side_by_side(scalars, variants, dups, bad)
    return row.select(
        "row_count",
        "missing_description",
        "missing_customer_id",
        "cancelled_invoice_rows",
        "negative_quantity_rows",
        "zero_or_negative_price_rows",
        "codes_with_variants",
        "duplicate_groups",
        "rows_in_duplicate_groups",
        "malformed_customer_ids",
        "earliest",
        "latest",
    )


PROFILE_COLUMNS = [
    "source_file",
    "received_at",
    "lines",
    "missing_description",
    "missing_customer_id",
    "cancelled_rows",
    "negative_quantity_rows",
    "zero_or_negative_price_rows",
    "invoices",
]
LATE_COLUMNS = ["source_file", "lines", "dated_lines", "late_lines", "oldest_invoice_date"]


def line_marks(values: dict[str, F.Column] | None = None) -> dict[str, F.Column]:
    """What the figures of a file count: conditions on a staging line, by the name of their count."""
    cancelled = {"cancelled_rows": F.upper(F.col("invoice")).startswith("C")}
    return _missing() | cancelled | _invalid_amounts(values)


def file_figures(stg: DataFrame) -> DataFrame:
    """Every per-file figure (quality profile and late lines) in one
    aggregation keyed on the file; each report selects its columns and
    Spark prunes the aggregates it does not need."""
    return figures_from(stg, line_marks(), fold_key("invoice"), parse_datetime("invoice_date"))


def figures_from(lines: DataFrame, marks: dict[str, F.Column], invoice: F.Column, d: F.Column) -> DataFrame:
    """The figures per file from each line's marks, folded invoice and real time."""
    cutoff = F.date_sub(F.to_date("received_at"), 1).cast("timestamp_ntz")
    return lines.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        *_counts(marks),
        F.count_distinct(invoice).alias("invoices"),
        F.count(d).alias("dated_lines"),
        F.count_if(d < cutoff).cast("bigint").alias("late_lines"),
        F.min(d).alias("oldest_invoice_date"),
    )


def file_quality_profile(stg: DataFrame) -> DataFrame:
    """The quality figures per export file, so each file can be judged alone."""
    return file_figures(stg).select(*PROFILE_COLUMNS)


def redelivered_files(export: DataFrame) -> DataFrame:
    """Files in which some line number landed more than once (export as landed)."""
    _, repeated = split_by_file(export.select(*LINE_KEY), repeated_files(export))
    per_line = repeated.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum("n").cast("bigint").alias("landed_rows"),
            F.max("n").cast("bigint").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def customer_country_conflicts(stg: DataFrame) -> DataFrame:
    """Customers whose lines name more than one folded country, and the one kept."""
    from tillroll.functions.text import parse_customer_id

    return (
        stg.select(
            parse_customer_id("customer_id").alias("customer_id"),
            fold_text("country").alias("fcountry"),
        )
        .where(F.col("customer_id").isNotNull() & (F.col("fcountry") != ""))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("fcountry").alias("country_count"),
            F.max("fcountry").alias("kept_country"),
        )
        .where(F.col("country_count") > 1)
    )


def late_lines(stg: DataFrame) -> DataFrame:
    """Per file: lines, lines with a real invoice time, and lines dated before
    the day preceding the file's cut (a file normally carries the day before)."""
    return file_figures(stg).select(*LATE_COLUMNS)

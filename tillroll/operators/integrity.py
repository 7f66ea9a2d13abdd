"""Keys, references and cascading changes as set-based Spark jobs.

Parquet tables do not enforce primary or foreign keys, so each declared
constraint becomes a job that returns the offending rows, and each delete or
key change is computed as a new version of the affected tables.  Text keys
compare folded (trailing spaces dropped, case ignored) because the database
was declared case-insensitive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.rows import side_by_side
from tillroll.functions.text import fold_key
from tillroll.sources.tables import Database


def _key_text(df: DataFrame, key: str) -> F.Column:
    return F.col(key).cast("string")


def _fold_if_text(df: DataFrame, c: str) -> F.Column:
    dtype = df.schema[c].dataType.simpleString()
    return fold_key(c) if dtype == "string" else F.col(c)


def column_checks(spec: S.TableSpec) -> list[F.Column]:
    """For each declared column rule, a (column, rule) pair where a row breaks it, else NULL."""
    checks = []
    for rule in spec.columns:
        if rule.required:
            checks.append(
                F.when(F.col(rule.name).isNull(), F.struct(F.lit(rule.name).alias("c"), F.lit("null").alias("r")))
            )
        if rule.max_length is not None:
            checks.append(
                F.when(
                    F.length(F.col(rule.name)) > rule.max_length,
                    F.struct(F.lit(rule.name).alias("c"), F.lit("too_long").alias("r")),
                )
            )
    return checks


def check_columns(df: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Rows with a missing required value or text longer than declared.

    One scan of the table: every rule yields an optional struct, the
    non-null ones are exploded into (table, key, column, rule) rows.
    """
    found = F.filter(F.array(*column_checks(spec)), lambda x: x.isNotNull())
    return (
        df.select(_key_text(df, spec.key).alias("key_value"), F.explode(found).alias("v"))
        .select(
            F.lit(spec.name).alias("table_name"),
            "key_value",
            F.col("v.c").alias("column_name"),
            F.col("v.r").alias("rule"),
        )
    )


def check_all_columns(db: Database) -> DataFrame:
    parts = [check_columns(db.table(name), spec) for name, spec in S.TABLE_SPECS.items()]
    return reduce(DataFrame.unionByName, parts)


def check_primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys that are NULL or held by more than one row (text keys folded)."""
    k = _fold_if_text(df, key).cast("string")
    return (
        df.select(k.alias("key_value"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    )


def check_all_primary_keys(db: Database) -> DataFrame:
    parts = [check_primary_key(db.table(n), n, s.key) for n, s in S.TABLE_SPECS.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_key_rows(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Every row whose non-null folded key is held by more than one row."""
    folded = _fold_if_text(df, key)
    keyed = df.select(_key_text(df, key).alias("key_value"), folded.alias("_k")).where(F.col("_k").isNotNull())
    dups = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_k")
    return keyed.join(dups, "_k", "left_semi").select(
        F.lit(table_name).alias("table_name"),
        "key_value",
        F.lit(key).alias("column_name"),
        F.lit("duplicate_key").alias("rule"),
    )


def orphans(child: DataFrame, fk: S.ForeignKey, child_key: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null reference names no parent row.

    Anti join on the (folded) reference.  The parent side is reduced to its
    distinct keys first, so Spark can broadcast it when its measured size is
    small and shuffle-join otherwise.
    """
    ref = fold_key(fk.column) if fk.text else F.col(fk.column)
    pref = fold_key(fk.parent_column) if fk.text else F.col(fk.parent_column)
    parents = parent.select(pref.alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    return (
        child.where(F.col(fk.column).isNotNull())
        .select(
            F.col(child_key).cast("string").alias("key_value"),
            F.col(fk.column).cast("string").alias("ref_value"),
            ref.alias("_ref"),
        )
        .join(parents, "_ref", "left_anti")
        .select(
            F.lit(fk.child).alias("table_name"),
            "key_value",
            F.lit(fk.column).alias("column_name"),
            "ref_value",
        )
    )


def check_foreign_keys(db: Database) -> DataFrame:
    parts = [
        orphans(db.table(fk.child), fk, S.TABLE_SPECS[fk.child].key, db.table(fk.parent)) for fk in S.FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def audit_integrity(db: Database) -> DataFrame:
    """Every violation of the declared schema in one table."""
    cols = check_all_columns(db)
    dups = reduce(
        DataFrame.unionByName,
        [duplicate_key_rows(db.table(n), n, s.key) for n, s in S.TABLE_SPECS.items()],
    )
    orph = check_foreign_keys(db).select(
        "table_name", "key_value", "column_name", F.lit("orphan").alias("rule")
    )
    return cols.unionByName(dups).unionByName(orph)


# ------------------------------------------------------------------ deletes
def delete_cascade_frames(
    invoices: DataFrame, items: DataFrame, predicate: F.Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete invoices matching the predicate and every item naming them.

    A NULL predicate deletes nothing (a guest invoice never matches a
    customer).  Returns (invoices left, items left, one row of counts).
    """
    pred = F.coalesce(predicate, F.lit(False))
    doomed = invoices.where(pred)
    kept = invoices.where(~pred)
    doomed_keys = doomed.select(fold_key("invoice_no").alias("_k")).distinct()
    keyed = items.withColumn("_k", fold_key("invoice_no"))
    items_left = keyed.join(doomed_keys, "_k", "left_anti").drop("_k")
    items_gone = keyed.join(doomed_keys, "_k", "left_semi")
    counts = side_by_side(
        doomed.agg(F.count(F.lit(1)).alias("invoices_deleted")),
        items_gone.agg(F.count(F.lit(1)).alias("items_deleted")),
    )
    return kept, items_left, counts


def restrict_violations(child: DataFrame, child_col: str, doomed_parents: DataFrame, parent_col: str) -> DataFrame:
    """Child rows that would lose their parent; a restricted delete needs none."""
    cdt = child.schema[child_col].dataType.simpleString()
    ck = fold_key(child_col) if cdt == "string" else F.col(child_col)
    pdt = doomed_parents.schema[parent_col].dataType.simpleString()
    pk = fold_key(parent_col) if pdt == "string" else F.col(parent_col)
    keys = doomed_parents.select(pk.alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return child.withColumn("_k", ck).join(keys, "_k", "left_semi").drop("_k")


def delete_restrict_plan(parents: DataFrame, predicate: F.Column, child: DataFrame, child_col: str, parent_col: str):
    """Counts for a restricted delete: (matched, referenced) and the survivors.

    `referenced` counts matched parents named by at least one child row.
    """
    pred = F.coalesce(predicate, F.lit(False))
    doomed = parents.where(pred)
    kept = parents.where(~pred)
    cdt = child.schema[child_col].dataType.simpleString()
    ck = fold_key(child_col) if cdt == "string" else F.col(child_col)
    pdt = parents.schema[parent_col].dataType.simpleString()
    pk = fold_key(parent_col) if pdt == "string" else F.col(parent_col)
    refs = child.select(ck.alias("_k")).where(F.col("_k").isNotNull()).distinct()
    referenced = doomed.withColumn("_k", pk).join(refs, "_k", "left_semi")
    counts = side_by_side(
        doomed.agg(F.count(F.lit(1)).alias("matched")),
        referenced.agg(F.count(F.lit(1)).alias("referenced")),
    )
    return counts, kept


# -------------------------------------------------------------- key updates
def rename_key(df: DataFrame, column: str, old: str, new: str) -> tuple[DataFrame, F.Column]:
    """Replace a folded text key with a new value; returns the frame and the
    match condition used."""
    match = F.coalesce(fold_key(column) == fold_key(F.lit(old)), F.lit(False))
    return df.withColumn(column, F.when(match, F.lit(new)).otherwise(F.col(column))), match

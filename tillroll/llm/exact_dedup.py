"""Exact deduplication with the frequent texts handled apart.

Texts are compared by the SHA-256 of their whitespace-normalised form.  A few
texts (licence pages, error pages) can make up a large share of a corpus, and
shuffling by digest would send all their copies to one task.  So a bounded
frequent-items summary (Misra-Gries counters, merged over all partitions)
first names the digests that may be frequent; an exact count over just those
finds the copy that stays; and these winners, at most `tracked` rows, are
broadcast so that every other copy is settled where it is read.  Only the
remaining rows are shuffled by digest, and none of their groups is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

TRACKED = 1000


def digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_winners(digests: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """digest, first_id, copies of the digests that may be frequent: at most `tracked` rows.

    The summary keeps 10 counters for each digest it may name, so any digest
    with more than about 1/(7.5 * tracked) of all rows is among them.
    """
    named = digests.agg(F.expr(f"approx_top_k(digest, {tracked}, {10 * tracked})").alias("top")).select(
        F.explode("top.item").alias("digest")
    )
    return (
        digests.join(F.broadcast(named), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )


def settle(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Add keep_id, group_size and kept to rows that have `id` and `digest`."""
    seen = rows.join(F.broadcast(winners), "digest", "left")
    beaten = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False))
    settled = seen.where(beaten).select(
        *rows.columns,
        F.col("first_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.lit(False).alias("kept"),
    )
    group = Window.partitionBy("digest")
    by_id = group.orderBy(F.col("id").asc_nulls_last())
    rest = seen.where(~beaten).select(
        *rows.columns,
        F.first("id").over(by_id).alias("keep_id"),
        F.coalesce("copies", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(by_id) == 1).alias("kept"),
    )
    return settled.unionByName(rest)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tracked: int = TRACKED) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays (`kept`); `keep_id` names
    it.  Null and empty texts are equal.  Rows without id come last.  If an id
    is repeated, one of its rows is kept.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest")), "exact-dedup")
    return settle(digests, frequent_winners(digests, tracked)).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tracked: int = TRACKED) -> DataFrame:
    """The documents, all their columns, without exact copies (see `find_copies`).

    Copies of frequent texts are dropped before the shuffle.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("id"),
        digest(F.col(text_col)).alias("digest"),
    )
    winners = frequent_winners(stored(rows.select("id", "digest"), "exact-dedup"), tracked)
    return settle(rows, winners).where("kept").select("row.*")

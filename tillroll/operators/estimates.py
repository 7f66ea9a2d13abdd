"""Cheap estimates over the whole export, with stated error bounds.

* distinct counts use theta sketches with 2^14 nominal entries: exact
  while a group has fewer distinct values than that, and about 0.8%
  relative standard error beyond (a 5% tolerance is over six standard
  errors).  Sketches merge across partitions, so the aggregation is
  partial before the exchange and a group's memory stays bounded;
* quantiles use Spark's approximate percentile, which returns values of the
  column with a rank error of at most 1/accuracy of the row count;
* frequent products use Spark's approximate top-k, whose summaries merge
  across partitions; with c counters an estimate is off by at most about
  3.5/c of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold_key, fold_text, parse_customer_id, parse_datetime
from tillroll.operators.analytics import invoice_totals
from tillroll.sources.tables import Database

THETA_LG_NOMINAL_ENTRIES = 14


def _distinct_estimate(c: str) -> F.Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, THETA_LG_NOMINAL_ENTRIES)).cast("double")


def approx_distinct_customers_by_country(stg: DataFrame) -> DataFrame:
    return (
        stg.select(parse_customer_id("customer_id").alias("c"), fold_text("country").alias("country"))
        .where(F.col("c").isNotNull() & (F.col("country") != ""))
        .groupBy("country")
        .agg(_distinct_estimate("c").alias("est_customers"))
    )


def approx_daily_distinct_invoices(stg: DataFrame) -> DataFrame:
    return (
        stg.select(F.to_date(parse_datetime("invoice_date")).alias("invoice_day"), fold_key("invoice").alias("i"))
        .where(F.col("invoice_day").isNotNull())
        .groupBy("invoice_day")
        .agg(_distinct_estimate("i").alias("est_invoices"))
    )


def approx_invoice_value_quantiles(db: Database, accuracy: int = 10000) -> DataFrame:
    totals = invoice_totals(db).where(~F.col("is_cancelled"))
    qs = F.percentile_approx("invoice_total", [0.25, 0.5, 0.75, 0.9], accuracy)
    return totals.agg(qs.alias("q")).select(
        *[F.col("q")[i].cast("decimal(31,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))]
    )


def approx_frequent_products(
    stg: DataFrame, support: float = 0.01, floor: float = 0.005, counters: int = 10_000
) -> DataFrame:
    """Codes on at least `support` of the lines; none below `floor`.

    Reports the codes whose estimate is above the middle of both.  An estimate
    is off by less than half the gap, so no code ends up on the wrong side.
    """
    threshold = (support + floor) / 2
    codes = stg.select(fold_key("stock_code").alias("stock_code"))
    # more codes than this cannot reach the floor
    most = int(1 / floor) + 1
    top = codes.agg(
        F.expr(f"approx_top_k(stock_code, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("lines")
    )
    found = top.select("lines", F.inline("top").alias("stock_code", "est_lines"))
    return found.where(F.col("stock_code").isNotNull() & (F.col("est_lines") >= threshold * F.col("lines"))).select(
        "stock_code", "est_lines"
    )

"""Laws of the jobs whose answers are not fixed: numbering, estimates,
reruns and layouts."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.text import fold_key, fold_text, parse_customer_id, parse_datetime
from tillroll.operators import estimates as X
from tillroll.operators import normalize as N
from tillroll.operators import profiling
from tillroll.operators.analytics import invoice_totals
from tillroll.operators.layout import in_range_on_month_layout
from tillroll.plans import layouts
from tillroll.sources.staging import to_staging
from tillroll.sources.tables import read_database, read_export, read_table


@pytest.fixture(scope="module")
def staging(spark, data_root):
    return to_staging(read_export(spark, os.path.join(data_root, "sf0.01"))).cache()


def test_item_ids_are_one_to_n(spark, staging):
    items = N.build_invoice_items(staging)
    numbered = N.assign_item_ids(items, buckets=64)
    n = items.count()
    stats = numbered.agg(F.min("item_id"), F.max("item_id"), F.count_distinct("item_id"), F.count("*")).first()
    assert tuple(stats) == (1, n, n, n)
    # Same input, same numbering: a recomputed task gives the same ids.
    again = N.assign_item_ids(items, buckets=64)
    assert numbered.exceptAll(again).count() == 0
    # Every distinct line is numbered exactly once.
    assert numbered.drop("item_id").exceptAll(items).count() == 0


def test_item_ids_start_above_a_given_value(spark, staging):
    numbered = N.assign_item_ids(N.build_invoice_items(staging), start=1001, buckets=7)
    assert numbered.agg(F.min("item_id")).first()[0] == 1001


def test_distinct_estimates_within_five_percent(staging):
    est = {r[0]: r[1] for r in X.approx_distinct_customers_by_country(staging).collect()}
    exact = {
        r[0]: r[1]
        for r in staging.select(parse_customer_id("customer_id").alias("c"), fold_text("country").alias("k"))
        .where(F.col("c").isNotNull() & (F.col("k") != ""))
        .groupBy("k")
        .agg(F.count_distinct("c"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    est_days = {r[0]: r[1] for r in X.approx_daily_distinct_invoices(staging).collect()}
    exact_days = {
        r[0]: r[1]
        for r in staging.select(F.to_date(parse_datetime("invoice_date")).alias("d"), fold_key("invoice").alias("i"))
        .where(F.col("d").isNotNull())
        .groupBy("d")
        .agg(F.count_distinct("i"))
        .collect()
    }
    assert est_days.keys() == exact_days.keys()
    assert all(abs(est_days[k] - exact_days[k]) <= 0.05 * exact_days[k] for k in exact_days)


def test_frequent_products_bounds(staging):
    n = staging.count()
    exact = {r[0]: r[1] for r in staging.groupBy(fold_key("stock_code")).count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in X.approx_frequent_products(staging).collect()}
    assert all(code in got for code, c in exact.items() if c >= 0.01 * n)
    assert all(exact[code] >= 0.005 * n for code in got)
    assert all(abs(got[code] - exact[code]) <= 0.001 * n for code in got)


def test_frequent_products_with_few_counters(staging):
    """With few counters the summaries prune often; their own bound still holds."""
    n = staging.count()
    exact = {r[0]: r[1] for r in staging.groupBy(fold_key("stock_code")).count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in X.approx_frequent_products(staging.repartition(5), counters=300).collect()}
    assert got and all(abs(exact[c] - got[c]) <= 3.5 / 300 * n for c in got)


def test_quantiles_rank_error(spark, data_root):
    db = read_database(spark, os.path.join(data_root, "sf0.01"))
    row = X.approx_invoice_value_quantiles(db).first()
    totals = sorted(r[0] for r in invoice_totals(db).where(~F.col("is_cancelled")).select("invoice_total").collect())
    n = len(totals)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == row[name]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_month_layout_prunes(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    layout = layouts.layout_by_date(spark, data_dir)
    jan = in_range_on_month_layout(layout, "2010-01-01", "2010-01-31")
    plan = jan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "invoice_month" in plan
    files = {r[0] for r in jan.select(F.input_file_name()).distinct().collect()}
    assert files and all("invoice_month=2010-01" in f for f in files)
    plain = layouts.invoices_in_range(spark, data_dir)
    assert sorted(map(tuple, jan.select("invoice_no", "invoice_date").collect())) == sorted(map(tuple, plain.collect()))


def test_customer_layout_narrows_files(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    layout = layouts.layout_by_customer(spark, data_dir)
    assert layout.count() == read_table(spark, data_dir, "invoices").count()
    per_file = layout.groupBy(F.input_file_name()).agg(F.min("customer_id"), F.max("customer_id")).collect()
    touching = [f for f in per_file if f[1] is not None and f[1] <= 10007 <= f[2]]
    assert len(touching) < len(per_file)


def test_lookups_read_through_the_layouts(spark, data_root, scratch, capsys):
    def explained(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    data_dir = os.path.join(data_root, "sf0.001")
    invoices = read_table(spark, data_dir, "invoices")
    layouts.write_month_layout(spark, invoices, scratch + "/months")
    january = layouts.invoices_in_range(spark, data_dir, scratch + "/months")
    assert re.search(r"PartitionFilters: .*invoice_month#\d+ = 2010-01", explained(january))
    assert january.count() == layouts.invoices_in_range(spark, data_dir).count() > 0
    layouts.write_customer_layout(spark, invoices, scratch + "/customers")
    found = layouts.customer_invoice_lookup(spark, data_dir, scratch + "/customers")
    assert "EqualTo(customer_id,10007)" in explained(found)
    assert found.count() == layouts.customer_invoice_lookup(spark, data_dir).count()


def test_accents_of_all_kinds_are_ignored(spark):
    words = [("cafe",), ("CAFÉ ",), ("cafe\u0301",), ("cafế",), ("café",)]
    df = spark.createDataFrame(words, "w string")
    assert [r[0] for r in df.select(fold_text("w")).distinct().collect()] == ["CAFE"]


def test_figures_of_an_empty_export_are_zero(spark):
    empty = spark.createDataFrame([], S.EXPORT)
    for report in (profiling.missing_values, profiling.cancelled_rows, profiling.invalid_amounts):
        assert set(report(empty).first()) == {0}

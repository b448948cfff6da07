"""Sketch-based jobs stay within their error bounds; plans push filters down and stay JVM-side."""

import pytest

from shopflow.plans import lookups, sales
from shopflow.testing import duckdb_connection


def _exact(con, sql):
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan_as_a_date_range(spark, small_dir):
    from pyspark.sql import functions as F
    from shopflow.functions import year_range
    from shopflow.sources.feeds import read_feed

    df = read_feed(spark, small_dir, "shoppers").where(year_range("join_date", 2022))
    plan = _plan(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(join_date,2022-01-01)" in plan
    assert "LessThan(join_date,2023-01-01)" in plan
    assert lookups.shoppers_joined_in_year(spark, small_dir).where(F.year("join_date") != 2022).count() == 0


def test_sales_plans_have_no_python_evaluation(spark, small_dir):
    for job in (sales.status_count_revenue, sales.state_median_order_value, sales.order_total_mismatch,
                sales.top_products_per_category, sales.customer_lifetime_value):
        plan = _plan(job(spark, small_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(sales.delivered_revenue(spark, small_dir))
    assert "ReadSchema: struct<status:string,total_amount:decimal(12,2)>" in plan
    assert "EqualTo(status,Delivered)" in plan


def test_choosing_current_rows_reads_only_needed_columns(spark, small_dir):
    from shopflow.operators.current import current
    from shopflow.sources.feeds import read_feed

    df = current(read_feed(spark, small_dir, "purchase_orders"), "purchase_orders", ["status", "total_amount"])
    assert "ReadSchema: struct<order_id:bigint,status:string,total_amount:decimal(12,2),loaded_at:timestamp>" \
        in _plan(df)


def test_day_lookup_reads_one_year_folder(spark, small_dir, tmp_dir):
    from shopflow.plans.tables import orders_on_day_from_layout, write_orders_by_year

    path = f"{tmp_dir}/by_year"
    write_orders_by_year(lookups.current_orders(spark, small_dir), path)
    df = orders_on_day_from_layout(spark, path, "2023-06-15")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(order_year" in plan and "(order_year#" in plan
    assert "EqualTo(order_date,2023-06-15)" in plan
    want = lookups.orders_on_day(spark, small_dir, "2023-06-15").count()
    assert df.count() == want


def test_current_views_answer_ad_hoc_sql(spark, small_dir):
    names = lookups.register_current_views(spark, small_dir)
    assert names == ["current_shoppers", "products", "current_orders", "current_lines"]
    (n,) = spark.sql("SELECT count(*) FROM current_orders").first()
    assert n == lookups.order_count(spark, small_dir).first()["total_orders"]
    joined = spark.sql("SELECT count(*) FROM current_lines l JOIN current_orders o USING (order_id)").first()[0]
    assert joined > 0

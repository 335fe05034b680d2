"""Build pipelines: commit semantics, idempotent merges and plan shape."""

from __future__ import annotations

import pyspark.sql.functions as F

from salesmart.plans import builds as B
from salesmart.plans import star as S
from salesmart.plans import star_reports as R
from salesmart.plans.snowflake import snowflake_lines
from salesmart.sources.tables import warehouse_tables


def test_snowflake_merge_is_idempotent(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    wh = warehouse_tables(spark, odd_dir)
    first = {r.table_name: (r.rows_before, r.rows_added)
             for r in B.build_snowflake(spark, lines, wh, scratch).collect()}
    assert first["dim_product"][0] == wh["wh_product"].count()
    assert first["fact_transaction"] == (0, snowflake_lines(lines).count())
    second = {r.table_name: (r.rows_before, r.rows_added)
              for r in B.build_snowflake(spark, lines, wh, scratch).collect()}
    for t in ("dim_location", "dim_category", "dim_sub_category", "dim_product"):
        assert second[t][1] == 0
    model = B.snowflake_model(spark, scratch)
    ids = model["fact_transaction"].select("transaction_id")
    assert ids.distinct().count() == ids.count() == 2 * snowflake_lines(lines).count()
    stored = {r.location_id: tuple(r) for r in wh["wh_location"].collect()}
    merged = {r.location_id: tuple(r) for r in model["dim_location"].collect()}
    assert all(merged[k] == v for k, v in stored.items())


def test_star_build_replaces_and_reports(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    counts = {r.table_name: r.row_count for r in B.build_star(spark, lines, scratch).collect()}
    B.build_star(spark, lines, scratch).collect()
    model = B.star_model(spark, scratch)
    assert model["fact_transaction"].count() == counts["fact_transaction"]
    assert model["fact_transaction"].select("row_id").distinct().count() == counts["fact_transaction"]
    rejects = spark.read.parquet(f"{scratch}/star_rejects").select("reason").distinct()
    assert {r.reason for r in rejects.collect()} <= {"conflicting_row_id", "null_key"}


def test_report_runner_writes_every_report(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    returns = spark.read.parquet(f"{odd_dir}/returned_orders.parquet")
    counts = {r.report_name: r.row_count
              for r in B.run_star_reports(spark, lines, returns, scratch).collect()}
    assert len(counts) == 26 and counts["gross_revenue"] == 1


def test_invariants(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    star = S.star_lines(lines)
    distinct = lines.distinct().count()
    assert star.count() + S.star_rejects(lines).count() == distinct
    monthly = R.monthly_revenue(star, 2015).agg(F.sum("gross_revenue")).first()[0]
    in_year = R.gross_revenue(star.where(R.year_range(2015))).first()[0]
    assert monthly == in_year
    yearly = R.yearly_revenue(star).agg(F.sum("revenue")).first()[0]
    assert yearly == R.net_revenue(star).first()[0]
    shuffled = S.star_lines(lines.repartition(13))
    assert R.total_profit(shuffled).first()[0] == R.total_profit(star).first()[0]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_push_filters(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/order_lines.parquet")
    wh = warehouse_tables(spark, sf_mid)
    star = S.star_lines(lines)
    for df in (R.product_pairs(star), R.return_rate_by_category(star, lines.select(
            F.lit("Yes").alias("returned"), "order_id")), B.snow_reports(lines, {
            "dim_product": wh["wh_product"], "dim_sub_category": wh["wh_sub_category"],
            "dim_category": wh["wh_category"], "dim_location": wh["wh_location"]},
            lines.select(F.lit("Yes").alias("returned"), "order_id"))["snow_total_profit"]()):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = _plan(lines.where(R.year_range(2015)).select("order_date", "quantity"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in scan
    assert "ReadSchema: struct<order_date:date,quantity:int>" in scan

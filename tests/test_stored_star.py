"""Reports on a stored star model: one year only, and after merging place spellings."""

from __future__ import annotations

import pyspark.sql.functions as F

import compare
import landing_rules as LR
import star_rules as SR
from salesmart.plans import builds as B
from salesmart.plans import duckdb_sql
from salesmart.plans import star as S
from salesmart.plans import star_reports as R

STAR_REPORTS = list(B.star_reports(None, None, None))


def _tables(spark, folder):
    return (spark.read.parquet(f"{folder}/order_lines.parquet"),
            spark.read.parquet(f"{folder}/returned_orders.parquet"))


def test_one_year_of_a_stored_model(spark, odd_dir, scratch):
    lines, returns = _tables(spark, odd_dir)
    model = B.stored_star(spark, lines, scratch)
    runs = f"{scratch}/star-of-*/_runs"
    B.stored_star(spark, lines, scratch)
    assert spark.read.parquet(runs).count() == 1
    fact = model["fact_transaction"].where("order_year = 2015")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "order_year" in plan.split("PartitionFilters:")[1].split("]")[0]

    names = ["monthly_revenue", "yearly_revenue", "best_ship_mode_fmt", "total_profit"]
    got = B.annual_star_reports(model, returns, 2015, names)
    in_year = S.star_lines(lines).where(R.year_range(2015))
    months = {(r.text_1, r.number_1) for r in got.where("report_name = 'monthly_revenue'").collect()}
    assert months == {(r.month, float(r.gross_revenue)) for r in R.monthly_revenue(in_year).collect()}
    years = got.where("report_name = 'yearly_revenue'").select("number_1").distinct().collect()
    assert [r[0] for r in years] == [2015.0]
    profit = got.where("report_name = 'total_profit'").first()
    assert profit.number_1 == float(R.total_profit(in_year).first()[0]) and profit.text_1 is None


def test_place_spelling_changes_no_figure(spark, odd_dir, scratch):
    lines, returns = _tables(spark, odd_dir)
    shouted = lines.withColumn("city", F.when(F.col("row_id") % 3 == 0, F.upper("city"))
                               .otherwise(F.col("city")))
    names = ["gross_revenue", "return_rate_by_continent", "return_rate_by_category", "best_city"]
    figures = [B.canonical_star_reports(spark, rows, returns, f"{scratch}/{name}", names)
               .select("report_name", "number_1")
               for name, rows in (("plain", lines), ("shouted", shouted))]
    assert figures[0].exceptAll(figures[1]).count() == 0
    assert figures[0].select("report_name").distinct().count() == len(names)


def _reports(con) -> list[tuple]:
    """Every star report by its DuckDB statement: name, texts and numbers of each row."""
    rows = []
    for name in STAR_REPORTS:
        for row in con.execute(duckdb_sql(name)).fetchall():
            texts = [v for v, kind in zip(row, con.description) if str(kind[1]) in ("VARCHAR", "STRING")]
            numbers = [v if v is None else float(v) for v, kind in zip(row, con.description)
                       if str(kind[1]) not in ("VARCHAR", "STRING")]
            rows.append((name, *texts, *[None] * (2 - len(texts)), *numbers, *[None] * (3 - len(numbers))))
    return rows

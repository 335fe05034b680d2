"""Hot keys: a third of all lines are copies of one row, and one product is on most lines.

The rows are made up for the test. Results must equal a plain count, and the
heavy work must not land in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyspark.sql.functions as F
import pytest

from salesmart.operators.keys import dense_ids, positioned
from salesmart.plans import star as S
from salesmart.plans import star_reports as R
from salesmart.sources.tables import ORDER_LINE_SCHEMA


def _row(row_id, order, product, qty):
    return (row_id, f"SO-{order}", dt.date(2015, 1, 1 + row_id % 28), dt.date(2015, 2, 1),
            "Standard Class", "Consumer", "Elvor", "Penta", "Marzuia", "Asia", product,
            "Office Supplies", "Paper", "Copy paper", qty, Decimal("7.49"), Decimal("10.00"),
            Decimal("4.02"), Decimal("0.50"), "High")


@pytest.fixture(scope="module")
def hot_lines(spark):
    rows = [_row(i, i // 3, "HOT" if i % 4 else f"P-{i % 50}", 1 + i % 5) for i in range(1, 4001)]
    rows += [_row(0, 0, "HOT", 2)] * 2000
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA).repartition(8)


def test_copies_collapse_before_the_shuffle(spark, hot_lines):
    star = S.star_lines(hot_lines)
    assert star.count() == 4001
    plan = star._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(row_id")
    assert "partial_min" in plan[exchange:]
    gross = R.gross_revenue(star).first()[0]
    assert gross == sum(Decimal("7.49") * (1 + i % 5) for i in range(1, 4001)) + Decimal("14.98")


def test_dense_ids_spread_identical_rows(spark, hot_lines):
    numbered = dense_ids(hot_lines, hot_lines.columns, "id", partitions=8)
    ids = sorted(r.id for r in numbered.select("id").collect())
    assert ids == list(range(1, 6001))
    sizes = [r["count"] for r in positioned(hot_lines, hot_lines.columns, 8)
             .groupBy("_range").count().collect()]
    assert max(sizes) < 2 * 6000 / 8


def test_top_products_with_a_hot_product(spark, hot_lines):
    top = R.top_products(S.star_lines(hot_lines)).collect()
    assert top[0].product_id == "HOT"


def test_a_hot_product_joins_in_parts(spark, hot_lines):
    from salesmart.operators.joins import spread_join

    products = hot_lines.select("product_id").distinct().withColumn("name", F.lower("product_id"))
    sold = hot_lines.select("row_id", "order_id", "product_id")
    joined = spread_join(sold, products, "product_id", "order_id")
    want = sold.join(products, "product_id")
    assert joined.exceptAll(want.select(joined.columns)).isEmpty() and joined.count() == want.count()
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner, ((product_id" in plan and "_part#" in plan.split("Join Inner, ")[1].split("\n")[0]
    parts = sold.where("product_id = 'HOT'").groupBy(F.pmod(F.xxhash64("order_id"), F.lit(64))).count()
    assert parts.agg(F.max("count")).first()[0] < 0.6 * sold.where("product_id = 'HOT'").count()


def test_star_lines_shuffle_no_whole_table_however_many_ids_repeat(spark, sf_small):
    """No size of the repeated ids turns their lookup into a join that shuffles every line."""
    from salesmart import jobs

    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {c: spark.conf.get(c, None) for c in limits}
    try:
        for c in limits:
            spark.conf.set(c, "-1")
        plan = jobs._star(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        for c, value in before.items():
            spark.conf.unset(c) if value is None else spark.conf.set(c, value)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan

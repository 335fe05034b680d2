"""Prices, calendars, drivers and communities against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import compare
import landing_rules as LR
import star_rules as SR
from salesmart import jobs
from salesmart.plans import calendar_reports as CR
from salesmart.plans import star as S
from salesmart.sources.tables import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA
from salesmart.streaming import corrections as C


@pytest.fixture(scope="module")
def staged(spark, odd_dir):
    return [r.asDict() for r in spark.read.parquet(f"{odd_dir}/order_lines.parquet")
            .select(*ORDER_LINE_COLUMNS).collect()]


@pytest.mark.parametrize("name", ["price_history", "orders_in_transit", "discount_elasticity", "profit_bridge",
                                  "revenue_anomalies", "growth_drivers", "product_communities"])
def test_star_analyses(spark, odd_dir, staged, name):
    columns, rows = compare.spark_rows(getattr(jobs, name)(spark, odd_dir))
    want = getattr(SR, name)(SR.star(staged))
    number = lambda v: round(float(v), 6) + 0.0 if isinstance(v, (float, Decimal)) else v
    rounded = lambda rows: [tuple(map(number, r)) for r in rows]
    assert want and compare.diff((columns, rounded(rows)), (columns, rounded(want))) is None


def test_misspelt_places(spark, odd_dir, staged):
    got = compare.spark_rows(jobs.misspelt_places(spark, odd_dir))
    assert compare.diff(got, (got[0], SR.misspelt_places(staged))) is None
    # Made-up places: a typing error, another case, a blank, and a name that is as common.
    names = ["Bergen"] * 40 + ["Bergn", "BERGÉN ", "Borgen", "Bergamo"] + ["Berge"] * 30
    rows = [(None,) * 6 + (name, "West", "Norway", "Europe") + (None,) * 10 for name in names]
    table = spark.createDataFrame(rows, ORDER_LINE_SCHEMA)
    found = {r.name: r.suggestion for r in jobs.MS.misspelt_places(table).collect()}
    assert found == {"Bergn": "Bergen", "BERGÉN ": "Bergen", "Borgen": "Bergen"}


def test_distinct_orders_in_any_range(spark, odd_dir, staged, scratch):
    held = {}
    for r in staged:
        if None not in (r["order_id"], r["order_date"], r["customer_segment"]):
            held.setdefault(r["customer_segment"], {}).setdefault(f"{r['order_date']:%Y-%m}", set()).add(r["order_id"])
    got = {tuple(r)[:3]: r[3] for r in jobs.distinct_orders_any_range(spark, odd_dir).collect()}
    want = {(s, a, b): len(set().union(*[ids for m, ids in months.items() if a <= m <= b]))
            for s, months in held.items() for a in months for b in months if a <= b}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.03 * n for k, n in want.items())

    # Summaries of the same lines twice, and of the years apart, give the same figures.
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    for part in ("order_date < '2014-01-01'", "order_date >= '2014-01-01'", "order_date IS NOT NULL"):
        CR.add_daily_orders(lines.where(part), scratch)
    again = {tuple(r)[:3]: r[3] for r in CR.distinct_orders_any_range(spark, scratch).collect()}
    assert all(abs(again[k] - n) <= 0.03 * n for k, n in want.items())
    year = CR.distinct_orders_between(spark.read.parquet(scratch), "2013-01-01", "2013-12-31").collect()
    assert all(abs(r.distinct_orders - want[r.customer_segment, "2013-01", "2013-12"])
               <= 0.03 * r.distinct_orders for r in year)


@pytest.fixture(scope="module")
def landed(spark, odd_dir):
    """Valid landed lines of the first deliveries, each with its arrival time."""
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/upload_lines.parquet")
            .select("line_id", "file_name", "line_no", "loaded_at", "line").collect()]
    return [dict(zip(ORDER_LINE_COLUMNS, LR.typed(r[4])), loaded_at=r[3]) for r in LR.first_deliveries(rows)
            if LR.is_data(r[2], r[4]) and LR.reason(r[4]) is None]


def _corrections(landed):
    sums, out = {}, []
    dated = [r for r in landed if r["order_date"]]
    for (day, at), own in sorted(SR.grouped(dated, "order_date", "loaded_at").items()):
        before = sums.get(day, Decimal(0))
        sums[day] = before + (SR.total(SR.gross(r) for r in own) or 0)
        month = day.year * 12 + day.month + 1
        if at >= dt.datetime(month // 12, month % 12 + 1, 1):
            out.append((day, at, len(own), before, sums[day]))
    return out


def test_corrections_to_closed_days(spark, odd_dir, landed, scratch):
    want = _corrections(landed)
    got = compare.spark_rows(jobs.late_lines_stream(spark, odd_dir))
    assert want and compare.diff(got, (got[0], want)) is None

    # Files that arrive one by one, with a stop in between, give the same corrections.
    files = spark.read.parquet(f"{odd_dir}/upload_lines.parquet")
    days = sorted(r.loaded_at for r in files.select("loaded_at").distinct().collect())
    middle = days[len(days) // 2]
    for part in (files.loaded_at < middle, files.loaded_at >= middle):
        files.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        got = compare.spark_rows(C.correct_closed_days(spark, f"{scratch}/landing", f"{scratch}/out"))
    assert compare.diff(got, (got[0], want)) is None


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], ORDER_LINE_SCHEMA)
    lines = S.star_lines(none)
    for job in (jobs.P.discount_elasticity, jobs.P.profit_bridge, CR.orders_in_transit, CR.revenue_anomalies,
                jobs.G.growth_drivers, jobs.CM.product_communities, jobs.MS.misspelt_places):
        assert job(lines).isEmpty()
    assert jobs.P.price_history(jobs.P.priced_days(lines)).isEmpty()

"""The keyed model and the yearly analyses against plain-Python statements of them."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from statistics import StatisticsError, correlation, mean

import pytest

import compare
import star_rules as SR
from salesmart import jobs
from salesmart.sources.tables import ORDER_LINE_COLUMNS

PLACE = ("city", "state", "country")
NAMES = {"product": "product_name", "category": "category", "sub_category": "sub_category"}


def numbered(values) -> dict:
    """Distinct values without nulls, numbered from 1 in ascending order."""
    known = {v for v in values if v is not None and (isinstance(v, str) or None not in v)}
    return {v: i for i, v in enumerate(sorted(known), start=1)}


def cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def fraction(r):
    return None if r["discount_perc"] is None else cents(r["discount_perc"] / 100)


def profit(r):
    operands = (r["quantity"], r["unit_price"], fraction(r), r["unit_manufacturing_cost"], r["unit_shipping_cost"])
    if None in operands:
        return None
    quantity, price, discount, making, shipping = operands
    return cents(quantity * (price * (1 - discount) - making - shipping))


def place(r):
    return tuple(r[c] for c in PLACE)


def line_profit(rows, _):
    return [(r["row_id"], profit(r)) for r in rows]


def keyed_name_dims(rows, _):
    return [(kind, i, name) for kind, column in NAMES.items()
            for name, i in numbered(r[column] for r in rows).items()]


def keyed_dim_region(rows, _):
    return [(i, *key, max((r["continent"] for r in rows if place(r) == key and r["continent"] is not None),
                          default=None)) for key, i in numbered(map(place, rows)).items()]


def fact_keyed(rows, _):
    ids = {c: numbered(r[c] for r in rows) for c in NAMES.values()}
    places = numbered(map(place, rows))
    complete = [r for r in rows if all(r[c] is not None for c in (*NAMES.values(), *PLACE))]
    complete.sort(key=lambda r: [(r[c] is not None, r[c]) for c in ORDER_LINE_COLUMNS])
    return [(n, r["order_id"], r["order_date"], r["ship_date"], r["ship_mode"], r["customer_segment"],
             *[ids[c][r[c]] for c in NAMES.values()], places[place(r)], r["product_id"], r["order_priority"],
             r["quantity"], r["unit_price"], fraction(r), r["unit_manufacturing_cost"], r["unit_shipping_cost"],
             profit(r)) for n, r in enumerate(complete, start=1)]


def category_growth(rows, _):
    dated = [dict(r, year=r["order_date"].year) for r in SR.star(rows) if r["order_date"]]
    revenue = {key: SR.total(map(SR.net, own)) for key, own in SR.grouped(dated, "category", "year").items()}
    out = []
    for (category, year), now in revenue.items():
        before = revenue.get((category, year - 1))
        known = now is not None and before is not None and before > 0
        out.append((category, year, now, before, float(100 * (now - before) / before) if known else None))
    return out


def returned_revenue(rows, returns):
    clean = lambda text: text.strip(" \r\n\t").upper()
    returned = {clean(r["order_id"]) for r in returns if r["returned"] and clean(r["returned"]) == "YES"}
    lines = [dict(r, month=r["order_date"] and f"{r['order_date']:%Y-%m}") for r in SR.star(rows)]
    return [(*key, SR.total(map(SR.net, own)),
             SR.total(SR.net(r) for r in own if r["order_id"] and clean(r["order_id"]) in returned) or Decimal(0))
            for key, own in SR.grouped(lines, "category", "month").items()]


def discount_correlation(rows, _):
    lines = [dict(r, month=(r["order_date"].year, r["order_date"].month)) for r in SR.star(rows)
             if None not in (r["order_date"], r["discount_perc"], r["quantity"])]
    seen = {}
    for (category, _, _), own in SR.grouped(lines, "category", "product_id", "month").items():
        seen.setdefault(category, []).append((float(mean(r["discount_perc"] for r in own)),
                                              float(sum(r["quantity"] for r in own))))
    out = []
    for category, points in seen.items():
        try:
            out.append((category, len(points), round(correlation(*zip(*points)), 9)))
        except StatisticsError:  # fewer than two observations, or all alike
            out.append((category, len(points), None))
    return out


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    rows = lambda name: [r.asDict() for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").collect()]
    return rows("order_lines"), rows("returned_orders")


@pytest.mark.parametrize("statement", [line_profit, keyed_name_dims, keyed_dim_region, fact_keyed, category_growth,
                                       returned_revenue, discount_correlation], ids=lambda f: f.__name__)
def test_matches_plain_statement(spark, odd_dir, tables, statement):
    columns, rows = compare.spark_rows(getattr(jobs, statement.__name__)(spark, odd_dir))
    rounded = lambda rows: [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]
    want = statement(*tables)
    assert want and compare.diff((columns, rounded(rows)), (columns, rounded(want))) is None


def test_built_keyed_model_has_all_rows(spark, odd_dir, tables):
    counts = {r.table_name: r.row_count for r in jobs.build_keyed(spark, odd_dir).collect()}
    names = keyed_name_dims(*tables)
    assert counts == {f"dim_{kind}": sum(n[0] == kind for n in names) for kind in NAMES} | {
        "dim_region": len(keyed_dim_region(*tables)), "fact_transaction": len(fact_keyed(*tables))}

"""Star reports and the sales cube against plain-Python statements of them."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

import compare
import star_rules as SR
from salesmart import jobs

CENT = Decimal("0.01")


def profit(r):
    if SR.net(r) is None or None in (r["unit_manufacturing_cost"], r["unit_shipping_cost"]):
        return None
    return SR.net(r) - r["quantity"] * (r["unit_manufacturing_cost"] + r["unit_shipping_cost"])


def orders(lines) -> set:
    return {r["order_id"] for r in lines if r["order_id"] is not None}


def orders_by_segment(rows, _):
    return [(*key, len(orders(own))) for key, own in SR.grouped(SR.star(rows), "customer_segment").items()]


def avg_profit_by_segment(rows, _):
    out = []
    for key, own in SR.grouped(SR.star(rows), "customer_segment").items():
        known = [profit(r) for r in own if profit(r) is not None]
        out.append((*key, float(sum(known) / len(known)) if known else None))
    return out


def return_rate_by_category(rows, returns):
    clean = lambda text: text.strip(" \r\n\t").upper()
    reported = {clean(r["order_id"]) for r in returns}
    out = []
    for key, own in SR.grouped(SR.star(rows), "category").items():
        ids = orders(own)
        out.append((*key, 100 * sum(clean(i) in reported for i in ids) / len(ids) if ids else None))
    return out


def discount_volume(rows, _):
    groups = SR.grouped(SR.star(rows), "discount_perc")
    out = []
    for (discount,) in sorted(groups, key=lambda k: (k[0] is not None, k[0]))[:25]:
        own = groups[discount,]
        prices = [r["unit_price"] for r in own if r["unit_price"] is not None]
        mean = (sum(prices) / len(prices)).quantize(CENT, ROUND_HALF_UP) if prices else None
        out.append((discount, mean, SR.total(r["quantity"] for r in own)))
    return out


def best_city(rows, _):
    values = []
    for (city,), own in SR.grouped(SR.star(rows), "city").items():
        gross, n = SR.total(map(SR.gross, own)), len(orders(own))
        if gross and n:
            values.append((-gross / n, city))
    value, city = min(values)
    return [(city, float(-value))]


def value_segment_distribution(rows, _):
    lines, bands = SR.star(rows), {}
    for own in SR.grouped(lines, "order_id").values():
        value = SR.total(map(SR.net, own))
        band = "High" if value is None or value >= 500 else "Medium" if value >= 100 else "Low"
        bands[band] = bands.get(band, 0) + 1
    return [(band, n, (Decimal(100 * n) / len(orders(lines))).quantize(CENT, ROUND_HALF_UP))
            for band, n in bands.items()]


def sales_cube(rows, _):
    continents = {}
    for r in rows:
        if r["city"] is not None and r["continent"] is not None:
            continents[r["city"]] = max(continents.get(r["city"], ""), r["continent"])
    lines = [dict(r, order_year=r["order_date"] and r["order_date"].year, continent=continents.get(r["city"]))
             for r in SR.star(rows)]
    columns, out = ("order_year", "continent", "category", "customer_segment"), []
    for subset in (s for n in range(5) for s in combinations(columns, n)):
        for key, own in SR.grouped(lines, *subset).items():
            held = dict(zip(subset, key))
            out.append((",".join(subset), *[held.get(c) for c in columns], len(own), len(orders(own)),
                        SR.total(r["quantity"] for r in own),
                        *[SR.total(map(measure, own)) for measure in (SR.gross, SR.net, profit)]))
    return out


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    rows = lambda name: [r.asDict() for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").collect()]
    return rows("order_lines"), rows("returned_orders")


@pytest.mark.parametrize("statement", [
    orders_by_segment, avg_profit_by_segment, return_rate_by_category, discount_volume, best_city,
    value_segment_distribution, sales_cube], ids=lambda f: f.__name__)
def test_matches_plain_statement(spark, odd_dir, tables, statement):
    got = compare.spark_rows(getattr(jobs, statement.__name__)(spark, odd_dir))
    want = statement(*tables)
    assert want and compare.diff(got, (got[0], want)) is None, compare.diff(got, (got[0], want))

"""Dimension semantics on made-up staging rows with conflicting names and parents."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.plans import snowflake as SF
from salesmart.plans import star as S
from salesmart.sources.tables import ORDER_LINE_SCHEMA


def _row(row_id, product, name, sub, cat, price):
    return (row_id, f"SO-{row_id}", dt.date(2015, 1, 2), dt.date(2015, 1, 3), "Same Day",
            "Consumer", "Elvor", "Penta", "Marzuia", "Asia", product, cat, sub, name, 1,
            Decimal(price), Decimal("0.00"), Decimal("1.00"), Decimal("0.10"), "Low")


def test_conflicting_names_and_parents(spark):
    # Made-up lines: X1 appears under two names, Accessories under two categories.
    rows = [_row(5, "X1", "Handset B", "Phones", "Tech", "9.00"),
            _row(2, "X1", "Handset A", "Phones", "Tech", "8.00"),
            _row(3, "X2", "Mouse", "Accessories", "Tech", "3.00"),
            _row(4, "X3", "Lamp", "Accessories", "Furniture", "4.00")]
    lines = spark.createDataFrame(rows, ORDER_LINE_SCHEMA)
    names = {(r.product_id, r.product_name): r.names_for_id for r in S.dim_product(lines).collect()}
    assert names[("X1", "Handset A")] == 2 and names[("X1", "Handset B")] == 2
    parents = {(r.sub_category, r.category): r.parents for r in S.dim_sub_category(lines).collect()}
    assert parents[("Accessories", "Tech")] == 2
    violations = {(r.key_name, r.key_value): r.versions for r in S.key_violations(lines).collect()}
    assert violations == {("product_id", "X1"): 2, ("sub_category", "Accessories"): 2}

    products = {r.product_id: r for r in SF.snow_dim_product(lines).collect()}
    assert products["X1"].product_name == "Handset A"          # the lower row_id wins
    assert products["X1"].unit_price == Decimal("8.00")        # later prices are discarded
    subs = {(r.sub_category, r.category_id): r.sub_category_id
            for r in SF.snow_dim_sub_category(lines).collect()}
    assert len([k for k in subs if k[0] == "Accessories"]) == 2
    assert sorted(subs.values()) == [1, 2, 3]

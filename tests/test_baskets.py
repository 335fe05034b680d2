"""Frequent itemsets and rules against an exhaustive count on small baskets."""

from __future__ import annotations

import itertools
import random

from salesmart.plans.baskets import association_rules, frequent_itemsets


def _lines(spark, baskets):
    rows = [(order, product) for order, items in baskets.items() for product in items]
    return spark.createDataFrame(rows, "order_id string, product_id string")


def _brute(baskets, min_support):
    n = len(baskets)
    items = sorted({p for b in baskets.values() for p in b})
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            c = sum(1 for b in baskets.values() if set(combo) <= b)
            if c and c >= min_support * n:
                out[combo] = c
                found = True
        if not found:
            break
    return out


def test_itemsets_and_rules_match_exhaustive_counts(spark):
    rnd = random.Random(3)
    products = [f"P{i}" for i in range(9)]
    baskets = {f"O{i}": set(rnd.sample(products, rnd.randint(1, 5))) for i in range(120)}
    baskets["O-dup"] = {"P1"}
    want = _brute(baskets, 0.1)
    got = frequent_itemsets(_lines(spark, baskets), min_support=0.1).collect()
    assert {tuple(r["items"]): r["support_count"] for r in got} == want
    assert all(r["size"] == len(r["items"]) for r in got)

    rules = association_rules(frequent_itemsets(_lines(spark, baskets), 0.1), len(baskets), 0.4)
    n = len(baskets)
    expected = {}
    for s, cs in want.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(p for p in s if p != y)
            conf = cs / want[x]
            if conf >= 0.4:
                expected[(x, y)] = (conf, conf / (want[(y,)] / n), cs / n)
    got_rules = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"])
                 for r in rules.collect()}
    assert got_rules.keys() == expected.keys()
    for k, v in expected.items():
        assert all(abs(a - b) < 1e-12 for a, b in zip(got_rules[k], v))

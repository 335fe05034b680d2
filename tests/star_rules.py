"""Plain-Python statements of the sales analyses, over rows as dictionaries.

They follow the definitions word for word, without regard to speed, and are
used to test the Spark jobs on small inputs.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product
from statistics import median

DAY = dt.timedelta(days=1)
KEYS = ("city", "product_id", "category", "sub_category")


def star(rows: list[dict]) -> list[dict]:
    """Distinct rows whose row_id has one version and whose keys are all present."""
    once = {tuple(r.items()) for r in rows}
    versions = Counter(dict(r)["row_id"] for r in once)
    return [r for r in map(dict, once) if versions[r["row_id"]] == 1 and all(r[k] is not None for k in KEYS)]


def total(values):
    """Sum without nulls; null if nothing is left."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def gross(r):
    return None if None in (r["quantity"], r["unit_price"]) else r["quantity"] * r["unit_price"]


def net(r):
    return None if gross(r) is None or r["discount_perc"] is None else gross(r) * (1 - r["discount_perc"] / 100)


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


def price_history(lines):
    out = []
    for (product_id,), own in grouped([r for r in lines if r["order_date"]], "product_id").items():
        prices = {}
        for (day,), sold in grouped([r for r in own if r["unit_price"] is not None], "order_date").items():
            prices[day] = min(sold, key=lambda r: r["row_id"])["unit_price"]
        versions = []
        for day in sorted(prices):
            if not versions or versions[-1][1] != prices[day]:
                versions.append((day, prices[day]))
        for i, (day, price) in enumerate(versions):
            until = versions[i + 1][0] - DAY if i + 1 < len(versions) else None
            held = [r for r in own if day <= r["order_date"] and (until is None or r["order_date"] <= until)]
            out.append((product_id, day, until, price, len(held),
                        total(None if r["quantity"] is None else r["quantity"] * price for r in held)))
    return out


def orders_in_transit(lines):
    orders, values = defaultdict(set), defaultdict(list)
    for r in lines:
        if r["order_id"] is not None and r["order_date"] and r["ship_date"]:
            for n in range(max(0, (r["ship_date"] - r["order_date"]).days)):
                orders[r["order_date"] + n * DAY].add(r["order_id"])
                values[r["order_date"] + n * DAY].append(gross(r))
    return [(day, len(ids), total(values[day])) for day, ids in orders.items()]


def discount_elasticity(lines):
    known = [r for r in lines if r["quantity"] is not None and r["discount_perc"] is not None]
    sums = {}
    for key, own in grouped(known, "category", "product_id").items():
        d, q = [Fraction(r["discount_perc"]) for r in own], [r["quantity"] for r in own]
        md, mq = sum(d) / len(d), Fraction(sum(q), len(q))
        sums[key] = len(own), sum((a - md) ** 2 for a in d), sum((a - md) * (b - mq) for a, b in zip(d, q))
    out = []
    for (category, product_id), (n, x, y) in sums.items():
        whole = [s for (c, _), s in sums.items() if c == category]
        all_n, all_x, all_y = (sum(s[i] for s in whole) for i in range(3))
        if not all_x:
            out.append((category, product_id, n, None, None))
            continue
        slope, weight = all_y / all_x, 20 * all_x / all_n
        out.append((category, product_id, n, float((y + weight * slope) / (x + weight)), float(slope)))
    return out


def profit_bridge(lines):
    needed = ("order_date", "quantity", "unit_price", "discount_perc", "unit_manufacturing_cost",
              "unit_shipping_cost")
    sums = {}
    for r in lines:
        if all(r[c] is not None for c in needed):
            key = r["category"], r["product_id"], r["order_date"].year
            q = r["quantity"]
            values = (q, q * r["unit_price"], q * r["unit_price"] * r["discount_perc"] / 100,
                      q * r["unit_manufacturing_cost"], q * r["unit_shipping_cost"])
            sums[key] = tuple(a + Fraction(b) for a, b in zip(sums.get(key, (0,) * 5), values))
    years = {(c, y) for c, _, y in sums}
    out = []
    for category, year in years:
        if (category, year - 1) not in years:
            continue
        effects, ends = [Fraction(0)] * 6, [Fraction(0)] * 2
        for product_id in {p for c, p, y in sums if c == category and y in (year - 1, year)}:
            old, new = (sums.get((category, product_id, y), (Fraction(0),) * 5) for y in (year - 1, year))
            profit = [s[1] - s[2] - s[3] - s[4] for s in (old, new)]
            ends = [a + b for a, b in zip(ends, profit)]
            if old[0] > 0 and new[0] > 0:
                k = new[0] / old[0]
                own = [(k - 1) * profit[0], new[1] - k * old[1], *[k * old[i] - new[i] for i in (2, 3, 4)], 0]
            else:
                own = [0] * 5 + [profit[1] - profit[0]]
            effects = [a + b for a, b in zip(effects, own)]
        out.append((category, year, *map(float, ends), *map(float, effects)))
    return out


def revenue_anomalies(lines):
    known = [r for r in lines if r["order_date"] and r["country"] is not None]
    number = lambda d: d.year * 12 + d.month - 1
    months = range(min(number(r["order_date"]) for r in known), max(number(r["order_date"]) for r in known) + 1)
    out = []
    for key, own in grouped(known, "country", "category").items():
        sold = defaultdict(list)
        for r in own:
            sold[number(r["order_date"])].append(gross(r))
        revenue = [Fraction(total(sold[m]) or 0) for m in months]
        trend = [median(revenue[max(0, i - 6):i + 7]) for i in range(len(revenue))]
        season = [median(revenue[j] - trend[j] for j in range(len(revenue)) if (j - i) % 12 == 0)
                  for i in range(len(revenue))]
        off = [r - t - s for r, t, s in zip(revenue, trend, season)]
        far = [abs(o - median(off)) for o in off]
        for i, m in enumerate(months):
            out.append((*key, f"{m // 12}-{m % 12 + 1:02d}", Decimal(float(revenue[i])).quantize(Decimal("0.01")),
                        round(float(trend[i] + season[i]), 4), median(far) > 0 and far[i] > 5 * median(far)))
    return out


def growth_drivers(lines, year=2015):
    sides = [["continent", "country", "state", "city"], ["customer_segment"],
             ["category", "sub_category", "product_id"]]
    columns = sum(sides, [])
    known = [r for r in lines if r["order_date"] and r["order_date"].year in (year - 1, year)]
    least = (total(net(r) for r in known if r["order_date"].year < year) or 0) / 100
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in known:
        for depths in product(*[range(len(side) + 1) for side in sides]):
            fixed = [c for side, depth in zip(sides, depths) for c in side[:depth]]
            if fixed and all(r[c] is not None for c in fixed):
                key = tuple(r[c] if c in fixed else None for c in columns)
                sums[key][r["order_date"].year == year] += net(r) or 0
    return [(*key, old, new, new - old) for key, (old, new) in sums.items()
            if abs(new - old) >= least and new != old]


def product_communities(lines):
    baskets = defaultdict(set)
    for r in lines:
        if r["order_id"] is not None:
            baskets[r["order_id"]].add(r["product_id"])
    held = Counter(p for basket in baskets.values() for p in basket)
    shared = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    links = defaultdict(dict)
    for (a, b), w in shared.items():
        if w >= 5 and w * len(baskets) >= 2 * held[a] * held[b]:
            links[a][b] = links[b][a] = w
    label = {p: p for p in held}
    for _ in range(50):
        after = {}
        for p in held:
            score = Counter()
            for other, w in links[p].items():
                score[label[other]] += w
            score[label[p]] += max(links[p].values(), default=0)
            after[p] = min(score, key=lambda c: (-score[c], c))
        if after == label:
            break
        label = after
    sizes = Counter(label.values())
    return [(p, c, sizes[c]) for p, c in label.items()]


def _folded(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not "̀" <= c <= "ͯ")
    return plain.lower()


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def misspelt_places(rows):
    out = []
    for level, parents in (("country", 1), ("state", 2), ("city", 3)):
        above = ("continent", "country", "state")[:parents]
        known = [r for r in rows if all(r[c] is not None for c in (*above, level))]
        for place, own in grouped(known, *above).items():
            names = Counter(r[level] for r in own)
            for name, n in names.items():
                close = [o for o in names if names[o] >= 20 * n and _one_edit(_folded(o), _folded(name))]
                if close:
                    best = min(close, key=lambda o: (_folded(o.strip(" ")) != _folded(name.strip(" ")), -names[o], o))
                    out.append((level, *place, *[None] * (3 - parents), name, n, best, names[best]))
    return out

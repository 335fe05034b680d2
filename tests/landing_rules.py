"""A plain-Python statement of how landed lines are parsed and validated.

It reads lines with the standard ``csv`` module and checks fields with
``datetime``, ``int`` and ``decimal``: an independent re-statement of the
rules used to test the Spark parser on small inputs.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_segment",
           "city", "state", "country", "continent", "product_id", "category", "sub_category",
           "product_name", "quantity", "unit_price", "discount_perc", "unit_manufacturing_cost",
           "unit_shipping_cost", "order_priority"]
WIDTHS = {"order_id": 100, "ship_mode": 100, "customer_segment": 150, "city": 100, "state": 100,
          "country": 100, "continent": 150, "product_id": 150, "category": 100,
          "sub_category": 100, "product_name": 255, "order_priority": 50}


def body(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def is_data(line_no: int, line: str) -> bool:
    return line_no > 1 and body(line) != ""


def fields(line: str) -> list[str | None]:
    return [f if f != "" else None for f in next(csv.reader([body(line)]))]


def _date(v):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", v)
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[1]), int(m[2]))
    except ValueError:
        return None


def _int(v, bits):
    if not re.fullmatch(r"[+-]?\d+", v):
        return None
    x = int(v)
    return x if -(2 ** (bits - 1)) <= x < 2 ** (bits - 1) else None


def _dec(v, digits, upper=None):
    if not re.fullmatch(r"\d+(\.\d{1,2})?", v):
        return None
    try:
        x = Decimal(v)
    except InvalidOperation:
        return None
    if x >= Decimal(10) ** (digits - 2):
        return None
    if upper is not None and x > upper:
        return None
    return x.quantize(Decimal("0.01"))


def reason(line: str) -> str | None:
    f = fields(line)
    if len(f) != 20:
        return "field_count"
    v = dict(zip(COLUMNS, f))
    if v["row_id"] is None:
        return "no_row_id"
    for c in ("order_date", "ship_date"):
        if v[c] is not None and _date(v[c]) is None:
            return "bad_date"
    checks = [("row_id", lambda x: _int(x, 64)), ("quantity", lambda x: _int(x, 32)),
              ("unit_price", lambda x: _dec(x, 10)), ("unit_manufacturing_cost", lambda x: _dec(x, 10)),
              ("unit_shipping_cost", lambda x: _dec(x, 10)),
              ("discount_perc", lambda x: _dec(x, 5, Decimal(100)))]
    for c, conv in checks:
        if v[c] is not None and conv(v[c]) is None:
            return "bad_number"
    for c, w in WIDTHS.items():
        if v[c] is not None and len(v[c]) > w:
            return "too_long"
    return None


def typed(line: str) -> tuple:
    f = fields(line)
    v = dict(zip(COLUMNS, f))
    if line.endswith("\r"):
        v["order_priority"] = (v["order_priority"] or "") + "\r"
    out = []
    for c in COLUMNS:
        x = v[c]
        if x is None:
            out.append(None)
        elif c in ("order_date", "ship_date"):
            out.append(_date(x))
        elif c == "row_id":
            out.append(int(x))
        elif c == "quantity":
            out.append(int(x))
        elif c in ("unit_price", "unit_manufacturing_cost", "unit_shipping_cost", "discount_perc"):
            out.append(Decimal(x).quantize(Decimal("0.01")))
        else:
            out.append(x)
    return tuple(out)


def first_deliveries(rows):
    """rows: (line_id, file_name, line_no, loaded_at, line); keep each file's earliest delivery."""
    first = {}
    for r in rows:
        first[r[1]] = min(first.get(r[1], r[3]), r[3])
    return [r for r in rows if r[3] == first[r[1]]]

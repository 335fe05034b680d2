"""Column expressions and report edge cases on tiny made-up inputs."""

from __future__ import annotations

from decimal import Decimal

import pyspark.sql.functions as F

from salesmart.functions.measures import rounded_percent
from salesmart.functions.text import (fold_case_accents, money_text, money_text_of_ratio,
                                      percent_text, priority_label, priority_label_trim_first)
from salesmart.plans import star_reports as R
from salesmart.sources.tables import ORDER_LINE_SCHEMA


def test_money_and_percent_text(spark):
    df = spark.createDataFrame([(Decimal("1234.125"), Decimal("-0.005"), Decimal("1234567.5"))],
                               "a decimal(38,6), b decimal(38,6), c decimal(38,6)")
    row = df.select(money_text(F.col("a")), money_text(F.col("b")), money_text(F.col("c")),
                    percent_text(F.lit(Decimal("12.5"))),
                    rounded_percent(F.lit(1), F.lit(8)), rounded_percent(F.lit(1), F.lit(0)),
                    money_text_of_ratio(F.lit(Decimal("10.00")), F.lit(3)),
                    money_text_of_ratio(F.lit(Decimal("-10.01")), F.lit(2))).first()
    assert row[0] == "1,234.13"
    assert row[1] == "-0.01"
    assert row[2] == "1,234,567.50"
    assert row[3] == "12.50%"
    assert row[4] == Decimal("12.50") and row[5] is None
    assert row[6] == "3.33" and row[7] == "-5.01"


def test_labels_and_folding(spark):
    df = spark.createDataFrame([("High\r",), (" high \r",), ("HIGH",), ("High \r",)], "p string")
    rows = df.select(priority_label(F.col("p")), priority_label_trim_first(F.col("p"))).collect()
    assert [r[0] for r in rows] == ["high", "high", "high", "high"]
    assert [r[1] for r in rows] == ["high", "high ", "high", "high "]
    folded = spark.createDataFrame([("Lipéntá",), ("LIPENTA",), ("Ångström",)], "c string") \
        .select(fold_case_accents(F.col("c"))).collect()
    assert [r[0] for r in folded] == ["lipenta", "lipenta", "angstrom"]


def test_accents_fold_in_every_script(spark):
    pairs = [("Αθήνα", "ΑΘΗΝΑ"), ("Ёлка", "елка"), ("Ǿrsted", "ørsted"), ("Πόλις", "ΠΟΛΙΣ")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        fold_case_accents(F.col("a")), fold_case_accents(F.col("b"))).collect()
    assert all(a == b for a, b in rows)
    # Vowel signs are no accents: these are different Hindi and Thai words.
    apart = [("पुणे", "पाणी"), ("กิน", "กุน"), ("Bonn ", "Bonn")]
    rows = spark.createDataFrame(apart, "a string, b string").select(
        fold_case_accents(F.col("a")), fold_case_accents(F.col("b"))).collect()
    assert all(a != b for a, b in rows)


def test_empty_and_null_inputs(spark):
    empty = spark.createDataFrame([], ORDER_LINE_SCHEMA)
    assert R.gross_revenue(empty).first()[0] is None
    assert R.total_profit(empty).first()[0] is None
    assert R.high_priority_pct(empty).first()[0] is None
    assert R.orders_by_segment(empty).count() == 0
    # Made-up order whose prices are all null: its value is null and it bands High.
    row = (1, "SO-1") + (None,) * 18
    nulls = spark.createDataFrame([row], ORDER_LINE_SCHEMA)
    assert R.order_value_segments(nulls).first().value_segment == "High"

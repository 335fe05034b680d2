"""Operators against brute-force statements of what they compute."""

from __future__ import annotations

import random

import pyspark.sql.functions as F
from pyspark.sql import Window

from salesmart.operators.commits import CommitLog, new_run_id
from salesmart.operators.keys import dense_ids
from salesmart.operators.picks import first_per_key


def test_dense_ids_match_a_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "É", "z", None]), rnd.randint(0, 50), rnd.random())
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, n int, x double")
    got = dense_ids(df, ["k", "n", "x"], "id", start=11, partitions=7)
    want = df.withColumn("id", F.row_number().over(
        Window.orderBy(F.col("k").asc_nulls_first(), "n", "x")) + 10)
    by_id = {r.id: (r.k, r.n, r.x) for r in got.collect()}
    assert by_id == {r.id: (r.k, r.n, r.x) for r in want.collect()}
    ids = [r.id for r in got.select("id").collect()]
    assert sorted(ids) == list(range(11, 11 + len(rows)))


def test_first_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("p", 5, None, "late"), ("p", 5, 2.0, "tie"), ("p", 9, 1.0, "later"), ("q", 1, None, "only")],
        "key string, row_id int, price double, name string")
    got = first_per_key(df, ["key"], [("row_id", False), ("price", True)], ["price", "name"])
    assert sorted(got.collect()) == [("p", 2.0, "tie"), ("q", None, "only")]


def test_uncommitted_rows_stay_invisible(spark, scratch):
    log = CommitLog(spark, scratch)
    done, pending = new_run_id(), new_run_id()
    log.append("t", spark.range(3), done)
    log.commit(done, "test")
    log.append("t", spark.range(5), pending)
    assert log.read("t").count() == 3
    assert log.latest_run("test") == done


def test_canonical_spellings_merge_case_and_accent_variants(spark):
    # Made-up place names in several spellings.
    from salesmart.plans.quality import apply_canonical_spellings, canonical_spellings

    df = spark.createDataFrame(
        [(3, "São Paulo", "SP"), (1, "SAO PAULO", "SP"), (2, "são paulo ", "sp"), (4, None, "SP")],
        "row_id long, city string, state string")
    spellings = canonical_spellings(df, ["city", "state"])
    got = {(r.column_name, r.value): r.canonical_value for r in spellings.collect()}
    assert got[("city", "São Paulo")] == "SAO PAULO"
    assert got[("city", "são paulo ")] == "são paulo "  # the trailing blank counts
    assert got[("state", "sp")] == "SP"
    fixed = apply_canonical_spellings(df, spellings, ["city", "state"]).orderBy("row_id").collect()
    assert [r.city for r in fixed] == ["SAO PAULO", "são paulo ", "SAO PAULO", None]
    assert {r.state for r in fixed} == {"SP"}


def test_merging_spellings_does_not_shuffle_the_lines(spark):
    from salesmart.plans.quality import apply_canonical_spellings, canonical_spellings

    df = spark.createDataFrame([(1, "Oslo", "A"), (2, "OSLO", "a")], "row_id long, city string, state string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the spellings looked large
    try:
        fixed = apply_canonical_spellings(df, canonical_spellings(df, ["city", "state"]), ["city", "state"])
        plan = fixed._jdf.queryExecution().executedPlan().toString()
        assert {(r.city, r.state) for r in fixed.collect()} == {("Oslo", "A")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in plan


def test_rows_split_by_keys_lose_none(spark):
    from salesmart.operators.joins import split_by_keys

    rows = spark.range(3000).select(F.nullif("id", F.lit(7)).alias("k"), F.col("id").alias("v"))
    keys = rows.where("k % 5 = 0 OR k IS NULL").select("k")
    without, others = (part.collect() for part in split_by_keys(rows, "k", keys))
    assert sorted(r.v for r in without + others) == list(range(3000))
    assert not [r for r in without if r.k is None or r.k % 5 == 0]
    # Few others share a bit with one of the 601 keys.
    assert len(others) < 620
    without, others = split_by_keys(rows, "k", keys.where("k < 0"))
    assert without.count() == 3000 and others.count() == 0

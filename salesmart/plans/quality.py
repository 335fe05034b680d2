"""Cleaning and validation jobs over staging and the returns file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import fold_case_accents, priority_label
from salesmart.operators.joins import bounded_broadcast
from salesmart.session import ensure_checkpoint_dir
from salesmart.sources.returns import order_key
from salesmart.sources.tables import ORDER_LINE_COLUMNS, TEXT_WIDTHS

PLACE_COLUMNS = ["city", "state", "country", "continent"]
NON_NEGATIVE = ["quantity", "unit_price", "discount_perc", "unit_manufacturing_cost",
                "unit_shipping_cost"]


def clean_priority(order_lines: DataFrame) -> DataFrame:
    """Each stored priority spelling with its comparable label and how many lines hold it."""
    return (order_lines.where(F.col("order_priority").isNotNull())
            .groupBy("order_priority")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("order_priority", priority_label(F.col("order_priority")).alias("priority_label"),
                    "lines"))


def canonical_spellings(df: DataFrame, columns: list[str], order_col: str = "row_id") -> DataFrame:
    """One spelling per case-and-accent class of each named text column.

    Output (column_name, value, canonical_value) for every distinct non-null
    value. The canonical value of a class is the value on the row with the
    smallest ``order_col`` (ties: smallest value). Values are first reduced
    to one row per (column, value) with their first position, so a value on
    a third of all rows costs no more than any other before the class step.
    """
    stacked = df.select(
        order_col,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                            for c in columns])).alias("p"))
    values = (stacked.select(order_col, "p.column_name", "p.value")
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.min(order_col).alias("first_row"))
              .withColumn("class_key", fold_case_accents(F.col("value"))))
    canon = (values.groupBy("column_name", "class_key")
             .agg(F.min_by("value", F.struct("first_row", "value")).alias("canonical_value")))
    return (values.join(canon, ["column_name", "class_key"])
            .select("column_name", "value", "canonical_value"))


def apply_canonical_spellings(df: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named column's values by their canonical spelling.

    One lookup join per column against that column's (small) spelling
    table; values without an entry, nulls included, stay as they are. The
    spellings are computed first and counted, since a plan takes them to be as
    large as the table they come from and would shuffle ``df`` for each column.
    """
    ensure_checkpoint_dir(df.sparkSession)
    spellings = spellings.checkpoint()
    out = df
    for c in columns:
        lookup = bounded_broadcast(
            spellings.where(F.col("column_name") == c)
            .select(F.col("value").alias(f"_v_{c}"), F.col("canonical_value").alias(f"_c_{c}")))
        out = (out.join(lookup, out[c] == lookup[f"_v_{c}"], "left")
               .withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.col(c)))
               .drop(f"_v_{c}", f"_c_{c}"))
    return out.select(*df.columns)


def canonicalize_locations(order_lines: DataFrame) -> DataFrame:
    """One spelling per case-and-accent class of city, state, country and continent."""
    return canonical_spellings(order_lines, PLACE_COLUMNS)


def orphan_returns(returns: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Returns whose order id matches no staging order, ignoring case and surrounding blanks."""
    known = (order_lines.where(F.col("order_id").isNotNull())
             .select(order_key(F.col("order_id")).alias("k")).distinct())
    per_value = returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (per_value.join(known, order_key(F.col("order_id")) == F.col("k"), "left_anti")
            .select("order_id", "row_count"))


def staging_quality_report(order_lines: DataFrame) -> DataFrame:
    """Rows breaking each declared staging rule, per rule and column, zero counts included.

    All single-row rules are counted in one aggregation pass; repeated row
    ids need a second grouping by row_id.
    """
    checks: list[tuple[str, str, F.Column]] = []
    for c in ORDER_LINE_COLUMNS:
        checks.append(("null", c, F.col(c).isNull()))
    for c, width in TEXT_WIDTHS.items():
        checks.append(("too_long", c, F.length(c) > width))
    for c in NON_NEGATIVE:
        checks.append(("negative", c, F.col(c) < 0))
    checks.append(("over_100", "discount_perc", F.col("discount_perc") > 100))
    checks.append(("ship_before_order", "ship_date", F.col("ship_date") < F.col("order_date")))
    counts = order_lines.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                 F.col(f"c{i}").cast("long").alias("bad_rows"))
        for i, (rule, c, _) in enumerate(checks)]))
    single = counts.select(rows.alias("r")).select("r.*")
    repeated = (order_lines.groupBy("row_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                     .cast("long").alias("bad_rows"))
                .select(F.lit("repeated_key").alias("rule"), F.lit("row_id").alias("column_name"),
                        "bad_rows"))
    return single.unionByName(repeated)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count) for every column, one aggregation pass per table."""
    out = None
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                          for i, c in enumerate(df.columns)])
        part = counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"n{i}").cast("long").alias("null_count"))
            for i, c in enumerate(df.columns)])).alias("r")).select("r.*")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_rows(child: DataFrame, parent: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of ``child`` whose key is present but has no row in ``parent``.

    A null key part is not an orphan: a foreign key accepts NULL.
    """
    keyed = child.dropna(how="any", subset=key_cols)
    parents = parent.select(*[F.col(c).alias(f"_parent_{c}") for c in key_cols]).distinct()
    cond = [F.col(c) == F.col(f"_parent_{c}") for c in key_cols]
    return keyed.join(parents, cond, "left_anti")

"""The star model: natural-key dimensions and a line fact keyed by row_id.

Star lines are the distinct staging rows (an exact repeat counts once)
whose row_id has a single version and whose city, product id, category and
sub-category are all present. Every star report reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import split_by_keys
from salesmart.sources.tables import ORDER_LINE_COLUMNS

STAR_KEYS = ["city", "product_id", "category", "sub_category"]

FACT_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_segment",
                "city", "product_id", "category", "sub_category", "quantity", "unit_price",
                "discount_perc", "unit_manufacturing_cost", "unit_shipping_cost",
                "order_priority"]


def _keys_present() -> Column:
    """City, product id, category and sub-category all present."""
    cond = F.lit(True)
    for c in STAR_KEYS:
        cond = cond & F.col(c).isNotNull()
    return cond


def repeated_row_ids(order_lines: DataFrame) -> DataFrame:
    """``_repeated``: the row_ids on two or more staging rows. Only that column is read."""
    return (order_lines.groupBy(F.col("row_id").alias("_repeated"))
            .agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1").select("_repeated"))


def row_versions(order_lines: DataFrame) -> DataFrame:
    """One row per row_id with ``lo`` and ``hi``, its smallest and largest whole row.

    ``lo`` equals ``hi`` exactly when every staging row with that row_id is
    the same (an exact repeat counts once). This is one aggregation keyed by
    row_id with a map-side partial step, so copies of a row collapse inside
    each map task before the shuffle: even a row repeated on a third of all
    lines sends one row per task.
    """
    rest = [c for c in ORDER_LINE_COLUMNS if c != "row_id"]
    row = F.struct(*[F.col(c) for c in rest])
    return order_lines.groupBy("row_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))


def single_version_lines(order_lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One line per row_id, without the row_ids seen with two different rows.

    Few row_ids occur more than once (``repeated``), and whole rows are
    shuffled and compared for little more than those; all others pass as they
    are read, with only the columns that the reader needs.
    """
    repeated = repeated_row_ids(order_lines) if repeated is None else repeated
    once, others = split_by_keys(order_lines.select(*ORDER_LINE_COLUMNS), "row_id", repeated)
    single = row_versions(others).where(F.col("lo").eqNullSafe(F.col("hi")))
    return once.unionByName(single.select("row_id", "lo.*"))


def star_lines(order_lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The rows the star fact holds: single-version row_ids with all four keys present."""
    return single_version_lines(order_lines, repeated).where(_keys_present())


def conflicting_lines(order_lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Distinct staging rows of the row_ids seen with at least two different rows."""
    repeated = repeated_row_ids(order_lines) if repeated is None else repeated
    _, others = split_by_keys(order_lines.select(*ORDER_LINE_COLUMNS), "row_id", repeated)
    rows = others.distinct()
    several = rows.groupBy(F.col("row_id").alias("_several")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return rows.join(several, F.col("row_id").eqNullSafe(F.col("_several")), "left_semi")


def star_rejects(order_lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Distinct staging rows the star fact leaves out, each with its reason."""
    conflicts = conflicting_lines(order_lines, repeated).withColumn("reason", F.lit("conflicting_row_id"))
    null_keys = (single_version_lines(order_lines, repeated).where(~_keys_present())
                 .withColumn("reason", F.lit("null_key")))
    return conflicts.unionByName(null_keys)


def fact_star(order_lines: DataFrame) -> DataFrame:
    """Star fact: the 16 fact columns of every star line, one row per row_id."""
    return star_lines(order_lines).select(*FACT_COLUMNS)


def dim_location_city(order_lines: DataFrame) -> DataFrame:
    """One row per city; state, country and continent are each the largest value seen.

    The three maxima are independent, so same-named cities in different
    countries merge into one row that may mix their attributes, as the
    star model's city key implies.
    """
    return (order_lines.where(F.col("city").isNotNull())
            .groupBy("city")
            .agg(F.max("state").alias("state"), F.max("country").alias("country"),
                 F.max("continent").alias("continent")))


def dim_product(order_lines: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name) pairs; names_for_id above 1 breaks the key."""
    pairs = (order_lines.where(F.col("product_id").isNotNull())
             .select("product_id", "product_name").distinct())
    return pairs.withColumn("names_for_id",
                            F.count(F.lit(1)).over(Window.partitionBy("product_id")))


def dim_category(order_lines: DataFrame) -> DataFrame:
    """The distinct categories sold."""
    return order_lines.where(F.col("category").isNotNull()).select("category").distinct()


def dim_sub_category(order_lines: DataFrame) -> DataFrame:
    """Distinct (sub_category, category) pairs; parents above 1 breaks the key."""
    pairs = (order_lines.where(F.col("sub_category").isNotNull())
             .select("sub_category", "category").distinct())
    return pairs.withColumn("parents",
                            F.count(F.lit(1)).over(Window.partitionBy("sub_category")))


def key_violations(order_lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Values that break the star keys, with the number of versions each has.

    * ``row_id``: distinct whole rows per row_id (exact repeats are one)
    * ``product_id``: distinct names per product id (null is one name)
    * ``sub_category``: distinct parent categories per sub-category
    """
    rows = (conflicting_lines(order_lines, repeated).groupBy("row_id")
            .agg(F.count(F.lit(1)).alias("versions"))
            .select(F.lit("row_id").alias("key_name"),
                    F.col("row_id").cast("string").alias("key_value"),
                    F.col("versions").cast("long").alias("versions")))

    def several(key: str, value: str) -> DataFrame:
        pairs = order_lines.where(F.col(key).isNotNull()).select(key, value).distinct()
        return (pairs.groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
                .where(F.col("versions") > 1)
                .select(F.lit(key).alias("key_name"), F.col(key).alias("key_value"),
                        F.col("versions").cast("long").alias("versions")))

    return rows.unionByName(several("product_id", "product_name")) \
        .unionByName(several("sub_category", "category"))


def star_tables(order_lines: DataFrame, lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables of the star model, dimensions before the fact."""
    lines = star_lines(order_lines) if lines is None else lines
    return {
        "dim_location": dim_location_city(order_lines),
        "dim_product": dim_product(order_lines).drop("names_for_id"),
        "dim_category": dim_category(order_lines),
        "dim_sub_category": dim_sub_category(order_lines).drop("parents"),
        "fact_transaction": lines.select(*FACT_COLUMNS),
    }

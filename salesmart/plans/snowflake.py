"""The snowflake model: surrogate-keyed dimensions and a normalized fact.

Prices and manufacturing costs live on the product, one value each, so every
snowflake report prices a line at its product's stored values: those of the
warehouse product table when the product is there, else those of the
product's first staging line (smallest row_id) that carries a category and
sub-category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded_broadcast
from salesmart.operators.keys import dense_ids
from salesmart.operators.picks import first_per_key
from salesmart.sources.tables import ORDER_LINE_COLUMNS

PLACE = ["city", "state", "country", "continent"]
PRODUCT_VALUES = ["product_name", "unit_price", "unit_manufacturing_cost", "sub_category",
                  "category"]
# Which staging line's values a product keeps: smallest row_id, then these, nulls last.
PRODUCT_ORDER = [("row_id", False), ("unit_price", True), ("unit_manufacturing_cost", True),
                 ("product_name", True)]


def _not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def snowflake_lines(order_lines: DataFrame) -> DataFrame:
    """Every staging row (repeats included) with a complete place."""
    return order_lines.where(_not_null(PLACE))


def categorized_lines(order_lines: DataFrame) -> DataFrame:
    """Staging rows that carry a product id, a category and a sub-category."""
    return order_lines.where(_not_null(["product_id", "category", "sub_category"]))


def first_seen_products(order_lines: DataFrame) -> DataFrame:
    """Each product id's values from its first categorized staging line."""
    return first_per_key(categorized_lines(order_lines), ["product_id"], PRODUCT_ORDER,
                         PRODUCT_VALUES)


def first_seen_places(order_lines: DataFrame) -> DataFrame:
    """Each city's (state, country, continent) from its first complete staging line."""
    order = [("row_id", False), ("state", False), ("country", False), ("continent", False)]
    return first_per_key(snowflake_lines(order_lines), ["city"], order,
                         ["state", "country", "continent"])


def snow_dim_location(order_lines: DataFrame) -> DataFrame:
    """Location keyed by city alone, as declared: the first complete place of each city."""
    places = first_seen_places(order_lines)
    return dense_ids(places, ["city"], "location_id").select("location_id", *PLACE)


def snow_city_grain_losses(order_lines: DataFrame) -> DataFrame:
    """Lines whose place differs from their city's first-seen place.

    Keying the location by city alone silently drops these lines from the
    fact; this job exposes them.
    """
    kept = first_seen_places(order_lines).select(
        "city", *[F.col(c).alias(f"kept_{c}") for c in ("state", "country", "continent")])
    lines = snowflake_lines(order_lines).select("row_id", "order_id", *PLACE)
    differs = ~((F.col("state") == F.col("kept_state")) & (F.col("country") == F.col("kept_country"))
                & (F.col("continent") == F.col("kept_continent")))
    return lines.join(kept, "city").where(differs).select("row_id", "order_id", *PLACE)


def snow_dim_category(order_lines: DataFrame) -> DataFrame:
    """Snowflake category dimension with surrogate ids."""
    cats = order_lines.where(F.col("category").isNotNull()).select("category").distinct()
    return dense_ids(cats, ["category"], "category_id").select("category_id", "category")


def snow_dim_sub_category(order_lines: DataFrame) -> DataFrame:
    """One row per (sub_category, category); a name under two categories gives two rows."""
    pairs = (order_lines.where(_not_null(["sub_category", "category"]))
             .select("sub_category", "category").distinct())
    numbered = dense_ids(pairs, ["sub_category", "category"], "sub_category_id")
    cats = snow_dim_category(order_lines)
    return (numbered.join(cats, "category")
            .select("sub_category_id", "sub_category", "category_id"))


def snow_dim_product(order_lines: DataFrame) -> DataFrame:
    """One row per product id with its first-seen name, sub-category, price and cost."""
    products = first_seen_products(order_lines)
    pairs = (order_lines.where(_not_null(["sub_category", "category"]))
             .select("sub_category", "category").distinct())
    subs = dense_ids(pairs, ["sub_category", "category"], "sub_category_id")
    return (products.join(subs, ["sub_category", "category"])
            .select("product_id", "product_name", "sub_category_id", "unit_price",
                    "unit_manufacturing_cost"))


def dim_location_full(order_lines: DataFrame) -> DataFrame:
    """One surrogate-keyed row per distinct complete (city, state, country, continent).

    The full grain is lossless: same-named cities in different places stay
    apart, which is the grain the fact's four-column lookup implies.
    """
    places = snowflake_lines(order_lines).select(*PLACE).distinct()
    return dense_ids(places, PLACE, "location_id").select("location_id", *PLACE)


FACT_COLUMNS = ["transaction_id", "order_id", "order_date", "ship_date", "ship_mode", "order_priority",
                "customer_segment", "location_id", "product_id", "quantity", "discount_perc",
                "unit_shipping_cost"]


def transaction_order() -> list[Column]:
    """Fact numbering order: row_id, then every other staging column, nulls first."""
    return [F.col(c).asc_nulls_first() for c in ORDER_LINE_COLUMNS]


def fact_snowflake(order_lines: DataFrame) -> DataFrame:
    """Every complete-place line with a transaction id and its full-grain location id."""
    lines = snowflake_lines(order_lines)
    locations = dim_location_full(order_lines)
    placed = lines.join(locations, PLACE)
    return dense_ids(placed, transaction_order(), "transaction_id",
                     keep=FACT_COLUMNS[1:]).select(*FACT_COLUMNS)


def stored_products(wh: dict[str, DataFrame]) -> DataFrame:
    """Warehouse products with their sub-category and category names.

    The three tables are the fixed-size dimensions of an earlier load, so
    the two lookups are broadcast after a size check.
    """
    subs = bounded_broadcast(wh["wh_sub_category"])
    cats = bounded_broadcast(wh["wh_category"])
    return (wh["wh_product"]
            .join(subs, "sub_category_id", "left")
            .join(cats, "category_id", "left")
            .select("product_id", *PRODUCT_VALUES))


def resolved_products(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """The product values snowflake reports price lines with.

    Stored products keep their stored values; products the warehouse lacks
    take the values of their first categorized staging line. Lines of
    stored products are dropped before the first-wins aggregation, so its
    sort only sees lines of new products. One row per product id.
    """
    stored = stored_products(wh)
    known = bounded_broadcast(wh["wh_product"].select("product_id"))
    unseen_lines = categorized_lines(order_lines).join(known, "product_id", "left_anti")
    new = first_per_key(unseen_lines, ["product_id"], PRODUCT_ORDER, PRODUCT_VALUES)
    return stored.unionByName(new)


def fact_snowflake_city(order_lines: DataFrame) -> DataFrame:
    """The fact with the location keyed by city alone, as the model declares it.

    Each city keeps its first complete place; a line whose place differs
    finds no location and is dropped. ``snow_city_grain_losses`` lists them.
    """
    lines = snowflake_lines(order_lines)
    locations = snow_dim_location(order_lines)
    placed = lines.join(locations, PLACE)
    return dense_ids(placed, transaction_order(), "transaction_id",
                     keep=FACT_COLUMNS[1:]).select(*FACT_COLUMNS)

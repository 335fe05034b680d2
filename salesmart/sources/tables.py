"""Schemas of the stored tables and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.session import table_path

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)

# The twenty staging columns of an order line, in file order.
ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_perc", PERCENT),
    T.StructField("unit_manufacturing_cost", MONEY),
    T.StructField("unit_shipping_cost", MONEY),
    T.StructField("order_priority", T.StringType()),
])
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]

# Character widths of the staging text columns.
TEXT_WIDTHS = {
    "order_id": 100,
    "ship_mode": 100,
    "customer_segment": 150,
    "city": 100,
    "state": 100,
    "country": 100,
    "continent": 150,
    "product_id": 150,
    "category": 100,
    "sub_category": 100,
    "product_name": 255,
    "order_priority": 50,
}

UPLOAD_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

RETURNS_SCHEMA = T.StructType([
    T.StructField("returned", T.StringType()),
    T.StructField("order_id", T.StringType()),
])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging: one row per order line."""
    return read_table(spark, tables_dir, "order_lines")


def returned_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The returns file: a flag per reported order."""
    return read_table(spark, tables_dir, "returned_orders")


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV files, one row per physical line."""
    return read_table(spark, tables_dir, "upload_lines")


def warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The snowflake dimensions left by an earlier load."""
    return {name: read_table(spark, tables_dir, name)
            for name in ("wh_location", "wh_category", "wh_sub_category", "wh_product")}

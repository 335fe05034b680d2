"""Raw CSV files: order-line exports, the keyed model's raw staging, and the returns file.

Order-line exports use the landed-file dialect (see ``sources.landing``):
they are read as text lines and parsed in the same way, so
quoted commas, doubled quotes, carriage returns and bad lines are handled
exactly as in a landed upload, and every line keeps its source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources import landing as L
from salesmart.sources.tables import ORDER_LINE_SCHEMA, RETURNS_SCHEMA

# The header line of an order-line export, in column order.
SALES_HEADER = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer Segment,City,State,"
                "Country,Continent,Product ID,Category,Sub-Category,Product Name,Quantity,"
                "Unit Price,Discount Perc,Unit Manufacturing Cost,Unit Shipping Cost,"
                "Order Priority")

# The returns file names its columns; they are matched by name, not position.
RETURNS_HEADER = {"Returned": "returned", "Order ID": "order_id"}

# Raw staging of the keyed model: ISO dates and the discount as a fraction.
RAW_SALES_SCHEMA = T.StructType([
    f if f.name != "discount_perc" else T.StructField("discount_pct", T.DecimalType(5, 4))
    for f in ORDER_LINE_SCHEMA.fields
])


def sales_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of order-line exports at ``path`` with their file, headers and blanks dropped."""
    text = spark.read.option("lineSep", "\n").text(path)
    body = L.without_trailing_cr(F.col("value"))
    return (text.where((body != F.lit(SALES_HEADER)) & (body != ""))
            .select(F.input_file_name().alias("file_name"), F.col("value").alias("line")))


def load_sales_csv_checked(spark: SparkSession, path: str) -> DataFrame:
    """Every data line of the exports, parsed, with ``reason`` null for a valid line."""
    return L.parsed(sales_csv_lines(spark, path)).withColumn("reason", L.rejection_reason())


def load_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed staging rows of the valid lines of the order-line exports at ``path``."""
    checked = load_sales_csv_checked(spark, path)
    return L.typed_rows(checked.where(F.col("reason").isNull()))


def load_raw_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Raw staging of the keyed model from CSV with a header, ISO dates and a fraction discount.

    Fields bind by position to ``RAW_SALES_SCHEMA``. ``FAILFAST`` stops at the
    first line that does not convert; ``PERMISSIVE`` turns such fields to null.
    """
    return (spark.read.schema(RAW_SALES_SCHEMA)
            .option("header", True).option("escape", '"').option("lineSep", "\n")
            .option("mode", mode).option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def load_returns_csv(spark: SparkSession, path: str) -> DataFrame:
    """The returns file as (returned, order_id), columns matched by their header names.

    Values are kept as written, carriage returns and blanks included; the
    cleaning happens in ``sources.returns``.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("lineSep", "\n")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    renamed = raw.select(*[F.col(f"`{h}`").alias(c) for h, c in RETURNS_HEADER.items()])
    return renamed.select(*[F.col(f.name).cast(f.dataType) for f in RETURNS_SCHEMA.fields])


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path`` and return the table as stored."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)

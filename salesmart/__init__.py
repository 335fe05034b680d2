"""Retail sales warehouse and reporting on Spark DataFrames.

The package loads order lines and returns, cleans and validates them, builds
three warehouse models (star, snowflake and an all-surrogate-key model) and
answers business questions on revenue, profit, margins, discounts, returns,
baskets, shipping outliers and order value bands.

Layout:

* ``sources``   reading stored tables, landed CSV lines and raw files
* ``functions`` column expressions: measures, label cleaning, text formats
* ``operators`` reusable DataFrame operators: dense ids, first-wins picks,
  insert-ignore merges, constraint checks, bounded broadcasts, itemsets
* ``plans``     the warehouse models, reports, quality jobs and runners
* ``streaming`` Structured Streaming loads of landed files
* ``jobs``      one ``(spark, tables_dir)`` entry point per job
"""

__all__ = ["jobs"]

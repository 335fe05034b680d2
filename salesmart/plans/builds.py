"""Build pipelines: write the three warehouse models and run their reports.

Each build writes through a commit log (see ``operators.commits``): tables
of one run are only visible once the run is committed, earlier builds are
never deleted, and a star or keyed rebuild "replaces" the previous one by
being the latest committed run. The snowflake model is merged instead:
existing rows and ids never change, new keys get ids above the largest
stored id, and fact lines are appended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.commits import CommitLog, new_run_id
from salesmart.operators.keys import dense_ids
from salesmart.operators.merge import insert_ignore, max_id
from salesmart.operators.picks import first_per_key
from salesmart.plans import keyed as K
from salesmart.plans import snow_reports as SR
from salesmart.plans import snowflake as SF
from salesmart.plans import star as S
from salesmart.plans import star_reports as R
from salesmart.plans.quality import (
    PLACE_COLUMNS, apply_canonical_spellings, canonicalize_locations)
from salesmart.session import ensure_checkpoint_dir

STAR_TABLES = ["dim_location", "dim_product", "dim_category", "dim_sub_category",
               "fact_transaction"]
SNOW_TABLES = ["dim_location", "dim_category", "dim_sub_category", "dim_product",
               "fact_transaction"]
KEYED_TABLES = ["dim_product", "dim_category", "dim_sub_category", "dim_region",
                "fact_transaction"]


def _counts(log: CommitLog, tables: list[str], run_id: str) -> DataFrame:
    """(table_name, row_count) of each table as written by one run."""
    out = None
    for t in tables:
        part = log.read(t, run_id).agg(F.count(F.lit(1)).cast("long").alias("row_count")) \
            .select(F.lit(t).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# Star

def build_star(spark: SparkSession, order_lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate staging, write the star dimensions and then the fact; return written row counts.

    Rows left out of the fact (a row_id with two versions, or a null key)
    go to ``star_rejects``; product ids with two names and sub-categories
    with two parents go to ``key_violations``. The few repeated row_ids are
    found once and serve all three. The fact is partitioned by ``order_year``,
    so a report on one year reads only its files.
    """
    ensure_checkpoint_dir(spark)
    log = CommitLog(spark, out_dir)
    run_id = new_run_id()
    repeated = S.repeated_row_ids(order_lines).checkpoint()
    log.append("star_rejects", S.star_rejects(order_lines, repeated), run_id)
    log.append("key_violations", S.key_violations(order_lines, repeated), run_id)
    tables = S.star_tables(order_lines, S.star_lines(order_lines, repeated))
    for name in STAR_TABLES[:-1]:
        log.append(name, tables[name], run_id)
    log.append("fact_transaction",
               tables["fact_transaction"].withColumn("order_year", F.year("order_date")),
               run_id, ("order_year",))
    log.commit(run_id, "star")
    return _counts(log, STAR_TABLES, run_id)


def fact_star_quarantined(spark: SparkSession, order_lines: DataFrame, out_dir: str) -> DataFrame:
    """The star fact, with the rows it leaves out written to ``out_dir/quarantine`` first.

    Quarantined rows carry their reason: ``conflicting_row_id`` for every
    version of a row_id seen with two different rows, ``null_key`` for a
    line without city, product id, category or sub-category.
    """
    ensure_checkpoint_dir(spark)
    repeated = S.repeated_row_ids(order_lines).checkpoint()
    S.star_rejects(order_lines, repeated).write.parquet(f"{out_dir}/quarantine")
    return S.star_lines(order_lines, repeated).select(*S.FACT_COLUMNS)


def star_model(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the latest committed star build."""
    log = CommitLog(spark, out_dir)
    run_id = log.latest_run("star")
    if run_id is None:
        raise FileNotFoundError(f"no committed star build below {out_dir}")
    return {t: log.read(t, run_id) for t in STAR_TABLES}


def star_reports(fact: DataFrame, locations: DataFrame, returns: DataFrame,
                 year: int = 2015) -> dict[str, Callable[[], DataFrame]]:
    """Every star report over one fact table, by name; ``year`` is that of the monthly revenue."""
    return {
        "gross_revenue": lambda: R.gross_revenue(fact),
        "net_revenue": lambda: R.net_revenue(fact),
        "total_profit": lambda: R.total_profit(fact),
        "orders_by_segment": lambda: R.orders_by_segment(fact),
        "top_products": lambda: R.top_products(fact),
        "monthly_revenue": lambda: R.monthly_revenue(fact, year),
        "best_margin": lambda: R.best_margin(fact),
        "return_rate_by_continent": lambda: R.return_rate_by_continent(fact, returns, locations),
        "loss_products": lambda: R.loss_products(fact),
        "discount_volume": lambda: R.discount_volume(fact),
        "return_rate_by_category": lambda: R.return_rate_by_category(fact, returns),
        "best_ship_mode": lambda: R.best_ship_mode(fact),
        "high_priority_pct": lambda: R.high_priority_pct(fact),
        "best_city": lambda: R.best_city(fact),
        "avg_profit_by_segment": lambda: R.avg_profit_by_segment(fact),
        "yearly_revenue": lambda: R.yearly_revenue(fact),
        "product_pairs": lambda: R.product_pairs(fact),
        "multi_product_pct": lambda: R.multi_product_pct(fact),
        "shipping_outliers": lambda: R.shipping_outliers(fact),
        "order_value_segments": lambda: R.order_value_segments(fact),
        "value_segment_distribution": lambda: R.value_segment_distribution(fact),
        "best_ship_mode_fmt": lambda: R.best_ship_mode_fmt(fact),
        "high_priority_pct_fmt": lambda: R.high_priority_pct_fmt(fact),
        "best_city_fmt": lambda: R.best_city_fmt(fact),
        "yearly_revenue_fmt": lambda: R.yearly_revenue_fmt(fact),
        "multi_product_pct_fmt": lambda: R.multi_product_pct_fmt(fact),
    }


def _write_reports(spark: SparkSession, reports: dict[str, Callable[[], DataFrame]],
                   out_dir: str) -> DataFrame:
    """Write each report to its own folder; a failure stops the run naming the report."""
    run_id = new_run_id()
    counts = None
    for name, make in reports.items():
        path = f"{out_dir}/reports/{run_id}/{name}"
        try:
            make().write.parquet(path)
        except Exception as exc:
            raise RuntimeError(f"report {name} failed: {exc}") from exc
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("row_count")) \
            .select(F.lit(name).alias("report_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def run_star_reports(spark: SparkSession, order_lines: DataFrame, returns: DataFrame,
                     out_dir: str) -> DataFrame:
    """Build the star model, then run every star report on the stored fact."""
    build_star(spark, order_lines, f"{out_dir}/star").collect()
    model = star_model(spark, f"{out_dir}/star")
    reports = star_reports(model["fact_transaction"], model["dim_location"], returns)
    return _write_reports(spark, reports, out_dir)


def stacked_reports(reports: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """All rows of several reports in one table.

    ``text_1`` and ``text_2`` hold a report's string columns in order,
    ``number_1`` to ``number_3`` its other columns as doubles; the rest is null.
    """
    stacked = None
    for name, make in reports.items():
        report = make()
        texts = [c for c, kind in report.dtypes if kind == "string"]
        numbers = [c for c, kind in report.dtypes if kind != "string"]
        slots = [(f"text_{i + 1}", "string", texts[i:i + 1]) for i in range(2)]
        slots += [(f"number_{i + 1}", "double", numbers[i:i + 1]) for i in range(3)]
        rows = report.select(F.lit(name).alias("report_name"), *[
            (F.col(held[0]) if held else F.lit(None)).cast(kind).alias(slot)
            for slot, kind, held in slots])
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def stored_star(spark: SparkSession, order_lines: DataFrame, models_dir: str
                ) -> dict[str, DataFrame]:
    """The star model of ``order_lines`` below ``models_dir``, built only if it is not there yet.

    The folder is named after the paths, sizes and times of the staging files,
    so changed staging gets a new model.
    """
    files = order_lines.select("_metadata.file_path", "_metadata.file_size",
                               "_metadata.file_modification_time").distinct()
    state = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")),
                      F.count(F.lit(1))).first()
    out_dir = f"{models_dir}/star-of-{state[0] or 0}-{state[1]}"
    if CommitLog(spark, out_dir).latest_run("star") is None:
        build_star(spark, order_lines, out_dir)
    return star_model(spark, out_dir)


def annual_star_reports(model: dict[str, DataFrame], returns: DataFrame, year: int = 2015,
                        names: list[str] | None = None) -> DataFrame:
    """Star reports (all, or those named) for one order year of a stored star model.

    Thresholds, means and rankings cover that year only. The year is a
    partition of the stored fact, so no other year's files are read.
    """
    fact = model["fact_transaction"].where(F.col("order_year") == year)
    reports = star_reports(fact, model["dim_location"], returns, year)
    return stacked_reports({n: reports[n] for n in names or reports})


def canonical_star_reports(spark: SparkSession, order_lines: DataFrame, returns: DataFrame,
                           out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Star reports (all, or those named) after merging the spelling variants of place names.

    Spellings are merged before rows are compared, so lines that differ only
    in the spelling of a place are repeats of each other.
    """
    merged = apply_canonical_spellings(order_lines, canonicalize_locations(order_lines),
                                       PLACE_COLUMNS)
    merged.write.parquet(f"{out_dir}/staging")
    merged = spark.read.schema(merged.schema).parquet(f"{out_dir}/staging")
    build_star(spark, merged, f"{out_dir}/star")
    model = star_model(spark, f"{out_dir}/star")
    reports = star_reports(model["fact_transaction"], model["dim_location"], returns)
    return stacked_reports({n: reports[n] for n in names or reports})


# Snowflake

def _seeded(log: CommitLog, seed: dict[str, DataFrame]) -> None:
    """Store the dimensions of an earlier load as the first run of an empty model."""
    if log.latest_run("seed") is not None or log.latest_run("merge") is not None:
        return
    run_id = new_run_id()
    log.append("dim_location", seed["wh_location"], run_id)
    log.append("dim_category", seed["wh_category"], run_id)
    log.append("dim_sub_category", seed["wh_sub_category"], run_id)
    log.append("dim_product", seed["wh_product"], run_id)
    log.commit(run_id, "seed")


def new_snowflake_rows(order_lines: DataFrame, existing: dict[str, DataFrame | None]
                       ) -> dict[str, DataFrame]:
    """Rows a staging batch adds to the snowflake model, ids continuing above the stored ones.

    Categories come before sub-categories and both before products, since
    each later table refers to the ids of the earlier ones.
    """
    loc, cat = existing["dim_location"], existing["dim_category"]
    sub, prod = existing["dim_sub_category"], existing["dim_product"]
    places = SF.snowflake_lines(order_lines).select(*SF.PLACE).distinct()
    new_loc = insert_ignore(loc, places, SF.PLACE, "location_id").select("location_id", *SF.PLACE)

    cats = order_lines.where(F.col("category").isNotNull()).select("category").distinct()
    new_cat = insert_ignore(cat, cats, ["category"], "category_id").select("category_id", "category")
    all_cat = cat.select("category_id", "category").unionByName(new_cat)

    pairs = (order_lines.where(F.col("sub_category").isNotNull() & F.col("category").isNotNull())
             .select("sub_category", "category").distinct().join(all_cat, "category"))
    new_sub = insert_ignore(sub, pairs, ["sub_category", "category_id"], "sub_category_id",
                            ["sub_category", "category"]) \
        .select("sub_category_id", "sub_category", "category_id")
    all_sub = (sub.select("sub_category_id", "sub_category", "category_id").unionByName(new_sub)
               .join(all_cat, "category_id"))

    unseen = SF.categorized_lines(order_lines).join(prod.select("product_id"), "product_id",
                                                     "left_anti")
    firsts = first_per_key(unseen, ["product_id"], SF.PRODUCT_ORDER, SF.PRODUCT_VALUES)
    new_prod = (insert_ignore(prod, firsts, ["product_id"])
                .join(all_sub, ["sub_category", "category"])
                .select("product_id", "product_name", "sub_category_id", "unit_price",
                        "unit_manufacturing_cost"))
    return {"dim_location": new_loc, "dim_category": new_cat, "dim_sub_category": new_sub,
            "dim_product": new_prod}


def snowflake_fact_rows(order_lines: DataFrame, locations: DataFrame, start: int) -> DataFrame:
    """Complete-place lines matched to their location on all four columns, numbered from start."""
    placed = SF.snowflake_lines(order_lines).join(locations.select("location_id", *SF.PLACE), SF.PLACE)
    return dense_ids(placed, SF.transaction_order(), "transaction_id", start,
                     keep=SF.FACT_COLUMNS[1:]).select(*SF.FACT_COLUMNS)


def merge_snowflake_dimensions(spark: SparkSession, order_lines: DataFrame,
                               seed: dict[str, DataFrame], out_dir: str,
                               with_fact: bool) -> tuple[CommitLog, str, dict[str, DataFrame]]:
    """Insert-ignore the batch's new dimension rows (and optionally its fact lines); commit."""
    ensure_checkpoint_dir(spark)
    log = CommitLog(spark, out_dir)
    _seeded(log, seed)
    existing = {t: log.read(t) for t in SNOW_TABLES}
    added = {t: df.checkpoint() for t, df in new_snowflake_rows(order_lines, existing).items()}
    run_id = new_run_id()
    for t in ("dim_location", "dim_category", "dim_sub_category", "dim_product"):
        log.append(t, added[t], run_id)
    if with_fact:
        locations = existing["dim_location"].unionByName(added["dim_location"])
        start = max_id(existing["fact_transaction"], "transaction_id") + 1
        log.append("fact_transaction", snowflake_fact_rows(order_lines, locations, start), run_id)
        dropped = order_lines.where(~SF._not_null(SF.PLACE))
        log.append("fact_dropped", dropped.withColumn("reason", F.lit("missing_location")), run_id)
    log.commit(run_id, "merge")
    return log, run_id, added


def build_snowflake(spark: SparkSession, order_lines: DataFrame, seed: dict[str, DataFrame],
                    out_dir: str) -> DataFrame:
    """Merge a staging batch into the snowflake model; per table: rows before and rows added."""
    log, run_id, _ = merge_snowflake_dimensions(spark, order_lines, seed, out_dir, with_fact=True)
    out = None
    for t in SNOW_TABLES:
        rows = log.read_with_runs(t)
        part = (rows.agg(F.count_if(F.col("run_id") < run_id).cast("long").alias("rows_before"),
                         F.count_if(F.col("run_id") == run_id).cast("long").alias("rows_added"))
                .select(F.lit(t).alias("table_name"), "rows_before", "rows_added"))
        out = part if out is None else out.unionByName(part)
    return out


def merge_new_products(spark: SparkSession, order_lines: DataFrame, seed: dict[str, DataFrame],
                       out_dir: str) -> DataFrame:
    """Insert-ignore staged products into the product dimension, new rows flagged is_new.

    New categories and sub-categories are merged first, so every new
    product points to a stored sub-category id.
    """
    log, run_id, _ = merge_snowflake_dimensions(spark, order_lines, seed, out_dir, with_fact=False)
    rows = log.read_with_runs("dim_product")
    return rows.select("product_id", "product_name", "sub_category_id", "unit_price",
                       "unit_manufacturing_cost", (F.col("run_id") == run_id).alias("is_new"))


def snowflake_model(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """All committed rows of the snowflake model."""
    log = CommitLog(spark, out_dir)
    return {t: log.read(t) for t in SNOW_TABLES}


def snow_reports(order_lines: DataFrame, model: dict[str, DataFrame],
                 returns: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every snowflake report, pricing lines with the merged product dimension."""
    wh = {"wh_product": model["dim_product"], "wh_sub_category": model["dim_sub_category"],
          "wh_category": model["dim_category"], "wh_location": model["dim_location"]}
    ol = order_lines
    return {
        "snow_gross_revenue": lambda: SR.snow_gross_revenue(ol, wh),
        "snow_net_revenue": lambda: SR.snow_net_revenue(ol, wh),
        "snow_total_profit": lambda: SR.snow_total_profit(ol, wh),
        "snow_orders_by_segment": lambda: SR.snow_orders_by_segment(ol),
        "snow_top_products": lambda: SR.snow_top_products(ol, wh),
        "snow_monthly_revenue": lambda: SR.snow_monthly_revenue(ol, wh, 2015),
        "snow_best_margin": lambda: SR.snow_best_margin(ol, wh),
        "snow_return_rate_by_continent": lambda: SR.snow_return_rate_by_continent(ol, returns),
        "snow_loss_products": lambda: SR.snow_loss_products(ol, wh),
        "snow_discount_volume": lambda: SR.snow_discount_volume(ol),
        "snow_return_rate_by_category": lambda: SR.snow_return_rate_by_category(ol, wh, returns),
        "snow_best_ship_mode": lambda: SR.snow_best_ship_mode(ol, wh),
        "snow_high_priority_pct": lambda: SR.snow_high_priority_pct(ol),
        "snow_avg_profit_by_segment": lambda: SR.snow_avg_profit_by_segment(ol, wh),
        "snow_yearly_revenue": lambda: SR.snow_yearly_revenue(ol, wh),
        "snow_multi_product_pct": lambda: SR.snow_multi_product_pct(ol),
        "snow_shipping_outliers": lambda: SR.snow_shipping_outliers(ol),
        "snow_order_value_segments": lambda: SR.snow_order_value_segments(ol, wh),
    }


def run_snowflake_reports(spark: SparkSession, order_lines: DataFrame, returns: DataFrame,
                          seed: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Merge staging into the snowflake model, then run every snowflake report."""
    build_snowflake(spark, order_lines, seed, f"{out_dir}/snowflake").collect()
    model = snowflake_model(spark, f"{out_dir}/snowflake")
    return _write_reports(spark, snow_reports(order_lines, model, returns), out_dir)


# Surrogate-key model

def build_keyed(spark: SparkSession, order_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the four lookups and the fact with stored profit; return written row counts."""
    log = CommitLog(spark, out_dir)
    run_id = new_run_id()
    names, regions = K.keyed_name_dims(order_lines), K.keyed_dim_region(order_lines)
    tables = {
        "dim_product": K.lookup(names, "product", "product_id", "product_name"),
        "dim_category": K.lookup(names, "category", "category_id", "category_name"),
        "dim_sub_category": K.lookup(names, "sub_category", "sub_category_id",
                                     "sub_category_name"),
        "dim_region": regions,
        "fact_transaction": K.fact_keyed(order_lines, names, regions),
    }
    for name in KEYED_TABLES:
        log.append(name, tables[name], run_id)
    log.commit(run_id, "keyed")
    return _counts(log, KEYED_TABLES, run_id)

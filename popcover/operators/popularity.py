"""Distinct-customer popularity of products in an invoice log.

A product's popularity is the number of distinct customers who bought it.
Only purchases count: rows with a positive quantity and a known customer.
A return never cancels a purchase, and buying twice counts once.  Country
and product codes compare as exact text.

Plans stay declarative.  ``count_distinct`` per product is planned by
Catalyst as a de-duplication on ``(product_id, customer_id)`` followed by a
count per product, each with a partial (map-side) aggregate, so a product
holding a large share of the rows is combined inside every task before any
shuffle.  Rankings use ordered limits (``TakeOrderedAndProject``) or
per-group row numbers that Spark trims before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL_COUNTRIES = "all"


def purchases(lines: DataFrame) -> DataFrame:
    """Rows with ``quantity > 0``; returns and zero lines are dropped."""
    return lines.filter(F.col("quantity") > 0)


def in_country(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Rows whose country equals ``country`` exactly; ``'all'`` keeps every row."""
    if country == ALL_COUNTRIES:
        return lines
    return lines.filter(F.col("country") == F.lit(country))


def purchase_rows(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Purchases with a known customer, optionally in one country."""
    return in_country(purchases(lines), country).filter(F.col("customer_id").isNotNull())


def buyer_pairs(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Each distinct ``(product_id, customer_id)`` among purchase rows."""
    return purchase_rows(lines, country).select("product_id", "customer_id").distinct()


def pair_count(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row ``pairs``: the number of distinct buyer pairs."""
    return buyer_pairs(lines, country).agg(F.count(F.lit(1)).alias("pairs"))


def product_popularity(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """``(product_id, popularity)`` for every product with a purchase row."""
    return (
        purchase_rows(lines, country)
        .groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
    )


def popularity_from_pairs(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Popularity counted from already distinct pairs, optionally per group."""
    keys = list(by or []) + ["product_id"]
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("popularity"))


def check_h(h: int) -> None:
    if h < 0:
        raise ValueError("H must be 0 (list every product) or positive")


def top_products(popularity: DataFrame, h: int) -> DataFrame:
    """The ``h`` most popular products, ties broken by product code.

    ``h == 0`` lists every product in the same order.  ``rank`` is the
    1-based position.  With ``h > 0`` the sort is a bounded top-k.
    """
    check_h(h)
    ordered = popularity.orderBy(F.desc("popularity"), F.asc("product_id"))
    if h > 0:
        top = ordered.limit(h)
    else:
        top = ordered
    w = Window.orderBy(F.desc("popularity"), F.asc("product_id"))
    if h > 0:
        # At most h rows reach this single-partition window.
        return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "popularity")
    return ranked_listing(popularity, [F.desc("popularity"), F.asc("product_id")], "rank")


def ranked_listing(df: DataFrame, order: list, position_col: str) -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order``.

    The position is computed without a single-partition window: rows are
    range-partitioned and sorted, and each partition adds the count of the
    partitions before it (see :func:`popcover.operators.indexing.with_position`).
    """
    from popcover.operators.indexing import with_position
    return with_position(df, order, position_col)


def product_listing(popularity: DataFrame) -> DataFrame:
    """Every product with its popularity, in code-point order of product code."""
    listed = ranked_listing(popularity, [F.asc("product_id")], "position")
    return listed.select("position", "product_id", "popularity")


def popularity_by_country(lines: DataFrame) -> DataFrame:
    """``(country, product_id, popularity)`` for every country value at once."""
    return (
        purchase_rows(lines)
        .groupBy("country", "product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
    )


def top_per_group(popularity: DataFrame, group_cols: list[str], h: int) -> DataFrame:
    """The ``h`` most popular products of every group, ties by product code.

    ``row_number() <= h`` over a per-group window is planned with a
    group limit on both sides of the shuffle, so each task sends at most
    ``h`` rows per group.
    """
    if h < 1:
        raise ValueError("h must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(F.desc("popularity"), F.asc("product_id"))
    return (
        popularity.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= h)
        .select(*group_cols, "rank", "product_id", "popularity")
    )


def with_week_start(lines: DataFrame, ts_col: str = "invoice_date") -> DataFrame:
    """Add ``week_start``: the Monday of the calendar week of ``ts_col``."""
    return lines.withColumn("week_start", F.date_trunc("week", F.col(ts_col)).cast("date"))


def weekly_popularity(lines: DataFrame) -> DataFrame:
    """``(week_start, product_id, popularity)`` per calendar week of invoice."""
    return (
        with_week_start(purchase_rows(lines))
        .groupBy("week_start", "product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
    )


def new_pairs_by_day(lines: DataFrame) -> DataFrame:
    """Number of buyer pairs whose first purchase falls on each day."""
    first = (
        purchase_rows(lines)
        .groupBy("product_id", "customer_id")
        .agg(F.min("invoice_date").alias("first_bought"))
    )
    return (
        first.groupBy(F.to_date("first_bought").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_pairs"))
    )


def cross_check(lines: DataFrame) -> DataFrame:
    """Per country and for ``'all'``: pairs, summed popularity and products.

    The two popularity computations must agree: distinct pairs equals the
    sum over products of distinct customers.  The ``'all'`` row is computed
    from the whole log, never as a sum over countries.
    """
    rows = purchase_rows(lines).select("country", "product_id", "customer_id")
    per_country = (
        rows.groupBy("country", "product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
        .groupBy("country")
        .agg(F.sum("popularity").alias("popularity_sum"), F.count(F.lit(1)).alias("products"))
    )
    country_pairs = rows.select("country", "product_id", "customer_id").distinct() \
        .groupBy("country").agg(F.count(F.lit(1)).alias("pairs"))
    all_pop = (
        rows.groupBy("product_id").agg(F.count_distinct("customer_id").alias("popularity"))
        .agg(F.sum("popularity").alias("popularity_sum"), F.count(F.lit(1)).alias("products"))
    )
    all_pairs = rows.select("product_id", "customer_id").distinct().agg(F.count(F.lit(1)).alias("pairs"))
    all_key = F.lit(ALL_COUNTRIES).alias("country")
    all_row = all_pairs.select(all_key, "pairs").join(
        all_pop.select(all_key, "popularity_sum", "products"), "country"
    )
    by_country = country_pairs.join(per_country, "country").select(
        "country", "pairs", "popularity_sum", "products"
    )
    return by_country.unionByName(all_row).select(
        "country",
        F.col("pairs").cast("bigint").alias("pairs"),
        F.col("popularity_sum").cast("bigint").alias("popularity_sum"),
        F.col("products").cast("bigint").alias("products"),
    )


# Relative standard deviation of the HyperLogLog++ sketches.  At 0.01 the
# sketch keeps 2^14 registers (16 KB) per group, and small groups are
# counted exactly in the sparse representation.
SKETCH_RSD = 0.01


def approx_popularity(lines: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """``(product_id, estimate)``: HyperLogLog++ estimate of distinct customers.

    Memory per product is fixed by ``rsd`` instead of growing with the
    number of customers; partial sketches merge across tasks.
    """
    return (
        purchase_rows(lines)
        .groupBy("product_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("estimate"))
    )


def approx_top_products(lines: DataFrame, h: int, rsd: float = SKETCH_RSD) -> DataFrame:
    """Top ``h`` products by estimated distinct customers."""
    if h < 1:
        raise ValueError("H must be at least 1")
    est = approx_popularity(lines, rsd)
    top = est.orderBy(F.desc("estimate"), F.asc("product_id")).limit(h)
    w = Window.orderBy(F.desc("estimate"), F.asc("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "estimate")


def approx_pair_count(lines: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """One row ``estimate``: sketch estimate of distinct buyer pairs."""
    rows = purchase_rows(lines)
    key = F.struct("product_id", "customer_id")
    return rows.agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("estimate"))

"""Approximate counts and quantiles with bounded memory per task.

Distinct counts use HyperLogLog sketches (per product such that stay small for
few customers), and quantiles the Greenwald-Khanna summaries behind ``percentile_approx``; both
are merged across tasks, so no step holds all keys of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.features import purchase_history
from cartlens.sources.tables import OrderTables

# Relative standard deviation of the distinct-count sketches: an estimate is
# within about five of these of the exact count.
DISTINCT_RSD = 0.01
# Binary logarithm of a product sketch's largest number of cells: an error of 0.8%.
PRODUCT_SKETCH_SIZE = 14


def approx_distinct_customers_per_product(tables: OrderTables) -> DataFrame:
    """Estimated distinct customers per product over known prior orders."""
    history = purchase_history(tables)
    return history.groupBy("product_id").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(PRODUCT_SKETCH_SIZE))), F.lit(1))
        .cast("bigint").alias("n_users"))


def _line_keys(tables: OrderTables) -> DataFrame:
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    return tables.prior.select(*cols).unionByName(tables.train.select(*cols))


def approx_distinct_totals(tables: OrderTables) -> DataFrame:
    """Estimated distinct orders and products over all known lines."""
    lines = _line_keys(tables)
    return lines.agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("bigint").alias("n_orders"),
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("bigint").alias("n_products"))


def approx_top_products(tables: OrderTables, k: int = 10, tracked: int = 100_000) -> DataFrame:
    """The k products on most distinct lines, with these lines' approximate number.

    Each task keeps a sketch of the ``tracked`` most frequent products at most, and the
    sketches are merged; counts are exact as long as no task meets more products.
    Repeats are dropped by whole line, which spreads a product on a large share of all
    lines over every partition.
    """
    lines = _line_keys(tables).where(F.col("product_id").isNotNull()).distinct()
    top = lines.agg(F.expr(f"approx_top_k(product_id, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("top")).select(
        F.col("top.item").alias("product_id"), F.col("top.count").alias("n_lines"))


def approx_basket_size_quantiles(tables: OrderTables,
                                 probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Quantiles of distinct products per order (rank error <= n / accuracy)."""
    lines = _line_keys(tables).select("order_id", "product_id")
    sizes = lines.groupBy("order_id").agg(F.count_distinct("product_id").alias("size"))
    q = sizes.agg(F.percentile_approx("size", list(probabilities), accuracy).alias("q"))
    cells = F.array(*[F.struct(F.lit(float(p)).alias("p"),
                               F.col("q")[i].cast("int").alias("basket_size"))
                      for i, p in enumerate(probabilities)])
    return q.select(F.explode(cells).alias("c")).select("c.*")

"""In which order customers take up products."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.features import purchase_history
from cartlens.session import ensure_checkpoint_dir, materialize
from cartlens.sources.tables import OrderTables


def purchase_sequences(tables: OrderTables, least_percent: int = 5) -> DataFrame:
    """All sequences of two or more first purchases that ``least_percent`` of customers share or more.

    A customer follows a sequence if they first bought each of its products in a later
    order than the one before it; others may lie in between.  ``confidence`` is the share
    of those who followed all but the last product that went on to it.
    """
    ensure_checkpoint_dir(tables.orders.sparkSession)
    starts = purchase_history(tables).groupBy("user_id", "product_id").agg(F.min("order_number").alias("start"))
    customers = materialize(
        starts.groupBy("user_id", "start").agg(F.collect_list("product_id").alias("items"))
        .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("start", "items"))).alias("steps"))
        .select(F.col("steps.items").alias("sequence")))
    total = customers.count()
    # The search starts a little lower, so that rounding loses no sequence on the limit.
    search = PrefixSpan(minSupport=max(0.0, least_percent / 100 - 1e-9), maxPatternLength=2**31 - 1)
    found = search.findFrequentSequentialPatterns(customers).where(
        (F.col("freq") * 100 >= least_percent * total) & F.forall("sequence", lambda items: F.size(items) == 1))
    shared = found.select(F.flatten("sequence").alias("products"), F.col("freq").alias("n_customers")).checkpoint()
    before = shared.select(F.col("products").alias("before"), F.col("n_customers").alias("n_before"))
    return (shared.where(F.size("products") > 1)
            .withColumn("before", F.slice("products", 1, F.size("products") - 1)).join(before, "before")
            .select(F.array_join(F.col("products").cast("array<string>"), " ").alias("products"), "n_customers",
                    (F.col("n_customers") / total).alias("share"),
                    (F.col("n_customers") / F.col("n_before")).alias("confidence")))


# Reference SQL: the sequences of two and three products.
SHORT_SEQUENCES_SQL = """
WITH starts AS (SELECT user_id, product_id, min(order_number) AS start
                FROM order_products_prior JOIN shop_orders USING (order_id) GROUP BY user_id, product_id),
total AS (SELECT count(DISTINCT user_id) AS n FROM starts),
single AS (SELECT product_id AS a, count(*) AS n FROM starts GROUP BY product_id),
often AS (SELECT s.* FROM starts s JOIN single ON a = product_id, total WHERE 20 * single.n >= total.n),
pairs AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
          FROM often x JOIN often y ON x.user_id = y.user_id AND x.start < y.start GROUP BY a, b),
triples AS (SELECT x.product_id AS a, y.product_id AS b, z.product_id AS c, count(*) AS n
            FROM often x JOIN often y ON x.user_id = y.user_id AND x.start < y.start
            JOIN often z ON y.user_id = z.user_id AND y.start < z.start GROUP BY a, b, c)
SELECT concat_ws(' ', a, b) AS products, pairs.n AS n_customers, pairs.n / total.n AS share,
       pairs.n / single.n AS confidence
FROM pairs JOIN single USING (a), total WHERE 20 * pairs.n >= total.n
UNION ALL
SELECT concat_ws(' ', a, b, c), triples.n, triples.n / total.n, triples.n / pairs.n
FROM triples JOIN pairs USING (a, b), total WHERE 20 * triples.n >= total.n
"""

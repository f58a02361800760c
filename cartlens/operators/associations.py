"""Products that are bought together, as association rules between them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.tables import OrderTables


def association_rules(tables: OrderTables, least_percent: int = 1) -> DataFrame:
    """All rules with one product as consequent, among sets in ``least_percent`` of baskets or more.

    A basket is the set of products of one order.  ``antecedent`` lists the ids of
    the set's other products in ascending order, separated by spaces.
    """
    baskets = (tables.prior.select("order_id", "product_id").unionByName(tables.train.select("order_id", "product_id"))
               .dropna().groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    total = baskets.count()
    # The search starts a little lower, so that rounding loses no set on the limit.
    search = FPGrowth(itemsCol="items", minSupport=max(0.0, least_percent / 100 - 1e-9))
    sets = search.fit(baskets).freqItemsets.where(F.col("freq") * 100 >= least_percent * total).select(
        F.array_sort("items").alias("items"), "freq").checkpoint()
    rules = sets.where(F.size("items") > 1).select(
        "items", F.col("freq").alias("n_baskets"), F.explode("items").alias("consequent")).withColumn(
        "others", F.array_remove("items", F.col("consequent")))
    before = sets.select(F.col("items").alias("others"), F.col("freq").alias("n_others"))
    single = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("n_baskets") / F.col("n_others")
    return rules.join(before, "others").join(single, "consequent").select(
        F.array_join(F.col("others").cast("array<string>"), " ").alias("antecedent"), "consequent", "n_baskets",
        (F.col("n_baskets") / total).alias("support"), confidence.alias("confidence"),
        (confidence * total / F.col("n_consequent")).alias("lift"))


# Reference SQL: the rules between two products, the only ones among sets of two.
PAIR_RULES_SQL = """
WITH lines AS (SELECT order_id, product_id FROM order_products_prior
               UNION SELECT order_id, product_id FROM order_products_train),
total AS (SELECT count(DISTINCT order_id) AS n FROM lines),
single AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
          FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          GROUP BY a.product_id, b.product_id)
SELECT CAST(a AS VARCHAR) AS antecedent, b AS consequent, pairs.n AS n_baskets, pairs.n / total.n AS support,
       pairs.n / x.n AS confidence, pairs.n / x.n * total.n / y.n AS lift
FROM pairs, total, single x, single y
WHERE x.product_id = a AND y.product_id = b AND 100 * pairs.n >= total.n
"""

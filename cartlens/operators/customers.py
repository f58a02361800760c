"""How many customers the catalogue reaches, how soon they return and how long they stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.features import purchase_history
from cartlens.operators.lookups import small_lookup
from cartlens.sources.tables import OrderTables

#: Catalogues up to this number of products are looked up without a shuffle of the lines.
SMALL_CATALOGUE = 2_000_000


def customer_reach_by_level(tables: OrderTables) -> DataFrame:
    """Distinct customers of every product, aisle and department and of the shop: level, id, n_customers.

    The lines are shuffled once, by customer.  Each customer then counts once for every
    product, aisle and department in their own sets, so that no product, however
    popular, is gathered anywhere.  Unknown products count for themselves and the shop.
    """
    catalogue = tables.products.select("product_id", "aisle_id", "department_id")
    lines = purchase_history(tables).select("user_id", "product_id")
    sets = lines.join(small_lookup(catalogue, SMALL_CATALOGUE), "product_id", "left").groupBy("user_id").agg(
        *(F.collect_set(f"{level}_id").alias(level) for level in ("product", "aisle", "department")))

    def reached(level: str, ids: Column) -> Column:
        return F.transform(ids, lambda i: F.struct(F.lit(level).alias("level"), i.cast("bigint").alias("id")))

    levels = F.concat(*(reached(level, F.col(level)) for level in ("product", "aisle", "department")),
                      reached("all", F.array(F.lit(0))))
    return sets.select(F.explode(levels).alias("at")).groupBy("at.level", "at.id").agg(F.count("*").alias("n_customers"))


def repurchase_survival(tables: OrderTables) -> DataFrame:
    """Kaplan-Meier curve per department of the days until a product is bought again.

    One row per department_id and days with a return: n_at_risk, n_returns and survival,
    the share not yet bought again.  A purchase that the customer has not repeated by their
    last prior order is cut off there: it counts as long as it was watched.
    """
    by_user = Window.partitionBy("user_id")
    in_order = by_user.orderBy("order_number", "order_id")
    orders = tables.orders.where("eval_set = 'prior'").select(
        "order_id", "user_id", "order_number",
        F.sum(F.coalesce("days_since_prior_order", F.lit(0.0))).over(in_order).alias("day")).withColumn(
        "last_day", F.max("day").over(by_user))
    bought = tables.prior.select("order_id", "product_id").distinct().join(orders, "order_id")
    next_day = F.lead("day").over(Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id"))
    spells = bought.withColumn("next_day", next_day).join(
        small_lookup(tables.products.select("product_id", "department_id"), SMALL_CATALOGUE), "product_id").select(
        "department_id", (F.coalesce("next_day", "last_day") - F.col("day")).alias("days"),
        F.col("next_day").isNotNull().alias("returned"))
    lengths = spells.groupBy("department_id", "days").agg(
        F.count("*").alias("n"), F.count_if("returned").alias("n_returns"))
    # One row per department and number of days from here on.
    longer = Window.partitionBy("department_id").orderBy(F.desc("days"))
    at_risk = lengths.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_returns > 0")
    shorter = Window.partitionBy("department_id").orderBy("days")
    return at_risk.select("department_id", "days", "n_at_risk", "n_returns",
                          F.product(1 - F.col("n_returns") / F.col("n_at_risk")).over(shorter).alias("survival"))


def cohort_retention(tables: OrderTables, order_times: DataFrame) -> DataFrame:
    """Share of the customers who started in a month that order in each month from then on.

    ``order_times`` has order_id and placed_at; orders without a time are ignored.  One row
    per cohort (like 2021-03) and months_since: n_customers, n_active and retention.
    """
    placed = F.col("placed_at")
    month = (F.year(placed) * 12 + F.month(placed) - 1).alias("month")
    active = tables.orders.select("order_id", "user_id").join(
        order_times.select("order_id", month), "order_id").select("user_id", "month").distinct()
    started = active.withColumn("start", F.min("month").over(Window.partitionBy("user_id")))
    # One row per cohort and month from here on.
    counts = started.groupBy("start", (F.col("month") - F.col("start")).alias("months_since")).agg(
        F.count("*").alias("n_active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("start"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1)
    return counts.withColumn("n_customers", size).select(
        cohort.alias("cohort"), "months_since", "n_customers", "n_active",
        (F.col("n_active") / F.col("n_customers")).alias("retention"))


CUSTOMER_REACH_SQL = """
WITH history AS (SELECT DISTINCT o.user_id, l.product_id FROM order_products_prior l JOIN shop_orders o USING (order_id)),
known AS (SELECT h.user_id, p.* FROM history h JOIN products p USING (product_id))
SELECT 'product' AS level, product_id AS id, count(DISTINCT user_id) AS n_customers FROM history GROUP BY product_id
UNION ALL SELECT 'aisle', aisle_id, count(DISTINCT user_id) FROM known GROUP BY aisle_id
UNION ALL SELECT 'department', department_id, count(DISTINCT user_id) FROM known GROUP BY department_id
UNION ALL SELECT 'all', 0, count(DISTINCT user_id) FROM history HAVING count(*) > 0
"""

REPURCHASE_SURVIVAL_SQL = """
WITH placed AS (
    SELECT *, sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number) AS day
    FROM shop_orders WHERE eval_set = 'prior'),
ends AS (SELECT user_id, max(day) AS last_day FROM placed GROUP BY user_id),
bought AS (SELECT DISTINCT user_id, product_id, order_number, day
           FROM order_products_prior JOIN placed USING (order_id)),
spells AS (
    SELECT department_id, r.day IS NOT NULL AS returned, coalesce(r.day, last_day) - b.day AS days
    FROM bought b JOIN products USING (product_id) JOIN ends USING (user_id)
    LEFT JOIN bought r ON r.user_id = b.user_id AND r.product_id = b.product_id AND r.order_number = (
        SELECT min(order_number) FROM bought n
        WHERE n.user_id = b.user_id AND n.product_id = b.product_id AND n.order_number > b.order_number)),
steps AS (
    SELECT s.department_id, s.days, count(*) FILTER (WHERE returned) AS n_returns,
           (SELECT count(*) FROM spells l WHERE l.department_id = s.department_id AND l.days >= s.days) AS n_at_risk
    FROM spells s GROUP BY s.department_id, s.days)
SELECT department_id, days, n_at_risk, n_returns,
       product(1 - n_returns / n_at_risk) OVER (PARTITION BY department_id ORDER BY days) AS survival
FROM steps WHERE n_returns > 0
"""

COHORT_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', placed_at) AS month
                FROM shop_orders JOIN order_times USING (order_id)),
starts AS (SELECT user_id, min(month) AS start FROM months GROUP BY user_id),
sizes AS (SELECT start, count(*) AS n_customers FROM starts GROUP BY start)
SELECT strftime(start, '%Y-%m') AS cohort, CAST(datediff('month', start, month) AS INTEGER) AS months_since,
       n_customers, count(*) AS n_active, count(*) / n_customers AS retention
FROM months JOIN starts USING (user_id) JOIN sizes USING (start)
GROUP BY start, month, n_customers
"""

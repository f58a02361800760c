"""Descriptive reports over the order tables.

Each report is the table behind one chart of an exploratory analysis: a
grouped count over the lines or orders, a share, or a top-k.  Repeated
identical line rows count once; dangling order or product ids are kept unless
a report says otherwise.  Every report is one Spark job whose shuffles carry
partial aggregates, so a product on a tenth of all lines costs one row per
task, not one task holding a tenth of the data.

The ``*_SQL`` constants state the same results for DuckDB over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import normalise_name, ratio, weekday_name
from cartlens.operators.lookups import small_lookup
from cartlens.sources.tables import OrderTables

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
CATALOG_COLUMNS = ["product_name", "aisle_id", "department_id", "department", "aisle"]


def all_order_lines(tables: OrderTables) -> DataFrame:
    """Distinct prior lines stacked on distinct train lines, nothing else dropped."""
    return tables.prior_lines().unionByName(tables.train_lines())


ALL_ORDER_LINES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM order_products_prior)
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM order_products_train)
"""


def product_catalog(tables: OrderTables) -> DataFrame:
    """Products with aisle and department names, kept when either is unknown.

    ``product_name`` and ``aisle`` are normalised (spaces to underscores, then
    lower case); ``department`` keeps its stored spelling.
    """
    aisles = small_lookup(tables.aisles, max_rows=100_000)
    departments = small_lookup(tables.departments, max_rows=100_000)
    return (tables.products
            .join(departments, "department_id", "left")
            .join(aisles, "aisle_id", "left")
            .select("product_id",
                    normalise_name("product_name").alias("product_name"),
                    "aisle_id", "department_id", "department",
                    normalise_name("aisle").alias("aisle")))


PRODUCT_CATALOG_SQL = """
SELECT p.product_id,
       lower(replace(p.product_name, ' ', '_')) AS product_name,
       p.aisle_id, p.department_id, d.department,
       lower(replace(a.aisle, ' ', '_')) AS aisle
FROM products p
LEFT JOIN departments d ON p.department_id = d.department_id
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
"""


def _enrich(lines: DataFrame, tables: OrderTables) -> DataFrame:
    # Names can be long, so Spark chooses this join by the catalogue's size in bytes.
    return (lines.join(product_catalog(tables), "product_id", "left")
            .select(*LINE_COLUMNS, *CATALOG_COLUMNS))


def enriched_lines(tables: OrderTables, scope: str = "all") -> DataFrame:
    """Order lines with catalogue columns; ``scope`` is ``all`` or ``prior``."""
    if scope == "all":
        return _enrich(all_order_lines(tables), tables)
    if scope == "prior":
        return _enrich(tables.prior_lines(), tables)
    raise ValueError("scope must be 'all' or 'prior'")


ENRICHED_LINES_ALL_SQL = f"""
SELECT l.*, c.product_name, c.aisle_id, c.department_id, c.department, c.aisle
FROM ({ALL_ORDER_LINES_SQL}) l LEFT JOIN ({PRODUCT_CATALOG_SQL}) c USING (product_id)
"""

ENRICHED_LINES_PRIOR_SQL = f"""
SELECT l.*, c.product_name, c.aisle_id, c.department_id, c.department, c.aisle
FROM (SELECT DISTINCT * FROM order_products_prior) l
LEFT JOIN ({PRODUCT_CATALOG_SQL}) c USING (product_id)
"""


def eval_set_counts(tables: OrderTables) -> DataFrame:
    """Orders and distinct customers per evaluation set."""
    return (tables.orders.groupBy("eval_set")
            .agg(F.count("*").alias("n_orders"),
                 F.count_distinct("user_id").alias("n_users")))


EVAL_SET_COUNTS_SQL = """
SELECT eval_set, count(*) AS n_orders, count(DISTINCT user_id) AS n_users
FROM shop_orders GROUP BY eval_set
"""


def distinct_totals(tables: OrderTables) -> DataFrame:
    """Distinct orders and products over all known lines.

    Repeats cannot change a distinct count, so the lines are not deduplicated
    first; each count is its own partial aggregate.
    """
    lines = tables.prior.select("order_id", "product_id").unionByName(
        tables.train.select("order_id", "product_id"))
    return lines.agg(F.count_distinct("order_id").alias("n_orders"),
                     F.count_distinct("product_id").alias("n_products"))


DISTINCT_TOTALS_SQL = f"""
SELECT count(DISTINCT order_id) AS n_orders, count(DISTINCT product_id) AS n_products
FROM ({ALL_ORDER_LINES_SQL})
"""


def basket_sizes(tables: OrderTables) -> DataFrame:
    """Histogram of basket size, the highest cart position of each order."""
    lines = tables.prior.select("order_id", "add_to_cart_order").unionByName(
        tables.train.select("order_id", "add_to_cart_order"))
    per_order = lines.groupBy("order_id").agg(
        F.max("add_to_cart_order").alias("basket_size"))
    return (per_order.where(F.col("basket_size").isNotNull())
            .groupBy("basket_size").agg(F.count("*").alias("n_orders")))


BASKET_SIZES_SQL = f"""
SELECT basket_size, count(*) AS n_orders FROM (
  SELECT order_id, max(add_to_cart_order) AS basket_size
  FROM ({ALL_ORDER_LINES_SQL}) GROUP BY order_id)
WHERE basket_size IS NOT NULL
GROUP BY basket_size
"""


def orders_per_customer(tables: OrderTables) -> DataFrame:
    """Histogram of distinct orders per customer, over every evaluation set."""
    per_user = tables.orders.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("n_orders"))
    return per_user.groupBy("n_orders").agg(F.count("*").alias("n_users"))


ORDERS_PER_CUSTOMER_SQL = """
SELECT n_orders, count(*) AS n_users FROM (
  SELECT user_id, count(DISTINCT order_id) AS n_orders FROM shop_orders GROUP BY user_id)
GROUP BY n_orders
"""


def orders_by_hour(tables: OrderTables) -> DataFrame:
    """Orders per hour of the day; hours without orders have no row."""
    return (tables.orders.where(F.col("order_hour_of_day").isNotNull())
            .groupBy("order_hour_of_day").agg(F.count("*").alias("n_orders")))


ORDERS_BY_HOUR_SQL = """
SELECT order_hour_of_day, count(*) AS n_orders FROM shop_orders
WHERE order_hour_of_day IS NOT NULL GROUP BY order_hour_of_day
"""


def orders_by_weekday(tables: OrderTables) -> DataFrame:
    """Orders per weekday with its name, 0 being Saturday."""
    return (tables.orders.where(F.col("order_dow").isNotNull())
            .groupBy("order_dow").agg(F.count("*").alias("n_orders"))
            .select("order_dow", weekday_name("order_dow").alias("day_name"), "n_orders"))


ORDERS_BY_WEEKDAY_SQL = """
SELECT order_dow,
       ['sat', 'sun', 'mon', 'tue', 'wed', 'thu', 'fri'][order_dow + 1] AS day_name,
       count(*) AS n_orders
FROM shop_orders WHERE order_dow IS NOT NULL GROUP BY order_dow
"""


def order_gaps(tables: OrderTables) -> DataFrame:
    """Histogram of days since the previous order; first orders (null) are dropped."""
    gap = F.col("days_since_prior_order")
    return (tables.orders.where(gap.isNotNull() & ~F.isnan(gap))
            .groupBy("days_since_prior_order").agg(F.count("*").alias("n_orders")))


ORDER_GAPS_SQL = """
SELECT days_since_prior_order, count(*) AS n_orders FROM shop_orders
WHERE days_since_prior_order IS NOT NULL AND NOT isnan(days_since_prior_order)
GROUP BY days_since_prior_order
"""


def reorder_rates(tables: OrderTables) -> DataFrame:
    """Share of reordered lines, for prior and train lines separately."""
    def rate(lines: DataFrame, name: str) -> DataFrame:
        return lines.agg(ratio(F.sum("reordered"), F.count("*")).alias("reorder_rate")) \
            .select(F.lit(name).alias("eval_set"), "reorder_rate")
    return rate(tables.prior_lines(), "prior").unionByName(rate(tables.train_lines(), "train"))


REORDER_RATES_SQL = """
SELECT 'prior' AS eval_set, sum(reordered) / nullif(count(*), 0) AS reorder_rate
FROM (SELECT DISTINCT * FROM order_products_prior)
UNION ALL
SELECT 'train', sum(reordered) / nullif(count(*), 0)
FROM (SELECT DISTINCT * FROM order_products_train)
"""


def reorder_frequency(tables: OrderTables) -> DataFrame:
    """Lines and share of all lines per reorder flag, largest first.

    The window runs over the handful of aggregated flag rows only.
    """
    counts = all_order_lines(tables).groupBy("reordered").agg(F.count("*").alias("n_lines"))
    total = F.sum("n_lines").over(Window.partitionBy())
    return (counts.select("reordered", "n_lines", (F.col("n_lines") / total).alias("share"))
            .orderBy(F.desc("n_lines"), "reordered"))


REORDER_FREQUENCY_SQL = f"""
SELECT reordered, count(*) AS n_lines, count(*) / sum(count(*)) OVER () AS share
FROM ({ALL_ORDER_LINES_SQL}) GROUP BY reordered ORDER BY n_lines DESC, reordered
"""


def top_products(tables: OrderTables, k: int = 10) -> DataFrame:
    """The k products on most lines, ties to the smaller id, with raw names.

    The per-product counts are partial aggregates; ``orderBy().limit()``
    becomes a per-task top-k merged on one task (k rows each).
    """
    counts = all_order_lines(tables).groupBy("product_id").agg(F.count("*").alias("n_lines"))
    top = counts.orderBy(F.desc("n_lines"), "product_id").limit(k)
    names = tables.products.select("product_id", "product_name")
    return (top.join(names, "product_id", "left")
            .select("product_id", "product_name", "n_lines")
            .orderBy(F.desc("n_lines"), "product_id"))


def top_products_sql(k: int = 10) -> str:
    return f"""
SELECT t.product_id, p.product_name, t.n_lines FROM (
  SELECT product_id, count(*) AS n_lines FROM ({ALL_ORDER_LINES_SQL})
  GROUP BY product_id ORDER BY n_lines DESC, product_id LIMIT {k}) t
LEFT JOIN products p USING (product_id)
ORDER BY t.n_lines DESC, t.product_id
"""


TOP_PRODUCTS_SQL = top_products_sql(10)


def top_product_names(tables: OrderTables, k: int = 10) -> DataFrame:
    """The top-k products' line counts summed by raw name after the cut."""
    return (top_products(tables, k).where(F.col("product_name").isNotNull())
            .groupBy("product_name").agg(F.sum("n_lines").alias("n_lines"))
            .orderBy(F.desc("n_lines"), "product_name"))


TOP_PRODUCT_NAMES_SQL = f"""
SELECT product_name, CAST(sum(n_lines) AS BIGINT) AS n_lines FROM ({TOP_PRODUCTS_SQL})
WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY n_lines DESC, product_name
"""


def aisle_sales(tables: OrderTables) -> DataFrame:
    """Distinct prior lines per normalised aisle name, largest first."""
    lines = enriched_lines(tables, "prior")
    return (lines.where(F.col("aisle").isNotNull())
            .groupBy("aisle").agg(F.count("*").alias("n_lines"))
            .orderBy(F.desc("n_lines"), "aisle"))


AISLE_SALES_SQL = f"""
SELECT aisle, count(*) AS n_lines FROM ({ENRICHED_LINES_PRIOR_SQL})
WHERE aisle IS NOT NULL GROUP BY aisle ORDER BY n_lines DESC, aisle
"""


def department_sales(tables: OrderTables) -> DataFrame:
    """Distinct prior lines per raw department name, largest first."""
    lines = enriched_lines(tables, "prior")
    return (lines.where(F.col("department").isNotNull())
            .groupBy("department").agg(F.count("*").alias("n_lines"))
            .orderBy(F.desc("n_lines"), "department"))


DEPARTMENT_SALES_SQL = f"""
SELECT department, count(*) AS n_lines FROM ({ENRICHED_LINES_PRIOR_SQL})
WHERE department IS NOT NULL GROUP BY department ORDER BY n_lines DESC, department
"""


def department_reorder_rates(tables: OrderTables) -> DataFrame:
    """Reorder rate of distinct prior lines within each raw department name."""
    lines = enriched_lines(tables, "prior")
    return (lines.where(F.col("department").isNotNull())
            .groupBy("department")
            .agg(F.count("*").alias("n_lines"),
                 F.sum("reordered").cast("bigint").alias("n_reordered"))
            .withColumn("reorder_rate", ratio("n_reordered", "n_lines")))


DEPARTMENT_REORDER_RATES_SQL = f"""
SELECT department, count(*) AS n_lines, CAST(sum(reordered) AS BIGINT) AS n_reordered,
       sum(reordered) / count(*) AS reorder_rate
FROM ({ENRICHED_LINES_PRIOR_SQL}) WHERE department IS NOT NULL GROUP BY department
"""


def shared_product_names(tables: OrderTables) -> DataFrame:
    """Normalised catalogue names held by two or more product ids.

    Each group is one normalised name; only its count, its distinct raw
    names and the sorted id list are kept.
    """
    from cartlens.functions import collect_id_list
    keyed = (tables.products.where(F.col("product_name").isNotNull())
             .select(normalise_name("product_name").alias("name_key"),
                     "product_id", "product_name"))
    return (keyed.groupBy("name_key")
            .agg(F.count_distinct("product_id").alias("n_products"),
                 collect_id_list("product_id").alias("product_ids"),
                 F.count_distinct("product_name").alias("n_raw_names"))
            .where(F.col("n_products") >= 2))


SHARED_PRODUCT_NAMES_SQL = """
SELECT lower(replace(product_name, ' ', '_')) AS name_key,
       count(DISTINCT product_id) AS n_products,
       array_to_string(list_sort(list(DISTINCT product_id)), ' ') AS product_ids,
       count(DISTINCT product_name) AS n_raw_names
FROM products WHERE product_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product_id) >= 2
"""

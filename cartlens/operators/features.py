"""The labelled user x product feature matrix.

A candidate is a (user, product) pair bought in the user's prior orders; each
candidate of a user with a target order (``train`` or ``test``) becomes one
matrix row with 18 model features and the reorder label.

Plan shape, chosen for very large inputs:

* Prior and train lines are shuffled once by ``order_id``; the same
  partitioning deduplicates them and joins them to their orders.  Jobs store the
  result (``order_lines``), so that the product statistics need no shuffle of their own.
* The joined lines are shuffled once more by ``user_id``.  Pair statistics,
  the last purchase (``max_by``, no join-back), the label (from the user's
  train lines) and the per-user line counts are then all computed inside that
  partitioning, without further exchanges of line data.  A user holds at most
  a few thousand lines, so no user is a hot key.
* Product statistics are partial aggregates (one row per task and product
  before the shuffle), so a product on a tenth of all lines is cheap; their
  small result is joined to the pairs by broadcast when its measured size
  allows (adaptive execution), else by a skew-split shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import gap_ratio, hour_distance, ratio
from cartlens.sources.tables import OrderTables

# The 18 model features, in the order models see them.
FEATURES = [
    "user_prod_ord_cnt", "user_prd_avg_cart_pos", "prod_order_counts", "prod_user_reorders",
    "prod_reorder_ratio", "user_total_orders", "user_avg_days_per_ord", "user_tot_prods",
    "user_distinct_prods", "user_avg_basket", "days_since_prior_order", "order_hour_of_day",
    "user_lst_ord_days_ratio", "user_prod_ord_rate", "user_prod_ord_since_last_ord",
    "aisle_id", "department_id", "time_diff_hr_last_ord",
]
LABEL = "reordered"
KEYS = ["user_id", "product_id", "order_id"]
CATEGORICAL = ["aisle_id", "department_id"]

MATRIX_COLUMNS = [
    "user_id", "product_id", "user_prod_ord_cnt", "user_prod_last_ord", "user_prd_avg_cart_pos",
    "last_order_id", "prod_order_counts", "prod_user_reorders", "prod_reorder_ratio",
    "user_total_orders", "user_avg_days_per_ord", "user_tot_prods", "user_distinct_prods",
    "user_avg_basket", "order_id", "eval_set", "days_since_prior_order", "order_hour_of_day",
    "user_lst_ord_days_ratio", "user_prod_ord_rate", "user_prod_ord_since_last_ord", "reordered",
    "aisle_id", "department_id", "last_order_hour_of_day", "time_diff_hr_last_ord",
]

USER_COLUMNS = ["user_id", "user_total_orders", "user_avg_days_per_ord", "user_tot_prods",
                "user_distinct_prods", "user_avg_basket"]

TARGET_COLUMNS = USER_COLUMNS + ["order_id", "eval_set", "days_since_prior_order",
                                 "order_hour_of_day", "user_lst_ord_days_ratio"]


def _orders(tables: OrderTables) -> DataFrame:
    return tables.orders.select(
        "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
        F.coalesce("days_since_prior_order", F.lit(0.0)).alias("days_since_prior_order"))


def _deduplicated_lines(tables: OrderTables) -> DataFrame:
    """Distinct prior and train lines with both ids, tagged, partitioned by order_id."""
    prior = tables.prior.withColumn("is_prior", F.lit(True))
    train = tables.train.withColumn("is_prior", F.lit(False))
    lines = prior.unionByName(train).where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return lines.repartition("order_id").distinct()


def purchase_history(tables: OrderTables) -> DataFrame:
    """Distinct prior lines of known orders with the order's attributes (null gap -> 0)."""
    prior = tables.prior.repartition("order_id").distinct()
    return prior.join(_orders(tables), "order_id", "inner").select(
        "order_id", "product_id", "add_to_cart_order", "reordered", "user_id", "eval_set",
        "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order")


def order_lines(tables: OrderTables) -> DataFrame:
    """Distinct prior and train lines with what the matrix needs of their orders, to be stored.

    Both the product counts and the pairs can be computed from it.  ``order_copy`` is null
    for lines of unknown orders.  It numbers the rows of a line whose order is listed repeatedly.
    """
    copy = F.row_number().over(Window.partitionBy("order_id").orderBy("user_id"))
    orders = tables.orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "user_id", "eval_set", "order_number", "order_hour_of_day", copy.alias("order_copy"))
    return _deduplicated_lines(tables).join(orders, "order_id", "left")


def _user_lines(tables: OrderTables, lines: DataFrame | None = None) -> DataFrame:
    """Prior lines and train-order lines of known orders, partitioned by user_id."""
    if lines is None:
        joined = _deduplicated_lines(tables).join(_orders(tables), "order_id", "inner")
    else:
        joined = lines.where(F.col("order_copy").isNotNull())
    keep = F.col("is_prior") | (F.col("eval_set") == "train")
    return joined.where(keep).repartition("user_id")


def _pair_stats(user_lines: DataFrame) -> DataFrame:
    """One row per (user, product) with prior purchases, plus the train label."""
    prior = F.col("is_prior")
    last = F.max_by(
        F.when(prior, F.struct(F.col("order_id").alias("last_order_id"),
                               F.col("order_hour_of_day").alias("last_order_hour_of_day"))),
        F.when(prior, F.struct("order_number", (-F.col("order_id")).alias("neg_order_id"))))
    stats = user_lines.groupBy("user_id", "product_id").agg(
        F.count(F.when(prior, 1)).alias("user_prod_ord_cnt"),
        F.max(F.when(prior, F.col("order_number"))).alias("user_prod_last_ord"),
        F.avg(F.when(prior, F.col("add_to_cart_order"))).alias("user_prd_avg_cart_pos"),
        last.alias("last"),
        F.max(F.when(~prior, F.col("reordered"))).alias("train_reordered"),
    )
    return stats.where(F.col("user_prod_ord_cnt") > 0).select(
        "user_id", "product_id", "user_prod_ord_cnt", "user_prod_last_ord",
        "user_prd_avg_cart_pos", "last.last_order_id", "last.last_order_hour_of_day",
        "train_reordered")


def _user_order_stats(tables: OrderTables) -> DataFrame:
    prior = F.col("eval_set") == "prior"
    return _orders(tables).groupBy("user_id").agg(
        F.count(F.when(prior, 1)).alias("user_total_orders"),
        F.avg(F.when(prior, F.col("days_since_prior_order"))).alias("user_avg_days_per_ord"))


def _user_stats(pairs: DataFrame, tables: OrderTables) -> DataFrame:
    """User features; the line counts come from the pair table (same partitioning)."""
    line_stats = pairs.groupBy("user_id").agg(
        F.sum("user_prod_ord_cnt").alias("user_tot_prods"),
        F.count("*").alias("user_distinct_prods"))
    return (line_stats.join(_user_order_stats(tables), "user_id", "inner")
            .select("user_id", "user_total_orders", "user_avg_days_per_ord",
                    "user_tot_prods", "user_distinct_prods",
                    ratio("user_tot_prods", "user_total_orders").alias("user_avg_basket")))


def _targets(tables: OrderTables) -> DataFrame:
    return (_orders(tables).where(F.col("eval_set").isin("train", "test"))
            .select("user_id", "order_id", "eval_set", "days_since_prior_order",
                    "order_hour_of_day"))


def _with_targets(users: DataFrame, tables: OrderTables) -> DataFrame:
    return (users.join(_targets(tables), "user_id", "inner")
            .withColumn("user_lst_ord_days_ratio",
                        gap_ratio("days_since_prior_order", "user_avg_days_per_ord"))
            .select(*TARGET_COLUMNS))


def product_counts(tables: OrderTables, lines: DataFrame | None = None) -> DataFrame:
    """Per-product counts over all distinct prior lines, known orders or not.

    ``known`` tells whether any of the lines belongs to a known order.  Lines and
    orders meet in partitions by order, where repeated lines are dropped too, unless
    ``lines`` holds the stored ``order_lines``.
    """
    if lines is None:
        prior = tables.prior.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        orders = tables.orders.select("order_id").distinct().withColumn("known", F.lit(True))
        distinct = prior.repartition("order_id").distinct().join(orders, "order_id", "left")
    else:
        distinct = lines.where(F.col("is_prior") & (F.coalesce("order_copy", F.lit(1)) == 1)).withColumn(
            "known", F.when(F.col("order_copy").isNotNull(), True))
    counts = (distinct.groupBy("product_id")
              .agg(F.count("*").alias("prod_order_counts"),
                   F.sum("reordered").cast("bigint").alias("prod_user_reorders"),
                   F.max("known").alias("known")))
    return counts.withColumn("prod_reorder_ratio", ratio("prod_user_reorders", "prod_order_counts"))


# Public operators -------------------------------------------------------------

def user_features(tables: OrderTables) -> DataFrame:
    """Order and basket statistics of every user with prior lines."""
    return _user_stats(_pair_stats(_user_lines(tables)), tables)


def target_order_features(tables: OrderTables) -> DataFrame:
    """User features with each target order and its gap ratio."""
    return _with_targets(user_features(tables), tables)


def product_features(tables: OrderTables) -> DataFrame:
    """Popularity and reorder ratio of every product bought in a known prior order."""
    return product_counts(tables).where("known").drop("known")


def user_product_features(tables: OrderTables) -> DataFrame:
    """Candidate pairs with purchase count, last order number and mean cart position."""
    return _pair_stats(_user_lines(tables)).select(
        "user_id", "product_id", "user_prod_ord_cnt", "user_prod_last_ord",
        "user_prd_avg_cart_pos")


def last_purchase(tables: OrderTables) -> DataFrame:
    """Latest order holding each candidate pair (ties to the smaller id) and its hour."""
    return _pair_stats(_user_lines(tables)).select(
        "user_id", "product_id", "last_order_id", "last_order_hour_of_day")


def _user_side_matrix(tables: OrderTables, lines: DataFrame | None = None, once: bool = False) -> DataFrame:
    """Pairs joined to their user's target orders; everything is keyed by user_id.

    The user's line totals are windows over the pairs, which already sit in
    user_id partitions, so the pair aggregate is computed once and no line
    data moves again.
    """
    pairs = _pair_stats(_user_lines(tables, lines))
    per_user = Window.partitionBy("user_id")
    pairs = pairs.withColumns({
        "user_tot_prods": F.sum("user_prod_ord_cnt").over(per_user),
        "user_distinct_prods": F.count("*").over(per_user),
    })
    targets = _targets(tables)
    if once:
        targets = targets.dropDuplicates(["user_id", "order_id"])
    users = _user_order_stats(tables).join(targets, "user_id", "inner")
    rows = pairs.join(users, "user_id", "inner")
    return rows.withColumns({
        "user_avg_basket": ratio("user_tot_prods", "user_total_orders"),
        "user_lst_ord_days_ratio": gap_ratio("days_since_prior_order", "user_avg_days_per_ord"),
        "user_prod_ord_rate": ratio("user_prod_ord_cnt", "user_total_orders"),
        "user_prod_ord_since_last_ord":
            (F.col("user_total_orders") - F.col("user_prod_last_ord")).cast("bigint"),
        "reordered": F.when(F.col("eval_set") == "train",
                            F.coalesce("train_reordered", F.lit(0))).otherwise(F.lit(0)),
        "time_diff_hr_last_ord": hour_distance("order_hour_of_day", "last_order_hour_of_day"),
    })


def purchase_cadence(tables: OrderTables) -> DataFrame:
    """Share of the user's orders holding the product, and orders since its last purchase."""
    return _user_side_matrix(tables).select(
        "user_id", "product_id", "order_id", "user_prod_ord_rate",
        "user_prod_ord_since_last_ord")


def reorder_labels(tables: OrderTables) -> DataFrame:
    """The candidate's reorder flag in the user's train order, else 0."""
    return _user_side_matrix(tables).select("user_id", "product_id", "reordered")


def hour_distance_features(tables: OrderTables) -> DataFrame:
    """Clock distance between the target order's hour and the last purchase's hour."""
    return _user_side_matrix(tables).select(
        "user_id", "product_id", "order_hour_of_day", "last_order_hour_of_day",
        "time_diff_hr_last_ord")


def product_side(tables: OrderTables, lines: DataFrame | None = None) -> DataFrame:
    """Product statistics with catalogue aisle and department, one row per product."""
    catalog = tables.products.select("product_id", "aisle_id", "department_id")
    return product_counts(tables, lines).where("known").drop("known").join(catalog, "product_id", "left")


def feature_matrix(tables: OrderTables, products: DataFrame | None = None,
                   lines: DataFrame | None = None, once: bool = False) -> DataFrame:
    """The 26-column labelled matrix.

    ``products`` may be a precomputed ``product_side``, and ``lines`` stored ``order_lines``.
    With ``once``, target orders that are listed repeatedly count as one.
    """
    side = products if products is not None else product_side(tables)
    return _user_side_matrix(tables, lines, once).join(side, "product_id", "inner").select(*MATRIX_COLUMNS)


def training_rows(matrix: DataFrame) -> DataFrame:
    """Labelled train rows: keys, the 18 features in order, then the label."""
    return matrix.where(F.col("eval_set") == "train").select(*KEYS, *FEATURES, LABEL)


def scoring_rows(matrix: DataFrame) -> DataFrame:
    """Unlabelled test rows: keys and the 18 features."""
    return matrix.where(F.col("eval_set") == "test").select(*KEYS, *FEATURES)


# Reference SQL (DuckDB, views named after the tables) -----------------------

FEATURE_CTES = """
WITH orders_f AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         coalesce(days_since_prior_order, 0.0) AS days_since_prior_order
  FROM shop_orders),
prior AS (SELECT DISTINCT * FROM order_products_prior),
train AS (SELECT DISTINCT * FROM order_products_train),
history AS (
  SELECT p.order_id, p.product_id, p.add_to_cart_order, p.reordered, o.user_id, o.eval_set,
         o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order
  FROM prior p JOIN orders_f o USING (order_id)),
users AS (
  SELECT h.user_id, s.user_total_orders, s.user_avg_days_per_ord, h.user_tot_prods,
         h.user_distinct_prods, h.user_tot_prods / nullif(s.user_total_orders, 0) AS user_avg_basket
  FROM (SELECT user_id, count(*) AS user_tot_prods, count(DISTINCT product_id) AS user_distinct_prods
        FROM history GROUP BY user_id) h
  JOIN (SELECT user_id, count(*) FILTER (WHERE eval_set = 'prior') AS user_total_orders,
               avg(days_since_prior_order) FILTER (WHERE eval_set = 'prior') AS user_avg_days_per_ord
        FROM orders_f GROUP BY user_id) s USING (user_id)),
targets AS (
  SELECT u.*, o.order_id, o.eval_set, o.days_since_prior_order, o.order_hour_of_day,
         CASE WHEN u.user_avg_days_per_ord <> 0 THEN o.days_since_prior_order / u.user_avg_days_per_ord
              WHEN o.days_since_prior_order > 0 THEN 5000.0 ELSE 0.0 END AS user_lst_ord_days_ratio
  FROM users u JOIN orders_f o ON o.user_id = u.user_id AND o.eval_set IN ('train', 'test')),
pairs AS (
  SELECT user_id, product_id, count(*) AS user_prod_ord_cnt, max(order_number) AS user_prod_last_ord,
         avg(add_to_cart_order) AS user_prd_avg_cart_pos
  FROM history GROUP BY user_id, product_id),
last AS (
  SELECT user_id, product_id, order_id AS last_order_id, order_hour_of_day AS last_order_hour_of_day
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id
                                     ORDER BY order_number DESC, order_id ASC) AS rn FROM history)
  WHERE rn = 1),
labels AS (
  SELECT o.user_id, t.product_id, max(t.reordered) AS train_reordered
  FROM train t JOIN orders_f o USING (order_id) WHERE o.eval_set = 'train' GROUP BY 1, 2),
prods AS (
  SELECT product_id, count(*) AS prod_order_counts, CAST(sum(reordered) AS BIGINT) AS prod_user_reorders,
         sum(reordered) / count(*) AS prod_reorder_ratio
  FROM prior GROUP BY product_id),
matrix AS (
  SELECT p.user_id, p.product_id, p.user_prod_ord_cnt, p.user_prod_last_ord, p.user_prd_avg_cart_pos,
         l.last_order_id, pr.prod_order_counts, pr.prod_user_reorders, pr.prod_reorder_ratio,
         t.user_total_orders, t.user_avg_days_per_ord, t.user_tot_prods, t.user_distinct_prods,
         t.user_avg_basket, t.order_id, t.eval_set, t.days_since_prior_order, t.order_hour_of_day,
         t.user_lst_ord_days_ratio,
         p.user_prod_ord_cnt / nullif(t.user_total_orders, 0) AS user_prod_ord_rate,
         t.user_total_orders - p.user_prod_last_ord AS user_prod_ord_since_last_ord,
         CASE WHEN t.eval_set = 'train' THEN coalesce(lb.train_reordered, 0) ELSE 0 END AS reordered,
         c.aisle_id, c.department_id, l.last_order_hour_of_day,
         CAST(least(abs(t.order_hour_of_day - l.last_order_hour_of_day),
                    24 - abs(t.order_hour_of_day - l.last_order_hour_of_day)) AS TINYINT)
           AS time_diff_hr_last_ord
  FROM pairs p
  JOIN targets t USING (user_id)
  JOIN prods pr USING (product_id)
  JOIN last l USING (user_id, product_id)
  LEFT JOIN labels lb USING (user_id, product_id)
  LEFT JOIN products c USING (product_id))
"""

PURCHASE_HISTORY_SQL = FEATURE_CTES + "SELECT * FROM history"
USER_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM users"
TARGET_ORDER_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM targets"
PRODUCT_FEATURES_SQL = FEATURE_CTES + \
    "SELECT * FROM prods WHERE product_id IN (SELECT product_id FROM history)"
USER_PRODUCT_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM pairs"
LAST_PURCHASE_SQL = FEATURE_CTES + "SELECT * FROM last"
PURCHASE_CADENCE_SQL = FEATURE_CTES + """
SELECT user_id, product_id, order_id, user_prod_ord_rate, user_prod_ord_since_last_ord FROM matrix"""
REORDER_LABELS_SQL = FEATURE_CTES + "SELECT user_id, product_id, reordered FROM matrix"
HOUR_DISTANCE_SQL = FEATURE_CTES + """
SELECT user_id, product_id, order_hour_of_day, last_order_hour_of_day, time_diff_hr_last_ord
FROM matrix"""
FEATURE_MATRIX_SQL = FEATURE_CTES + "SELECT * FROM matrix"
TRAINING_ROWS_SQL = FEATURE_CTES + \
    f"SELECT {', '.join(KEYS + FEATURES + [LABEL])} FROM matrix WHERE eval_set = 'train'"
SCORING_ROWS_SQL = FEATURE_CTES + \
    f"SELECT {', '.join(KEYS + FEATURES)} FROM matrix WHERE eval_set = 'test'"

"""A small hand-made dataset covering edge cases of features and reports.

User 1: a null first gap counts as 0; hours 23 and 1 are two apart; product 10
first appears in the target order.  User 2: a 7-day gap over a 0 average.
User 3: 0/0 gap ratio; ids 2 and 10 sort differently as text.  User 4: an
empty prior order.  User 5: no history.  User 6: no target order.  Products
share a name (1, 4), hold a doubled space (2), CSV quoting (3), are never
ordered (6) or sit in an unknown aisle (10).
"""

from __future__ import annotations

from cartlens.sources.tables import (
    AISLES_SCHEMA, DEPARTMENTS_SCHEMA, LINES_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA,
    tables_from_frames,
)

ORDERS = [
    (101, 1, "prior", 1, 0, 8, None),
    (102, 1, "prior", 2, 3, 23, 10.0),
    (103, 1, "prior", 3, 2, 14, 20.0),
    (104, 1, "train", 4, 3, 1, 15.0),
    (201, 2, "prior", 1, 1, 9, None),
    (202, 2, "prior", 2, 1, 10, 0.0),
    (203, 2, "train", 3, 1, 22, 7.0),
    (301, 3, "prior", 1, 6, 12, None),
    (302, 3, "test", 2, 6, 12, 0.0),
    (401, 4, "prior", 1, 0, 8, None),
    (402, 4, "prior", 2, 2, 9, 30.0),
    (403, 4, "test", 3, 4, 10, 30.0),
    (501, 5, "test", 1, 5, 8, None),
    (601, 6, "prior", 1, 0, 17, None),
]

PRIOR = [
    (101, 1, 1, 0), (101, 2, 2, 0), (101, 3, 3, 0), (102, 2, 1, 1), (102, 1, 2, 1),
    (103, 1, 1, 1), (103, 4, 2, 0), (201, 1, 1, 0), (201, 10, 2, 0), (202, 10, 1, 1),
    (301, 2, 1, 0), (301, 10, 2, 0), (401, 3, 1, 0), (601, 1, 1, 0), (601, 4, 5, 0),
]

TRAIN = [(104, 1, 1, 1), (104, 3, 2, 1), (104, 10, 3, 0), (203, 10, 1, 1)]

PRODUCTS = [
    (1, "Ripe Banana", 1, 1),
    (2, "Whole  Milk", 2, 2),
    (3, 'Bread, 12" Loaf', 3, 3),
    (4, "Ripe Banana", 1, 1),
    (6, "Sea Salt", 3, 3),
    (10, "Soda Water", 99, 2),
]

AISLES = [(1, "Fresh Fruit"), (2, "Milk And Cream"), (3, "Dry Goods")]

DEPARTMENTS = [(1, "Produce"), (2, "Chilled Goods"), (3, "Pantry")]

# Expected feature matrix, four decimals.
MATRIX_COLUMNS = (
    "user_id,product_id,user_prod_ord_cnt,user_prod_last_ord,user_prd_avg_cart_pos,"
    "last_order_id,prod_order_counts,prod_user_reorders,prod_reorder_ratio,user_total_orders,"
    "user_avg_days_per_ord,user_tot_prods,user_distinct_prods,user_avg_basket,order_id,"
    "eval_set,days_since_prior_order,order_hour_of_day,user_lst_ord_days_ratio,"
    "user_prod_ord_rate,user_prod_ord_since_last_ord,reordered,aisle_id,department_id,"
    "last_order_hour_of_day,time_diff_hr_last_ord").split(",")

MATRIX = [
    (1, 1, 3, 3, 1.3333, 103, 5, 2, 0.4, 3, 10, 7, 4, 2.3333, 104, "train", 15, 1, 1.5, 1, 0, 1, 1, 1, 14, 11),
    (1, 2, 2, 2, 1.5, 102, 3, 1, 0.3333, 3, 10, 7, 4, 2.3333, 104, "train", 15, 1, 1.5, 0.6667, 1, 0, 2, 2, 23, 2),
    (1, 3, 1, 1, 3, 101, 2, 0, 0, 3, 10, 7, 4, 2.3333, 104, "train", 15, 1, 1.5, 0.3333, 2, 1, 3, 3, 8, 7),
    (1, 4, 1, 3, 2, 103, 2, 0, 0, 3, 10, 7, 4, 2.3333, 104, "train", 15, 1, 1.5, 0.3333, 0, 0, 1, 1, 14, 11),
    (2, 1, 1, 1, 1, 201, 5, 2, 0.4, 2, 0, 3, 2, 1.5, 203, "train", 7, 22, 5000, 0.5, 1, 0, 1, 1, 9, 11),
    (2, 10, 2, 2, 1.5, 202, 3, 1, 0.3333, 2, 0, 3, 2, 1.5, 203, "train", 7, 22, 5000, 1, 0, 1, 99, 2, 10, 12),
    (3, 2, 1, 1, 1, 301, 3, 1, 0.3333, 1, 0, 2, 2, 2, 302, "test", 0, 12, 0, 1, 0, 0, 2, 2, 12, 0),
    (3, 10, 1, 1, 2, 301, 3, 1, 0.3333, 1, 0, 2, 2, 2, 302, "test", 0, 12, 0, 1, 0, 0, 99, 2, 12, 0),
    (4, 3, 1, 1, 1, 401, 2, 0, 0, 2, 15, 1, 1, 0.5, 403, "test", 30, 10, 2, 0.5, 1, 0, 3, 3, 8, 2),
]

# A scored table: labels with ties and scores exactly on the 0.22 threshold.
SCORES = [(1, 0.9), (0, 0.6), (1, 0.6), (1, 0.3), (0, 0.25), (1, 0.22), (0, 0.22),
          (0, 0.1), (0, 0.1), (0, 0.05)]


def golden_tables(spark, repeat_lines: bool = False):
    prior = PRIOR + (PRIOR[:3] if repeat_lines else [])
    train = TRAIN + (TRAIN[:1] if repeat_lines else [])
    return tables_from_frames(
        spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
        spark.createDataFrame(prior, LINES_SCHEMA),
        spark.createDataFrame(train, LINES_SCHEMA),
        spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
        spark.createDataFrame(AISLES, AISLES_SCHEMA),
        spark.createDataFrame(DEPARTMENTS, DEPARTMENTS_SCHEMA),
    )


def scores_frame(spark):
    return spark.createDataFrame(SCORES, "label int, score double")

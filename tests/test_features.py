"""Feature matrix: golden rows, DuckDB parity, invariants and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartlens.operators import features as FT
from cartlens.sources.tables import load_tables, tables_from_frames
from fixtures import MATRIX, MATRIX_COLUMNS, golden_tables
from helpers import assert_matches_sql, rows_of

import pandas as pd

SQL_CASES = [
    ("purchase_history", FT.purchase_history, FT.PURCHASE_HISTORY_SQL),
    ("user_features", FT.user_features, FT.USER_FEATURES_SQL),
    ("target_order_features", FT.target_order_features, FT.TARGET_ORDER_FEATURES_SQL),
    ("product_features", FT.product_features, FT.PRODUCT_FEATURES_SQL),
    ("user_product_features", FT.user_product_features, FT.USER_PRODUCT_FEATURES_SQL),
    ("last_purchase", FT.last_purchase, FT.LAST_PURCHASE_SQL),
    ("purchase_cadence", FT.purchase_cadence, FT.PURCHASE_CADENCE_SQL),
    ("reorder_labels", FT.reorder_labels, FT.REORDER_LABELS_SQL),
    ("hour_distance", FT.hour_distance_features, FT.HOUR_DISTANCE_SQL),
    ("feature_matrix", FT.feature_matrix, FT.FEATURE_MATRIX_SQL),
    ("training_rows", lambda t: FT.training_rows(FT.feature_matrix(t)), FT.TRAINING_ROWS_SQL),
    ("scoring_rows", lambda t: FT.scoring_rows(FT.feature_matrix(t)), FT.SCORING_ROWS_SQL),
]


@pytest.mark.parametrize("name,build,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_features_match_sql(spark, sf001, name, build, sql):
    assert_matches_sql(build(load_tables(spark, sf001)), sf001, sql)


def test_matrix_matches_sql_on_odd_rows(spark, odd_dir):
    assert_matches_sql(FT.feature_matrix(load_tables(spark, odd_dir)), odd_dir,
                       FT.FEATURE_MATRIX_SQL)


def test_golden_matrix(spark):
    got = FT.feature_matrix(golden_tables(spark, repeat_lines=True))
    assert got.columns == MATRIX_COLUMNS
    expected = pd.DataFrame(MATRIX, columns=MATRIX_COLUMNS)
    a = rows_of(got.toPandas(), MATRIX_COLUMNS, digits=4)
    b = rows_of(expected, MATRIX_COLUMNS, digits=4)
    assert [tuple(float(x) if isinstance(x, (int, float)) else x for x in r) for r in a] == \
        [tuple(float(x) if isinstance(x, (int, float)) else x for x in r) for r in b]


def test_matrix_types(spark):
    schema = {f.name: f.dataType.simpleString()
              for f in FT.feature_matrix(golden_tables(spark)).schema.fields}
    assert schema["user_prod_ord_cnt"] == "bigint"
    assert schema["user_prod_last_ord"] == "int"
    assert schema["user_prod_ord_since_last_ord"] == "bigint"
    assert schema["reordered"] == "int"
    assert schema["time_diff_hr_last_ord"] == "tinyint"
    assert schema["aisle_id"] == "bigint"


def test_last_purchase_ties_go_to_smaller_order_id(spark):
    base = golden_tables(spark)
    # Two prior orders of user 7 share order number 2 (made-up inconsistent data).
    orders = base.orders.unionByName(spark.createDataFrame(
        [(701, 7, "prior", 1, 0, 5, None), (703, 7, "prior", 2, 0, 6, 1.0),
         (702, 7, "prior", 2, 0, 7, 1.0), (704, 7, "train", 3, 0, 8, 1.0)],
        base.orders.schema))
    prior = base.prior.unionByName(spark.createDataFrame(
        [(701, 1, 1, 0), (703, 1, 1, 1), (702, 1, 1, 1)], base.prior.schema))
    t = tables_from_frames(orders, prior, base.train, base.products, base.aisles,
                           base.departments)
    row = FT.last_purchase(t).where("user_id = 7").first()
    assert (row.last_order_id, row.last_order_hour_of_day) == (702, 7)


def test_train_lines_change_only_the_label(spark):
    base = golden_tables(spark)
    other = tables_from_frames(base.orders, base.prior, base.train.limit(0), base.products,
                               base.aisles, base.departments)
    a = FT.feature_matrix(base).drop("reordered")
    b = FT.feature_matrix(other)
    assert b.where("reordered != 0").count() == 0
    assert a.exceptAll(b.drop("reordered")).count() == 0
    assert b.drop("reordered").exceptAll(a).count() == 0


def test_matrix_invariants(spark, sf001):
    m = FT.feature_matrix(load_tables(spark, sf001))
    assert m.groupBy("user_id", "product_id", "order_id").count().where("count > 1").count() == 0
    bad = m.where((F.col("user_prod_ord_rate") <= 0) | (F.col("user_prod_ord_rate") > 1)
                  | (F.col("user_prod_ord_since_last_ord") < 0)
                  | ~F.col("time_diff_hr_last_ord").between(0, 12))
    assert bad.count() == 0


def test_matrix_plan_has_no_python_or_cartesian(spark, sf001):
    plan = FT.feature_matrix(load_tables(spark, sf001))._jdf.queryExecution() \
        .executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan

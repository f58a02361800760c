"""Profiles, reports, exports and model jobs on the hand-made dataset, against values worked out by hand."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from cartlens import queries
from cartlens.models.mllib import fit_accuracy
from cartlens.models.shares import EqualRowsModel
from cartlens.operators.associations import PAIR_RULES_SQL, association_rules
from cartlens.operators.features import FEATURES, KEYS, LABEL
from cartlens.plans import modeling
from cartlens.plans.jobs import clean_tables
from cartlens.session import job_dir, materialize, staging
from cartlens.sources.tables import load_tables
from fixtures import golden_tables
from helpers import assert_matches_sql


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """Folder of the hand-made dataset."""
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, df in golden_tables(spark).by_name().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_first(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_audit_names_each_fault(spark, shop):
    faults = {name: n for name, (n,) in by_first(queries.reference_integrity_audit(spark, shop)).items() if n}
    assert faults == {"product_unknown_aisle": 1, "users_without_target": 1, "prior_orders_without_lines": 1}


def test_eda_reports_find_distinct_lines_once(spark, shop, monkeypatch):
    plans = []

    def report(tables):
        plans.append(tables.prior_lines().unionByName(tables.train_lines())._jdf.queryExecution().analyzed().toString())
        return tables.prior_lines()

    monkeypatch.setattr("cartlens.plans.jobs.EDA_REPORTS", [("lines", report)])
    assert queries.eda_reports(spark, shop).first()["n_rows"] == load_tables(spark, shop).prior.distinct().count()
    assert "Deduplicate" not in plans[0] and "Distinct" not in plans[0]


def test_approximate_counts_are_exact_for_few_rows(spark, shop):
    assert by_first(queries.approx_distinct_customers_per_product(spark, shop)) == {
        1: (3,), 2: (2,), 3: (2,), 4: (2,), 10: (2,)}
    assert tuple(queries.approx_distinct_totals(spark, shop).first()) == (10, 5)
    assert by_first(queries.approx_basket_size_quantiles(spark, shop)) == {
        0.25: (1,), 0.5: (2,), 0.75: (2,), 0.9: (3,), 0.99: (3,)}
    top = queries.approx_top_products(spark, shop).collect()
    assert [tuple(row) for row in top[:2]] == [(1, 6), (10, 5)]


def test_clean_tables_can_be_loaded(spark, shop):
    assert by_first(queries.load_order_tables(spark, shop))["shop_orders"] == (14, 0, 0, 14)
    assert clean_tables(spark, job_dir(spark, "load_order_tables")).orders.count() == 14


def labelled(spark, n: int = 400):
    """Rows whose label is told by the first feature alone."""
    rows = spark.range(n).withColumn("label", (F.col("id") % 3 == 0).cast("int"))
    noise = [(F.xxhash64("id", F.lit(k)) % 10).cast("double").alias(name) for k, name in enumerate(FEATURES[1:])]
    return rows.select(*(F.col("id").alias(key) for key in KEYS), F.col("label").cast("double").alias(FEATURES[0]),
                       *noise, F.col("label").alias(LABEL))


def test_own_model(spark):
    rows = labelled(spark)
    for model in (EqualRowsModel(), LogisticRegression()):
        row = modeling.evaluate_model(rows, model, FEATURES[:1], train_share=0.8, threshold=0.3).first()
        assert row["n_train"] + row["n_valid"] == 400 and 280 < row["n_train"] < 360
        assert tuple(row[2:]) == (1, 1, 1, 1, 1)


def test_model_reports_share_one_fit(spark, sf0001, monkeypatch):
    fitted, fit = [], modeling.fit
    monkeypatch.setattr(modeling, "fit", lambda name, data: fitted.append(name) or fit(name, data))
    names, tables = ["gaussian_naive_bayes", "linear_discriminant"], load_tables(spark, sf0001)
    metrics = by_first(modeling.model_comparison(tables, names))
    curves = modeling.validation_roc_curves(tables, names).toPandas()
    cells = modeling.validation_confusion(tables, names).toPandas()
    assert fitted == names and set(metrics) == set(names)
    for name in names:
        n_valid, accuracy, auc = (metrics[name][k] for k in (1, 2, 6))
        own = cells[cells["model"] == name]
        assert len(own) == 4 and own["n"].sum() == n_valid
        assert own[own["label"] == own["pred"]]["n"].sum() / n_valid == pytest.approx(accuracy)
        curve = curves[curves["model"] == name].sort_values("threshold", ascending=False)
        assert tuple(curve.iloc[0][["threshold", "fpr", "tpr"]]) == (math.inf, 0, 0)
        assert tuple(curve.iloc[-1][["fpr", "tpr"]]) == (1, 1)
        area = (curve["fpr"].diff() * (curve["tpr"] + curve["tpr"].shift()) / 2).sum()
        assert area == pytest.approx(auc) == pytest.approx(curve["auc"].iloc[0])
    assert spark.read.parquet(job_dir(spark, "model_comparison")).count() == 2


def test_recommendation_quality(spark, sf0001):
    row = modeling.recommendation_quality(load_tables(spark, sf0001), EqualRowsStub()).first()
    assert row["n_orders"] > 0 and row["mean_f1"] == pytest.approx(row["baseline_mean_f1"])


class EqualRowsStub:
    """A model that gives the purchase rate, like the baseline."""

    def fit(self, train, features):
        return self

    def score(self, rows):
        return rows.withColumn("score", F.col("user_prod_ord_rate"))


def test_association_rules(spark, shop, sf0001):
    rules = {tuple(row[:2]): tuple(row[2:]) for row in queries.product_association_rules(spark, shop).collect()}
    assert rules["1", 2] == (2, 0.2, pytest.approx(1 / 3), pytest.approx(10 / 9))
    assert rules["1 2", 3][0] == rules["1 3", 10][0] == 1 and ("2 3", 10) not in rules
    pairs = association_rules(load_tables(spark, sf0001)).where("antecedent not like '% %'")
    assert_matches_sql(pairs, sf0001, PAIR_RULES_SQL)


def test_staged_tables_are_removed(spark):
    with staging(spark):
        folder = os.path.dirname(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert os.path.isdir(folder)
    kept = os.path.dirname(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
    assert not os.path.exists(folder) and os.path.isdir(kept)

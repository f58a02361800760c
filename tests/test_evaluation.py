"""Metrics, split and recommendations: fixture values, laws and DuckDB parity."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cartlens import queries as Q
from cartlens.operators import evaluation as E
from cartlens.operators import split as SP
from cartlens.operators.features import feature_matrix, scoring_rows
from fixtures import scores_frame
from helpers import assert_matches_sql

SQL_CASES = [
    ("threshold_predictions", Q.threshold_predictions, E.THRESHOLD_PREDICTIONS_SQL),
    ("confusion_matrix", Q.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    ("classification_report", Q.classification_report, E.CLASSIFICATION_REPORT_SQL),
    ("roc_curve", Q.roc_curve, E.ROC_CURVE_SQL),
    ("roc_auc", Q.roc_auc, E.ROC_AUC_SQL),
    ("threshold_sweep", Q.threshold_sweep, E.THRESHOLD_SWEEP_SQL),
    ("holdout_split", Q.holdout_split, SP.HOLDOUT_SPLIT_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_queries_match_sql(spark, sf001, name, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


def test_fixture_confusion_and_report(spark):
    s = scores_frame(spark)
    cells = {(r.label, r.pred): r.n for r in E.confusion_matrix(s).collect()}
    assert cells == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    rep = {r.class_name: r for r in E.classification_report(s).collect()}
    assert rep["0"].precision == pytest.approx(0.8) and rep["0"].recall == pytest.approx(2 / 3)
    assert rep["0"].f1 == pytest.approx(8 / 11) and rep["0"].support == 6
    assert rep["1"].precision == pytest.approx(0.6) and rep["1"].recall == pytest.approx(0.75)
    assert rep["1"].f1 == pytest.approx(2 / 3) and rep["1"].support == 4
    assert rep["accuracy"].f1 == pytest.approx(0.7) and rep["accuracy"].precision is None
    assert rep["macro avg"].f1 == pytest.approx(0.6970, abs=1e-4)
    assert rep["weighted avg"].f1 == pytest.approx(0.7030, abs=1e-4)


EXPECTED_ROC = [(0, 0), (0, 1 / 4), (1 / 6, 1 / 2), (1 / 6, 3 / 4), (1 / 3, 3 / 4), (1 / 2, 1),
                (5 / 6, 1), (1, 1)]


@pytest.mark.parametrize("per_range", [1_000_000, 2])
def test_fixture_roc(spark, monkeypatch, per_range):
    monkeypatch.setattr(E, "SCORES_PER_RANGE", per_range)
    s = scores_frame(spark)
    pts = E.roc_curve(s).orderBy(F.desc("threshold")).collect()
    assert math.isinf(pts[0].threshold)
    assert [(p.fpr, p.tpr) for p in pts] == [pytest.approx(x) for x in EXPECTED_ROC]
    auc = E.roc_auc(s).first()
    assert auc.auc == pytest.approx(5 / 6) and (auc.n_pos, auc.n_neg) == (4, 6)


def test_auc_invariant_under_monotone_transform_and_null_with_one_class(spark):
    s = scores_frame(spark)
    moved = s.withColumn("score", F.exp(F.col("score") * 3) - 7)
    assert E.roc_auc_value(moved) == pytest.approx(5 / 6)
    assert E.roc_auc(s.where("label = 1")).first().auc is None


def test_threshold_edges_and_nulls(spark):
    s = spark.createDataFrame([(1, 0.22), (1, None), (0, float("nan")), (1, 0.2200001)],
                              "label int, score double")
    preds = [r.pred for r in E.threshold_predictions(s).collect()]
    assert preds == [0, 0, 0, 1]
    sweep = {round(r.threshold, 2): r for r in E.threshold_sweep(s).collect()}
    assert len(sweep) == 101
    assert sweep[0.22].n_pred_pos == 1 and sweep[0.22].recall == pytest.approx(1 / 3)
    ns = [sweep[i / 100].n_pred_pos for i in range(101)]
    assert ns == sorted(ns, reverse=True)


def test_sweep_agrees_with_report(spark):
    s = scores_frame(spark)
    row = [r for r in E.threshold_sweep(s).collect() if abs(r.threshold - 0.22) < 1e-12][0]
    rep = {r.class_name: r for r in E.classification_report(s).collect()}["1"]
    assert (row.precision, row.recall, row.f1) == pytest.approx((rep.precision, rep.recall, rep.f1))


def test_split_is_disjoint_complete_and_near_ninety_percent(spark, sf001):
    rows = Q.training_rows(spark, sf001)
    sides = SP.holdout_split(rows)
    counts = {r.side: r["count"] for r in sides.groupBy("side").count().collect()}
    total = rows.count()
    assert counts["train"] + counts["valid"] == total
    assert 0.87 < counts["train"] / total < 0.93
    train, valid = SP.split_rows(rows)
    assert train.join(valid, ["user_id", "product_id", "order_id"]).count() == 0

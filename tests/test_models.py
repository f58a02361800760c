"""Classifiers: learning on planted data and agreement with direct NumPy calculations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from cartlens.models.base import complete, score_table
from cartlens.models.mllib import GaussianNaiveBayesModel, LogisticRegressionModel
from cartlens.operators.evaluation import roc_auc_value

PLANTED = ["x1", "x2", "noise", "constant", "aisle_id"]


def planted(n: int, seed: int) -> pd.DataFrame:
    """Two informative features around -1 and +1, noise, a constant and a category."""
    rng = np.random.default_rng(seed)
    label = np.arange(n) % 2
    centre = np.where(label == 1, 1.0, -1.0)
    return pd.DataFrame({
        "user_id": np.arange(n, dtype=np.int64),
        "product_id": np.arange(n, dtype=np.int64) % 97,
        "order_id": np.arange(n, dtype=np.int64) + 10_000,
        "x1": centre + rng.normal(size=n),
        "x2": centre + rng.normal(size=n),
        "noise": rng.normal(size=n),
        "constant": np.full(n, 3.0),
        "aisle_id": rng.integers(1, 41, size=n).astype(np.int64),
        "reordered": label.astype(np.int32),
    })


@pytest.fixture(scope="module")
def planted_sides(spark):
    train = spark.createDataFrame(planted(1800, 1))
    valid = planted(200, 2)
    valid.loc[0, "aisle_id"] = 999  # a category never seen in fitting
    return train, spark.createDataFrame(valid)


def test_null_features_are_not_fitted_and_score_null(spark):
    df = planted(300, 3)
    df["x1"] = df["x1"].astype(object)
    df.loc[5, "x1"] = None
    rows = spark.createDataFrame(df)
    fitted = GaussianNaiveBayesModel().fit(rows, PLANTED)
    table = score_table(fitted.score(rows.where(complete(PLANTED))), rows, PLANTED)
    assert table.count() == 300
    assert [r.user_id for r in table.where("score is null").collect()] == [5]


def _design(df: pd.DataFrame, cols: list[str]) -> np.ndarray:
    return df[cols].to_numpy(dtype=float)


def test_logistic_regression_matches_penalised_newton_solution(spark):
    df = planted(500, 4)
    cols = ["x1", "x2", "noise"]
    x, y = _design(df, cols), df["reordered"].to_numpy(dtype=float)
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    penalty = np.diag([1.0] * len(cols) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (p - y) + penalty @ beta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hess, grad)
    expected = 1 / (1 + np.exp(-xa @ beta))
    fitted = LogisticRegressionModel().fit(spark.createDataFrame(df), cols)
    got = fitted.score(spark.createDataFrame(df)).orderBy("user_id").toPandas()["score"]
    np.testing.assert_allclose(got.to_numpy(), expected, rtol=1e-4, atol=1e-6)


def test_naive_bayes_matches_direct_formula(spark):
    df = planted(400, 5)
    cols = ["x1", "x2", "noise"]
    x, y = _design(df, cols), df["reordered"].to_numpy()
    eps = 1e-9 * x.var(axis=0).max()
    logp = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        ll = -0.5 * (np.log(2 * np.pi * var) + (x - mu) ** 2 / var).sum(axis=1)
        logp.append(ll + np.log(len(xc) / len(x)))
    expected = 1 / (1 + np.exp(logp[0] - logp[1]))
    fitted = GaussianNaiveBayesModel().fit(spark.createDataFrame(df), cols)
    got = fitted.score(spark.createDataFrame(df)).orderBy("user_id").toPandas()["score"]
    np.testing.assert_allclose(got.to_numpy(), expected, rtol=1e-6, atol=1e-9)

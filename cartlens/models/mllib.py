"""Classifiers built on MLlib estimators: logistic regression, Gaussian naive
Bayes and an unpruned Gini tree.  Boosted trees (``boosting``) can be imported from here too.

Each is fitted by distributed MLlib jobs over the training rows; only model
parameters reach the driver.  ``fit`` returns a ``Fitted`` whose ``score``
adds a ``score`` column (positive-class probability) to complete rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.models.base import assemble, fitted_rows, positive_probability
from cartlens.operators.features import FEATURES, LABEL
from cartlens.session import materialize, staging

__all__ = ["DecisionTreeModel", "EstimatorModel", "Fitted", "GaussianNaiveBayesModel",
           "LogisticRegressionModel", "fit_accuracy"]


@dataclass
class Fitted:
    """A fitted model that scores complete rows (no null feature)."""

    name: str
    model: Transformer
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    def score(self, rows: DataFrame) -> DataFrame:
        out = self.model.transform(assemble(rows, self.features))
        if "probability" not in out.columns:  # a regression of the label predicts its share
            return out.withColumn("score", F.col("prediction"))
        return out.withColumn("score", positive_probability("probability"))


def _label_double(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label_value", F.col(LABEL).cast("double"))


@dataclass
class LogisticRegressionModel:
    """L2 logistic regression on unscaled features, inverse strength ``c``.

    Minimises sum(log loss) + ||w||^2 / (2c) with an unpenalised intercept:
    MLlib's objective is mean(log loss) + regParam/2 ||w||^2, so
    regParam = 1 / (c n) over the n fitted rows.
    """

    c: float = 1.0
    max_iter: int = 1000
    tol: float = 1e-10
    name: str = "logistic_regression"

    def fit(self, train: DataFrame, features: list[str] = FEATURES) -> Fitted:
        rows = _label_double(assemble(fitted_rows(train, features), features))
        n = rows.count()
        lr = LogisticRegression(featuresCol="features", labelCol="label_value",
                                regParam=1.0 / (self.c * max(n, 1)), elasticNetParam=0.0,
                                standardization=False, fitIntercept=True,
                                maxIter=self.max_iter, tol=self.tol)
        return Fitted(self.name, lr.fit(rows), list(features))


@dataclass
class GaussianNaiveBayesModel:
    """Independent normal densities per class and feature, class-share priors."""

    name: str = "gaussian_naive_bayes"

    def fit(self, train: DataFrame, features: list[str] = FEATURES) -> Fitted:
        rows = _label_double(assemble(fitted_rows(train, features), features))
        nb = NaiveBayes(featuresCol="features", labelCol="label_value", modelType="gaussian")
        return Fitted(self.name, nb.fit(rows), list(features))


@dataclass
class DecisionTreeModel:
    """One Gini tree grown to the engine's largest depth, no minimum leaf size.

    It is fitted as a regression of the 0/1 label: variance then picks the same
    splits as Gini impurity, and leaves that would predict the same class but
    with different shares stay apart.
    Continuous features are split at up to ``max_bins`` candidate thresholds.
    """

    max_depth: int = 30
    max_bins: int = 256
    seed: int = 42
    name: str = "decision_tree"

    def fit(self, train: DataFrame, features: list[str] = FEATURES) -> Fitted:
        rows = _label_double(assemble(fitted_rows(train, features), features))
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="label_value",
                                     impurity="variance", maxDepth=self.max_depth,
                                     minInstancesPerNode=1, minInfoGain=0.0,
                                     maxBins=self.max_bins, maxMemoryInMB=1024,
                                     cacheNodeIds=True, checkpointInterval=10,
                                     seed=self.seed)
        return Fitted(self.name, tree.fit(rows), list(features))


@dataclass
class EstimatorModel:
    """Any MLlib classifier that gives probabilities, with the settings it comes with."""

    estimator: Estimator

    def fit(self, train: DataFrame, features: list[str] = FEATURES) -> Fitted:
        rows = _label_double(assemble(fitted_rows(train, features), features))
        columns = {self.estimator.featuresCol: "features", self.estimator.labelCol: "label_value"}
        return Fitted(type(self.estimator).__name__, self.estimator.fit(rows, columns), list(features))


def fit_accuracy(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Fit Gaussian naive Bayes on all complete rows; accuracy on those rows.

    A row is predicted 1 when its class-1 posterior exceeds 0.5.
    """
    with staging(rows.sparkSession):
        # Fitting and scoring read the rows several times.
        complete_rows = materialize(fitted_rows(rows, features).select(*features, LABEL))
        scored = GaussianNaiveBayesModel().fit(complete_rows, features).score(complete_rows)
        hit = (F.col("score") > 0.5).cast("int") == F.col(LABEL)
        accuracy = scored.agg(F.count("*").alias("n_rows"), F.avg(hit.cast("double")).alias("accuracy"))
        return rows.sparkSession.createDataFrame(accuracy.collect(), accuracy.schema)  # one row

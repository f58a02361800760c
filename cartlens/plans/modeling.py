"""Model jobs: split the labelled rows once, fit classifiers, score and compare.

The feature matrix is staged once as a table, and its training rows split by
the seeded pair hash; every classifier fits on the same training side and is
scored on the same validation side, so their metrics are comparable.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.models import MODEL_NAMES, make_model
from cartlens.models.base import complete, score_table
from cartlens.models.boosting import BoostedTreesModel
from cartlens.operators import evaluation
from cartlens.models.mllib import EstimatorModel
from cartlens.operators.features import FEATURES, KEYS, LABEL, scoring_rows, training_rows
from cartlens.operators.recommend import mean_list_f1, recommend
from cartlens.operators.split import split_rows, split_side
from cartlens.plans.jobs import staged_matrix
from cartlens.session import job_dir, materialize, replace_table, spread, staging, stored_table
from cartlens.sources.tables import OrderTables

THRESHOLD = evaluation.DEFAULT_THRESHOLD


@dataclass
class ModelData:
    """Staged inputs of the model jobs."""

    matrix: DataFrame
    train: DataFrame
    valid: DataFrame

    @property
    def scoring(self) -> DataFrame:
        return scoring_rows(self.matrix)


def model_data(tables: OrderTables, seed: int = 42, scoring: bool = True) -> ModelData:
    """The staged rows of both sides, and without ``scoring`` no others.

    The training side is most of the stored rows, so it is read from these and not stored again.
    """
    matrix = staged_matrix(tables).select(*KEYS, "eval_set", *FEATURES, LABEL)
    matrix = materialize(matrix if scoring else matrix.where(F.col("eval_set") == "train"))
    train, valid = split_rows(training_rows(matrix), seed=seed)
    if (dealt := spread(train)) is not train:
        train = materialize(dealt)
    return ModelData(matrix, train, materialize(spread(valid)))


def fit(name: str, data: ModelData):
    return make_model(name).fit(data.train)


def validation_scores(fitted, data: ModelData) -> DataFrame:
    """(keys, label, score) for every validation row; null score if a feature is null."""
    return score_table(fitted.score(data.valid.where(complete())), data.valid)


def model_scores(tables: OrderTables, name: str) -> DataFrame:
    data = model_data(tables, scoring=False)
    return validation_scores(fit(name, data), data)


def _metrics(scores: DataFrame, n_train: int, n_valid: int, threshold: float = THRESHOLD) -> DataFrame:
    report = evaluation.classification_report(scores, threshold)
    positive = report.where(F.col("class_name") == "1").select("precision", "recall", "f1")
    accuracy = report.where(F.col("class_name") == "accuracy").select(
        F.col("f1").alias("accuracy"))
    auc = evaluation.roc_auc(scores).select("auc")
    row = _one_row(accuracy, positive, auc)
    return row.select(F.lit(n_train).cast("bigint").alias("n_train"),
                      F.lit(n_valid).cast("bigint").alias("n_valid"),
                      "accuracy", "precision", "recall", "f1", "auc")


def _one_row(*frames: DataFrame) -> DataFrame:
    """Side-by-side columns of one-row frames (values are collected, one row each)."""
    spark = frames[0].sparkSession
    values = {}
    for f in frames:
        values.update(f.first().asDict())
    schema = ", ".join(f"{k} double" for k in values)
    return spark.createDataFrame([tuple(values.values())], schema)


def _fingerprint(rows: DataFrame) -> str:
    """Equal for equal sets of rows, whatever their order: their count and sum of hashes."""
    hashes = F.xxhash64(*rows.columns).cast("decimal(20,0)")
    return str(tuple(rows.agg(F.count("*"), F.sum(hashes)).first()))


def stored_scores(data: ModelData, names: list[str]) -> dict[str, DataFrame]:
    """Validation scores of each classifier, fitted only if none are stored yet.

    Scores are stored under a digest of the rows of both sides and the classifier's
    settings.  Reports on the same data thus share one fit, and other data never do.
    """
    spark = data.train.sparkSession
    sides, n_valid = _fingerprint(data.train) + _fingerprint(data.valid), data.valid.count()
    scores = {}
    for name in names:
        digest = hashlib.sha256(f"{make_model(name)!r} {sides}".encode()).hexdigest()
        path = f"{job_dir(spark, 'validation_scores')}/{name}-{digest[:16]}"
        stored = stored_table(spark, path)
        if stored is None or stored.count() != n_valid:
            stored = replace_table(validation_scores(fit(name, data), data), path)
        scores[name] = stored
    return scores


def model_comparison(tables: OrderTables, names: list[str] = MODEL_NAMES) -> DataFrame:
    """Write and return the validation metrics of each classifier fitted on the same split."""
    spark = tables.orders.sparkSession
    with staging(spark):
        data = model_data(tables, scoring=False)
        n_train, n_valid = data.train.count(), data.valid.count()
        rows = [_metrics(scores, n_train, n_valid).select(F.lit(name).alias("model"), "*")
                for name, scores in stored_scores(data, names).items()]
        return replace_table(reduce(DataFrame.unionByName, rows), job_dir(spark, "model_comparison"))


def validation_roc_curves(tables: OrderTables, names: list[str] = MODEL_NAMES) -> DataFrame:
    """Write and return the ROC points and area per classifier on the validation side."""
    spark = tables.orders.sparkSession
    with staging(spark):
        parts = [evaluation.roc_curve(scores).select(
            F.lit(name).alias("model"), "threshold", "fpr", "tpr",
            F.lit(evaluation.roc_auc_value(scores)).cast("double").alias("auc"))
            for name, scores in stored_scores(model_data(tables, scoring=False), names).items()]
        return replace_table(reduce(DataFrame.unionByName, parts), job_dir(spark, "validation_roc_curves"))


def validation_confusion(tables: OrderTables, names: list[str] = MODEL_NAMES) -> DataFrame:
    """Write and return the confusion counts per classifier at the 0.22 threshold."""
    spark = tables.orders.sparkSession
    with staging(spark):
        parts = [evaluation.confusion_matrix(scores, THRESHOLD).select(
            F.lit(name).alias("model"), "label", "pred", "n")
            for name, scores in stored_scores(model_data(tables, scoring=False), names).items()]
        return replace_table(reduce(DataFrame.unionByName, parts), job_dir(spark, "validation_confusion"))


def evaluate_model(rows: DataFrame, model, features: list[str] = FEATURES, train_share: float = 0.9,
                   threshold: float = THRESHOLD, seed: int = 42) -> DataFrame:
    """Validation metrics of a classifier of the caller's own on labelled ``rows``.

    ``model`` is an MLlib classifier that gives probabilities, or an object whose
    ``fit(train, features)`` returns one whose ``score(rows)`` adds a column
    ``score``.  A row predicts 1 if its score is above ``threshold``.
    """
    if isinstance(model, Estimator):
        model = EstimatorModel(model)
    with staging(rows.sparkSession):
        train, valid = split_rows(materialize(rows.select(*KEYS, *features, LABEL)), seed, round(1000 * train_share))
        scored = model.fit(train, features).score(valid.where(complete(features)))
        scores = materialize(score_table(scored, valid, features))
        return _metrics(scores, train.count(), valid.count(), threshold)


def feature_importance(tables: OrderTables) -> DataFrame:
    """Share of each feature in the improvement by the boosted trees' splits, largest first."""
    with staging(tables.orders.sparkSession):
        shares = fit("boosted_trees", model_data(tables, scoring=False)).importances()
    ordered = sorted(FEATURES, key=lambda name: -shares[name])  # equal shares keep their order
    return tables.orders.sparkSession.createDataFrame(
        [(name, shares[name], k) for k, name in enumerate(ordered, 1)],
        "feature string, importance double, position int")


def recommendation_quality(tables: OrderTables, model=None, seed: int = 42) -> DataFrame:
    """Mean F1 of recommended lists against what held-out customers bought.

    Customers are split whole, so the list of a validation order is complete.  One
    row: the number of orders, and the means for ``model`` (boosted trees unless
    given) and for the purchase rate as score.
    """
    with staging(tables.orders.sparkSession):
        rows = materialize(training_rows(staged_matrix(tables)))
        side = split_side(seed, product_id=F.lit(0))
        fitted = (model or BoostedTreesModel()).fit(spread(rows.where(side == "train")), FEATURES)
        valid = rows.where(side == "valid")
        scored = fitted.score(valid.where(complete())).select("order_id", "product_id", "score")
        lists = (valid.select("order_id", "product_id", F.col("user_prod_ord_rate").alias("baseline"))
                 .join(scored, ["order_id", "product_id"], "left"))
        quality = mean_list_f1(lists, tables.train_lines(), {"mean_f1": "score", "baseline_mean_f1": "baseline"},
                               THRESHOLD)
        return tables.orders.sparkSession.createDataFrame(quality.collect(), quality.schema)  # one row


def submission(tables: OrderTables, name: str) -> tuple[DataFrame, DataFrame]:
    """(per-order product lists of test orders, validation metrics) for one model.

    The model is fitted on the training side only and applied to every
    candidate of every test order.
    """
    data = model_data(tables)
    fitted = fit(name, data)
    metrics = _metrics(materialize(validation_scores(fitted, data)), data.train.count(),
                       data.valid.count()).select(F.lit(name).alias("model"), "*")
    scoring = data.scoring
    scored = fitted.score(scoring.where(complete())).select("order_id", "product_id", "score")
    unscored = scoring.where(~complete()).select(
        "order_id", "product_id", F.lit(None).cast("double").alias("score"))
    return recommend(scored.unionByName(unscored), THRESHOLD), metrics

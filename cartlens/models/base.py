"""Shared pieces of the classifiers: fitted rows, feature vectors and score tables.

Every classifier reads rows with the key columns, the 18 features and the
label.  Rows with a null feature are not fitted and get a null score; all
other rows are scored with the positive-class probability.  The output of
every classifier is ``(user_id, product_id, order_id, label, score)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.features import FEATURES, KEYS, LABEL

SCORE_COLUMNS = KEYS + ["label", "score"]


def complete(features: list[str] = FEATURES) -> Column:
    """True when no feature of the row is null (or NaN)."""
    checks = []
    for name in features:
        c = F.col(name)
        checks.append(c.isNotNull() & ~F.isnan(c.cast("double")))
    return reduce(lambda a, b: a & b, checks)


def fitted_rows(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    return rows.where(complete(features))


def assemble(rows: DataFrame, features: list[str] = FEATURES,
             output: str = "features") -> DataFrame:
    cast = rows.select(*[c for c in rows.columns if c not in features],
                       *[F.col(f).cast("double").alias(f) for f in features])
    return VectorAssembler(inputCols=features, outputCol=output).transform(cast)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(col).getItem(1)


def score_table(scored_complete: DataFrame, rows: DataFrame,
                features: list[str] = FEATURES) -> DataFrame:
    """Scores of complete rows stacked on null scores for incomplete ones."""
    scored = scored_complete.select(*KEYS, F.col(LABEL).alias("label"),
                                    F.col("score").cast("double").alias("score"))
    missing = rows.where(~complete(features)).select(
        *KEYS, F.col(LABEL).alias("label"), F.lit(None).cast("double").alias("score"))
    return scored.unionByName(missing)


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def dot(weights: list[float], features: list[str] = FEATURES) -> Column:
    """sum_j w_j * x_j as one column expression (weights are driver literals)."""
    terms = [F.lit(float(w)) * F.col(f).cast("double") for w, f in zip(weights, features)]
    return reduce(lambda a, b: a + b, terms)

"""Turn scores into probabilities by isotonic regression on labelled rows."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import is_real
from cartlens.operators.split import split_rows
from cartlens.session import materialize


def calibrated_holdout(scored: DataFrame) -> DataFrame:
    """The validation side of ``scored``, calibrated by its training side; ``scored`` is computed once for both."""
    return calibrated_scores(*split_rows(materialize(scored)))


def calibrated_scores(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``calibrated``, the share of positive labels that ``train`` shows at such scores.

    Both have label and score.  The fitted function never falls as the score rises; between
    two scores of ``train`` it runs in a straight line, and beyond them it is constant.  A
    null or NaN score gives null, and so does a ``train`` without usable rows.
    """
    # One row per score, so that the fit grows with the number of different scores only.
    points = train.where(F.col("label").isNotNull() & is_real("score")).groupBy("score").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    if points.isEmpty():
        return rows.withColumn("calibrated", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="calibrated").fit(points)
    fitted = model.transform(rows.withColumn("_given", F.col("score")).withColumn(
        "score", F.when(is_real("score"), F.col("score")).otherwise(0.0)))
    value = F.when(is_real("_given"), F.greatest(F.least("calibrated", F.lit(1.0)), F.lit(0.0)))
    return fitted.withColumn("calibrated", value).withColumn("score", F.col("_given")).drop("_given")

"""Classifier by equal rows: the share of label 1 among training rows with the same features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.features import FEATURES, LABEL


@dataclass
class FittedShares:
    shares: DataFrame
    overall: float | None
    features: list[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their share as ``score``; combinations never seen get the overall share."""
        found = rows.join(self.shares, self.features, "left")
        return found.withColumn("score", F.coalesce("share", F.lit(self.overall).cast("double"))).drop("share")


@dataclass
class EqualRowsModel:
    """Suits a few features with few values each."""

    name: str = "equal_rows"

    def fit(self, train: DataFrame, features: list[str] = FEATURES) -> FittedShares:
        share = F.avg(F.col(LABEL).cast("double")).alias("share")
        return FittedShares(train.groupBy(*features).agg(share), train.agg(share).first()[0], list(features))

"""A deterministic, seeded holdout split by a hash of the (user, product) pair.

The side of a row depends only on its keys and the seed, not on partitioning
or row order, so every model and every rerun sees the same split, and the
split is a per-row expression with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODULUS = 1_000_003
USER_FACTOR = 7_919
PRODUCT_FACTOR = 104_729
DEFAULT_SEED = 42
DEFAULT_TRAIN_PER_MILLE = 900


def split_side(seed: int = DEFAULT_SEED, train_per_mille: int = DEFAULT_TRAIN_PER_MILLE,
               product_id: Column | str = "product_id") -> Column:
    """``'train'`` or ``'valid'`` for each row, from user_id and product_id.

    With a constant ``product_id``, all rows of a customer are on one side.
    """
    m = F.lit(MODULUS).cast("bigint")
    h = F.pmod(F.pmod("user_id", m) * USER_FACTOR + F.pmod(product_id, m) * PRODUCT_FACTOR
               + F.lit(seed), m)
    bucket = F.pmod(F.pmod(h * h, m), F.lit(1000))
    return F.when(bucket < train_per_mille, F.lit("train")).otherwise(F.lit("valid"))


def holdout_split(rows: DataFrame, seed: int = DEFAULT_SEED,
                  train_per_mille: int = DEFAULT_TRAIN_PER_MILLE) -> DataFrame:
    """Keys of every row with its side."""
    return rows.select("user_id", "product_id", "order_id",
                       split_side(seed, train_per_mille).alias("side"))


def split_rows(rows: DataFrame, seed: int = DEFAULT_SEED,
               train_per_mille: int = DEFAULT_TRAIN_PER_MILLE) -> tuple[DataFrame, DataFrame]:
    """(training side, validation side) of ``rows``."""
    side = split_side(seed, train_per_mille)
    return rows.where(side == "train"), rows.where(side == "valid")


def _matrix_sql() -> str:
    from cartlens.operators.features import FEATURE_CTES
    return FEATURE_CTES


HOLDOUT_SPLIT_SQL = _matrix_sql() + """
SELECT user_id, product_id, order_id,
       CASE WHEN ((h * h) % 1000003) % 1000 < 900 THEN 'train' ELSE 'valid' END AS side
FROM (SELECT *, ((user_id % 1000003) * 7919 + (product_id % 1000003) * 104729 + 42) % 1000003 AS h
      FROM matrix WHERE eval_set = 'train')
"""

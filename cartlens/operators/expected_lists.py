"""Product lists with the highest expected F1, from the probability that each candidate is bought.

With independent probabilities, the best list of any length holds the likeliest products,
so only the length is open.  An order's candidates are gathered in one row; they are
bounded by what the customer has bought before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import id_list, is_real
from cartlens.operators.recommend import NO_PRODUCTS

#: Expected F1 values this close count as equal; the shorter list is taken.
TIE = 1e-9


def expected_f1(chances: np.ndarray) -> np.ndarray:
    """Expected F1 of the lists with the first 0, 1, 2 ... products, of the given falling ``chances``.

    A list's F1 is 2 * common / (listed + bought), or 1 if both are empty.
    """
    n = len(chances)
    # Row k: how likely it is that 0, 1, 2 ... of the first k products are bought.
    bought = np.zeros((n + 1, n + 1))
    bought[0, 0] = 1
    for k, p in enumerate(chances, 1):
        bought[k] = bought[k - 1] * (1 - p)
        bought[k, 1:] += bought[k - 1, :-1] * p
    found = np.zeros(n + 1)
    found[0] = bought[n, 0]
    # Expected 1 / (a + number bought of the products behind k), for a = 1 to 2n.
    inverse = 1 / np.arange(1, 2 * n + 1)
    for k in range(n, 0, -1):
        common = np.arange(1, k + 1)
        found[k] = (2 * common * bought[k, 1:k + 1]) @ inverse[k:2 * k]
        p = chances[k - 1]
        inverse = (1 - p) * inverse[:-1] + p * inverse[1:]
    return found


def best_length(chances: np.ndarray) -> tuple[int, float]:
    """Length and expected F1 of the best list; products that nobody buys are never on it."""
    values = expected_f1(chances[chances > 0])
    return int(np.flatnonzero(values >= values.max() - TIE)[0]), float(values.max())


def best_expected_lists(scored: DataFrame, score: str = "score") -> DataFrame:
    """The list with the highest expected F1 for each order: order_id, products and expected_f1.

    ``score`` is the probability that a candidate is bought.  Above 1 it counts as 1; null,
    NaN and negative scores count as 0.  Of equally good lists the shortest is taken, and of
    equally likely products the one with the smaller product_id.
    """
    chance = F.when(is_real(score), F.greatest(F.least(F.col(score).cast("double"), F.lit(1.0)), F.lit(0.0))).otherwise(0.0)
    candidates = (scored.groupBy("order_id", "product_id").agg(F.max(chance).alias("chance"))
                  .groupBy("order_id").agg(F.sort_array(F.collect_list(
                      F.struct((-F.col("chance")).alias("rest"), "product_id"))).alias("ranked"))
                  .select("order_id", F.col("ranked.product_id").alias("ids"),
                          F.transform("ranked.rest", lambda rest: -rest).alias("chances")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_length(np.array(chances)) for chances in batch["chances"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "order_id": batch["order_id"], "ids": batch["ids"],
                "length": pa.array([length for length, _ in best], pa.int32()),
                "expected_f1": pa.array([value for _, value in best], pa.float64())})

    chosen = candidates.mapInArrow(choose, "order_id long, ids array<long>, length int, expected_f1 double")
    return chosen.select("order_id", F.when(F.col("length") > 0, id_list(F.slice("ids", 1, F.col("length"))))
                         .otherwise(NO_PRODUCTS).alias("products"), "expected_f1")

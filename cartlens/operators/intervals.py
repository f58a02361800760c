"""Confidence intervals of classification metrics, by resampling customers.

A customer's rows are not independent, so every sample takes or leaves them together.
How often a sample takes a customer is a Poisson number with mean 1, drawn from a hash of
the customer and the sample.  No sample is ever stored: one pass over the rows in order
of their score keeps running sums for all samples at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import is_real, zero_if_undefined
from cartlens.operators.evaluation import DEFAULT_THRESHOLD
from cartlens.session import materialize, staging

#: Samples per interval, a multiple of four.
SAMPLES = 1000
#: Points, each a customer's rows with one score, that a task handles, and how many at a time.
POINTS_PER_TASK, CHUNK = 500_000, 256
METRICS = ("accuracy", "precision", "recall", "f1", "auc")

PARTS = ("sample int, score double, single boolean, positive double, negative double, area double, "
         "true_positive double, false_positive double")


def _poisson_table() -> np.ndarray:
    """The Poisson number with mean 1 that belongs to each 16-bit number."""
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16), side="right").astype(np.float64)


def sample_weights(customers: np.ndarray, samples: int) -> np.ndarray:
    """How often each sample takes each customer, a row per customer.

    ``customers`` are 64-bit hashes.  Column 0 is the data itself and takes everyone once.
    """
    steps = np.arange(1, samples // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = customers.astype(np.uint64)[:, None] + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    drawn = _POISSON[bits.view(np.uint16)]
    return np.hstack([np.ones((len(customers), 1)), drawn])


_POISSON = _poisson_table()


def _sum_parts(batches: Iterator[pa.RecordBatch], threshold: float, samples: int) -> Iterator[pa.RecordBatch]:
    """Sums of one range of scores, which arrive in falling order, nulls last.

    The first and the last score stand alone, since neighbouring ranges may share them;
    all between them are summed up, with the area that they add to the ROC curve.
    """
    def zeros(n: int) -> np.ndarray:
        return np.zeros((n, samples + 1))

    def part(score: float | None, single: bool, sums: np.ndarray, found: np.ndarray | None = None) -> pa.RecordBatch:
        found = zeros(2) if found is None else found
        columns = [pa.array(np.arange(samples + 1, dtype=np.int32)), pa.array([score] * (samples + 1), pa.float64()),
                   pa.array([single] * (samples + 1)), *map(pa.array, (*sums, *found))]
        return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in PARTS.split(", ")])

    current, run = None, zeros(3)  # the score being read
    first, top, middle = True, None, zeros(3)  # whether it is the first, and what lies behind the first
    unscored, found = zeros(3), zeros(2)
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            points = batch.slice(start, CHUNK)
            weights = sample_weights(points["customer"].to_numpy(), samples)
            labels = np.stack([points["positive"].to_numpy(), points["negative"].to_numpy()]).astype(np.float64)
            scores = points["score"].to_numpy(zero_copy_only=False)  # null becomes NaN
            found += (labels * (scores > threshold)) @ weights
            real = np.flatnonzero(~np.isnan(scores))
            unscored[:2] += (labels * np.isnan(scores)) @ weights
            if not len(real):
                continue
            starts = np.flatnonzero(np.diff(scores[real], prepend=np.nan) != 0)
            for own in np.split(real, starts[1:]):
                if scores[own[0]] != current and current is not None:
                    if first:
                        yield part(current, True, run)
                        first = False
                    else:
                        top = current if top is None else top
                        middle[2] += run[1] * (middle[0] + run[0] / 2)
                        middle[:2] += run[:2]
                    run = zeros(3)
                current = float(scores[own[0]])
                run[:2] += labels[:, own] @ weights[own]
    if top is not None:
        yield part(top, False, middle)
    if current is not None:
        yield part(current, True, run)
    yield part(None, True, unscored, found)


def sampled_metrics(scored: DataFrame, threshold: float, samples: int) -> DataFrame:
    """The metrics of each sample; those of sample 0 are the metrics of ``scored`` itself."""
    score = F.when(is_real("score"), F.col("score").cast("double"))
    points = materialize(scored.where(F.col("label").isin(0, 1)).groupBy(
        F.xxhash64("user_id").alias("customer"), score.alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("positive"), F.count_if(F.col("label") == 0).alias("negative")))
    tasks = max(scored.sparkSession.sparkContext.defaultParallelism, math.ceil(points.count() / POINTS_PER_TASK))
    order = [F.desc_nulls_last("score"), F.col("customer")]
    parts = (points.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
             .mapInArrow(lambda batches: _sum_parts(batches, threshold, samples), PARTS))
    sums = parts.groupBy("sample", "score", "single").agg(*(F.sum(name).alias(name) for name in (
        "positive", "negative", "area", "true_positive", "false_positive")))
    # Per sample at most three rows for each task from here on.
    higher = Window.partitionBy("sample").orderBy(F.desc_nulls_last("score")).rowsBetween(Window.unboundedPreceding, -1)
    inner = F.when(F.col("single"), F.col("positive") * F.col("negative") / 2).otherwise(F.col("area"))
    area = F.col("negative") * F.coalesce(F.sum("positive").over(higher), F.lit(0.0)) + inner
    known = F.col("score").isNotNull()
    totals = sums.withColumn("area", area).groupBy("sample").agg(
        F.sum("positive").alias("p"), F.sum("negative").alias("n"),
        F.sum("true_positive").alias("tp"), F.sum("false_positive").alias("fp"),
        F.sum(F.when(known, F.col("area"))).alias("area"),
        (F.sum(F.when(known, F.col("positive"))) * F.sum(F.when(known, F.col("negative")))).alias("pairs"))
    precision, recall = zero_if_undefined("tp", F.col("tp") + F.col("fp")), zero_if_undefined("tp", "p")
    return totals.where("p + n > 0").select(
        "sample", ((F.col("tp") + F.col("n") - F.col("fp")) / (F.col("p") + F.col("n"))).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        zero_if_undefined(2 * precision * recall, precision + recall).alias("f1"),
        F.when(F.col("pairs") > 0, F.col("area") / F.col("pairs")).alias("auc"))


def metric_intervals(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, samples: int = SAMPLES) -> DataFrame:
    """Each metric of ``scored`` (user_id, label, score) with its 95% interval: metric, value, low, high.

    Precision, recall and f1 are those of label 1.  Rows with other labels are ignored, and
    rows without a user_id count as one customer.  Null and NaN scores predict 0 and are left
    out of auc.  Samples without an auc are skipped for it.  Without rows everything is null.
    """
    spark = scored.sparkSession
    with staging(spark):
        metrics = sampled_metrics(scored, threshold, samples)
        rows = metrics.agg(*(F.struct(
            F.max(F.when(F.col("sample") == 0, F.col(name))).alias("value"),
            F.percentile(F.when(F.col("sample") > 0, F.col(name)), F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
            .alias(name) for name in METRICS)).first()
    table = [(name, rows[name]["value"], *(rows[name]["ends"] or (None, None))) for name in METRICS]
    return spark.createDataFrame(table, "metric string, value double, low double, high double")

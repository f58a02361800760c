"""Jobs that need their rows for several steps compute them only once."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartlens.models.calibration import calibrated_holdout
from cartlens.models.mllib import fit_accuracy
from cartlens.operators.features import feature_matrix
from cartlens.plans import modeling
from cartlens.plans.jobs import staged_matrix
from cartlens.plans.modeling import evaluate_model
from fixtures import golden_tables


def counting(spark, column: str, kind: str):
    """``column`` unchanged, and a counter of how often it was computed."""
    counter = spark.sparkContext.accumulator(0)

    def seen(value):
        counter.add(1)
        return value

    return F.udf(seen, kind).asNondeterministic()(column), counter


def test_matrix_reads_lines_once(spark):
    tables = golden_tables(spark, repeat_lines=True)
    # One order is listed twice, and one line belongs to no known order.
    again = tables.orders.where("eval_set = 'prior'").orderBy("order_id").limit(1)
    lost = tables.prior.limit(1).withColumn("order_id", F.lit(987654321).cast("long"))
    tables = replace(tables, orders=tables.orders.unionByName(again), prior=tables.prior.unionByName(lost).localCheckpoint())
    reordered, counter = counting(spark, "reordered", "int")
    got = staged_matrix(replace(tables, prior=tables.prior.withColumn("reordered", reordered))).collect()
    assert counter.value == tables.prior.count()
    assert sorted(map(str, got)) == sorted(map(str, feature_matrix(tables).collect()))


def test_model_rows_are_stored_once(spark, monkeypatch):
    monkeypatch.setattr(modeling, "spread", lambda rows: rows)  # as for tables of many files
    data = modeling.model_data(golden_tables(spark), scoring=False)
    assert data.scoring.isEmpty() and not data.train.isEmpty()
    assert set(data.train.inputFiles()) == set(data.matrix.inputFiles())

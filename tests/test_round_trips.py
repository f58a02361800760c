"""CSV round trips, the shared folder, leaf shares of the tree and the top-k report."""

from __future__ import annotations

import pytest

from cartlens import queries
from cartlens.models.mllib import DecisionTreeModel
from cartlens.operators.approximate import approx_top_products
from cartlens.operators.features import FEATURES, KEYS, LABEL
from cartlens.session import shared_dir
from cartlens.sources.csv_files import round_trip_csv


def test_csv_keeps_every_text(spark, tmp_dir):
    texts = ["", None, 'say "hi", now', " edge ", "tab\there", "two\nlines", '""', "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "n long, t string")
    back = {r["n"]: r["t"] for r in round_trip_csv(df, tmp_dir + "/csv", df.schema).collect()}
    assert back == dict(enumerate(texts))


def test_shared_folder_must_be_set():
    class Bare:
        """A session without any shared folder."""
        conf = type("Conf", (), {"get": staticmethod(lambda name, default=None: default)})
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Bare)


def test_tree_keeps_leaves_of_one_class_apart(spark):
    columns = [*KEYS, *FEATURES, LABEL]
    rows = [(k, k, k, *[float(k >= 10)] * len(FEATURES), int(k >= 10 and k % 5 < 2)) for k in range(20)]
    df = spark.createDataFrame(rows, columns)
    scores = {round(r["score"], 6) for r in DecisionTreeModel().fit(df).score(df).collect()}
    assert scores == {0.0, 0.4}


def test_top_products_beyond_fifty(spark, sf0001):
    tables = queries._tables(spark, sf0001)
    top = approx_top_products(tables, k=60).collect()
    assert len(top) == 60
    exact = {r["product_id"]: r["count"] for r in tables.prior.unionByName(tables.train).dropDuplicates(
        ["order_id", "product_id"]).groupBy("product_id").count().collect()}
    assert [r["n_lines"] for r in top] == sorted(exact.values(), reverse=True)[:60]

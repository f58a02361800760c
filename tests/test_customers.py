"""Customer reports, expected lists, calibrated scores and similar names, against SQL and direct calculations."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens import queries
from cartlens.models.calibration import calibrated_scores
from cartlens.operators import customers, expected_lists, similar_names
from cartlens.operators.approximate import approx_top_products
from cartlens.sources.csv_files import read_csv_by_header, write_csv
from cartlens.sources.tables import LINES_SCHEMA, load_tables
from fixtures import golden_tables
from helpers import assert_matches_sql


@pytest.mark.parametrize("query, sql", [
    ("customer_reach_by_level", customers.CUSTOMER_REACH_SQL), ("repurchase_survival", customers.REPURCHASE_SURVIVAL_SQL),
    ("cohort_retention", customers.COHORT_RETENTION_SQL)])
def test_customer_reports_match_sql(spark, sf0001, odd_dir, query, sql):
    for folder in (sf0001, odd_dir) if query != "repurchase_survival" else (sf0001,):
        assert_matches_sql(getattr(queries, query)(spark, folder), folder, sql)


def test_survival_of_the_small_dataset(spark):
    rows = sorted(tuple(r) for r in customers.repurchase_survival(golden_tables(spark, repeat_lines=True)).collect())
    # Customer 1 orders on days 0, 10 and 30 and buys product 1 on all of them, product 2 on the
    # first two.  Customer 2 buys product 10 twice on day 0.  Everything else is not bought again.
    want = [(1, 10.0, 2, 1, 1 / 2), (1, 20.0, 1, 1, 0.0), (2, 0.0, 6, 1, 5 / 6), (2, 10.0, 2, 1, 5 / 12)]
    assert [r[:4] for r in rows] == [w[:4] for w in want]
    assert np.allclose([r[4] for r in rows], [w[4] for w in want])


def brute_f1(chances: list[float], listed: tuple[int, ...]) -> float:
    total = 0.0
    for bought in itertools.product((0, 1), repeat=len(chances)):
        chance = math.prod(p if b else 1 - p for p, b in zip(chances, bought))
        size = len(listed) + sum(bought)
        total += chance * (2 * sum(bought[k] for k in listed) / size if size else 1.0)
    return total


def test_expected_lists_equal_trying_all_subsets(spark):
    rng = random.Random(1)
    orders = {k: [rng.choice([0.0, 1.0, 0.5, rng.random(), rng.random() / 9]) for _ in range(rng.randint(1, 8))] for k in range(25)}
    rows = [(order, 100 - k, p) for order, chances in orders.items() for k, p in enumerate(chances)]
    odd = [(50, 1, None), (50, 2, float("nan")), (50, 3, -1.0), (51, 10, 7.0), (51, 9, 1.0)]
    table = spark.createDataFrame(rows + odd, "order_id long, product_id long, score double")
    got = {r["order_id"]: r for r in expected_lists.best_expected_lists(table).collect()}
    assert tuple(got.pop(50))[1:] == ("None", 1.0) and tuple(got.pop(51))[1:] == ("9 10", 1.0)
    for order, chances in orders.items():
        subsets = [s for n in range(len(chances) + 1) for s in itertools.combinations(range(len(chances)), n)]
        values = {s: brute_f1(chances, s) for s in subsets}
        best = max(values.values())
        assert abs(got[order]["expected_f1"] - best) < 1e-9
        want = min((s for s in subsets if values[s] >= best - 1e-9),
                   key=lambda s: (len(s), sorted((-chances[k], 100 - k) for k in s)))
        assert got[order]["products"] == (" ".join(str(i) for i in sorted(100 - k for k in want)) or "None")


def test_long_lists_stay_exact():
    chances = np.sort(np.random.default_rng(2).random(400))[::-1]
    values = expected_lists.expected_f1(chances)
    draws = np.random.default_rng(3).random((4000, 400)) < chances
    for k in (1, 150, 400):
        assert abs(values[k] - (2 * draws[:, :k].sum(axis=1) / (k + draws.sum(axis=1))).mean()) < 0.01


def test_calibration_equals_pooling_by_hand(spark):
    rng = random.Random(4)
    points = [(int(rng.random() < s / 10), s / 10) for s in (rng.randrange(11) for _ in range(300))]
    train = spark.createDataFrame(points + [(None, 0.5), (1, None), (1, float("nan"))], "label int, score double")
    blocks = []  # each block: sum of labels, rows, scores
    for score in sorted({s for _, s in points}):
        labels = [label for label, s in points if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    known = {score: hits / n for hits, n, scores in blocks for score in scores}
    asked = [0.0, 0.3, 0.34, 0.55, 1.0, -2.0, 9.0]
    rows = spark.createDataFrame([(1, s) for s in [*asked, None, float("nan")]], "label int, score double")
    got = [r["calibrated"] for r in calibrated_scores(train, rows.coalesce(1)).collect()]
    assert np.allclose(got[:7], np.interp(asked, sorted(known), [known[s] for s in sorted(known)])) and got[7:] == [None, None]
    assert {r["calibrated"] for r in calibrated_scores(train.limit(0), rows).collect()} == {None}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    names = {"", "a", "ab", "é", "e", "aaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaa", "x" * 200, "x" * 199 + "y", "Ripe Banana", "ripe_banana"}
    for base in ["organic whole milk", "organic whole wheat", "ginger ale", "tea cups", "salt", "süße kirschen"]:
        for _ in range(25):
            letters = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(letters))
                letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "e", "é", " "])
            names.add("".join(letters))
    table = spark.createDataFrame([(n,) for n in [*names, None, "salt"]], "product_name string")
    keys = sorted({n.replace(" ", "_").lower() for n in names})
    want = {(a, b, distance(a, b)) for a, b in itertools.combinations(keys, 2) if abs(len(a) - len(b)) <= 2}
    assert {tuple(r) for r in similar_names.similar_names(table).collect()} == {p for p in want if p[2] <= 2}


def test_top_products_by_sketch(spark, sf001):
    tables = load_tables(spark, sf001)
    lines = tables.prior.unionByName(tables.train).distinct()
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    tenth = sorted(exact.values())[-10]
    found = {r["product_id"]: r["n_lines"] for r in approx_top_products(tables).collect()}
    assert len(found) == 10 and all(abs(n - exact[p]) <= 0.01 * exact[p] for p, n in found.items())
    assert all(exact[p] >= 0.98 * tenth for p in found)
    assert all(p in found for p, n in exact.items() if n > 1.02 * tenth)


def test_large_csv_files_are_split(spark, tmp_dir):
    lines = spark.range(60_000).select(F.col("id").alias("order_id"), F.lit(7).cast("long").alias("product_id"),
                                       F.lit(1).alias("add_to_cart_order"), F.lit(0).alias("reordered"))
    write_csv(lines.coalesce(1), f"{tmp_dir}/order_products_prior.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        table = read_csv_by_header(spark, f"{tmp_dir}/order_products_prior.csv", LINES_SCHEMA, free_text=False)
        assert table.rdd.getNumPartitions() > 3 and table.distinct().count() == 60_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

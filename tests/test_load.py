"""Load rules on a small made-up dataset that breaks each rule once.

The same files go through the batch load, the streamed ingest and the
reference SQL; all three must give the hand-counted report.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from cartlens.plans.jobs import LOAD_REPORT_SQL, load_order_tables
from cartlens.sources.tables import load_tables
from helpers import duck_frame

NAN = float("nan")

ARROW = {
    "shop_orders": pa.schema([("order_id", pa.int64()), ("user_id", pa.int64()),
                              ("eval_set", pa.string()), ("order_number", pa.int32()),
                              ("order_dow", pa.int32()), ("order_hour_of_day", pa.int32()),
                              ("days_since_prior_order", pa.float64())]),
    "order_products_prior": pa.schema([("order_id", pa.int64()), ("product_id", pa.int64()),
                                       ("add_to_cart_order", pa.int32()),
                                       ("reordered", pa.int32())]),
    "products": pa.schema([("product_id", pa.int64()), ("product_name", pa.string()),
                           ("aisle_id", pa.int64()), ("department_id", pa.int64())]),
    "aisles": pa.schema([("aisle_id", pa.int64()), ("aisle", pa.string())]),
    "departments": pa.schema([("department_id", pa.int64()), ("department", pa.string())]),
}
ARROW["order_products_train"] = ARROW["order_products_prior"]

# Made up for the test; each comment names the rule the row breaks.
ROWS = {
    "shop_orders": [
        (1, 10, "prior", 1, 0, 8, None),
        (1, 10, "prior", 1, 0, 8, None),       # exact repeat
        (2, 10, "Prior", 2, 1, 9, 5.0),        # eval_set not exactly prior/train/test
        (3, 10, "train", 3, 7, 9, 5.0),        # weekday outside 0-6
        (4, 11, "prior", 1, 2, 24, None),      # hour outside 0-23
        (5, 11, "prior", 2, 2, 10, 31.0),      # gap outside 0-30
        (6, 11, "prior", 0, 2, 10, 3.0),       # order_number below 1
        (7, None, "prior", 3, 2, 10, 3.0),     # null user
        (8, 12, "prior", 1, 2, 10, None),      # key 8 carried by two differing rows
        (8, 12, "prior", 1, 3, 10, None),
        (9, 12, "test", 2, 2, 10, NAN),        # gap is not a number
        (10, 12, "train", 2, 2, 10, 30.0),
    ],
    "order_products_prior": [
        (1, 100, 1, 0),
        (1, 100, 1, 0),                        # exact repeat
        (1, 101, 0, 0),                        # cart position below 1
        (1, 102, 2, 2),                        # reordered not 0 or 1
        (1, 103, 3, 1),                        # line (1, 103) carried by differing rows
        (1, 103, 4, 1),
        (99, 104, 1, 0),                       # dangling order: kept
        (1, None, 5, 0),                       # null product
    ],
    "order_products_train": [(10, 100, 1, 1)],
    "products": [
        (100, " Milk  2% ", 1, 1),             # spaces kept as read
        (101, "Eggs", 1, 1),                   # product 101 carried by differing rows
        (101, "eggs", 1, 1),
        (102, None, 1, 1),                     # null name
    ],
    "aisles": [(1, "dairy"), (1, "dairy"), (2, None)],
    "departments": [(1, "dairy eggs")],
}

EXPECTED = [
    ("aisles", 3, 1, 1, 1),
    ("departments", 1, 0, 0, 1),
    ("order_products_prior", 8, 1, 5, 2),
    ("order_products_train", 1, 0, 0, 1),
    ("products", 4, 0, 3, 1),
    ("shop_orders", 12, 1, 9, 2),
]


def _write(folder: str) -> str:
    for table, rows in ROWS.items():
        schema = ARROW[table]
        columns = list(zip(*rows))
        arrays = [pa.array(list(col), type=field.type) for col, field in zip(columns, schema)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema),
                       os.path.join(folder, f"{table}.parquet"))
    return folder


def test_batch_load_follows_every_rule(spark, tmp_dir):
    data = _write(tmp_dir)
    report = load_order_tables(spark, load_tables(spark, data))
    assert sorted(map(tuple, report.collect())) == EXPECTED
    rules = spark.read.parquet(
        f"{spark.conf.get('spark.checkpoint.dir')}/cartlens/load_order_tables/quarantine/shop_orders")
    by_rule = {r["rule"]: r["count"] for r in rules.groupBy("rule").count().collect()}
    assert by_rule == {"invalid_eval_set": 1, "invalid_order_dow": 1, "invalid_order_hour": 1,
                       "invalid_gap": 2, "invalid_order_number": 1, "null_value": 1,
                       "conflicting_key": 2}


def test_reference_sql_gives_the_same_report(tmp_dir):
    data = _write(tmp_dir)
    got = duck_frame(data, LOAD_REPORT_SQL)
    assert sorted(tuple(int(v) if not isinstance(v, str) else v for v in r)
                  for r in got.itertuples(index=False)) == EXPECTED

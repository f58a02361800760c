"""Recommended lists of all test orders, kept current from the order and line streams alone.

Lines meet their orders whichever arrives first.  Each batch adds its purchases to stored
numbers per customer and product, and only the lists of customers that it touches are
made anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions import ratio
from cartlens.operators.evaluation import DEFAULT_THRESHOLD
from cartlens.operators.recommend import recommend
from cartlens.streaming.history import MatchedLines
from cartlens.streaming.sinks import BATCH_COLUMN, UpsertLog, drain, start
from cartlens.streaming.sources import stream_tables

LISTS = T.StructType().add("order_id", "long").add("products", "string")
PURCHASES = T.StructType().add("user_id", "long").add("product_id", "long").add("n", "long")


def next_baskets(spark: SparkSession, orders_location: str, prior_location: str, out: str,
                 files_per_batch: int | None = None, interval: str | None = None,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Lists (order_id, products) of the test orders whose customers have bought anything yet.

    A product is listed if the customer bought it in more than ``threshold`` of their prior
    orders.  Repeated rows count once.  Run it again on the same ``out`` to resume.
    """
    stored = MatchedLines(f"{out}/arrived")
    bought = UpsertLog(f"{out}/purchases", ["user_id", "product_id"], PURCHASES, {"n": "sum"})
    log = UpsertLog(out, ["order_id"], LISTS)

    def update(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        purchases = stored.add(rows, batch_id).where("product_id is not null")
        bought.write_batch(purchases.groupBy("user_id", "product_id").agg(F.count("*").alias("n")), batch_id)
        orders = stored.orders.upto(spark, batch_id, with_batch=True)
        touched = orders.where(F.col(BATCH_COLUMN) == batch_id).select("user_id").unionByName(
            purchases.select("user_id")).distinct()
        n_prior = orders.groupBy("user_id").agg(F.count_if(F.col("eval_set") == "prior").alias("n_prior"))
        tests = orders.where("eval_set = 'test'").select("user_id", "order_id").join(
            touched, "user_id", "left_semi").join(n_prior, "user_id")
        scored = bought.current(spark).join(tests, "user_id").select(
            "order_id", "product_id", ratio("n", "n_prior").alias("score"))
        log.write_batch(recommend(scored, threshold), batch_id)

    locations = {"shop_orders": orders_location, "order_products_prior": prior_location}
    query = start(stream_tables(spark, locations, files_per_batch).writeStream.foreachBatch(update),
                  f"{out}/checkpoint", interval)
    if interval is None:
        drain(query)
    return log.current(spark)

"""Recommendations emitted as test orders arrive on the order stream.

The boosted-tree model is fitted once on the training side of the seeded
holdout split and stored; a restarted job loads it instead of refitting, so
every order is scored by the same model.  The candidates of all test orders
are staged once as a table; each micro-batch of newly arrived test orders
picks its candidates by a join on ``order_id``, scores them and appends one
row per order.  Stateful deduplication by ``order_id`` makes a re-delivered
order produce nothing, and each batch writes its own folder, so a replayed
batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.models.base import complete
from cartlens.models.boosting import load_boosted, save_boosted
from cartlens.operators.recommend import recommend
from cartlens.plans.modeling import THRESHOLD, ModelData, fit, model_data
from cartlens.sources.tables import OrderTables
from cartlens.streaming.sinks import drain, start
from cartlens.streaming.sources import stream_table, use_rocksdb_state

EMITTED_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()),
                               T.StructField("products", T.StringType())])


def fitted_model(data: ModelData, path: str):
    """Load the stored model at ``path``, or fit it on the training side and store it."""
    try:
        return load_boosted(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    fitted = fit("boosted_trees", data)
    save_boosted(fitted, path)
    return load_boosted(path)


def score_orders(fitted, candidates: DataFrame, arrived: DataFrame) -> DataFrame:
    """Product lists of the arrived orders that have candidates."""
    rows = candidates.join(arrived.select("order_id"), "order_id", "left_semi")
    scored = fitted.score(rows.where(complete())).select("order_id", "product_id", "score")
    unscored = rows.where(~complete()).select(
        "order_id", "product_id", F.lit(None).cast("double").alias("score"))
    return recommend(scored.unionByName(unscored), THRESHOLD)


def streaming_recommendations(spark: SparkSession, tables: OrderTables, orders_location: str,
                              out: str, files_per_batch: int | None = None,
                              interval: str | None = None, seed: int = 42) -> DataFrame:
    """Append each arriving test order's recommendation below ``out``/emitted."""
    use_rocksdb_state(spark)
    data = model_data(tables, seed)
    fitted = fitted_model(data, f"{out}/model")
    candidates = data.scoring
    emitted = f"{out}/emitted"

    def emit(arrived: DataFrame, batch_id: int) -> None:
        score_orders(fitted, candidates, arrived) \
            .write.mode("overwrite").parquet(f"{emitted}/batch_id={batch_id}")

    orders = stream_table(spark, orders_location, "shop_orders", files_per_batch)
    tests = orders.where(F.col("eval_set") == "test").dropDuplicates(["order_id"])
    query = start(tests.writeStream.foreachBatch(emit), f"{out}/checkpoint", interval)
    if interval is None:
        drain(query)
    try:
        return spark.read.parquet(emitted).select("order_id", "products")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], EMITTED_SCHEMA)

"""What a stream has brought so far, kept as Parquet tables with a part per batch.

Streams that have to know every earlier row read it from here instead of the state
store.  A stored table holds a row in a few bytes, and the first batch, which mostly is
the largest, has no history to look into.  A batch replayed after a failure only looks
at the batches before it and writes its own part again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.sources.tables import SCHEMAS
from cartlens.streaming.sinks import BATCH_COLUMN


def without_known(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose ``keys`` are not in ``known``; null equals null."""
    known = known.select(*(F.col(key).alias(f"known_{key}") for key in keys))
    same = reduce(lambda a, b: a & b, (F.col(key).eqNullSafe(F.col(f"known_{key}")) for key in keys))
    return rows.join(known, same, "left_anti")


class SeenRows:
    """Rows of a stream, of which each is stored by the first batch that brings its ``keys``."""

    def __init__(self, folder: str, schema: T.StructType, keys: list[str] | None = None):
        self.folder = folder
        self.schema = schema
        self.keys = keys or schema.names

    def upto(self, spark: SparkSession, batch_id: int | None = None, with_batch: bool = False) -> DataFrame:
        """The rows stored by all batches, or by those up to ``batch_id``."""
        stored = spark.read.schema(T.StructType([*self.schema, T.StructField(BATCH_COLUMN, T.LongType())])).parquet(
            self.folder)
        if batch_id is not None:
            stored = stored.where(F.col(BATCH_COLUMN) <= batch_id)
        return stored if with_batch else stored.drop(BATCH_COLUMN)

    def store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the part of ``batch_id`` and return what is stored."""
        path = f"{self.folder}/{BATCH_COLUMN}={batch_id}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(self.schema).parquet(path)

    def new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The distinct ``rows`` that no batch before ``batch_id`` has brought."""
        rows = rows.dropDuplicates(self.keys)
        return without_known(rows, self.upto(rows.sparkSession, batch_id - 1), self.keys) if batch_id else rows

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the new ones of ``rows`` and return them."""
        return self.store(self.new(rows, batch_id), batch_id)


class MatchedLines:
    """Distinct prior lines with the attributes of their orders, whichever arrives first."""

    def __init__(self, folder: str):
        orders, lines = SCHEMAS["shop_orders"], SCHEMAS["order_products_prior"]
        self.orders = SeenRows(f"{folder}/orders", orders, ["order_id"])
        rest = [field for field in orders if field.name != "order_id"]
        schema = T.StructType([*lines, *rest, T.StructField("matched", T.BooleanType())])
        #: Every line as it was when it came, and those again that had to wait for their order.
        self.lines = SeenRows(f"{folder}/lines", schema, lines.names)
        self.late = SeenRows(f"{folder}/late", schema, lines.names)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Take the arrived ``rows`` (see ``stream_tables``); returns the lines that they complete."""
        lines, orders = (rows.where(F.col(table).isNotNull()).select(f"{table}.*")
                         for table in ("order_products_prior", "shop_orders"))
        spark, found = rows.sparkSession, F.lit(True).alias("matched")
        arrived = self.orders.add(orders, batch_id).select("*", found)
        # Repeated lines meet in the partitions of their order, which the join uses too.
        new = self.lines.new(lines.repartition("order_id"), batch_id)
        new = self.lines.store(new.join(self.orders.upto(spark, batch_id).select("*", found), "order_id", "left"), batch_id)
        waiting = self.lines.upto(spark, batch_id - 1).where("matched is null").select(*self.lines.keys)
        return new.where("matched").unionByName(self.late.store(waiting.join(arrived, "order_id"), batch_id))

    def matched(self, spark: SparkSession) -> DataFrame:
        """All lines whose order has arrived."""
        return self.lines.upto(spark).where("matched").unionByName(self.late.upto(spark))

    def waiting(self, spark: SparkSession) -> DataFrame:
        """All lines whose order has not arrived."""
        lines = self.lines.upto(spark).where("matched is null").select(*self.lines.keys)
        return without_known(lines, self.late.upto(spark), self.lines.keys)

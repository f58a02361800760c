"""The six grocery order tables: declared schemas and loaders.

A dataset is a folder holding one file (or folder of part files) per table:
``shop_orders``, ``order_products_prior``, ``order_products_train``,
``products``, ``aisles`` and ``departments``.  Each is Parquet or CSV with a header
line, whose columns are matched by name (see ``csv_files``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartlens.sources.csv_files import read_csv_by_header

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

AISLES_SCHEMA = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
])

DEPARTMENTS_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

# Table name -> declared schema, in the order reports list them.
SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": ORDERS_SCHEMA,
    "order_products_prior": LINES_SCHEMA,
    "order_products_train": LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "aisles": AISLES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
}

#: Tables whose texts may hold line breaks; all of them are small.
FREE_TEXT = ("products", "aisles", "departments")

# Other spellings under which the same tables are commonly published.
ALIASES: dict[str, tuple[str, ...]] = {
    "shop_orders": ("orders",),
    "order_products_prior": ("order_products__prior",),
    "order_products_train": ("order_products__train",),
}

# Key columns of each table; rows equal on the key describe the same entity.
KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_products_prior": ("order_id", "product_id"),
    "order_products_train": ("order_id", "product_id"),
    "products": ("product_id",),
    "aisles": ("aisle_id",),
    "departments": ("department_id",),
}


@dataclass(frozen=True)
class OrderTables:
    """The six tables as lazy DataFrames; nothing is scanned until an action."""

    orders: DataFrame
    prior: DataFrame
    train: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame
    #: Stored distinct prior and train lines, for jobs that need them many times.
    distinct_lines: tuple[DataFrame, DataFrame] | None = None

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "shop_orders": self.orders,
            "order_products_prior": self.prior,
            "order_products_train": self.train,
            "products": self.products,
            "aisles": self.aisles,
            "departments": self.departments,
        }

    def prior_lines(self) -> DataFrame:
        """Distinct prior lines: an identical repeated row counts once."""
        return self.distinct_lines[0] if self.distinct_lines else self.prior.distinct()

    def train_lines(self) -> DataFrame:
        """Distinct train lines: an identical repeated row counts once."""
        return self.distinct_lines[1] if self.distinct_lines else self.train.distinct()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table with its declared schema, from the first of its names that exists.

    A table is a Parquet file or folder ``name.parquet`` or ``name``, or CSV under
    ``name.csv``.  Spark itself looks for the files, so the folder may be in any
    store that it can read.
    """
    schema = SCHEMAS[table]
    for name in (table, *ALIASES.get(table, ())):
        path = f"{data_dir.rstrip('/')}/{name}"
        for read in (lambda: spark.read.schema(schema).parquet(f"{path}.parquet"),
                     lambda: read_csv_by_header(spark, f"{path}.csv", schema, table in FREE_TEXT),
                     lambda: spark.read.schema(schema).parquet(path)):
            try:
                return read()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
    raise FileNotFoundError(f"{data_dir} has no table {table}")


def load_tables(spark: SparkSession, data_dir: str) -> OrderTables:
    """Lazily load the six tables of a dataset folder."""
    return OrderTables(*(read_table(spark, data_dir, table) for table in SCHEMAS))


def tables_from_frames(orders: DataFrame, prior: DataFrame, train: DataFrame,
                       products: DataFrame, aisles: DataFrame,
                       departments: DataFrame) -> OrderTables:
    """Wrap already-built DataFrames (for example a later batch) as a dataset."""
    return OrderTables(orders, prior, train, products, aisles, departments)

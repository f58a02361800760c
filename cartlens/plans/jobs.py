"""Batch jobs that write tables: clean load, exploratory reports, feature table.

Each job writes below its own folder in the shared directory (see
``cartlens.session.job_dir``); a rerun replaces that folder's tables.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.operators import features, profiling, reports
from cartlens.session import broadcast_if_small, job_dir, materialize, replace_table, staging
from cartlens.sources.tables import KEYS, SCHEMAS, OrderTables, load_tables

LOAD_REPORT_SCHEMA = ("table_name string, rows_read bigint, rows_repeated bigint, "
                      "rows_rejected bigint, rows_written bigint")


def _outside(c: Column, lo: float, hi: float) -> Column:
    return (c < lo) | (c > hi) | F.isnan(c.cast("double"))


def value_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, broken-when condition) in the order a row is judged."""
    fields = [f.name for f in SCHEMAS[table].fields]
    required = [f for f in fields if f != "days_since_prior_order"]
    rules = [("null_value", reduce(lambda a, b: a | b, [F.col(f).isNull() for f in required]))]
    if table == "shop_orders":
        gap = F.col("days_since_prior_order")
        rules += [
            ("invalid_eval_set", ~F.col("eval_set").isin("prior", "train", "test")),
            ("invalid_order_dow", _outside(F.col("order_dow"), 0, 6)),
            ("invalid_order_hour", _outside(F.col("order_hour_of_day"), 0, 23)),
            ("invalid_gap", gap.isNotNull() & _outside(gap, 0, 30)),
            ("invalid_order_number", F.col("order_number") < 1),
        ]
    if table in ("order_products_prior", "order_products_train"):
        rules += [
            ("invalid_cart_position", F.col("add_to_cart_order") < 1),
            ("invalid_reordered", ~F.col("reordered").isin(0, 1)),
        ]
    return rules


def first_broken(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule that a row breaks, null when clean."""
    return F.coalesce(*(F.when(broken, F.lit(name)) for name, broken in rules))


def judge_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``df`` with ``rule``: the first rule broken, null when clean.

    One shuffle by the table's key serves both the deduplication and the
    repeated-key check (a window over the same partitioning): a key carried
    by differing rows rejects every one of them.  Rows without a key are judged
    apart from the others, or all of them would meet in one task.
    """
    keys = list(KEYS[table])
    keyed = reduce(lambda a, b: a & b, [F.col(key).isNotNull() for key in keys])
    keyless = df.where(~keyed).distinct().withColumn("rule", F.lit("null_value"))
    distinct = df.where(keyed).repartition(*keys).distinct()
    variants = F.count("*").over(Window.partitionBy(*keys))
    rule = first_broken(value_rules(table) + [("conflicting_key", variants > 1)])
    return distinct.withColumn("rule", rule).unionByName(keyless)


def load_order_tables(spark: SparkSession, tables: OrderTables) -> DataFrame:
    """Write clean and quarantined tables and return the load report."""
    folder = job_dir(spark, "load_order_tables")
    report = []
    for table, raw in tables.by_name().items():
        with staging(spark):
            judged = materialize(judge_rows(raw, table))
            replace_table(judged.where(F.col("rule").isNull()).drop("rule"), f"{folder}/clean/{table}")
            replace_table(judged.where(F.col("rule").isNotNull()), f"{folder}/quarantine/{table}")
            counts = judged.agg(F.count("*").alias("distinct"),
                                F.count("rule").alias("rejected")).first()
        read = raw.count()
        report.append((table, read, read - counts["distinct"], counts["rejected"],
                       counts["distinct"] - counts["rejected"]))
    return replace_table(spark.createDataFrame(report, LOAD_REPORT_SCHEMA), f"{folder}/report")


def import_dataset(spark: SparkSession, source: str, out: str) -> OrderTables:
    """Store a published dataset, such as a folder of CSV files, as typed tables below ``out``.

    Every row is kept as it is, repeats included; ``load_order_tables`` cleans them.
    """
    for table, rows in load_tables(spark, source).by_name().items():
        replace_table(rows, f"{out}/{table}")
    return load_tables(spark, out)


def clean_tables(spark: SparkSession, folder: str) -> OrderTables:
    """The clean tables written by ``load_order_tables`` below ``folder``."""
    return load_tables(spark, f"{folder}/clean")


EDA_REPORTS = [
    ("table_shapes", profiling.table_shapes),
    ("missing_values", profiling.missing_values),
    ("eval_set_counts", reports.eval_set_counts),
    ("distinct_totals", reports.distinct_totals),
    ("basket_sizes", reports.basket_sizes),
    ("orders_per_customer", reports.orders_per_customer),
    ("orders_by_hour", reports.orders_by_hour),
    ("orders_by_weekday", reports.orders_by_weekday),
    ("order_gaps", reports.order_gaps),
    ("reorder_rates", reports.reorder_rates),
    ("reorder_frequency", reports.reorder_frequency),
    ("top_products", lambda t: reports.top_products(t, 10)),
    ("top_product_names", lambda t: reports.top_product_names(t, 10)),
    ("aisle_sales", reports.aisle_sales),
    ("department_sales", reports.department_sales),
]


def eda_reports(spark: SparkSession, tables: OrderTables) -> DataFrame:
    """Write every exploratory report as its own table; rows written per report.

    Half of the reports need the distinct order lines, which are therefore stored first.
    """
    folder = job_dir(spark, "eda_reports")
    written = []
    with staging(spark):
        tables = replace(tables, distinct_lines=(materialize(tables.prior_lines()), materialize(tables.train_lines())))
        for name, build in EDA_REPORTS:
            written.append((name, replace_table(build(tables), f"{folder}/{name}").count()))
    return spark.createDataFrame(written, "report_name string, n_rows bigint")


def staged_matrix(tables: OrderTables) -> DataFrame:
    """The feature matrix, from order lines that are deduplicated and joined to their orders once."""
    lines = materialize(features.order_lines(tables))
    return features.feature_matrix(tables, staged_product_side(tables, lines), lines)


def staged_product_side(tables: OrderTables, lines: DataFrame | None = None) -> DataFrame:
    """The product side of the matrix as a staged table, broadcast when small.

    Staging it first lets the job check its real size before choosing the
    join: at most ``BROADCAST_ROWS`` rows go to every task, otherwise
    the matrix join shuffles both sides (with skewed products split by
    adaptive execution).
    """
    return broadcast_if_small(materialize(features.product_side(tables, lines)))


def feature_table_build(spark: SparkSession, tables: OrderTables) -> DataFrame:
    """Write the feature matrix divided by eval_set, plus training and scoring rows.

    The tables of an earlier run are only replaced by a matrix that keeps its laws.
    """
    folder = job_dir(spark, "feature_table_build")
    with staging(spark):
        matrix = materialize(staged_matrix(tables))
        profiling.require_invariants(profiling.feature_invariants(matrix))
        matrix.write.mode("overwrite").partitionBy("eval_set").parquet(f"{folder}/feature_matrix")
        replace_table(features.training_rows(matrix), f"{folder}/training_rows")
        replace_table(features.scoring_rows(matrix), f"{folder}/scoring_rows")
    stored = spark.read.parquet(f"{folder}/feature_matrix")
    return stored.groupBy("eval_set").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
        F.count(F.when(F.col("reordered") == 1, 1)).alias("n_positive"))


def reference_integrity_audit(spark: SparkSession, tables: OrderTables) -> DataFrame:
    """Write the offending keys of every check; return the count per check."""
    folder = job_dir(spark, "reference_integrity_audit")
    profiling.audit_offenders(tables).write.mode("overwrite").parquet(f"{folder}/offenders")
    return profiling.audit_counts(spark.read.parquet(f"{folder}/offenders"))


def _report_sql(table: str, required: list[str], keys: list[str], rules: list[str]) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in required)
    on = " AND ".join(f"k.{c} = d.{c}" for c in keys)
    broken = " OR ".join([nulls] + rules + [f"EXISTS (SELECT 1 FROM conflicts_{table} k WHERE {on})"])
    return f"""
SELECT '{table}' AS table_name,
       (SELECT COUNT(*) FROM {table}) AS rows_read,
       (SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM distinct_{table}) AS rows_repeated,
       (SELECT COUNT(*) FROM distinct_{table} d WHERE {broken}) AS rows_rejected,
       (SELECT COUNT(*) FROM distinct_{table} d WHERE NOT COALESCE({broken}, FALSE)) AS rows_written"""


def _ctes(table: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    return (f"distinct_{table} AS (SELECT DISTINCT * FROM {table}),\n"
            f"conflicts_{table} AS (SELECT {key_list} FROM distinct_{table} "
            f"GROUP BY {key_list} HAVING COUNT(*) > 1)")


_LINE_REQUIRED = ["order_id", "product_id", "add_to_cart_order", "reordered"]
_LINE_RULES = ["d.add_to_cart_order < 1", "d.reordered NOT IN (0, 1)"]
_LOAD_PARTS = {
    "shop_orders": (
        ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day"],
        ["order_id"],
        ["d.eval_set NOT IN ('prior', 'train', 'test')",
         "NOT (d.order_dow BETWEEN 0 AND 6)", "NOT (d.order_hour_of_day BETWEEN 0 AND 23)",
         "NOT COALESCE(d.days_since_prior_order BETWEEN 0 AND 30, TRUE)",
         "d.order_number < 1"]),
    "order_products_prior": (_LINE_REQUIRED, ["order_id", "product_id"], _LINE_RULES),
    "order_products_train": (_LINE_REQUIRED, ["order_id", "product_id"], _LINE_RULES),
    "products": (["product_id", "product_name", "aisle_id", "department_id"], ["product_id"], []),
    "aisles": (["aisle_id", "aisle"], ["aisle_id"], []),
    "departments": (["department_id", "department"], ["department_id"], []),
}

# Reference SQL: the load report, one row per table, by the same rules.
LOAD_REPORT_SQL = (
    "WITH " + ",\n".join(_ctes(t, keys) for t, (_, keys, _) in _LOAD_PARTS.items()) + "\n" +
    "\nUNION ALL".join(_report_sql(t, *parts) for t, parts in _LOAD_PARTS.items()))

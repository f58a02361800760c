"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a dataset folder holding the six order tables.  Jobs that
write tables put them below the shared folder named by
``spark.checkpoint.dir`` (see ``cartlens.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import (
    approximate, associations, customers, evaluation, expected_lists, features, intervals, reports,
    sequences, similar_names, split)
from cartlens.models import calibration, mllib
from cartlens.models.shares import EqualRowsModel
from cartlens.plans import jobs, modeling
from cartlens.session import scratch_dir
from cartlens.sources.tables import load_tables
from cartlens.streaming import next_baskets
from cartlens.streaming import recommend as stream_recommend


def _tables(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


# Reports -------------------------------------------------------------------

def all_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.all_order_lines(_tables(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_catalog(_tables(spark, data_dir))


def enriched_lines_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enriched_lines(_tables(spark, data_dir), "all")


def enriched_lines_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enriched_lines(_tables(spark, data_dir), "prior")


def eval_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.eval_set_counts(_tables(spark, data_dir))


def distinct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_totals(_tables(spark, data_dir))


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.basket_sizes(_tables(spark, data_dir))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_per_customer(_tables(spark, data_dir))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_hour(_tables(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_weekday(_tables(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_gaps(_tables(spark, data_dir))


def reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reorder_rates(_tables(spark, data_dir))


def reorder_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reorder_frequency(_tables(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(_tables(spark, data_dir), k=10)


def top_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_product_names(_tables(spark, data_dir), k=10)


def aisle_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aisle_sales(_tables(spark, data_dir))


def department_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_sales(_tables(spark, data_dir))


def department_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_reorder_rates(_tables(spark, data_dir))


def shared_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shared_product_names(_tables(spark, data_dir))


# Features --------------------------------------------------------------------


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.purchase_history(_tables(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_features(_tables(spark, data_dir))


def target_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.target_order_features(_tables(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.product_features(_tables(spark, data_dir))


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_product_features(_tables(spark, data_dir))


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.last_purchase(_tables(spark, data_dir))


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.purchase_cadence(_tables(spark, data_dir))


def reorder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.reorder_labels(_tables(spark, data_dir))


def hour_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hour_distance_features(_tables(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.staged_matrix(_tables(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_rows(feature_matrix(spark, data_dir))


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scoring_rows(feature_matrix(spark, data_dir))


# Customers and names --------------------------------------------------------

def customer_reach_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_reach_by_level(_tables(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repurchase_survival(_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(_tables(spark, data_dir), spark.read.parquet(f"{data_dir}/order_times.parquet"))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the catalogue and of drafts for it that are one or two typing errors apart."""
    drafts = spark.read.parquet(f"{data_dir}/product_drafts.parquet")
    return similar_names.similar_names(
        _tables(spark, data_dir).products.select("product_name").unionByName(drafts.select("product_name")))


# Scores, metrics and recommendations ----------------------------------------

def baseline_scored_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows scored by the purchase-rate baseline (label, score)."""
    return evaluation.baseline_scores(training_rows(spark, data_dir))


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_predictions(baseline_scored_training(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(baseline_scored_training(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(baseline_scored_training(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(baseline_scored_training(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(baseline_scored_training(spark, data_dir))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.metric_intervals(baseline_scored_training(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(baseline_scored_training(spark, data_dir))


def best_expected_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product list with the highest expected F1 for each test order, from purchase rates."""
    scored = scoring_rows(spark, data_dir).withColumn("score", F.col("user_prod_ord_rate"))
    return expected_lists.best_expected_lists(scored)


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rates of the validation side as probabilities, learned from the training side."""
    scored = training_rows(spark, data_dir).select(
        "user_id", "product_id", "order_id", F.col("reordered").alias("label"), F.col("user_prod_ord_rate").alias("score"))
    return calibration.calibrated_holdout(scored)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.holdout_split(training_rows(spark, data_dir))


# Models ----------------------------------------------------------------------

def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_scores(_tables(spark, data_dir), "boosted_trees")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_scores(_tables(spark, data_dir), "logistic_regression")


def linear_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_scores(_tables(spark, data_dir), "linear_discriminant")


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_scores(_tables(spark, data_dir), "nearest_neighbors")


def nearest_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_scores(_tables(spark, data_dir), "nearest_neighbors_approx")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_scores(_tables(spark, data_dir), "decision_tree")


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_scores(_tables(spark, data_dir), "gaussian_naive_bayes")


def fit_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return mllib.fit_accuracy(training_rows(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_comparison(_tables(spark, data_dir))


def validation_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.validation_roc_curves(_tables(spark, data_dir))


def validation_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.validation_confusion(_tables(spark, data_dir))


def own_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example of judging one's own classifier: equal rows in two features, split 80/20."""
    return modeling.evaluate_model(
        training_rows(spark, data_dir), EqualRowsModel(),
        ["user_prod_ord_cnt", "user_prod_ord_since_last_ord"], train_share=0.8, threshold=0.3)


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.feature_importance(_tables(spark, data_dir))


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.recommendation_quality(_tables(spark, data_dir))


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return associations.association_rules(_tables(spark, data_dir))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.purchase_sequences(_tables(spark, data_dir))


# Files -----------------------------------------------------------------------


# Profiles, audits and jobs ---------------------------------------------------

def _train_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix(spark, data_dir).where(F.col("eval_set") == "train")


def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.reference_integrity_audit(spark, _tables(spark, data_dir))


def load_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_order_tables(spark, _tables(spark, data_dir))


def eda_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.eda_reports(spark, _tables(spark, data_dir))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feature_table_build(spark, _tables(spark, data_dir))


# Approximations ----------------------------------------------------------------

def approx_distinct_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_per_product(_tables(spark, data_dir))


def approx_distinct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_totals(_tables(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_products(_tables(spark, data_dir), k=10)


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_basket_size_quantiles(_tables(spark, data_dir))


# Streams -----------------------------------------------------------------------
# Each call reads its input from the start, into a new folder.  To resume after a
# restart, call the jobs in ``cartlens.streaming`` with an output folder of your own.

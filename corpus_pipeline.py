"""Prepare a corpus for language-model training, one stage after another.

Every stage takes the session, the documents that its predecessor kept and the
folder of the other tables, and returns documents.  ``run`` writes each result
as Parquet to the cluster's shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.mixing import mix
from cartlens.llm.queries import DOMAIN_WEIGHTS, SOURCE_DOMAINS, TOXIC, domain_weights, source_domains
from cartlens.llm.secret_scan import fit_randomness, labelled_runs, redact
from cartlens.llm.simhash import drop_near_copies
from cartlens.llm.spaced_seeds import drop_leaks
from cartlens.llm.toxicity import fit_toxicity, toxicity_score
from cartlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), model) < TOXIC)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark."""
    text = redact(F.col("text"), fit_randomness(labelled_runs(docs)))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the target weights, with the epoch that reads each."""
    return mix(docs, source_domains(spark, SOURCE_DOMAINS), domain_weights(spark, DOMAIN_WEIGHTS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("decontamination", drop_benchmark),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

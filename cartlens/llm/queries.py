"""Each text operator applied to its whole table, with the settings used in production.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (
    codewords, cotraining, divergence, mixing, resampling, secret_scan, simhash, spaced_seeds, token_files, toxicity,
    url_rules, whitening)
from cartlens.llm.text import fold_of
from cartlens.session import scratch_dir

#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Domain of each source, as the owners of the corpus declare it; new sources belong to ``other``.
SOURCE_DOMAINS = {
    "web": ["src0", "src1", "src2", "src3", "src4", "src5", "src6", "src7"],
    "reference": ["src8", "src9", "src10", "src11", "src12", "src13"],
    "forums": ["src14", "src15", "src16", "src17", "src18", "src19"],
}
#: Target shares of the domains in a training mix.
DOMAIN_WEIGHTS = {"web": 0.5, "reference": 0.3, "forums": 0.2}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def domain_weights(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(name, None, None, weight) for name, weight in weights.items()],
                                 "domain string, lang string, source string, weight double")


def source_domains(spark: SparkSession, domains: dict[str, list[str]]) -> DataFrame:
    return spark.createDataFrame([(source, name) for name, sources in domains.items() for source in sources],
                                 "source string, domain string")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a training mix: doc_id, domain, lang, source and the epoch that reads each."""
    mixed = mixing.mix(read(spark, folder, "documents"), source_domains(spark, SOURCE_DOMAINS),
                       domain_weights(spark, DOMAIN_WEIGHTS))
    return mixed.select("doc_id", "domain", "lang", "source", "epoch")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document: doc_id, held_out, score and predicted (0 or 1).

    A third of the documents, by their id's hash, is held out: labels of these are not used.
    """
    docs = read(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       toxicity.toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of each document: doc_id, fingerprint and component_id."""
    return simhash.near_copies(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, size and place of each overlap."""
    return spaced_seeds.leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secret_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read(spark, folder, "documents")
    model = secret_scan.fit_randomness(secret_scan.labelled_runs(docs))
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), model).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*secret_scan.BASE_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document: counts of words, symbols and repeats, distances, and kept."""
    docs = read(spark, folder, "documents")
    judged = divergence.quality(F.col("text"), F.col("lang"), divergence.references(docs))
    return docs.select("doc_id", judged.alias("judged")).select("doc_id", "judged.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document: doc_id, held_out, lang_pred, score and ambiguous.

    A fifth of the documents, by their id's hash, is held out of the fit.
    """
    docs = read(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = codewords.fit_codewords(docs.where(~held_out))
    named = codewords.language(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), named.alias("named")).select(
        "doc_id", "held_out", "named.*")


def page_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by two co-trained classifiers: scores of both, score and kept."""
    return cotraining.quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))


#: Rules on whole sites; longer ones outrank shorter ones.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on each page's URL: page_id, host, path, the site rule that decided, and allow or block."""
    rules = [*(url_rules.site_rule(*rule) for rule in SITE_RULES), *map(url_rules.word_rule, url_rules.UNWANTED)]
    return url_rules.judge_urls(read(spark, folder, "pages"), url_rules.rule_table(spark, rules))


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files and read them back: doc_id, start, n_tokens and ids_crc32.

    ``tokenizer`` is a definition file, by default the byte-level one in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = scratch_dir(spark, "tokens")
    token_files.write_tokens(read(spark, folder, "documents"), path,
                             tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of each embedding, a row each, with measures of the fit."""
    return whitening.whiten(read(spark, folder, "embeddings"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to be like the benchmark texts by their single words."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), longest=1)

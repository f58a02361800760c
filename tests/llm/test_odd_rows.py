"""Every text operator and pipeline stage on odd tables: nulls, empty and long texts, repeats, clashing names, no rows.

All texts, chat turns, URLs and credentials here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.llm import (
    chat, codewords, cotraining, divergence, mixing, queries, secret_scan, simhash, spaced_seeds, toxicity, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for columns of their own.
CLASHING = ("epoch", "domain", "tokens", "toxic", "quality", "label", "print", "component_id", "known", "seen",
            "at", "whole", "end", "slice", "found", "item_id", "score", "kept", "host", "target")
WORDS = "river stone walks under green light over many small winter roads with old trees".split()
LONG = " ".join(random.Random(1).choices(WORDS, k=150_000))
ROWS = [(1, None, "en", "a", None), (2, "", None, "a", 0), (3, " \n\t ", "en", None, 4), (4, LONG, "en", "a", len(LONG)),
        (5, "!!! ???", "de", "b", 7), (6, "😀 é ß   x".encode("utf-16", "surrogatepass").decode("utf-16"), None, None, 11),
        (7, "one two three", "en", "b", 13), (7, "one two three", "en", "b", 13), (8, "One TWO three", "en", "b", 13),
        (None, "no id here", "en", "a", 10), (None, None, None, None, None)]
IDS = sorted((row[0] for row in ROWS), key=lambda k: k or 0)


@pytest.fixture(params=["odd", "clashing", "empty"])
def docs(spark, request):
    table = spark.createDataFrame(ROWS, DOCS)
    if request.param == "clashing":
        table = table.withColumns({name: F.lit("x") for name in CLASHING})
    return table.limit(0) if request.param == "empty" else table


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (4, 1, 0), (5, 0, 1), (7, None, None), (None, 1, 1), (99, 0, 1)],
                                 "doc_id long, quality int, toxic int")


def ids(rows) -> list:
    return sorted((row["doc_id"] for row in rows), key=lambda k: k or 0)


def whole(docs) -> list:
    """Ids of all rows: operators that judge documents return each of them once."""
    return IDS if docs.count() else []


def test_scores(docs, labels):
    model = toxicity.fit_toxicity(docs, labels)
    rows = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()
    assert ids(rows) == whole(docs) and all(0 <= row["score"] <= 1 for row in rows)
    rows = cotraining.quality_scores(docs, labels).collect()
    assert ids(rows) == whole(docs) and all(0 <= row["score"] <= 1 for row in rows)


def test_quality(docs):
    judged = divergence.quality(F.col("text"), F.col("lang"), divergence.references(docs))
    rows = docs.select("doc_id", judged.alias("judged")).select("doc_id", "judged.*").collect()
    assert ids(rows) == whole(docs)
    assert {row["doc_id"]: row["n_words"] for row in rows if row["doc_id"]} == (
        {1: 0, 2: 0, 3: 0, 4: 150_000, 5: 2, 6: 5, 7: 3, 8: 3} if rows else {})


def test_near_copies(docs):
    rows = simhash.near_copies(docs).collect()
    assert ids(rows) == whole(docs)
    groups = {row["doc_id"]: row["component_id"] for row in rows if row["doc_id"]}
    assert not rows or (groups[2], groups[3], groups[8]) == (1, 1, 7)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert ids(kept.collect()) == ([None, None, 1, 4, 5, 6, 7, 7] if rows else [])


def test_leaks(spark, docs):
    items = [(1, LONG[-300:]), (1, LONG[-300:]), (2, None), (3, ""), (None, "short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {row["doc_id"] for row in spaced_seeds.leaks(docs, benchmark).collect()} == ({4} if docs.count() else set())
    assert ids(spaced_seeds.drop_leaks(docs, benchmark).collect()) == [k for k in whole(docs) if k != 4]
    assert spaced_seeds.leaks(docs, benchmark.limit(0)).count() == 0
    assert ids(spaced_seeds.drop_leaks(docs, benchmark.limit(0)).collect()) == whole(docs)


def test_languages(docs):
    named = codewords.language(F.col("text"), codewords.fit_codewords(docs))
    rows = docs.select("doc_id", named.alias("named")).select("doc_id", "named.*").collect()
    assert ids(rows) == whole(docs) and all(0 <= row["score"] <= 1 for row in rows)
    assert {row["lang_pred"] for row in rows if row["doc_id"] in (1, 2, 3, 5)} == ({"und"} if rows else set())


def test_secrets(docs):
    model = secret_scan.fit_randomness(secret_scan.labelled_runs(docs))
    rows = docs.select("doc_id", "text", secret_scan.redact(F.col("text"), model).alias("clean"),
                       secret_scan.secret_spans(F.col("text"), model).alias("spans")).collect()
    assert ids(rows) == whole(docs) and all(row["clean"] == row["text"] and row["spans"] == [] for row in rows)


def test_mix(spark, docs):
    weights = queries.domain_weights(spark, {"bulk": 1.0, "other": 1.0})
    mixed = mixing.mix(docs, queries.source_domains(spark, {"bulk": ["a"]}), weights)
    assert set(mixed.columns) == set(docs.columns) | {"domain", "epoch"}
    rows = mixed.collect()
    assert {row["doc_id"] for row in rows} <= set(IDS) and bool(rows) == bool(docs.count())
    # Rows that share an id are read together.
    assert all(sum(r["doc_id"] == 7 and r["epoch"] == e for r in rows) in (0, 2) for e in range(4))


def test_chat_rows(spark):
    turns = [(1, 0, "user", None), (1, 1, "assistant", ""), (1, 1, "assistant", ""), (2, None, None, "x"),
             (None, 0, "user", "lost"), (3, 0, "assistant", LONG)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumns(
        {name: F.lit("x") for name in ("part", "own", "formatted", "loss_start")})
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(chat.format_rows(rows)).collect()}
    assert found == {1: (3, 0), 2: (1, 0), 3: (1, len(LONG))}
    assert chat.conversation_digests(chat.format_rows(rows.limit(0))).count() == 0


def test_urls(spark):
    rules = url_rules.rule_table(spark, [url_rules.site_rule("org/", "block")])
    urls = [(1, None), (2, ""), (3, "://"), (4, "http://A.org/" + "x/" * 50_000), (4, "http://A.org"), (None, "http://b.org/")]
    pages = spark.createDataFrame(urls, "page_id long, url string").withColumns(
        {name: F.lit("x") for name in ("host", "path", "rule", "verdict", "target", "token")})
    found = sorted((r["page_id"] or 0, r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect())
    assert found == [(0, "block"), (1, "allow"), (2, "allow"), (3, "allow"), (4, "allow"), (4, "block")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages(spark, docs, labels, tmp_path, name, stage):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, LONG[-300:]), (2, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = stage(spark, docs, str(tmp_path))
    assert set(docs.columns) <= set(kept.columns)
    found = {row["doc_id"] for row in kept.collect()}
    assert found <= set(whole(docs)) and (7 in found or not whole(docs) or name == "mixing")

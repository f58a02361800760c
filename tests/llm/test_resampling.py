"""Importance resampling against a direct calculation.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlens.llm import resampling

WORDS = ["river", "Stone", "ärger", "x1", "漢字", "B", "light"]
MARKS = [" ", ", ", "\n", "-", "\0", "'"]


def features(text: str | None, longest: int) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected(docs: list, target: list, longest: int, buckets: int, least: int, percent: int) -> dict:
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in features(text, longest))

    s, t = counts(text for _, text in docs), counts(target)
    total = {True: sum(s.values()) + buckets, False: sum(t.values()) + buckets}
    rows = {}
    for doc_id, text in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total[True] / ((s[b] + 1) * total[False])))
                     for b in (zlib.crc32(f.encode()) % buckets for f in features(text, longest)))
        share = (int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[doc_id] = [len(features(text, longest)), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    able = [doc_id for doc_id, text in docs if len(features(text, 1)) >= least]
    for rank, doc_id in enumerate(sorted(able, key=lambda k: (-rows[k][2], k))[:percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_equal_a_direct_calculation(spark, longest):
    rng = random.Random(5)

    def text(n):
        return "".join(rng.choice(WORDS) + rng.choice(MARKS) for _ in range(n))

    docs = [(k, text(rng.randrange(40))) for k in range(150)] + [(150, None), (151, ""), (152, "?!"), (153, text(9000))]
    target = [text(30) for _ in range(5)] + [None]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4).withColumns(
        {name: F.lit("x") for name in ("weight", "score", "place", "enough", "_at")})
    got = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"),
                              percent=30, longest=longest, buckets=50)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(docs, target, longest, 50, 20, 30)


def test_ties_repeats_and_missing_ids(spark):
    docs = spark.createDataFrame([(k % 7 or None, "same words " * 20) for k in range(70)], "doc_id long, text string")
    target = docs.limit(0).select("text")
    rows = resampling.resample(docs, target, percent=50).collect()
    assert len(rows) == 70 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 36))
    assert resampling.resample(docs.limit(0), target).count() == 0

"""Draw the documents most like a target text collection by importance resampling.

Runs of neighbouring words are hashed into buckets.  A bucket's gain is the logarithm of
how much more frequent it is in the target texts than in the documents, and a document's
weight is the sum of the gains of its features.  Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, in proportion to their weight.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import bound_batches
from cartlens.session import materialize

#: A byte that UTF-8 never uses stands between the texts of a batch.
SENTINEL = b"\xff"
#: Digits, letters and everything beyond ASCII, after A to Z are lower-cased; or a sentinel.
WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
#: Words whose hash a Python process remembers.
KNOWN_WORDS = 300_000


class WordHashes(dict):
    """CRC-32 of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = zlib.crc32(word)
        return found


@dataclass(frozen=True)
class BatchFeatures:
    """Buckets of all features of a batch of texts, and the text that each comes from."""

    buckets: np.ndarray
    texts: np.ndarray
    words: np.ndarray


def batch_features(texts: list[str | None], longest: int, buckets: int, hashes: WordHashes) -> BatchFeatures:
    """Features of ``texts``, all found in one pass over the joined texts.

    A feature is a run of 1 to ``longest`` words, joined by spaces.
    """
    joined = SENTINEL.join((text or "").encode("utf-8", "surrogatepass") for text in texts).lower()
    found = WORD.findall(joined)
    is_word = np.fromiter((word != SENTINEL for word in found), bool, len(found))
    # Number of words before each text's end tells which text a word belongs to.
    ends = np.flatnonzero(~is_word) - np.arange(len(texts) - 1 if texts else 0)
    words = [word for word in found if word != SENTINEL] if len(ends) else found
    text_of = np.searchsorted(ends, np.arange(len(words)), "right")
    codes = list(map(hashes.__getitem__, words))
    parts, owners = [np.array(codes, np.int64) % buckets], [text_of]
    spaced = [b" " + word for word in words] if longest > 1 else []
    for length in range(2, longest + 1):
        codes = list(map(zlib.crc32, spaced[length - 1:], codes))  # each run goes on by one word
        within = text_of[length - 1:] == text_of[:len(codes)]
        parts.append((np.array(codes, np.int64) % buckets)[within])
        owners.append(text_of[:len(codes)][within])
    return BatchFeatures(np.concatenate(parts), np.concatenate(owners), np.bincount(text_of, minlength=len(texts)))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all ``texts`` (text) in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, hashes = np.zeros(buckets, np.int64), WordHashes()
        for batch in batches:
            found = batch_features(batch["text"].to_pylist(), longest, buckets, hashes)
            total += np.bincount(found.buckets, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled, pa.int64()), "n": pa.array(total[filled], pa.int64())})

    counts = np.zeros(buckets, np.int64)
    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in summed.collect():  # at most a row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares, target over corpus, rounded down."""
    buckets, t_all, s_all = len(target), int(target.sum()), int(corpus.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def weigh(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function that adds n_words, n_features and weight to batches of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = batch_features(batch["text"].to_pylist(), longest, len(gains), hashes)
            weight = np.zeros(len(batch), np.int64)
            np.add.at(weight, found.texts, gains[found.buckets])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": pa.array(found.words, pa.int64()),
                "n_features": pa.array(np.bincount(found.texts, minlength=len(batch)), pa.int64()),
                "weight": pa.array(weight)})

    return run


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def ranked(scored: DataFrame, order: list[Column]) -> DataFrame:
    """``scored`` with each row's place in ``order``, from 1, as the column ``place``.

    The rows are sorted by range, so that no task holds more than a part of them.
    """
    numbered = materialize(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("_at", F.monotonically_increasing_id()))
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before, starts = 0, []
    for row in numbered.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row per task
        starts.append((row["part"], before))
        before += row["count"]
    offsets = scored.sparkSession.createDataFrame(starts, "_part long, _before long")
    return (numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("place", F.col("_before") + within + 1).drop("_at", "_part", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, favouring those like the texts of ``target``.

    ``docs`` has doc_id and text, ``target`` text.  Returns every row of ``docs`` with
    doc_id, n_features, weight, score (weight plus noise) and rank: 1, 2, 3 and so on for
    the drawn documents, from the highest score, ties to the smaller doc_id.  Documents
    with fewer than ``least_words`` words are never drawn and don't count for the
    percentage.  Null and empty texts have no features and a weight of 0.  Rows that share
    a doc_id are drawn one by one.
    """
    bound_batches()
    gains = bucket_gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))
    scored = (docs.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
              .withColumn("enough", F.col("n_words") >= least_words))
    scored = materialize(scored)
    drawn = percent * scored.where("enough").count() // 100
    places = ranked(scored, [F.desc("enough"), F.desc("score"), F.asc("doc_id")])
    return places.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))

"""Classify page quality by co-training two views of each document.

One naive Bayes classifier sees measures of the text, the other facts about the
page: source, language, size and layout.  In each round, either labels the
documents that it is sure of for the other one to learn from.  In the end both
are calibrated on labelled documents kept aside, and their odds are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import bound_batches, fold_of, words_of

#: Values that each feature of a view can take.
VALUES = 64
TEXT_FEATURES, PAGE_FEATURES = 7, 5
#: Log-odds from which a view is sure of a document.
SURE = 5.0
#: Calibration bins over log-odds from -``REACH`` to ``REACH``.
BINS, REACH = 25, 12.0


def share_value(part: int, whole: int) -> int:
    """A share as one of 64 values, finer near zero."""
    return min(VALUES - 1, int((part / max(1, whole)) ** 0.5 * VALUES))


def size_value(n: float) -> int:
    """A size as one of 64 values: two per doubling."""
    return min(VALUES - 1, int(2 * np.log2(1 + n)))


def text_view(text: str) -> list[int]:
    """How the text is written, from shares of kinds of characters and of repeated words."""
    words = words_of(text)
    letters = sum(map(str.isalpha, text))
    symbols = sum(map(text.count, "#*$%&|<>"))
    return [share_value(symbols, len(text)), share_value(sum(map(str.isupper, text)), letters),
            share_value(len(text) - letters, len(text)), share_value(len(set(words)), len(words)),
            share_value(text.count("!"), len(words)), share_value(sum(map(text.count, ".,")), len(words)),
            size_value(len(text) / max(1, len(words)))]


def page_view(text: str, source: str | None, lang: str | None) -> list[int]:
    """Facts about the page that hold without reading it."""
    lines = text.count("\n") + 1
    return [zlib.crc32((source or "").encode()) % VALUES, zlib.crc32((lang or "").encode()) % VALUES,
            size_value(len(text)), size_value(lines), size_value(len(text) / lines)]


def views(docs: DataFrame) -> DataFrame:
    """Both views of each document (doc_id, text_view, page_view); null texts count as empty."""
    bound_batches()

    @F.pandas_udf("text_view array<int>, page_view array<int>")
    def see(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, sources, langs in batches:
            yield pd.DataFrame([(text_view(t or ""), page_view(t or "", s, own))
                                for t, s, own in zip(texts, sources, langs)], columns=["text_view", "page_view"])

    return docs.select("doc_id", see("text", "source", "lang").alias("seen")).select("doc_id", "seen.*")


def codes(column: pd.Series, features: int) -> np.ndarray:
    """Places of a view's values in its classifier's table, one row per document."""
    values = np.stack(column.to_numpy()) if len(column) else np.zeros((0, features), np.int64)
    return values + VALUES * np.arange(features)


class Classifier:
    """Naive Bayes over the values of one view, from counts of bad (0) and good (1) documents."""

    def __init__(self, counts: np.ndarray) -> None:
        smooth = counts + 0.5
        features = smooth.reshape(2, -1, VALUES)
        logs = np.log(features / features.sum(axis=2, keepdims=True))
        totals = features.sum(axis=2)[:, 0]
        self.values = (logs[1] - logs[0]).ravel()
        self.prior = float(np.log(totals[1] / totals[0]))

    def log_odds(self, places: np.ndarray) -> np.ndarray:
        return self.values[places].sum(axis=1) + self.prior


def counted(seen: DataFrame, current: tuple[Classifier, Classifier] | None) -> tuple[Classifier, Classifier]:
    """Both classifiers, fitted on labelled documents and on what the other view is sure of.

    ``seen`` has both views and label (1, 0, or null).  Without ``current``
    classifiers only the labelled documents count.
    """
    sizes = (TEXT_FEATURES, PAGE_FEATURES)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((2, VALUES * size), np.int64) for size in sizes]
        for batch in batches:
            places = [codes(batch[c], size) for c, size in zip(("text_view", "page_view"), sizes)]
            known = batch["label"].to_numpy(float)
            for view, own in enumerate(places):
                labels = known
                if current:
                    odds = current[1 - view].log_odds(places[1 - view])
                    guess = np.where(odds >= SURE, 1.0, np.where(odds <= -SURE, 0.0, np.nan))
                    labels = np.where(np.isnan(known), guess, known)
                for label in (0, 1):
                    sums[view][label] += np.bincount(own[labels == label].ravel(), minlength=sums[view].shape[1])
        yield pd.DataFrame([(view, label, place, n) for view, both in enumerate(sums)
                            for label, row in enumerate(both) for place, n in enumerate(row) if n],
                           columns=["view", "label", "place", "n"])

    rows = (seen.select("text_view", "page_view", "label")
            .mapInPandas(count, "view int, label int, place int, n long")
            .groupBy("view", "label", "place").agg(F.sum("n").alias("n")).toPandas())
    found = [np.zeros((2, VALUES * size)) for size in sizes]
    for view, label, place, n in rows.itertuples(index=False):
        found[view][label, place] = n
    return tuple(map(Classifier, found))


def calibrated(held: pd.DataFrame) -> list[float]:
    """Log-odds of a good document in each bin, from the good and all documents (bin, good, n).

    Bins borrow from their neighbours, and the odds never fall along the bins.
    """
    good, total = (np.bincount(held["bin"], held[name], BINS) for name in ("good", "n"))
    prior = (good.sum() + 1) / (total.sum() + 2)
    near = np.exp(-2.0 * np.abs(np.subtract.outer(np.arange(BINS), np.arange(BINS))))
    rate = np.maximum.accumulate((near @ good + prior) / (near @ total + 1))
    return np.log(rate / np.maximum(1 - rate, 1e-6)).tolist()


def quality_scores(docs: DataFrame, labels: DataFrame, rounds: int = 3) -> DataFrame:
    """Quality of each document: doc_id, text_score, page_score, score and kept (score from 0.5).

    ``docs`` has doc_id, text, source and lang, ``labels`` doc_id and quality (1 good,
    0 bad; null and repeated rows are ignored).  A fifth of the labelled documents
    is kept aside for calibration.  Without labels every score is near 0.5.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    seen = views(docs).join(known, "doc_id", "left").checkpoint()
    aside = fold_of(F.col("doc_id"), 5) == 0
    fitted = seen.withColumn("label", F.when(~aside, F.col("quality")).cast("double"))
    current = None
    for _ in range(rounds + 1):
        current = counted(fitted, current)

    @F.pandas_udf("text_odds double, page_odds double")
    def weigh(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, page in batches:
            yield pd.DataFrame({"text_odds": current[0].log_odds(codes(text, TEXT_FEATURES)),
                                "page_odds": current[1].log_odds(codes(page, PAGE_FEATURES))})

    odds = seen.select("doc_id", "quality", weigh("text_view", "page_view").alias("odds")).select(
        "doc_id", "quality", "odds.*").checkpoint()
    held = odds.where(aside & F.col("quality").isNotNull())
    sizes = held.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count("*")).first()
    prior = float(np.log((sizes[0] + 1) / (sizes[1] - sizes[0] + 1)))
    scores = []
    for name in ("text_odds", "page_odds"):
        place = F.least(F.greatest(F.floor((F.col(name) + REACH) * BINS / (2 * REACH)), F.lit(0)), F.lit(BINS - 1))
        scale = calibrated(held.groupBy(place.cast("int").alias("bin")).agg(
            F.sum("quality").alias("good"), F.count("*").alias("n")).toPandas())
        scores.append(F.element_at(F.array(*map(F.lit, scale)), place.cast("int") + 1))
    both = scores[0] + scores[1] - prior
    return odds.select("doc_id", chance(scores[0]).alias("text_score"), chance(scores[1]).alias("page_score"),
                       chance(both).alias("score"), (both >= 0).alias("kept"))


def chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))

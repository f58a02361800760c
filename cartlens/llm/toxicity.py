"""Score toxicity with two class-conditional Kneser-Ney bigram models.

One model is fitted on toxic documents and one on ordinary documents.  A pair of words
that a class rarely shows backs off to how many different words precede the second word
in that class, and from there to the same count over the whole corpus.  These last counts
are shared, so an expression that is rare in the labelled documents says little for
either class.  A document's evidence is the difference of its two log-likelihoods per word.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.text import bounded_ids, map_text
from cartlens.session import materialize, staging

DISCOUNT = 0.75
#: Pairs that follow fewer different words in the labelled documents are left to the backoff counts.
RARE = 2
#: How unlikely it is that the counts of both classes differ by chance only, else they are pooled:
#: the likelihood ratio statistic of words and of pairs, which is 3 and 4 standard errors squared.
TELLING_WORD, TELLING_PAIR = 9.0, 16.0
#: Words in fewer labelled documents than this are known by their stem at most.
FEW = 4
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
SPACELESS = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
                       "\uf900-\ufaff\U00020000-\U0003ffff])")

#: Characters of a word's stem, which stands for inflected forms that are not known themselves.
STEM = 5
#: Words added to every text's length, so that a few odd words convict no short text.
EXTRA_WORDS = 15


def tokens_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; single characters where words have no spaces."""
    plain = (text or "").lower()
    if not plain.isascii():
        plain = SPACELESS.sub(r" \1 ", plain)
    return plain.encode("utf-8", "surrogatepass").translate(None, PUNCTUATION).split()


def stem_of(word: bytes) -> bytes:
    """The first characters of a word, marked as a stem; a shorter word is its own stem."""
    if len(word) < STEM:
        return word
    if word.isascii():
        return word[:STEM] + b"*"
    letters = word.decode("utf-8", "surrogatepass")
    return letters[:STEM].encode("utf-8", "surrogatepass") + b"*" if len(letters) >= STEM else word


@dataclass(frozen=True)
class Vocabulary:
    """Known words and stems by number, from 1; every other word and the text's start are 0."""

    numbers: dict[bytes, int]

    @property
    def size(self) -> int:
        return len(self.numbers) + 1

    def pairs(self, text: str | None) -> np.ndarray:
        """Number of each pair of neighbouring words: previous * size + word."""
        words, number = tokens_of(text), self.numbers.get
        ids = np.fromiter((number(word) or number(stem_of(word), 0) for word in words), np.int64, len(words))
        return np.concatenate(([0], ids[:-1])) * self.size + ids if len(ids) else ids


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios, toxic over ordinary, and the score's scale.

    A pair's ratio is the sum of those of its two words, by vocabulary number, and
    for the pairs that are not rare, in ascending order, of the pair's own one.
    """

    vocabulary: Vocabulary
    contexts: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    own: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def ratios(self, pairs: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio of each pair."""
        context, word = np.divmod(pairs, self.vocabulary.size)
        found = self.contexts[context] + self.words[word]
        if len(self.pairs):
            place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            found += np.where(self.pairs[place] == pairs, self.own[place], 0)
        return found

    def evidence(self, text: str | None) -> float:
        """Difference of the two log-likelihoods per word; 0 for a text without words.

        A repeated pair counts once, or a repeated line would outweigh the rest of a text.
        """
        pairs = np.unique(self.vocabulary.pairs(text))
        return float(self.ratios(pairs).sum() / (len(pairs) + EXTRA_WORDS))

    def score(self, text: str | None) -> float:
        at = self.slope * self.evidence(text) + self.offset
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))


@dataclass(frozen=True)
class PairCounts:
    """What the models need to know of all word pairs, by vocabulary number.

    Everything is counted in different words before it, so that copied passages count
    once.  ``preceding`` has these for each word in the whole corpus, ``words`` for each
    word in toxic and ordinary documents (a row each), ``common`` (pair, toxic, ordinary)
    for each pair that tells the classes apart.  ``contexts`` sums the pairs by their first word.
    """

    preceding: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    common: pd.DataFrame


def difference(toxic: np.ndarray, ordinary: np.ndarray, toxic_total: np.ndarray,
               ordinary_total: np.ndarray) -> np.ndarray:
    """Likelihood ratio statistic of different shares in the two classes over equal ones."""
    both = toxic + ordinary
    share = toxic_total / np.maximum(toxic_total + ordinary_total, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.where(toxic > 0, toxic * np.log(toxic / (both * share)), 0) + np.where(
            ordinary > 0, ordinary * np.log(ordinary / (both * (1 - share))), 0)
    return 2 * np.nan_to_num(found)


def uses(preceding: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """How often words are likely used that so many of all ``contexts`` precede.

    In a small vocabulary the same words must soon come before a word again.
    """
    all_contexts = np.maximum(contexts, 1)[:, None]
    return -all_contexts * np.log(1 - np.minimum(preceding, all_contexts - 0.5) / all_contexts)


def backed_off(preceding: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Discounted shares of the words, with what the discount leaves dealt out like ``shared``."""
    own = np.maximum(preceding - DISCOUNT, 0) / preceding.sum()
    return own + (1 - own.sum()) * shared


def kneser_ney(vocabulary: Vocabulary, counts: PairCounts) -> ToxicityModel:
    """The model of all pairs of known words, without a scale.

    Words and pairs that are no more frequent in one class than in the other, but for
    chance, get the probability of both classes together.
    """
    size = vocabulary.size
    shared = (counts.preceding + 1) / (counts.preceding.sum() + size)
    times = uses(counts.words, np.count_nonzero(counts.contexts, axis=1))
    own_words = difference(*times, *times.sum(axis=1)) >= TELLING_WORD
    common = counts.common.sort_values("pair")
    pairs, found = common["pair"].to_numpy(np.int64), common[["toxic", "ordinary"]].to_numpy(float).T
    own_pairs = difference(*found, *counts.contexts[:, pairs // size]) >= TELLING_PAIR
    pairs, found = pairs[own_pairs], found[:, own_pairs]
    context, word = np.divmod(pairs, size)
    pooled = backed_off(counts.words.sum(axis=0), shared)
    logs = []
    for preceding, total, seen in zip(counts.words, counts.contexts, found):
        lower = np.where(own_words, backed_off(preceding, shared), pooled)
        direct = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[context], 1)
        left = 1 - np.bincount(context, direct, size)
        logs.append((np.log(left), np.log(lower), np.log1p(direct / (left[context] * lower[word]))))
    by_context, by_word, own = (toxic - ordinary for toxic, ordinary in zip(*logs))
    return ToxicityModel(vocabulary, by_context, by_word, pairs, own)


def labelled_sample(labels: DataFrame, rows_per_class: int) -> DataFrame:
    """Ids and classes (doc_id, toxic) of at most ``rows_per_class`` documents of each class."""
    toxic, ordinary = (bounded_ids(labels.where(F.col("toxic") == c), "doc_id", rows_per_class)
                       .withColumn("toxic", F.lit(c)) for c in (1, 0))
    return toxic.unionByName(ordinary)


def even_classes(sample: DataFrame) -> DataFrame:
    """As many rows (doc_id, toxic) of one class as of the other, chosen by hash from a bounded sample."""
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id")
    numbered = sample.withColumn("number", F.row_number().over(order))
    pairs = numbered.groupBy("number").agg(F.count("*").alias("classes")).where("classes = 2").select("number")
    return numbered.join(pairs, "number", "left_semi").select("doc_id", "toxic")


def smallest_shingle(text: str | None) -> int:
    """Smallest hash of five neighbouring words: nearly always the same for near copies."""
    words = tokens_of(text)
    return min(zlib.crc32(b" ".join(words[k:k + 5])) for k in range(max(1, len(words) - 4)))


def known_words(labelled: DataFrame) -> Vocabulary:
    """All words and stems in ``FEW`` or more of the labelled documents."""
    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = set(tokens_of(text))
                found.update(words | set(map(stem_of, words)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    common = (labelled.select("text").mapInPandas(count_words, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEW).select("word").toPandas())
    return Vocabulary({word: k for k, word in enumerate(sorted(map(bytes, common["word"])), 1)})


def preceding_words(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Number of different words that precede each known word in all ``docs`` (text)."""
    def different_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"pair": np.unique(np.concatenate([np.zeros(0, np.int64), *map(vocabulary.pairs, batch["text"])]))})

    counted = (docs.select("text").mapInPandas(different_pairs, "pair long").distinct()
               .groupBy((F.col("pair") % vocabulary.size).alias("word")).count().toPandas())
    return by_number(counted, "word", ["count"], vocabulary.size)[0]


def by_number(rows: pd.DataFrame, number: str, columns: list[str], size: int) -> np.ndarray:
    """A row for each of the ``columns``, with a place per vocabulary number."""
    table = np.zeros((len(columns), size))
    table[:, rows[number].to_numpy(np.int64)] = rows[columns].to_numpy(float).T
    return table


def telling_pair() -> Column:
    """``difference`` of a pair's counts in Spark, with a margin for rounding, against its limit."""
    both, everything = F.col("toxic") + F.col("ordinary"), F.col("all_toxic") + F.col("all_ordinary")
    parts = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) * everything / (both * F.col(f"all_{c}")))).otherwise(0.0)
             for c in ("toxic", "ordinary")]
    return 2 * (parts[0] + parts[1]) >= TELLING_PAIR - 1e-6


def count_pairs(docs: DataFrame, labelled: DataFrame, vocabulary: Vocabulary) -> PairCounts:
    """Count the word pairs of all ``docs`` (text) and of the ``labelled`` ones (text, toxic)."""
    size = vocabulary.size

    def list_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                pairs = vocabulary.pairs(text)
                before = np.concatenate(([0], pairs[:-1] // size))[:len(pairs)]
                yield pd.DataFrame({"pair": pairs, "before": before, "toxic": toxic})

    classes = ["toxic", "ordinary"]
    counted = materialize(
        labelled.select("text", "toxic").mapInPandas(list_pairs, "pair long, before int, toxic int").distinct()
        .groupBy("pair").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")))
    words = counted.groupBy((F.col("pair") % size).alias("word")).agg(*(F.count_if(F.col(c) > 0).alias(c) for c in classes))
    contexts = counted.groupBy(F.floor(F.col("pair") / size).alias("word")).agg(*(F.sum(c).alias(c) for c in classes))
    # Only the few pairs that tell the classes apart leave Spark.
    totals = contexts.select("word", *(F.col(c).alias(f"all_{c}") for c in classes))
    common = counted.where(F.col("toxic") + F.col("ordinary") >= RARE).join(
        totals, F.floor(F.col("pair") / size) == F.col("word")).where(telling_pair()).select("pair", *classes)
    return PairCounts(preceding_words(docs, vocabulary), by_number(words.toPandas(), "word", classes, size),
                      by_number(contexts.toPandas(), "word", classes, size), common.toPandas())


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 10_000) -> ToxicityModel:
    """Fit both models and the score's calibration.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null rows
    are ignored).  Class counts come from at most ``rows_per_class`` labelled
    documents per class and as many of one class as of the other, the shared backoff
    counts from all documents.  Three quarters of the labelled documents give the counts,
    the others calibrate the score.  With no document of one of the classes, every score is 0.5.
    """
    sample = labelled_sample(labels, rows_per_class)
    texts = docs.select("doc_id", "text")
    labelled = texts.join(F.broadcast(sample), "doc_id")
    # Copies count once, or the chance words of a much copied document look telling.
    sample = even_classes(
        labelled.select("doc_id", "toxic", map_text(F.col("text"), smallest_shingle, "long").alias("shingle"))
        .groupBy("toxic", "shingle").agg(F.min("doc_id").alias("doc_id"))).checkpoint()
    labelled = texts.join(F.broadcast(sample), "doc_id")
    for_scale = F.xxhash64("doc_id", F.lit(5)) % 4 == 0
    counted = labelled.where(~for_scale)
    vocabulary = known_words(counted)
    with staging(docs.sparkSession):
        counts = count_pairs(texts, counted, vocabulary)
    if not counts.words.sum(axis=1).all():
        nothing = np.zeros(vocabulary.size)
        return ToxicityModel(vocabulary, nothing, nothing, np.zeros(0, np.int64), np.zeros(0))
    model = kneser_ney(vocabulary, counts)
    held = labelled.where(for_scale).select("toxic", map_text(F.col("text"), model.evidence, "double").alias("x"))
    return calibrated(model, held.toPandas())


def calibrated(model: ToxicityModel, held: pd.DataFrame) -> ToxicityModel:
    """``model`` with the logistic curve from evidence to score put between the classes of ``held``."""
    toxic, ordinary = held.loc[held["toxic"] == 1, "x"], held.loc[held["toxic"] == 0, "x"]
    if toxic.empty or ordinary.empty:
        return model
    low, high = ordinary.quantile(0.995), toxic.quantile(0.02)
    middle, gap = max(low, (low + high) / 2, 0), max(abs(high - low), 1e-3)  # spares ordinary documents and empty ones
    slope = 6 / gap
    return replace(model, slope=slope, offset=-slope * middle)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1, higher for texts more like toxic documents.

    Null and empty texts get the score of no evidence.
    """
    return map_text(text, model.score, "double")

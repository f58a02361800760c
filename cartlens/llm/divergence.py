"""Judge text quality by how far a document's make-up lies from its language's.

Two histograms describe a text: its classes of characters and its common words.
Both are compared with the reference of the language, gathered from the whole
corpus, by the Jensen-Shannon distance.  Short texts have ragged histograms by
chance, so each test starts at a minimum length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.text import bound_batches, words_of

SYMBOLS = b"#*$%&|<>"
#: Classes of the bytes of a text; bytes from 128 belong to letters beyond ASCII.
CLASSES = ("space", "lower", "upper", "digit", "stop", "symbol", "other", "beyond")
CLASS_OF = np.full(256, CLASSES.index("other"), np.uint8)
for _name, _bytes in (("space", b" \t\n\r\v\f"), ("lower", bytes(range(97, 123))),
                      ("upper", bytes(range(65, 91))), ("digit", b"0123456789"), ("stop", b".,;:?'\"-()"),
                      ("symbol", SYMBOLS), ("beyond", bytes(range(128, 256)))):
    CLASS_OF[list(_bytes)] = CLASSES.index(_name)

#: A word is common from this share of all words of its language.
COMMON_SHARE = 0.005
#: Frequent words that a task keeps per language while it reads; far above 1 / COMMON_SHARE.
KEPT_WORDS = 20_000
#: A language has a reference from this many characters: with about 10,000 words, the share
#: of a common word has a standard error of a seventh.
LANGUAGE_CHARACTERS = 60_000


@dataclass(frozen=True)
class Limits:
    """Largest distances to the reference, and the lengths from which they hold."""

    characters: float = 0.28
    words: float = 0.35
    least_characters: int = 200
    least_words: int = 60


@dataclass(frozen=True)
class Reference:
    """Histograms of one language: shares of character classes, and of common words and the rest."""

    characters: np.ndarray
    places: dict[bytes, int]
    words: np.ndarray

    def distances(self, characters: np.ndarray, words: list[bytes]) -> tuple[float, float]:
        rest = len(self.places)
        places = [self.places.get(word, rest) for word in words]
        return (distance(characters, self.characters),
                distance(np.bincount(places, minlength=rest + 1), self.words))


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance, from 0 to 1, of a histogram to a reference."""
    own = counts / max(1, counts.sum())
    middle = (own + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        both = [np.where(p > 0, p * np.log2(p / middle), 0).sum() for p in (own, reference)]
    return float(np.sqrt(max(0.0, sum(both) / 2)))


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.bincount(CLASS_OF[codes], minlength=len(CLASSES))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without the punctuation around them."""
    return [word.strip(b".,;:?!'\"-()") for word in words_of(text and text.lower())]


def thinned(counts: Counter, keep: int) -> Counter:
    """The ``keep`` most frequent words, all counts lowered by that of the next one.

    A word is never counted too low by more than 1 / ``keep`` of all words read.
    """
    if len(counts) <= 4 * keep:
        return counts
    cut = sorted(counts.values(), reverse=True)[keep]
    return Counter({word: n - cut for word, n in counts.items() if n > cut})


def frequent_words(texts: DataFrame) -> dict[str, list[bytes]]:
    """Words that may be common in a language, a few hundred for each at most.

    Every task reports the words with a tenth of the share of common words in its texts.
    Added up, the reports miss less than that tenth of any word, and the error of ``thinned``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        totals: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = plain_words(text)
                counts.setdefault(lang, Counter()).update(words)
                totals[lang] += len(words)
            counts = {lang: thinned(found, KEPT_WORDS) for lang, found in counts.items()}
        reports = [(lang, word, n) for lang, found in counts.items() for word, n in found.items()
                   if n >= COMMON_SHARE / 10 * totals[lang]]
        yield pd.DataFrame(reports + [(lang, None, n) for lang, n in totals.items()], columns=["lang", "word", "n"])

    counted = texts.mapInPandas(count, "lang string, word binary, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n"))
    total = F.max(F.when(F.col("word").isNull(), F.col("n"))).over(Window.partitionBy("lang"))
    least = COMMON_SHARE * 0.9 - 1 / KEPT_WORDS
    found = counted.withColumn("total", total).where(F.col("word").isNotNull() & (F.col("n") >= least * F.col("total")))
    words: dict[str, list[bytes]] = {}
    for row in found.select("lang", "word").collect():  # at most 1 / least words per language
        words.setdefault(row["lang"], []).append(bytes(row["word"]))
    return words


def references(docs: DataFrame) -> dict[str, Reference]:
    """Reference histograms per language, counted over all rows (text, lang).

    Languages with too little text for stable histograms have none.
    """
    bound_batches()
    texts = docs.where("text is not null and lang is not null").select("text", "lang")
    languages = texts.groupBy("lang").agg(F.sum(F.length("text")).alias("size"))
    large = [row["lang"] for row in languages.where(F.col("size") >= LANGUAGE_CHARACTERS).collect()]
    texts = texts.where(F.col("lang").isin(large))
    places = {lang: {word: k for k, word in enumerate(sorted(words))}
              for lang, words in frequent_words(texts).items()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {lang: (np.zeros(len(CLASSES), np.int64), np.zeros(len(own) + 1, np.int64))
                for lang, own in places.items()}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang in sums:
                    own = places[lang]
                    sums[lang][0][:] += character_classes(text)
                    sums[lang][1][:] += np.bincount([own.get(w, len(own)) for w in plain_words(text)],
                                                    minlength=len(own) + 1)
        yield pd.DataFrame([(lang, kind, k, n) for lang, both in sums.items()
                            for kind, part in enumerate(both) for k, n in enumerate(part)],
                           columns=["lang", "kind", "place", "n"])

    counted = (texts.mapInPandas(count, "lang string, kind int, place int, n long")
               .groupBy("lang", "kind", "place").agg(F.sum("n").alias("n")).toPandas())
    return {lang: reference(own, places[lang]) for lang, own in counted.groupby("lang")}


def reference(counted: pd.DataFrame, places: dict[bytes, int]) -> Reference:
    """The reference of one language, with only those words that are common in all of it."""
    characters, words = (counted[counted["kind"] == kind].sort_values("place")["n"].to_numpy()
                         for kind in (0, 1))
    shares = words / max(1, words.sum())
    common = [word for word, k in places.items() if shares[k] >= COMMON_SHARE]
    kept = np.array([shares[places[word]] for word in common])
    return Reference(characters / max(1, characters.sum()),
                     {word: k for k, word in enumerate(common)}, np.append(kept, 1 - kept.sum()))


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of ``window`` words that the text has twice or more."""
    windows = list(zip(*(words[k:] for k in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = np.zeros(len(words) + 1, np.int64)
    for start, found in enumerate(windows):
        if counts[found] > 1:
            covered[start] += 1
            covered[start + window if start + window < len(covered) else -1] -= 1
    return int((np.cumsum(covered)[:len(words)] > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    seen, repeats = set(), 0
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.split():
            seen.add(line)
    return repeats


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, character_distance double, word_distance double, kept boolean")


def measure(text: str | None, lang: str | None, known: dict[str, Reference], limits: Limits) -> tuple:
    """The columns of ``MEASURES`` for one text."""
    text = text or ""
    words = words_of(text)
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    characters, plain = character_classes(text), plain_words(text)
    choices = list(known.values()) if lang is None else [known[lang]] if lang in known else []
    by_character, by_word = min((r.distances(characters, plain) for r in choices),
                                key=sum, default=(0.0, 0.0))
    strange = (by_character > limits.characters and len(text) >= limits.least_characters
               or by_word > limits.words and len(words) >= limits.least_words)
    return (len(words), sum(map(len, map(bytes.decode, words))), sum(map(text.count, SYMBOLS.decode())),
            repeated_lines(text), repeats, failed, by_character, by_word, not (failed or strange))


def quality(text: Column, lang: Column, known: dict[str, Reference], limits: Limits = Limits()) -> Column:
    """Struct of ``MEASURES`` for each text; null and empty texts have no words and fail.

    A text whose language is null is compared with the nearest reference.  One whose
    language has no reference only has to pass the rules on length and repeats.
    """
    names = [field.split()[0] for field in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, langs in batches:
            yield pd.DataFrame([measure(t, own, known, limits) for t, own in zip(texts, langs)], columns=names)

    return judge(text, lang)

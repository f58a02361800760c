"""Identify languages with binary classifiers and an error-correcting output code.

Each language has a codeword of bits.  One naive Bayes classifier of character
trigrams per bit tells the languages with a 1 from those with a 0.  The language
whose codeword agrees best with all bits wins, where a sure bit and a reliable
classifier weigh more; some wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import bound_batches

#: Trigrams are counted in this many buckets.
BUCKETS = 1 << 14
#: Evidence per trigram that counts as a sure bit.
SURE = 0.25
UNKNOWN = "und"


def trigram_buckets(text: str | None) -> np.ndarray:
    """Bucket of each trigram of lower-case UTF-8 bytes; digits and punctuation read as spaces."""
    raw = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "surrogatepass"), np.uint8)
    codes = np.where((raw >= 97) & (raw <= 122) | (raw >= 128), raw, 32).astype(np.uint32)
    mixed = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
    return mixed[codes[1:-1] != 32] >> np.uint32(32 - 14)


def code_of(languages: int) -> np.ndarray:
    """Codewords of -1 and 1, one row per language, all at the same distance from each other.

    They are rows of a Hadamard matrix: the parity of the common bits of row and column.
    """
    width = 1 << max(2, languages.bit_length())
    both = np.arange(1, languages + 1)[:, None] & np.arange(1, width)[None, :]
    return 1 - 2 * (np.bitwise_count(both) % 2).astype(np.int64)


@dataclass(frozen=True)
class CodewordModel:
    """Languages, their codewords, the trigram evidence for each bit and each bit's weight."""

    languages: list[str]
    code: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray

    def losses(self, text: str | None) -> np.ndarray:
        """Weighted mean loss of each language's codeword, 0 to 1."""
        margins = self.evidence[trigram_buckets(text)].mean(axis=0)
        agreement = np.clip(self.code * margins / SURE, -1, 1)
        return ((1 - agreement) / 2) @ self.weights

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language is nearly as close."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, False
        if not len(trigram_buckets(text)):
            return self.languages[0], 0.0, True
        losses = self.losses(text)
        first, *others = np.sort(losses)
        chances = np.exp(-20 * (losses - first))
        return (self.languages[int(np.argmin(losses))], float(1 / chances.sum()),
                bool(others and others[0] - first < 0.05))


def fit_codewords(labelled: DataFrame) -> CodewordModel:
    """Fit the classifiers of all bits on labelled rows (text, lang).

    One pass counts trigrams per language; a bit's classifier compares the mean
    shares of the languages on its two sides, so large languages don't drown
    small ones.  Rows with a null text or lang are ignored.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                sums[lang] += np.bincount(trigram_buckets(text), minlength=BUCKETS)
        for lang, found in sums.items():
            seen = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": found[seen]})

    bound_batches()
    counted = (labelled.select("text", "lang").dropna()
               .mapInPandas(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, counted["lang"]), counted["bucket"]] += counted["n"]
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = code_of(len(languages))
    ones, zeros = ((code.T == side) @ shares / np.maximum(1, (code.T == side).sum(axis=1, keepdims=True))
                   for side in (1, -1))
    evidence = np.where((ones > 0) & (zeros > 0), np.log(np.maximum(ones, 1e-300) / np.maximum(zeros, 1e-300)), 0)
    # A classifier is as reliable as its evidence is wide on the languages that it was fitted on.
    width = np.abs(shares @ evidence.T).mean(axis=0) if languages else np.ones(code.shape[1])
    return CodewordModel(languages, code, evidence.T.astype(np.float32), width / max(width.sum(), 1e-9))


def language(text: Column, model: CodewordModel) -> Column:
    """Struct (lang_pred, score, ambiguous) of each whole text.

    Texts that are null or have no letter get ``und`` and score 0.
    """
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def name(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return name(text)

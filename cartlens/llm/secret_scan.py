"""Find secrets in text: fixed credential patterns plus character Markov models.

Three patterns catch credentials with a telling form.  Other secrets have no
form but look random, so every remaining run of key characters is scored by two
first-order character chains, one fitted on random strings and one on ordinary
identifiers.  A stretch of a run whose log-likelihood ratio is high enough is a
secret too, whatever words are joined to it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import bounded_ids, map_text

#: Kinds of span in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ASSIGN_KEYWORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Characters of the shortest key without a telling form.
SHORTEST = 16
#: A run of characters that keys are written with.
KEY_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
WORD = re.compile(r"[A-Za-z0-9]+")
#: At most so many characters of a run beside a key, such as padding, belong to the key.
REST = 3
#: Words that names in programs are made of, whatever language a corpus is in.
CODE_WORDS = """access action active address array async base bounds buffer button cache call change child class client
    close code color column config connection content context control count create current data date default delete
    document domain element error event export factory field file filter format function get group handle header height
    html http id image import index info input interface item json key label last layer length level line link list load
    local log manager map max menu message method min mode model module name next node null number object of offset on
    open option out output page parent parse path pool position private process property public query queue read record
    remove render request reset response result retry role root row run save script select server service session set
    size sort source start state status stream string style system tag target task test text time timeout title to type
    update url user util value version view visible width window write xml""".split()
LETTER = re.compile(r"[A-Za-z]")
LETTERS = re.compile(r"[A-Za-z]{2,}")
#: Names that are made up from each sampled text.
NAMES = 10
SAMPLE_RUN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")

SPANS = "array<struct<kind string, start int, end int>>"
ALPHABET = 128


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character pair, random over ordinary."""

    pair_ratio: np.ndarray
    threshold: float

    def evidence(self, run: str) -> float:
        """Log-likelihood ratio of the stretch that looks most random."""
        codes = np.frombuffer(run.encode("ascii", "replace"), np.uint8)
        sums = np.concatenate(([0.0], np.cumsum(self.pair_ratio[codes[:-1], codes[1:]])))
        return float((sums - np.minimum.accumulate(sums)).max())

    def random_stretches(self, run: str) -> Iterator[tuple[int, int]]:
        """Start and end of each key in ``run``, widened to the separators around it."""
        codes = np.frombuffer(run.encode("ascii"), np.uint8)
        sums = np.concatenate(([0.0], np.cumsum(self.pair_ratio[codes[:-1], codes[1:]])))
        parts = [(0, len(run))]
        while parts:
            low, high = parts.pop()
            if high - low < SHORTEST:
                continue
            own = sums[low:high]
            last = int(np.argmax(own - np.minimum.accumulate(own)))
            first = int(np.argmin(own[:last + 1]))
            if own[last] - own[first] < self.threshold:
                continue
            start, end = whole_words(run, low + first, low + last + 1, low, high)
            start = low if start - low <= REST else start
            end = high if high - end <= REST else end
            if end - start >= SHORTEST:
                yield start, end
            else:
                start, end = low + first, low + last + 1
            parts += [(low, start), (end, high)]


def whole_words(run: str, start: int, end: int, low: int, high: int) -> tuple[int, int]:
    """The stretch widened to whole words between ``low`` and ``high``, or cut where it only grazes one."""
    words = [m.span() for m in WORD.finditer(run, low, high) if m.end() > start and m.start() < end]
    if len(words) > 1 and grazed(words[0], start, end):
        del words[0]
    if len(words) > 1 and grazed(words[-1], start, end):
        del words[-1]
    return (words[0][0], words[-1][1]) if words else (start, end)


def grazed(word: tuple[int, int], start: int, end: int) -> bool:
    """Whether the stretch holds a few characters of a word, and no more than half of it."""
    held = min(word[1], end) - max(word[0], start)
    return held <= REST and 2 * held <= word[1] - word[0]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the three credential patterns, leftmost and non-overlapping per kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def free_parts(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the spans ``taken``, in ascending order, leave of the span from ``start`` to ``end``."""
    for low, high in taken:
        if low < end and high > start:
            if low > start:
                yield start, low
            start = max(start, high)
    if start < end:
        yield start, end


def find_spans(text: str | None, model: RandomnessModel) -> list[tuple[str, int, int]]:
    """All secrets of one text by start, then kind; random runs never touch a pattern's span."""
    if not text:
        return []
    spans = base_spans(text)
    taken = sorted((start, end) for _, start, end in spans)
    for match in KEY_RUN.finditer(text):
        for low, high in free_parts(*match.span(), taken):
            spans += [("random", low + start, low + end) for start, end in model.random_stretches(text[low:high])
                      if LETTER.search(text, low + start, low + end)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def made_up_names(text: str) -> list[str]:
    """Identifiers, compound words, paths and URLs made of a text's words and of words from programs."""
    words = LETTERS.findall(text)
    names = []
    for k in range(0, len(words), max(1, len(words) // NAMES)):
        number = zlib.crc32(f"{k} {words[k]}".encode())
        parts = words[k:k + 2 + number % 4]
        if number % 3:  # two of three names are at least partly in the language of programs
            parts = [CODE_WORDS[(number >> shift) % len(CODE_WORDS)] for shift in (3, 9, 14, 19)] + parts[:number % 2]
        low = [part.lower() for part in parts]
        short = [low[0][:4].upper(), *(part.capitalize() for part in low[1:])]
        names += ["".join([low[0], *short[1:]]), "".join(short), "_".join(low).upper(), "_".join(low), "-".join(low),
                  "".join(low), "/" + "/".join(low), f"//www.{low[0]}.com/{'/'.join(low[1:])}/{'-'.join(low)}",
                  "".join(part.capitalize() for part in low) + low[0][:2].upper()]
    return names


def labelled_runs(docs: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """Labelled strings (value, is_random) to fit the two chains on.

    Ordinary strings are the runs of 8 or more key characters outside credential
    patterns, in at most ``sample_docs`` documents, and names made up from these texts.
    Random strings are digests of them, written in hexadecimal, base 64 or upper case
    like real keys.
    """
    chosen = bounded_ids(docs, "doc_id", sample_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")

    def ordinary(text: str | None) -> list[str]:
        taken = base_spans(text or "")
        return [m[0] for m in SAMPLE_RUN.finditer(text or "")
                if all(m.end() <= start or m.start() >= end for _, start, end in taken)] + made_up_names(text or "")

    runs = texts.select("doc_id", F.explode(map_text(F.col("text"), ordinary, "array<string>")).alias("value"))
    digest = F.unhex(F.sha2(F.concat_ws(":", "doc_id", "value"), 256))
    keys = F.array(F.lower(F.hex(digest)), F.base64(digest), F.upper(F.base64(digest)))
    return runs.select("value", F.lit(False).alias("is_random")).unionByName(
        runs.select(F.get(keys, F.pmod(F.crc32("value"), F.lit(3))).alias("value"), F.lit(True).alias("is_random")))


def fit_randomness(samples: DataFrame, false_alarms: float = 0.0005, least_threshold: float = 18.0) -> RandomnessModel:
    """Fit both character chains on labelled strings (value, is_random).

    A fifth of the strings is held out to set the threshold: at most the share
    ``false_alarms`` of the ordinary ones reach it, and it is never below
    ``least_threshold``.  Digits alone are never a secret of this kind, since order and
    phone numbers look the same.  Null values are ignored;
    without samples every ratio is zero and no run is called random.
    """
    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((2, ALPHABET * ALPHABET), np.int64)
        for batch in batches:
            for label in (0, 1):
                text = "\0".join(batch.loc[batch["is_random"] == bool(label), "value"])
                codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8).astype(np.int64)
                found[label] += np.bincount(codes[:-1] * ALPHABET + codes[1:], minlength=ALPHABET * ALPHABET)
        found = found.reshape(2, ALPHABET, ALPHABET)
        found[:, 0], found[:, :, 0] = 0, 0  # pairs of two strings
        label, first, second = np.nonzero(found)
        yield pd.DataFrame({"is_random": label.astype(bool), "first": first, "second": second, "n": found[found > 0]})

    held_out = F.pmod(F.xxhash64("value", F.lit(23)), F.lit(5)) == 0
    labelled = samples.select("value", "is_random").dropna()
    counted = (labelled.where(~held_out)
               .mapInPandas(count_pairs, "is_random boolean, first int, second int, n long")
               .groupBy("is_random", "first", "second").agg(F.sum("n").alias("n")))
    counts = np.full((2, ALPHABET, ALPHABET), 0.5)
    for row in counted.collect():  # at most 2 x 128 x 128 rows
        counts[int(row["is_random"]), row["first"], row["second"]] += row["n"]
    chains = np.log(counts / counts.sum(axis=2, keepdims=True))
    model = RandomnessModel(chains[1] - chains[0], least_threshold)
    ordinary = labelled.where(held_out & ~F.col("is_random")).select(
        map_text(F.col("value"), model.evidence, "double").alias("x")).agg(
        F.percentile_approx("x", 1 - false_alarms, 100_000)).first()[0]
    return replace(model, threshold=max(least_threshold, ordinary or 0.0))


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Array of (kind, start, end) of the secrets in ``text``; code points, end exclusive.

    Null and empty texts have none.
    """
    return map_text(text, lambda value: [
        {"kind": kind, "start": start, "end": end}
        for kind, start, end in find_spans(value, model)], SPANS)


def redact(text: Column, model: RandomnessModel, mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; touching secrets become one mark."""
    def clean(value: str | None) -> str | None:
        pieces, done = [], 0
        for _, start, end in find_spans(value, model):
            if start > done or not pieces:
                pieces += [value[done:start], mark]
            done = max(done, end)
        return "".join([*pieces, value[done:]]) if pieces else value

    return map_text(text, clean, "string")

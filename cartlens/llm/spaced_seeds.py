"""Find benchmark passages in documents with spaced-seed hashes.

Five words at fixed distances are hashed together at every place of a text, so a
passage is still found after some of its words were replaced.  Where a document and
a benchmark item have the same hash, the two texts are laid over each other and the
overlap around the hit is measured.  Items of a few words are matched as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import map_text

#: Places of the words that are hashed together.  However the different words lie in an
#: overlap that counts, the words of one of these masks are all equal somewhere in it.
MASKS = ((0, 1, 3, 4, 5), (0, 1, 4, 6, 8))
#: An overlap has this many equal words at least, and this share of equal words.  In an item
#: of fewer words, all are equal.
LEAST_WORDS = 12
LEAST_SHARE = 0.8
#: Words of benchmark text that one index holds; a larger benchmark has several.
INDEX_WORDS = 1_000_000

#: Odd multipliers that mix the position into a word's hash.
MIXERS = np.array([pow(0x9E3779B97F4A7C15, 2 * k + 1, 1 << 64) for k in range(LEAST_WORDS)], np.uint64)
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
FILTER_BITS = 20

OVERLAPS = "array<struct<item_id long, equal_words int, overlap_words int, first_word int>>"


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of each word of a text, without case and ASCII punctuation."""
    plain = (text or "").lower().encode("utf-8", "surrogatepass").translate(None, PUNCTUATION)
    words = plain.split()
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the words under ``mask`` at each place where it fits into the text."""
    places = max(0, len(words) - mask[-1])
    mixed = [words[k:k + places] * MIXERS[k] for k in mask]
    return reduce(np.add, mixed) * MIXERS[len(mask) - 1]


def masks_of(words: int) -> tuple[tuple[int, ...], ...]:
    """Masks that find an item of so many words."""
    return MASKS if words >= LEAST_WORDS else (tuple(range(words)),) if words else ()


@dataclass(frozen=True)
class SeedIndex:
    """Seeds of some benchmark items, sorted by hash, with the place of each."""

    masks: list[tuple[int, ...]]
    item_ids: list[int]
    items: list[np.ndarray]
    hashes: np.ndarray
    item_of: np.ndarray
    place_of: np.ndarray
    filter: np.ndarray

    @staticmethod
    def of(items: list[tuple[int, str]]) -> SeedIndex:
        words = [word_hashes(text) for _, text in items]
        seeds = [(item, seed_hashes(w, mask)) for item, w in enumerate(words) for mask in masks_of(len(w))]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(found for _, found in seeds)])
        item_of = np.repeat(np.array([item for item, _ in seeds], np.int64), [len(found) for _, found in seeds])
        place_of = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(found)) for _, found in seeds)])
        order = np.argsort(hashes, kind="stable")
        known = np.zeros(1 << FILTER_BITS, bool)
        known[hashes >> np.uint64(64 - FILTER_BITS)] = True
        masks = sorted({mask for w in words for mask in masks_of(len(w))})
        return SeedIndex(masks, [i for i, _ in items], words, hashes[order], item_of[order],
                         place_of[order], known)

    def overlaps(self, text: str | None) -> list[dict]:
        """The longest overlap of ``text`` with each benchmark item that it shares a passage with."""
        words = word_hashes(text)
        shifts: set[tuple[int, int]] = set()
        for mask in self.masks:
            seeds = seed_hashes(words, mask)
            place = np.flatnonzero(self.filter[seeds >> np.uint64(64 - FILTER_BITS)])
            start, end = (np.searchsorted(self.hashes, seeds[place], side) for side in ("left", "right"))
            shifts.update((int(self.item_of[k]), int(at - self.place_of[k]))
                          for at, a, b in zip(place, start, end) for k in range(a, b))
        best: dict[int, dict] = {}
        for item, shift in shifts:
            overlap = best_overlap(words, self.items[item], shift)
            if overlap and overlap[0] > best.get(item, {"equal_words": 0})["equal_words"]:
                best[item] = dict(zip(("item_id", "equal_words", "overlap_words", "first_word"),
                                      (self.item_ids[item], *overlap)))
        return [best[item] for item in sorted(best)]


def best_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Equal words, length and start of the best stretch with ``item`` laid at ``shift``.

    The best stretch has the most equal words of all in which ``LEAST_SHARE`` of the words
    are equal, so text around an overlap never hides it.
    """
    start, end = max(0, shift), min(len(words), shift + len(item))
    equal = words[start:end] == item[start - shift:end - shift]
    same = np.concatenate(([0], np.cumsum(equal)))
    # A stretch has the share if its different words, each at this price, don't outweigh the equal ones.
    price = round(LEAST_SHARE / (1 - LEAST_SHARE))
    balance = (1 + price) * same - price * np.arange(len(same))
    # For each end, the first start whose balance is no higher.
    firsts = np.searchsorted(-np.minimum.accumulate(balance), -balance)
    last = int(np.argmax(same - same[firsts]))
    first = int(firsts[last])
    if same[last] - same[first] < max(1, min(LEAST_WORDS, len(item))):
        return None
    first += int(np.argmax(equal[first:last]))
    return int(same[last] - same[first]), last - first, start + first


def seed_indexes(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes over all items (item_id, text) of a benchmark, each of bounded size."""
    items, held = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        items.append((row["item_id"], row["text"]))
        held += len(row["text"].split())
        if held >= INDEX_WORDS:
            yield SeedIndex.of(items)
            items, held = [], 0
    if items:
        yield SeedIndex.of(items)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id and the size and place of the overlap.

    One row per document and item that share a passage.  The benchmark, a stated
    query set, is compared with all documents, one index at a time.  Null and
    empty texts share none.
    """
    parts = [docs.select("doc_id", F.explode(map_text(F.col("text"), index.overlaps, OVERLAPS)).alias("leak"))
             .select("doc_id", "leak.*") for index in seed_indexes(benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, equal_words int, overlap_words int, first_word int")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, shortest_item: int = 8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Items of fewer than ``shortest_item`` words, such as an answer "Yes", are in many
    texts by chance and drop no document.  Rows without a doc_id or text, repeated rows
    and further columns are kept as they are; an empty benchmark drops nothing.
    """
    def clean(index: SeedIndex) -> Callable[[str | None], bool]:
        return lambda text: not index.overlaps(text)

    words = map_text(F.col("text"), lambda text: len(word_hashes(text)), "int")
    for index in seed_indexes(benchmark.where(words >= shortest_item)):
        docs = docs.where(map_text(F.col("text"), clean(index), "boolean"))
    return docs

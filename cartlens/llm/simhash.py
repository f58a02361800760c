"""Find near copies by SimHash fingerprints that differ in a few bits.

Two fingerprints that differ in at most two bits agree on at least two of their
four 16-bit blocks.  Joining on every pair of blocks therefore brings all close
fingerprints together, and the Hamming distance is then checked.  Only distinct
fingerprints are compared, so exact copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlens.llm.components import connected
from cartlens.llm.text import map_text, words_of

SEED = 42
BLOCK_BITS = 16
MAX_BITS = 2
#: Fingerprints that share two blocks are compared in one go up to this number.
CROWD = 512
#: Shingles hashed at a time, which bounds the memory of very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the shingles of a text, as a signed integer.

    A bit is set if more than half of the shingles' hashes have it, repeats
    counted.  A text with fewer words is one shingle; one without words gives 0.
    """
    words = words_of(text and text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        n = min(CHUNK, total - start)
        hashes = np.fromiter(map(xxh64_intdigest, islice(shingles, n), repeat(SEED)), "<u8", n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def block_keys(print_: Column) -> Column:
    """One key (pair of blocks, their bits) for each choice of two of the four blocks."""
    block = (1 << BLOCK_BITS) - 1
    masks = [block << BLOCK_BITS * a | block << BLOCK_BITS * b for a, b in combinations(range(4), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*(F.struct(F.lit(k).alias("blocks"), print_.bitwiseAND(F.lit(mask)).alias("bits"))
                     for k, mask in enumerate(signed)))


def forest(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links between fingerprints at most ``MAX_BITS`` apart: enough to connect all such, no more."""
    unsigned = prints.view(np.uint64)
    close = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= MAX_BITS
    left, links = np.ones(len(prints), bool), []
    for root in range(len(prints)):
        edge = [root] if left[root] else []
        left[root] = False
        while edge:
            at = edge.pop()
            found = np.flatnonzero(close[at] & left)
            left[found] = False
            links += [(int(prints[at]), int(prints[k])) for k in found]
            edge += found.tolist()
    return links


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``print`` at most two bits apart.

    Fingerprints sharing two blocks are compared directly, unless they are a
    crowd.  Members of a crowd are linked through the fingerprints at distance
    one: two that are at most two bits apart have such a neighbour in common, and
    at most 65 fingerprints share one, so no group grows with the data.
    """
    keys = prints.select("print", F.explode(block_keys(F.col("print"))).alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    crowds = sizes.where(F.col("n") > CROWD).select("key")
    small = keys.join(sizes.where(F.col("n") <= CROWD).select("key"), "key", "left_semi")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for prints in batch["prints"] for pair in forest(np.asarray(prints, np.int64))]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    direct = (small.groupBy("key").agg(F.collect_list("print").alias("prints"))
              .select("prints").mapInPandas(link, "a long, b long"))

    flips = [0, *(1 << k for k in range(63)), -(1 << 63)]
    crowd = keys.join(crowds, "key", "left_semi").select("print").distinct()
    around = crowd.select("print", F.explode(F.array(*(
        F.col("print").bitwiseXOR(F.lit(flip)) for flip in flips))).alias("neighbour"))
    shared = around.groupBy("neighbour").agg(F.collect_list("print").alias("prints")).where(
        F.size("prints") > 1)
    through = shared.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
    return direct.unionByName(through.where("a <> b"))


def near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Groups of near copies: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached by links, its own
    included.  Every row of ``docs`` gives a row; a null doc_id is grouped like
    any other but never names a group, unless the group has no other id.
    """
    prints = docs.select("doc_id", map_text(
        F.col("text"), lambda text: fingerprint(text, shingle_words), "long").alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    labels = connected(close_links(nodes.select("print")))
    linked = nodes.join(labels, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    ids = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(ids, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Rows that share a doc_id are one document and stay or go together; rows
    without a doc_id stay.
    """
    copies = near_copies(docs, shingle_words).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)

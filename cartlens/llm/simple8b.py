"""Pack token ids into 64-bit words with Simple-8b coding.

The upper 4 bits of a word are its selector, the other 60 hold as many ids as fit
at one width: 60 ids of 1 bit, 30 of 2, and so on down to one of 60.  An id beyond
60 bits takes a second word, the escape, with its upper 4 bits.  Words never cross
the blocks into which the ids are cut, so that all blocks are packed side by side
and a reader can start at any of them.
"""

from __future__ import annotations

import struct

import numpy as np

PAYLOAD = 60
#: Ids in a word, by selector: every count whose ids fill the payload best.
COUNTS = np.array(sorted({PAYLOAD // width for width in range(1, PAYLOAD + 1)}, reverse=True))
WIDTHS = PAYLOAD // COUNTS
#: Selector of a word with the upper bits of the id before it.
ESCAPE = len(COUNTS)
#: Ids that a word adds, by selector.
ADDS = np.array([*COUNTS, 0])
#: Selector with the narrowest ids that hold so many bits; wider ids need the escape.
SELECTOR_OF_BITS = np.minimum(np.searchsorted(WIDTHS, np.arange(66)), ESCAPE - 1).astype(np.uint8)
#: Ids of a block; only the last block may have fewer.
BLOCK = 128

#: Mark, ids per block, ids and words; then a word number per block and the words.
HEADER = struct.Struct("<4sIQQ")
MARK = b"s8b1"


def fitting_selectors(ids: np.ndarray) -> np.ndarray:
    """Best selector for a word that starts at each id, with a row per block."""
    blocks = -(-len(ids) // BLOCK)
    # Ids behind the end of a block fit no word.
    least = np.full((blocks, BLOCK + PAYLOAD), 255, np.uint8)
    flat = np.full(blocks * BLOCK, 255, np.uint8)
    flat[:len(ids)] = SELECTOR_OF_BITS[np.frexp(ids.astype(float))[1]]
    least[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    best, widest, held = np.full((blocks, BLOCK), ESCAPE - 1, np.uint8), least, 1
    for selector in range(ESCAPE - 2, -1, -1):  # more and more ids, narrower and narrower
        count = int(COUNTS[selector])
        # The widest of ``count`` ids, from two runs of ``held`` ids that cover them.
        runs = widest.shape[1] - (count - held)
        widest, held = np.maximum(widest[:, :runs], widest[:, count - held:]), count
        fits = widest[:, :BLOCK] <= selector
        if not fits.any():
            break
        best[fits] = selector
    return best


def word_starts(best: np.ndarray, n_ids: int) -> np.ndarray:
    """Places of the ids with which words start, in order: all blocks take one step at a time."""
    starts = np.zeros(best.shape, bool)
    block, at = np.arange(len(best)), np.zeros(len(best), np.int64)
    size = np.minimum(n_ids - block * BLOCK, BLOCK)
    while len(block):
        starts[block, at] = True
        at = at + COUNTS[best[block, at]]
        more = at < size[block]
        block, at = block[more], at[more]
    return np.flatnonzero(starts)


def pack(ids: np.ndarray) -> bytes:
    """Ids (unsigned, up to 64 bits) as a header, the first word of each block, and words."""
    ids = np.ascontiguousarray(ids, np.uint64)
    best = fitting_selectors(ids)
    starts = word_starts(best, len(ids))
    selectors = best.ravel()[starts]
    large = ids[starts] >> np.uint64(PAYLOAD)
    escaped = (selectors == ESCAPE - 1) & (large > 0)
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        steps = np.arange(COUNTS[selector])
        shifts = (steps * WIDTHS[selector]).astype(np.uint64)
        payload = np.bitwise_or.reduce(ids[starts[own][:, None] + steps] << shifts, axis=1)
        payload &= np.uint64((1 << PAYLOAD) - 1)
        words[place[own]] = payload | np.uint64(int(selector) << PAYLOAD)
    words[place[escaped] + 1] = large[escaped] | np.uint64(ESCAPE << PAYLOAD)
    first = place[starts % BLOCK == 0]
    return b"".join([HEADER.pack(MARK, BLOCK, len(ids), len(words)), first.astype("<u4").tobytes(),
                     words.astype("<u8").tobytes()])


def unpack_words(words: np.ndarray) -> np.ndarray:
    """All ids of some whole blocks, one selector at a time."""
    selectors = (words >> np.uint64(PAYLOAD)).astype(np.int64)
    adds = ADDS[selectors]
    ends = np.cumsum(adds)
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors[selectors < ESCAPE]):
        own = selectors == selector
        steps = np.arange(COUNTS[selector])
        shifts = (steps * WIDTHS[selector]).astype(np.uint64)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        ids[(ends - adds)[own][:, None] + steps] = (words[own][:, None] >> shifts) & mask
    escapes = selectors == ESCAPE
    ids[ends[escapes] - 1] |= words[escapes] << np.uint64(PAYLOAD)
    return ids


def unpack(packed: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``end``; only their blocks are decoded."""
    mark, block, n_ids, n_words = HEADER.unpack_from(packed)
    if mark != MARK:
        raise ValueError("not a list of packed ids")
    end = n_ids if end is None else min(end, n_ids)
    if start >= end:
        return np.zeros(0, np.uint64)
    blocks = -(-n_ids // block)
    first = np.frombuffer(packed, "<u4", blocks, HEADER.size)
    words = np.frombuffer(packed, "<u8", n_words, HEADER.size + 4 * blocks)
    low, high = start // block, -(-end // block)
    ids = unpack_words(words[first[low]:first[high] if high < blocks else n_words])
    return ids[start - low * block:end - low * block]

"""Simple-8b: ids packed into 64-bit words, each with a selector saying how many it holds.

The upper four bits of a word select one of the layouts in COUNTS and WIDTHS; the last layout,
one id of up to 60 bits, is the escape for ids that fit no other. Ids are packed in blocks of
BLOCK_IDS, every block starting a new word, so all blocks are encoded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 256
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packs texts' ids (each range of ``bounds`` holds one or more) into words.

    Returns the words, the range of blocks of each text and the first word of each block, with
    the number of words at the end.
    """
    sizes = np.diff(bounds)
    blocks = np.r_[0, np.cumsum(-(-sizes // BLOCK_IDS))]
    first = np.repeat(bounds[:-1] - BLOCK_IDS * blocks[:-1], np.diff(blocks)) + BLOCK_IDS * np.arange(blocks[-1])
    last = np.minimum(first + BLOCK_IDS, np.repeat(bounds[1:], np.diff(blocks)))

    bits = np.zeros(len(ids) + COUNTS[0], np.uint8)
    bits[: len(ids)] = np.frexp(ids.astype(np.float64))[1]
    layout = np.full(len(ids), len(COUNTS) - 1, np.uint8)
    widest, reach = bits, 1
    for k in range(len(COUNTS) - 2, -1, -1):
        while reach < COUNTS[k]:  # the widest of the next ``reach`` ids
            step = min(reach, COUNTS[k] - reach)
            widest = np.maximum(widest[:-step], widest[step:])
            reach += step
        fits = widest[: len(ids)] <= WIDTHS[k]
        if not fits.any():
            break
        layout[fits] = k

    starts, takes = [], []
    at, end = first, last
    while len(at):
        take = np.minimum(COUNTS[layout[at]], end - at)
        starts.append(at)
        takes.append(take)
        at = at + take
        going = at < end
        at, end = at[going], end[going]
    starts, takes = np.concatenate(starts), np.concatenate(takes)
    order = np.argsort(starts)
    starts, takes = starts[order], takes[order]
    chosen = layout[starts].astype(np.int64)
    begin = np.cumsum(takes) - takes
    lane = np.arange(len(ids)) - np.repeat(begin, takes)
    shifted = ids.astype(np.uint64) << (lane * np.repeat(WIDTHS[chosen], takes)).astype(np.uint64)
    words = np.bitwise_or.reduceat(shifted, begin) | (chosen.astype(np.uint64) << np.uint64(60))
    return words, blocks, np.r_[np.searchsorted(starts, first), len(starts)]


def unpack(words: np.ndarray, block_starts: np.ndarray, block_sizes: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks, from the first word and the number of ids of each."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[chosen]
    before = np.r_[0, np.cumsum(counts)]
    word = np.repeat(np.arange(len(words)), counts)
    slot = np.arange(before[-1])
    shift = (slot - before[word]) * WIDTHS[chosen][word]
    mask = (np.uint64(1) << WIDTHS[chosen].astype(np.uint64)) - np.uint64(1)
    values = (words[word] >> shift.astype(np.uint64)) & mask[word]
    lengths = np.diff(np.r_[before[block_starts], before[-1]])
    return values[slot - np.repeat(before[block_starts], lengths) < np.repeat(block_sizes, lengths)]

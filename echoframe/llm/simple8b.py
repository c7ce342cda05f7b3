"""Word-aligned packing of unsigned integers, after Simple-8b.

A stream is a run of 64-bit words. The top four bits of a word select how many
values share its other 60 bits: selector 1 holds 60 values of one bit, selector
14 one value of 60 bits. Selector 15 is an escape: the next word is one value of
64 bits, written as it is. Values are packed in blocks of ``BLOCK`` values, and
the words of each block are counted, so blocks can be packed and read side by
side with array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
ESCAPE = 15
#: Values in a word, by selector; selector 0 is not used.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
#: Bits of each of these values.
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64])


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    high = values >> np.uint64(32)
    low = np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    return np.where(high > 0, np.frexp(high.astype(np.float64))[1] + 32, low).astype(np.uint8)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` (uint64) as words (uint64), and the number of words of each block."""
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.zeros((blocks, BLOCK + 60), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:len(values)] = values
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    size = np.full(blocks, BLOCK)
    size[-1] = len(values) - (blocks - 1) * BLOCK

    # The selector at each position: the first whose values all fit; a word may
    # run past the end of its block, where the padding is zero.
    widest = bits = _bit_lengths(padded)
    selector = np.full((blocks, BLOCK), ESCAPE)
    for choice in range(14, 0, -1):
        # The widest of so many values, from that of fewer.
        more = COUNTS[choice] - (bits.shape[1] - widest.shape[1] + 1)
        widest = np.maximum(widest[:, :widest.shape[1] - more], widest[:, more:])
        selector[widest[:, :BLOCK] <= WIDTHS[choice]] = choice

    # All blocks advance by one word at a time.
    words = np.zeros((blocks, 2 * BLOCK), np.uint64)
    used, at, open_ = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64), np.arange(blocks)
    while len(open_):
        here, chosen = at[open_], selector[open_, at[open_]]
        word = chosen.astype(np.uint64) << np.uint64(60)
        for choice in np.unique(chosen):
            rows = chosen == choice
            if choice == ESCAPE:
                words[open_[rows], used[open_[rows]] + 1] = padded[open_[rows], here[rows]]
                continue
            lanes = np.arange(COUNTS[choice])
            parts = padded[open_[rows, None], here[rows, None] + lanes]
            word[rows] |= np.bitwise_or.reduce(parts << (lanes * WIDTHS[choice]).astype(np.uint64), axis=1)
        words[open_, used[open_]] = word
        used[open_] += 1 + (chosen == ESCAPE)
        at[open_] += COUNTS[chosen]
        open_ = open_[at[open_] < size[open_]]
    return words[np.arange(2 * BLOCK) < used[:, None]], used


def unpack(words: np.ndarray, block_words: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values packed in ``words``; the inverse of :func:`pack`."""
    blocks = len(block_words)
    out = np.zeros((blocks, BLOCK + 60), np.uint64)
    end = np.cumsum(block_words)
    word_at, at, open_ = end - block_words, np.zeros(blocks, np.int64), np.arange(blocks)
    while len(open_):
        word = words[word_at[open_]]
        chosen = (word >> np.uint64(60)).astype(np.int64)
        for choice in np.unique(chosen):
            rows = open_[chosen == choice]
            if choice == ESCAPE:
                out[rows, at[rows]] = words[word_at[rows] + 1]
                continue
            lanes = np.arange(COUNTS[choice])
            mask = (np.uint64(1) << np.uint64(WIDTHS[choice])) - np.uint64(1)
            out[rows[:, None], at[rows, None] + lanes] = (
                word[chosen == choice, None] >> (lanes * WIDTHS[choice]).astype(np.uint64)) & mask
        word_at[open_] += 1 + (chosen == ESCAPE)
        at[open_] += COUNTS[chosen]
        open_ = open_[word_at[open_] < end[open_]]
    return out[:, :BLOCK].reshape(-1)[:count]

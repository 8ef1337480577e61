"""Simple-8b (Anh and Moffat, 2010): each 64-bit word has a 4-bit selector and packs ids into a 60-bit payload.

Selector 0 marks an escape word, which stores only the top four bits of the id in the next word, so that any unsigned
64-bit id can be encoded. Each block of `IDS_PER_BLOCK` ids is word-aligned, so blocks can be located and decoded
independently.
"""

import numpy as np

from assayflow.functions.segments import offsets_of

IDS_PER_BLOCK = 1024
ESCAPE_SELECTOR = 0
PAYLOAD_BITS = 60
# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)


def _greedy_selectors(ids: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most ids without crossing a block boundary."""
    padding = np.full(SELECTOR_COUNTS.max(), 255, np.uint8)
    max_widths = np.concatenate(
        [np.frexp(ids.astype(float))[1].astype(np.uint8), padding]
    )
    remaining = np.resize(np.arange(IDS_PER_BLOCK, 0, -1, dtype=np.int16), len(ids))
    selectors = np.full(len(ids), len(SELECTOR_COUNTS) - 1, np.uint8)
    window_size = 1
    # If a run of ids fits in a word, so does any prefix. `max_widths` is the maximum bit width of the next `count` ids.
    for count, bits in zip(SELECTOR_COUNTS[-2:0:-1].tolist(), SELECTOR_BITS[-2:0:-1]):
        max_widths = np.maximum(
            max_widths[: window_size - count], max_widths[count - window_size :]
        )
        window_size = count
        selectors -= (max_widths[: len(ids)] <= bits) & (remaining >= count)
    return selectors


def _bit_offsets(selectors: np.ndarray) -> np.ndarray:
    """Return the bit offset of each id within its word, given the words' selectors."""
    counts = SELECTOR_COUNTS[selectors]
    offsets = offsets_of(counts)
    # A word holds fewer than 256 ids, so the low byte of each position is enough.
    positions = np.arange(offsets[-1]).astype(np.uint8) - np.repeat(
        offsets[:-1].astype(np.uint8), counts
    )
    return positions * np.repeat(SELECTOR_BITS[selectors], counts)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids greedily and return the encoded words and the word offset of each block."""
    ids = ids.astype(np.uint64)
    selectors = _greedy_selectors(ids)
    is_word_start = np.zeros(len(ids), bool)
    cursors = block_starts = np.arange(0, len(ids), IDS_PER_BLOCK)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % IDS_PER_BLOCK > 0) & (cursors < len(ids))]

    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    top_bits = ids[starts] >> PAYLOAD_BITS
    payloads = np.bitwise_or.reduceat(
        (ids & (2**PAYLOAD_BITS - 1)) << _bit_offsets(selectors), starts
    )
    words = selectors.astype(np.uint64) << PAYLOAD_BITS | payloads
    escaped = np.flatnonzero(top_bits)
    block_offsets = np.searchsorted(starts, block_starts)
    return np.insert(
        words, escaped, top_bits[escaped]
    ), block_offsets + np.searchsorted(escaped, block_offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the ids from any sequence of complete blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.intp)
    counts = SELECTOR_COUNTS[selectors]
    masks = (np.uint64(1) << SELECTOR_BITS) - 1
    ids = (np.repeat(words, counts) >> _bit_offsets(selectors)) & np.repeat(
        masks[selectors], counts
    )
    escapes = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    ids[offsets_of(counts)[escapes]] |= words[escapes] << PAYLOAD_BITS
    return ids

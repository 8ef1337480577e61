"""Core algorithms for passage search: compact windows (Feng and Deng, 2021) and an interval join over them."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from assayflow.functions.segments import offsets_of, ranges

# Expected number of random hashes per subsequence that fall below the candidate minimum threshold.
SMALL_VALUES_PER_SUBSEQUENCE = 6


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passages of `words` words are near-duplicates if the Jaccard similarity of their shingle sets reaches `similarity`.

    Two passages are compared if at least `agreeing` of their `hashes` MinHash values match. With the defaults, recall
    is 99.8% for pairs at the similarity threshold.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    agreeing: int = 2

    def __post_init__(self):
        in_range = (
            1 <= self.shingle_words <= self.words < 2**12
            and 1 <= self.agreeing <= self.hashes < 2**8
        )
        if not in_range or not 0 < self.similarity <= 1:
            raise ValueError(f"impossible settings: {self}")

    @property
    def length(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.words - self.shingle_words + 1

    def most_sizes(self) -> np.ndarray:
        """For each intersection size, return the largest sum of two set sizes that meets the similarity threshold."""
        overlap, union = np.ogrid[: self.length + 1, 1 : 2 * self.length + 1]
        max_sizes = overlap[:, 0] + np.count_nonzero(
            overlap / union >= self.similarity, axis=1
        )
        return max_sizes.clip(0, 2 * self.length).astype(np.int16)


def _candidate_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Return the positions of values below the threshold, plus all positions in gaps of `length` or more without one."""
    is_candidate = (
        values <= (2**64 - 1) * min(SMALL_VALUES_PER_SUBSEQUENCE, length) // length
    )
    gap_starts = np.concatenate([[0], np.flatnonzero(is_candidate) + 1])
    gap_lengths = np.diff(gap_starts, append=len(values) + 1) - 1
    is_candidate[
        ranges(gap_starts[gap_lengths >= length], gap_lengths[gap_lengths >= length])
    ] = True
    return np.flatnonzero(is_candidate)


def compact_windows(
    values: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Group all subsequences of `length` values by their minimum, traversing each sequence's Cartesian tree top-down.

    A node is the minimum of its range, and so of every subsequence in the range that includes it. Its children
    are the ranges on either side, which are visited only if they are long enough. For each window, returns the
    node's position and the first and last start of its subsequences. There are about 2 / `length` windows per value.

    Tied minima split their range in the same step, and share a window while they are at most `length` apart, so that
    repetitive text produces neither a deep tree nor many windows.
    """
    low = offsets[:-1]
    high = offsets[1:]
    windows = [np.empty((3, 0), np.int64)]
    candidates = _candidate_minima(values, length)
    # For each range [low, high), [begin, end) is the slice of candidate minima that lie within it.
    candidate_values = values[candidates]
    begin = candidates.searchsorted(low)
    end = candidates.searchsorted(high)
    while len(active := np.flatnonzero(high - low >= length)):
        low = low[active]
        high = high[active]
        begin = begin[active]
        end = end[active]
        bounds = offsets_of(end - begin)
        range_ids = np.arange(len(active)).repeat(end - begin)
        candidate_indices = (begin - bounds[:-1])[range_ids] + np.arange(len(range_ids))
        range_values = candidate_values[candidate_indices]
        minima = np.flatnonzero(
            range_values == np.minimum.reduceat(range_values, bounds[:-1])[range_ids]
        )
        min_pos, node = (
            candidates[selected := candidate_indices[minima]],
            range_ids[minima],
        )

        is_boundary = np.concatenate([[True], node[1:] > node[:-1], [True]])
        (first_minima,), (last_minima,) = np.nonzero(is_boundary[:-1]), np.nonzero(
            is_boundary[1:]
        )
        left_low = np.append(0, min_pos[:-1] + 1)
        left_begin = np.append(0, selected[:-1] + 1)
        left_low[first_minima], left_begin[first_minima] = low, begin
        is_boundary[:-1] |= min_pos - left_low >= length
        group_starts = np.flatnonzero(is_boundary[:-1])
        group_ends = np.flatnonzero(is_boundary[1:])
        first = np.maximum(low[node], min_pos - length + 1)[group_starts]
        last = np.minimum(min_pos, high[node] - length)[group_ends]
        windows.append(np.array([min_pos[group_starts], first, last]))
        low = np.concatenate([left_low, min_pos[last_minima] + 1])
        high = np.concatenate([min_pos, high])
        begin = np.concatenate([left_begin, selected[last_minima] + 1])
        end = np.concatenate([selected, end])
    return tuple(np.hstack(windows))


def find_overlapping_intervals(
    hash_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, group_size: int
) -> np.ndarray:
    """Return every combination of `group_size` intervals that share a point, each as a column of interval indices.

    Intervals must be sorted by `starts`, and those of the same hash function must not overlap. At any start point,
    only the most recently started interval of each hash function therefore needs to be checked.
    """
    unique_starts = np.unique(starts)
    covering = []
    matches = [np.empty((group_size, 0), np.int64)]
    for indices in (
        np.flatnonzero(hash_ids == hash_id) for hash_id in np.unique(hash_ids)
    ):
        latest = indices[np.searchsorted(starts[indices], unique_starts, "right") - 1]
        covering.append(
            np.where(
                (starts[latest] <= unique_starts) & (unique_starts <= ends[latest]),
                latest,
                -1,
            )
        )
    for members in map(np.array, combinations(covering, group_size)):
        matches.append(
            members[
                :,
                (members >= 0).all(axis=0)
                & (starts[members].max(axis=0) == unique_starts),
            ]
        )
    return np.hstack(matches)

"""Exact comparison of *tiles*: text excerpts that contain up to 64 subsequences, one starting at each word.

A set of start positions within a tile is stored as a 64-bit mask. Two tiles are compared across all pairs of their
subsequences at once, so insertions and deletions need no alignment.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, rank

from assayflow.functions.segments import offsets_of, ranges, run_offsets, splitmix64
from assayflow.llm.arrays import factorize, from_arrow_binary, segment_ids
from assayflow.llm.compact_windows import PassageSearchConfig
from assayflow.llm.joins import HotKeys, salted_join
from assayflow.llm.scratch import stored
from assayflow.llm.texts import Words, map_chunks

STARTS_PER_TILE = 64
# Bytes of text compared per chunk, small enough to keep the overlap tables in the CPU cache.
COMPARISON_CHUNK_BYTES = 2**17


def stirred(hashes: np.ndarray) -> np.ndarray:
    """Apply a cheap bijective mix that gives already random hashes an unrelated sort order."""
    mixed = hashes >> 32
    mixed ^= hashes
    mixed *= 0x9E3779B97F4A7C15
    return mixed


def _word_hashes(words: Words) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte blocks. Several times faster than a dictionary."""
    blocks = np.ndarray(
        len(words.data),
        "<u8",
        np.append(words.data, np.zeros(8, np.uint8)),
        strides=(1,),
    )

    def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (8 * (8 - remaining_bytes).clip(0)).view(np.uint64)
        return splitmix64(
            (blocks[starts] << unused_bits) + stirred(remaining_bytes.view(np.uint64))
        )

    sizes = words.ends - words.starts
    hashes, (long_words,) = hash_blocks(words.starts, sizes), np.nonzero(sizes > 8)
    extra_blocks = (sizes[long_words] - 1) // 8
    word_idx = long_words.repeat(extra_blocks)
    offsets = 8 * ranges(np.ones(len(long_words), np.int64), extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(words.starts[word_idx] + offsets, sizes[word_idx] - offsets),
    )
    return hashes


class Shingles:
    """Word shingles of a text column: their `hashes`, per-text `offsets` and spans within the texts."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self._texts = pc.ascii_lower(texts)
        self._width = shingle_words
        self._words = Words.of(self._texts)
        self.counts = np.maximum(self._words.counts - shingle_words + 1, 0)
        self.offsets = offsets_of(self.counts)

    def hashes(self) -> np.ndarray:
        hashes = word_hashes = _word_hashes(self._words)
        for shift in range(1, self._width):
            hashes = stirred(hashes[:-1])
            hashes += word_hashes[shift:]
        return hashes[ranges(self._words.offsets[:-1], self.counts)]

    def byte_spans(
        self, text_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte spans of shingles `first` to `last` of the given texts, relative to the column's buffer."""
        word_offsets = self._words.offsets[text_idx]
        return (
            self._words.starts[word_offsets + first],
            self._words.ends[word_offsets + last + self._width - 1],
        )

    def char_spans(
        self, text_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the same spans as `byte_spans`, in code points from the start of each text."""
        data, offsets = from_arrow_binary(self._texts)
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        byte_positions = (offsets[text_idx], *self.byte_spans(text_idx, first, last))
        text_start, start, end = (
            pos - np.searchsorted(continuations, pos) for pos in byte_positions
        )
        return start - text_start, end - text_start


def pack_bitmasks(flags: np.ndarray) -> np.ndarray:
    """Pack a boolean (tile, start) matrix into one 64-bit mask per tile."""
    return np.packbits(flags, axis=1, bitorder="little").view("<i8").ravel()


def unpack_bitmasks(masks: pa.Array) -> np.ndarray:
    """Unpack 64-bit masks into a boolean (tile, start) matrix. Inverse of `pack_bitmasks`."""
    return (
        np.unpackbits(
            masks.to_numpy().astype("<i8").view(np.uint8), bitorder="little"
        ).reshape(-1, STARTS_PER_TILE)
        > 0
    )


class Occurrences:
    """Shingle occurrences in a batch of tiles. Each counts for starts in [`low`, `high`), where it is not a duplicate.

    Equal shingles within a tile must have equal `codes`, and codes must not be shared between tiles.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, length: int):
        self.codes = codes
        self.tile = segment_ids(offsets)
        self.tiles = len(offsets) - 1
        self.by_code = np.sort(codes << 32 | np.arange(len(codes))) & 2**32 - 1
        positions = np.arange(len(codes)) - offsets[self.tile]
        prev_positions = np.full(len(codes), -1)
        repeats = np.flatnonzero(np.diff(codes[self.by_code]) == 0)
        prev_positions[self.by_code[repeats + 1]] = positions[self.by_code[repeats]]
        self.high = np.minimum(positions, np.diff(offsets)[self.tile] - length) + 1
        self.low = np.minimum(
            np.maximum(prev_positions, positions - length) + 1, self.high
        )

    def set_sizes(self, subset: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the distinct shingles from `subset` per (tile, start) subsequence; 0 past the end of the tile."""
        base = self.tile[subset] * (STARTS_PER_TILE + 1)
        n_cells = self.tiles * (STARTS_PER_TILE + 1)
        opened, closed = (
            np.bincount(base + bound[subset], minlength=n_cells)
            for bound in (self.low, self.high)
        )
        return np.cumsum(opened - closed).reshape(self.tiles, -1)[:, :-1]

    def overlaps(self, other: "Occurrences") -> np.ndarray:
        """Count the distinct shingles that two subsequences share, indexed by (tile pair, start, other start).

        Each pair of equal shingles covers a rectangle of starts, so the table is a 2D prefix sum over the corners.
        """
        bounds = offsets_of(np.bincount(other.codes, minlength=self.codes.max() + 1))
        n_matches = np.diff(bounds)[self.codes]
        left = np.arange(len(n_matches)).repeat(n_matches)
        right = other.by_code[ranges(bounds[self.codes], n_matches)]
        table = np.zeros(
            (STARTS_PER_TILE + 1, STARTS_PER_TILE + 1, self.tiles), np.int16
        )
        for row, sign in ((self.low[left], 1), (self.high[left], -1)):
            base = row * table[0].size + self.tile[left]
            np.add.at(
                table.ravel(), base + other.low[right] * self.tiles, np.int16(sign)
            )
            np.add.at(
                table.ravel(), base + other.high[right] * self.tiles, np.int16(-sign)
            )
        for view in (table, table.swapaxes(0, 1)):
            for current, previous in zip(view[1:], view):
                current += previous
        return table[:-1, :-1].transpose(2, 0, 1)


def _find_matching_spans(pairs: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    """Find runs of similar subsequences on both sides of each pair, trimmed to their first and last shared shingle."""
    sides = [
        Shingles(pairs[name], search.shingle_words) for name in ("text", "source_text")
    ]
    salted_hashes = np.concatenate(
        [side.hashes() + segment_ids(side.offsets).astype(np.uint64) for side in sides]
    )
    codes = np.split(factorize(salted_hashes)[0], sides[0].offsets[-1:])
    query, source = (
        Occurrences(side_codes, side.offsets, search.length)
        for side_codes, side in zip(codes, sides)
    )
    # Pairs are the last axis from here on. Excluded starts get a sentinel size too large to match at any overlap.
    sizes = query.set_sizes() * unpack_bitmasks(pairs["wanted"]), source.set_sizes()
    sizes = [
        np.ascontiguousarray(np.where(side > 0, side, 2 * search.length).T, np.int16)
        for side in sizes
    ]
    is_similar = (
        search.most_sizes().take(query.overlaps(source).transpose(1, 2, 0))
        >= sizes[0][:, None] + sizes[1]
    )
    has_match = np.array([is_similar.any(axis=1).T, is_similar.any(axis=0).T])

    matches = []
    for side, (shingles, start_col) in enumerate(zip(sides, ("start", "source_start"))):
        pair, start = np.nonzero(has_match[side])
        runs = run_offsets(pair, start - np.arange(len(start)))
        start = start + shingles.offsets[pair]
        pair, low, high = (
            pair[runs[:-1]],
            start[runs[:-1]],
            start[runs[1:] - 1] + search.length,
        )
        common = np.flatnonzero(np.isin(codes[side], codes[1 - side], kind="table"))
        first, last = (
            common.take([common.searchsorted(low), common.searchsorted(high) - 1])
            - shingles.offsets[pair]
        )
        spans = pairs[start_col].to_numpy()[pair] + np.array(
            shingles.char_spans(pair, first, last)
        )
        matches.append(np.vstack([pair, np.full(len(pair), side), spans]))
    pair, side, start, end = np.hstack(matches)
    id_columns = {
        name: pairs[name].take(pair)
        for name in ("doc_id", "digest", "tile", "source_id", "source_digest")
    }
    return id_columns | {
        "settled": pack_bitmasks(has_match[0])[pair],
        "is_source": side > 0,
        "start": start,
        "end": end,
    }


def verified(
    query_tiles: DataFrame,
    tiles: DataFrame,
    hot_keys: HotKeys,
    search: PassageSearchConfig,
) -> DataFrame:
    """Compare each query tile's `wanted` starts with its `partner` in `tiles`, and materialise the matches.

    Each row holds the query tile, its source, a bitmask of matched starts (`settled`) and a span from either side.
    A source is dropped if sources with smaller ids already cover all the starts it matches.
    """
    sources = tiles.select("tile", "doc_id", "digest", "start", "text")
    sources = sources.toDF(
        "partner", "source_id", "source_digest", "source_start", "source_text"
    )
    pairs = salted_join(
        query_tiles.hint("merge"), sources, "partner", hot=hot_keys
    ).where("source_id < doc_id")
    id_fields = (
        "doc_id long, digest long, tile long, source_id long, source_digest long"
    )
    schema = f"{id_fields}, settled long, is_source boolean, start long, end long"
    matches = map_chunks(
        pairs,
        lambda chunk: _find_matching_spans(chunk, search),
        schema,
        COMPARISON_CHUNK_BYTES,
    )
    by_source = Window.partitionBy("tile", "doc_id").orderBy("source_id")
    preceding = (
        Window.partitionBy("tile", "doc_id")
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    ranked = matches.withColumn("turn", rank().over(by_source)).withColumn(
        "before", bit_or("settled").over(preceding)
    )
    return stored(
        ranked.where("settled & ~coalesce(before, 0) != 0").select(matches.columns),
        "verified-passages",
    )

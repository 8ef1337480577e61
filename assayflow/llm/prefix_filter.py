"""Exact fallback search for subsequences that do not match the first documents containing their min-hashes.

Among variants of a text, the match may be in a later document. Prefix and positional filtering (Xiao et al., 2008)
selects the candidates to verify. Shingles are sorted by ascending frequency. The overlap of two sets is bounded by
the shorter suffix starting at their first common shingle, so similar sets must share one of their rarest shingles.

Candidates are verified in tiers of increasing size, stopping at the first tier with a match. The number of comparisons
is therefore roughly linear in the size of a near-duplicate cluster; only subsequences with no match try every candidate.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    count,
    expr,
    floor,
    least,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from assayflow.functions.segments import run_offsets
from assayflow.llm.arrays import factorize, from_arrow_binary
from assayflow.llm.compact_windows import PassageSearchConfig
from assayflow.llm.joins import HotKeys, salted_join
from assayflow.llm.scratch import release, stored
from assayflow.llm.texts import map_chunks
from assayflow.llm.tiles import STARTS_PER_TILE, Shingles, unpack_bitmasks, verified

# Keep batches small, because every subsequence in a batch is expanded in memory.
MAX_EXPANDED_BYTES = 2**17
# The first tier holds a token's first document and about FIRST_TIER others. Later tiers grow by a factor of TIER_GROWTH.
FIRST_TIER, TIER_GROWTH = 2, 16


def _build_prefix_tokens(
    tiles: DataFrame, starts: str, search: PassageSearchConfig
) -> DataFrame:
    """Return each prefix `token` with its set `size` and suffix length (`left`) for the bitmask column `starts`.

    Probe (`wanted`) starts are grouped by both size and suffix length into a `starts` bitmask. For indexed (`held`)
    starts, only the longest suffix per size is kept.
    """

    def extract_prefixes(batch: pa.RecordBatch) -> dict:
        shingles, (rarity, _) = Shingles(
            batch["text"], search.shingle_words
        ), from_arrow_binary(batch["rarity"])
        hashes, (tile_idx, start) = shingles.hashes(), np.nonzero(
            unpack_bitmasks(batch[starts])
        )
        codes, tokens = factorize(hashes)
        tokens, frequency_buckets = tokens.to_numpy(), np.empty(len(tokens), np.uint8)
        frequency_buckets[codes], order = rarity, np.argsort(tokens)
        order = order[np.argsort(frequency_buckets[order], kind="stable")]
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        sorted_ranks = np.sort(
            sliding_window_view(ranks[codes], search.length)[
                shingles.offsets[tile_idx] + start
            ]
        )
        is_new = np.diff(sorted_ranks, prepend=np.int32(-1)) > 0
        set_position = np.cumsum(is_new, axis=1, dtype=np.int16) - is_new
        size = set_position[:, -1] + is_new[:, -1]
        is_shared = is_new & (sorted_ranks >= np.count_nonzero(frequency_buckets == 0))
        max_prefix_position = (size * (1 + 1e-9 - search.similarity)).astype(np.int16)
        row, col = np.nonzero(
            is_shared & (set_position <= max_prefix_position[:, None])
        )

        shape = (
            len(batch),
            len(order),
            search.length + 1,
            search.length,
            STARTS_PER_TILE,
        )
        entries = (
            tile_idx[row],
            sorted_ranks[row, col],
            size[row],
            set_position[row, col],
            start[row],
        )
        entries = np.sort(np.ravel_multi_index(entries, shape))
        run_starts = run_offsets(
            entries
            // (
                STARTS_PER_TILE
                if starts == "wanted"
                else STARTS_PER_TILE * search.length
            )
        )[:-1]
        tile_idx, rank, size, set_position, _ = np.unravel_index(
            entries[run_starts], shape
        )
        return {name: batch[name].take(tile_idx) for name in ("doc_id", "tile")} | {
            "token": tokens[order[rank]].view(np.int64),
            "size": size.astype(np.int32),
            "left": (size - set_position).astype(np.int32),
            "starts": np.bitwise_or.reduceat(
                1 << entries % STARTS_PER_TILE, run_starts
            ),
        }

    schema = "doc_id long, tile long, token long, size int, left int, starts long"
    return map_chunks(
        tiles.select("doc_id", "tile", "text", "rarity", starts),
        extract_prefixes,
        schema,
        MAX_EXPANDED_BYTES,
    )


def _filter_unmatched_starts(
    rows: DataFrame, starts: str, matches: DataFrame
) -> DataFrame:
    """Clear matched positions from the bitmask column `starts` and drop rows with none remaining."""
    matched_starts = matches.groupBy("tile", "doc_id").agg(
        bit_or("settled").alias("settled")
    )
    joined = rows.join(matched_starts.hint("merge"), ["tile", "doc_id"], "left")
    remaining = joined.withColumn(starts, expr(f"{starts} & ~coalesce(settled, 0)"))
    return remaining.where(f"{starts} != 0").drop("settled")


def _build_probes_and_index(
    tiles: DataFrame, matches: DataFrame, search: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Build probes for the unmatched starts and an inverted index of candidate tiles, each assigned a `tier`.

    Their join key, `kind`, is a hash of the token, set size and suffix length.
    """
    join_key = xxhash64("token", "size", "left").alias("kind")
    index_prefixes = stored(
        _build_prefix_tokens(tiles, "held", search).drop("starts"), "held-prefixes"
    )
    probe_prefixes = stored(
        _build_prefix_tokens(
            _filter_unmatched_starts(tiles, "wanted", matches), "wanted", search
        ),
        "wanted-prefixes",
    )
    aggregations = count("*").alias("holders"), F.min("doc_id").alias("first_id")
    key_stats = index_prefixes.groupBy("token", "size", "left").agg(*aggregations)
    # Join fan-out per token is bounded by the number of (set size, suffix length) pairs.
    stats_struct = struct(join_key, *key_stats.columns[1:]).alias("other")
    joined = salted_join(
        probe_prefixes.hint("merge"), key_stats.select("token", stats_struct), "token"
    )
    max_overlap = least("left", "other.left")
    candidates = joined.where(
        max_overlap / (expr("size + other.size") - max_overlap) >= search.similarity
    )
    probes = candidates.where("other.first_id < doc_id").select(
        "tile", "doc_id", "starts", "other.*"
    )
    probes = stored(probes.drop("size", "left"), "asks")

    probed_keys = probes.groupBy("kind", "holders", "first_id").agg(
        F.max("doc_id").alias("last_asker")
    )
    index = salted_join(
        index_prefixes.select("tile", "doc_id", join_key), probed_keys, "kind"
    ).where("doc_id < last_asker")
    # Hash on the tile alone, not the token, so the tiers of neighbouring tokens mostly coincide.
    hash_rank = (
        pmod(xxhash64("tile"), lit(2**40)) / 2**40 * F.col("holders") / FIRST_TIER
    )
    tier = when(
        (hash_rank >= 1) & expr("doc_id > first_id"),
        floor(log(float(TIER_GROWTH), hash_rank)) + 1,
    ).otherwise(0)
    index = index.select("kind", "tile", "doc_id", tier).toDF(
        "kind", "partner", "source_id", "tier"
    )
    index = stored(index, "tiers")
    release(index_prefixes, probe_prefixes)
    return probes, index


def find_remaining_matches(
    tiles: DataFrame, matches: DataFrame, search: PassageSearchConfig
) -> Iterator[DataFrame]:
    """Yield `verified` results per tier, covering every `wanted` start that has a match but is not yet in `matches`."""
    probes, index = _build_probes_and_index(tiles, matches, search)
    hot_keys = HotKeys.of(probes, "kind")
    tile_ids = probes.select("tile").union(index.select("partner")).distinct()
    tiles = stored(
        tiles.join(tile_ids, "tile", "semi").drop(
            "partners", "rarity", "held", "wanted"
        ),
        "open-tiles",
    )
    for tier in itertools.takewhile(lambda _: not probes.isEmpty(), itertools.count()):
        candidates = salted_join(
            probes.hint("merge"), index.where(f"tier = {tier}"), "kind", hot=hot_keys
        ).where("source_id < doc_id")
        pairs = stored(
            candidates.groupBy("tile", "doc_id", "partner").agg(
                bit_or("starts").alias("wanted")
            ),
            "tile-pairs",
        )
        yield (
            matches := verified(
                pairs.join(tiles, ["tile", "doc_id"]),
                tiles,
                HotKeys.of(pairs, "partner"),
                search,
            )
        )
        has_more = F.col("holders") > FIRST_TIER * TIER_GROWTH**tier
        previous_probes, probes = probes, stored(
            _filter_unmatched_starts(probes.where(has_more), "starts", matches), "asks"
        )
        release(pairs, previous_probes)
    release(probes, index, tiles)

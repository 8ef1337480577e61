"""Detect and remove exact and near-duplicate passages across documents.

1. Split each text into shingles. For each hash function, group subsequences with the same min-hash into compact
   windows. Keep only the windows whose min-hash occurs in multiple documents.
2. Mark a window as an exact duplicate if its full content occurs in an earlier document. That document represents
   it in the remaining steps, so exact copies add no further cost.
3. Use an interval join to find the start positions where windows from enough hash functions overlap. Spans whose
   combination of min-hashes occurs in multiple documents become candidates and are split into tiles.
4. Verify each tile exactly against the first documents containing its min-hashes, so the number of comparisons is
   linear rather than quadratic in the number of copies. Check any unmatched starts against the later documents.
"""

from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

from assayflow.functions.segments import offsets_of, ranges, run_offsets, splitmix64
from assayflow.llm.arrays import (
    to_arrow_binary,
    to_arrow_lists,
    factorize,
    from_arrow_binary,
    segment_ids,
)
from assayflow.llm.compact_windows import (
    PassageSearchConfig,
    compact_windows,
    find_overlapping_intervals,
)
from assayflow.llm.first_holders import (
    SHARD_BUNDLE_SCHEMA,
    SharedKeyResult,
    Exchange,
    ColumnArrays,
)
from assayflow.llm.joins import HotKeys, join_doc_results
from assayflow.llm.prefix_filter import find_remaining_matches
from assayflow.llm.scratch import release, stored
from assayflow.llm.texts import (
    map_chunks,
    text_digest,
    select_text_columns,
    sanitized_text,
)
from assayflow.llm.tiles import (
    STARTS_PER_TILE,
    Occurrences,
    Shingles,
    pack_bitmasks,
    stirred,
    verified,
)

# Shingles are ordered by frequency, quantized on a log scale with this many buckets per doubling.
RARITY_STEPS = 7

_TEXT_KEY_COLUMNS = ["doc_id", "digest"]
# A window's subsequences start at block-relative positions `first` through `first + extent`.
# Their min-hash comes from the shingle at `first + lead`.
_WINDOW_DTYPES = {"first": "i4", "extent": "i4", "lead": "i2", "function": "u1"}
# A joint window also stores its text's first `tile` and the text-relative position of its leading min-hash.
_JOINT_WINDOW_DTYPES = {
    "first": "i4",
    "extent": "i4",
    "lead": "i4",
    "tile": "i8",
    "centre": "i4",
}
# Starts `first` through `last` either match `source_id` exactly, or form a tile with its candidate `partners`.
_SPAN_TYPE = "struct<first: long, last: long, source_id: long, tile: long, partners: array<long>>"
_TILE_SCHEMA = (
    "doc_id long, digest long, tile long, partners array<long>, start long, text string"
)


def _build_windows(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> tuple[ColumnArrays, ColumnArrays]:
    """Return a block's text metadata and windows, plus the first hash function's windows keyed by full content."""
    shingles = Shingles(batch["text"], search.shingle_words)
    window_parts = []
    hashes = shingles.hashes()
    for hash_idx in range(search.hashes):
        hashes = stirred(hashes)
        centre, first, last = compact_windows(hashes, shingles.offsets, search.length)
        window_parts.append(
            (
                hashes[centre],
                first,
                last - first,
                centre - first,
                np.full(len(first), hash_idx),
            )
        )
    # Hash each shingle with its position: even overlapping shingles can recur in a different order.
    _, first, extent, lead, _ = window_parts[0]
    bounds = offsets_of(extent + search.length)
    positions = ranges(first, extent + search.length)
    positional_hashes = splitmix64(
        hashes[positions] + (positions - first[segment_ids(bounds)]).astype(np.uint64)
    )
    window_parts.append(
        (
            np.add.reduceat(positional_hashes, bounds[:-1]),
            first,
            extent,
            lead,
            np.full(len(first), search.hashes),
        )
    )

    key, *columns = map(np.concatenate, zip(*window_parts))
    texts = {name: batch[name].to_numpy() for name in _TEXT_KEY_COLUMNS} | {
        "offsets": shingles.offsets
    }
    texts["tile"] = splitmix64(
        stirred(texts["doc_id"].view(np.uint64)) + texts["digest"].view(np.uint64)
    ).view(np.int64)
    rows = {
        name: column.astype(dtype)
        for (name, dtype), column in zip(_WINDOW_DTYPES.items(), columns)
    }
    return texts, rows | {
        "key": key,
        "doc_id": texts["doc_id"][_text_index_at(texts, rows["first"])],
    }


def _text_index_at(texts: ColumnArrays, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts["offsets"], positions, "right") - 1


def _build_joint_windows(
    shared: SharedKeyResult, search: PassageSearchConfig
) -> tuple[tuple[ColumnArrays, ColumnArrays], ColumnArrays]:
    """Return a block's text metadata, exact-match spans and joint windows.

    A joint window combines `search.agreeing` windows that share an unmatched start position.
    """
    texts = shared.kept
    order = np.argsort(shared.rows["first"], kind="stable")
    key, first, extent, lead, hash_idx = (
        shared.rows[name][order] for name in ("key", *_WINDOW_DTYPES)
    )
    text_idx = _text_index_at(texts, first)
    last = first + extent
    source_id = shared.source["doc_id"][order]

    exact_idx = np.flatnonzero(hash_idx == search.hashes)
    runs = run_offsets(
        source_id[exact_idx], first[exact_idx] - offsets_of(extent[exact_idx] + 1)[:-1]
    )
    run_starts = exact_idx[runs[:-1]]
    run_ends = exact_idx[runs[1:] - 1]
    exact_spans = {
        "first": first[run_starts],
        "last": last[run_ends],
        "source_id": source_id[run_starts],
    }
    duplicates = exact_idx[source_id[exact_idx] < texts["doc_id"][text_idx[exact_idx]]]
    unmatched_starts = np.delete(
        np.arange(texts["offsets"][-1]),
        ranges(first[duplicates], extent[duplicates] + 1),
    )
    low = unmatched_starts.searchsorted(first)
    high = unmatched_starts.searchsorted(last, "right") - 1

    unmatched = np.flatnonzero((hash_idx < search.hashes) & (low <= high))
    members = unmatched[
        find_overlapping_intervals(
            hash_idx[unmatched], low[unmatched], high[unmatched], search.agreeing
        )
    ]
    low = unmatched_starts[low[members].max(axis=0)]
    high = unmatched_starts[high[members].min(axis=0)]
    anchor = members[0]
    text_idx = text_idx[anchor]
    centre = first[anchor] + lead[anchor]
    columns = (
        low,
        high - low,
        centre - low,
        texts["tile"][text_idx],
        centre - texts["offsets"][text_idx],
    )
    rows = {
        name: column.astype(dtype)
        for (name, dtype), column in zip(_JOINT_WINDOW_DTYPES.items(), columns)
    }
    return (texts, exact_spans), rows | {
        "key": key[members].sum(axis=0),
        "doc_id": texts["doc_id"][text_idx],
    }


def _candidate_tiles(shared: SharedKeyResult, texts: ColumnArrays) -> dict:
    """Return the tiles overlapping shared joint windows, each with the aligned tiles of those windows' first documents."""
    text_idx = _text_index_at(texts, shared.rows["first"])
    first = shared.rows["first"] - texts["offsets"][text_idx]
    last = first + shared.rows["extent"]
    tile_counts = last // STARTS_PER_TILE - first // STARTS_PER_TILE + 1
    window_idx = np.arange(len(first)).repeat(tile_counts)
    tile_number = ranges(first // STARTS_PER_TILE, tile_counts)
    order = np.argsort(text_idx[window_idx] << 32 | tile_number)
    window_idx = window_idx[order]
    tile_number = tile_number[order]
    runs = run_offsets(text_idx[window_idx], tile_number)
    tile_idx, run_starts = segment_ids(runs), runs[:-1]
    low = np.maximum(
        np.minimum.reduceat(first[window_idx], run_starts),
        tile_number[run_starts] * STARTS_PER_TILE,
    )
    high = np.minimum(
        np.maximum.reduceat(last[window_idx], run_starts),
        (tile_number[run_starts] + 1) * STARTS_PER_TILE - 1,
    )

    probe_idx = np.flatnonzero(
        (shared.source["doc_id"] < texts["doc_id"][text_idx])[window_idx]
    )
    tile_idx, source_tile = (
        tile_idx[probe_idx],
        shared.source["tile"][window_idx[probe_idx]],
    )
    shift = (shared.source["centre"] - first - shared.rows["lead"])[
        window_idx[probe_idx]
    ]
    aligned_tiles = np.concatenate(
        [
            source_tile + np.maximum(bound[tile_idx] + shift, 0) // STARTS_PER_TILE
            for bound in (low, high)
        ]
    )
    codes, partners = factorize(aligned_tiles)
    tile_idx, partner_codes = np.divmod(
        np.unique(np.tile(tile_idx, 2) << 32 | codes), 2**32
    )
    text_offsets = texts["offsets"][text_idx[window_idx[run_starts]]]
    return {
        "first": text_offsets + low,
        "last": text_offsets + high,
        "source_id": pa.nulls(len(run_starts), pa.int64()),
        "tile": texts["tile"][text_idx[window_idx[run_starts]]]
        + tile_number[run_starts],
        "partners": to_arrow_lists(
            partners.take(partner_codes), tile_idx.searchsorted(np.arange(len(runs)))
        ),
    }


def _collect_spans(shared: SharedKeyResult) -> pa.Table:
    """Group a block's exact-match spans and candidate tiles by text, omitting texts that have neither."""
    texts, exact_spans = shared.kept
    span_tables = pa.table(_candidate_tiles(shared, texts)), pa.table(exact_spans)
    spans = pa.concat_tables(span_tables, promote_options="permissive").sort_by("first")
    text_idx = _text_index_at(texts, spans["first"].to_numpy())
    columns = {name: spans[name].combine_chunks() for name in spans.column_names}
    columns |= {
        name: spans[name].to_numpy() - texts["offsets"][text_idx]
        for name in ("first", "last")
    }
    runs = run_offsets(text_idx)
    span_structs = pa.record_batch(columns).to_struct_array()
    return pa.table(
        {name: texts[name][text_idx[runs[:-1]]] for name in _TEXT_KEY_COLUMNS}
        | {"stretches": to_arrow_lists(span_structs, runs)}
    )


def _extract_spans(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Materialize all spans with their `start` and `end` code point offsets, plus the `text` of candidate tiles."""
    window_exchange = Exchange.sized_for(texts, _WINDOW_DTYPES)
    joint_exchange = replace(
        window_exchange, fields=_JOINT_WINDOW_DTYPES, told=("tile", "centre")
    )
    requests = window_exchange.ask(
        texts.sortWithinPartitions(_TEXT_KEY_COLUMNS),
        partial(_build_windows, search=search),
    )
    windows = stored(window_exchange.answered(requests), "shared-windows")
    requests = window_exchange.at_home(
        windows,
        lambda shared: joint_exchange.questions(
            shared.block, *_build_joint_windows(shared, search)
        ),
        SHARD_BUNDLE_SCHEMA,
    )
    joint_windows = stored(joint_exchange.answered(requests), "shared-joint-windows")
    release(windows)
    spans_by_text = joint_exchange.at_home(
        joint_windows,
        _collect_spans,
        f"doc_id long, digest long, stretches array<{_SPAN_TYPE}>",
    )
    spans_by_text = stored(spans_by_text, "stretches")
    release(joint_windows)

    def extract_excerpts(batch: pa.RecordBatch) -> dict:
        shingles = Shingles(batch["text"], search.shingle_words)
        span_structs = batch["stretches"].flatten()
        text_idx = segment_ids(
            offsets_of(batch["stretches"].value_lengths().to_numpy())
        )
        first, last, source_id, tile, partners = span_structs.flatten()
        spans = text_idx, first.to_numpy(), last.to_numpy() + search.length - 1
        (byte_start, byte_end), (start, end) = shingles.byte_spans(
            *spans
        ), shingles.char_spans(*spans)
        sizes = (byte_end - byte_start) * np.asarray(tile.is_valid())
        tile_texts = to_arrow_binary(
            from_arrow_binary(batch["text"])[0][ranges(byte_start, sizes)],
            offsets_of(sizes),
        ).cast(pa.string())
        span_columns = {
            "tile": tile,
            "partners": partners,
            "start": start,
            "text": tile_texts,
            "end": end,
            "source_id": source_id,
        }
        return {
            name: batch[name].take(text_idx) for name in _TEXT_KEY_COLUMNS
        } | span_columns

    joined = texts.dropDuplicates(_TEXT_KEY_COLUMNS).join(
        spans_by_text.dropDuplicates(_TEXT_KEY_COLUMNS).hint("merge"), _TEXT_KEY_COLUMNS
    )
    excerpts = stored(
        map_chunks(
            joined, extract_excerpts, f"{_TILE_SCHEMA}, end long, source_id long"
        ),
        "excerpts",
    )
    release(spans_by_text)
    return excerpts


def _filter_viable_tiles(tiles: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Materialize the tiles that have a start position that could match, with the `rarity` of each shingle.

    The `held` bitmask marks starts with enough shingles in other documents' tiles. The `wanted` bitmask marks
    starts with enough shingles in earlier documents' tiles.
    """

    def build_shingle_rows(
        batch: pa.RecordBatch,
    ) -> tuple[pa.RecordBatch, ColumnArrays]:
        shingles = Shingles(batch["text"], search.shingle_words)
        doc_ids = batch["doc_id"].to_numpy().repeat(shingles.counts)
        rows = {
            "key": shingles.hashes(),
            "doc_id": doc_ids,
            "at": np.arange(len(doc_ids), dtype=np.int32),
        }
        return batch.take(np.arange(len(batch))), rows

    def filter_block(shared: SharedKeyResult) -> pa.Table:
        shingles = Shingles(shared.kept["text"], search.shingle_words)
        shared_idx = shared.rows["at"]
        tile_idx = segment_ids(shingles.offsets)
        rarity = np.zeros(shingles.offsets[-1], np.uint8)
        rarity[shared_idx] = RARITY_STEPS * np.log2(shared.count)
        occurrences = Occurrences(
            factorize(shingles.hashes() + tile_idx.astype(np.uint64))[0],
            shingles.offsets,
            search.length,
        )
        seen_earlier_idx = shared_idx[
            shared.source["doc_id"]
            < shared.kept["doc_id"].to_numpy()[tile_idx[shared_idx]]
        ]
        sizes = occurrences.set_sizes()
        index_mask, probe_mask = (
            pack_bitmasks(
                occurrences.set_sizes(subset) / sizes.clip(1) >= search.similarity
            )
            for subset in (shared_idx, seen_earlier_idx)
        )
        new_columns = {
            "rarity": to_arrow_binary(rarity, shingles.offsets).cast(pa.binary()),
            "held": index_mask,
            "wanted": probe_mask,
        }
        return pa.table(
            dict(zip(shared.kept.schema.names, shared.kept.columns)) | new_columns
        ).filter(index_mask != 0)

    exchange = Exchange.sized_for(tiles, {"at": "i4"})
    shared_shingles = stored(
        exchange.answered(exchange.ask(tiles, build_shingle_rows)), "shared-shingles"
    )
    viable_tiles = stored(
        exchange.at_home(
            shared_shingles,
            filter_block,
            f"{_TILE_SCHEMA}, rarity binary, held long, wanted long",
        ),
        "tiles",
    )
    release(shared_shingles)
    return viable_tiles


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per text and `is_source`, and drop source spans contained in a duplicate span."""
    span_window = Window.partitionBy(*_TEXT_KEY_COLUMNS, "is_source").orderBy(
        "start", "end"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_island_starts = spans.withColumn(
        "opens",
        when(prev_max_end.isNull() | (col("start") > prev_max_end + 1), col("start")),
    )
    islands = with_island_starts.withColumn(
        "start", F.max("opens").over(span_window)
    ).groupBy(*_TEXT_KEY_COLUMNS, "is_source", "start")
    merged = islands.agg(
        F.max("end").alias("end"), F.min("source_id").alias("source_id")
    )
    max_duplicate_end = F.max(expr("if(is_source, -1, end)")).over(
        Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start")
    )
    return (
        merged.withColumn("repeated", max_duplicate_end)
        .where("NOT is_source OR repeated < end")
        .drop("repeated")
    )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return passages shared across documents: `doc_id`, text `digest`, `is_source`, `start`, `end`, `source_id`.

    `start` and `end` are zero-based code point offsets, with `end` exclusive. `is_source` marks spans that later
    documents repeat and that are not entirely duplicates themselves. All other spans duplicate documents with smaller
    ids, and `source_id` is the smallest id they were verified against. Spans with the same `is_source` never overlap.
    Every exact duplicate is found, as is every similar subsequence with the min-hash agreement `search` requires.
    Words are split on ASCII whitespace, and A-Z are lowercased.

    Texts are never truncated. Null texts, texts shorter than a passage and rows with a null id produce no spans.
    Repeats within a document or between rows with the same id are ignored. Duplicate rows are reported once.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    excerpts = _extract_spans(
        select_text_columns(docs, digest=text_digest()).where("doc_id IS NOT NULL"),
        search,
    )
    span_columns = ["start", "end", "source_id"]
    exact_spans = stored(
        excerpts.where("tile IS NULL").select(*_TEXT_KEY_COLUMNS, *span_columns),
        "verbatim-passages",
    )
    tiles = _filter_viable_tiles(
        excerpts.where("tile IS NOT NULL").drop("end", "source_id"), search
    )
    release(excerpts)

    probes = (
        tiles.where("wanted != 0")
        .withColumn("partner", explode("partners"))
        .drop("partners", "rarity", "held")
    )
    matches = verified(probes, tiles, HotKeys.of(probes, "partner"), search)
    matches = reduce(
        DataFrame.union, find_remaining_matches(tiles, matches, search), matches
    )
    release(tiles)

    matched_spans = matches.selectExpr(
        "if(is_source, source_id, doc_id)",
        "if(is_source, source_digest, digest)",
        *span_columns,
    )
    spans = exact_spans.union(matched_spans).distinct().repartition(*_TEXT_KEY_COLUMNS)
    return _merge_spans(spans.withColumn("is_source", expr("doc_id = source_id")))


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the non-source spans found by `find_repeated_passages` from `text`, preserving all rows and columns."""
    spans = (
        find_repeated_passages(docs, search)
        .where("NOT is_source")
        .groupBy(*_TEXT_KEY_COLUMNS)
    )
    spans_to_remove = stored(
        spans.agg(sort_array(collect_list(struct("start", "end"))).alias("verdict")),
        "cuts",
    )
    joined, spans_column = join_doc_results(
        docs, spans_to_remove, 64 + 32 * size("verdict")
    )
    starts = array_prepend(col(spans_column).end, lit(0).cast("long"))
    ends = array_append(col(spans_column).start, length(sanitized_text()).cast("long"))
    retained_parts = zip_with(
        starts,
        ends,
        lambda start, end: substr(sanitized_text(), start + 1, end - start),
    )
    return joined.withColumn(
        "text", coalesce(array_join(retained_parts, ""), "text")
    ).drop(spans_column)

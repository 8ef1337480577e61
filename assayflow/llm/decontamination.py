"""Finding benchmark items inside documents, with built-in functions only.

Every window of a document that is as long as some item has a SimHash. Multi-index hashing (Norouzi, Punjani and
Fleet, 2012) finds all items of that length within a Hamming radius, and the weighted Jaccard similarity of the
shingles decides. Texts are never shuffled. Only distinct fingerprints meet the index, so the copies of a common item
ask once, and shingles are fetched for the candidates alone.

A window can only reach the similarity if most of its shingles occur somewhere in the benchmark. A bitmap of those
shingles therefore spares nearly all windows their fingerprint, without changing the result. Such a window also has a
run of known shingles, so a document is cleared by looking up one shingle in every stretch of that length.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lit

from assayflow.llm.bitmaps import Bitmap
from assayflow.llm.joins import adaptive_join, join_doc_results
from assayflow.llm.scratch import release, stored
from assayflow.llm.texts import text_digest, select_text_columns, sanitized_text


@dataclass(frozen=True)
class MatchConfig:
    """When a window counts as a copy of an item.

    The default radius holds about 95% of the windows that just reach the default similarity, and all verbatim ones.
    `blocks` trades the size of the index against the number of candidates, and never changes the result.
    An item that is shorter than a shingle must occur verbatim. One with fewer than `least_words` is too common a
    phrase to prove anything, and is ignored.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 14
    blocks: int = 5
    least_words: int = 3

    def __post_init__(self):
        too_small = min(self.shingle_words, self.least_words) < 1 or self.radius < 0
        if too_small or not 0 < self.similarity <= 1 or not 2 <= self.blocks <= 64:
            raise ValueError(f"impossible settings: {self}")

    @property
    def _least_share(self) -> float:
        return 2 * self.similarity / (1 + self.similarity) * (1 - 1e-9)

    def least_shared(self, length: str, size: str = "size") -> str:
        """SQL for how many shingles an item of `size` and a window of `length` must share to be similar enough."""
        return f"({size} + {length}) * {self._least_share / 2}D"

    def sure_run(self, sizes: Iterable[int]) -> int:
        """Every match of one of these sizes has so many shared shingles in a row, wherever the others interrupt.

        A text that is shorter than its item has so few others that steps of this length meet a shared one too.
        """
        return min(
            size // (size - math.ceil(size * self._least_share) + 1) for size in sizes
        )

    def block_spans(self) -> list[tuple[int, int]]:
        """The lowest bit and the width of each block."""
        return [
            (low, high - low)
            for low, high in pairwise(
                64 * at // self.blocks for at in range(self.blocks + 1)
            )
        ]

    def block_values(self, fingerprint: str) -> str:
        """SQL for the array of a fingerprint's blocks."""
        blocks = (
            f"shiftrightunsigned({fingerprint}, {low}) & {2**width - 1}L"
            for low, width in self.block_spans()
        )
        return f"array({', '.join(blocks)})"

    @property
    def block_radius(self) -> int:
        """Fingerprints within the radius are this close in at least one block."""
        return self.radius // self.blocks


@dataclass(frozen=True)
class _Votes:
    """SQL for the 64 bit counters of a SimHash, packed into `width` longs that have `width` bits for each counter.

    Counters add and subtract as whole longs, so a window's votes are the difference of two running sums.
    """

    width: int

    @classmethod
    def for_items_up_to(cls, size: int) -> "_Votes":
        return cls(16 if size <= 2**13 else 32)

    @property
    def _ones(self) -> str:
        return f"{sum(1 << bit for bit in range(0, 64, self.width))}L"

    def none(self) -> str:
        return f"array_repeat(0L, {self.width})"

    def plus(self, votes: str, shingle: str) -> str:
        return f"transform({votes}, (lanes, bit) -> lanes + (shiftrightunsigned({shingle}, bit) & {self._ones}))"

    def majority(self, before: str, after: str, size: str) -> str:
        """A bias makes each counter carry into its second-highest bit just when it is above half of `size`."""
        bias = f"({2 ** (self.width - 2) - 1}L - shiftright({size}, 1)) * {self._ones}"
        carries = (
            f"shiftright({after}[{at}] - {before}[{at}] + {bias}, {self.width - 2})"
            for at in range(self.width)
        )
        return " | ".join(
            f"shiftleft({carry} & {self._ones}, {at})"
            for at, carry in enumerate(carries)
        )


def _evaluate_once(expression: str, name: str) -> str:
    """A column that is computed once a row. As a plain alias it could be inlined into a loop over its elements."""
    return f"explode(array({expression})) AS {name}"


def _split(texts: DataFrame, least_words: int) -> DataFrame:
    """Replace `text` by its `words`, for the rows (`owner`, `text`) that have so many at least."""
    words = texts.selectExpr(
        "owner",
        _evaluate_once(
            r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)", "words"
        ),
    )
    return words.where(F.size("words") >= least_words)


def _shingle_hashes(shingle_words: int, step: int = 1) -> str:
    """SQL for the hashes of every `step`-th shingle of `words`."""
    starts = f"sequence(1, size(words) - {shingle_words - 1}, {step})"
    return f"transform({starts}, at -> xxhash64(slice(words, at, {shingle_words})))"


def _with_shingles(split: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `words` by the hashes of all their `shingles`."""
    return split.selectExpr(
        "owner", _evaluate_once(_shingle_hashes(shingle_words), "shingles")
    )


def _build_item_index(shingled: DataFrame, votes: _Votes) -> DataFrame:
    """Per distinct item: its size and fingerprint, its shingles, and the weights of those that it repeats."""
    ordered = (
        shingled.select("shingles")
        .distinct()
        .selectExpr(
            "xxhash64(shingles) AS item",
            "size(shingles) AS size",
            _evaluate_once("sort_array(shingles)", "wanted"),
        )
    )
    summed = f"aggregate(wanted, {votes.none()}, (sums, shingle) -> {votes.plus('sums', 'shingle')})"
    repeated = (
        "array_distinct(filter(wanted, (shingle, at) -> shingle = get(wanted, at - 1)))"
    )
    return ordered.selectExpr("*", _evaluate_once(summed, "votes")).selectExpr(
        "item",
        "size",
        f"{votes.majority(votes.none(), 'votes', 'size')} AS item_fingerprint",
        "wanted",
        f"transform({repeated}, s -> struct(s AS shingle, size - size(array_remove(wanted, s)) AS weight)) AS repeats",
    )


def _cells(
    rows: DataFrame, fingerprint: str, block_radius: int, matching: MatchConfig
) -> DataFrame:
    """A row for each `block` and value within a radius of the row's own. Its `cell` has size, block and value."""
    flips = []
    for _, width in matching.block_spans():
        chosen = (
            bits
            for errors in range(block_radius + 1)
            for bits in combinations(range(width), errors)
        )
        flips.append(
            f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in chosen)})"
        )
    blocks = rows.selectExpr(
        "*", f"posexplode({matching.block_values(fingerprint)}) AS (block, own)"
    )
    flipped = blocks.selectExpr(
        "*", f"explode(array({', '.join(flips)})[block]) AS flip"
    )
    return flipped.selectExpr(
        *rows.columns,
        "block",
        "shiftleft(64L * size + block, 32) | (own ^ flip) AS cell",
    )


def _find_hamming_neighbours(
    prints: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """For each `print` (size, fingerprint), every `item` of that size within the radius, and its `distance`.

    The side with fewer rows lists the block values near its own, and the other looks up its own.
    """
    sides = [
        (prints, "fingerprint"),
        (items.select("item", "size", "item_fingerprint"), "item_fingerprint"),
    ]
    fewer, more = sorted(sides, key=lambda side: side[0].count())
    index = _cells(*fewer, matching.block_radius, matching).drop("size", "block")
    differences = matching.block_values("fingerprint ^ item_fingerprint")
    met_before = f"exists(slice({differences}, 1, block), bits -> bit_count(bits) <= {matching.block_radius})"
    return (
        adaptive_join(_cells(*more, 0, matching), index, "cell")
        .withColumn("distance", expr("bit_count(fingerprint ^ item_fingerprint)"))
        .where(f"distance <= {matching.radius} AND NOT {met_before}")
        .selectExpr("struct(size, fingerprint) AS print", "item", "distance")
    )


def _filter_candidate_docs(
    split: DataFrame, sizes: list[int], known: Bitmap, matching: MatchConfig
) -> DataFrame:
    """The documents that may have the run of known shingles which every match has."""
    probed = split.selectExpr(
        "*",
        _evaluate_once(
            _shingle_hashes(matching.shingle_words, matching.sure_run(sizes)), "probes"
        ),
    )
    marked = known.derive(
        probed, "is_suspect", f"exists(probes, shingle -> {known.may_hold('shingle')})"
    )
    return marked.where("is_suspect").select(split.columns)


def _build_candidate_tiles(
    shingled: DataFrame, sizes: list[int], known: Bitmap, matching: MatchConfig
) -> DataFrame:
    """Overlapping stretches of the documents that have enough known shingles for a window of one of their `sizes`.

    Sizes are classed by the next power of two, the `stride`. A tile is two strides long and answers for the
    windows that begin in its first half, so later steps never carry a whole document.
    """
    classes: dict[int, list[str]] = {}
    for size in sorted(sizes):
        classes.setdefault(2 ** math.ceil(math.log2(size)), []).append(str(size))
    listed = ", ".join(
        f"struct({step} AS stride, array({', '.join(own)}) AS sizes)"
        for step, own in classes.items()
    )

    def part(array: str) -> str:
        return f"slice({array}, origin + 1, 2 * class.stride - 1)"

    least = matching.least_shared(
        "least(class.sizes[0], size(shingles))", "class.sizes[0]"
    )
    enough = f"size(array_remove({part('known')}, 0Y)) >= {least}"
    origins = (
        f"filter(sequence(0, size(shingles) - 1, class.stride), origin -> {enough})"
    )
    tile = f"""struct(origin AS origin, class.stride AS stride, class.sizes AS sizes,
                      {part('shingles')} AS shingles, {part('known')} AS known)"""
    marked = known.derive(
        shingled,
        "marks",
        f"transform(shingles, shingle -> tinyint({known.may_hold('shingle')}))",
    )
    return marked.selectExpr(
        "owner", "shingles", _evaluate_once("marks", "known")
    ).selectExpr(
        "owner",
        f"inline(flatten(transform(array({listed}), class -> transform({origins}, origin -> {tile}))))",
    )


def _build_candidate_windows(
    tiles: DataFrame, votes: _Votes, matching: MatchConfig
) -> DataFrame:
    """Each `tile` with its `shingles` and those `windows` that have enough known ones, if there are any.

    A window has a `start` in its tile, a `length`, and a `print` of the item size that it asks for and its
    fingerprint. It is as long as the item, unless it is a whole text that is shorter.
    """
    known_before = "aggregate(known, array(0), (sums, one) -> array_append(sums, element_at(sums, -1) + one))"

    def spans_from(start: str, length: str, sizes: str) -> str:
        enough = f"get(known_before, {start} + {length}) - known_before[{start}] >= {matching.least_shared(length)}"
        span = f"struct({start} AS start, {length} AS length, size AS size)"
        return f"transform(filter({sizes}, size -> {enough}), size -> {span})"

    ahead = "known_before[least(start + stride, size(shingles))] - known_before[start]"
    least = matching.least_shared("sizes[0]", "sizes[0]")
    starts = f"filter(sequence(0, least(stride, size(shingles)) - 1), start -> {ahead} >= {least})"
    whole = spans_from(
        "0",
        "size(shingles)",
        "filter(sizes, size -> origin = 0 AND size > size(shingles))",
    )
    spans = f"concat({whole}, flatten(transform({starts}, start -> {spans_from('start', 'size', 'sizes')})))"
    votes_before = f"""aggregate(shingles, array({votes.none()}), (sums, shingle) ->
                           array_append(sums, {votes.plus('element_at(sums, -1)', 'shingle')}))"""
    fingerprint = votes.majority(
        "votes[span.start]", "votes[span.start + span.length]", "span.length"
    )
    window = f"""struct(span.start AS start, span.length AS length,
                        struct(span.size AS size, {fingerprint} AS fingerprint) AS print)"""
    return (
        tiles.selectExpr("*", _evaluate_once(known_before, "known_before"))
        .selectExpr(
            "struct(owner, origin, stride) AS tile",
            "shingles",
            _evaluate_once(spans, "spans"),
        )
        .where("size(spans) > 0")
        .selectExpr("*", _evaluate_once(votes_before, "votes"))
        .selectExpr(
            "tile", "shingles", f"transform(spans, span -> {window}) AS windows"
        )
    )


def _select_best_windows(
    candidates: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Verify the `spans` of each tile and item, and keep the `best` that passes for each document and item."""
    shared = """aggregate(repeats, size(array_intersect(seen, wanted)), (total, repeat) ->
                    total + greatest(least(repeat.weight, length - size(array_remove(seen, repeat.shingle))) - 1, 0))"""
    contents = items.select("item", "size", "wanted", "repeats")
    return (
        adaptive_join(candidates, contents, "item", 64 + 24 * F.size("wanted"))
        .selectExpr("tile.*", "shingles", *contents.columns, "inline(spans)")
        .selectExpr("*", _evaluate_once("slice(shingles, start + 1, length)", "seen"))
        .selectExpr(
            "*", "origin + start AS first_word", _evaluate_once(shared, "shared")
        )
        .withColumn("similarity", expr("shared / (size + length - shared)"))
        .where(col("similarity") >= matching.similarity)
        .groupBy("owner", "item")
        .agg(
            expr(
                "min(struct(-similarity AS rank, first_word, length, distance, similarity)) AS best"
            )
        )
    )


def _find_matches(
    texts: DataFrame, item_words: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The matches of items that have a shingle at least, from one scan of the texts."""
    item_shingles = stored(
        _with_shingles(item_words, matching.shingle_words).distinct(), "item-shingles"
    )
    # There are fewer distinct sizes than the longest item has words.
    sizes = [
        size
        for (size,) in item_shingles.select(F.size("shingles")).distinct().collect()
    ] or [1]
    votes = _Votes.for_items_up_to(max(sizes))
    items = stored(_build_item_index(item_shingles, votes), "items")
    known = Bitmap.of(items.select(explode("wanted")))

    suspects = _filter_candidate_docs(
        _split(texts, matching.shingle_words), sizes, known, matching
    )
    tiles = _build_candidate_tiles(
        _with_shingles(suspects, matching.shingle_words), sizes, known, matching
    )
    tiles = stored(_build_candidate_windows(tiles, votes, matching).distinct(), "tiles")
    windows = tiles.selectExpr("tile", "inline(windows)")
    prints = stored(windows.select("print.*").distinct(), "window-prints")
    near = stored(_find_hamming_neighbours(prints, items, matching), "near-items")
    by_pair = adaptive_join(windows, near, "print").groupBy("tile", "item")
    pairs = by_pair.agg(expr("collect_list(struct(start, length, distance)) AS spans"))
    best = _select_best_windows(
        pairs.join(tiles.drop("windows").hint("merge"), "tile"), items, matching
    )

    names = item_shingles.selectExpr("owner AS item_id", "xxhash64(shingles) AS item")
    n_words = f"best.length + {matching.shingle_words - 1} AS n_words"
    columns = (
        "owner.*",
        "item_id",
        "best.first_word",
        n_words,
        "best.distance",
        "best.similarity",
    )
    found = stored(
        adaptive_join(best, names, "item").selectExpr(*columns), "benchmark-matches"
    )
    release(item_shingles, items, known.table, tiles, prints, near)
    return found


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row for each document and item (`item_id`, `text`) found in it, describing the best window.

    Columns: `doc_id`, text `digest`, `item_id`, `first_word` (from 0), `n_words`, `distance` in bits and
    `similarity`, the Jaccard similarity with each shingle weighted by its count. Words are runs of letters and
    digits, lower-cased, so punctuation and spacing hide nothing. Of equally good windows the first is named.

    A text that is shorter than an item is one window. An item that is shorter than a shingle is one shingle, and each
    such length costs another scan. Null and empty texts and items match nothing.
    Repeated rows of either table count once. Null ids are reported as null.
    Long texts count whole, other columns are ignored whatever their names, and an empty table gives no rows.
    """
    texts = select_text_columns(docs, digest=text_digest()).selectExpr(
        "struct(doc_id, digest) AS owner", "text"
    )
    item_texts = benchmark.select(
        col("item_id").alias("owner"), sanitized_text().alias("text")
    )
    words = _split(item_texts, matching.least_words)
    width = F.least(F.size("words"), lit(matching.shingle_words))
    widths = sorted(own for (own,) in words.select(width).distinct().collect()) or [
        matching.shingle_words
    ]
    found = (
        _find_matches(
            texts, words.where(width == own), replace(matching, shingle_words=own)
        )
        for own in widths
    )
    return reduce(DataFrame.union, found)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows, with all their columns, that have none of the `benchmark_matches`. Each is judged by its own text."""
    flagged = benchmark_matches(docs, benchmark, matching).selectExpr(
        "doc_id", "digest", "true AS verdict"
    )
    judged, verdict = join_doc_results(docs, stored(flagged.distinct(), "contaminated"))
    return judged.where(isnull(verdict)).drop(verdict)

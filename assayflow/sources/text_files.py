"""Parallel reader for text files of any size that tracks each record's index within its file.

A file is divided into byte ranges, and a *split* contains the records that start in its range. Whether a line break
ends a record depends on all preceding quotes, so a first pass scans each range independently for both initial quote
states. Chaining these small summaries then gives each split's start offset and record indices.

Spark's built-in readers cannot split files with multiline fields, and silently skip files whose names start with an
underscore or a dot. Tasks therefore open the files through PyArrow, which must support their file system.
"""

import codecs
import csv
import io
import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from assayflow.errors import InputError
from assayflow.operators.batches import map_batches
from assayflow.runtime import create_df_from_rows
from assayflow.sources import storage

SMALLEST_SPLIT, LARGEST_SPLIT = 2**20, 2**27
# Approximate size of a record batch, in characters.
BATCH_CHARACTERS = 2**21
# Compressed files are not seekable, so each is read as a single split.
COMPRESSIONS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd", ".lz4": "lz4"}
WHITE_SPACE = " \t\r\n"

# Metadata and temporary files that writers and file managers create alongside the data.
_METADATA_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS$|_(started|committed)_\d+$|\.[^/]*\.crc$|\.DS_Store$|_temporary/)"
)
_QUOTES_PATTERN = re.compile('"+')
_SPLIT_SCHEMA = "number long, name string, uri string, start long, end long, header_at long, first long, records long"


class Split(NamedTuple):
    """A file's byte range from `start` to `end`, in which `records` data records start, indexed from `first`.

    `header_at` is the byte offset of the file's header, and `name` is its path relative to the input directory.
    """

    number: int
    name: str
    uri: str
    start: int
    end: int
    header_at: int = 0
    first: int = 0
    records: int = 0

    @contextmanager
    def lines(self, offset: int, encoding: str = "utf-8") -> Iterator[Iterator[str]]:
        """Open the file at a byte offset and yield an iterator over its lines, preserving line endings."""
        file_system, path = resolve_filesystem(self.uri)
        with file_system.open_input_file(path) as file:
            if compression := COMPRESSIONS.get(PurePosixPath(path).suffix):
                (file := pa.CompressedInputStream(file, compression)).read(offset)
            else:
                file.seek(offset)
            yield io.TextIOWrapper(
                pa.BufferedInputStream(file, 2**20), encoding, "replace", newline=""
            )

    def header[Record](
        self, parse: Callable[[Iterator[str]], Iterator[Record]]
    ) -> Record:
        """Return the file's header record."""
        with self.lines(self.header_at) as lines:
            return next(parse(lines))

    def batches[Record](
        self, parse: Callable[[Iterator[str]], Iterator[Record]]
    ) -> Iterator[tuple[int, list[Record]]]:
        """Yield the split's data records in batches, as (first record index, records) pairs."""
        batch, first_index, char_count = [], self.first, 0

        def count_chars(lines: Iterator[str]) -> Iterator[str]:
            nonlocal char_count
            for line in lines:
                char_count += len(line)
                yield line

        with self.lines(self.start) as lines:
            skip_header = self.start == self.header_at
            for record in itertools.islice(
                parse(count_chars(lines)), skip_header, skip_header + self.records
            ):
                batch.append(record)
                if char_count >= BATCH_CHARACTERS:
                    yield first_index, batch
                    batch, first_index, char_count = [], first_index + len(batch), 0
        if batch:
            yield first_index, batch


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def plain_lines(lines: Iterator[str]) -> Iterator[str]:
    """Yield non-blank lines with their line endings stripped."""
    return (line.rstrip("\r\n") for line in lines if line.strip(WHITE_SPACE))


def csv_records(lines: Iterator[str]) -> Iterator[list[str]]:
    """Parse each CSV record into a list of fields, skipping blank lines between records."""
    csv.field_size_limit(2**31 - 1)
    return (
        next(csv.reader(itertools.chain([line], lines)))
        for line in lines
        if line.strip(WHITE_SPACE)
    )


def _ends_inside_quotes(line: str, in_quotes: bool) -> bool:
    """Return whether a line ends inside a quoted field.

    Doubled quotes leave the state unchanged, and a quote only opens a quoted field at the start of that field.
    """
    for match in _QUOTES_PATTERN.finditer(line):
        if len(match[0]) % 2:
            in_quotes = not in_quotes and line[match.start() - 1 : match.start()] in (
                "",
                ",",
            )
    return in_quotes


def _scan_quote_states(split: Split, quoting: bool) -> list[int]:
    """Scan a byte range for both initial quote states: outside quotes, then inside.

    Returns one (first record offset, record count, ends inside quotes) triple per state, flattened into a list.
    """
    offset = max(split.start - 1, 0)
    states = [[-1, 0, False], [-1, 0, True]]
    # Latin-1 maps each byte to one character. The line containing the preceding byte belongs to an earlier range.
    with split.lines(offset, "latin-1") as lines:
        offset += len(next(lines, "")) if split.start else 0
        for line in lines:
            if offset >= split.end:
                break
            next_offset = offset + len(line)
            line = (
                line if offset else line.removeprefix(codecs.BOM_UTF8.decode("latin-1"))
            )
            for state in states:
                if not state[2] and line.strip(WHITE_SPACE):
                    state[:2] = (
                        state[0] if state[1] else next_offset - len(line)
                    ), state[1] + 1
                if quoting and '"' in line:
                    state[2] = _ends_inside_quotes(line, state[2])
            offset = next_offset
    return [int(value) for state in states for value in state]


def _list_data_files(spark: SparkSession, path: str) -> list[tuple[str, str, int]]:
    """List (name, URI, size) for a file or all data files under a directory, sorted by name in code-point order."""
    file_system, root = resolve_filesystem(uri := storage.qualify_path(spark, path))
    if (root_info := file_system.get_file_info(root)).type == FileType.NotFound:
        raise InputError(f"{path} does not exist")
    if root_info.is_file:
        return [(root_info.base_name, uri, root_info.size)]
    entries = file_system.get_file_info(FileSelector(root, recursive=True))
    sizes = {
        entry.path.removeprefix(f"{root}/"): entry.size
        for entry in entries
        if entry.is_file
    }
    return [
        (name, f"{uri}/{name}", sizes[name])
        for name in sorted(sizes)
        if not _METADATA_FILE_PATTERN.search(name)
    ]


def create_splits_df(spark: SparkSession, splits: Sequence[Split]) -> DataFrame:
    """Create a DataFrame with one row per split, with a partition count based on data size and available cores."""
    total_bytes = sum(min(split.end - split.start, LARGEST_SPLIT) for split in splits)
    num_partitions = max(
        min(len(splits), spark.sparkContext.defaultParallelism),
        math.ceil(total_bytes / LARGEST_SPLIT),
        1,
    )
    splits_df = create_df_from_rows(spark, splits, _SPLIT_SCHEMA)
    return splits_df.repartitionById(num_partitions, splits_df.number.cast("int"))


def splits_from_batch(batch: pa.RecordBatch) -> Iterable[Split]:
    """Convert an Arrow batch of `create_splits_df` rows to `Split` objects."""
    return (Split(**row) for row in batch.to_pylist())


def align_splits_to_records(
    ranges: Sequence[Split], scan_results: dict[int, list[int]]
) -> list[Split]:
    """Align each byte range to its first record, dropping ranges in which no record starts.

    Raises `InputError` if a file ends inside a quoted field.
    """
    splits = []
    for name, file_ranges in itertools.groupby(ranges, lambda split: split.name):
        in_quotes, records_seen, header_offset = 0, 0, 0
        for split in file_ranges:
            start, record_count, in_quotes = scan_results[split.number][
                3 * in_quotes : 3 * in_quotes + 3
            ]
            if record_count:
                header_offset = header_offset if records_seen else start
                record_range = {
                    "first": max(records_seen - 1, 0),
                    "records": record_count - (not records_seen),
                }
                splits.append(
                    split._replace(
                        number=len(splits),
                        start=start,
                        header_at=header_offset,
                        **record_range,
                    )
                )
            records_seen += record_count
        if in_quotes:
            raise InputError(f"{name} ends inside a quoted field")
    return splits


def plan_splits(
    spark: SparkSession, path: str, quoting: bool, split_bytes: int | None = None
) -> list[Split]:
    """Compute the splits for a file or all files under a directory. With `quoting`, quoted fields may span lines.

    Each file's first record, after an optional byte-order mark, is its header. Files with no records produce no splits.
    """
    files, ranges = _list_data_files(spark, path), []
    bytes_per_core = (
        sum(size for *_, size in files) // spark.sparkContext.defaultParallelism + 1
    )
    split_bytes = split_bytes or min(max(bytes_per_core, SMALLEST_SPLIT), LARGEST_SPLIT)
    for name, uri, size in files:
        ends = (
            [2**62]
            if PurePosixPath(name).suffix in COMPRESSIONS
            else [*range(split_bytes, size, split_bytes), size]
        )
        spans = enumerate(itertools.pairwise([0, *ends]) if size else (), len(ranges))
        ranges += [Split(split_id, name, uri, *span) for split_id, span in spans]

    def scan_ranges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        quote_states = [
            _scan_quote_states(split, quoting) for split in splits_from_batch(batch)
        ]
        yield pa.record_batch({"number": batch["number"], "cases": quote_states})

    scan_results_df = map_batches(
        create_splits_df(spark, ranges), scan_ranges, "number long, cases array<long>"
    )
    return align_splits_to_records(ranges, dict(scan_results_df.collect()))

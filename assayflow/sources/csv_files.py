"""Read CSV files into typed DataFrames. Quoted fields may span lines, and files of any size are read in parallel."""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from assayflow.errors import InputError
from assayflow.functions.columns import ROW_ID, quoted
from assayflow.functions.segments import offsets_of
from assayflow.operators.batches import aggregate_batches, map_batches, merge_by_key
from assayflow.runtime import stored
from assayflow.sources.export_lines import MISSING_TOKENS
from assayflow.sources.reports import Reports
from assayflow.sources.text_files import (
    WHITE_SPACE,
    Split,
    csv_records,
    plan_splits,
    create_splits_df,
    splits_from_batch,
)

# Normalized names of an exported index column: an empty header, "Unnamed: 0" or an explicit key.
INDEX_COLUMN_NAMES = (ROW_ID, "c0", "unnamed_0", "")
# Maximum number of distinct headers across the files in one load.
MAX_HEADERS = 256

# Bit flags for field types. Infinity is numeric but unusable, so it counts as missing rather than text.
_WHOLE, _FRACTIONAL, _TEXT = 1, 2, 4
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NULL_TOKENS = pa.array(
    [
        *MISSING_TOKENS,
        *(sign + name for sign in ("", "+", "-") for name in ("inf", "infinity")),
    ]
)


def plain_name(header: str) -> str:
    """Normalize a column header to a lowercase identifier: "IC50, mM" becomes ic50_mm."""
    return re.sub(r"\W+", "_", header.lower()).strip("_")


class _EncodedFields:
    """Dictionary-encoded records, truncated or padded to `width`. `codes[record, column]` indexes into `texts`."""

    def __init__(self, records: Sequence[list[str]], width: int):
        resized = [
            record if len(record) == width else (record + [""] * width)[:width]
            for record in records
        ]
        encoded = pa.array(resized, pa.list_(pa.string())).flatten().dictionary_encode()
        self.codes = encoded.indices.to_numpy().reshape(-1, width)
        self.texts = encoded.dictionary
        # A quote after a space does not start a quoted field, so trim quotes too when detecting numbers.
        self._bare = pc.utf8_trim(self.texts, f'{WHITE_SPACE}"')
        self._is_number = np.asarray(
            pc.match_substring_regex(self._bare, _DECIMAL_PATTERN)
        )

    def kinds(self) -> np.ndarray:
        """Return a bitmask of the field types found in each column."""
        is_integer = np.asarray(
            pc.match_substring_regex(self._bare, r"^[+-]?[0-9]{1,15}$")
        )
        is_missing = np.asarray(pc.is_in(pc.utf8_lower(self._bare), _NULL_TOKENS))
        type_flags = np.select(
            [is_integer, self._is_number, is_missing], [_WHOLE, _FRACTIONAL, 0], _TEXT
        )
        return np.bitwise_or.reduce(type_flags[self.codes], axis=0)

    def values(self) -> dict[str, pa.Array]:
        """Cast the dictionary values to each type. Empty strings and invalid or non-finite numbers become null."""
        numbers = pc.if_else(self._is_number, self._bare, None).cast(pa.float64())
        return {
            "string": pc.if_else(pc.equal(self.texts, ""), None, self.texts),
            "double": pc.if_else(pc.is_finite(numbers), numbers, None),
            "bigint": numbers.cast(pa.int64(), safe=False),
        }


class _Layout(NamedTuple):
    """Summary of files sharing a header: column type flags, the first file, and a file with extra fields, if any."""

    kinds: np.ndarray
    file: str
    overfull: str | None = None

    def merge(self, other: "_Layout") -> "_Layout":
        return _Layout(
            self.kinds | other.kinds,
            min(self.file, other.file),
            self.overfull or other.overfull,
        )


def _layouts(
    spark: SparkSession, splits: Sequence[Split]
) -> dict[tuple[str, ...], _Layout]:
    """Scan all fields to infer a layout per normalized header. Reject extra fields and duplicate column names."""

    def merge(left: dict, right: dict) -> dict:
        return (
            merge_by_key(_Layout.merge)(left, right)
            if len(left) <= MAX_HEADERS
            else left
        )

    def infer_split_layout(split: Split) -> dict:
        names = tuple(map(plain_name, split.header(csv_records)))
        layout = _Layout(np.zeros(len(names), np.int64), split.name)
        for _, records in split.batches(csv_records):
            malformed_file = split.name if max(map(len, records)) > len(names) else None
            layout = layout.merge(
                _Layout(
                    _EncodedFields(records, len(names)).kinds(),
                    split.name,
                    malformed_file,
                )
            )
        return {names: layout}

    def infer_batch_layouts(batch: pa.RecordBatch) -> dict:
        return reduce(merge, map(infer_split_layout, splits_from_batch(batch)))

    layouts = (
        aggregate_batches(create_splits_df(spark, splits), infer_batch_layouts, merge)
        or {}
    )
    if len(layouts) > MAX_HEADERS:
        raise InputError(f"the files' headers differ in more than {MAX_HEADERS} ways")
    for names, layout in layouts.items():
        if layout.overfull:
            raise InputError(
                f"{layout.overfull} has a record with more fields than its header"
            )
        if len(set(names)) < len(names):
            raise InputError(
                f"column names of {layout.file} differ only in case or punctuation"
            )
    return dict(sorted(layouts.items(), key=lambda item: item[1].file))


def _read_typed_records(
    spark: SparkSession, splits: Sequence[Split], types: Mapping[tuple[str, ...], str]
) -> DataFrame:
    """Read each record's file name, per-file and global record numbers, and one column per alias tuple in `types`."""
    split_offsets = offsets_of([split.records for split in splits])

    def read_splits(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for split in splits_from_batch(batch):
            header = {
                plain_name(name): index
                for index, name in enumerate(split.header(csv_records))
            }
            column_indices = [
                next((header[name] for name in aliases if name in header), None)
                for aliases in types
            ]
            for start, records in split.batches(csv_records):
                fields = _EncodedFields(records, len(header))
                record_nos = start + np.arange(len(records))
                values = fields.values()
                null_codes = pa.nulls(len(records), pa.int32())
                columns = [
                    pa.repeat(split.name, len(records)),
                    record_nos,
                    record_nos - split.first + split_offsets[split.number],
                ]
                for index, dtype in zip(column_indices, types.values()):
                    columns.append(
                        values[dtype].take(
                            null_codes if index is None else fields.codes[:, index]
                        )
                    )
                yield pa.record_batch(
                    columns, [f"c{index}" for index in range(len(columns))]
                )

    schema = ", ".join(
        f"c{index} {dtype}"
        for index, dtype in enumerate(["string", "bigint", "bigint", *types.values()])
    )
    return map_batches(create_splits_df(spark, splits), read_splits, schema)


def _infer_numeric_type(type_flags: int) -> str:
    return "bigint" if type_flags & ~_TEXT == _WHOLE else "double"


def read_csv_files(
    spark: SparkSession,
    path: str,
    text_columns: Sequence[str] = (),
    split_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file or folder into one row per record: `file_name`, `record_no` (0-based per file) and the fields.

    Each file is parsed with its own header, and column names are normalized. A column is a string if it is listed in
    `text_columns` or contains any text; its values are untrimmed and null only when empty. Other columns are numeric,
    with tokens such as NA also read as null. Blank lines are skipped and short records are padded with nulls. Files
    with an unterminated quote or more fields than their header are rejected. `split_bytes` never affects the result.
    """
    splits, type_flags = plan_splits(spark, path, True, split_bytes), {}
    for names, layout in _layouts(spark, splits).items():
        type_flags |= {
            name: type_flags.get(name, 0) | flags
            for name, flags in zip(names, layout.kinds)
        }
    type_flags |= dict.fromkeys(map(plain_name, text_columns), _TEXT)
    if reserved := type_flags.keys() & {"file_name", "record_no"}:
        raise InputError(f"columns cannot be named {', '.join(sorted(reserved))}")
    types = {
        (name,): "string" if flags & _TEXT else _infer_numeric_type(flags)
        for name, flags in type_flags.items()
    }
    names = "file_name", "record_no", "_serial", *(name or "_c0" for name in type_flags)
    return _read_typed_records(spark, splits, types).toDF(*names).drop("_serial")


def load_csv_files(
    spark: SparkSession, path: str, output_folder: str, text_columns: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `<output>/records` with the result of `read_csv_files` and return the written table."""
    return Reports(output_folder).write(
        "records", read_csv_files(spark, path, text_columns)
    )


def read_numeric_csv(
    spark: SparkSession,
    path: str,
    text_as_missing: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read CSV files with a common header into `row_id` and one numeric column per field.

    Integer columns become bigint and the others double; tokens such as NA become null.
    Other text is rejected unless `text_as_missing` is set. The exported index becomes `row_id` if it is a
    unique, non-null integer key; otherwise rows are numbered in file order. Mismatched headers and records
    with more fields than their header are rejected, since their values would map to the wrong columns.
    """
    splits = plan_splits(spark, path, True, split_bytes)
    layouts = {}
    for names, layout in _layouts(spark, splits).items():
        names = tuple("" if name in INDEX_COLUMN_NAMES else name for name in names)
        layouts[names] = layout.merge(layouts.get(names, layout))
    if len(layouts) > 1:
        raise InputError(
            f"the files' headers differ, as in {' and '.join(variant.file for variant in layouts.values())}"
        )
    type_flags = {
        name: flags
        for names, layout in layouts.items()
        for name, flags in zip(names, layout.kinds)
    }
    has_integer_index = type_flags.pop("", 0) == _WHOLE
    if (
        non_numeric := [name for name, flags in type_flags.items() if flags & _TEXT]
    ) and not text_as_missing:
        raise InputError(f"columns are not numeric: {', '.join(non_numeric)}")

    types = {INDEX_COLUMN_NAMES: "bigint"} | {
        (name,): _infer_numeric_type(flags) for name, flags in type_flags.items()
    }
    df = stored(
        _read_typed_records(spark, splits, types).toDF(
            "_file", "_record", "_serial", ROW_ID, *type_flags
        ),
        "csv-records",
    )
    key_expr = (
        ROW_ID if has_integer_index and has_unique_key(df) else f"_serial AS {ROW_ID}"
    )
    return df.selectExpr(key_expr, *map(quoted, type_flags))


def has_unique_key(df: DataFrame) -> bool:
    """Return whether every row has a unique, non-null `row_id`."""
    return df.agg(count("*") == count_distinct(ROW_ID)).first()[0]

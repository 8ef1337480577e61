"""Files parse identically regardless of split boundaries, and none is skipped. All test data is synthetic."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayflow.errors import InputError
from assayflow.sources import schema, text_files
from assayflow.sources.csv_files import load_csv_files, read_csv_files, read_numeric_csv
from assayflow.sources.ingest import ingest_exports
from assayflow.sources.text_files import (
    Split,
    align_splits_to_records,
    csv_records,
    plan_splits,
)

CSV_FRAGMENTS = ['"', '""', ",", "\n", "\r\n", "\r", "я", "a"]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=30),
    st.integers(1, 9),
    st.sampled_from(["utf-8", "utf-8-sig"]),
)
def test_records_match_csv_module_for_any_split_size(
    tmp_path_factory, fragments, step, encoding
):
    data = "".join(fragments).encode(encoding)
    path = tmp_path_factory.getbasetemp() / "divided.csv"
    path.write_bytes(data)
    raw_splits = [
        Split(i, "divided.csv", str(path), i * step, (i + 1) * step)
        for i in range(-(-len(data) // step))
    ]
    quote_states = {
        raw_split.number: text_files._scan_quote_states(raw_split, quoting=True)
        for raw_split in raw_splits
    }
    *expected, last = filter(
        None, csv.reader(io.StringIO("".join(fragments) + "\nend", newline=""))
    )
    if last != ["end"]:
        with pytest.raises(InputError, match="divided.csv ends inside"):
            align_splits_to_records(raw_splits, quote_states)
        return
    splits = align_splits_to_records(raw_splits, quote_states)
    result = [
        record
        for split in splits
        for start, batch in split.batches(csv_records)
        for record in enumerate(batch, start)
    ]
    assert result == list(enumerate(expected[1:]))
    assert all(split.header(csv_records) == expected[0] for split in splits)


def test_preserves_quoted_newlines_across_splits(spark, tmp_path):
    rng, expected = random.Random(50), []
    for name, opener in (
        ("_late.csv", open),
        ("assays.csv", open),
        (".packed.csv.gz", gzip.open),
    ):
        remarks = (
            " " + "".join(rng.choices(CSV_FRAGMENTS, k=i % 90)) if i % 5 else None
            for i in range(120)
        )
        records = [(remark, i / 4, i) for i, remark in enumerate(remarks)]
        with opener(tmp_path / name, "wt", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(
                [("Remark\non the assay", "IC50, mM", "fr_NH0"), *records]
            )
        expected += [(name, i, *record) for i, record in enumerate(records)]
    (tmp_path / "_SUCCESS").write_text("not, data")

    assert len(plan_splits(spark, str(tmp_path), True, split_bytes=37)) > 100
    for split_bytes in (None, 37):
        result_df = read_csv_files(spark, str(tmp_path), split_bytes=split_bytes)
        assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert result_df.dtypes[2:] == [
        ("remark_on_the_assay", "string"),
        ("ic50_mm", "double"),
        ("fr_nh0", "bigint"),
    ]
    numeric_df = read_numeric_csv(
        spark, str(tmp_path), text_as_missing=True, split_bytes=37
    ).select("row_id", "fr_nh0")
    assert sorted(numeric_df.collect()) == [(i, i % 120) for i in range(360)]


def test_load_uses_per_file_headers_and_rejects_unterminated_quotes(spark, tmp_path):
    (source := tmp_path / "in").mkdir()
    for name, text in {
        "a.csv": "code,x\n007,NA\n\n8\n",
        "b.csv": "y,x\n1e3,2.5",
        "c.csv": "z\n",
        "d.csv": "",
    }.items():
        (source / name).write_text(text)
    assert sorted(
        load_csv_files(
            spark, str(source), str(tmp_path), text_columns=["code"]
        ).collect()
    ) == [
        ("a.csv", 0, "007", None, None, None),
        ("a.csv", 1, "8", None, None, None),
        ("b.csv", 0, None, 2.5, 1000, None),
    ]
    (source / "torn.csv").write_text('x\n"never\nclosed\n')
    with pytest.raises(InputError, match="torn.csv ends inside"):
        load_csv_files(spark, str(source), str(tmp_path))


def test_row_ids_follow_file_and_line_order_for_any_file_name_or_split_size(
    spark, tmp_path
):
    names = sorted(
        ["_late.csv", ".hidden.csv", "B.csv", "a[1]%20.csv", "z/_inner.csv", "ü.csv"]
    )
    header = ",".join(['"IC50, mM"', '"CC50, mM"', "SI", *schema.DESCRIPTORS])
    (tmp_path / "in" / "z").mkdir(parents=True)
    for file_index, name in reversed(list(enumerate(names))):
        lines = (f"{20 * file_index + i}" + "\n>2000" * (i % 3) for i in range(20))
        (tmp_path / "in" / name).write_text(
            "\n".join([header, *lines]), encoding="utf-8"
        )
    for split_bytes in (None, 50):
        assert (
            ingest_exports(
                spark, str(tmp_path / "in"), str(tmp_path), split_bytes=split_bytes
            ).count()
            == 6 * 39
        )
        loaded_df = spark.read.parquet(str(tmp_path / "assays")).select(
            "row_id", "ic50", "file_name"
        )
        assert sorted(loaded_df.collect()) == [
            (i, i, names[i // 20]) for i in range(120)
        ]

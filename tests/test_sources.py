"""Reading CSV and Parquet input, and writing reports and keyed tables. The CSV data is synthetic."""

import gzip
from types import SimpleNamespace

import pytest

from assayflow import runtime
from assayflow.errors import InputError
from assayflow.plans.exploration import export_ratings
from assayflow.sources import schema, storage
from assayflow.sources.ingest import ingest_exports
from assayflow.sources.reports import Reports
from assayflow.sources.tables import read_assays, read_candidates, read_ratings
from tests.tables import collect_column

HEADER = '"IC50, mM","CC50, mM",SI,MolWt,fr_NH0\n'


def test_declared_descriptors_match_feature_columns(spark, small_dir):
    assert schema.feature_columns(
        read_assays(spark, f"{small_dir}/compounds.parquet")
    ) == list(schema.DESCRIPTORS)


@pytest.mark.parametrize("index_name", ["", "\ufeff", "Unnamed: 0"])
def test_read_assays_casts_columns_and_uses_index_as_row_id(
    spark, tmp_path, index_name
):
    path = tmp_path / "assays.csv"
    path.write_text(
        f'{index_name},{HEADER}7,1.5,"30", 2e1 ,NA,2\r\n\n9,2,#N/A,,180.5\n',
        encoding="utf-8",
    )
    assays = read_assays(spark, str(path))
    assert assays.columns == ["row_id", "ic50", "cc50", "si", "molwt", "fr_nh0"]
    assert dict(assays.dtypes)["fr_nh0"] == "bigint"
    assert sorted(assays.collect()) == [
        (7, 1.5, 30, 20, None, 2),
        (9, 2, None, None, 180.5, None),
    ]


def test_read_assays_normalizes_parquet_column_names(spark, tmp_path):
    names = ["row_id", "IC50, mM", "CC50, mM", "SI", "MolWt"]
    spark.createDataFrame([(1, 2.0, 4.0, 2.0, 180.0)], names).write.parquet(
        str(tmp_path / "t")
    )
    assert read_assays(spark, str(tmp_path / "t")).columns == [
        "row_id",
        "ic50",
        "cc50",
        "si",
        "molwt",
    ]


def test_assigns_sequential_row_ids_when_indexes_collide(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f",{HEADER}0,1,1,1,1,1\n1,2,1,1,1,1\n1,2,1,1,1,1\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f",{HEADER}0,3,1,1,1,1\n,4,1,1,1,1\n".encode())
    )
    assays = read_assays(spark, str(tmp_path))
    assert collect_column(assays, "row_id") == [0, 1, 2, 3, 4]
    assert collect_column(assays, "ic50") == [1, 2, 2, 3, 4]


@pytest.mark.parametrize(
    "line", ["1,2,5,200,80,190,1", "1,2,200,80,190,1,", '1,"2,5",200,80,190,1,"a, b"']
)
def test_rejects_line_with_more_fields_than_header(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f",{HEADER}0,1,1,1,1,1\n{line}\n")
    with pytest.raises(InputError, match="more fields"):
        read_assays(spark, str(tmp_path), text_as_missing=True)


def test_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f",{HEADER}0,1,2,2,1,1\n")
    (tmp_path / "b.csv").write_text(f"\nUnnamed: 0,{HEADER.upper()}0,3,6,2,1,1\n")
    assert collect_column(read_assays(spark, str(tmp_path)), "ic50") == [1, 3]
    (tmp_path / "c.csv").write_text(
        ',"CC50, mM","IC50, mM",SI,MolWt,fr_NH0\n0,2,1,2,1,1\n'
    )
    with pytest.raises(InputError, match="headers differ"):
        read_assays(spark, str(tmp_path))


def test_read_candidates_normalizes_column_names(spark, tmp_path):
    spark.createDataFrame(
        [(1, 180.0, 20.0)], ["candidate_id", "MolWt", "TPSA"]
    ).write.parquet(str(tmp_path / "t"))
    assert read_candidates(spark, str(tmp_path / "t")).columns == [
        "candidate_id",
        "molwt",
        "tpsa",
    ]


def test_ingest_uses_per_file_headers_and_quarantines_bad_lines(spark, tmp_path):
    names = ['"IC50, mM"', '"CC50, mM"', "SI", *schema.DESCRIPTORS]
    descriptor_values = ["7"] * len(schema.DESCRIPTORS)
    files = {
        "a b+.csv": [
            ["\ufeff", *names],
            ["0", "1", ' "2e1" ', "NA", *descriptor_values],
            [],
            ["1", "3"],
            ["2", "1", "2", "3", *descriptor_values, ""],
        ],
        "turned.csv": [
            [" "],
            [*reversed(names), "Comment"],
            [*descriptor_values, "3", "2", "1", '"x, y"'],
            [*descriptor_values, "1e999", "2", "1"],
        ],
        "repeated.csv": [[*names, "si"], ["1", "2", "3", *descriptor_values, "3", "4"]],
        "short.csv": [names[:-1], ["1"]],
    }
    (source := tmp_path / "raw files").mkdir()
    for name, lines in files.items():
        (source / name).write_text(
            "".join(",".join(fields) + "\r\n" for fields in lines), encoding="utf-8"
        )

    with pytest.raises(InputError, match="4 lines are bad"):
        ingest_exports(spark, str(source), str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()
    ingest_exports(spark, str(source / "short.csv"), str(tmp_path / "out"))
    assert set(ingest_exports(spark, str(source), str(tmp_path / "out")).collect()) == {
        ("a b+.csv", "loaded", 1, 20, None, 7, 1),
        ("a b+.csv", "loaded", 3, None, None, None, 212),
        ("a b+.csv", "too_many_fields", *[None] * 5),
        ("turned.csv", "loaded", 1, 2, 3, 7, 0),
        ("turned.csv", "not_numeric", *[None] * 5),
        ("repeated.csv", "bad_header", *[None] * 5),
        ("short.csv", "bad_header", *[None] * 5),
    }
    assert (
        read_assays(spark, str(tmp_path / "out" / "assays"))
        .select("row_id")
        .distinct()
        .count()
        == 3
    )
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert len(quarantine) == 4 and ("short.csv", "1", "bad_header") in quarantine


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = runtime.stored(spark.range(3), "lasting")
    with runtime.short_lived_tables():
        temp_file, *_ = runtime.stored(outer_df, "passing").inputFiles()
    assert outer_df.count() == 3 and not storage.exists(spark, temp_file)


def test_rejects_text_in_numeric_column_unless_allowed(spark, tmp_path):
    path = tmp_path / "assays.csv"
    path.write_text(f',{HEADER}0,>2000,1,1,"1,5",1\n1,2,1,1,1,1\n')
    with pytest.raises(InputError, match="ic50_mm, molwt"):
        read_assays(spark, str(path))
    assert collect_column(
        read_assays(spark, str(path), text_as_missing=True), "ic50"
    ) == [None, 2]


@pytest.mark.parametrize("field", ["1.2.3", "-", "e5", "2024-05-01", '"1,5"'])
def test_rejects_malformed_numbers(spark, tmp_path, field):
    path = tmp_path / "assays.csv"
    path.write_text(f",{HEADER}0,1,1,,{field},1\n")
    with pytest.raises(InputError, match="numeric: molwt$"):
        read_assays(spark, str(path))


@pytest.mark.parametrize(
    ("columns", "message"),
    [(["1D AS molwt"], "missing: si"), (["1D AS si", "'x' AS tpsa"], "numeric: tpsa")],
)
def test_rejects_parquet_with_invalid_schema(spark, tmp_path, columns, message):
    df = spark.range(1).selectExpr(
        "id AS row_id", "1D AS ic50_mm", "1D AS cc50_mm", *columns
    )
    df.write.parquet(str(tmp_path / "t"))
    with pytest.raises(InputError, match=message):
        read_assays(spark, str(tmp_path / "t"))


def test_export_ratings_preserves_row_order_and_adds_index(spark, tmp_path):
    lines = ["группа,оценка", 'я,"да, но ""редко"""', 'а,"две\nстроки"']
    (tmp_path / "sheet.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    for _ in range(2):
        export_ratings(
            read_ratings(spark, str(tmp_path / "sheet.csv")),
            Reports(str(tmp_path / "out")),
        )
    (output_file,) = (tmp_path / "out" / "applicability").glob("*.csv")
    assert output_file.read_text(encoding="utf-8") == "".join(
        f"{index},{line}\n" for index, line in zip(["row_index", 0, 1], lines)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))

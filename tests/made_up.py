"""Build deliberately corrupted copies of the sample tables. All injected values are synthetic test data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from assayflow.sources.schema import DESCRIPTORS

NAN, INF = float("nan"), float("inf")


def write_table(
    rows: list[dict], schema: pa.Schema, output_dir: Path, name: str, files: int = 3
) -> None:
    table_dir = output_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(files):
        pq.write_table(
            pa.Table.from_pylist(rows[part::files], schema),
            table_dir / f"part-{part}.parquet",
        )


def _corrupt_compounds(rows: list[dict]) -> list[dict]:
    control_descriptors = {name: rows[0][name] for name in DESCRIPTORS}
    for row in rows[::3]:
        row.update(control_descriptors)
    overrides = [
        {"ic50_mm": 0.0},
        {"ic50_mm": -1.0},
        {"ic50_mm": -3.0},
        {"ic50_mm": 1001.0},
        {"ic50_mm": 1000.0},
        {"ic50_mm": 400.0},
        {"ic50_mm": 1.0, "cc50_mm": 1001.0},
        {"ic50_mm": 10.0, "cc50_mm": 80.0},
        {"cc50_mm": -2.0},
        {"cc50_mm": INF},
        {"si": NAN},
        {"ic50_mm": None},
        {"molwt": -0.5},
        {"molwt": -1.0},
        {"molwt": INF},
        {"tpsa": NAN},
        {"mollogp": -1.0},
        {"numhacceptors": -1},
        {"heavyatomcount": -1},
        {"fr_nitro": None, "fr_halogen": None},
        {"peoe_vsa1": -INF, "peoe_vsa2": None},
        {"qed": -0.0},
        {"compound_id": None},
        dict.fromkeys(DESCRIPTORS),
        {
            name: None
            for name in DESCRIPTORS
            if name.startswith("slogp_vsa") and name != "slogp_vsa2"
        },
    ]
    for row, values in zip(rows[1::7], overrides):
        row.update(values)
    for row in rows:
        row["row_id"] = (row["row_id"] - 40) * 1_000_003_001
    return rows


def _corrupt_candidates(rows: list[dict]) -> list[dict]:
    base_row = rows[0]
    extra_rows = [
        base_row | {"candidate_id": -1} | dict.fromkeys(DESCRIPTORS),
        base_row
        | {
            "candidate_id": -2,
            "molwt": NAN,
            "mollogp": -4.0,
            "tpsa": INF,
            "submitted_at": None,
        },
        base_row | {"candidate_id": -3},
    ]
    return rows + extra_rows * 3


def _corrupt_lines(rows: list[dict]) -> list[dict]:
    def make_csv_line(*leading_fields: str, num_fields: int = 214) -> str:
        return ",".join([*leading_fields, *["1"] * (num_fields - len(leading_fields))])

    texts = [
        None,
        "   ",
        ",",
        make_csv_line("7", "2", "16"),
        make_csv_line("7", "2", "16"),
        make_csv_line("text", ' "2.5" ', '" 30 "', "+.5", "5.", "-1E-3"),
        make_csv_line('"a,""b"",c"', "-1", "4"),
        make_csv_line("1", "0", "4"),
        make_csv_line("1", "1001", "4"),
        make_csv_line("1", "1", "1001"),
        make_csv_line("1", "2", "3", "1e999"),
        make_csv_line("1", "2", "3", "4", "inf", "0x10", "1d", "1_000"),
        make_csv_line("1", "2", "3", "n/A", '""', "NONE"),
        make_csv_line("1", "2", "3", num_fields=213),
        make_csv_line("1", "2", "3", num_fields=215),
        make_csv_line("1", "2", "3") + ",",
    ]
    return rows + [
        {"line_id": -i, "file_name": "made_up.csv", "line_no": i + 1, "line_text": text}
        for i, text in enumerate(texts, start=1)
    ]


def _corrupt_regression_log(rows: list[dict]) -> list[dict]:
    scores_by_run = {
        901: [(1.0, 1.0)],
        902: [(0.1, 0.1)] * 3,
        903: [(0.1, 0.2), (0.1, 0.4), (0.1, 0.1)],
        904: [(None, 1.0), (NAN, 1.0), (1.0, INF)],
        905: [(1e9 + i, 1e9 + 2 * i) for i in range(5)],
    }
    extra_rows = [
        rows[0] | {"run_id": run_id, "actual": a, "predicted": p}
        for run_id, scores in scores_by_run.items()
        for a, p in scores
    ]
    return (
        rows
        + extra_rows
        + [row | {"run_id": 1} for row in rows[::2]]
        + [rows[1] | {"scored_at": None}]
    )


def _corrupt_classifier_log(rows: list[dict]) -> list[dict]:
    scores_by_run = {
        901: [(1, 1, 0.9)],
        902: [(0, 0, 0.2), (0, 1, 0.7), (0, 0, 0.2)],
        903: [(0, 0, 0.0), (1, 0, -0.0), (1, 0, -7.0), (0, 0, 12.0)],
        904: [(None, 1, 0.5), (2, 1, 0.5), (1, None, NAN), (1, -1, INF)],
        905: [(i % 2, 1, i // 2 / 10) for i in range(12)],
    }
    columns = ("actual_class", "predicted_class", "probability")
    extra_rows = [
        rows[0] | {"run_id": run_id} | dict(zip(columns, values))
        for run_id, scores in scores_by_run.items()
        for values in scores
    ]
    return (
        rows
        + extra_rows
        + [row | {"run_id": 22} for row in rows[::2]]
        + [rows[1] | {"scored_at": None}]
    )


def _corrupt_ratings(rows: list[dict]) -> list[dict]:
    texts = ["a\r\nb", "a\rb", '"', '""', "\\", ' \\" ', "#x", "null", "\t", " ", "\n"]
    return rows + [
        rows[0] | {"entry_no": -5 * i, "feature_group": text, "cls_si_gt8": text}
        for i, text in enumerate(texts)
    ]


_CORRUPTORS_BY_TABLE = {
    "compounds": _corrupt_compounds,
    "screening_compounds": _corrupt_candidates,
    "export_lines": _corrupt_lines,
    "regression_scores": _corrupt_regression_log,
    "classifier_scores": _corrupt_classifier_log,
    "feature_applicability": _corrupt_ratings,
    "model_runs": lambda rows: rows
    + [rows[0] | {"run_id": 902}, rows[0] | {"run_id": 905, "task": "IC50"}],
}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    for name, corrupt in _CORRUPTORS_BY_TABLE.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = corrupt(table.to_pylist())
        write_table(
            [rows[i] for i in np.random.default_rng(0).permutation(len(rows))],
            table.schema,
            output_dir,
            name,
        )


def write_incomplete_tables(source_dir: Path, output_dir: Path) -> None:
    """Write compound tables with a null in every row, so that cleaning drops all rows."""
    for name in ("compounds", "screening_compounds", "feature_applicability"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        write_table(
            [row | {"qed": None} for row in table.to_pylist()],
            table.schema,
            output_dir,
            name,
            files=1,
        )

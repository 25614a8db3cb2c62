"""Input table builders for tests. All notes, codes and identifiers are synthetic, including the malformed ones."""

import math
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from chartcoder.models.networks import MODEL_NAMES
from chartcoder.models.weights import init_random_model
from chartcoder.sources.tables import SCHEMAS

SUMMARY_CATEGORY = "Discharge summary"
WORDS = [
    "pain",
    "chest",
    "bp",
    "asa",
    "81mg",
    "caf",
    "x_y",
    "fever",
    "cough",
    "stable",
    "k",
    "z" * 200,
]
CODES = [
    "401.9",
    "00.40",
    "042.",
    "E879.1",
    "V30.00",
    "96.6",
    "428.0",
    "E879.",
    "250.00",
]
NOTE_HEADER = (
    "ROW_ID,SUBJECT_ID,HADM_ID,CHARTDATE,CHARTTIME,STORETIME,CATEGORY,DESCRIPTION,TEXT"
)
CODE_HEADER = '"ROW_ID","SUBJECT_ID","HADM_ID","SEQ_NUM","ICD9_CODE"'
NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_note_row(
    row_id, subject_id, hadm_id, text, category=SUMMARY_CATEGORY, charttime=None
) -> tuple:
    return (
        row_id,
        subject_id,
        hadm_id,
        "2130-01-01",
        charttime,
        None,
        category,
        "Report",
        text,
    )


def make_code_rows(*rows) -> list[tuple]:
    """Build ICD code rows from ``(subject_id, hadm_id, icd9_code)`` tuples."""
    return [
        (row_id, subject_id, hadm_id, 1, code)
        for row_id, (subject_id, hadm_id, code) in enumerate(rows, 1)
    ]


def make_log_row(
    run_id, epoch, value, split="valid", batch_no=0, batch_size=32, model="GRU"
) -> tuple:
    """Build a batch log row with every metric set to ``value``."""
    return (
        run_id,
        model,
        epoch,
        split,
        batch_no,
        batch_size,
        *[value] * 6,
        datetime(2024, 1, 1, tzinfo=UTC),
    )


def make_artifact_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    unknown_vector = rng.random(100)
    weight_rows = []
    for model_name in MODEL_NAMES:
        for tensor_name, values in init_random_model(
            model_name, unknown_vector, len(CODES), seed=3
        ).tensors.items():
            # Scale up the output weights so that probabilities fall on both sides of the threshold.
            scaled = (
                values * 6
                if tensor_name in ("output_weight", "attention_weight")
                else values
            )
            weight_rows.append(
                (model_name, tensor_name, list(values.shape), scaled.ravel().tolist())
            )
    return {
        "saved_vocab": [
            (word, index, rng.normal(0, 0.4, 100).tolist())
            for index, word in enumerate(WORDS, 1)
        ],
        "saved_labels": [(code, index) for index, code in enumerate(CODES)],
        "saved_weights": weight_rows,
    }


def _make_notes() -> list[tuple]:
    duplicated_note = make_note_row(
        1, 1, 100, 'Chest pain, BP 120/80.\r\nGiven "ASA" 81mg \\'
    )
    return [
        duplicated_note,
        duplicated_note,
        make_note_row(2, 1, 100, "stable", "Nursing", "2130-01-02 08:00:00"),
        make_note_row(3, 2, 200, "admitted", "Nursing", "2130-01-01 08:00:00"),
        make_note_row(4, 2, 200, "pain resolved", charttime="2130-01-05 08:00:00"),
        make_note_row(
            5, 3, 300, "Café pain pain x_y 310\N{KELVIN SIGN} İLAÇ 1_000 １２３ 🙂"
        ),
        make_note_row(6, 3, 300, "addendum"),
        make_note_row(7, 4, None, "no admission"),
        make_note_row(8, 5, 500, "123 456"),
        make_note_row(9, 6, 600, None),
        make_note_row(10, None, 700, "no patient"),
        make_note_row(11, 8, 99999, "empty time comes after null", "Nursing", ""),
        make_note_row(12, 8, 99999, "fever cough " * 700 + ("z" * 200 + " ") * 3),
        make_note_row(13, 9, 100000, "wrong case", "discharge summary"),
        make_note_row(14, 9, 100001, "trailing space", SUMMARY_CATEGORY + " "),
        make_note_row(15, 9, 100002, "", None),
        make_note_row(16, -1, -5, "  cough  "),
        make_note_row(17, 10, 5_000_000_000, '""\n\n,"fever'),
    ]


def _make_uploads() -> list[tuple]:
    first_upload_lines = [
        NOTE_HEADER,
        '3,2,200,,2130-02-01 08:00:00,,Nursing,,"now ""later"",\n\nso the summary counts \\"',
        "",
        f'0008,5,501,,,,{SUMMARY_CATEGORY},"",moved to another admission',
        f"20,11,1100,,,,{SUMMARY_CATEGORY},,first try",
        f"20,11,1100,,,,{SUMMARY_CATEGORY},,second try,surplus",
        "21,12",
        "x22,1,100,,,,,,bad row id",
        "23, 1,100,,,,,,padded patient",
        "24,1,1234567890123456789,,,,,,id too long",
        ",1,100,,,,,,no row id",
        '25,1,"100\n",,,,,,line break in an id',
        "#26,not a comment",
        "   ",
        ",,",
    ]
    same_tokens_text = "CAFÉ pain pain x_y 310\N{KELVIN SIGN} İLAÇ 1_000 99"
    return [
        (1, "notes", "\n".join(first_upload_lines)),
        (2, "notes", NOTE_HEADER.lower()),
        (
            10,
            "notes",
            f"{NOTE_HEADER}\n5,3,300,,,,{SUMMARY_CATEGORY},,{same_tokens_text}\n16,1,1,,,,,,old\n\n",
        ),
        (
            9,
            "notes",
            f"{NOTE_HEADER}\n5,3,300,,,,{SUMMARY_CATEGORY},,loses to the later file\n",
        ),
        (
            3,
            "diagnoses",
            f'{CODE_HEADER}\n100,11,1100,1,"0042"\n\n3,1,100,x, 42\n101,n/a,100,1,4019\n \n102,1\n',
        ),
        (
            4,
            "procedures",
            f'{CODE_HEADER}\n1,1,100,1,""\n1,1,100,1,0040,surplus\n2,3,,1,966',
        ),
        (5, "procedures", CODE_HEADER + "\n"),
    ]


def _make_stored_examples() -> list[tuple]:
    token_label_pairs = [
        ("[1, -1, 3]", "[2, 0, 2]"),
        ("[]", "[1]"),
        ("[ 12 ,007,-01 ]", "[ ]"),
        (str([1 + index % 12 for index in range(6000)]), "[-0]"),
        ("[8]", str(list(range(len(CODES))))),
        ("[2,9,9,10,11]", "[8,3]"),
        (str([1] * 1000 + [13]), "[0]"),
        *(
            (text, "[0]")
            for text in (
                None,
                "",
                "[1, 2",
                "[1,]",
                " [1]",
                "[1]\n",
                "[1\t]",
                "[1.0]",
                "[+1]",
                "[- 1]",
            )
        ),
        *(
            (text, "[0]")
            for text in ("[1234567890]", "[１]", "[0]", "[-2]", "[1 2]", "[null]")
        ),
        *(("[1]", text) for text in (None, "[None]", "[-1]", "[9]")),
    ]
    splits = [
        ("train", token_label_pairs),
        ("test", token_label_pairs[:8]),
        ("valid", token_label_pairs[:2]),
    ]
    rows = [(split, *pair) for split, pairs in splits for pair in pairs]
    return [(example_id, *row) for example_id, row in enumerate(rows, -3)]


def _make_logged_scores() -> list[tuple]:
    cases = [
        ([2.0, -1.0, 0.5, -3.0, 0.5, 0.5, -1.5], [2, 0]),
        ([0.0, -0.0, 0.0, -0.0], [1, 1]),
        ([-0.0, 0.0, -1e-30, 1e-30], [0]),
        ([800.0, -800.0, 3e30, -3e30], [1, 2]),
        ([1.0, 2.0], []),
        ([1.0, 2.0], [1, 0]),
        ([0.25], [7, -1]),
        ([0.5, -2.0, 0.5], [None, 2]),
        ([1.0, 0.0], None),
        *(
            (logits, [0])
            for logits in (
                None,
                [],
                [NAN, 1.0],
                [1.0, INF],
                [-INF, 1.0],
                [1.0, None],
                [None],
            )
        ),
    ]
    rows = [
        (100 * offset + index, model, split, index // 2, logits, labels)
        for offset, (model, split) in enumerate(
            [("GRU", "valid"), ("GRU", "test"), ("CNN_Attn", "valid")]
        )
        for index, (logits, labels) in enumerate(cases[offset:])
    ]
    return [
        *rows,
        *rows[:3],
        (900, "LSTM", "test", 0, [-5.0, -6.0], []),
        (901, "LSTM", "valid", 0, [NAN], [0]),
    ]


def _make_batch_log() -> list[tuple]:
    curves = {
        1: [0.6, 0.7, 0.7, 0.65, 0.9],
        2: [0.6, 0.5, 0.7, 0.6, 0.8],
        3: [0.0, 0.0, 0.5],
        4: [0.5, 0.5 + 8e-10, 0.5 + 16e-10, None, NAN],
    }
    rows = [
        make_log_row(run_id, epoch, value)
        for run_id, values in curves.items()
        for epoch, value in enumerate(values)
    ]
    losses = [
        (0.7, 32),
        (0.6, 0),
        (0.5, -4),
        (INF, 16),
        (None, 16),
        (NAN, 16),
        (0.4, 8),
        (NAN, 8),
    ]
    rows += [
        make_log_row(5, 0, value, "train", 3000 * step, batch_size)
        for step, (value, batch_size) in enumerate(losses)
    ]
    rows += [
        make_log_row(5, 3, 0.3, "train"),
        make_log_row(6, 0, NAN, "train"),
        make_log_row(1, 4, 0.7 + 5e-10, model="LSTM"),
    ]
    return rows + rows[::3]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    diagnoses = make_code_rows(
        (1, 100, "4019"),
        (1, 100, "4019"),
        (1, 100, "E8791"),
        (9, 100, "4280"),
        (2, 200, "25000"),
        *((3, 300, code) for code in ("V3000", "042", None, "")),
        (5, 500, "E879"),
        (None, 700, "111"),
        (4, None, "222"),
        *((8, 99999, code) for code in (" ", "e8791", "40.19", "8", " E879", "É1234")),
        (9, 100000, "333"),
        (-1, -5, "4019"),
        (10, 5_000_000_000, "25000"),
    )
    procedures = make_code_rows(
        (1, 100, "0040"), (3, 300, "966"), (1, 100, "4019"), (7, 7000, "1")
    )
    predictions = [
        (24, "CNN_Attn", [0, 1, 2, 3, 4]),
        (24, "GRU", [4, 3, 2, 1, 0]),
        (24, "LSTM", [None, 0, 0, 99, -1]),
        (25, "CNN_Attn", []),
        (25, "GRU", None),
        (25, "LSTM", [None]),
        (26, "GRU", [8]),
        (999, "GRU", [8, 7]),
        (999, "Other", [8]),
    ]
    return make_artifact_tables() | {
        "note_events": _make_notes(),
        "diagnoses_icd": diagnoses + diagnoses[:2],
        "procedures_icd": procedures,
        "csv_uploads": _make_uploads(),
        "stored_examples": _make_stored_examples(),
        "saved_predictions": predictions + predictions[:2],
        "logged_scores": _make_logged_scores(),
        "batch_log": _make_batch_log(),
    }

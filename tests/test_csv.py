"""Round-trip tests for parsing Python's CSV writer output from a column and from files."""

import csv
import gzip
import io
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, transform

from dialtally.sources import csv_text
from dialtally.sources.csv_files import read_headerless_csv, read_csv_with_header
from dialtally.sources.tables import read_table
from tests.building import make_df
from tests.comparing import get_executed_plan

# Synthetic cell fragments chosen to exercise CSV parsing edge cases.
CELL_FRAGMENTS = [
    "a",
    "é☎",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    "#",
    "NaN",
    "",
    "8.00",
]


def generate_random_csv(seed: int, num_records: int) -> tuple[str, list[list]]:
    """Return random CSV text with mixed line endings and empty lines, and its expected rows."""
    rng = random.Random(seed)
    text = rng.choice(["", "\ufeff", "\ufeff\r\n"])
    rows = []
    for _ in range(num_records):
        num_columns = rng.randint(2, 6)
        row = [
            "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(4)))
            for _ in range(num_columns)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        text += buffer.getvalue().removesuffix("\r\n") + rng.choice(
            ["\n", "\r\n", "\n\r\n"]
        )
        rows.append([cell or None for cell in row])
    return text.rstrip("\r\n") if seed % 2 else text, rows


def collect_decoded_records(records_df) -> list:
    return records_df.withColumn(
        "cells", transform("cells", csv_text.cell_value)
    ).collect()


def group_cells_by_file(records) -> dict:
    cells_by_file = defaultdict(list)
    for row in sorted(records, key=lambda row: row.record_no):
        cells_by_file[row.file_id].append(row.cells)
    return cells_by_file


def test_text_round_trip_in_chunks_of_three_records(spark, monkeypatch):
    monkeypatch.setattr(csv_text, "RECORDS_PER_RUN", 3)
    files = {seed: generate_random_csv(seed, 1 + seed % 9) for seed in range(300)}
    files_df = make_df(
        spark, "file_id int, csv_text string", [(n, f[0]) for n, f in files.items()]
    )
    records = collect_decoded_records(
        csv_text.explode_records(csv_text.with_header(files_df))
    )
    assert group_cells_by_file(records) == {n: rows for n, (_, rows) in files.items()}
    assert all(row.header == files[row.file_id][1][0] for row in records)
    assert all(row.cells == files[row.file_id][1][row.record_no - 1] for row in records)


def test_parsed_sample_exports_match_python_csv_reader(spark, sample_dir):
    files_df = read_table(spark, sample_dir("sf0.1"), "export_files").select(
        "file_id", "csv_text"
    )
    cells_by_file = group_cells_by_file(
        collect_decoded_records(csv_text.explode_records(files_df))
    )
    for file_id, text in files_df.collect():
        rows = csv.reader(
            io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        assert cells_by_file[file_id] == [
            [cell or None for cell in row] for row in rows if row
        ]


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ("", []),
        ("\ufeff\r\n\n", []),
        (",,\n \n", [[None, None, None], [" "]]),
        ('5" pipe,b\nc,d', [['5" pipe', "b"], ["c", "d"]]),
        ('a,"cut, off', [["a", "cut, off"]]),
        ('"' + '"",\n' * 200_000 + '",b', [['",\n' * 200_000, "b"]]),
    ],
    ids=[
        "empty",
        "only line ends",
        "blank cells",
        "stray quote",
        "open quote",
        "long cell",
    ],
)
def test_parses_csv_edge_cases(spark, text, rows):
    records_df = csv_text.explode_records(
        make_df(spark, "file_id int, csv_text string", [(1, text)])
    )
    assert [row.cells for row in collect_decoded_records(records_df)] == rows


@pytest.mark.parametrize("headed", [False, True])
def test_files_round_trip(spark, tmp_path, headed):
    expected = {}
    for seed, (name, records) in enumerate(
        [("a.csv", 3), ("b.csv", 400), ("c.csv.gz", 400)]
    ):
        text, rows = generate_random_csv(seed, records)
        content = (
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        (tmp_path / name).write_bytes(content)
        expected[f"file:{tmp_path / name}"] = rows
    df = (
        read_csv_with_header(spark, str(tmp_path), {})
        if headed
        else read_headerless_csv(spark, str(tmp_path), 6)
    )
    records = df.withColumn("cells", F.slice("cells", 1, 6)).collect()
    padded = {
        file: [(row + [None] * 6)[:6] for row in rows]
        for file, rows in expected.items()
    }
    assert group_cells_by_file(records) == {
        file: rows[headed:] for file, rows in padded.items()
    }
    assert all(row.cells == padded[row.file_id][row.record_no - 1] for row in records)
    if headed:
        assert all(row.header[:6] == padded[row.file_id][0] for row in records)


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,,,"y\nz",x\n1,,,"2,",3\n4\n')
    (tmp_path / "b.csv").write_text(f"other,x\n{'5' * 100},6\n")
    (tmp_path / "empty.csv").write_text("")
    records_df = read_csv_with_header(spark, str(tmp_path), {"x": "x", "y": "y\nz"})
    assert sorted(records_df.select("x", "y").collect()) == [
        ("1", "2,"),
        ("4", None),
        ("6", None),
    ]
    assert (
        read_csv_with_header(spark, str(tmp_path / "empty.csv"), {"x": "x"}).collect()
        == []
    )


def test_large_compressed_and_multipart_inputs_yield_same_rows(spark, tmp_path):
    notes = {0: 'wants 5" pipe', 1: '"two\r\nlines, ""quoted"""', 2: "x" * 900}
    lines = [f"{n},{notes[n % 3]}\r\n" for n in range(60_000)]
    content = "".join(["n,note\r\n", *lines]).encode()
    assert len(content) > 16 * 2**20
    (tmp_path / "large.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content, 1))
    (tmp_path / "parts").mkdir()
    for part in range(7):
        (tmp_path / "parts" / f"{part}.csv").write_bytes(
            "".join(["n,note\n", *lines[part::7]]).encode()
        )
    expected = {
        'wants 5" pipe': 20_000,
        'two\r\nlines, "quoted"': 20_000,
        notes[2]: 20_000,
    }
    for name in ("large.csv", "packed.csv.gz", "parts"):
        records_df = read_csv_with_header(
            spark, str(tmp_path / name), {"n": "n", "note": "note"}
        )
        assert "Exchange hashpartitioning" not in get_executed_plan(records_df)
        assert (
            dict(records_df.groupBy("note").agg(count_distinct("n")).collect())
            == expected
        )

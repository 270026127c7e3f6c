"""Tests for ingesting files from the drop folder. All malformed files are synthetic."""

import io
import random
import tracemalloc

import pytest

from starlift.sources import text_files
from starlift.sources.drop_folder import DropFolder
from starlift.sources.intake import SPLIT_BYTES, Intake, read_blocks
from tests.support import model
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.files import json_bytes, workbook_bytes


@pytest.fixture
def read(spark, tmp_path):
    def read_files(
        contents: dict[str, bytes], piece_bytes: int = SPLIT_BYTES
    ) -> Intake:
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        folder = DropFolder(spark, tmp_path)
        return Intake(read_blocks(folder, folder.manifest(), piece_bytes))

    return read_files


def collect_file_contents(intake):
    """Map each file path to its header and ordered records. Unreadable files have a None header."""
    files = collect_rows(intake.files())
    contents_by_path = {file["file_path"]: (file["header"], []) for file in files}
    assert len(contents_by_path) == len(files)
    for path, _, cells in collect_sorted_tuples(intake.records()):
        contents_by_path[path][1].append(cells)
    return contents_by_path


def test_pads_short_rows_and_rejects_rows_with_extra_fields(read, store):
    intake = read(
        {
            "a.csv": b"\xef\xbb\xbfa;b\r\n1;x\r\n\r\n2\r\n3;y;\r\nNA; NA\r\n",
            "b.csv": b"",
        }
    )
    assert collect_sorted_tuples(intake.records(), "row_no", "cells") == [
        (2, ["1", "x"]),
        (4, ["2", None]),
        (6, [None, " NA"]),
    ]
    with store.transaction() as txn:
        intake.report_problems(txn)
    assert collect_sorted_tuples(store.read("rejected_lines"), "row_no", "cells") == [
        (5, ["3", "y", ""])
    ]
    assert collect_sorted_tuples(store.read("unreadable_files")) == [
        ("b.csv", "ValueError: the file is empty")
    ]


def test_long_field_is_not_truncated(read):
    text = "x\n" * 200_000
    intake = read({"a.csv": f'a\n"{text}"'.encode()}, piece_bytes=50_000)
    assert collect_file_contents(intake) == {"a.csv": (["a"], [[text]])}


@pytest.mark.parametrize("piece_bytes", [SPLIT_BYTES, 16, 3])
def test_random_text_files_match_reference_at_any_split_size(read, piece_bytes):
    rng = random.Random(2)
    tokens = [
        "a",
        "é",
        "NA",
        ",",
        ",",
        ";",
        '"',
        '""',
        ',"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
    ]
    contents = {
        f"{index}.csv": "".join(rng.choices(tokens, k=rng.randrange(40))).encode(
            rng.choice(["utf-8", "utf-8", "utf-8-sig", "latin-1"])
        )
        for index in range(400)
    }
    values = [1, 2.5, None, True, "", "NA", "é\n", {"x": [1, {"y": None}]}]
    for index in range(60):
        records = [
            {key: rng.choice(values) for key in rng.sample("abAcd", rng.randrange(3))}
            for _ in range(rng.randrange(6))
        ]
        suffix = rng.choice([b"", b"", b"\r\n \n", b"\n7", b"\n{", b'\n{"a": NaN}'])
        contents[f"{index}.json"] = json_bytes(records, lines=index % 3 > 0) + suffix
    files = [model.SourceFile(name, content) for name, content in contents.items()]
    expected = {file.path: (file.header, file.records) for file in files}
    assert collect_file_contents(read(contents, piece_bytes)) == expected


def test_splits_preserve_line_numbers(read):
    intake = read({"a.csv": b'a\n"1\n2"\n\n3\n"4\n5\n6"\n7'}, piece_bytes=4)
    assert collect_sorted_tuples(intake.records(), "row_no") == [(2,), (5,), (6,), (9,)]


def test_preserves_json_number_formatting(read):
    line = '{"b": 1.50, "a": {"n": [1E3, -0], "t": "x y"}}'
    json_array = f" \n[{line}, {{}}]"
    json_lines = f"{line}\n\n{{}}"
    intake = read(
        {"array.json": json_array.encode(), "lines.JSON": json_lines.encode()}
    )
    expected = (["b", "a"], [["1.50", '{"n":[1E3,-0],"t":"x y"}'], [None, None]])
    assert collect_file_contents(intake) == {
        "array.json": expected,
        "lines.JSON": expected,
    }


def test_unpaired_surrogate_fails_only_its_file(read):
    intake = read({"half.json": b'{"a": "\\ud800"}', "fine.json": b'{"a": "b"}'})
    assert collect_file_contents(intake) == {
        "half.json": (None, []),
        "fine.json": (["a"], [["b"]]),
    }


@pytest.mark.parametrize("piece_bytes", [SPLIT_BYTES, 5000])
def test_corrupt_record_fails_entire_file_at_any_split_size(read, piece_bytes):
    valid_rows, contents = [{"a": "b"}] * 1200, {}
    for pos in (0, 600, 1200):
        records = [*valid_rows[:pos], {"a": "\ud800"}, *valid_rows[pos:]]
        contents[f"lines {pos}.json"] = json_bytes(records, lines=True)
        contents[f"array {pos}.json"] = json_bytes(records)
        contents[f"{pos}.csv"] = (
            b"a\n" + b"0123456789\n" * pos + b"\xff\n" + b"b\n" * (1200 - pos)
        )
        row = "<row><c><v>1</v></c></row>"
        contents[f"{pos}.xlsx"] = workbook_bytes(
            row * (pos + 1) + '<row><c t="s"><v>9</v></c></row>'
        )
    actual = collect_file_contents(
        read(contents | {"fine.json": json_bytes(valid_rows)}, piece_bytes)
    )
    assert actual == dict.fromkeys(contents, (None, [])) | {
        "fine.json": (["a"], [["b"]] * 1200)
    }


@pytest.mark.parametrize("name", ["a.csv", "a.xlsx"])
def test_storage_error_fails_job_instead_of_marking_file_unreadable(
    spark, tmp_path, name
):
    (tmp_path / name).write_text("a\n1\n")
    folder = DropFolder(spark, tmp_path)
    manifest_df = folder.manifest()
    (tmp_path / name).unlink()
    with pytest.raises(Exception, match="StorageError"):
        read_blocks(folder, manifest_df)


def test_large_json_array_is_streamed_with_bounded_memory():
    content = json_bytes(
        [{"a": "é" * 100, "b": [index, True]} for index in range(30_000)]
    )
    stream = io.BytesIO(content)
    split = text_files.FileSplit(0, 1, keys=["b"])
    tracemalloc.start()
    try:
        records = text_files.read_json(stream, split)[1]
        match_count = sum(
            cells == [f"[{row_no - 1},true]"] for row_no, cells in records
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert match_count == 30_000 and peak_bytes < len(content) / 3


def test_workbook_cells_beyond_the_header_are_reported(read):
    row = '<row r="2"><c><v>1</v></c><c><v>2</v></c></row>'
    with_header = workbook_bytes(f'<row r="1"><c><v>0</v></c></row>{row}')
    intake = read({"headed.xlsx": with_header, "headless.xlsx": workbook_bytes(row)})
    assert collect_file_contents(intake) == {
        "headed.xlsx": (["0"], [["1"]]),
        "headless.xlsx": ([], [[]]),
    }
    assert (
        collect_sorted_tuples(intake.rejected_lines(), "row_no", "cells")
        == [(2, ["1", "2"])] * 2
    )


def test_parses_all_workbook_cell_types(read):
    cells = {
        ' t="s"><v>1</v>': "rich text",
        ' t="inlineStr"><is><t xml:space="preserve"> a_x000D_</t></is>': " a\r",
        ' t="inlineStr"><is><t>N/A</t></is>': None,
        ' t="b"><v>0</v>': "false",
        ' t="e"><v>#DIV/0!</v>': None,
        ' t="str"><f>A1</f><v>result</v>': "result",
        ' s="1"><v>45000</v>': "2023-03-15 00:00:00",
        ' s="2"><v>45000.9999999</v>': "2023-03-16 00:00:00",
        ' s="1"><v>1</v>': "1900-01-01 00:00:00",
        ' s="1"><v>1E+30</v>': "1E+30",
        ' s="3"><v>1.50</v>': "1.50",
        ' s="4"><f>1+1</f><v>2</v>': "2",
    }
    shared = "<si><t>name</t></si><si><r><t>rich</t></r><r><t> text</t></r><rPh><t>x</t></rPh></si>"
    rows = '<row><c t="s"><v>0</v></c></row>' + "".join(
        f"<row><c{c}</c></row>" for c in cells
    )
    actual = collect_file_contents(read({"a.xlsx": workbook_bytes(rows, shared)}))
    assert actual == {"a.xlsx": (["name"], [[value] for value in cells.values()])}


def test_reads_sparse_workbook_with_1904_date_system(read):
    rows = (
        '<row r="1"><c r="B1"><v>7</v></c></row>'
        '<row r="4"><c r="B4" s="1"><v>1</v></c><c r="AA4"><v>9</v></c></row>'
        '<row r="9"><c r="A9" s="1"/></row>'
    )
    intake = read(
        {"a.xlsx": workbook_bytes(rows, settings='<workbookPr date1904="1"/>')}
    )
    assert collect_sorted_tuples(intake.headers(), "raw_name", "column_name") == [
        ("", "columna_0"),
        ("7", "7"),
    ]
    assert collect_sorted_tuples(intake.records(), "row_no", "cells") == [
        (2, [None, None]),
        (3, [None, None]),
        (4, [None, "1904-01-02 00:00:00"]),
    ]


def test_archive_never_overwrites_and_skips_modified_files(spark, tmp_path):
    (tmp_path / "procesados").mkdir()
    for name in ("a.csv", "b.csv", "procesados/a.csv"):
        (tmp_path / name).write_text(name)
    folder = DropFolder(spark, tmp_path)
    manifest_df = folder.manifest()
    (tmp_path / "b.csv").write_text("sent again meanwhile")
    assert [folder.archive(manifest_df), folder.archive(manifest_df)] == [1, 0]
    assert collect_sorted_tuples(folder.manifest(), "file_path") == [("b.csv",)]
    assert {path.read_text() for path in tmp_path.rglob("a.csv")} == {
        "a.csv",
        "procesados/a.csv",
    }


def test_fill_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../a.csv", b"a")], "file_path string, file_bytes binary"
    )
    with pytest.raises(Exception, match="outside the drop folder"):
        DropFolder(spark, tmp_path / "drop").fill(files_df)
    assert not (tmp_path / "a.csv").exists()

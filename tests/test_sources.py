import datetime as dt
from itertools import cycle
from pathlib import Path

import pytest

from orderloom.sources import csv_input
from orderloom.sources.csv_input import load_csv, scan_csv
from orderloom.sources.exports import ExportFolder
from orderloom.sources.raw import RawFolder
from orderloom.sources.tables import TABLES
from tests.support.comparing import assert_same_rows
from tests.support.marketplace import LINE_ENDINGS, make_dirty_marketplace, write_csv


def write_csv_file(folder: Path, content: str, name: str = "table.csv") -> str:
    (folder / name).write_bytes(content.encode())
    return str(folder / name)


def test_scan_handles_csv_dialect_and_infers_types(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        '\ufeffZip Code,Price,Note\r\n01037,1.5,"a, ""b""\r\nc\\"\r\nNA,2,n/a\r\n',
    )
    df = scan_csv(spark, path)
    assert df.dtypes == [
        ("zip_code", "bigint"),
        ("price", "double"),
        ("note", "string"),
    ]
    assert_same_rows(df, [(1037, 1.5, 'a, "b"\r\nc\\'), (None, 2.0, None)])


def test_load_deduplicates_on_parsed_numbers_and_untrimmed_text(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "x,t,at\n1.0,a,2023-10-02\n1.00,a,2023-10-02\n1.0,a ,2023-10-02\n"
    )
    assert_same_rows(
        load_csv(spark, path, ["at"]), [(1.0, "a", dt.datetime(2023, 10, 2))] * 2
    )


def test_schema_columns_are_resolved_by_name(spark, tmp_path):
    path = write_csv_file(tmp_path, "extra,B,a,A!\nx,3.0,first,second\nx,3.5\n")
    assert_same_rows(
        scan_csv(spark, path, {"a": "string", "b": "int"}), [("first", 3), (None, None)]
    )
    with pytest.raises(ValueError, match="lacks"):
        scan_csv(spark, path, {"c": "string"})


def test_scan_accepts_glob_pattern(spark, tmp_path):
    for index, name in enumerate(["a1.csv", "a2.csv", "b.csv"]):
        write_csv_file(tmp_path, f"x\n{index}\n", name)
    assert_same_rows(scan_csv(spark, f"{tmp_path}/a*.csv"), [(0,), (1,)])


def test_scan_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "one.csv")
    write_csv_file(tmp_path, "b,a\n2,1\n", "two.csv")
    with pytest.raises(ValueError, match="share one header"):
        scan_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


@pytest.mark.parametrize("one_task_bytes", [10, 10**9])
@pytest.mark.parametrize("endings", LINE_ENDINGS.values(), ids=LINE_ENDINGS)
def test_parsed_rows_are_independent_of_line_endings_and_file_size(
    spark, tmp_path, monkeypatch, endings, one_task_bytes
):
    monkeypatch.setattr(csv_input, "ONE_TASK_BYTES", one_task_bytes)
    lines = [
        "a,b",
        "1,x",
        "1,x",
        "2,NA",
        "",
        "  ",
        '3,"y,\nz"',
        "4",
        "5,",
        ",",
        '6,"q"',
        "7,w ",
    ]
    write_csv_file(
        tmp_path, "".join(line + ending for line, ending in zip(lines, cycle(endings)))
    )
    write_csv_file(tmp_path, "A,B\n8,last", "other.csv")
    expected = [
        (1, "x"),
        (1, "x"),
        (2, None),
        (3, "y,\nz"),
        (4, None),
        (5, None),
        (None, None),
        (6, "q"),
        (7, "w "),
    ]
    assert_same_rows(scan_csv(spark, str(tmp_path)), [*expected, (8, "last")])


@pytest.mark.parametrize("content", ["", "\r\na,b\r\n1,x\r\n"])
def test_scan_requires_header_on_first_line(spark, tmp_path, content):
    with pytest.raises(ValueError, match="first line"):
        scan_csv(spark, write_csv_file(tmp_path, content))


def test_scan_rejects_extra_fields_even_when_columns_are_pruned(spark, tmp_path):
    path = write_csv_file(tmp_path, "a,b\n1,x\n2,y,EXTRA\n3,z\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, path, {"a": "int"}).count()


def test_unclosed_quote_raises_instead_of_merging_records(spark, tmp_path):
    # This malformed input is synthetic.
    path = write_csv_file(tmp_path, 'a,b\n1,"cut off\n2,plain\n3,"whole"\n4,plain\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, path, {"a": "int"}).count()


def test_quotes_inside_unquoted_fields_are_literal(spark, tmp_path):
    path = write_csv_file(
        tmp_path, 'a,b\r\n1,5" disk\r\n2,say "hi" twice\r\n3,"""hi"""\r\n4,""""\n'
    )
    assert_same_rows(
        scan_csv(spark, path),
        [(1, '5" disk'), (2, 'say "hi" twice'), (3, '"hi"'), (4, '"')],
    )


def test_csv_and_parquet_scans_return_same_schema_and_rows(spark, tmp_path, odd_dir):
    csv_folder = RawFolder(spark, write_csv(tmp_path, make_dirty_marketplace()))
    for name in TABLES:
        expected_df = RawFolder(spark, odd_dir).scan(name)
        assert csv_folder.scan(name).dtypes == expected_df.dtypes
        assert_same_rows(csv_folder.scan(name), expected_df)


def test_errors_list_missing_and_ambiguous_inputs(spark, tmp_path):
    for name in ("old_orders.csv", "new_orders.csv", "sellers.csv", "raw_sellers.csv"):
        write_csv_file(tmp_path, "", name)
    raw_folder = RawFolder(spark, str(tmp_path))
    assert raw_folder.find("sellers") == "raw_sellers.csv"
    with pytest.raises(ValueError, match="new_orders.csv"):
        raw_folder.find("orders")
    with pytest.raises(FileNotFoundError, match="payments, reviews"):
        raw_folder.require(["sellers", "payments", "reviews"])


def test_exports_round_trip_exactly(spark, table, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NA",
        "007",
        '"',
        '""',
        'a,"b"\\',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#x",
        "é\U0001f600",
    ]
    timestamp = dt.datetime(2023, 9, 3, 0, 30)
    rows = [
        (text, 0.1 + 0.2, 2**60, timestamp, timestamp.date()) for text in texts
    ] + [(None,) * 5]
    df = table("t string, x double, n bigint, at timestamp_ntz, day date", rows)
    exports = ExportFolder(spark, str(tmp_path))
    assert_same_rows(exports.write("sample", df.coalesce(1)), rows, tolerance=0)
    assert exports.read("sample", dict(df.dtypes)).filter("t IS NULL").count() == 4
    lines = next((tmp_path / "sample").glob("*.csv")).read_text().splitlines()
    assert lines[:2] == [
        "t,x,n,at,day",
        f",0.30000000000000004,{2**60},2023-09-03 00:30:00,2023-09-03",
    ]


def test_empty_export_has_header_and_incomplete_export_is_rejected(
    spark, table, tmp_path
):
    exports = ExportFolder(spark, str(tmp_path))
    assert exports.write("none", table("a int, b int", [])).isEmpty()
    assert [path.read_text() for path in (tmp_path / "none").glob("*.csv")] == ["a,b\n"]
    (tmp_path / "none" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        exports.read("none", {"a": "int", "b": "int"})


def test_output_folder_must_not_overlap_raw_folder(spark, tmp_path):
    for output_dir in (tmp_path, tmp_path / "raw", tmp_path / "raw" / "out"):
        with pytest.raises(ValueError, match="overlaps"):
            ExportFolder.for_run(spark, str(tmp_path / "raw"), str(output_dir))
    assert ExportFolder.for_run(
        spark, str(tmp_path / "raw"), str(tmp_path / "raw2")
    ).path.endswith("raw2")

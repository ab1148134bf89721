"""Tests for CSV delivery ingestion, using Python's csv module as the reference."""

import csv
import datetime as dt
import io
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.functions.text import MISSING_MARKERS, normalize_name
from orderloom.plans.deliveries import csv_file_schemas, csv_load_clean, csv_scan_raw
from orderloom.sources.deliveries import (
    get_accepted_records,
    parse_records,
    read_deliveries,
)
from orderloom.sources.exports import ExportFolder
from orderloom.sources.tables import ORDER_ITEMS, REVIEWS
from tests.support.comparing import assert_same_rows

# Synthetic files covering malformed input and CSV edge cases.
EDGE_CASE_FILES = [
    (
        "quoted",
        "reviews",
        '\ufeff"Review ID",review_comment_message\r\nr1,"a, ""b""\r\n\r\nc\\"\r\n\r\n"NA",""',
    ),
    (
        "ragged",
        "reviews",
        "order_id,review_score,Order.Id,extra\no1,5,x,y\no2\no3,4.0,,\no4,1,x,y,z\n \n,\n",
    ),
    ("inches", "reviews", 'review_comment_title,review_id\n5" disk,r1\n7" disk,r2\n'),
    (
        "long",
        "reviews",
        'review_comment_message,review_id\n"' + 'word, ""w""\n' * 10_000 + '",r1\n',
    ),
    ("many", "reviews", "review_id\n" + "".join(f"r{i}\n" for i in range(2001))),
    ("header", "reviews", "\n\nreview_id,,NA"),
    ("nothing", "reviews", ""),
    (
        "first",
        "order_items",
        "order_id,price,order_item_id\no1,16.51,1\no1 ,16.51,1\no2,$ 4, 2 \no3,1e1,x\n",
    ),
    (
        "again",
        "order_items",
        'PRICE,Order Item Id,order id\n16.510,+1,o1\n"19,90",2,o2\n1,2,3,4\n',
    ),
    (
        "dated",
        "order_items",
        "shipping_limit_date\n 2023-10-02T01:02:03\n2023-10-02\n2023-02-30\n",
    ),
]

INTEGER_PATTERN = re.compile(r" *[+-]?[0-9]+ *")
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


@pytest.fixture(params=["sample", "odd"])
def delivery_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    folder = tmp_path_factory.mktemp("deliveries")
    files_table = pa.table(
        list(zip(*EDGE_CASE_FILES)), names=["file_name", "table_name", "content"]
    )
    pq.write_table(files_table, folder / "raw_csv_files.parquet")
    return str(folder)


def parse_csv_files(folder: str, table_name: str | None = None):
    for file in pq.read_table(f"{folder}/raw_csv_files.parquet").to_pylist():
        records = [
            row
            for row in csv.reader(
                io.StringIO(file["content"].lstrip("\ufeff"), newline=None)
            )
            if row
        ]
        if records and table_name in (None, file["table_name"]):
            yield file["file_name"], records[0], records[1:]


def get_field(record: list[str], index: int) -> str | None:
    return (
        record[index]
        if index < len(record) and record[index] not in MISSING_MARKERS
        else None
    )


def reference_parse_records(folder: str, table) -> tuple[list[list], list[str]]:
    accepted_rows, rejected_file_names = [], []
    for file_name, header, records in parse_csv_files(folder, table.name):
        column_names = list(map(normalize_name, header))
        column_indices = [
            column_names.index(column) if column in column_names else len(column_names)
            for column in table.columns
        ]
        accepted_rows += [
            [file_name, *[get_field(row, i) for i in column_indices]]
            for row in records
            if len(row) <= len(header)
        ]
        rejected_file_names += [file_name for row in records if len(row) > len(header)]
    return accepted_rows, rejected_file_names


def parse_number(text: str | None, pattern: re.Pattern, convert):
    return convert(text) if text and pattern.fullmatch(text) else None


def parse_timestamp(text: str | None) -> dt.datetime | None:
    try:
        return dt.datetime.fromisoformat((text or "").strip())
    except ValueError:
        return None


def read_rejected_file_names(spark, output_dir, table):
    schema = {"file_name": "string", "rejected_record": "string"}
    return (
        ExportFolder(spark, str(output_dir))
        .read(f"rejected/{table.name}", schema)
        .select("file_name")
    )


def test_raw_review_scan_matches_reference_parser(spark, delivery_dir, tmp_path):
    rows, rejected_file_names = reference_parse_records(delivery_dir, REVIEWS)
    expected = [
        (*row[:3], parse_number(row[3], INTEGER_PATTERN, int), *row[4:]) for row in rows
    ]
    assert_same_rows(csv_scan_raw(spark, delivery_dir, str(tmp_path)), expected)
    assert_same_rows(
        read_rejected_file_names(spark, tmp_path, REVIEWS), zip(rejected_file_names)
    )


def test_order_items_are_cleaned_and_deduplicated_across_files(
    spark, delivery_dir, tmp_path
):
    rows, rejected_file_names = reference_parse_records(delivery_dir, ORDER_ITEMS)
    distinct_rows = {
        (
            order_id,
            parse_number(item_id, INTEGER_PATTERN, int),
            product_id,
            seller_id,
            shipping_limit,
            *[parse_number(x, NUMBER_PATTERN, float) for x in amounts],
        )
        for _, order_id, item_id, product_id, seller_id, shipping_limit, *amounts in rows
    }
    stripped_rows = [
        [value.strip() if isinstance(value, str) else value for value in row]
        for row in distinct_rows
    ]
    expected = [(*row[:4], parse_timestamp(row[4]), *row[5:]) for row in stripped_rows]
    assert_same_rows(csv_load_clean(spark, delivery_dir, str(tmp_path)), expected)
    assert_same_rows(
        read_rejected_file_names(spark, tmp_path, ORDER_ITEMS), zip(rejected_file_names)
    )


def test_file_schemas_report_name_collisions_and_inferred_types(spark, delivery_dir):
    def infer_type(values: list[str]) -> str:
        if all(map(INTEGER_PATTERN.fullmatch, values)):
            return "integer" if values else "empty"
        return "float" if all(map(NUMBER_PATTERN.fullmatch, values)) else "text"

    expected = []
    for file_name, header, records in parse_csv_files(delivery_dir):
        column_names = list(map(normalize_name, header))
        for index, name in enumerate(column_names):
            values = [
                get_field(row, index)
                for row in records
                if len(row) <= len(header) and get_field(row, index)
            ]
            expected.append(
                (
                    file_name,
                    index + 1,
                    header[index],
                    name,
                    column_names.count(name) > 1,
                    infer_type(values),
                )
            )
    assert_same_rows(csv_file_schemas(spark, delivery_dir), expected)


def test_aligns_columns_by_name_across_files_with_different_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("B,A\n4,3\n")
    accepted_df = get_accepted_records(
        parse_records(read_deliveries(spark, str(tmp_path)), ["a", "b"])
    )
    assert_same_rows(accepted_df, [("one.csv", "1", "2"), ("two.csv", "3", "4")])

"""Batch and streaming readers for raw CSV exports, using Spark's CSV source with one dialect for any input size.

Records may end in any mix of LF and CRLF. Quoted fields can contain line breaks, so files are not splittable and each
is read by one task: supply large tables as multiple files. Blank lines are skipped and short records are padded with
nulls. A record with more fields than its header fails the read, because the extra fields would be lost. So does a
quoted field that continues after an unescaped quote: its closing quote is missing, so it has consumed all records up
to the next quoted field.
"""

import csv
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderloom.functions.numeric import parse_integer, infer_value_kind
from orderloom.functions.text import normalize_name, quoted, strip
from orderloom.operators.cleaning import (
    clean_table,
    normalize_columns,
    normalize_missing_values,
)
from orderloom.sources.tables import to_ddl_schema

# RFC 4180: a header row, quotes escaped by doubling, literal backslashes. Without an explicit line separator, Spark
# uses the first one it detects and merges records that have a different line ending.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

ONE_TASK_BYTES = 128 * 2**20

_SPARK_TYPE_BY_KIND = {
    "empty": "string",
    "integer": "bigint",
    "float": "double",
    "text": "string",
}


def scan_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV table, casting columns and converting missing-value markers to null, with no other cleaning.

    A table is one file, or several whose headers normalize to the same names; for files whose headers differ, see
    :mod:`orderloom.sources.deliveries`. ``columns`` declares names and types, see :func:`bind_columns`. If omitted,
    all columns are kept and an extra pass infers integer and floating-point types.
    """
    header = _read_common_header(spark, path)
    raw_df = (
        spark.read.schema(_positional_schema(len(header)))
        .options(**CSV_READ_OPTIONS)
        .csv(path, maxColumns=len(header))
    )
    if not raw_df.filter(F.col("_metadata.file_size") > ONE_TASK_BYTES).isEmpty():
        # Rebalance so that the task parsing a large file doesn't also cast and deduplicate all of its rows.
        raw_df = raw_df.hint("rebalance")
    text = _normalize_line_endings(raw_df, raw_df.columns).toDF(*header)
    return bind_columns(text, columns or infer_column_types(text))


def stream_csv(
    reader: DataStreamReader,
    path: str,
    columns: Mapping[str, str],
    extra_columns: int = 16,
) -> DataFrame:
    """Stream CSV files like :func:`scan_csv`, resolving columns against each file's own header.

    A header may have up to ``extra_columns`` additional columns. Spark fixes a stream's schema before any header is
    known, so the header is read as the file's first record and ``mapInArrow`` uses it to select columns per batch.
    """
    max_columns = len(columns) + extra_columns
    names = list(columns)
    raw_df = (
        reader.schema(_positional_schema(max_columns))
        .options(**CSV_READ_OPTIONS)
        .csv(path, header=False, maxColumns=max_columns)
    )

    def select_by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file, header = None, []
        for batch in batches:
            for start, stop in pairwise(
                [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
            ):
                records = batch[start:stop]
                if records["file"][0].as_py() != current_file:
                    *header, current_file = (
                        column[0].as_py() for column in records.columns
                    )
                    header = header[
                        : max(
                            (
                                position + 1
                                for position, name in enumerate(header)
                                if name
                            ),
                            default=0,
                        )
                    ]
                    records = records[1:]
                if any(
                    column.null_count < len(records)
                    for column in records.columns[len(header) : max_columns]
                ):
                    raise ValueError(
                        f"A record of {current_file} has more fields than its header"
                    )
                yield records.select(
                    _find_column_positions(header, names)
                ).rename_columns(names)

    with_file_path = _normalize_line_endings(
        raw_df.withColumn("file", F.col("_metadata.file_path")), raw_df.columns
    )
    return bind_columns(
        with_file_path.mapInArrow(
            select_by_header, to_ddl_schema(dict.fromkeys(names, "string"))
        ),
        columns,
    )


def load_csv(spark: SparkSession, path: str, times: Sequence[str] = ()) -> DataFrame:
    """Read and clean a CSV table: snake-case column names, deduplicate, trim strings and parse ``times`` columns."""
    return clean_table(scan_csv(spark, path), times)


def infer_column_types(text: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each column of an all-string DataFrame, keyed by normalized column name."""
    normalized_df = normalize_missing_values(normalize_columns(text))
    kinds = normalized_df.agg(
        *[infer_value_kind(normalized_df[name]) for name in normalized_df.columns]
    ).first()
    return {
        name: _SPARK_TYPE_BY_KIND[kind]
        for name, kind in zip(normalized_df.columns, kinds, strict=True)
    }


def bind_columns(text: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the declared columns from an all-string DataFrame by normalized header name and cast them.

    Duplicate names resolve to the first match and extra columns are ignored. Values that cannot be cast become
    null, but a missing column raises an error.
    """
    positional_df = text.toDF(
        *[f"field_{position}" for position in range(len(text.columns))]
    )
    column_mapping = zip(
        _find_column_positions(text.columns, list(columns)), columns, strict=True
    )
    selected_df = positional_df.selectExpr(
        *[f"field_{position} AS {quoted(name)}" for position, name in column_mapping]
    )
    casts = {
        name: _cast_column(name, data_type)
        for name, data_type in columns.items()
        if data_type != "string"
    }
    return normalize_missing_values(selected_df.withColumns(casts))


def _positional_schema(num_columns: int) -> str:
    return ", ".join(f"field_{position} string" for position in range(num_columns))


def _find_column_positions(
    header: Sequence[str | None], names: Sequence[str]
) -> list[int]:
    normalized_header = [normalize_name(name or "") for name in header]
    missing_columns = [name for name in names if name not in normalized_header]
    if missing_columns:
        raise ValueError(f"The header {header} lacks the columns {missing_columns}")
    return [normalized_header.index(name) for name in names]


def _read_common_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the normalized header that all files must share. Spark's own check treats CRLF and LF as different."""

    def parse_header(lines: Iterator[tuple[int, str]]) -> Iterator[tuple[str, ...]]:
        records = csv.reader(line + "\n" for _, line in lines)
        return (tuple(map(normalize_name, record)) for record in islice(records, 1))

    # Use an RDD because the DataFrame API cannot run one task per file that stops after the first record.
    settings = {
        "inputdir": path.replace("\\", "\\\\").replace(",", "\\,"),
        "split.minsize": str(2**62),
    }
    lines = spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={
            f"mapreduce.input.fileinputformat.{name}": value
            for name, value in settings.items()
        },
    )
    headers = lines.mapPartitions(parse_header).aggregate(
        set(), lambda acc, names: acc | {names}, set.union
    )
    if len(headers) != 1 or () in headers:
        raise ValueError(
            f"The files of {path} must share one header in their first line, but have {sorted(headers)}"
        )
    return headers.pop()


def _normalize_line_endings(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop blank lines and strip the trailing CR that CRLF endings leave on a record's last value."""

    def is_last_field(position: int) -> str:
        return f"coalesce({', '.join([*fields[position + 1 :], 'NULL'])}) IS NULL"

    def strip_trailing_cr(position: int, name: str) -> Column:
        stripped_expr = f"nullif(left({name}, length({name}) - 1), '')"
        return F.expr(
            f"IF(endswith({name}, '\\r') AND {is_last_field(position)}, {stripped_expr}, {name})"
        )

    non_blank_df = records.filter(
        f"NOT ({is_last_field(0)} AND btrim({fields[0]}, ' \\t\\r') <=> '')"
    )
    return non_blank_df.withColumns(
        {
            name: strip_trailing_cr(position, name)
            for position, name in enumerate(fields)
        }
    )


def _cast_column(name: str, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        # Tools that store nullable integer columns as floats export values such as "3.0".
        return parse_integer(F.regexp_replace(strip(name), r"\.0*$", ""), data_type)
    return strip(name).try_cast(data_type)

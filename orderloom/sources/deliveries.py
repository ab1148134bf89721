"""Parse delivered CSV files whose headers differ in spelling, column order and completeness.

Spark's CSV source applies one header to all files. These functions take a DataFrame with one row per file,
``file_name`` and ``content``, and parse each file's records using its own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import infer_value_kind
from orderloom.functions.text import normalized_name, null_if_marker

_BYTE_ORDER_MARK = "\ufeff"
_RECORDS_PER_CHUNK = 1000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder into a DataFrame with one row per file."""
    files_df = spark.read.text(str(path), wholetext=True)
    return files_df.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )


def parse_records(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse files into one row per record: ``file_name``, the requested columns as strings, and ``rejected_record``.

    Columns are matched by normalised name, using the first of any duplicates. Missing columns, the trailing fields
    of a short record and missing-value markers become null. A record with more fields than its header cannot be
    mapped safely: ``rejected_record`` then holds its raw text, and is null otherwise.
    """
    normalized_names = F.transform("header", normalized_name)
    chunks = (
        _split_into_chunks(deliveries)
        .withColumn("names", normalized_names)
        .select(
            "file_name",
            "records",
            F.size("names").alias("width"),
            F.array(
                *[F.array_position("names", name).cast("int") - 1 for name in columns]
            ).alias("places"),
        )
    )
    records = chunks.withColumn("record", F.explode("records")).withColumn(
        "fields", _split_fields(F.col("record"))
    )
    parsed = records.select(
        "file_name",
        *[
            F.get("fields", F.col("places")[index]).alias(name)
            for index, name in enumerate(columns)
        ],
        F.when(F.size("fields") > F.col("width"), F.col("record")).alias(
            "rejected_record"
        ),
    )
    return parsed.withColumns({name: null_if_marker(name) for name in columns})


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that have no more fields than their header."""
    return records.filter(F.col("rejected_record").isNull()).drop("rejected_record")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the ``file_name`` and raw text of records that have more fields than their header."""
    return records.filter(F.col("rejected_record").isNotNull()).select(
        "file_name", "rejected_record"
    )


def describe_headers(deliveries: DataFrame) -> DataFrame:
    """Return one row per file and header field: position, raw and normalised name, collision flag and inferred type."""
    records = _split_into_chunks(deliveries).select(
        "file_name", "header", F.explode_outer("records").alias("record")
    )
    valid_fields = F.when(F.size("fields") <= F.size("header"), F.col("fields"))
    # With a non-outer explode, Spark would push a non-empty header filter down to the scan and split each file again.
    cells = (
        records.withColumn("fields", _split_fields(F.col("record")))
        .select(
            "file_name",
            valid_fields.alias("fields"),
            F.posexplode_outer("header").alias("index", "raw_name"),
        )
        .dropna(subset="index")
        .withColumn("value", F.get("fields", "index"))
    )
    headers = cells.groupBy("file_name", "index", "raw_name").agg(
        infer_value_kind(null_if_marker("value")).alias("inferred_type")
    )
    name_count = F.count("*").over(Window.partitionBy("file_name", "column_name"))
    return headers.withColumn("column_name", normalized_name(F.col("raw_name"))).select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "raw_name",
        "column_name",
        (name_count > 1).alias("collides"),
        "inferred_type",
    )


def _split_into_chunks(deliveries: DataFrame) -> DataFrame:
    """Split files into chunks of ``records`` with their ``header``, rebalanced to spread large files across tasks."""
    text = F.replace(
        F.ltrim("content", F.lit(_BYTE_ORDER_MARK)), F.lit("\r\n"), F.lit("\n")
    )
    file_lines = deliveries.select(
        "file_name", F.regexp_extract_all(text, F.lit(_RECORD), 0).alias("lines")
    )
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(_RECORDS_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, _RECORDS_PER_CHUNK)
    )
    chunked = file_lines.select(
        "file_name",
        _split_fields(F.get("lines", 0)).alias("header"),
        chunks.alias("runs"),
    )
    return chunked.select(
        "file_name", "header", F.explode_outer("runs").alias("records")
    ).hint("rebalance")


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )

"""Parse CSV files stored as text in a `content` column, resolving fields by header name.

Spark's CSV source binds fields by position, so it silently swaps columns when a file orders
them differently. Here each file is parsed against its own header. Parsing uses only built-in
expressions, needs no shuffle, and works on both streaming and batch DataFrames.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    size,
    when,
)

from beatbook.functions.text import string_array_literal

# An escaped (doubled) quote matches as two adjacent quoted segments. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
# In a partially read file, a line is complete only if it has no unclosed quote.
_COMPLETE_FIELD = rb'(?:"[^"]*+")*+(?!")[^,\r\n]*+'
_COMPLETE_LINE = rb"%b(?:,%b)*+[\r\n]++" % (_COMPLETE_FIELD, _COMPLETE_FIELD)


def split_into_parts(file: BinaryIO, part_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Split a file at record boundaries into parts of about `part_bytes`, each starting with the header.

    One task must read the file sequentially, but the parts can then be parsed in parallel. Yields
    (record offset, part) pairs. Every part has at least one record unless the file has none.
    """
    header = b""
    record_offset = 0
    buffer = file.read(part_bytes)
    while chunk := file.read(part_bytes):
        split_pos = re.match(rb"(?:%b)*+" % _COMPLETE_LINE, buffer).end()
        part, buffer = header + buffer[:split_pos], buffer[split_pos:] + chunk
        if line_count := sum(1 for _ in re.finditer(_RECORD.encode(), part)):
            header = header or re.match(rb"[\r\n]*+" + _COMPLETE_LINE, part)[0]
        if line_count > 1:
            yield record_offset, part
            record_offset += line_count - 1
    if buffer.strip(b"\r\n") or not record_offset:
        yield record_offset, header + buffer


def first_record_offset(files: DataFrame) -> Column:
    """Return the record offset of a row's `content` in its file, or 0 for whole-file tables without `first_record`."""
    return (
        col("first_record") if "first_record" in files.columns else lit(0).cast("long")
    )


def to_csv_record(columns: Iterable[str]) -> Column:
    """Encode the columns as one CSV record. Non-empty values round-trip unchanged through `read_fields`."""

    def encode_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return (
            when(text.isNull(), "")
            .when(text.rlike(r'[",\r\n]'), quoted)
            .otherwise(text)
        )

    return concat_ws(",", *(encode_field(col(name).cast("string")) for name in columns))


def split_records(files: DataFrame) -> DataFrame:
    """Replace `content` with `header` (the names in the first record) and `records` (the remaining records as text).

    Blank lines are skipped, and a line break inside quotes does not end a record.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    lines_df = files.selectExpr(
        *passthrough_cols, f"regexp_extract_all(content, r'{_RECORD}', 0) AS lines"
    )
    return lines_df.selectExpr(
        *passthrough_cols,
        f"{_split_fields_sql('get(lines, 0)')} AS header",
        "slice(lines, 2, size(lines)) AS records",
    )


def has_headers(headers: Mapping[str, str]) -> Column:
    """Check whether a split file's `header` contains every name in the mapping's values."""
    return size(array_except(string_array_literal(headers.values()), "header")) == 0


def read_fields(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse split files into one row per record, with a string column per entry in `headers` (column to header name).

    Other input columns are passed through. `record` is the raw record text and `record_index` is its zero-based
    position in the whole file, regardless of how the file was split.
    Empty and missing fields become null and extra fields are ignored; spaces and the literal `NULL` are
    preserved. A file with no records produces one row with a null `record`.
    """
    passthrough_cols = [
        name for name in files.columns if name not in ("header", "records")
    ]
    # Search in reverse so duplicate names resolve to the last one. A missing name gives size(header), which becomes null.
    field_index_sql = "nullif(size(header) - int(array_position(reverse(header), name)), size(header))"
    field_exprs = [
        f"nullif(get(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(headers)
    ]
    return (
        files.withColumn("wanted", string_array_literal(headers.values()))
        .selectExpr(
            *passthrough_cols,
            "records",
            f"transform(wanted, name -> {field_index_sql}) AS places",
        )
        .selectExpr("*", "posexplode_outer(records) AS (record_index, record)")
        .withColumns(
            {
                "record_index": col("record_index") + first_record_offset(files),
                "fields": expr(_split_fields_sql("record")),
            }
        )
        .selectExpr(*passthrough_cols, "record_index", "record", *field_exprs)
        .drop("first_record")
    )


def filter_without_pushdown(records_df: DataFrame, condition: str) -> DataFrame:
    """Filter on newly parsed fields while preventing predicate pushdown.

    Spark would push a plain filter below the parsing step and re-split the record for every field it references.
    """
    return records_df.withColumn(
        "kept", expr(f"explode(if({condition}, array(true), array()))")
    ).drop("kept")


def _split_fields_sql(record_sql: str) -> str:
    """Build SQL that splits a record into an array of values. Most records have no quotes and use a plain comma split."""
    raw_fields_sql = f"regexp_extract_all({record_sql} || ',', r'({_FIELD}),', 1)"
    unquote_sql = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({record_sql}, '"'), transform({raw_fields_sql}, field -> {unquote_sql}), split({record_sql}, ','))"""

"""Pre-load data quality checks on release files, so that senders can be told what to correct."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from beatbook.operators.bounded import broadcast_if_small
from beatbook.plans.facts import SEARCH_PARSERS, find_unparseable_search_values
from beatbook.schemas import DATASETS, SEARCHES, Dataset
from beatbook.sources.csv_text import filter_without_pushdown
from beatbook.sources.releases import (
    MONTH_FOLDER,
    validate_records,
    validate_months,
    scan_fields,
    with_window,
)


def find_invalid_records(files: DataFrame) -> DataFrame:
    """Return the records that would cause their month's load to fail."""
    return filter_without_pushdown(validate_records(files), "error IS NOT NULL")


def count_unparseable_search_fields(files: DataFrame) -> DataFrame:
    """Count, per folder, the search dates and flags that would load as strings but fail to parse in the fact build."""
    unparseable_values = find_unparseable_search_values(
        scan_fields(files, SEARCHES, list(SEARCH_PARSERS)), *MONTH_FOLDER
    )
    return (
        unparseable_values.replace(
            {name: SEARCHES.headers[name] for name in SEARCH_PARSERS},
            subset="column_name",
        )
        .groupBy(*MONTH_FOLDER, col("column_name").alias("header"), "value")
        .agg(expr("count(*) AS records"))
    )


def summarize_landed_files(files: DataFrame) -> DataFrame:
    """Count `files`, `records` and `faulty_records` per release, month folder and dataset. Multipart files count once."""
    count_exprs = (
        "count_if(coalesce(record_index, 0) = 0) files",
        "count(record) records",
        "count(error) faulty_records",
    )
    return (
        validate_records(files)
        .filter("dataset IS NOT NULL")
        .groupBy(*MONTH_FOLDER, "dataset")
        .agg(*map(expr, count_exprs))
    )


def find_row_count_drops(
    files: DataFrame, raw_tables: Mapping[str, DataFrame], polls: DataFrame
) -> DataFrame:
    """Find where `released_rows` is less than `stored_rows`, per release, month, raw table and force.

    A folder overwrites its whole month, so a file omitted by the publisher would silently delete a force's rows.
    `would_erase` is true only if the folder is valid (`sound`) and `in_window` as of the release's first poll.
    Searches have no force column and are compared per month.
    """
    validated_months = with_window(validate_months(files), polls).selectExpr(
        *MONTH_FOLDER, "in_window", "error IS NULL AS sound"
    )
    folders = broadcast_if_small(validated_months)

    def union_row_counts(dataset: Dataset) -> DataFrame:
        force_cols = ["falls_within"] if "falls_within" in dataset.headers else []
        stored_counts = (
            raw_tables[dataset.table]
            .groupBy("source_month", *force_cols)
            .agg(count("*").alias("stored_rows"))
        )
        released_rows = scan_fields(files, dataset, force_cols).withColumn(
            "released_rows", lit(1)
        )
        stored_counts_by_release = stored_counts.join(
            folders.select(*MONTH_FOLDER), "source_month"
        )
        combined_counts = stored_counts_by_release.unionByName(
            released_rows, allowMissingColumns=True
        )
        return combined_counts.withColumn("table_name", lit(dataset.table))

    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            map(union_row_counts, DATASETS),
        )
        .fillna(0)
        .groupBy(*MONTH_FOLDER, "table_name", "falls_within")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("released_rows").alias("released_rows"),
        )
        .filter("released_rows < stored_rows")
        .withColumn("lost_share", expr("1 - released_rows / stored_rows"))
        .join(folders, list(MONTH_FOLDER))
        .withColumn("would_erase", expr("in_window AND sound"))
    )


def count_blank_fields(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Count total `fields`, empty fields (`nulls`) and null-like strings (`lookalikes`) per release and column.

    Empty fields load as null. Null-like strings (only spaces, or the text `NULL`) do not, so every
    downstream check treats them as real values.
    """
    return (
        scan_fields(files, dataset, list(dataset.headers))
        .unpivot("release_date", list(dataset.headers), "column_name", "value")
        .groupBy("release_date", "column_name")
        .agg(
            expr("count(*) AS fields"),
            expr("count_if(value IS NULL) AS nulls"),
            expr("count_if(trim(value) IN ('', 'NULL')) AS lookalikes"),
        )
    )

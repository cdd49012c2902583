"""Staging views and fact tables. They cast raw columns to their types and never filter or merge rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from beatbook.functions.dates import parse_instant, parse_month, utc_date, utc_time
from beatbook.functions.text import parse_flag
from beatbook.schemas import SEARCH_FLAGS

SEARCH_FACT_COLUMNS = (
    "id",
    "month",
    "search_date",
    "search_time",
    "type",
    "part_of_policing_operation",
    "longitude",
    "latitude",
    "gender",
    "age_range",
    "self_defined_ethnicity",
    "officer_defined_ethnicity",
    "legislation",
    "object_of_search",
    "outcome",
    "outcome_linked_to_object_of_search",
    "removal_of_more_than_outer_clothing",
)

# Parsers for the search columns that are loaded as strings and not parsed until staging.
SEARCH_PARSERS = {"date": parse_instant, **dict.fromkeys(SEARCH_FLAGS, parse_flag)}
UNPARSEABLE_COLUMN = "unreadable"


def filter_from_year(raw_df: DataFrame, year: int) -> DataFrame:
    """Keep raw rows from January of `year` onwards. Parquet pushdown needs the month string, not the parsed month."""
    return raw_df.filter(col("month") >= f"{year:04d}-01")


def stg_crimes(raw_crimes: DataFrame) -> DataFrame:
    """Stage crimes by parsing the month and dropping ingestion metadata."""
    return _with_typed_month(raw_crimes).drop("ingested_at", "source_month")


def stg_outcomes(raw_outcomes: DataFrame) -> DataFrame:
    """Stage outcome updates by parsing the month. `ingested_at` is kept because updates arrive out of order."""
    return _with_typed_month(raw_outcomes).drop("source_month")


def stg_stop_and_search(raw_searches: DataFrame) -> DataFrame:
    """Stage searches by parsing the month, the UTC date and time, and the boolean flags.

    `month` comes from the publisher and may differ from the month of `search_date`. Unparseable values
    become null; use `find_unparseable_search_values` to list them.
    """
    return typed_searches(raw_searches).drop(UNPARSEABLE_COLUMN)


def typed_searches(raw_searches: DataFrame) -> DataFrame:
    """Return the `stg_stop_and_search` columns plus `unreadable`, a struct of the raw values that failed to parse."""
    parsed_cols = {
        f"parsed_{name}": parse(col(name)) for name, parse in SEARCH_PARSERS.items()
    }
    timestamp = col("parsed_date")
    output_cols = {
        "search_date": utc_date(timestamp),
        "search_time": utc_time(timestamp),
    }
    output_cols.update({flag: col(f"parsed_{flag}") for flag in SEARCH_FLAGS})
    output_cols[UNPARSEABLE_COLUMN] = struct(
        *(_value_if_unparseable(name, col(f"parsed_{name}")) for name in SEARCH_PARSERS)
    )
    searches = (
        _with_typed_month(raw_searches)
        .withColumns(parsed_cols)
        .withColumns(output_cols)
    )
    return searches.selectExpr(*SEARCH_FACT_COLUMNS, UNPARSEABLE_COLUMN)


def fct_crimes(raw_crimes: DataFrame) -> DataFrame:
    """Return one row per reported crime, even if it has no ID or LSOA code, without the free-text `context`."""
    return stg_crimes(raw_crimes).drop("context")


def fct_outcomes(raw_outcomes: DataFrame) -> DataFrame:
    """Return one row per outcome update, including updates with no matching crime."""
    return stg_outcomes(raw_outcomes)


def fct_stop_and_search(raw_searches: DataFrame) -> DataFrame:
    """Return one row per search."""
    return stg_stop_and_search(raw_searches)


def find_unparseable_search_values(searches: DataFrame, *keys: str) -> DataFrame:
    """Return the `keys`, `column_name` and raw `value` of each date or flag that staging cannot parse."""
    unparseable_cols = (
        _value_if_unparseable(name, parse(col(name)))
        for name, parse in SEARCH_PARSERS.items()
    )
    return extract_unparseable_values(
        searches.withColumn(UNPARSEABLE_COLUMN, struct(*unparseable_cols)), *keys
    )


def extract_unparseable_values(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot an existing `unreadable` column into the `find_unparseable_search_values` format without reparsing."""
    flattened = parsed_df.select(*keys, f"{UNPARSEABLE_COLUMN}.*")
    return flattened.unpivot(list(keys), None, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def _value_if_unparseable(name: str, parsed: Column) -> Column:
    return when(parsed.isNull(), col(name)).alias(name)


def _with_typed_month(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("month", parse_month(col("month")))

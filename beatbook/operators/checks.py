"""Declarative data quality checks. Each check reports its violations; a table passes when there are none."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the duplicated combinations of `columns`, with `n_records`. Nulls are treated as equal."""
    return (
        df.groupBy(*columns)
        .agg(expr("count(*) AS n_records"), *extra_aggs)
        .filter("n_records > 1")
    )


def find_duplicate_values(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return the duplicated non-null values of `column`, with `n_records` and any extra aggregates."""
    return find_duplicate_keys(df.filter(isnotnull(column)), [column], *extra_aggs)


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the null column's name in `column_name`."""
    null_names_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in columns
    )
    rows_with_nulls = df.filter(" OR ".join(f"{name} IS NULL" for name in columns))
    return rows_with_nulls.selectExpr(
        "*", f"explode(array({null_names_sql})) AS column_name"
    ).filter("column_name IS NOT NULL")


def find_unaccepted_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Return the non-null values with no exact match in `accepted`, with `n_records`."""
    return (
        df.filter(~col(column).isin(*accepted))
        .groupBy(column)
        .agg(expr("count(*) AS n_records"))
    )


@dataclass(frozen=True)
class Check:
    """A named table check. Violations are the duplicates from `repeats` if set, else counted by the SQL in `tally`."""

    name: str
    column: str
    tally: str = "0L"
    repeats: Callable[[DataFrame], DataFrame] | None = None


def unique(column: str) -> Check:
    return Check("unique", column, repeats=lambda df: find_duplicate_values(df, column))


def unique_combination(*columns: str) -> Check:
    return Check(
        "unique_combination",
        "grain",
        repeats=lambda df: find_duplicate_keys(df, columns),
    )


def not_null(column: str) -> Check:
    return Check("not_null", column, f"count_if({column} IS NULL)")


def accepted_values(column: str, accepted: Sequence) -> Check:
    is_unaccepted = f"{column} NOT IN ({', '.join(map(repr, accepted))})"
    return Check(
        "accepted_values",
        column,
        f"count(DISTINCT if({is_unaccepted}, {column}, NULL))",
    )


def count_failures(df: DataFrame, checks: Sequence[Check]) -> list[int]:
    """Count each check's violations, in order, in one query: one pass for all aggregates plus one per uniqueness check."""
    if not checks:
        return []
    count_exprs = [
        (
            check.repeats(df).agg(count("*")).scalar()
            if check.repeats
            else expr(check.tally)
        )
        for check in checks
    ]
    return list(df.agg(count("*"), *count_exprs).first()[1:])

"""Row counts and keys of the raw tables, read back from the written files for load reconciliation."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.jobs.load import MONTH_LOG
from beatbook.operators.bounded import create_small_df
from beatbook.schemas import CRIMES, OUTCOMES, SEARCHES
from beatbook.sources.warehouse import Warehouse

# Maps each row count column to its raw table.
ROW_COUNT_TABLES = {
    "crime_rows": CRIMES.table,
    "outcome_rows": OUTCOMES.table,
    "search_rows": SEARCHES.table,
}


def raw_row_keys(warehouse: Warehouse) -> DataFrame:
    """Return `table_name`, `source_month` and `id` for every row in the three raw tables."""
    tables = ROW_COUNT_TABLES.values()
    key_dfs = [
        warehouse.read(table).selectExpr(
            f"'{table}' AS table_name", "source_month", "id"
        )
        for table in tables
    ]
    return reduce(DataFrame.union, key_dfs)


def count_by_table(row_keys_df: DataFrame, group_col: str) -> DataFrame:
    """Count row keys by `group_col`, with one count column per raw table."""
    count_exprs = [
        expr(f"count_if(table_name = '{table}') AS {name}")
        for name, table in ROW_COUNT_TABLES.items()
    ]
    return row_keys_df.groupBy(group_col).agg(*count_exprs)


def build_month_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the load status and raw table row counts for each month with stored data or a load attempt.

    `status` comes from the latest attempt, or is `untouched` if there was none. `release_date` and
    `last_poll_id` identify the latest successful load, and are null if no load has overwritten the month.
    """
    row_counts_df = count_by_table(raw_row_keys(warehouse), "source_month")
    load_status_df = (
        warehouse.read(MONTH_LOG)
        .groupBy("source_month")
        .agg(
            expr("max_by(status, load_id) AS status"),
            expr(
                "max_by(release_date, load_id) FILTER (WHERE error IS NULL) AS release_date"
            ),
            expr(
                "max_by(poll_id, load_id) FILTER (WHERE error IS NULL) AS last_poll_id"
            ),
        )
    )
    return load_status_df.join(row_counts_df, "source_month", "full").fillna(
        {"status": "untouched", **dict.fromkeys(ROW_COUNT_TABLES, 0)}
    )


def summarise_issued_keys(
    issued_keys_df: DataFrame, release_dates: Sequence[date]
) -> DataFrame:
    """Return the `inserted` row count, `fresh_ids` (new key count), `first_id` and `last_id` per release and raw table.

    `issued_keys_df` holds the `table_name`, `id` and `release_date` of every row ever stored.
    `release_date` is null for pre-existing rows.
    """
    group_cols = ["release_date", "table_name"]
    is_new_key_expr = "row_number() OVER (PARTITION BY table_name, id ORDER BY release_date) = 1 AS is_fresh"
    agg_exprs = (
        "count(*) inserted",
        "count_if(is_fresh) fresh_ids",
        "min(id) first_id",
        "max(id) last_id",
    )
    summary_df = (
        issued_keys_df.selectExpr("*", is_new_key_expr)
        .groupBy(*group_cols)
        .agg(*map(expr, agg_exprs))
    )
    all_groups_df = create_small_df(
        issued_keys_df.sparkSession,
        product(release_dates, ROW_COUNT_TABLES.values()),
        summary_df.select(*group_cols).schema,
    )
    return all_groups_df.join(summary_df, group_cols, "left").fillna(
        0, ["inserted", "fresh_ids"]
    )

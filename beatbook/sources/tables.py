"""Read input tables from a warehouse folder, falling back to `<folder>/<table>.parquet` if not published there."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.schemas import DATASETS, TABLE_SCHEMAS
from beatbook.sources.warehouse import Warehouse


def read_tables(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    """Read input tables with their fixed schemas, keyed by name. Warehouse tables all come from the same snapshot."""
    warehouse = Warehouse(spark, folder)

    def read(table: str) -> DataFrame:
        if table in warehouse.tables:
            return warehouse.read(table)
        return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{folder}/{table}.parquet"
        )

    return {table: read(table) for table in tables}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one input table."""
    return read_tables(spark, folder, table)[table]


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the raw crime, outcome and search tables, keyed by name."""
    return read_tables(spark, folder, *(dataset.table for dataset in DATASETS))

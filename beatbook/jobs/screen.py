"""Quarantine the records that a load would reject."""

from pyspark.sql import DataFrame

from beatbook.plans.screening import find_invalid_records
from beatbook.sources.warehouse import Warehouse

INVALID_RECORDS = "faulty_records"


def quarantine_invalid_records(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Publish and return the raw records that would fail their month's load, each with its file and `error`."""
    warehouse.publish([warehouse.write(INVALID_RECORDS, find_invalid_records(files))])
    return warehouse.read(INVALID_RECORDS)

"""Scratch space on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beatbook-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root for output that should persist after the application exits."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under the scratch root that is deleted on application exit."""
    return TemporaryFolder(spark, get_scratch_root(spark), prefix).path


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet files on shared storage and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = create_temp_folder(spark, "step")
    df.write.options(**write_options).mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like `materialize`, but read back with `spark` and clean up on leaving the block, for long-running streams."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), "batch")
    try:
        df.write.mode("append").parquet(folder.path)
        yield spark.read.schema(df.schema).parquet(folder.path)
    finally:
        folder.remove()

"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. All stages
except the last preserve the input schema. Each result is written to `spark.checkpoint.dir` and read back to
truncate lineage, so losing an executor never triggers recomputation of earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.llm import exact_dedup, mixing, near_dedup, queries, toxicity
from beatbook.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the `labels` table. Keeps duplicates and texts with no words."""
    model = queries.fit_toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null and blank texts count as duplicates of each other."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to bring each source to its target size. Upsampled rows keep their ID."""
    weight = mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weight, queries.MIX_BUDGET, queries.MAX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicate and empty ones, into sequences. Returns one row per chunk."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table and return the packed chunks. Empty input yields an empty result."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Corpus queries with production settings. Each takes a Spark session and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from beatbook.llm import (
    exact_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    packing,
    secret_scan,
    token_counts,
    top_k,
    toxicity,
    url_filter,
)
from beatbook.llm.tokenizing import tokenizer_path
from beatbook.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Hash `doc_id` to a fold for train/holdout splits. A null ID gives a null fold."""
    return crc32(col("doc_id").cast("string")) % n_folds


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every hundredth embedding by quantized inner product, excluding itself."""
    vectors = top_k.quantize(read(spark, data_dir, "embeddings"))
    return top_k.top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return near_dedup.find_near_duplicates(read(spark, data_dir, "documents")).drop(
        "text_key"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and word unigram models trained with a 20% holdout."""
    return lm_scoring.score_documents(
        read(spark, data_dir, "documents"), train=~assign_fold(5).eqNullSafe(1)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text after whitespace normalization."""
    duplicates = exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))
    return duplicates.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to its host's trust and distrust scores."""
    return url_filter.classify_urls(read(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token IDs."""
    return build_packing_manifest(read(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Build the `packed_pieces` output for `docs`. Token IDs are checksummed before packing to avoid storing them."""
    chunks = packing.chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    checksums = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(checksums, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    weight = mixing.cyclic_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(
        read(spark, data_dir, "documents"), weight, [MIX_BUDGET], MAX_EPOCHS
    ).drop("budget")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained with a 25% holdout."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, fit_toxicity_model(docs, read(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        assign_fold(4).eqNullSafe(2).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the model used by `toxicity_scores` on `docs`, excluding labels in the holdout fold."""
    return toxicity.train_toxicity(docs, labels.filter(assign_fold(4) != 2))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule spans, and all spans serialized as text."""
    docs = read(spark, data_dir, "documents")
    models = secret_scan.train_markov_models(
        secret_scan.generate_labelled_samples(docs)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.scan_secrets(docs, models).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    counts = token_counts.count_tokens(
        read(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)

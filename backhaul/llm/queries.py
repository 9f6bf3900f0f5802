"""Queries that run the corpus operators with production settings on a directory of NAME.parquet tables.

Each query takes (spark, data_dir). When an operator returns texts or ids, its query returns their
digests instead, so runs can be compared without storing a second copy of the corpus.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    unhex,
    when,
)

from backhaul.llm import (
    bpe,
    decontamination,
    near_dedup,
    secret_scan,
    sharding,
    substring_dedup,
    top_k,
    toxicity,
)
from backhaul.llm.clustering import cluster_vectors
from backhaul.llm.frames import text_bytes
from backhaul.llm.line_dedup import remove_repeated_lines
from backhaul.llm.secret_examples import generate_training_examples
from backhaul.llm.token_alignment import align_tokenizers
from backhaul.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from backhaul.operators.relational import (
    repartition_small_scan,
    with_column_no_pushdown,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 40
# Storage overhead per document, excluding its text.
ROW_OVERHEAD_BYTES = 16
_LONG_MAX = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs across all cores since the operators far outweigh the shuffle."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def fit_toxicity_chain(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the labels table, predicting junk first and then toxicity."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    return toxicity.train_chain(docs, labels, ["junk", "toxic"])


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate secret's location, probability and prediction, with a digest in place of its value."""
    model = secret_scan.train_filter(generate_training_examples(spark))
    findings = secret_scan.find_secrets(
        read_documents(spark, data_dir), model, path="source"
    )
    digest = _sha256(col("candidate")).alias("candidate_sha256")
    return findings.select(
        "doc_id", "path", "start", "end", digest, "probability", "is_secret"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, roughly balancing shards by bytes and co-locating identical texts.

    Null text is treated as empty.
    """
    texts = read_table(spark, data_dir, "documents").select("doc_id", text_bytes())
    docs = texts.select(
        "doc_id",
        (length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
        unhex(_sha256(col("text"))).alias("text_digest"),
    )
    assignments = sharding.assign_shards(
        docs, col("text_digest"), col("size"), NUM_SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is classified as toxic."""
    docs = read_documents(spark, data_dir)
    return toxicity.score_documents(
        docs.select("doc_id", "text"), fit_toxicity_chain(spark, docs, data_dir)
    ).selectExpr(
        "doc_id",
        "probabilities.junk AS junk_probability",
        "probabilities.toxic AS toxic_probability",
        "probabilities.toxic >= 0.5 AS toxic",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    overlap = decontamination.contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(
            array_join(sort_array(col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, with components quantized to steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding"), 64).alias("vector")
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word spans that occur more than once in the corpus, and summarize each document's remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a 75% similarity threshold."""
    return near_dedup.near_duplicate_groups(read_documents(spark, data_dir)).drop("doc")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    tokenizer = load_default_tokenizer()
    return bpe.decode_documents(
        bpe.encode_documents(read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 64-dimensional vectors to 8 clusters in 10 iterations, with components quantized to steps of 1/1024.

    Inertia values that would overflow a long are clamped to the maximum long value.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = with_column_no_pushdown(
        embeddings, "vector", top_k.quantize(col("embedding"), 1024)
    )
    clustering = cluster_vectors(vectors, dimensions=64, clusters=8, rounds=10, seed=3)
    inertias = [min(inertia, _LONG_MAX) for inertia in clustering.inertias()]
    serialized_centroids = [
        ",".join(map(str, centroid)) for centroid in clustering.centroids
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": get(lit(inertias).cast("array<long>"), "cluster"),
            "inertia": lit(min(sum(inertias), _LONG_MAX)).cast("long"),
            "centroid_sha256": _sha256(
                get(lit(serialized_centroids).cast("array<string>"), "cluster")
            ),
        }
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, keeping them in the last, and summarize the result."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("kept_text")).alias("kept_sha256")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent the aligned pairs are."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    aligned = align_tokenizers(
        read_documents(spark, data_dir),
        ByteLevelVocabulary.from_file(tokenizer_path / BYTE_LEVEL_FILE),
        SentencePieceVocabulary.from_file(tokenizer_path / PIECE_FILE),
        keep_groups=lambda groups: when(groups == "", "").otherwise(_sha256(groups)),
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def _sha256(value: Column) -> Column:
    return sha2(value.cast("binary"), 256)

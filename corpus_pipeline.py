"""Five-stage pipeline from raw documents to training tokens. Each stage consumes the previous stage's output.

Every stage reads the full text. Null and empty texts pass all filters and produce no tokens. Rows with null or
duplicate ids are evaluated on their own text, and the second stage deduplicates identical rows. The first four
stages preserve all input columns regardless of their names, and empty input produces empty output.

Run it as `spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from backhaul import build_session
from backhaul.llm import bpe, decontamination, near_dedup, secret_scan, toxicity
from backhaul.llm.frames import staged_result
from backhaul.llm.queries import (
    read_documents,
    read_table,
    load_default_tokenizer,
    fit_toxicity_chain,
)
from backhaul.llm.secret_examples import generate_training_examples


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in `sf_dir`."""
    return toxicity.drop_toxic(docs, fit_toxicity_chain(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a mask, without dropping any documents.

    If present, `source` is used as the file path and `n_chars` is updated to the redacted text's length.
    """
    redacted_df = secret_scan.redact_secrets(
        docs, secret_scan.train_filter(generate_training_examples(spark)), path="source"
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    is_masked = col("text").contains(secret_scan.MASK)
    return redacted_df.withColumn(
        "n_chars", when(is_masked, length("text")).otherwise(col("n_chars"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and SHA-256 of the decoded text for each document."""
    tokenizer = load_default_tokenizer()
    decoded_df = bpe.decode_documents(bpe.encode_documents(docs, tokenizer), tokenizer)
    return decoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing
    an executor only recomputes part of one stage. Only the final output remains in that directory.
    """
    return _apply_stages(read_documents(spark, sf_dir), STAGES, sf_dir)


@staged_result
def _apply_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Return the last stage's output. The previous stage's output is deleted as soon as this one is written."""
    *upstream_stages, (_, last_stage) = stages
    return last_stage(
        docs.sparkSession,
        _apply_stages(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )


if __name__ == "__main__":
    data_dir, out_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(out_dir)

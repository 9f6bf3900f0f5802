import zlib
from hashlib import sha256
from math import floor
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from backhaul.llm import queries
from tests.llm import (
    test_decontamination,
    test_near_dedup,
    test_substring_dedup,
    test_top_k,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    make_df,
)
from tests.support import assert_matches_sql, connect_duckdb

STATEMENTS = sorted((Path(queries.__file__).parent / "sql").glob("*.sql"))


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, sample_dir, statement):
    result = getattr(queries, statement.stem)(spark, sample_dir).toArrow()
    assert_matches_sql(
        result, connect_duckdb(sample_dir), statement.read_text(encoding="utf-8")
    )


def test_identical_texts_share_one_of_forty_balanced_shards(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    sharded_df = queries.balanced_shards(spark, sample_dir).join(docs_df, "doc_id")
    shard_sizes = dict(sharded_df.groupBy("shard").sum("size").collect())
    groups_df = sharded_df.groupBy("text").agg(
        count_distinct("shard").alias("shards"), F.sum("size").alias("size")
    )
    max_shards_per_text, max_group_size = groups_df.agg(
        F.max("shards"), F.max("size")
    ).first()
    assert (
        sorted(shard_sizes) == list(range(40))
        and max_shards_per_text == 1
        and sharded_df.count() == docs_df.count()
    )
    assert all(
        abs(size - sum(shard_sizes.values()) / 40) <= max_group_size
        for size in shard_sizes.values()
    )


def test_bpe_round_trip_preserves_every_text(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    matched_df = (
        queries.bpe_round_trip(spark, sample_dir)
        .join(docs_df, "doc_id")
        .filter("decoded_sha256 = sha2(text, 256)")
    )
    assert matched_df.count() == docs_df.count()


def test_flags_assigned_tokens_but_not_card_numbers_as_secrets(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    findings = queries.secret_findings(spark, sample_dir).join(docs_df, "doc_id")
    findings = findings.selectExpr(
        "substring(text, start + 1, end - start) AS candidate", "is_secret"
    ).collect()
    assert {row.is_secret for row in findings if len(row.candidate) == 40} == {True}
    assert {
        row.is_secret
        for row in findings
        if row.candidate.isdigit() or row.candidate.isalpha()
    } == {False}


def test_toxicity_scores_agree_with_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 AS label"
    )
    scored_df = queries.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id")
    assert scored_df.filter("toxic != label").count() < 0.03 * labels_df.count()


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    """Write edge-case tables and return their directory, document rows and benchmark rows."""
    rng = Random(23)
    data_dir = str(tmp_path_factory.mktemp("odd"))
    shared_text = random_text(rng, 90)
    rows = [
        *edge_case_rows(rng),
        (1, shared_text),
        (2, f"É\t{shared_text.upper()}\r\n"),
        (3, f" x\x0b{shared_text} \n y "),
    ]
    benchmark_rows = [(9, shared_text[:90]), (10, shared_text[-90:]), (11, "école")]
    documents(rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir, rows, benchmark_rows


def digest(parts, separator=","):
    return sha256(separator.join(map(str, parts)).encode()).hexdigest()


def test_sizes_checksums_and_tokens_match_reference_on_edge_cases(spark, odd):
    data_dir, rows, _ = odd
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected_sizes = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert to_multiset(
        queries.balanced_shards(spark, data_dir).select("doc_id", "size", "text_crc32")
    ) == to_multiset(expected_sizes)
    encode = queries.load_default_tokenizer().merger.encode_ordinary
    expected_encodings = [
        (doc_id, len(encode(text)), digest(encode(text)), digest([text]))
        for doc_id, text in texts
    ]
    assert to_multiset(queries.bpe_round_trip(spark, data_dir)) == to_multiset(
        expected_encodings
    )


def test_overlaps_and_duplicates_match_reference_on_edge_cases(spark, odd):
    data_dir, rows, benchmark_rows = odd
    contamination = [
        (doc_id, *test_decontamination.reference_contamination(text, benchmark_rows))
        for doc_id, text in rows
    ]
    expected_overlap = [
        (doc_id, n, hits, len(ids), digest(sorted(map(str, ids))), hits > 0)
        for doc_id, n, hits, _, ids in contamination
    ]
    assert to_multiset(queries.benchmark_overlap(spark, data_dir)) == to_multiset(
        expected_overlap
    )

    doc_words, removed_by_doc = test_substring_dedup.repeated_positions(
        [text for _, text in rows], 35
    )
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        (
            doc_id,
            len(words),
            len(removed),
            digest(
                (word.decode() for i, word in enumerate(words) if i not in removed), " "
            ),
        )
        for (doc_id, _), words, removed in zip(rows, doc_words, removed_by_doc)
    )
    assert to_multiset(queries.near_duplicates(spark, data_dir)) == to_multiset(
        test_near_dedup.reference_near_dedup(rows)
    )


def test_nearest_vectors_match_reference_on_edge_cases(spark, tmp_path):
    rng = Random(24)
    rows = [(n, [rng.randint(-9, 9) / 128 for _ in range(3)]) for n in range(-20, 70)]
    invalid_rows = [
        (80, None),
        (100, [1.0, None, 1.0]),
        (101, [float("nan")] * 3),
        (102, [float("inf")] * 3),
    ]
    make_df(rows + invalid_rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    vectors = [(vec_id, [floor(64 * x) for x in vector]) for vec_id, vector in rows]
    assert to_multiset(queries.nearest_vectors(spark, str(tmp_path))) == to_multiset(
        test_top_k.reference_top_k(vectors[::20], vectors, 20)
    )

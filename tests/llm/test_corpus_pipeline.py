from random import Random

import pytest

import corpus_pipeline
from backhaul.llm.queries import load_default_tokenizer
from tests.llm.corpora import (
    to_multiset,
    edge_case_rows,
    random_text,
    make_df,
    with_conflicting_columns,
)


def write_input_tables(data_dir, rows, labels, benchmark_items):
    docs = make_df(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    make_df(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    # The toxic word "blorg" and the access token are synthetic.
    rng = Random(17)
    benchmark_text = random_text(rng, 12)
    secret_template = 'deploy with token = "{}" today'
    labelled_rows = [
        (doc_id, random_text(rng, 80) + " blorg" * (doc_id % 4 == 0))
        for doc_id in range(60)
    ]
    injected_rows = [
        (100, "an unlabelled blorg"),
        (101, labelled_rows[1][1].upper() + " edited"),
        (102, labelled_rows[4][1].removesuffix(" blorg")),
        (103, f"{random_text(rng, 40)} {benchmark_text}"),
        (104, secret_template.format("5be07a529f3c1d846e1b90c7f23ad5e68b4017cf")),
    ]
    edge_cases = edge_case_rows(rng)
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(60)]
    data_dir = write_input_tables(
        tmp_path,
        labelled_rows + injected_rows + edge_cases,
        labels,
        [(1, benchmark_text)],
    )

    expected = [row for row in labelled_rows if row[0] % 4] + [
        injected_rows[2],
        (104, secret_template.format("[SECRET]")),
        *set(edge_cases),
    ]
    decode = load_default_tokenizer().merger.decode
    actual = corpus_pipeline.run(spark, data_dir).collect()
    assert to_multiset((row.doc_id, decode(row.ids)) for row in actual) == to_multiset(
        (doc_id, text or "") for doc_id, text in expected
    )


@pytest.mark.parametrize("columns", [["*"], ["doc_id", "text"]])
def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path, columns):
    data_dir = write_input_tables(tmp_path, [], [], [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(columns)
    results = [
        stage_fn(spark, docs, data_dir) for _, stage_fn in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

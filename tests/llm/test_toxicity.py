import math
import re
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from backhaul.llm.logistic import LogisticModel
from backhaul.llm.queries import read_table
from backhaul.llm.toxicity import (
    ClassifierChain,
    drop_toxic,
    score_documents,
    extract_text_features,
    train_chain,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    make_df,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "toxic"]


def labelled_texts(rng, num_rows):
    """Generate (text, insult, threat, toxic) rows using the synthetic offensive stems "blorg" and "zapk"."""
    rows = []
    for _ in range(num_rows):
        is_insult = rng.random() < 0.2
        is_threat = rng.random() < 0.2
        words = [f"Blorg{rng.randrange(999)}!"] * is_insult + [
            f"zapk{rng.randrange(999)}"
        ] * is_threat
        rows.append(
            (
                " ".join([random_text(rng, 30), *words]),
                int(is_insult),
                int(is_threat),
                int(is_insult or is_threat),
            )
        )
    return rows


def labels(rows):
    return with_conflicting_columns(
        make_df(rows, "doc_id long, insult int, threat int, toxic int")
    )


@pytest.fixture(scope="module")
def chain(spark):
    rng = Random(13)
    rows = labelled_texts(rng, 300)
    docs_df = documents(
        [*((doc_id, row[0]) for doc_id, row in enumerate(rows)), *edge_case_rows(rng)]
    )
    edge_case_labels = [
        (9000, 1, 1, 1),
        (9003, 0, None, 0),
        (9003, 0, None, 0),
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
    ]
    return train_chain(
        docs_df,
        labels(
            [
                *((doc_id, *row[1:]) for doc_id, row in enumerate(rows)),
                *edge_case_labels,
            ]
        ),
        CATEGORIES,
    )


def test_detects_unseen_stem_variants_in_every_category(chain):
    rows = labelled_texts(Random(14), 200)
    scored_df = score_documents(
        documents((doc_id, row[0]) for doc_id, row in enumerate(rows)), chain
    ).orderBy("doc_id")
    assert [tuple(map(round, row.probabilities)) for row in scored_df.collect()] == [
        row[1:] for row in rows
    ]


def test_drops_only_toxic_rows_regardless_of_length(chain):
    clean_rows = edge_case_rows(Random(15))
    toxic_rows = [(None, "BLORG7"), (9004, "pad " * 50_000 + "zapk1")]
    assert to_multiset(
        drop_toxic(documents(clean_rows + toxic_rows), chain)
    ) == to_multiset(documents(clean_rows))


def test_later_models_train_on_out_of_fold_probabilities(monkeypatch):
    # Each word occurs in only one fold, so it predicts the first label in-sample but not out-of-fold.
    texts = [f"{'abcdefgh'[i % 8] * 4}" for i in range(160)]
    first_labels = (np.arange(160) % 8 < 4).astype(float)
    fit_inputs, original_fit = [], LogisticModel.fit
    monkeypatch.setattr(
        LogisticModel,
        "fit",
        lambda *args: fit_inputs.append(args[1]) or original_fit(*args),
    )
    classifier = ClassifierChain.fit(
        extract_text_features(texts),
        {"first": first_labels, "second": first_labels},
        folds=4,
    )
    assert (classifier.predict(texts)[:, 0].round() == first_labels).all()
    assert fit_inputs[-1].shape == (160, 1) and np.ptp(fit_inputs[-1]) < 0.01


def test_chaining_improves_accuracy_for_category_with_few_labels():
    rng = Random(16)
    stems = ["".join(rng.choices("bcdfgklmnp", k=4)) for _ in range(40)]
    insult_labels = np.arange(1600) % 2.0
    texts = [
        f"{random_text(rng, 5)} {rng.choice(stems) * int(label)}"
        for label in insult_labels
    ]
    sparse_labels = np.where(np.arange(1600) < 30, insult_labels, np.nan)

    def compute_accuracy(train_labels):
        return (
            ClassifierChain.fit(extract_text_features(texts), train_labels)
            .predict(texts)[:, -1]
            .round()
            == insult_labels
        ).mean()

    assert (
        compute_accuracy({"toxic": sparse_labels})
        < 0.8
        < 0.98
        < compute_accuracy({"insult": insult_labels, "toxic": sparse_labels})
    )


def test_stem_in_unsegmented_text_scores_same_as_standalone_word(chain):
    standalone_scores, embedded_scores, clean_scores = chain.predict(
        ["blorg", f"{'漢' * 200}blorg{'字' * 50}", "漢" * 255]
    )
    assert (embedded_scores == standalone_scores).all() and clean_scores[
        -1
    ] < 0.5 < embedded_scores[-1]


def test_mutually_exclusive_category_does_not_lower_toxicity_score():
    rng = Random(18)
    class_ids = np.arange(600) % 3
    texts = [
        f"{random_text(rng, 9)} {('blorg', 'spamword', '')[class_id]}"
        for class_id in class_ids
    ]
    classifier = ClassifierChain.fit(
        extract_text_features(texts),
        {"spam": 1.0 * (class_ids == 1), "toxic": 1.0 * (class_ids == 0)},
    )
    assert list(classifier.models["toxic"].dense_weights) == [0]
    assert (
        classifier.predict(
            [f"{text} spamword {random_text(rng, 50)}" for text in texts]
        )
        >= classifier.predict(texts)
    ).all()


def test_scores_match_reference_classifier_chain(chain):
    def reference_features(text, multiplier=0x9E3779B97F4A7C15):
        for word in re.findall(r"\w+", (text or "").lower()):
            suffixes = [
                (word, 0),
                *(
                    (word[start:], multiplier)
                    for start in range(1, len(word))
                    if len(word) > 12
                ),
            ]
            substrings = [
                (word[start : start + length], 0)
                for start in range(len(word))
                for length in range(1, 13)
            ]
            for part, hash_value in substrings if len(word) > 24 else suffixes:
                for length, character in enumerate(f"{part} "[:12], 1):
                    hash_value = (hash_value + ord(character)) * multiplier % 2**64
                    if length >= 3:
                        yield hash_value >> 40

    def reference_probabilities(text):
        active_features = set(reference_features(text))
        probabilities = []
        for model in chain.models.values():
            margin = sum(
                weight
                for feature, weight in zip(model.features, model.weights)
                if feature in active_features
            )
            probabilities.append(
                1
                / (
                    1
                    + math.exp(
                        -model.bias
                        - margin
                        - np.dot(model.dense_weights, probabilities)
                    )
                )
            )
        return probabilities

    rng = Random(19)
    texts = [
        text.replace(" ", rng.choice(["", " "])) for text, *_ in labelled_texts(rng, 60)
    ]
    texts += [f"{'x' * length}blorg" for length in (7, 8, 19, 20)]
    assert set(extract_text_features(texts).ids) == {
        feature for text in texts for feature in reference_features(text)
    }
    for row in score_documents(
        documents([*enumerate(texts), *edge_case_rows(rng)]), chain
    ).collect():
        assert list(row.probabilities) == pytest.approx(
            reference_probabilities(row.text)
        )


def test_held_out_recall_and_precision_on_sample_tables(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    train_labels_df = labels_df.filter("doc_id % 4 != 0").withColumn(
        "junk", 1 - col("quality")
    )
    classifier = train_chain(docs_df, train_labels_df, ["junk", "toxic"])
    texts, toxic_labels = zip(
        *docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
        .select("text", "toxic")
        .collect()
    )
    scores = classifier.predict(texts)[:, -1]
    true_positives = np.dot(scores >= 0.5, toxic_labels)
    assert true_positives / sum(toxic_labels) > 0.8
    assert true_positives / (scores >= 0.5).sum() > 0.95
    padded_texts = [f"{text} {other}" for text, other in zip(texts, reversed(texts))]
    assert (classifier.predict(padded_texts)[:, -1] >= scores).all()


def test_empty_training_set_flags_nothing_as_toxic():
    classifier = train_chain(documents([]), labels([]), CATEGORIES)
    assert drop_toxic(documents([(1, "blorg1")]), classifier).count() == 1
    assert score_documents(documents([]), classifier).isEmpty()

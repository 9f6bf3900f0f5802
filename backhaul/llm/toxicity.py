"""Toxicity scoring with a chain of linear classifiers.

Based on Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification", 2011. Each
category has a sparse logistic model over word prefixes and the probabilities of all earlier categories.
Prefixes let a model generalize from a word to its inflections and compounds. In a long run without
spaces, every character is treated as a possible word boundary.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from backhaul.llm.batches import (
    limit_arrow_batch_size,
    map_batches,
    map_groups,
    find_run_boundaries,
)
from backhaul.llm.logistic import (
    FEATURE_BITS,
    MAX_SELECTED_FEATURES,
    SparseFeatures,
    LogisticModel,
    select_top_features,
)
from backhaul.operators.relational import first_per_key
from backhaul.runtime import stage, staging_scope

# Features are word prefixes of 3 to 12 characters, counting the trailing space.
PREFIX_LENGTHS = range(3, 13)
# Longer words also yield n-grams at every later offset, which are hashed separately from prefixes.
# A run above this length is treated as unsegmented text, so all of its n-grams count as prefixes.
MAX_WORD_LENGTH = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NON_WORD_PATTERN = re.compile(r"[^\w ]+")


@dataclass(frozen=True)
class ClassifierChain:
    """A multi-label classifier with one model per category, stored in prediction order."""

    models: dict[str, LogisticModel]

    @classmethod
    def fit(
        cls, features: SparseFeatures, labels: dict[str, np.ndarray], folds: int = 4
    ) -> ClassifierChain:
        """Fit one model per category, in order. Labels are 0, 1 or NaN for unknown.

        Later models train on out-of-fold probabilities from earlier ones. These match the uncertainty
        seen at inference time, whereas in-sample predictions are overconfident.
        A dependency between categories is kept only if it lowers the later model's out-of-fold loss.
        """
        upstream_probs = np.empty((features.count, 0))
        models = {}
        for name, label in labels.items():
            inputs = upstream_probs * _select_chain_inputs(
                features, upstream_probs, label, folds
            )
            models[name] = LogisticModel.fit(features, inputs, label)
            if len(models) < len(labels):
                upstream_probs = np.column_stack(
                    (
                        upstream_probs,
                        _predict_out_of_fold(features, inputs, label, folds),
                    )
                )
        return cls(models)

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        feature_ids = np.concatenate([model.features for model in self.models.values()])
        features = extract_text_features(texts, feature_ids)
        probabilities = np.empty((len(texts), 0))
        for model in self.models.values():
            probabilities = np.column_stack(
                (probabilities, model.predict(features, probabilities))
            )
        return probabilities


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    max_bytes: int = 32 * 2**20,
    folds: int = 4,
) -> ClassifierChain:
    """Train a chain on the `categories` columns of `labels` (doc_id, ...), which hold 0, 1 or null for unknown.

    Training uses a deterministic sample of untruncated labelled texts, capped at `max_rows` and `max_bytes`
    in total. Texts are deduplicated, and conflicting labels resolve to 1. Null texts and ids are ignored.
    A category with no positive examples gets a probability near 0 for every text. Feature selection runs
    in Spark, so only the selected features are collected to the driver.
    """
    columns = [f"label_{i}" for i in range(len(categories))]
    flags = [
        (labels[name].cast("double") > 0).cast("double").alias(alias)
        for name, alias in zip(categories, columns)
    ]
    text_hash = xxhash64("text").alias("text_hash")
    sizes = docs.select(text_hash, "doc_id", octet_length("text").alias("size")).filter(
        col("size") <= max_bytes
    )
    examples = (
        sizes.join(labels.select("doc_id", *flags).distinct(), "doc_id")
        .groupBy("text_hash", "size")
        .agg(*(F.max(column).alias(column) for column in columns))
    )
    window = Window.orderBy("text_hash")
    head = examples.orderBy("text_hash").limit(max_rows)
    head = head.withColumns(
        {"row": row_number().over(window) - 1, "bytes": F.sum("size").over(window)}
    )
    with staging_scope(docs.sparkSession):
        sample = stage(head.filter(col("bytes") <= max_bytes))
        sample_table = sample.toArrow().sort_by("row")
        targets = {
            name: sample_table[column].to_numpy()
            for name, column in zip(categories, columns)
        }
        texts = (
            docs.select(text_hash, _sanitize_text())
            .join(broadcast(sample), "text_hash")
            .select("row", "text")
        )
        pairs = stage(
            map_batches(
                first_per_key(texts, ["row"], ["text"]),
                _featurize,
                "row int, feature int",
            )
        )
        selected = pairs.join(
            broadcast(_select_candidate_features(pairs, targets, folds)),
            "feature",
            "left_semi",
        ).toArrow()
    features = SparseFeatures(
        sample_table.num_rows,
        selected["row"].to_numpy(),
        selected["feature"].to_numpy(),
    )
    return ClassifierChain.fit(features, targets, folds)


def score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add or replace `probabilities`, a struct column with one field per category.

    Every row is scored on its full text, regardless of length or id, and adding words never lowers a
    probability. Null text is treated as empty, duplicate rows are each scored, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("probabilities", _predict_probabilities(chain))


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str = "toxic",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep documents whose probability for `category` is below `threshold`, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_predict_probabilities(chain)[category] < threshold)


def extract_text_features(
    texts: Sequence[str], feature_ids: np.ndarray | None = None
) -> SparseFeatures:
    """Extract case-insensitive hashed word prefixes from each text, optionally restricted to `feature_ids`."""
    normalized = [f" {_NON_WORD_PATTERN.sub(' ', text.lower())} " for text in texts]
    characters = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    is_space = characters == ord(" ")
    space_offsets = np.flatnonzero(is_space)
    gaps = np.diff(space_offsets, append=len(characters))
    in_long_word = np.repeat(gaps - 1 > PREFIX_LENGTHS[-1], gaps) & ~is_space
    in_long_run = np.repeat(gaps - 1 > MAX_WORD_LENGTH, gaps) & ~is_space
    cursors = np.flatnonzero(is_space[:-1] & ~is_space[1:] | in_long_word[1:]) + 1
    text_ends = np.cumsum([len(text) for text in normalized])
    is_selected = np.full(2**FEATURE_BITS, feature_ids is None)
    if feature_ids is not None:
        is_selected[feature_ids] = True

    def pack_pairs(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        mask = is_selected[features]
        return (
            np.searchsorted(text_ends, offsets[mask], "right") << FEATURE_BITS
            | features[mask]
        )

    hashes, chunks = (
        ~(is_space[cursors - 1] | in_long_run[cursors]) * _HASH_MULTIPLIER,
        [],
    )
    for length in range(1, PREFIX_LENGTHS.stop):
        prev_hashes, hashes = hashes, (hashes + characters[cursors]) * _HASH_MULTIPLIER
        if length in PREFIX_LENGTHS:
            may_end = in_long_run[cursors]
            chunks += [
                pack_pairs(hashes, cursors),
                pack_pairs(
                    (prev_hashes[may_end] + ord(" ")) * _HASH_MULTIPLIER,
                    cursors[may_end],
                ),
            ]
        in_word = ~is_space[cursors]
        cursors, hashes = cursors[in_word] + 1, hashes[in_word]
    pairs = np.sort(np.concatenate(chunks))
    pairs = pairs[find_run_boundaries(pairs)[:-1]] if len(pairs) else pairs
    return SparseFeatures(
        len(texts), pairs >> FEATURE_BITS, pairs & (2**FEATURE_BITS - 1)
    )


def _sanitize_text() -> Column:
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def _split_folds(label: np.ndarray, folds: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a (holdout mask, training labels) pair per fold, with the held-out labels set to NaN."""
    holdout_masks = [np.arange(len(label)) % folds == fold for fold in range(folds)]
    return [(mask, np.where(mask, np.nan, label)) for mask in holdout_masks]


def _predict_out_of_fold(
    features: SparseFeatures, inputs: np.ndarray, label: np.ndarray, folds: int
) -> np.ndarray:
    predictions = np.empty(features.count)
    for holdout, train_labels in _split_folds(label, folds):
        predictions[holdout] = LogisticModel.fit(
            features, inputs, train_labels
        ).predict(features, inputs)[holdout]
    return predictions


def _select_chain_inputs(
    features: SparseFeatures, upstream_probs: np.ndarray, label: np.ndarray, folds: int
) -> np.ndarray:
    """Return a mask of upstream categories to use, by backward elimination over those with positive weight."""

    def log_loss(mask: np.ndarray) -> float:
        errors = np.abs(
            label - _predict_out_of_fold(features, upstream_probs * mask, label, folds)
        )
        return -np.nansum(np.log1p(-errors.clip(max=1 - 1e-12)))

    mask = (
        LogisticModel.fit(features, upstream_probs, label).dense_weights > 0
        if upstream_probs.shape[1]
        else np.empty(0, bool)
    )
    for index in np.flatnonzero(mask):
        pruned_mask = mask & (np.arange(len(mask)) != index)
        mask = pruned_mask if log_loss(pruned_mask) <= log_loss(mask) else mask
    return mask


def _featurize(batch: pa.RecordBatch) -> dict:
    features = extract_text_features(batch["text"].to_pylist())
    return {"row": batch["row"].take(features.rows), "feature": features.ids}


def _select_candidate_features(
    pairs: DataFrame, targets: dict[str, np.ndarray], folds: int
) -> DataFrame:
    """Select candidate features for every model in the chain. Fold models select without their held-out labels."""
    labels = list(targets.values())
    labels += [
        train_labels
        for label in labels
        for _, train_labels in _split_folds(label, folds)
    ]
    scored = map_groups(
        pairs,
        "feature",
        partial(_score_features, labels),
        "model int, feature int, gain double",
    )
    return first_per_key(
        scored, ["model"], [desc("gain"), "feature"], MAX_SELECTED_FEATURES
    ).select("feature")


def _score_features(labels: list[np.ndarray], pairs: pa.RecordBatch) -> dict:
    features = SparseFeatures(
        len(labels[0]), pairs["row"].to_numpy(), pairs["feature"].to_numpy()
    )
    ids, gains = zip(*(select_top_features(features, label) for label in labels))
    model_ids = np.repeat(np.arange(len(labels)), [len(top_ids) for top_ids in ids])
    return {
        "model": model_ids,
        "feature": np.concatenate(ids),
        "gain": np.concatenate(gains),
    }


def _predict_probabilities(chain: ClassifierChain) -> Column:
    @arrow_udf(StructType([StructField(name, DoubleType()) for name in chain.models]))
    def chain_probabilities(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(chain.predict(texts.to_pylist()).T), list(chain.models)
        )

    return chain_probabilities(_sanitize_text())

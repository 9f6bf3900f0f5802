"""Near-duplicate detection using b-bit MinHash signatures, a Hamming join, and verification on full shingle sets.

Signatures follow Li and König, "b-bit minwise hashing", 2010.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from backhaul.llm.batches import (
    to_list_array,
    map_batches,
    map_groups,
    find_run_boundaries,
)
from backhaul.llm.fingerprints import fingerprint_ngrams, mix64, fingerprint_words
from backhaul.llm.frames import (
    DOC_KEY_SCHEMA,
    doc_key,
    with_doc_key,
    prefilter_by_key,
    staged_result,
    text_bytes,
)
from backhaul.llm.hamming import (
    MultiIndex,
    find_pairs_within_radius,
    find_shared_buckets,
)
from backhaul.operators.graph import connected_components
from backhaul.operators.relational import lookup_join, salted_lookup_join
from backhaul.operators.sieve import BloomFilter
from backhaul.runtime import stage

_SHINGLE_BATCH_SIZE = 2048
_BYTES_PER_WEIGHT = 16384


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if the Jaccard similarity of their shingle sets is at least `percent`.

    The join finds every pair whose signatures are within the index's Hamming radius. The default radius is
    47 of 120 symbols, giving a false negative rate of 1 in 5,000 at 75% similarity and 1 in 2 million at 80%.
    A lower `percent` requires an index with fewer symbols per chunk. Each task compares blocks of about
    `block_weight` documents, or fewer if they are long.
    """

    shingle_words: int = 5
    percent: int = 75
    index: MultiIndex = MultiIndex()
    block_weight: int = 512


@staged_result
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning the `doc` key, doc_id, n_shingles, component_id and kept for each input row.

    Text is tokenized on ASCII whitespace with A-Z lowercased; text shorter than a shingle forms one shingle.
    component_id is the smallest doc_id in the connected component, and `kept` flags that document.
    Null or blank text has no shingles or edges and is kept. Null IDs sort last. Rows that share an ID are
    evaluated by their own text, and identical rows get identical results. Other columns are ignored.
    Each text is processed whole in one task, regardless of length, and empty input returns no rows.
    Shingles are compared by 64-bit fingerprints.

    Identical shingle sets collapse into one node. Each node is first compared with its buckets' hub, which resolves
    large near-duplicate clusters with one comparison per member. The Hamming join then covers all remaining pairs.
    Buckets inflated by boilerplate are first pruned of documents with too much unique text to match.
    """
    texts = docs.select(doc_key(), text_bytes())
    schema = f"doc {DOC_KEY_SCHEMA}, size long, n_shingles long, shingle_set binary, signature array<long>"
    signatures = stage(
        map_batches(texts, partial(_compute_signatures, similarity), schema)
    )
    rank = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc", "size")
    distinct_sets = signatures.filter("n_shingles > 0").groupBy(
        "shingle_set", "n_shingles"
    )
    nodes = stage(
        distinct_sets.agg(
            F.min(rank).alias("rank"), first("signature").alias("signature")
        ).withColumns(
            {
                "node": monotonically_increasing_id(),
                "weight": ceil(col("rank.size") / _BYTES_PER_WEIGHT),
            }
        )
    )
    bucket_members = stage(find_shared_buckets(nodes, similarity.index))
    # This is the only join against the full corpus text. Later checks read only the texts that share a bucket.
    candidate_docs = stage(
        nodes.join(
            bucket_members.select("node").distinct(), "node", "left_semi"
        ).select("rank.doc")
    )
    texts = stage(
        prefilter_by_key(texts, candidate_docs, "doc")
        .dropDuplicates(["doc"])
        .join(candidate_docs, "doc")
    )

    hub_pairs = _find_hub_pairs(bucket_members, nodes, similarity.index)
    hub_edges = stage(
        _verify_candidates(
            hub_pairs, nodes.withColumn("label", col("node")), texts, similarity
        )
    )
    nodes = nodes.join(hub_edges.selectExpr("a AS node", "b AS hub"), "node", "left")
    nodes = nodes.withColumn("label", coalesce("hub", "node")).drop("hub")
    overlap_filter = partial(
        _filter_by_shingle_overlap, texts=texts, similarity=similarity
    )
    candidates = find_pairs_within_radius(
        bucket_members, nodes, similarity.index, similarity.block_weight, overlap_filter
    )
    edges = _verify_candidates(candidates, nodes, texts, similarity)

    components = lookup_join(
        nodes, connected_components(edges).withColumnRenamed("node", "label"), ["label"]
    )
    components = stage(
        components.select(
            "shingle_set", "rank", coalesce("component", "label").alias("component")
        )
    )
    canonical_docs = components.groupBy("component").agg(
        F.min("rank")["doc"].alias("leader")
    )
    canonical = coalesce("leader", "doc")
    return lookup_join(
        signatures,
        lookup_join(components, canonical_docs, ["component"]),
        ["shingle_set"],
    ).select(
        "doc",
        "doc.doc_id",
        "n_shingles",
        canonical.doc_id.alias("component_id"),
        (canonical == col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each cluster's canonical document with all its columns, deduplicating rows with the same ID and text."""
    duplicates = near_duplicate_groups(docs, similarity).groupBy("doc", "kept").count()
    duplicates = stage(duplicates.filter("NOT kept OR count > 1").drop("count"))
    keyed_docs = with_doc_key(docs)
    bloom_filter = BloomFilter.measured(duplicates, "doc")
    deduplicated = (
        bloom_filter.passed(keyed_docs)
        .dropDuplicates(["doc"])
        .join(duplicates.filter("NOT kept"), "doc", "left_anti")
    )
    return bloom_filter.held_back(keyed_docs).unionByName(deduplicated).select("row.*")


def _find_hub_pairs(
    bucket_members: DataFrame, nodes: DataFrame, index: MultiIndex
) -> DataFrame:
    """Pair each node with its most frequent hub as a two-row tile, if their signatures are within the radius.

    A bucket's hub is the member with the largest total bucket size: among edited copies, the closest to the original.
    """
    with_centrality = bucket_members.withColumn(
        "centrality", F.sum("bucket_size").over(Window.partitionBy("node"))
    )
    hubs = with_centrality.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub")
    )
    pair_counts = (
        lookup_join(bucket_members, hubs, ["bucket"], "inner")
        .filter("node != hub")
        .groupBy("node", "hub")
        .count()
    )
    top_hubs = pair_counts.groupBy("node").agg(
        F.max(struct("count", "hub"))["hub"].alias("hub")
    )
    signatures = lookup_join(
        top_hubs.join(nodes, "node"),
        nodes.selectExpr("node AS hub", "signature AS of_hub"),
        ["hub"],
    )
    close_pairs = signatures.filter(
        index.distance("signature", "of_hub") <= index.radius
    )
    return close_pairs.selectExpr(
        "node AS tile",
        "stack(2, node, array(hub), hub, CAST(array() AS array<long>)) AS (node, partners)",
    )


def _filter_by_shingle_overlap(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep nodes that share at least `percent` of their shingles with all differently labeled nodes combined.

    The remaining nodes cannot meet the threshold. This aggregates per shingle and generates no pairs.
    """
    candidate_docs = stage(nodes.select("node", "label", "n_shingles", "rank.doc"))
    node_texts = (
        prefilter_by_key(texts, candidate_docs, "doc")
        .join(candidate_docs, "doc")
        .select("node", "label", "text")
    )
    shingle_sets = stage(
        map_batches(
            node_texts,
            partial(_compute_shingle_sets, similarity),
            "node long, label long, shingles array<long>",
        )
    )
    node_shingles = shingle_sets.select(
        "node", "label", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("shared"))
        .filter("shared")
    )
    counts = (
        lookup_join(node_shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("node")
        .count()
    )
    return (
        counts.join(candidate_docs, "node")
        .filter(f"100 * count >= {similarity.percent:d} * n_shingles")
        .select("node")
    )


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify candidates on their full shingle sets and return a spanning forest of label edges (a, b) per tile."""
    candidate_docs = stage(
        lookup_join(
            candidates, nodes.select("node", "label", "rank.doc"), ["node"], "inner"
        )
    )
    node_texts = salted_lookup_join(
        candidate_docs, prefilter_by_key(texts, candidate_docs, "doc"), ["doc"], "tile"
    )
    return map_groups(
        node_texts.drop("doc"),
        "tile",
        partial(_build_spanning_forests, similarity),
        "a long, b long",
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct fingerprints of a text's shingles."""
    word_hashes = fingerprint_words(text.lower())
    fingerprints = np.sort(
        fingerprint_ngrams(word_hashes, min(shingle_words, len(word_hashes)))
    )
    return (
        fingerprints[find_run_boundaries(fingerprints)[:-1]]
        if len(fingerprints)
        else fingerprints
    )


def _compute_shingle_sets(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    shingle_sets = [
        _hash_shingles(text, similarity.shingle_words).view(np.int64)
        for text in batch["text"].to_pylist()
    ]
    return {
        "node": batch["node"],
        "label": batch["label"],
        "shingles": to_list_array(shingle_sets),
    }


def _compute_signatures(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    index = similarity.index
    multipliers = (
        np.random.RandomState(0).randint(
            2**32, size=(index.chunks * index.symbols, 1), dtype=np.uint32
        )
        | 1
    )
    shingle_sets = [
        _hash_shingles(text, similarity.shingle_words)
        for text in batch["text"].to_pylist()
    ]
    return {
        "doc": batch["doc"],
        "size": pc.binary_length(batch["text"]),
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "shingle_set": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": to_list_array(
            [
                index.pack(_compute_minhashes(shingles, multipliers))
                for shingles in shingle_sets
            ]
        ),
    }


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a hash of the minimum shingle value under each permutation (multiplication by an odd number)."""
    min_values = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE].astype(
            np.uint32
        )
        min_values = np.minimum(min_values, permuted.min(axis=1))
    return mix64(min_values.astype(np.uint64))


def _build_spanning_forests(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> dict:
    nodes, labels, neighbors, texts = (
        tiles[name].to_pylist() for name in ("node", "label", "partners", "text")
    )
    edges = {"a": [], "b": []}
    for start, stop in pairwise(find_run_boundaries(tiles["tile"].to_numpy())):
        row_by_node = {nodes[row]: row for row in range(start, stop)}
        shingle_sets = {
            row: _hash_shingles(texts[row], similarity.shingle_words)
            for row in range(start, stop)
        }
        parents: dict[int, int] = {}
        for row in range(start, stop):
            for other_row in map(row_by_node.get, neighbors[row]):
                roots = _find_root(parents, labels[row]), _find_root(
                    parents, labels[other_row]
                )
                if roots[0] != roots[1] and _meets_jaccard_threshold(
                    shingle_sets[row], shingle_sets[other_row], similarity.percent
                ):
                    parents[max(roots)] = min(roots)
                    edges["a"].append(labels[row])
                    edges["b"].append(labels[other_row])
    return edges


def _find_root(parents: dict[int, int], label: int) -> int:
    root = label
    while root in parents:
        root = parents[root]
    if root != label:
        parents[label] = root
    return root


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )

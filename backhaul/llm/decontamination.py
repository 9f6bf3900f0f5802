"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
)

from backhaul.llm.frames import left_join_sparse, with_doc_key, staged_result
from backhaul.llm.positional_index import PositionalIndex, extract_terms
from backhaul.operators.relational import with_join_hint
from backhaul.runtime import stage


@staged_result
def contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return one row per input row with its `doc` key, doc_id, n_words, n_hit, matched `spans` and sorted item_ids.

    A window is any `window_words` consecutive words of a benchmark row (item_id, text), or the whole text
    if it is shorter. A document word is a hit if it falls within a match of a window, allowing up to `slop`
    intervening words. Spans are sorted, disjoint [start, end) ranges of word positions.

    Null and empty texts have no words, in both documents and items. Duplicate item ids are listed once;
    items with a null id produce hits but aren't listed. Documents with null or duplicate ids are evaluated on
    their own text, and long documents are not truncated. An empty benchmark produces no hits, and an empty
    corpus produces no rows. Other columns are ignored.
    """
    windows = _build_word_windows(benchmark, window_words)
    phrases = stage(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrase_items = stage(
        windows.join(phrases, "terms").select("phrase_id", "item_id").distinct()
    )

    index = PositionalIndex.build(docs, phrases.select(explode("terms").alias("term")))
    matches = index.search(phrases, slop).join(
        with_join_hint(phrase_items), "phrase_id"
    )
    hits = matches.groupBy("doc").agg(
        array_distinct(flatten(collect_set(expr("sequence(start, end - 1)")))).alias(
            "positions"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    positions = coalesce("positions", array())
    return (
        index.lengths()
        .join(stage(hits), "doc", "left")
        .select(
            "doc",
            "doc.doc_id",
            "n_words",
            size(positions).cast("long").alias("n_hit"),
            _positions_to_spans(positions).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all input columns."""
    contaminated = contamination(docs, benchmark, window_words, slop).filter(
        "n_hit > 0"
    )
    return (
        left_join_sparse(
            with_doc_key(docs), contaminated.select("doc", "n_hit").distinct(), "doc"
        )
        .filter("n_hit IS NULL")
        .select("row.*")
    )


def _build_word_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", extract_terms(col("text")).alias("words")
    ).filter("size(words) > 0")
    starts = items.withColumn(
        "first",
        expr(f"explode(sequence(1, greatest(size(words) - {window_words:d} + 1, 1)))"),
    )
    return starts.select(
        "item_id", F.slice("words", "first", window_words).alias("terms")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions into maximal [start, end) spans."""
    next_positions = transform(positions, lambda position: position + 1)
    starts = array_except(positions, next_positions)
    ends = array_except(next_positions, positions)
    return arrays_zip(sort_array(starts).alias("start"), sort_array(ends).alias("end"))

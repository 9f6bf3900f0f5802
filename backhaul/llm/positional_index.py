"""A positional inverted index in Parquet, with exact phrase and proximity search using DataFrame joins."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from backhaul.llm.frames import doc_key, lower_ascii
from backhaul.operators.relational import fits_broadcast, lookup_join, with_join_hint
from backhaul.operators.sieve import BloomFilter
from backhaul.runtime import stage

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Sentinel term appended to each document. Its position equals the document's word count.
END_TERM = ""
# Postings near candidate matches are fetched in blocks of 2 ** _STRETCH_BITS positions.
_STRETCH_BITS = 5
# Approximate number of position blocks per broadcast batch.
_STRETCHES_PER_WAVE = 2**20


def extract_words(text: Column) -> Column:
    """Tokenize text into words, preserving case. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing ASCII letters only."""
    return extract_words(lower_ascii(text))


@dataclass(frozen=True)
class PositionalIndex:
    """A document-partitioned index of (term, doc, position, part) postings, where `part` is the partition id.

    This layout needs no shuffle to build and spreads a frequent term's posting list across all partitions.
    To persist an index, write out its `postings` and pass them back to the constructor.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> PositionalIndex:
        """Index all words, or only those in the vocabulary's `term` column, allowing a few false positives."""
        tokenized = docs.select(
            doc_key(), array_append(extract_words(col("text")), END_TERM).alias("words")
        )
        words = tokenized.select(
            "doc", posexplode_outer("words").alias("position", "word")
        )
        postings = words.select(
            lower_ascii(col("word")).alias("term"), "doc", "position"
        )
        if vocabulary is not None:
            sentinel = docs.sparkSession.range(1).select(lit(END_TERM).alias("term"))
            terms = stage(vocabulary.select("term").union(sentinel).distinct())
            postings = _prefilter_postings(postings, terms)
        return cls(
            stage(
                postings.sortWithinPartitions("term").withColumn(
                    "part", spark_partition_id()
                )
            )
        )

    def lengths(self) -> DataFrame:
        """Return (doc, n_words) for each indexed row."""
        return self.postings.filter(col("term") == END_TERM).selectExpr(
            "doc", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return (phrase_id, doc, start, end) matches for (phrase_id, terms) rows. Phrase ids must be unique.

        A match contains the terms in order with at most `slop` other words between them, so 0 finds exact
        phrases. Only the shortest match from each start is returned, and `end` is exclusive. A null or empty
        phrase matches nothing.

        Candidate starts come from the posting list of the phrase's rarest term, shifted by that term's offset.
        It is intersected with the second rarest term's list, once for all phrases sharing those two terms and
        their gap. Longer lists are read only near the remaining candidates; the rest is never shuffled.
        """
        query_terms = stage(self._by_rarity(phrases))
        rarest = query_terms.filter("rarity = 1")
        second_rarest = query_terms.filter("rarity = least(2, length)")
        anchors = rarest.join(
            second_rarest.selectExpr(
                "phrase_id", "term AS next_term", "offset AS next_offset"
            ),
            "phrase_id",
        )
        anchors = stage(
            anchors.withColumn(
                "lead", expr("struct(term, next_term, next_offset - offset AS gap)")
            )
        )
        distinct_anchors = stage(anchors.select("lead", "lead.term").distinct())
        pairs = (
            _prefilter_postings(self.postings, distinct_anchors.select("term"))
            .join(with_join_hint(distinct_anchors), "term")
            .selectExpr(
                "lead",
                "doc",
                "part",
                "position AS origin",
                "lead.next_term AS term",
                "lead.gap AS offset",
            )
        )
        second_postings = _prefilter_postings(
            self.postings, distinct_anchors.selectExpr("lead.next_term AS term")
        )
        pairs = _generate_probes(pairs, slop).join(
            second_postings, ["doc", "position", "term"], "left_semi"
        )
        candidates = pairs.select("lead", "doc", "part", "origin").join(
            with_join_hint(anchors), "lead"
        )
        candidates = candidates.groupBy(
            "phrase_id", "doc", expr("origin - offset AS origin")
        )
        candidates = stage(candidates.agg(F.min("part").alias("part")))

        probes = _generate_probes(
            candidates.join(with_join_hint(query_terms), "phrase_id"), slop
        )
        found = probes.join(
            self._around(probes), ["doc", "position", "term"], "left_semi"
        )
        return (
            _find_proximity_matches(found, slop)
            if slop
            else _find_phrase_matches(found)
        )

    def _around(self, probes: DataFrame) -> DataFrame:
        """Return the postings in the position blocks that contain the probes.

        Blocks are counted per partition and broadcast in batches of bounded size. Each batch reads only its
        own partition range, so the index is scanned once in total.
        """
        block_key = xxhash64("doc", "part", shiftright("position", _STRETCH_BITS))
        probed_blocks = stage(
            probes.select("part", block_key.alias("stretch")).distinct()
        )
        batches: dict[int, list[int]] = {}
        running_total = 0
        for partition, count in sorted(probed_blocks.groupBy("part").count().collect()):
            batches.setdefault(running_total // _STRETCHES_PER_WAVE, []).append(
                partition
            )
            running_total += count

        def fetch_batch(partitions: list[int]) -> DataFrame:
            in_batch = col("part").between(partitions[0], partitions[-1])
            blocks = broadcast(probed_blocks.filter(in_batch).select("stretch"))
            return stage(
                self.postings.filter(in_batch).join(
                    blocks, block_key == col("stretch"), "left_semi"
                )
            )

        return reduce(
            DataFrame.union, map(fetch_batch, batches.values()), self.postings.limit(0)
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into (phrase_id, length, offset, term, rarity) rows, ranking the rarest term as 1."""
        query_terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        query_postings = _prefilter_postings(
            self.postings, stage(query_terms.select("term").distinct())
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        term_counts = lookup_join(
            query_terms, query_postings.groupBy("term").count(), ["term"]
        )
        return term_counts.withColumn("rarity", row_number().over(rarity_window)).drop(
            "count"
        )


def _prefilter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter postings to staged terms without a shuffle. Large term sets use a Bloom filter, so allow false positives."""
    if fits_broadcast(terms):
        return postings.join(broadcast(terms), "term", "left_semi")
    return BloomFilter.measured(terms, "term").passed(postings)


def _generate_probes(candidates: DataFrame, slop: int) -> DataFrame:
    """Generate a row for each position within `slop` of a candidate term's expected position."""
    expected = col("origin") + col("offset")
    return candidates.withColumn(
        "position",
        explode(sequence(expected - slop, expected + slop)) if slop else expected,
    )


def _find_phrase_matches(found: DataFrame) -> DataFrame:
    matches = (
        found.groupBy("phrase_id", "doc", "origin", "length")
        .count()
        .filter("count = length")
    )
    return matches.selectExpr(
        "phrase_id", "doc", "origin AS start", "origin + length AS end"
    )


def _find_proximity_matches(found: DataFrame, slop: int) -> DataFrame:
    """Match greedily from each occurrence of the first term, taking the next occurrence of each subsequent term."""
    hits = sort_array(collect_list(struct("offset", "position"))).alias("hits")
    starts = found.groupBy("phrase_id", "doc", "origin", "length").agg(hits)
    starts = starts.withColumn(
        "start", explode(F.filter("hits", lambda hit: hit.offset == 0).position)
    )

    def extend_match(last: Column, hit: Column) -> Column:
        return when(
            (hit.offset == last.offset + 1) & (hit.position > last.position), hit
        ).otherwise(last)

    first_hit = struct(lit(0).alias("offset"), col("start").alias("position"))
    spans = starts.withColumn("last", aggregate("hits", first_hit, extend_match))
    matches = spans.filter(
        f"last.offset = length - 1 AND last.position - start < length + {slop:d}"
    )
    return matches.selectExpr(
        "phrase_id", "doc", "start", "last.position + 1 AS end"
    ).distinct()

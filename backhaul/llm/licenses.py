"""License detection using TF-IDF cosine similarity to templates, with inheritance from parent directories."""

from __future__ import annotations

import re
from collections.abc import Sequence

import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from backhaul.llm.frames import create_literal_table
from backhaul.llm.license_templates import TEMPLATES
from backhaul.operators.relational import (
    first_per_key,
    lookup_join,
    with_column_no_pushdown,
)
from backhaul.runtime import stage

# SPDX values for a declared license that matches no template, and for a bare "all rights reserved" notice.
UNKNOWN = "NOASSERTION"
PROPRIETARY = "LicenseRef-Proprietary"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
# Lowercase prefilter keywords. Every license statement is expected to contain at least one.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "released under",
    "public domain",
    "permission",
    "warrant",
    "commons",
)
# A passage shorter than this fraction of a license file may be a quotation, so it requires a near-verbatim match.
MAIN_SHARE, VERBATIM_SCORE = 0.2, 0.95
# An "all rights reserved" license file with at most this many words is too short to grant any rights.
NOTE_WORDS = 20

# The patterns below apply to a passage's space-joined tokens. A trailing ".0" is stripped from numbers.
WORD = r"\p{L}++|\d++(?:\.\d++)*+"
ZERO_FRACTION = r"(?<=\d)\.0\b"
# Licenses that differ only in version or restrictions have nearly identical text, so these markers must all match.
VARIANT_PATTERN = (
    r"(?<=\b(?:version|v|license|apache|bsd|by|sa|nc|nd|attribution|alike|sharealike|noncommercial|noderivatives) )"
    r"\d(?:\.\d+)?\b|\b(?:lesser|library general|affero|nc|nd|sa|(?:non)?commercial|sharealike|noderiv\w+"
    r"|endorse|advertising|evil)\b"
)
# A passage must also contain every license family name found in the template.
FAMILY_PATTERN = r"\b(?:mit|isc|apache|bsd|mozilla|eclipse|gnu|cc|commons)\b"
# Phrases indicating that a file declares a license.
STATEMENT_PATTERN = (
    r"\blicen[sc]ed under|\b(?:released|distributed|published|available) under (?:\S+ ){0,9}(?:licen|terms|\w?gpl|cc)"
    r"|\b(?:governed by|subject to|under the terms of) (?:\S+ ){0,9}licen|\bpermission is (?:hereby )?granted"
)
_SPDX_ID = r"\(*+\w[\w.-]*(?<=\w)\+?\)*+"
_SPDX_TAG = rf"(?i)SPDX-License-Identifier:[ \t]*+({_SPDX_ID}(?: +(?:AND|OR|WITH) +{_SPDX_ID})*+)"
_BREAK_MARKER = "|"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return doc_id, path, license, origin, score, inherited and inherited_from for each file (doc_id, path, text).

    A file's own license (origin "license_file" or "header") is its SPDX tag, unmodified. Without a tag, it
    comes from the longest passage that has a cosine similarity of at least `min_score` to a template with the
    same name, version and restrictions. Ties are broken by highest score, then by license name. For license
    files, any other licenses included verbatim are also reported, joined by " AND ". A license file or
    license statement that matches no template is UNKNOWN. Texts are scanned in full, regardless of length.

    `inherited` lists the licenses of the nearest enclosing directory that has license files, joined by
    " AND ", and `inherited_from` is that directory ("" for the root). A file with no license of its own falls
    back to `inherited`, with origin "inherited". If neither exists, a file that reserves all rights is
    PROPRIETARY; otherwise license and origin are null.

    Null or empty text declares no license, and a file without a path inherits none. Rows with null or
    duplicate IDs are evaluated by their own path and text. Empty input returns no rows. Other columns are ignored.
    """
    file_key = struct("doc_id", "path", xxhash64("text").alias("text_hash"))
    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    files = files.select(
        file_key.alias("file"), is_license_file.alias("is_license_file"), "text"
    )
    detected = stage(_detect_file_licenses(files, templates, min_score))
    folders = array_remove(split(regexp_replace("file.path", "[^/]*$", ""), "/"), "")
    declared = coalesce(
        "license", when(col("is_license_file"), coalesce("last_resort", lit(UNKNOWN)))
    )
    file_tree = stage(
        lookup_join(files.drop("text"), detected, ["file"]).withColumns(
            {"folders": folders, "license": declared}
        )
    )

    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("license").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .when(col("last_resort").isNotNull(), "header")
    )
    return lookup_join(
        file_tree, _resolve_inherited_licenses(file_tree), ["folders"]
    ).select(
        "file.doc_id",
        "file.path",
        coalesce("license", "inherited", "last_resort").alias("license"),
        origin.alias("origin"),
        "score",
        "inherited",
        "inherited_from",
    )


def _resolve_inherited_licenses(file_tree: DataFrame) -> DataFrame:
    """Resolve each directory's licenses from its nearest ancestor with license files, including itself."""
    licenses = array_join(sort_array(collect_set("license")), " AND ").alias(
        "inherited"
    )
    licensed_dirs = (
        file_tree.filter("is_license_file")
        .groupBy(col("folders").alias("ancestor"))
        .agg(licenses)
    )
    depths = (
        file_tree.select("folders")
        .distinct()
        .withColumn("depth", expr("explode(sequence(0, array_size(folders)))"))
    )
    ancestors = lookup_join(
        depths.withColumn("ancestor", F.slice("folders", 1, "depth")),
        licensed_dirs,
        ["ancestor"],
        "inner",
    )
    nearest = first_per_key(ancestors, ["folders"], [desc("depth")])
    return nearest.select(
        "folders", "inherited", array_join("ancestor", "/").alias("inherited_from")
    )


def _detect_file_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_score: float
) -> DataFrame:
    """Return license, score and last_resort for files with a license keyword, scoring each distinct passage once."""
    weights = stage(_compute_template_weights(files.sparkSession, templates))
    template_text = " ".join(
        re.sub(ZERO_FRACTION, "", text.lower()) for _, text in templates
    )
    passages = stage(
        _extract_passages(files, sorted(set(regex.findall(WORD, template_text))))
    )
    scores = _compute_cosine_similarities(
        passages.select("passage", "words").dropDuplicates(["passage"]), weights
    )
    best_matches = first_per_key(
        scores.filter(col("score") >= min_score),
        ["passage"],
        [desc("score"), "license"],
    )

    passage_text = array_join("words", " ")
    word_count = size("words")
    in_license_file = col("is_license_file")
    is_main = ~in_license_file | (word_count >= MAIN_SHARE * col("file_words"))
    is_verbatim = col("score") >= VERBATIM_SCORE
    match = when(
        is_verbatim | is_main & isnotnull("score"),
        struct(-word_count, -col("score"), "license", "score"),
    )
    reserves_rights = passage_text.contains("all rights reserved") & (
        ~in_license_file | (col("file_words") <= NOTE_WORDS)
    )
    file_matches = (
        lookup_join(passages, best_matches, ["passage"])
        .groupBy("file", "tag", "states_one")
        .agg(
            F.min(match).alias("best"),
            collect_set(when(in_license_file & is_verbatim, col("license"))).alias(
                "bundled"
            ),
            when(bool_or(reserves_rights), PROPRIETARY).alias("last_resort"),
        )
    )
    matched = array_join(
        sort_array(array_union("bundled", array("best.license"))), " AND "
    )
    license_name = coalesce(
        "tag", nullif(matched, lit("")), when(col("states_one"), UNKNOWN)
    ).alias("license")
    return file_matches.select(
        "file", license_name, expr("nvl2(tag, 1D, best.score) AS score"), "last_resort"
    )


def _compute_cosine_similarities(passages: DataFrame, weights: DataFrame) -> DataFrame:
    """Score each passage against every compatible template. Out-of-vocabulary terms get the minimum IDF."""
    terms = passages.select("passage", explode(_extract_terms("words")).alias("term"))
    idf = broadcast(weights.select("term", "idf").distinct())
    counts = terms.groupBy("passage", "term").count().join(idf, "term", "left")
    vectors = _to_unit_vectors(counts, coalesce("idf", lit(1.0)), "passage")
    weight_pairs = vectors.join(
        broadcast(weights.selectExpr("term", "template", "weight AS other")), "term"
    )
    score = F.round(F.sum(col("weight") * col("other")), 6).alias("score")

    template_markers = weights.selectExpr(
        "template", "license", "variants", "families AS needed"
    ).distinct()
    candidates = passages.withColumns(_extract_license_markers()).join(
        broadcast(template_markers), "variants"
    )
    candidates = candidates.filter(
        size(array_except("needed", "families")) == 0
    ).select("passage", "template", "license")
    return (
        weight_pairs.groupBy("passage", "template")
        .agg(score)
        .join(candidates, ["passage", "template"])
        .drop("template")
    )


def _extract_license_markers() -> dict[str, Column]:
    """Return expressions that extract variants (versions and restrictions) and license families from `words`."""
    return {
        name: sort_array(
            array_distinct(
                regexp_extract_all(array_join("words", " "), lit(pattern), 0)
            )
        )
        for name, pattern in (
            ("variants", VARIANT_PATTERN),
            ("families", FAMILY_PATTERN),
        )
    }


def _compute_template_weights(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build sparse TF-IDF vectors for the templates. IDF is computed over licenses, independent of the corpus."""
    if invalid_templates := [
        name
        for name, text in templates
        if not any(keyword in text.lower() for keyword in LICENSE_KEYWORDS)
    ]:
        raise ValueError(
            f"templates without any of {LICENSE_KEYWORDS} would never be looked for: {invalid_templates}"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    texts = create_literal_table(
        spark, rows, "template int, license string, text string"
    )
    tokenized = texts.withColumn("words", _tokenize(lower("text"))).withColumns(
        _extract_license_markers()
    )
    counts = tokenized.withColumn("term", explode(_extract_terms("words")))
    counts = counts.groupBy(
        "template", "license", "variants", "families", "term"
    ).count()
    licenses_per_term = size(collect_set("license").over(Window.partitionBy("term")))
    counts = counts.withColumn(
        "idf", 1 + log(len({name for name, _ in templates}) / licenses_per_term)
    )
    return _to_unit_vectors(counts, col("idf"), "template")


def _to_unit_vectors(counts: DataFrame, idf: Column, key: str) -> DataFrame:
    weight = (1 + log("count")) * idf
    return counts.withColumn(
        "weight", weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    )


def _extract_passages(files: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Extract passages that contain a license keyword, as tokens (`words`) and a digest (`passage`).

    A passage is a single line or sentence, or a run of them made up mostly of template vocabulary. License
    files also yield their full text and each pair of adjacent lines, to catch two-line titles. Each row includes
    the file's SPDX `tag`, its word count, and whether it contains a license statement (`states_one`).
    """

    def to_text_or_break(words: Column) -> Column:
        known_word_count = size(F.filter(words, lambda word: word.isin(vocabulary)))
        return when(
            3 * known_word_count >= 2 * size(words), array_join(words, " ")
        ).otherwise(_BREAK_MARKER)

    candidates = with_column_no_pushdown(files, "lowered", lower("text")).filter(
        _has_license_keyword(col("lowered"))
    )
    candidates = with_column_no_pushdown(
        candidates, "sentences", transform(split("lowered", r"\n|\. "), _tokenize)
    )
    sentences = transform("sentences", lambda words: array_join(words, " "))
    runs = split(
        array_join(transform("sentences", to_text_or_break), " "),
        re.escape(_BREAK_MARKER),
    )
    full_text = array(array_join(flatten("sentences"), " "))
    extra_passages = when(
        col("is_license_file"), concat(full_text, _pairs(array_remove(sentences, "")))
    ).otherwise(array())
    passage_texts = transform(
        F.filter(concat(sentences, runs, extra_passages), _has_license_keyword),
        lambda text: trim(text),
    )
    passages = transform(array_distinct(passage_texts), _tokenize)
    digest = unhex(md5(array_join("words", " ")))
    tag = when(
        col("lowered").contains("spdx"),
        nullif(regexp_extract("text", _SPDX_TAG, 1), lit("")),
    )
    metadata = {
        "tag": tag,
        "file_words": size(flatten("sentences")),
        "states_one": full_text[0].rlike(STATEMENT_PATTERN),
    }
    exploded = candidates.withColumns(metadata).select(
        "file", "is_license_file", *metadata, explode(passages).alias("words")
    )
    return exploded.withColumn("passage", digest)


def _has_license_keyword(lowered: Column) -> Column:
    return greatest(*(lowered.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _tokenize(lowered: Column) -> Column:
    return regexp_extract_all(regexp_replace(lowered, ZERO_FRACTION, ""), lit(WORD), 0)


def _extract_terms(words_col: str) -> Column:
    """Return unigrams and bigrams. Bigrams distinguish "version 2" from "version 3"."""
    return concat(words_col, _pairs(col(words_col)))


def _pairs(texts: Column) -> Column:
    next_texts = F.slice(texts, 2, size(texts))
    return array_compact(
        zip_with(texts, next_texts, lambda left, right: concat(left, lit(" "), right))
    )

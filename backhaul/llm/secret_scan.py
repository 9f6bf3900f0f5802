"""Secret scanning: regexes find candidates, and a random forest trained on labelled findings filters false positives."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from backhaul.llm.forest import Forest
from backhaul.llm.frames import left_join_sparse
from backhaul.operators.relational import with_column_no_pushdown
from backhaul.runtime import stage, staging_scope

# Words commonly used in identifiers, paths and placeholders.
DICTIONARY = tuple(
    """access account action address admin api app application array auth base buffer build cache change check
    class client code common component config connection content context control core count create data database
    default delete demo development document dummy element enter env error event example factory fake field file
    filter first form format function get group handler header here home image index info input insert instance
    item key last layer library line list load local log login main manager map message method model module name
    new node none null number object option order output package page param pass password path placeholder private
    process product production project property provider public query read record redacted replace request resource
    response result sample secret server service session set setting source start state static status store string
    system table template test text the this time todo token type update url user util value version view word
    write xxx your boolean confirm current forgot invalid must optional required reset undefined wrong""".split()
)
# Number of context characters captured on each side of a candidate.
CONTEXT_CHARACTERS = 48
MASK = "[SECRET]"

_KEY_CHARACTER = r"[\w+/-]"
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_JWT = r"eyJ[\w-]++\.[\w-]++\.[\w-]++"
_PASSWORD_KEYWORD = "(?:pass(?:word|wort|wd|phrase)?|pwd|kennwort)"
# A name and its value are separated by an assignment operator, the end of an XML tag, or a space after a CLI option.
_ASSIGNMENT_OPERATOR = r"""(?:["'\]]{0,2}[ \t]{0,32}(?:[:=>]|:=|=>)[ \t]{0,32})"""
_CREDENTIAL_LOOKBEHIND = rf"""(?<=(?i:(?:{_PASSWORD_KEYWORD}|secret|token|key){_ASSIGNMENT_OPERATOR}|--(?:password|token) )["'`]?)"""
_VALUE = r"""(?:(?<=")[^"\n]{4,200}+(?=")|(?<=')[^'\n]{4,200}+(?=')|(?<=>)[^\s<]{4,200}+(?=<)|[^\s"'`,;]{6,}+)"""
# The first lookbehind is a cheap pre-check that avoids evaluating the second for most words.
_ASSIGNED_SECRET = rf"""(?<=[:=>"'`\t]|[:=> \t] |ord |ken )(?![\s=>"'`]){_CREDENTIAL_LOOKBEHIND}{_VALUE}"""
_URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/]{3,200}(?=@)"
_LONG_TOKEN = rf"(?={_KEY_CHARACTER}{{16}})(?={_KEY_CHARACTER}{{20}}|{_KEY_CHARACTER}*\d){_KEY_CHARACTER}++={{0,2}}"
CANDIDATE_PATTERN = rf"(?<!{_KEY_CHARACTER})(?:{_PRIVATE_KEY}|{_JWT}|{_URL_PASSWORD}|{_ASSIGNED_SECRET}|{_LONG_TOKEN})"

# Key prefixes used by well-known issuers.
_ISSUER_PREFIX = r"^(AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|sk-|eyJ|-----BEGIN)"
_CREDENTIAL_KEYWORD = f"({_PASSWORD_KEYWORD}|secret|token|key|bearer|credentials?|auth)"
# Patterns for placeholder values and source code expressions.
_PLACEHOLDER = r"(?i)^[<{\[]|^[$%][{(]|^\$\w+$|your|here|example|change.?me|placeholder|redacted|dummy|xxx|\*\*\*"
_EXPRESSION = r"^[A-Za-z_]\w*+(\.[A-Za-z_]|[(\[])"
_NON_SECRET_KEYWORD = "(commit|sha[0-9]*|md5|hash|checksum|digest|integrity|etag|u?uid|id|revision|order|example|sample)"
_SAMPLE_PATH = r"(?i)(^|[/_.-])(tests?|examples?|samples?|docs?|fixtures?|mocks?|readme|lock|sum)([/_.-]|$)"
_CONFIG_PATH = r"(?i)(^|[/_.-])(env|config|settings|secrets?|credentials?|deploy|ya?ml|ini|properties|pem)([/_.-]|$)"


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the `probability` that the candidate is a secret to each (candidate, path, before, after) row."""
        featurized = with_column_no_pushdown(
            findings, "features", _build_features(self.dictionary)
        )
        return with_column_no_pushdown(
            featurized, "probability", self.forest.probability()
        ).drop("features")


def train_filter(
    labelled_findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_rows: int = 50_000,
    num_trees: int = 24,
    max_depth: int = 8,
) -> SecretFilter:
    """Train the filter on a deterministic sample of at most `max_rows` labelled findings.

    Requires the columns candidate, path, `before` and `after` (the context), and is_secret. Duplicates and
    rows with a null candidate or label are dropped. Raises ValueError if no rows remain.
    """
    columns = ["candidate", "path", "before", "after", "is_secret"]
    valid_findings = (
        labelled_findings.select(columns)
        .dropna(subset=["candidate", "is_secret"])
        .distinct()
    )
    sample = valid_findings.orderBy(xxhash64(*columns)).limit(max_rows)
    with staging_scope(labelled_findings.sparkSession):
        label = col("is_secret").cast("double").alias("label")
        examples = stage(
            sample.select(_build_features(dictionary).alias("features"), label)
        ).coalesce(1)
        if examples.isEmpty():
            raise ValueError("there are no labelled findings to learn from")
        return SecretFilter(
            Forest.fit(examples, num_trees, max_depth), tuple(dictionary)
        )


def find_secrets(
    docs: DataFrame, model: SecretFilter, path: str = "path", threshold: float = 0.5
) -> DataFrame:
    """Return one row per candidate: doc_id, path, start, end, candidate, before, after, probability and is_secret.

    [start, end) is a zero-based character range, and is_secret is true when probability >= `threshold`.
    After manual review, these rows can be passed to `train_filter`. `path` names the document path column,
    which may be nullable or missing. Null or empty texts and empty tables yield no candidates, and long
    texts are scanned in full. Rows are deduplicated on id, path and text; null and duplicate ids otherwise
    have no effect. Other columns are ignored.
    """
    scored = model.score(
        _extract_candidates(_with_file_key(docs, path))
    ).dropDuplicates(["file", "number"])
    end = F.sum(col("gap") + F.length("candidate")).over(
        Window.partitionBy("file").orderBy("number")
    )
    return scored.select(
        "file.doc_id",
        "path",
        (end - F.length("candidate")).alias("start"),
        end.alias("end"),
        *("candidate", "before", "after", "probability"),
        (col("probability") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: str = "path",
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret that `find_secrets` detects with `mask`, preserving all rows and columns.

    Null text stays null. Duplicate rows are retained and redacted identically.
    """
    files = _with_file_key(docs, path)
    prediction = struct("number", (col("probability") >= threshold).alias("is_secret"))
    secret_flags = sort_array(collect_set(prediction)).is_secret.alias("secrets")
    predictions = (
        model.score(_extract_candidates(files)).groupBy("file").agg(secret_flags)
    )
    joined = left_join_sparse(
        files, stage(predictions.filter(array_contains("secrets", True))), "file"
    )

    text = col("row.text")
    masked = transform(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0),
        lambda candidate, index: when(get("secrets", index), mask).otherwise(candidate),
    )
    rebuilt = array_join(
        zip_with(
            split(text, CANDIDATE_PATTERN), masked, lambda a, b: concat_ws("", a, b)
        ),
        "",
    )
    redacted = when(col("secrets").isNull(), text).otherwise(rebuilt)
    columns = [
        (redacted if name == "text" else col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return joined.select(columns)


def _with_file_key(docs: DataFrame, path: str) -> DataFrame:
    path_col = col(path) if path in docs.columns else lit(None)
    key = struct(
        "doc_id",
        path_col.cast("string").alias("path"),
        xxhash64("text").alias("text_hash"),
    )
    return docs.select(key.alias("file"), struct("*").alias("row"))


def _extract_candidates(files: DataFrame) -> DataFrame:
    """Extract each candidate with its match index (`number`), its context, and the length of the preceding `gap`."""
    matches = with_column_no_pushdown(
        files, "candidates", regexp_extract_all("row.text", lit(CANDIDATE_PATTERN), 0)
    )
    matches = with_column_no_pushdown(
        matches.filter("size(candidates) > 0"),
        "gaps",
        split("row.text", CANDIDATE_PATTERN),
    )
    return matches.select(
        "file", "gaps", posexplode("candidates").alias("number", "candidate")
    ).selectExpr(
        "file",
        "file.path",
        "number",
        "candidate",
        "length(gaps[number]) AS gap",
        f"right(gaps[number], {CONTEXT_CHARACTERS}) AS before",
        f"left(gaps[number + 1], {CONTEXT_CHARACTERS}) AS after",
    )


def _build_features(dictionary: Sequence[str]) -> Column:
    """Build a feature vector from a finding's length, character transitions, dictionary coverage, path and context."""
    candidate = col("candidate")
    length = greatest(F.length(candidate), lit(1))
    path, before, after = (
        coalesce(name, lit("")) for name in ("path", "before", "after")
    )
    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )

    def compute_coverage(pattern: str, text: Column = candidate) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    features = [
        length,
        regexp_count(candidate, lit(r"[A-Z]?[a-z]+|[A-Z]+|\d+|[^A-Za-z\d]+")) / length,
        compute_coverage(r"(?i)[b-df-hj-np-tv-xz]{4,}"),
        compute_coverage(r"(.)(?=\1)"),
        compute_coverage(r"\d"),
        compute_coverage("[A-Z]"),
        compute_coverage(r"[^A-Za-z\d]"),
        compute_coverage(dictionary_pattern, lower(candidate)),
        candidate.rlike(_ISSUER_PREFIX),
        path.rlike(_SAMPLE_PATH),
        path.rlike(_CONFIG_PATH),
        candidate.rlike(_PLACEHOLDER),
        candidate.rlike(_EXPRESSION),
        before.rlike(rf"(?i)({_PASSWORD_KEYWORD}\W+|://[^\s/:@]*:)$"),
        before.rlike(rf"(?i)({_CREDENTIAL_KEYWORD}( is)?\W+|://[^\s/:@]*:)$"),
        before.rlike(rf"(?i)(?<![a-z]){_NON_SECRET_KEYWORD}\W{{1,5}}$"),
        concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![a-z]){_CREDENTIAL_KEYWORD}(?![a-z])"
        ),
        concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![a-z]){_NON_SECRET_KEYWORD}(?![a-z])"
        ),
    ]
    return array(*(feature.cast("double") for feature in features))

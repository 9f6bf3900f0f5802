"""When matches exceed the prefilter's size limit, results are unchanged and text is shuffled a fixed number of times."""

from random import Random

import pytest

from backhaul.llm.decontamination import drop_contaminated
from backhaul.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from backhaul.llm.substring_dedup import remove_repeated_passages
from backhaul.operators.sieve import MAX_BYTES_CONFIG_KEY
from backhaul.runtime import stage
from tests.llm.corpora import to_multiset, make_df
from tests.support import configured, work_done

NO_PREFILTER_CONF = {
    MAX_BYTES_CONFIG_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# Long random words keep these synthetic texts incompressible and much larger than their keys and signatures.
RANDOM = Random(5)
TEXTS = [" ".join(RANDOM.randbytes(200).hex() for _ in range(100)) for _ in range(200)]
TEXTS += [TEXTS[0], f"{TEXTS[1]} edited", None, ""]
TEXT_BYTES = sum(len(text or "") for text in TEXTS)


def groups(docs):
    return (
        near_duplicate_groups(docs).filter("NOT kept").select("doc_id", "component_id")
    )


def kept_copies(docs):
    return drop_near_duplicates(docs).selectExpr("doc_id", "length(text)")


def removed_words(docs):
    return (
        remove_repeated_passages(docs)
        .filter("n_removed > 0")
        .select("doc_id", "n_removed")
    )


def clean(docs):
    benchmark_df = make_df(
        [("item", " ".join(TEXTS[2].split()[40:55]))], "item_id string, text string"
    )
    return drop_contaminated(docs, benchmark_df).selectExpr("doc_id", "length(text)")


def expected_lengths_excluding(*ids):
    return [
        (doc_id, None if text is None else len(text))
        for doc_id, text in enumerate(TEXTS)
        if doc_id not in ids
    ]


@pytest.mark.parametrize(
    "operator, expected, shuffles",
    [
        (groups, [(200, 0), (201, 1)], 1),
        (kept_copies, expected_lengths_excluding(200, 201), 2),
        (removed_words, [(0, 100), (1, 100), (200, 100), (201, 100)], 2),
        (clean, expected_lengths_excluding(2), 1),
    ],
)
def test_results_are_correct_and_shuffle_is_bounded_without_prefilter(
    spark, operator, expected, shuffles
):
    docs = stage(make_df(enumerate(TEXTS), "doc_id long, text string"))
    with configured(spark, NO_PREFILTER_CONF), work_done(spark) as metrics:
        assert to_multiset(operator(docs)) == to_multiset(expected)
    assert metrics["shuffleBytesWritten"] < (shuffles + 0.25) * TEXT_BYTES

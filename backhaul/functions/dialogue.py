"""Rule-based extraction of remedy proposals, refusals and answers from helpdesk messages.

Matching is conservative. A remedy counts as proposed only in a clause that requests, grants or suggests it.
A clause counts as an answer only if it is bare, meaning it contains only yes, no and filler words and so
can't refer to another topic. Unrecognised wording is therefore never treated as consent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_repeat,
    coalesce,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from backhaul.functions import wording
from backhaul.functions.documents import evaluate_once
from backhaul.functions.numbers import MONEY_TYPE

_QUOTES_AND_SIGNATURE = r"(?m)^[ \t]*>.*|^-- ?$(?s:.*)"
_SENTENCE_BREAK = r"(?<=[.!?])\s+|[\r\n]+"
_CLAUSE_BREAK = (
    r"[,;](?![\d-])|(?<!\d)[,;]| [-–—] | (?:aber|sondern|und|but|and) "
    r"| (?=(?:because|since|although|if|which|(?:as|that) (?:i|we|you|it|the|did|was|never))\b)"
)
_ALTERNATIVE = r"\b(?:oder|or|nor)\b"
_NUMBER = r"\d++(?:[.,]\d{3})*+(?:[.,]\d{1,2})?"
_EURO_AMOUNT = rf"(?<![\d.,]){_NUMBER}(?=(,-)? ?(€|eur))|(?<=(€|eur) ?){_NUMBER}"
_ANY_REMEDY = "|".join(wording.REMEDIES.values())

_ANSWERS = (wording.ASSENT, wording.YES, wording.NO, wording.NEGATION, *wording.CHOICES)
_FILLER = (
    wording.DESTINATION,
    wording.DEGREE,
    wording.GERMAN_FILLER,
    wording.ENGLISH_FILLER,
)
_NON_CONTENT_TOKEN = "|".join((r"\W", r"\b\w{1,8}n't\b", *_ANSWERS, *_FILLER))
_BARE_ANSWER = rf"\A(?:{_NON_CONTENT_TOKEN})*+\z"
_BARE_ANSWER_WITH_TERMS = (
    rf"\A(?:\b\w{{0,20}}?(?:{_ANY_REMEDY})\w*+|\d|eur(?:os?)?|{_NON_CONTENT_TOKEN})*+\z"
)


def sentences(text: Column) -> Column:
    """Split a message into sentence structs, excluding quoted text and the signature.

    Each struct includes the original text (`written`), its normalised form (`plain`) and its `clauses`.
    Normalisation lower-cases the text, replaces reassurances with affirmatives, removes salutations and
    concessions, and rewrites "A rather than B" as "A, not B".
    """

    def parse_sentence(sentence: Column) -> Column:
        normalised = regexp_replace(sentence, f"(?U){wording.SALUTATION}", "")
        normalised = translate(lower(normalised), "’\N{NO-BREAK SPACE}", "' ")
        for replacement, pattern in wording.REASSURANCES.items():
            normalised = regexp_replace(normalised, pattern, replacement)
        normalised = regexp_replace(normalised, f"(?U){wording.CONCESSION}", "")

        def build_sentence_struct(normalised: Column) -> Column:
            return _build_struct(
                written=sentence,
                plain=normalised,
                clauses=split(normalised, _CLAUSE_BREAK),
                asks=normalised.contains("?"),
                hedged=normalised.contains("?")
                | _matches_pattern(normalised, wording.CONDITION),
            )

        return evaluate_once(
            regexp_replace(normalised, wording.PREFERENCE, "$1$2, not"),
            build_sentence_struct,
        )

    return transform(
        split(regexp_replace(text, _QUOTES_AND_SIGNATURE, ""), _SENTENCE_BREAK),
        parse_sentence,
    )


def extract_statements(parsed_sentences: Column) -> Column:
    """Extract the statements for or against a remedy, in message order.

    Each statement is a struct of remedy, amount, wanted, firm, hedged and evidence. The remedy is null if
    only an amount is proposed. A negation applies to its whole clause, and an amount is assigned to the
    adjacent remedy. `firm` marks a commitment by the sender; `hedged` marks a question or condition.
    """

    def extract_from_sentence(sentence: Column) -> Column:
        def extract_from_clause(clause: Column) -> Column:
            def extract_terms(option: Column) -> Column:
                names = [
                    when(_matches_pattern(option, pattern), name)
                    for name, pattern in wording.REMEDIES.items()
                ]
                amount_only = array_repeat(
                    lit(None).cast("string"),
                    _extract_euro_amount(option).isNotNull().cast("int"),
                )
                remedies = when(
                    _matches_pattern(option, _ANY_REMEDY), array_compact(array(*names))
                ).otherwise(amount_only)
                return transform(
                    remedies,
                    lambda remedy: _build_struct(
                        remedy=remedy, amount=_extract_euro_amount(option)
                    ),
                )

            def build_statements(stance: Column) -> Column:
                terms = flatten(transform(split(clause, _ALTERNATIVE), extract_terms))
                flags = {
                    "wanted": stance != "against",
                    "firm": stance == "firm",
                    "hedged": sentence.hedged,
                }
                return transform(
                    when(stance.isNotNull(), terms),
                    lambda term: _build_struct(
                        remedy=term.remedy,
                        amount=term.amount,
                        **flags,
                        evidence=sentence.written,
                    ),
                )

            return evaluate_once(_classify_stance(clause), build_statements)

        return flatten(array_compact(transform(sentence.clauses, extract_from_clause)))

    relevant_sentences = F.filter(
        parsed_sentences,
        lambda sentence: _matches_pattern(sentence.plain, f"{_ANY_REMEDY}|€|eur"),
    )
    return flatten(transform(relevant_sentences, extract_from_sentence))


def proposals(statements: Column) -> Column:
    """Return one statement per remedy proposed in a message, with the last amount mentioned for it.

    A standalone amount is assigned to the remedy if exactly one is proposed. If none is proposed, the amount
    becomes a proposal of its own.
    """

    def deduplicate_by_remedy(proposed: Column) -> Column:
        def select_statement(remedy: Column, remedies: Column) -> Column:
            candidates = F.filter(
                proposed,
                lambda stmt: coalesce(stmt.remedy == remedy, size(remedies) == 1),
            )
            with_amount = F.filter(candidates, lambda stmt: stmt.amount.isNotNull())
            return coalesce(
                try_element_at(with_amount, lit(-1)), get(candidates, 0)
            ).withField("remedy", remedy)

        def build_proposals(remedies: Column) -> Column:
            remedy_proposals = transform(
                remedies, lambda remedy: select_statement(remedy, remedies)
            )
            return when(size(remedies) > 0, remedy_proposals).otherwise(
                F.slice(proposed, -1, 1)
            )

        return evaluate_once(
            array_distinct(array_compact(proposed.remedy)), build_proposals
        )

    return evaluate_once(
        F.filter(statements, lambda stmt: stmt.wanted), deduplicate_by_remedy
    )


def refusals(statements: Column) -> Column:
    """Return a message's first statement against each remedy."""

    def get_first_refusal(remedy: Column) -> Column:
        return get(
            F.filter(statements, lambda stmt: ~stmt.wanted & (stmt.remedy == remedy)), 0
        )

    return array_compact(transform(lit(list(wording.REMEDIES)), get_first_refusal))


def classify_answer(parsed_sentences: Column) -> Column:
    """Classify a message's answer independently of any remedy, as `kind` and `evidence`; null if there is none.

    The highest-priority match is used, in this order: withdrawal, decline, choice 1, choice 2, no, assent,
    later, yes. A plain yes counts only if its sentence has no other content.
    """
    kinds = lit(
        [
            "withdrawal",
            "decline",
            "choice 1",
            "choice 2",
            "no",
            "assent",
            "later",
            "yes",
        ]
    )

    def rank_sentence(sentence: Column) -> Column:
        def compute_rank(answer_clauses: Column) -> Column:
            def any_clause_matches(pattern: str) -> Column:
                return exists(
                    answer_clauses, lambda clause: _matches_pattern(clause, pattern)
                )

            def is_negative(clause: Column) -> Column:
                without_no = regexp_replace(clause, wording.NO, "")
                return _matches_pattern(
                    without_no, wording.NEGATION
                ) & ~_matches_pattern(clause, wording.DEFERRAL)

            is_unhedged = ~sentence.hedged
            is_decline = is_unhedged & exists(answer_clauses, is_negative)
            is_standalone = (
                is_unhedged
                & (size(answer_clauses) == size(sentence.clauses))
                & ~_matches_pattern(sentence.plain, wording.IRONY)
            )
            conditions = (
                _matches_pattern(sentence.plain, wording.WITHDRAWAL)
                | any_clause_matches(wording.AFTER_ALL) & is_decline,
                is_decline,
                *(
                    is_unhedged & any_clause_matches(pattern)
                    for pattern in (*wording.CHOICES, wording.NO, wording.ASSENT)
                ),
                _matches_pattern(sentence.plain, wording.DEFERRAL),
                is_standalone & any_clause_matches(wording.YES),
            )
            return coalesce(
                *[when(condition, rank) for rank, condition in enumerate(conditions)]
            )

        answer_clauses = F.filter(sentence.clauses, _is_answer_candidate)
        return _build_struct(
            rank=evaluate_once(answer_clauses, compute_rank), evidence=sentence.written
        )

    answers = F.filter(
        transform(parsed_sentences, rank_sentence),
        lambda answer: answer.rank.isNotNull(),
    )
    return evaluate_once(
        array_min(answers),
        lambda best: _build_struct(kind=get(kinds, best.rank), evidence=best.evidence),
    )


def asks_aside(parsed_sentences: Column, statements: Column) -> Column:
    """Check whether any sentence asks a question unrelated to the message's proposals."""

    def is_unrelated_question(sentence: Column) -> Column:
        is_about_consent = _matches_pattern(
            sentence.plain,
            "|".join((wording.ASSENT, wording.YES, wording.ASKS_FOR_CHOICE)),
        )
        has_proposal = array_contains(statements.evidence, sentence.written)
        return (
            sentence.asks
            & ~has_proposal
            & ~(is_about_consent & _matches_pattern(sentence.plain, _BARE_ANSWER))
        )

    return exists(parsed_sentences, is_unrelated_question)


def _is_answer_candidate(clause: Column) -> Column:
    """Check whether a clause is a bare answer. Non-answers and deferrals qualify only if they contain a negation."""
    is_non_answer = _matches_pattern(clause, f"{wording.NON_ANSWER}|{wording.DEFERRAL}")
    return _matches_pattern(clause, _BARE_ANSWER) & (
        ~is_non_answer | _matches_pattern(clause, wording.NEGATION)
    )


def _classify_stance(clause: Column) -> Column:
    """Classify a clause's stance on its remedy as against, firm or suggested; null if it is only mentioned.

    A clause with only a remedy name and filler, as in "A voucher, please", is firm unless it merely
    describes what something is.
    """
    has_remedy = _matches_pattern(clause, _ANY_REMEDY)
    is_negated = _matches_pattern(clause, wording.NEGATION) & ~_matches_pattern(
        clause, wording.RHETORICAL
    )
    is_irrelevant = ~has_remedy & (
        is_negated
        | _matches_pattern(clause, wording.FEES)
        | _extract_euro_amount(clause).isNull()
    )
    is_affirmative = _matches_pattern(clause, f"{wording.ASSENT}|{wording.YES}")
    return (
        when(
            is_irrelevant
            | _matches_pattern(clause, wording.MENTION)
            | _matches_pattern(clause, wording.DEFERRAL),
            None,
        )
        .when(
            is_negated
            | _matches_pattern(clause, f"{wording.WITHDRAWAL}|{wording.DISMISSAL}"),
            "against",
        )
        .when(_matches_pattern(clause, wording.IN_GENERAL), None)
        .when(_matches_pattern(clause, wording.COMMITMENT), "firm")
        .when(
            _matches_pattern(clause, f"{wording.SUGGESTION}|{wording.RHETORICAL}"),
            "suggested",
        )
        .when(
            _matches_pattern(clause, _BARE_ANSWER_WITH_TERMS)
            & (is_affirmative | ~_matches_pattern(clause, r"\b(?:is|ist|s)\b")),
            "firm",
        )
    )


def _build_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(f"(?U){pattern}")


def _extract_euro_amount(clause: Column) -> Column:
    """Extract the first euro amount, in German or English number format."""
    amount_text = regexp_replace(
        regexp_extract(clause, _EURO_AMOUNT, 0), r"[.,](?=\d{3})", ""
    )
    return translate(amount_text, ",", ".").try_cast(MONEY_TYPE)

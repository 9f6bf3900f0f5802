"""Extract customer agreements from ticket messages and suggest case resolutions."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from backhaul import codes
from backhaul.functions import dialogue
from backhaul.functions.documents import evaluate_once
from backhaul.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE
from backhaul.functions.text import lookup_value
from backhaul.operators.relational import (
    with_running_max,
    lookup_join,
    repartition_small_scan,
    with_column_no_pushdown,
)
from backhaul.runtime import stage

# Maps each dialogue role to its counterpart.
_OPPOSITE_ROLE = {
    codes.ROLE_AGENT: codes.ROLE_CUSTOMER,
    codes.ROLE_CUSTOMER: codes.ROLE_AGENT,
}
_NEVER = -(2**63)


def agreements(messages: DataFrame) -> DataFrame:
    """Return one row per ticket with its latest proposal's `remedy`, `state`, `amount`, `turn` and `evidence`.

    The state is "agreed" if the other party accepted, "refused" if the proposal was declined or withdrawn,
    and "offered" or "requested" otherwise. A different amount counts as a counter-proposal. `turn` and
    `evidence` identify the deciding message and sentence. Tickets with no proposal get the state "none"
    and nulls in the remaining columns.

    The result uses only message text, never case data, and is advisory for staff. Every step is an aggregation
    or a split scan, so a ticket skewed by a mail loop is never processed in a single task.
    """
    stances = stage(_extract_stances(_extract_dialogue_acts(messages)))
    current = lookup_join(
        stances, _get_latest_terms(stances), ["ticket_id", "remedy"], "inner"
    ).filter("turn >= since")
    tickets = messages.select("ticket_id").distinct()
    return tickets.join(_resolve_outcomes(current), "ticket_id", "left").fillna(
        {"state": "none"}
    )


def evaluate_agreements(ticket_agreements: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute precision and recall against staff-recorded resolutions, per remedy and overall (`all`).

    A ticket is labelled if it has messages and exactly one case, which is either resolved with a remedy or
    still waiting for the customer. Extraction uses no labels, so every labelled ticket is held-out data.
    """
    resolution_to_remedy = {
        resolution: remedy for remedy, resolution in codes.RESOLUTIONS.items()
    }
    labels = cases.groupBy("ticket_id").agg(
        count("*").alias("cases"),
        F.max(lookup_value(col("resolution"), resolution_to_remedy)).alias("recorded"),
        bool_or(col("status") == codes.CASE_CUSTOMER_CONTACTED).alias("waiting"),
    )
    predictions = ticket_agreements.selectExpr(
        "ticket_id", "if(state = 'agreed', remedy, NULL) AS found"
    )
    labelled = predictions.join(
        labels.filter("cases = 1 AND (waiting OR recorded IS NOT NULL)"), "ticket_id"
    )
    exploded = labelled.withColumn("remedy", explode(lit([*codes.RESOLUTIONS, "all"])))
    counts = exploded.groupBy("remedy").agg(
        expr(
            "count_if(recorded IS NOT NULL AND remedy IN (recorded, 'all')) AS recorded"
        ),
        expr("count_if(found IS NOT NULL AND remedy IN (found, 'all')) AS agreed"),
        expr("count_if(found = recorded AND remedy IN (found, 'all')) AS confirmed"),
    )
    metrics = {
        "precision": try_divide("confirmed", "agreed"),
        "recall": try_divide("confirmed", "recorded"),
    }
    return counts.withColumns(metrics)


def suggested_resolutions(
    cases: DataFrame, links: DataFrame, ticket_agreements: DataFrame
) -> DataFrame:
    """Return the `link` status of each unresolved case with a ticket, plus the agreement if the link is usable.

    Unconfirmed and shared tickets get no suggestion, since another case's agreement is worse than none.
    Agreed refunds are compared with the proposed refund and the shop's maximum.
    """
    case_counts = cases.groupBy("ticket_id").agg(count("*").alias("cases_on_ticket"))
    unresolved = cases.filter("ticket_id IS NOT NULL AND resolution IS NULL")
    link_status = when(col("verdict") != "confirmed", "unconfirmed").when(
        col("cases_on_ticket") > 1, "shared"
    )
    linked = lookup_join(
        unresolved.join(links.select("receipt_id", "verdict"), "receipt_id"),
        case_counts,
        ["ticket_id"],
    )
    linked = linked.withColumn("link", link_status.otherwise("usable"))
    accepted = ticket_agreements.filter("state = 'agreed'").withColumn(
        "link", lit("usable")
    )
    refund = when(col("remedy") == "refund", col("amount"))
    return lookup_join(linked, accepted, ["ticket_id", "link"]).select(
        "receipt_id",
        "ticket_id",
        "link",
        lookup_value(col("remedy"), codes.RESOLUTIONS).alias("suggested_resolution"),
        col("amount").alias("agreed_amount"),
        "evidence",
        (refund - col("proposed_refund")).cast(MONEY_TOTAL_TYPE).alias("difference"),
        (refund > col("refund_options.maximum")).alias("over_maximum"),
    )


def _extract_dialogue_acts(messages: DataFrame) -> DataFrame:
    """Extract each message's dialogue acts and add context from earlier turns.

    The context is the `topic` (the most recently proposed remedies) and each role's latest turn per event type.
    """
    utterances = repartition_small_scan(messages, "turn").filter(
        col("role").isin(*_OPPOSITE_ROLE) & col("text").rlike(r"\S")
    )
    for name, value in _dialogue_columns().items():
        utterances = with_column_no_pushdown(utterances, name, value)
    acts = utterances.select("ticket_id", "turn", "role", "move.*").distinct()

    kind = col("answer.kind")
    proposed_remedies = array_compact("proposals.remedy")
    events = {
        "proposed": size("proposals") > 0,
        "asked": col("asks_aside"),
        "answered": (kind != "later") | (size("refusals") > 0),
        "wrote": lit(True),
    }
    history = {
        f"{role}_{event}": when((col("role") == role) & condition, col("turn"))
        for role in _OPPOSITE_ROLE
        for event, condition in events.items()
    }
    history["withdrawn"] = when(kind == "withdrawal", col("turn"))
    history["topic"] = when(
        size(proposed_remedies) > 0, struct("turn", proposed_remedies.alias("remedies"))
    )
    return with_running_max(acts, "ticket_id", "turn", history).fillna(
        _NEVER, list(history)[:-1]
    )


def _extract_stances(acts: DataFrame) -> DataFrame:
    """Return one row per stance for or against a remedy, with non-exclusive `proposes`, `accepts` and `firm` flags.

    An answer that names no remedy refers to the other party's open proposal, unless it answers a later question.
    A bare yes or no must also be the first answer to that proposal, with no change of subject in between.
    """

    def last_turn(event: str, same_role: bool) -> Column:
        by_agent = (col("role") == codes.ROLE_AGENT) == same_role
        return when(by_agent, col(f"{codes.ROLE_AGENT}_{event}")).otherwise(
            col(f"{codes.ROLE_CUSTOMER}_{event}")
        )

    proposed_at = last_turn("proposed", False)
    asked_at = last_turn("asked", False)
    self_asked_at = last_turn("asked", True)
    is_open = (proposed_at > last_turn("proposed", True)) & (
        proposed_at >= col("withdrawn")
    )
    subject_changed = (asked_at >= proposed_at) | (self_asked_at > proposed_at) & (
        last_turn("wrote", False) > self_asked_at
    )
    raw_kind = col("answer.kind")
    answers_proposal = when(
        raw_kind.isin("yes", "no"),
        ~subject_changed & (last_turn("answered", True) < proposed_at),
    ).otherwise(asked_at <= greatest(proposed_at, last_turn("wrote", True)))
    kind = when((raw_kind == "withdrawal") | is_open & answers_proposal, raw_kind)
    topic = col("topic.remedies")
    sole_topic = when(size(topic) == 1, topic)
    no_statements = size("proposals") + size("refusals") == 0
    implied_remedies = (
        when(kind == "withdrawal", topic)
        .when(kind.isin("decline", "no"), array_except(topic, col("proposals.remedy")))
        .when(~no_statements, None)
        .when(kind.isin("assent", "yes"), sole_topic)
        .when(kind == "choice 1", F.slice(topic, 1, 1))
        .when(kind == "choice 2", F.slice(topic, 2, 1))
    )

    def build_stance(
        remedy: Column,
        wanted: Column,
        amount: Column,
        evidence: Column,
        **flags: Column,
    ) -> Column:
        fields = {
            "remedy": remedy,
            "wanted": wanted,
            "amount": amount.cast(MONEY_TYPE),
            "evidence": evidence,
        }
        fields |= {name: wanted & value for name, value in flags.items()}
        return struct(*[value.alias(name) for name, value in fields.items()])

    def to_explicit_stance(statement: Column) -> Column:
        remedy = coalesce(statement.remedy, get(sole_topic, 0))
        amount = when(statement.wanted, statement.amount)
        accepts = (
            ~statement.hedged
            & (size("proposals") == 1)
            & (statement.firm | ~col("asks"))
        )
        flags = {
            "proposes": lit(True),
            "accepts": accepts,
            "firm": accepts & statement.firm,
        }
        return build_stance(
            remedy, statement.wanted, amount, statement.evidence, **flags
        )

    def to_implicit_stance(remedy: Column) -> Column:
        flags = {
            "proposes": raw_kind.startswith("choice"),
            "accepts": lit(True),
            "firm": lit(True),
        }
        return build_stance(
            remedy,
            ~raw_kind.isin("withdrawal", "decline", "no"),
            lit(None),
            col("answer.evidence"),
            **flags,
        )

    stances = concat(
        transform(concat("refusals", "proposals"), to_explicit_stance),
        coalesce(transform(implied_remedies, to_implicit_stance), array()),
    )
    with_stances = acts.withColumn(
        "all", F.filter(stances, lambda stance: stance.remedy.isNotNull())
    )
    options = F.filter("all", lambda stance: stance.proposes).remedy.alias("options")
    exploded = with_stances.select(
        "ticket_id",
        "turn",
        "role",
        options,
        posexplode_outer("all").alias("place", "stance"),
    )
    return exploded.filter("stance IS NOT NULL").select("*", "stance.*").drop("stance")


def _get_latest_terms(stances: DataFrame) -> DataFrame:
    """Return each ticket's latest proposed remedy, its `proposed_at` turn, and the turn its terms start (`since`).

    Terms restart on a refusal or a change of remedy or amount. `haggled` marks a restart due to the amount.
    """
    turn = col("turn")
    remedy = col("remedy")
    amount = col("amount")
    prices = {
        name: max_by(amount, when((remedy == name) & amount.isNotNull(), turn))
        for name in codes.RESOLUTIONS
    }
    latest = F.max(struct("turn", "place", "remedy"))
    price = coalesce(
        *[when(latest.remedy == name, value) for name, value in prices.items()]
    )
    terms = stances.filter("proposes").groupBy("ticket_id")
    terms = terms.agg(
        latest.remedy.alias("last"),
        latest.turn.alias("proposed_at"),
        price.alias("price"),
    )

    is_latest_remedy = remedy == col("last")
    refused_at = F.max(
        when(is_latest_remedy & ~col("wanted") & (turn <= col("proposed_at")), turn)
    )
    replaced_at = F.max(
        when(col("proposes") & ~array_contains("options", col("last")), turn + 1)
    )
    repriced_at = F.max(when(is_latest_remedy & (amount != col("price")), turn + 1))
    start_turn = greatest(refused_at, replaced_at, repriced_at, lit(_NEVER))
    return (
        lookup_join(stances, terms, ["ticket_id"], "inner")
        .groupBy("ticket_id", "last", "proposed_at")
        .agg(
            start_turn.alias("since"),
            start_turn.eqNullSafe(repriced_at).alias("haggled"),
        )
        .withColumnRenamed("last", "remedy")
    )


def _resolve_outcomes(current_stances: DataFrame) -> DataFrame:
    """Aggregate the stances on each ticket's latest terms into one outcome row.

    An acceptance must follow the other party's proposal. If there is an amount, it must follow the message
    that states the amount, unless the agent granted it outright. A refusal holds unless the same party later accepts.
    """
    message_ref = struct("turn", "evidence")
    has_amount = isnotnull("amount")

    def message_by(role: str, condition: Column | str) -> Column:
        return when(
            (col("role") == role)
            & (expr(condition) if isinstance(condition, str) else condition),
            message_ref,
        )

    def keep_if_after(message: Column, other: Column) -> Column:
        return when(message.turn > other.turn, message)

    agent_granted = count(message_by(codes.ROLE_AGENT, col("firm") & has_amount)) > 0
    amount_needs_acceptance = bool_or(has_amount) & (col("haggled") | ~agent_granted)

    def find_proposal(role: str, agg_fn: Callable[[Column], Column]) -> Column:
        return when(
            amount_needs_acceptance, agg_fn(message_by(role, has_amount))
        ).otherwise(agg_fn(message_by(role, "proposes")))

    acceptances, refusals = [], []
    for role, other_role in _OPPOSITE_ROLE.items():
        accepted, refused = message_by(role, "accepts"), F.max(
            message_by(role, "NOT wanted AND turn > proposed_at")
        )
        acceptances.append(
            coalesce(
                *[
                    keep_if_after(agg_fn(accepted), find_proposal(other_role, F.min))
                    for agg_fn in (F.min, F.max)
                ]
            )
        )
        refusals.append(when(keep_if_after(F.max(accepted), refused).isNull(), refused))
    decisions = {
        "refused": least(*refusals),
        "agreed": least(*acceptances),
        "offered": find_proposal(codes.ROLE_AGENT, F.max),
        "requested": find_proposal(codes.ROLE_CUSTOMER, F.max),
    }
    outcomes = current_stances.groupBy("ticket_id", "remedy", "haggled").agg(
        F.max("amount").alias("amount"),
        *[message.alias(state) for state, message in decisions.items()],
    )
    state = coalesce(*[when(isnotnull(name), name) for name in decisions])
    decision = coalesce(*decisions)
    evidence_columns = [decision[name].alias(name) for name in ("turn", "evidence")]
    return outcomes.select(
        "ticket_id", "remedy", state.alias("state"), "amount", *evidence_columns
    )


@cache
def _dialogue_columns() -> dict[str, Column]:
    sentences = col("sentences")

    def build_act(statements: Column) -> Column:
        return struct(
            dialogue.proposals(statements).alias("proposals"),
            dialogue.refusals(statements).alias("refusals"),
            dialogue.classify_answer(sentences).alias("answer"),
            array_contains(sentences.asks, True).alias("asks"),
            dialogue.asks_aside(sentences, statements).alias("asks_aside"),
        )

    return {
        "sentences": dialogue.sentences(col("text")),
        "move": evaluate_once(dialogue.extract_statements(sentences), build_act),
    }

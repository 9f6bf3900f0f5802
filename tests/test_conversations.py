"""Tests for transcripts and agreement extraction. All inline dialogues are synthetic."""

from decimal import Decimal

from backhaul.codes import RESOLUTIONS
from backhaul.operators.agreements import evaluate_agreements, agreements
from backhaul.operators.conversations import paginate_messages, build_transcripts
from backhaul.sources.tables import CASES, CONVERSATIONS, HELPDESK_MESSAGES
from tests.builders import collect_by_key, case, make_df, rows

# Maps alternating customer and agent turns to the expected (remedy, state, amount).
DIALOGUES = {
    ("Ich möchte mein Geld zurück.", "Kein Problem, wir erstatten 1.204,50 €."): (
        "refund",
        "agreed",
        "1204.50",
    ),
    ("The jar broke.", "We can send a replacement.", "Sounds good!"): (
        "reshipment",
        "agreed",
        None,
    ),
    ("Yes, it broke.", "We can't refund it, but here is a voucher for EUR 10."): (
        "voucher",
        "offered",
        "10",
    ),
    ("Hallo", "Passt ein Gutschein?", "Keinen Gutschein. Bitte Umtausch."): (
        "reshipment",
        "requested",
        None,
    ),
    (
        "Hi",
        "We will refund you.",
        "Thanks",
        "Sorry, no refund. A partial refund of €9.5 then?",
        "Okay",
    ): (
        "refund",
        "agreed",
        "9.50",
    ),
    ("Wo bleibt mein Paket?", "Eine Erstattung ist nicht möglich."): (
        None,
        "none",
        None,
    ),
    (None,): (None, "none", None),
    # Negation is scoped to its own clause.
    ("", "We will refund you, no need to return it.", "Okay"): (
        "refund",
        "agreed",
        None,
    ),
    (
        "",
        "Wir erstatten Ihnen 20 €, Sie müssen die Ware nicht zurücksenden.",
        "Ja, danke.",
    ): ("refund", "agreed", "20"),
    # Refusals.
    ("", "Wir bieten einen Gutschein an.", "Nein danke. Das ist ja frech."): (
        "voucher",
        "refused",
        None,
    ),
    ("", "Shall we resend it?", "That is not okay for me."): (
        "reshipment",
        "refused",
        None,
    ),
    ("Please refund me.", "I'm afraid that is not possible.", "Okay, thanks."): (
        "refund",
        "refused",
        None,
    ),
    ("I want a refund.", "A refund is out of the question."): (
        "refund",
        "refused",
        None,
    ),
    ("Ich möchte eine Erstattung.", "Eine Erstattung ist leider ausgeschlossen."): (
        "refund",
        "refused",
        None,
    ),
    ("I want a refund.", "Unfortunately we are unable to accept that."): (
        "refund",
        "refused",
        None,
    ),
    ("A voucher, please.", "We can't offer a refund or a voucher."): (
        "voucher",
        "refused",
        None,
    ),
    ("", "We can offer a voucher of 10 EUR.", "A voucher is useless to me."): (
        "voucher",
        "refused",
        "10",
    ),
    ("", "We can refund 20 EUR.", "That is not fine."): ("refund", "refused", "20"),
    ("", "We can refund 20 EUR.", "That doesn't work for me."): (
        "refund",
        "refused",
        "20",
    ),
    # Unrecognised wording does not count as acceptance.
    ("I want a refund.", "A refund would ruin us."): ("refund", "requested", None),
    ("I want a refund.", "Refunds are handled by another team."): (
        "refund",
        "requested",
        None,
    ),
    ("", "We can offer a voucher.", "You know where to put your voucher."): (
        "voucher",
        "offered",
        None,
    ),
    ("", "Wir bieten einen Gutschein an.", "Einen Gutschein finde ich albern."): (
        "voucher",
        "offered",
        None,
    ),
    ("", "We can offer a voucher.", "The box was fine."): ("voucher", "offered", None),
    ("", "We can offer a voucher.", "Fine, if you also pay my postage."): (
        "voucher",
        "offered",
        None,
    ),
    # A different amount is a counter-proposal.
    ("", "We can refund 20 EUR.", "I want a refund of 80 EUR."): (
        "refund",
        "requested",
        "80",
    ),
    ("", "We can refund 20 EUR.", "Make it 30 EUR.", "Deal."): (
        "refund",
        "agreed",
        "30",
    ),
    ("Bitte erstatten Sie mir 80 €.", "Wir können 50 € anbieten."): (
        "refund",
        "offered",
        "50",
    ),
    ("", "We can refund 20 EUR.", "Yes.", "We will refund 15 EUR."): (
        "refund",
        "offered",
        "15",
    ),
    ("", "Would you like a refund?", "Yes, a refund of 80 EUR please."): (
        "refund",
        "requested",
        "80",
    ),
    ("", "We can refund 20 EUR.", "I paid 80 EUR, but 20 EUR is fine."): (
        "refund",
        "agreed",
        "20",
    ),
    # Acceptance combined with a question or a request.
    ("", "We can refund 20 EUR.", "Yes please. How long will it take?"): (
        "refund",
        "agreed",
        "20",
    ),
    ("Can I get a refund?", "Yes, we refund 30 EUR, please check your account."): (
        "refund",
        "agreed",
        "30",
    ),
    (
        "",
        "We can refund 20 EUR.",
        "How long would it take?",
        "Three days.",
        "Agreed.",
    ): ("refund", "agreed", "20"),
    # Choices between two offers.
    ("", "Would you like a refund or a voucher?", "A refund please, yes."): (
        "refund",
        "agreed",
        None,
    ),
    ("", "Eine Erstattung (8 €) oder ein Gutschein (12,- €)?", "Das zweite, bitte."): (
        "voucher",
        "agreed",
        "12",
    ),
    ("", "A refund or a voucher?", "A voucher rather than a refund."): (
        "voucher",
        "agreed",
        None,
    ),
    ("", "A refund or a voucher?", "I prefer a refund to a voucher."): (
        "refund",
        "agreed",
        None,
    ),
    ("", "A refund or a voucher?", "Yes."): ("voucher", "offered", None),
    # Yes/no answers unrelated to the proposal.
    ("", "We can offer a refund.", None, "Is your address still the same?", "Yes."): (
        "refund",
        "offered",
        None,
    ),
    ("", "We can offer a refund.", "Yes, I got that. Let me think about it."): (
        "refund",
        "offered",
        None,
    ),
    ("", "Ein Gutschein?", "Gerne!", "War der Karton heil?", "Nein."): (
        "voucher",
        "agreed",
        None,
    ),
    (
        "",
        "We can offer a refund.",
        "Is it vegan?",
        "See our help page.",
        "Okay, thanks.",
    ): ("refund", "offered", None),
    ("Please refund me.", "We will refund you. Anything else?", "No, thanks."): (
        "refund",
        "agreed",
        None,
    ),
    # Agreements that are confirmed or withdrawn.
    ("", "A refund of €1,129.40?", "Agreed.", "We have booked a refund."): (
        "refund",
        "agreed",
        "1129.40",
    ),
    (
        "",
        "A refund of €5?",
        "Agreed.",
        None,
        "I changed my mind.",
        "A refund after all?",
    ): ("refund", "offered", None),
    (
        "",
        "Ein Gutschein?",
        "Gerne!",
        "Leider muss ich unsere Zusage zurücknehmen.",
        "Ok",
    ): ("voucher", "refused", None),
    ("", "We can resend it.", "Yes.", "Sorry, we cannot do that after all."): (
        "reshipment",
        "refused",
        None,
    ),
    (
        "Can't you refund me for this useless thing?",
        "Sure.",
        "Please cancel the refund.",
    ): ("refund", "refused", None),
    # Remedies that are only mentioned, quoted or advertised.
    ("Do you offer gift cards? I want to buy a voucher.", "Yes."): (None, "none", None),
    (
        "I paid with a voucher. Where is your refund policy?",
        "Sure, see below.\n-- \nGift cards!",
    ): (None, "none", None),
    ("", "A voucher?", "Hm.\n> Yes, a voucher please."): ("voucher", "offered", None),
}

# Replies to a customer's request and to an agent's offer, keyed by expected state.
REQUEST_REPLIES = {
    "agreed": """Of course, I will process that right away. | Your refund has been approved. | Das machen wir gern.
        | Yes, we can do that. | Sie bekommen Ihr Geld zurück. | No problem, the refund is on its way.
        | We will refund you, but it takes three days. | Wir überweisen den Betrag morgen zurück. | Geht klar.""",
    "refused": """I'm sorry, but we can't do that. | That won't be possible. | Our policy does not allow refunds.
        | No, opened items are final sale. | I would love to refund you, but the deadline has passed.
        | Das kommt nicht in Frage. | Eine Erstattung müssen wir leider ablehnen. | You are ineligible for a refund.""",
    "requested": """We will see what we can do. | Yes, I understand. | I have passed your refund request on.
        | Sie haben recht. | Wir prüfen, ob eine Erstattung möglich ist. | We usually send refunds on Fridays.
        | Good luck with that. | A refund would need my manager's signature.""",
}
OFFER_REPLIES = {
    "agreed": """That would be lovely, thank you. | I'll take it. | Damit kann ich leben. | That's fine by me.
        | Danke, das Angebot nehme ich gerne an. | Let's go with the voucher. | Der Gutschein ist in Ordnung.""",
    "refused": """I'm not interested. | Das reicht mir nicht. | Thanks, but no thanks. | Absolutely not! | No, I'm fine.
        | Mit einem Gutschein kann ich nichts anfangen. | I cannot accept that.""",
    "offered": """That sounds good, but I need to ask my wife. | Yes, I got your mail. | It works now. | Good to know.
        | What would I do with a voucher? | Hardly acceptable. | Wie lange gilt der Gutschein? | Only a voucher!""",
}
# Salutations, intensifiers and destinations don't affect the state, and affirmative words alone are not acceptance.
VERBOSE_REQUEST_REPLIES = {
    "agreed": "Dear Sam, we have approved your request. | Guten Morgen, das geht klar. | Dem kommen wir gerne nach.",
    "refused": """Regrettably, we must turn down your request. | Ihrem Wunsch können wir leider nicht entsprechen.
        | Das können wir beim besten Willen nicht machen. | Dem kommen wir nicht nach.""",
    "requested": """Please confirm. | We will process your request. | Wir kommen gerne auf Sie zu.
        | Good morning Sam, thank you for your request.""",
}
VERBOSE_OFFER_REPLIES = {
    "agreed": """Yes, that's perfectly fine. | Das ist völlig in Ordnung. | Hi Anna, yes please. Kind regards, Tom
        | Hallo Frau Meier, das passt vollkommen. | Yes, to the same address please. | Ja bitte, auf mein Konto.
        | That would be much appreciated. | Von mir aus.""",
    "refused": """That's totally unacceptable. | Damit bin ich überhaupt nicht einverstanden. | What an insult.
        | Keep your voucher. | Den Gutschein können Sie behalten. | I'll pass.""",
    "offered": """I am done with you. | Ich wäre mit mehr zufrieden. | Na toll. | Yeah, right. | Was mache ich damit.
        | The address is fine. | Maybe I will take it. | I'll pass it on to my wife.""",
}
DIALOGUES |= {
    (*opening, reply.strip()): (remedy, state, None)
    for opening, remedy, replies in [
        (["I want a refund because it does not work."], "refund", REQUEST_REPLIES),
        (["", "We can offer you a voucher."], "voucher", OFFER_REPLIES),
        (["I would like a refund."], "refund", VERBOSE_REQUEST_REPLIES),
        (["", "We can offer you a voucher."], "voucher", VERBOSE_OFFER_REPLIES),
    ]
    for state, delimited_replies in replies.items()
    for reply in delimited_replies.split("|")
}


def test_extracts_final_remedy_from_dialogue():
    messages = [
        (ticket_id, 3 * turn, "agent" if turn % 2 else "customer", text)
        for ticket_id, dialogue in enumerate(DIALOGUES)
        for turn, text in enumerate(dialogue)
    ]
    notes = [
        (ticket_id, 4, "note", "No refund, offer a voucher.")
        for ticket_id in range(len(DIALOGUES))
    ]
    extracted = agreements(make_df(HELPDESK_MESSAGES, *messages, *notes, *messages))
    assert dict(
        zip(
            DIALOGUES,
            collect_by_key(
                extracted, "ticket_id", "remedy", "state", "amount"
            ).values(),
        )
    ) == {
        dialogue: (remedy, state, amount and Decimal(amount))
        for dialogue, (remedy, state, amount) in DIALOGUES.items()
    }
    assert collect_by_key(extracted, "ticket_id", "turn", "evidence")[4] == (12, "Okay")


def test_agreements_mostly_match_recorded_resolutions(spark, sample_dir):
    # Use single-case tickets only, as other conversations cannot be attributed to a specific case.
    cases = CASES.read(spark, sample_dir)
    cases = cases.join(
        cases.groupBy("ticket_id").count().filter("count = 1"), "ticket_id"
    )
    joined = cases.join(
        agreements(HELPDESK_MESSAGES.read(spark, sample_dir)), "ticket_id"
    )
    pairs = rows(joined, "resolution", "if(state = 'agreed', remedy, NULL)")
    matches = [
        label == RESOLUTIONS.get(remedy)
        for label, remedy in pairs
        if label in RESOLUTIONS.values()
    ]
    assert sum(matches) > 0.9 * len(matches) > 20


def test_reply_matches_proposal_across_mail_loop_spanning_multiple_tasks(spark):
    auto_replies = spark.range(1, 20_000).selectExpr(
        "7L AS ticket_id", "id AS turn", "'customer' AS role", "'Away' AS text"
    )
    offer_and_reply = make_df(
        HELPDESK_MESSAGES,
        (7, 0, "agent", "We can offer a voucher."),
        (7, 20_000, "customer", "Yes, please."),
    )
    extracted = agreements(
        offer_and_reply.unionByName(auto_replies, allowMissingColumns=True)
    )
    assert rows(extracted) == [(7, "voucher", "agreed", None, 20_000, "Yes, please.")]


def test_evaluation_uses_only_labelled_single_case_tickets():
    states = ["agreed", "agreed", "refused", "agreed", "agreed", "agreed"]
    predictions = make_df(
        "ticket_id long, remedy string, state string",
        *[(n, "refund", s) for n, s in enumerate(states)],
    )
    cases = [
        case("a", ticket_id=n, resolution="gutschein" if n == 1 else "erstattet")
        for n in (0, 1, 2, 4, 4, 9)
    ]
    cases += [
        case("waiting", ticket_id=3, status="kunde_kontaktiert"),
        case("unlabelled", ticket_id=5),
    ]
    assert rows(evaluate_agreements(predictions, make_df(CASES, *cases))) == [
        ("all", 3, 3, 1, 1 / 3, 1 / 3),
        ("refund", 2, 3, 1, 1 / 3, 1 / 2),
        ("reshipment", 0, 0, 0, None, None),
        ("voucher", 1, 0, 0, None, 0.0),
    ]


def test_transcript_keeps_duplicates_and_sorts_nulls_last():
    messages = [
        (1, None, None, "z"),
        (1, 1, "user", None),
        *[(1, 1, "user", "a")] * 2,
        (1, 0, "bot", "b"),
    ]
    assert rows(build_transcripts(make_df(CONVERSATIONS, *messages))) == [
        (1, 5, "bot", None, "bot: b\nuser: a\nuser: a\nuser: \n: z")
    ]


def test_concatenated_pages_equal_full_transcript():
    turns = [(max(n % 4, 2), n % 7 or None, "user", f"text {n % 5}") for n in range(30)]
    messages = make_df(CONVERSATIONS, *turns)
    pages = rows(
        paginate_messages(messages, page_size=10),
        "ticket_id",
        "page_no",
        "message_count",
        "transcript",
    )
    assert [page[:3] for page in pages] == [
        (2, 1, 10),
        (2, 2, 10),
        (2, 3, 3),
        (3, 1, 7),
    ]
    transcripts = collect_by_key(build_transcripts(messages), "ticket_id", "transcript")
    assert {
        key: "\n".join(page[3] for page in pages if page[0] == key)
        for key in transcripts
    } == transcripts

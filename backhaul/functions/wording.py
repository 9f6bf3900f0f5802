"""German and English regex patterns for classifying dialogue, matched against lowercase text."""

from __future__ import annotations


def _any_of(phrases: str) -> str:
    """Build a whole-word regex alternation from whitespace-separated phrases, where "_" stands for a space."""
    return rf"\b(?:{'|'.join(phrases.split()).replace('_', ' ')})\b"


# Patterns for each remedy that can resolve a return.
REMEDIES = {
    "refund": (
        r"erstatt|geld zurück|gutschrift|rück(?:überweis|zahl|buch)|(?:überweis|zahl|buch)en?\b.{0,40} zurück\b"
        r"|refund|reimburs|repay|money back|pay\b.{0,30} back"
    ),
    "reshipment": (
        r"neuversand|ersatz|ersetze|nachliefer|umtausch|austausch|neues paket|neue (?:lieferung|sendung)"
        r"|(?:neu|erneut|noch einmal) \w{0,3}(?:send|schick)|(?:send|schick)en?\b.{0,30} (?:neu|erneut|noch einmal)"
        r"|replace|exchange|\bre-?(?:ship|sen[dt])|(?:new|fresh|another) (?:shipment|parcel|one)"
        r"|(?:send|ship)\b.{0,30} again"
    ),
    "voucher": r"gutschein|guthaben|wertcode|voucher|coupon|gift (?:card|certificate)|\bcredit\b(?! card)",
}

# Affirmative responses. ASSENT always refers to a proposal, whereas YES can answer any question.
ASSENT = _any_of(
    r"""einverstanden in_ordnung passt passen klingt_(?:gut|prima|super|fair) abgemacht akzeptier\w+ akzeptabel
    angenommen annehmen nehme stimmen? zustimmen mache machen veranlasse veranlasst erledigt genehmigt bewilligt raus
    (?:mir|uns|das)_recht zufrieden leben meinetwegen von_mir_aus geht_klar wäre_(?:\w+_)?(?:nett|schön) entscheide
    kommen_wir_(?:\w+_)?nach
    agreed? accept\w* approved? granted confirm(?:ed)? deal fine sounds_(?:good|great|fine|fair|reasonable) suits?
    (?:that|would|will)_works? works?_for go_(?:ahead|with|for) (?:goes|go)_out do_(?:it|that|so) (?:will|ll|please)_do
    done arranged? process(?:ed)? take(?:_care_of)? happy live_with fair_enough
    (?:would|d)_be_(?:\w+_)?(?:appreciated|nice|helpful)"""
)
YES = _any_of(
    """ja jawohl gerne? klar natürlich selbstverständlich genau gut prima super perfekt toll wunderbar klasse
    yes yeah yep ok okay sure of_course certainly absolutely definitely gladly alright all_right
    good great perfect lovely wonderful excellent"""
)
# Affirmative phrases that contain a negation, keyed by the word they normalize to.
REASSURANCES = {
    "agreed": _any_of(
        "nichts_dagegen nichts_einzuwenden nichts_im_wege? nicht_nein no_objections? (?:don't|not)_mind"
    ),
    "okay": _any_of(
        "kein_(?:problem|thema) keine_sorge warum_nicht (?:no|not_a)_(?:problem|worries) why_not"
    ),
}

# Negative responses: an explicit no, a negation, or an inherently negative word.
NO = r"\b(?:nein|nope|nö)\b|\bno\b(?= ?(?:thank|[,.!;]|$))"
NEGATION = r"n't\b|" + _any_of(
    r"""nicht nichts nie niemals kein\w* weder fehlt ablehnen abgelehnt lehnen? verzichte stornieren verweigern
    ausgeschlossen abgelaufen entfällt un(?:möglich|zumutbar|annehmbar) inakzeptabel (?:nutz|wert|sinn|zweck)los
    zu_(?:wenig|spät|niedrig) witz scherz frech\w* lächerlich zumutung unverschämt\w*
    not no never neither nor nothing cannot unable ineligible declined? refused? reject\w* den(?:y|ied) cancel retract
    revoke excluded ruled?_out out_of_the_question too_(?:little|late|low) has_(?:passed|expired) jok(?:e|ing)
    kidding ridiculous insult\w* turn(?:ed)?_(?:it_|that_|this_)?down pass(?=\W*$|_on_that)
    (?:impossible|un(?:acceptable|available|happy)|(?:use|worth|point)less)(?!_(?!to\b|for\b|in\b)\w)"""
)
# Negatively phrased questions that are not refusals, such as "Couldn't you ...".
RHETORICAL = r"^\W*(?:(?:ca|could|wo|would)n't (?:you|i|we)|(?:kann|können|könnten?) (?:ich|sie) (?:\w+ ){0,2}nicht)\b"

# Withdrawal of an earlier proposal.
WITHDRAWAL = (
    r"(?:zusage|angebot|anfrage)\b.{0,20} zurück(?:nehmen|ziehen|\W*$)|anders überlegt|abblasen"
    r"|hat sich .{0,10}erledigt|vergessen sie (?:es|das)|changed (?:my|our) mind|never mind|forget (?:it|that)"
    r"|(?:withdraw|retract|revoke|take back|cancel) (?:\w+ ){0,2}(?:offer|request|promise|consent)"
    r"|call (?:it|that|everything) .{0,4}off|cancel (?:it|that)\W*$"
)
# Phrases that turn a refusal into a withdrawal.
AFTER_ALL = _any_of("doch_nicht nicht_mehr after_all no_longer any_?more")
# Phrases that defer a decision.
DEFERRAL = _any_of(
    r"""ob überlegen? nachdenken besprechen entschieden sehe_nach klären? prüfe prüfen_wir wir_prüfen geprüft
    melde_mich vielleicht noch_nicht muss\b[^,]{0,30}_fragen
    whether think_(?:about|it_over) talk_it_over decided maybe perhaps not_(?:yet|sure) (?:need|have)_to_ask
    (?:i|we|me|us)\b[^,]{0,20}_(?:check\w*|look\w*|review\w*) (?:come|get)_back_to_you
    (?:process|take_care_of|confirm)_(?:your|the|this)_request"""
)
CONDITION = _any_of(
    "wenn falls sobald sofern if once provided unless as_(?:soon|long)_as"
)
# A positive opening overridden by a later negation or deferral, as in "I'd love to, but I can't".
CONCESSION = (
    r"^.{0,80}?\b(?:love to|like to|wish|would be|sounds|würden?|wäre|klingt)\b.{0,80}?\b(?:but|aber) "
    rf"(?=.{{0,80}}?(?:{NEGATION}|{DEFERRAL}))"
)
CHOICES = (
    _any_of("erste(?:re)?[ns]? first former"),
    _any_of("zweite[ns]? letztere[ns]? second latter"),
)
# Preferences such as "A rather than B". The capture groups preserve the text for A.
PREFERENCE = (
    r"\b((?:lieber|rather)\b[^,]{0,60}?) ?\b(?:als|than)\b|\b(prefer (?!to )[^,]{1,60}?) (?:to|over)\b"
    r"|\b(?:(?:an)?statt|instead of)\b"
)
ASKS_FOR_CHOICE = _any_of("lieber meinen bevorzugen sagen prefer think like say")
# Dismissive rejection of a remedy, such as "keep your voucher".
_REMEDY_WORD = rf"\w*(?:{'|'.join(REMEDIES.values())})\w*"
DISMISSAL = (
    rf"\b(?:keep your|behalten sie (?:ihren?|den|die)) (?:\w+ )?{_REMEDY_WORD}"
    rf"|\b{_REMEDY_WORD} (?:können|dürfen) sie (?:\w+ )?behalten"
)

# Clauses where assent keywords are false positives: questions without a question mark, requests for the other
# party's agreement, expressions of frustration, and demands for more.
NON_ANSWER = (
    r"^\W*(?:was|wie|wozu|what|which|how)\b"
    r"|\b(?:please|you (?:must|have to|need to)) (?:confirm|accept|approve|agree)\b|\bstimmen sie\b"
    r"|\b(?:i am|i'm|we are|we're) (?:\w+ )?done\b"
    r"|\b(?:mit|für|will|möchte|brauche|nehme) mehr\b"
)
IRONY = _any_of("na_(?:toll|super|prima|klasse|wunderbar) ja,?_ja yeah,?_right")

# A greeting with an optional capitalized name. Unlike the other patterns, it is matched against original-case text.
SALUTATION = (
    r"^\W*(?i:hallo|moin|servus|guten (?:tag|morgen|abend)|sehr geehrte[rs]?|liebes?"
    r"|hi|hello|hey|dear|good (?:morning|afternoon|evening))(?: (?:\p{Lu}[\w-]+|und|or|there|team)){0,4} ?[,!]"
)

# Intent patterns that distinguish requesting, accepting, granting or suggesting a remedy from just mentioning it.
_I_WILL = r"(?:i|we)(?:'\w+)?(?: (?:will|would|have|am|are|going|to|now|just|still|really|gladly|also|already)){0,4}"
_ENGLISH_REQUEST_VERBS = "want|like|love|prefer|rather|take|accept|choose|need|expect|demand|request|insist|go (?:with|for)|happy|agree"
_ENGLISH_GRANT_VERBS = "refund|reimburs|repay|pay|replac|exchang|re-?ship|re-?sen|sen[dt]|ship|issu|arrang|approv|book|grant|giv|process"
_GERMAN_REQUEST_VERBS = "möchte|will|wolle|nehme|wähle|wünsche|brauche|erwarte|verlange|fordere|bitte|bestehe|akzeptiere|bevorzuge"
_GERMAN_GRANT_VERBS = (
    "erstatte|überweise|zahle|sende|schicke|liefere|tausche|ersetze|stelle|gebe|werde"
)
COMMITMENT = "|".join(
    (
        rf"\b{_I_WILL} (?:{_ENGLISH_REQUEST_VERBS}|{_ENGLISH_GRANT_VERBS})",
        r"^\W*(?:(?:please|just|then) )*+(?:refund (?:me|my|it|the|\W?\d)|(?:re)?send|give|arrange|replace\b)|make it",
        rf"\b(?:ich|wir) (?:{_GERMAN_REQUEST_VERBS}|{_GERMAN_GRANT_VERBS})n?\b|\b(?:{_GERMAN_REQUEST_VERBS}) ich\b|\b(?:{_GERMAN_GRANT_VERBS})n? (?:ich|wir|sie)\b",
        _any_of(
            r"""you(?:'ll|_will)?_(?:get|receive|be) here_is on_(?:its|the)_way (?:is|be|been)_(?:approved|issued|sent)
            hätte\b[^,]{0,30}_(?:gerne?|lieber) sie_(?:erhalten|bekommen) (?:erhalten|bekommen)_sie
            freigegeben eingetragen genehmigt veranlass\w+ ist_unterwegs"""
        ),
    )
)
SUGGESTION = _any_of(
    """offer(?:ing)? suggest propose possible (?:how|what)_about (?:i|we|you)_(?:can|could|may)
    (?:can|could|may|shall|would|will|do)_(?:i|we|you) anbieten bieten? schlagen? vorschlagen möglich wie_wäre
    (?:ich|wir|sie)_(?:kann|können|könnten?|würden?) (?:möchten|wollen|wünschen)_sie
    (?:kann|können|könnten?|würden?|darf|dürfen|soll|sollen)_(?:ich|wir|sie)"""
)
# Clauses that mention a remedy or amount without proposing or declining it, regardless of other matches.
MENTION = (
    r"^\W*(?:wie(?! wäre)|wo|wann|warum|how(?! about)|where|when|why)\b|\wrichtlinie|"
    + _any_of(
        r"""bezahlt wollte wissen eine_frage informationen angekommen eingegangen noch_kein\w* ein(?:ge|zu)?lös\w+ gültig
    (?:ver)?kaufen bestellen paid had_hoped wanted know a_question information explain received arrived use used
    redeem\w* valid buy sell to_order (?:refund|voucher|replacement|exchange)_(?:policy|form|process|status|terms)"""
    )
)
# Plural remedy names indicate a policy statement, which can decline a remedy but cannot propose one.
IN_GENERAL = _any_of(
    r"\w{0,9}erstattungen \w{0,9}gutscheine refunds vouchers coupons gift_cards exchanges"
)
FEES = r"kosten|" + _any_of(
    r"porto kostet gebühr\w* ab postage shipping delivery fees? costs? price from"
)

# Intensifiers, which do not change the polarity of a response.
DEGREE = _any_of(
    """völlig vollkommen voll absolut total komplett gar überhaupt durchaus echt einfach definitiv ausdrücklich
    beim_besten_willen perfectly totally completely entirely fully utterly simply honestly frankly truly indeed"""
)
# The destination of a refund or shipment.
DESTINATION = (
    _any_of("to on via auf an per über")
    + rf"(?: {_any_of('my the same usual original meine? die das dieselbe dasselbe gleiche bekannte')})*"
    + r" (?:(?:paypal|bank|credit|kredit|liefer)[ -]?)?(?:account|card|address|konto|karte|adresse|anschrift|paypal)\b"
)
# Stop words. A clause containing only these and a yes or no refers to the current proposal.
GERMAN_FILLER = _any_of(
    r"""der die das den dem des dies\w* eine?[mnrs]? es ich wir sie mir mich uns ihnen ihre?[mnrs]? meine?[mn]?
    unsere?[mn]? ist sind bin wäre wird werden würden? kann können könnten? muss müssen habe haben hat geht sagen?
    möchte will brauche zu für von mit auf an ab in im über als so dann nun jetzt noch schon doch sehr ganz auch
    wohl damit dafür da na hier alles mehr viel wirklich bitte danke dank vielen herzlichen hallo leider heute
    morgen sofort soeben gleich was höhe wert alternativ entweder oder angebot vorschlag möglichkeit variante fall
    antwort frist lieber möglich bekommen tut leid lg interesse reicht genug kommt (?:in)?frage mindestens daraus
    richtlinien erlauben bedauerlicherweise anbieten wunsch anliegen anfrage lösung entsprechen"""
)
ENGLISH_FILLER = _any_of(
    r"""a an the this that it i we you me us my our your is are am be will would can could shall must have has do does
    s ll d m re ve t to for of with on at in as so then now just all very really quite too also well still else either
    after instead here please thanks thank many much hello hi oh sorry afraid unfortunately sadly today tomorrow right
    away way let consider want like rather prefer say think which what enough possible able option offer proposal answer
    one deadline partial full worth store shop and but or by least interested policy allows? works? need longer
    any_?more actually regret regrettably something request suggestion solution"""
)

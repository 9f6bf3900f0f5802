"""Status codes stored in the tables. The values stay in German because the service app reads them."""

# Special channels for a missing order reference and for a reference that matches no rule.
WAREHOUSE_CHANNEL = "lager"
UNKNOWN_CHANNEL = "unbekannt"

# Case types.
WAREHOUSE_CASE = "lagerfall"
CUSTOMER_CASE = "kundenfall"

# Case statuses, and the resolution assigned to historical cases.
CASE_OPEN = "offen"
CASE_CUSTOMER_CONTACTED = "kunde_kontaktiert"
CASE_CLOSED = "abgeschlossen"
RESOLVED_BEFORE_START = "vor_tool_start"

# Maps each remedy to the resolution code that staff record.
RESOLUTIONS = {
    "refund": "erstattet",
    "reshipment": "neuversand",
    "voucher": "gutschein",
}

# Participant roles in a ticket conversation. Notes and system messages have other roles.
ROLE_AGENT = "agent"
ROLE_CUSTOMER = "customer"

# Actors recorded as having last modified a case.
ACTOR_INGEST = "ingest"
ACTOR_REPARSE = "reparse"
ACTOR_ENRICHMENT = "anreicherung"
ACTOR_TICKETS = "tickets"
ACTOR_AUTO_CLOSE = "auto_ticket_geschlossen"
ACTOR_REFUNDS = "erstattung"

# Action log entry types.
ACTION_MAIL_SENT = "email_gesendet"
ACTION_AUTO_CLOSED = "fall_auto_geschlossen"

# Fallback cause for a return reason that matches no rule.
UNKNOWN_CAUSE = "unbekannt"

# How a reported SKU was matched to a warehouse article.
MATCH_MANUAL = "manual"
MATCH_EXACT = "exact"
MATCH_ZERO_PADDED = "zero_padded"
MATCH_AMBIGUOUS = "mehrdeutig"
MATCH_NONE = "kein_treffer"

# Reasons a ticket was selected for a case, in priority order.
TICKET_SUBJECT_MATCH_BEFORE_RECEIPT = "bestellnummer_im_betreff"
TICKET_SUBJECT_MATCH_AFTER_RECEIPT = "bestellnummer_im_betreff_nach_eingang"
TICKET_BEFORE_RECEIPT = "aktuellstes_vor_wareneingang"
TICKET_AFTER_RECEIPT = "nur_nach_wareneingang"
TICKET_NONE = "kein_ticket"

# Whether returned units make up whole packs or a partial pack.
WHOLE_PACKS = "position"
OPENED_PACK = "betrag"

# Statuses of a stored refund proposal.
REFUND_OPEN = "offen"
REFUND_NO_AMOUNT = "kein_betrag"
REFUND_PARTLY_PAID = "teilweise_erstattet"
REFUND_ALREADY_PAID = "bereits_erstattet"

# Reasons an eligible case has no refund proposal.
REFUND_MANUAL_REVIEW = "manual_review"
REFUND_PENDING = "pending"
REFUND_ERROR = "error"

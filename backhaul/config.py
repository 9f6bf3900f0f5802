"""Business settings that can be configured without changing job code."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class FormLayout:
    """Field locations in the warehouse's return form, in A1 notation.

    `version` is stored with each receipt to identify forms parsed with an outdated layout.
    """

    version: str = "1"
    return_number: str = "C1"
    sender_name: str = "B3"
    address_lines: tuple[str, ...] = ("B4", "B5", "B6")
    reported_at: str = "E4"
    reason: str = "B7"
    order_reference: str = "B9"
    package_count: str = "B10"
    goods_date: str = "B12"
    clerk: str = "H12"
    total_quantity: str = "E14"
    first_item_row: int = 16
    item_description: str = "A"
    item_sku: str = "B"
    item_bin: str = "C"
    item_quantity: str = "D"
    item_condition: str = "E"


@dataclass(frozen=True)
class ChannelRule:
    """A sales channel and the case-insensitive regex that its order references must fully match.

    New cases for the channel are initialised with `enrichment_status` and `note`. A status of None marks a
    shop that supports order lookups and refunds; its cases stay pending until the enrichment job runs.
    """

    channel: str
    pattern: str
    enrichment_status: str | None = None
    note: str | None = None


@dataclass(frozen=True)
class ReasonRule:
    """Mapping from a normalised return reason to its cause category and an optional item condition hint."""

    token: str
    cause_category: str
    condition_hint: str | None = None


# Order reference patterns; the first match wins. The suffix _NN numbers repeated shipments of an order.
CHANNEL_RULES = (
    ChannelRule("shop_a", r"#\d{6,}(_\d{2})?"),
    ChannelRule("shop_b", r"#?G\d{3,}(_\d{2})?"),
    ChannelRule("market_a", r"COM-.*", "not_applicable"),
    ChannelRule("b2b", r"BG-\d+", "not_applicable"),
    ChannelRule(
        "provider_internal",
        r"\d{6}(_\d{2})?",
        "order_unresolved",
        "This is the logistics provider's own order number; look the order up in their system.",
    ),
    ChannelRule("market_b", r"(?=.*[A-Z])[A-Z0-9]{6}", "not_applicable"),
)

# Return reasons available on the warehouse's form. Whitespace inside a token is significant.
REASON_RULES = (
    ReasonRule("sonstige", "kundenretoure"),
    ReasonRule("widerruf", "kundenretoure"),
    ReasonRule("paketstopp (rückruf)", "kundenretoure"),
    ReasonRule("adressfehler - empfänger(in) unbekannt", "zustellung_gescheitert"),
    ReasonRule("adressfehler - straße/hausnummer", "zustellung_gescheitert"),
    ReasonRule("adressfehler - sonstige", "zustellung_gescheitert"),
    ReasonRule("annahme verweigert", "zustellung_gescheitert"),
    ReasonRule("lagerfrist überschritten /nicht abgeholt", "zustellung_gescheitert"),
    ReasonRule("glas gebrochen", "warenschaden", "glasbruch"),
    ReasonRule("verpackung beschädigt", "warenschaden", "verpackung"),
    ReasonRule("beschädigt", "warenschaden", "beschaedigt"),
    ReasonRule("artikel geöffnet", "warenzustand", "geoeffnet"),
)


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs. Override individual fields by keyword or from a TOML file."""

    notice_sender: str = "notices@depot.example"
    notice_subject: str = "return booked:"
    live_days: int = 3
    backfill_days: int = 30
    source_system: str = "wh"
    warehouse_zone: str = "Europe/Berlin"
    layout: FormLayout = FormLayout()
    channel_rules: tuple[ChannelRule, ...] = CHANNEL_RULES
    reason_rules: tuple[ReasonRule, ...] = REASON_RULES
    roster: tuple[str, ...] = ("agent_a", "agent_b", "agent_c")
    order_name_prefix: str = "#"
    ticket_lookback_days: int = 120
    ticket_shortlist: int = 10
    ticket_url: str = "https://desk.example/a/tickets/"
    done_labels: tuple[str, ...] = ("Resolved", "Closed", "Gelöst & Happy")
    followup_days: int = 7
    job_prefix: str = "rma-"
    alert_window_seconds: int = 300
    incident_quiet_seconds: int = 3600

    def __post_init__(self) -> None:
        if not self.roster or len(set(self.roster)) != len(self.roster):
            raise ValueError("the roster needs at least one member and no name twice")
        if (
            86_400 % self.alert_window_seconds
            or self.alert_window_seconds > self.incident_quiet_seconds
        ):
            raise ValueError(
                "alert windows must divide a day and fit into the quiet time that ends an incident"
            )

    @property
    def shops(self) -> list[str]:
        """The channels that support order lookups and refunds."""
        return [
            rule.channel
            for rule in self.channel_rules
            if rule.enrichment_status is None
        ]

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load overrides from TOML: top-level keys, a [layout] table, [[channel_rules]] and [[reason_rules]]."""
        overrides = _lists_to_tuples(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
        if "layout" in overrides:
            overrides["layout"] = FormLayout(**_lists_to_tuples(overrides["layout"]))
        for name, rule_cls in (
            ("channel_rules", ChannelRule),
            ("reason_rules", ReasonRule),
        ):
            if name in overrides:
                overrides[name] = tuple(rule_cls(**entry) for entry in overrides[name])
        return cls(**overrides)


def _lists_to_tuples(values: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in values.items()
    }


DEFAULTS = Settings()

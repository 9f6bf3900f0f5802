"""Returns analytics on Spark: process emailed warehouse forms into cases, ticket links and refund proposals."""

from backhaul.config import ChannelRule, FormLayout, ReasonRule, Settings
from backhaul.runtime import build_session
from backhaul.sources.warehouse import Warehouse

__all__ = [
    "ChannelRule",
    "FormLayout",
    "ReasonRule",
    "Settings",
    "Warehouse",
    "build_session",
]

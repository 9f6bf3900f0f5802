"""Registry of named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from backhaul.queries import catalogue, helpdesk, overview, receipts, refunds, shop


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (receipts, catalogue, shop, helpdesk, refunds, overview)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

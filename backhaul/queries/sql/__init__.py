"""What the queries compute, restated as plain DuckDB SQL so that tests can compare the two.

There is a folder per query module. NAME.sql holds one SELECT over the tables and over the statements
listed in its "-- uses:" line. They favour the obvious over the fast, and assume the default
settings and run time.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses:"


def load_statements(*more_folders: Path) -> dict[str, str]:
    """Every statement by name, made self-contained by a WITH clause of the ones it uses."""
    files = [
        file
        for folder in (Path(__file__).parent, *more_folders)
        for file in sorted(folder.rglob("*.sql"))
    ]
    texts = {file.stem: file.read_text(encoding="utf-8") for file in files}
    uses = {name: _parse_dependencies(text) for name, text in texts.items()}
    needs: dict[str, dict[str, None]] = {}
    for name in TopologicalSorter(uses).static_order():
        needs[name] = dict.fromkeys(
            [*(part for used in uses[name] for part in needs[used]), name]
        )
    return {
        name: "WITH "
        + ",\n".join(f"{part} AS MATERIALIZED (\n{texts[part]})" for part in parts)
        + f"\nFROM {name}"
        for name, parts in needs.items()
    }


def _parse_dependencies(text: str) -> list[str]:
    lines = [
        line.removeprefix(_USES_PREFIX)
        for line in text.splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    return [name.strip() for line in lines for name in line.split(",")]

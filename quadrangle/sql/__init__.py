"""Plain DuckDB statements of what the jobs compute, for checking them.

A job's statement is ``sql/<job>.sql`` beside its module, and the steps that several share lie
here. They are written for clarity, not speed, and take nothing from the Python code. They expect
the input tables as views.

A statement may select from another by its file name. A line ``-- with: <file> AS <name>`` makes
that file stand in for the step of that name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """The named statement as one self-contained query."""
    steps: dict[str, str] = {}

    def add(file: str, alias: str) -> None:
        if alias in steps:
            return
        text = _find_sql_files()[file].read_text(encoding="utf-8")
        for stand_in, replaced in re.findall(
            r"^-- with: (\w+) AS (\w+)$", text, re.MULTILINE
        ):
            add(stand_in, replaced)
        for used in filter(has_statement, re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text)):
            add(used, used)
        steps[alias] = text

    add(name, name)
    common = ",\n".join(f"{alias} AS (\n{text})" for alias, text in steps.items())
    return f"WITH {common}\nSELECT * FROM {name}"

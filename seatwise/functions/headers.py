"""Normalize manually entered column headers to unique snake_case names."""

import re
import unicodedata
from collections.abc import Iterable

# Characters that are spelled out or dropped rather than treated as separators.
SYMBOL_REPLACEMENTS = {"%": "_percent_", "#": "_number_", "'": "", "’": ""}


def to_snake_case(header: str) -> str:
    """Convert a header to a snake_case name that starts with a letter, e.g. ``routeCode 2`` to ``route_code_2``."""
    decomposed = unicodedata.normalize(
        "NFD", header.translate(str.maketrans(SYMBOL_REPLACEMENTS))
    )
    unaccented = "".join(char for char in decomposed if not unicodedata.combining(char))
    delimited = "".join(
        f"_{char}" if prev.islower() and char.isupper() else char
        for prev, char in zip(f" {unaccented}", unaccented)
    )
    name = re.sub("[^a-z0-9]+", "_", delimited.lower()).strip("_")
    return name if name[:1].isalpha() else f"x{name}"


def make_unique_names(headers: Iterable[str | None]) -> list[str | None]:
    """Normalize headers from left to right, resolving name collisions with the first unused suffix from ``_2`` on."""
    names: list[str | None] = []
    seen: set[str] = set()
    for header in headers:
        if header is None:
            names.append(None)
            continue
        name = base_name = to_snake_case(header)
        suffix = 1
        while name in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        seen.add(name)
        names.append(name)
    return names

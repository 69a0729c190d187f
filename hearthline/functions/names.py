"""Helpers for quoting, sanitising and disambiguating column names."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

UNSAFE_CHARACTERS = re.compile(r"[^A-Za-z0-9_]")


def quoted(name: str) -> str:
    """Quote a column name with backticks so that spaces, dots and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_safe_names(names: Iterable[str]) -> list[str]:
    """Strip all characters except ASCII letters, digits and underscores from the names.

    Raises ``ValueError`` if the cleaned names collide under Spark's case-insensitive name resolution.
    """
    cleaned = [UNSAFE_CHARACTERS.sub("", name) for name in names]
    collisions = sorted(
        name for name, count in Counter(map(str.lower, cleaned)).items() if count > 1
    )
    if collisions:
        raise ValueError(
            f"column names collide after cleaning: {', '.join(collisions)}"
        )
    return cleaned


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to case-insensitive duplicate names: ``gender_M``, ``gender_m_2``."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())

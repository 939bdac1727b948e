"""Naive pure-Python reference implementations of the library's Spark logic."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from difflib import SequenceMatcher
from functools import cache

# Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def trim(text: str | None) -> str | None:
    return text and text.strip(WHITESPACE)


def squeeze(text: str | None) -> str | None:
    return text and "".join(c for c in text if c not in WHITESPACE)


def fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", trim(text))
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower()


def parse_valid_code(text: str | None) -> str | None:
    return squeeze(text) if re.fullmatch("[0-9]{7}", squeeze(text) or "") else None


def number(text: str | None) -> float | None:
    normalized = trim(text or "").replace(",", ".")
    try:
        return (
            float(normalized)
            if normalized.isascii() and normalized.isprintable()
            else None
        )
    except ValueError:
        return None


def given(value):
    """Normalize a cell value, converting NaN to None and -0.0 to 0.0."""
    if isinstance(value, float):
        return None if math.isnan(value) else value + 0.0
    return value


def has_valid_coordinates(row: dict) -> bool:
    return (
        None not in (row["lat"], row["lon"])
        and abs(row["lat"]) <= 90
        and abs(row["lon"]) <= 180
    )


def km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.atan2(math.sqrt(haversine), math.sqrt(max(0.0, 1 - haversine)))
    )


@cache
def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def sequence_ratio(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def group_by(items: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )

"""DuckDB reference queries that define each job's expected output, over views named after tables.

The tests compare each job with the query of the same name. ``{{name}}`` expands to the query in
``name.sql``, and ``{{macro expression}}`` expands one of the macros below. Files whose names start
with an underscore are fragments included by other queries.
"""

import re
from functools import cache
from importlib.resources import files

_WHITESPACE = r"[\t-\r\x85\pZ]"
_TRIM = f"regexp_replace(@, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"
_TRIMMED_ITEM = _TRIM.replace("@", "item")
_REMOVE_WHITESPACE = f"regexp_replace(@, '{_WHITESPACE}', '', 'g')"
_DIGITS = "[0-9]+(_[0-9]+)*"
_NUMBER = (
    rf"[+-]?(inf|infinity|nan|({_DIGITS}\.?({_DIGITS})?|\.{_DIGITS})(e[+-]?{_DIGITS})?)"
)
_NORMALIZED_DECIMAL = f"lower(replace({_TRIM}, ',', '.'))"

# @ is the argument placeholder. "km" is the haversine distance between the points in table alias
# "a" and in the alias passed as the argument.
_MACROS = {
    "trim": _TRIM,
    "squeeze": _REMOVE_WHITESPACE,
    "fold": f"lower(strip_accents({_TRIM}))",
    "code": f"CASE WHEN regexp_full_match({_REMOVE_WHITESPACE}, '[0-9]{{7}}') THEN {_REMOVE_WHITESPACE} END",
    "number": (
        f"CASE WHEN regexp_full_match({_NORMALIZED_DECIMAL}, '{_NUMBER}')"
        f" THEN replace({_NORMALIZED_DECIMAL}, '_', '')::DOUBLE END"
    ),
    "given": "nullif(@, 'nan'::DOUBLE)",
    "items": f"[{_TRIMMED_ITEM} FOR item IN string_split(@, ',') IF {_TRIMMED_ITEM} != '']",
    "km": (
        "2 * 6371 * asin(sqrt(least(1, sin(radians(@.lat - a.lat) / 2) ** 2"
        " + cos(radians(a.lat)) * cos(radians(@.lat)) * sin(radians(@.lon - a.lon) / 2) ** 2)))"
    ),
}


@cache
def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        n.removesuffix(".sql") for n in filenames if n.endswith(".sql") and n[0] != "_"
    )


def build_statement(name: str) -> str:
    """Expand the includes and macros in ``name.sql`` into a self-contained SELECT statement."""

    def expand(match: re.Match) -> str:
        token, argument = match.groups()
        return (
            _MACROS[token].replace("@", argument)
            if argument
            else build_statement(token)
        )

    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)(?: ([^{}]+))?\}\}", expand, template)

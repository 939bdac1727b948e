"""Unicode-aware text cleaning. Spark's built-in ``trim`` and ``\\s`` only handle ASCII."""

from collections import defaultdict

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bit_get,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from tablegate.functions.columns import ColumnOrName, as_column, typed_literal, quoted

# Unicode's White_Space set. The zero-width space U+200B is not in it.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Characters inserted by word processors that silently break exact string comparison.
SPECIAL_CHARACTERS = {
    "nbsp": "\xa0",
    "zero_width": "\u200b",
    "en_dash": "\u2013",
    "em_dash": "\u2014",
}
_SPECIAL_CHARACTER_REPLACEMENTS = {
    "nbsp": " ",
    "zero_width": "",
    "en_dash": "-",
    "em_dash": "-",
}

_ICU_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"
_REPEATED_GROUP = regex.compile(r"\)[*+{]")


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    if isinstance(text, Column):
        return btrim(text, lit(WHITE_SPACE))
    expr = f"string({quoted(text)})"
    return F.expr(
        f"if({_has_visible_ascii_ends(expr)}, {expr}, btrim({expr}, '{WHITE_SPACE}'))"
    )


def blank_as_null(text: ColumnOrName) -> Column:
    """Trim the text and return null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only text."""
    text = as_column(text).cast("string")
    # Fast path: skip the regex for text that starts with a visible ASCII character.
    return ~(text.between("!", "~") | text.rlike(r"(?U)\S")).eqNullSafe(True)


def is_padded(name: str) -> Column:
    """Return true if the column value has leading or trailing whitespace."""
    expr = quoted(name)
    return F.expr(
        f"NOT ({_has_visible_ascii_ends(expr)}) AND {expr} != btrim({expr}, '{WHITE_SPACE}')"
    )


def has_special_character(*names: str) -> Column:
    """Return true if any of the named columns contains one of ``SPECIAL_CHARACTERS``."""
    columns = ", ".join(map(quoted, names))
    expr = f"concat_ws('', {columns})" if len(names) > 1 else columns
    return F.expr(
        " OR ".join(f"contains({expr}, '{c}')" for c in SPECIAL_CHARACTERS.values())
    )


def special_character_bits(name: str) -> Column:
    """Return a bitmask of the ``SPECIAL_CHARACTERS`` in the column, to aggregate by ``bit_or``."""
    expr = quoted(name)
    checks_by_prefix = defaultdict(list)
    for bit, char in enumerate(SPECIAL_CHARACTERS.values()):
        checks_by_prefix[char.encode()[:2]].append(
            f"if(contains({expr}, '{char}'), {2**bit}, 0)"
        )
    # Most of these characters share a two-byte UTF-8 prefix, so one search rules them all out.
    # Unlike an ASCII check, this also short-circuits for the many values with accents.
    guarded_checks = (
        f"if(contains({expr}, string(X'{prefix.hex()}')), {' | '.join(checks)}, 0)"
        for prefix, checks in checks_by_prefix.items()
    )
    return F.expr(" | ".join(guarded_checks))


def special_character_names(bits: Column) -> Column:
    """Decode a ``special_character_bits`` bitmask into an array of character names."""
    names = typed_literal(list(SPECIAL_CHARACTERS), "array<string>")
    return F.filter(names, lambda _, position: bit_get(bits, position) == 1)


def replace_special_characters(name: str) -> Column:
    """Replace non-breaking spaces and en/em dashes with ASCII, and remove zero-width spaces."""
    expr = quoted(name)
    for char_name, char in SPECIAL_CHARACTERS.items():
        expr = (
            f"replace({expr}, '{char}', '{_SPECIAL_CHARACTER_REPLACEMENTS[char_name]}')"
        )
    return F.expr(expr)


def without_white_space(text: ColumnOrName) -> Column:
    """Remove all whitespace, including internal whitespace, to normalize keys for comparison."""
    return regexp_replace(as_column(text), r"(?U)\s+", "")


def clean_code(text: ColumnOrName, remove: str = "\t \n") -> Column:
    """Delete every character in ``remove`` from a code, then trim it."""
    return trimmed(translate(as_column(text), remove, ""))


def digits_only(text: ColumnOrName) -> Column:
    """Keep only the Unicode decimal digits. Null becomes an empty string."""
    return coalesce(regexp_replace(as_column(text), r"(?U)\D+", ""), lit(""))


def matches_at_start(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the pattern matches at the start of the text, like ``re.match``.

    ``\\d`` and ``\\s`` are Unicode-aware, and ``$`` also matches before a trailing line feed.

    Java's regex engine uses a stack frame per iteration of a repeated group, and a stack overflow
    on a long text kills the executor. Such patterns therefore run in a Python UDF, whose regex
    engine does not recurse.
    """
    if not _REPEATED_GROUP.search(regex.sub(r"(?s)\\.", "x", pattern)):
        return as_column(text).rlike(f"(?Ud)^(?:{pattern})")
    compiled = regex.compile(pattern)

    def matches(texts: pa.Array) -> pa.Array:
        results = [
            None if s is None else bool(compiled.match(s)) for s in texts.to_pylist()
        ]
        return pa.array(results, pa.bool_())

    return arrow_udf(matches, "boolean")(as_column(text))


def list_items(text: ColumnOrName, separator: str = ",") -> Column:
    """Split the text on a single-character separator into trimmed, non-blank items."""
    escaped_sep = f"\\x{{{ord(separator):x}}}"
    item_pattern = rf"(?U)[^{escaped_sep}\s](?:[^{escaped_sep}]*[^{escaped_sep}\s])?"
    return regexp_extract_all(as_column(text), lit(item_pattern), 0)


def list_length(text: ColumnOrName, separator: str = ",") -> Column:
    """Return the number of ``list_items``, or null for null input."""
    return array_size(list_items(text, separator))


def nfc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC. Select the result as a column before grouping or joining on it."""
    text = as_column(text)
    return when(_has_non_ascii(text), _normalize_unicode(text, "compose")).otherwise(
        text
    )


def folded(text: ColumnOrName) -> Column:
    """Trim, strip accents and lowercase the text to normalize names for comparison.

    Select the result as a column before grouping or joining on it.
    """
    text, stripped = as_column(text), trimmed(text)
    unaccented = regexp_replace(
        _normalize_unicode(stripped, "decompose"), r"\p{Mn}+", ""
    )
    return lower(when(_has_non_ascii(text), unaccented).otherwise(stripped))


def _has_visible_ascii_ends(expr: str) -> str:
    """Build a SQL check for visible ASCII at both ends: common, and far cheaper than trimming."""
    last_byte = f"string(substring(binary({expr}), -1))"
    return (
        f"{expr} >= '!' AND {expr} < '~' AND {last_byte} >= '!' AND {last_byte} <= '~'"
    )


def _has_non_ascii(text: Column) -> Column:
    return octet_length(text) > length(text)


def _normalize_unicode(text: Column, method: str) -> Column:
    """Normalize non-null text in the JVM, using the ICU library bundled with Spark.

    Spark treats every ``reflect`` call as non-deterministic, so it is only allowed in projections
    and filters.
    """
    return reflect(lit(_ICU_NORMALIZER_CLASS), lit(method), text, lit(False))

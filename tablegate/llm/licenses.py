"""License detection by sentence (German, Manabe and Inoue, "A sentence-matching method", 2010).

Text is split into sentences, each sentence is normalized and mapped to the identifiers of known
license sentences, and ordered rules are matched against that sequence. The whole pipeline uses
native Spark expressions.

A sentence that grants licenses by name gets one identifier per license. It is parsed clause by
clause, so a license name only counts inside a grant that is not negated.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tablegate.functions.columns import map_lookup
from tablegate.llm import license_rules as known
from tablegate.llm.license_rules import (
    CATEGORIES,
    PREFILTER_KEYWORDS,
    OPENING_SENTENCE,
    RULES,
)

UNKNOWN_SENTENCE = "?"

# Don't split on a period before a digit ("v. 2.0") or on line breaks, since notices are wrapped.
_SENTENCE_END = r"\.\s++(?![0-9])"
# The body of a full license text must not extend into another match or past the next license title.
_BODY = "(?:(?!_title)[^<])*?"
# An SPDX tag anywhere, or "License:" at the start of a line, forms one sentence up to end of line.
_TAG_LINE = (
    r"""(?m)(?:spdx-license-identifier|^[^\p{L}\n]{0,40}+licen[sc]es?)["']?\h*:(.*)"""
)


def scan_licenses(docs: DataFrame, max_gap: int = 2) -> DataFrame:
    """Add ``license_sentences``, the distinct ``licenses`` and the strictest ``license_category``.

    The full text is scanned and both arrays are in text order. A rule's sentences must appear in
    sequence, separated by at most ``max_gap`` unknown sentences. Plain mentions of a license and
    negated grants ("no longer licensed under") do not count as grants. Every license in a grant is
    reported, even if they are alternatives, and unknown ones are reported as Unrecognised, so
    filtering on the category is conservative.

    Null or empty text, or text without a notice, yields empty arrays and a null category. Rows are
    processed independently without a shuffle, so ids and duplicates have no effect. Empty input
    returns an empty DataFrame.
    """
    sentence_ids = col("license_sentences")
    strictness = {rule.name: CATEGORIES.index(rule.category) for rule in RULES}
    max_strictness = array_max(
        transform("licenses", lambda name: map_lookup(strictness, name, "int"))
    )
    return (
        docs.withColumn("license_sentences", sentence_identifiers(col("text")))
        .withColumn("licenses", _match_rules(sentence_ids, max_gap))
        .withColumn("license_sentences", array_remove(sentence_ids, UNKNOWN_SENTENCE))
        .withColumn("license_category", get(lit(list(CATEGORIES)), max_strictness))
    )


def sentence_identifiers(text: Column) -> Column:
    """Return the text's sentence identifiers in order, or an empty array if no rule can match."""
    lowered = lower(text)
    has_keyword = exists(
        array(lowered),
        lambda x: reduce(operator.or_, map(x.contains, PREFILTER_KEYWORDS)),
    )
    sentences = split(
        regexp_replace(lowered, _TAG_LINE, f". {known.SPDX_TAG} $1. "), _SENTENCE_END
    )
    return when(
        has_keyword, flatten(transform(sentences, _identify_sentence))
    ).otherwise(array())


def _identify_sentence(sentence: Column) -> Column:
    """Return one identifier, or several if headings and clauses are not separated by periods."""
    cleaned = regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")
    normalized = replace(cleaned, lit("licenc"), lit("licens"))
    prefilter_pattern = _any_of(
        [known.GRANT_PATTERN, *known.SENTENCE_PATTERNS.values()]
    )

    def extract_identifiers(text: Column) -> Column:
        without_negated = regexp_replace(
            text, rf"\b{known.NEGATION_PATTERN} (?:{known.GRANT_PATTERN})\b", "not"
        )
        clauses = split(
            without_negated,
            rf" (?=(?:{known.GRANT_PATTERN}|{known.GRANT_END_PATTERN})\b)",
        )
        clause_ids = array_join(flatten(transform(clauses, _identify_clause)), " ")
        matched_ids = when(text.rlike(prefilter_pattern), clause_ids).otherwise("")
        return split(regexp_replace(matched_ids, "^$", UNKNOWN_SENTENCE), " ")

    return transform(array(normalized), extract_identifiers)[0]


def _identify_clause(clause: Column) -> Column:
    unknown_ids = when(
        _grants_unknown_license(clause), array(lit(known.OTHER_GRANT))
    ).otherwise(array())
    grant_ids = concat(
        _match_phrases(clause, known.SENTENCE_PATTERNS | known.LICENSE_NAME_PATTERNS),
        unknown_ids,
    )
    is_grant = clause.rlike(rf"^(?:{known.GRANT_PATTERN})\b")
    return when(is_grant, grant_ids).otherwise(
        _match_phrases(clause, known.SENTENCE_PATTERNS)
    )


def _match_phrases(clause: Column, patterns: Mapping[str, str]) -> Column:
    """Return the identifiers of the patterns found in the clause, in order of appearance."""

    def to_identifier(phrase: Column) -> Column:
        names = (
            when(phrase.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in patterns.items()
        )
        return coalesce(*names)

    matches = regexp_extract_all(clause, lit(_any_of(patterns.values())), 0)
    return transform(matches, to_identifier)


def _grants_unknown_license(grant: Column) -> Column:
    """Check whether a grant has an unknown license: by name, in a tag list, or as its only one."""
    masked = regexp_replace(grant, _any_of(known.LICENSE_NAME_PATTERNS.values()), "#")
    named_pattern = (
        rf"^(?!subject).* (?!(?:{known.NAME_STOPWORDS}|#|under|spdx) )\S+ license\b"
    )
    tag_pattern = (
        rf"^{known.SPDX_TAG} .* (?:and|or) (?!#|later\b|any\b|at\b|the\b|or\b)\S"
    )
    sole_license_pattern = rf"^(?:{known.EXPLICIT_GRANT_PATTERN}) [^#]+$"
    return masked.rlike(f"{named_pattern}|{tag_pattern}|{sole_license_pattern}")


def _any_of(patterns: Iterable[str]) -> str:
    return rf"\b(?:{'|'.join(patterns)})\b"


def _match_rules(identifiers: Column, max_gap: int) -> Column:
    gap_pattern = rf" (?:\{UNKNOWN_SENTENCE} ){{0,{max_gap}}}"
    sequence = array_join(identifiers, " ")
    for rule in RULES:
        pattern = (
            rf"\b(?:{OPENING_SENTENCE} )?{gap_pattern.join(rule.sentences.split())}\b"
        )
        if rule.closing:
            pattern += f"(?:{_BODY} {rule.closing})?"
        sequence = regexp_replace(sequence, pattern, f"<{rule.name}>")
    return array_distinct(regexp_extract_all(sequence, lit("<([^>]+)>")))

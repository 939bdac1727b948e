"""Detect and mask PII using validated regex patterns and a character-level tagger.

The patterns reliably match the standard formats. The tagger also scans the full text and adds what
the patterns cannot express: national phone numbers, obfuscated addresses, IPv6, mistyped card
numbers and secrets.
"""

import re
from collections.abc import Sequence
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, length, xxhash64

from tablegate.llm.frames import make_text_udf
from tablegate.llm.pii_examples import generate_synthetic_examples
from tablegate.llm.span_tagger import Span, SpanTagger


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_valid_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (prefilter characters, regex, validator); at least one of the characters must
# occur in the text. The regexes avoid rescanning long runs: the email pattern consumes any local
# part and leaves the validator to require the domain, and the IP pattern cannot start mid-number.
_PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?",
        lambda m: m[1],
    ),
    "ip": ("0123456789", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}", _is_valid_ip),
    "card": ("0123456789", r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    "phone": (
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def train_tagger(
    labeled_docs: DataFrame, max_chars: int = 5_000_000, **fit_kwargs
) -> SpanTagger:
    """Train a tagger on texts that are fully annotated with ``spans`` (kind, start, end).

    Samples the texts with the lowest hashes, up to ``max_chars`` in total. Null texts and spans
    containing a null are ignored, and a null span list is treated as empty. ``fit_kwargs`` are
    passed to ``SpanTagger.fit``.
    """
    texts = labeled_docs.select("text", "spans").filter(
        length("text").between(1, max_chars)
    )
    mean_length = texts.agg(avg(length("text"))).first()[0] or 1
    sample = texts.orderBy(xxhash64("text", "spans")).limit(
        int(max_chars / mean_length)
    )
    examples, remaining_chars = [], max_chars
    for text, spans in sample.toLocalIterator():
        if (remaining_chars := remaining_chars - len(text)) < 0:
            break
        parsed_spans = (
            Span(span.kind, span.start, span.end) for span in spans or () if span
        )
        examples.append((text, [span for span in parsed_spans if None not in span]))
    return SpanTagger.fit(examples, **fit_kwargs)


@cache
def starter_tagger() -> SpanTagger:
    """Return a tagger trained on synthetic examples. The first call trains it, in about 30 s."""
    return SpanTagger.fit(generate_synthetic_examples(6_000))


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add the PII ``spans`` (kind, start, end, by_pattern) of each full text, in code points.

    Spans are sorted by start, then in ``PATTERN_KINDS`` order with tagger spans last. Each
    pattern's matches are leftmost and non-overlapping, and a match that fails validation is dropped
    without being rescanned. A tagger span of any length is included unless pattern matches cover it
    completely. Null or empty text has no spans. Rows are processed independently without a shuffle,
    so ids and duplicates have no effect. Empty input returns an empty DataFrame.
    """
    spans_schema = (
        "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
    )
    return docs.withColumn(
        "spans", make_text_udf(partial(_detect_spans, tagger), spans_schema)("text")
    )


def mask_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span ``find_personal_data`` finds in ``text`` with its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged into one mask, using the first span's kind. Everything else,
    including null text, is unchanged.
    """
    masked = make_text_udf(partial(_mask_texts, tagger), "string")("text")
    return docs.withColumn("text", coalesce(masked, "text"))


def find_pattern_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS.items()
        if any(char in text for char in prefilter_chars)
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


def _detect_spans(tagger: SpanTagger, encoded: list[bytes]) -> list[list[tuple]]:
    texts = [text.decode(errors="replace") for text in encoded]
    return [
        _combine_spans(text, tagger_spans)
        for text, tagger_spans in zip(texts, tagger.tag(texts))
    ]


def _combine_spans(text: str, tagger_spans: Sequence[Span]) -> list[tuple]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    is_uncovered = np.ones(len(text), bool)
    for _, start, end, _ in spans:
        is_uncovered[start:end] = False
    for kind, start, end in tagger_spans:
        value = text[start:end]
        start, end = end - len(value.lstrip()), start + len(value.rstrip())
        if is_uncovered[start:end].any():
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: span[1])


def _mask_texts(tagger: SpanTagger, encoded: list[bytes]) -> list[str | None]:
    """Mask each text, or return None if it has no spans to avoid serializing it back to the JVM."""

    def mask(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    detections = zip(encoded, _detect_spans(tagger, encoded))
    return [
        mask(text.decode(errors="replace"), spans) if spans else None
        for text, spans in detections
    ]

"""Quality filtering with two fixed thresholds and a decision list learned from labelled documents."""

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest, lit, xxhash64

from tablegate.llm.decision_list import DecisionList, learn_decision_list
from tablegate.llm.frames import make_text_udf, with_struct_fields
from tablegate.llm.words import GOLDEN, Words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Maps each character count column to the bytes it counts. In UTF-8, every code point has exactly
# one byte outside 0x80 to 0xBF.
_CHARACTER_COUNTS = {
    "word_chars": bytes(
        [*range(9), *range(14, 32), *range(33, 0x80), *range(0xC0, 0x100)]
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNT_COLUMNS = (
    "n_words",
    "n_repeat_words",
    "n_stutters",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)

# Features available to rules in addition to n_words, as name -> (numerator, denominator).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("n_words", *RATIOS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIOS``, computed over the full text; all are 0 if null or blank.

    Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an eight-word window that occurs more than once in
    the text, and ``n_stutters`` counts words equal to the previous word.
    """
    counts_udf = make_text_udf(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return with_struct_fields(docs, counts_udf("text")).withColumns(ratios)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that predict the ``quality`` label (0 or 1) from document statistics.

    Training uses at most ``max_examples`` labelled documents, sampled by hash. Null labels and
    labels with no matching document are ignored; duplicate labels count as separate examples. With
    no labels, the decision list is empty and keeps every document.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality") != 0).alias("is_good")
    ).dropna()
    sort_keys = [xxhash64("doc_id"), "is_good"]
    sampled_labels = broadcast(valid_labels.orderBy(*sort_keys).limit(max_examples))
    examples = with_statistics(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    # Duplicate doc_ids can fan out the join, so apply the limit again.
    table = (
        examples.orderBy(*sort_keys, *FEATURES)
        .limit(max_examples)
        .drop("text")
        .toArrow()
    )
    features = {name: table[name].to_numpy().astype(float) for name in FEATURES}
    return learn_decision_list(features, table["is_good"].to_numpy().astype(bool))


def classify_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the statistics, ``base_failed``, the first matching learned ``rule``, and ``kept``.

    A text fails the base checks, and is never kept, if it is null or empty, has fewer than 20
    words, or has over 30% of its words in repeated windows. The rules classify all other texts.
    Rows are evaluated independently without a shuffle, so ids and duplicate rows have no effect.
    Empty input gives empty output.
    """
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    return with_statistics(docs).withColumns(
        {
            "base_failed": base_failed,
            "rule": rules.first_match(),
            "kept": ~base_failed & rules.verdict(),
        }
    )


def _compute_text_counts(texts: list[bytes]) -> list[tuple]:
    words = Words(texts)
    word_stats = np.stack(
        [words.counts, _count_repeated_words(words), _count_adjacent_repeats(words)],
        axis=1,
    )
    return [
        (*stats, *_count_lines_and_chars(text))
        for stats, text in zip(word_stats.tolist(), texts)
    ]


def _count_lines_and_chars(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    remaining_lengths = (
        len(text.translate(None, char_class))
        for char_class in _CHARACTER_COUNTS.values()
    )
    return (
        len(lines),
        len(lines) - len(set(lines)),
        *(len(text) - n for n in remaining_lengths),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx, starts = words.windows(REPEAT_WINDOW)
    keys = words.fingerprints(starts, REPEAT_WINDOW) + text_idx.view(np.uint64) * GOLDEN
    _, inverse, key_counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = key_counts[inverse] > 1
    # Count each window only up to the next repeated one, so overlaps are not double-counted.
    n_covered = np.minimum(
        np.diff(starts[is_repeated], append=len(words.starts)), REPEAT_WINDOW
    )
    return np.bincount(text_idx[is_repeated], n_covered, len(words.counts)).astype(
        np.int64
    )


def _count_adjacent_repeats(words: Words) -> np.ndarray:
    text_idx, starts = words.windows(2)
    return np.bincount(
        text_idx[words.names[starts] == words.names[starts + 1]],
        minlength=len(words.counts),
    )

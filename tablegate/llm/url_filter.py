"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams.

Parsing, rules, features and scores are all Spark expressions, so no Python runs in the tasks.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    expr,
    greatest,
    ifnull,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_STEPS, _RATE, _MOMENTUM = 400, 6.0, 0.98


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with a bias and one weight in [-99, 99] per hash bucket."""

    weights: Sequence[float]
    bias: float

    def block_probability(self) -> Column:
        """Return the predicted block probability. Requires ``host`` and ``path`` columns."""
        # Use a binary literal: Spark rebuilds an array literal wherever constant folding fails.
        weight_table = lit(
            b"".join(b"%6d" % round(1_000 * weight) for weight in self.weights)
        )

        def add_weight(acc: Column, bucket: Column) -> Column:
            thousandths = (
                substring(weight_table, 6 * bucket + 1, 6).cast("string").cast("bigint")
            )
            return array(acc[0] + thousandths, acc[1] + 1)

        def normalize(acc: Column) -> Column:
            return acc[0] / 1_000 / sqrt(greatest(acc[1], lit(1)))

        # Accumulate the weight sum and count together so that n-grams are extracted only once.
        initial = expr("array(0L, 0L)")
        features = _ngram_features(len(self.weights))
        logit = self.bias + sum(
            aggregate(buckets, initial, add_weight, normalize) for buckets in features
        )
        return 1 / (1 + exp(-logit))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed from after the first ``://`` in ``url``.

    Both exclude the query and fragment, and both are empty if the URL is null or contains no
    ``://``.
    """
    host, path = (
        regexp_extract(ifnull("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": lowercase_host, "path": path})


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 2**15,
    l2: float = 1e-5,
) -> UrlModel:
    """Train a model to predict ``blocked`` from ``url`` on up to ``max_examples`` hash-sampled rows.

    The bias is fixed at the smoothed log-odds of the blocked class, so a URL with no known n-grams
    scores the base rate. Rows with nulls and duplicate rows are dropped. With no examples, every
    URL gets probability 0.5.
    """
    distinct = labelled.select("url", "blocked").dropna().distinct()
    sampled = distinct.orderBy(xxhash64("url"), "blocked").limit(max_examples)
    examples = (
        with_host_and_path(sampled)
        .select("blocked", array(_ngram_features(n_buckets)))
        .collect()
    )
    labels = np.array([row.blocked for row in examples], float)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not (
        features := [
            (i, buckets)
            for i, row in enumerate(examples)
            for buckets in row[1]
            if buckets
        ]
    ):
        return UrlModel([0.0], bias)

    sizes = np.array([len(buckets) for _, buckets in features])
    rows = np.repeat([i for i, _ in features], sizes)
    columns = np.concatenate([buckets for _, buckets in features])
    values = np.repeat(sizes**-0.5, sizes)
    weights, velocity = np.zeros((2, n_buckets))
    for _ in range(_STEPS):
        logits = bias + np.bincount(rows, weights[columns] * values, len(labels))
        errors = ((1 + np.tanh(logits / 2)) / 2 - labels) / len(labels)
        gradient = np.bincount(columns, errors[rows] * values, n_buckets) + l2 * weights
        velocity = _MOMENTUM * velocity - _RATE * gradient
        weights = weights + velocity
    return UrlModel(weights.clip(-99, 99).tolist(), bias)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the model's ``block_probability`` and the ``verdict``.

    The matching rule with the longest name takes precedence, with ties going to the first listed.
    If no rule matches, ``rule`` is null and the URL is blocked when its probability exceeds the
    threshold. A null, empty or malformed URL has no n-grams, so it is scored on the bias alone.
    URLs are never truncated, and rows are classified independently without a shuffle. Empty input
    produces empty output.
    """
    host = concat(lit("."), "host")
    path = col("path")
    matches = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    match = coalesce(*matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        with_host_and_path(pages)
        .withColumns({"rule": match[0], "block_probability": model.block_probability()})
        .withColumn("verdict", coalesce(match[1], model_verdict))
    )


def _ngram_features(n_buckets: int) -> list[Column]:
    """Return n-gram hash buckets for the host and the path. Callers scale each to unit length."""

    def hash_ngrams(field: str) -> Column:
        padded = concat(lit("^"), field, lit("$"))
        # A lookahead finds overlapping n-grams in one pass; substring would rescan for each one.
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_SIZES
        )
        return transform(
            concat(*ngrams),
            lambda ngram: pmod(F.hash(lit(field), ngram), lit(n_buckets)),
        )

    return [hash_ngrams("host"), hash_ngrams("path")]

"""Every address, number and key in this file is made up for the tests."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm import pii, queries
from tablegate.llm.lstm_crf import Network, viterbi
from tablegate.llm.pii_examples import generate_synthetic_examples
from tablegate.llm.span_tagger import WINDOW, Span
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import assert_same_rows, create_df, records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_digits = "".join(
            str(digit * (1 + n % 2)) for n, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    return pii.starter_tagger()


TEXT_FRAGMENTS = [
    *"a_.@-+ (0é",
    "1.2.",
    "0255.",
    "256",
    "a@b.c",
    "4111111111111111",
    "+1 (555) 555-01",
]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert pii.find_pattern_spans(text) == reference_spans(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(w + rng.normal(0, 0.3, w.shape) for w in Network.random(5, 3, 2, 3))
    )
    symbols = rng.integers(0, 5, (7, 4))
    tags = rng.integers(0, 3, (7, 4))
    loss, gradients = network.loss_and_gradient(symbols, tags)
    for weights, gradient in zip(network, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            perturbed_loss = network.loss_and_gradient(symbols, tags)[0]
            weights[index] -= 1e-7
            assert (perturbed_loss - loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_decode_returns_most_likely_path():
    rng = np.random.default_rng(1)
    paths = np.array(list(product(range(3), repeat=4)))
    for _ in range(20):
        network = Network(
            *(w + rng.normal(0, 1, w.shape) for w in Network.random(5, 3, 2, 3))
        )
        symbols = rng.integers(0, 5, (4, 1))
        losses = np.array(
            [network.loss_and_gradient(symbols, path[:, None])[0] for path in paths]
        )
        assert np.exp(-losses).sum() == pytest.approx(1)
        assert network.decode(symbols)[:, 0].tolist() == paths[losses.argmin()].tolist()


def test_viterbi_transition_scores_override_weak_emission():
    emissions = np.array([[0, 9], [1, 0], [0, 9]], float)[:, :, None]
    assert viterbi(emissions, 3 * np.eye(2) - 3).ravel().tolist() == [1, 1, 1]


def test_tagger_predicts_exact_spans_on_held_out_examples(tagger):
    texts, spans = zip(*generate_synthetic_examples(600, seed=1))
    expected, predicted = (
        {
            (index, span)
            for index, text_spans in enumerate(span_lists)
            for span in text_spans
        }
        for span_lists in (spans, tagger.tag(texts))
    )
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def test_tagger_predicts_exact_spans_for_pii_injected_into_corpus_text(
    tagger, usual_dir
):
    texts = (row["text"] for row in records(usual_dir, "documents"))
    background = " ".join(
        text for text in texts if not re.search("[0-9@]", text)
    ).split()
    texts, spans = zip(*generate_synthetic_examples(600, seed=2, background=background))
    assert (
        sum(
            expected == predicted
            for expected, predicted in zip(spans, tagger.tag(texts))
        )
        >= 0.95 * 600
    )


def test_tagger_distinguishes_pii_from_similar_text(tagger):
    cases = {
        "see array [of] things [for] you now": [],
        "see array [at] things [dot] org now": ["email"],
        "in 1990 1991 1992 1993 it rose": [],
        "by 4990 1991 1992 1993 it rose": ["card"],
        "ISBN 978-0-306-40615-7 is the book": [],
        "call 555.123.4567 now": ["phone"],
    }
    assert [[span.kind for span in spans] for spans in tagger.tag(list(cases))] == list(
        cases.values()
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    filler = random_text(200, 1)
    texts = [f"{filler[:n]} {key} and so on" for n in range(2 * WINDOW)]
    assert tagger.tag(texts) == [
        [Span("secret", n + 1, n + 41)] for n in range(2 * WINDOW)
    ]
    assert tagger.tag([f"key {key * 40} end"]) == [[Span("secret", 4, 1604)]]


def test_masking_includes_tagger_only_spans_and_preserves_non_pii_numbers(
    spark, tagger
):
    non_pii_text = (
        "In 2019 version 3.2.1 cost $1,299.00 at 10:45 on 2020-03-04, up 12.5%."
    )
    cases = {
        "😀 write to ann.lee@mail.example.com today": "😀 write to <EMAIL> today",
        "or to annlee [at] example [dot] org instead": "or to <EMAIL> instead",
        "call (202) 555-0143 or +44 20 7946 0958 now": "call <PHONE> or <PHONE> now",
        "card 4111 1111 1111 1111, host 192.0.2.17": "card <CARD>, host <IP>",
        "from 2001:0db8:85a3:12:7ab3:8a2e:0370:7334 only": "from <IP> only",
        "see 10.0.0.1@host.example.org": "see <EMAIL>",
        non_pii_text: non_pii_text,
    }
    masked_df = pii.mask_personal_data(documents(spark, enumerate(cases)), tagger)
    assert_same_rows(masked_df, enumerate(cases.values()))


def test_job_reports_all_pattern_spans_and_none_in_plain_text(spark, usual_dir):
    texts = {row["doc_id"]: row["text"] for row in records(usual_dir, "documents")}
    rows = queries.personal_data_spans(spark, usual_dir).collect()
    assert len(rows) == len(texts) and any("secret" in row.spans for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        base_spans = sorted(reference_spans(text), key=lambda span: span[1])
        formatted_spans = ["{}:{}:{}".format(*span) for span in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [s[0] for s in base_spans].count(kind)
            for kind in REFERENCE_PATTERNS
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
        assert re.search("[0-9@]", text) or not row.spans


def test_tagger_learns_new_entity_type_from_labelled_table(spark):
    rows = [(None, None), ("no spans", None), ("odd span", [(None, 0, 3), None])]
    for n in range(200):
        prefix, badge = random_text(n % 9, n) + " ", f"#{n:04}/X"
        rows.append(
            (f"{prefix}{badge} {n} more", [("badge", len(prefix), len(prefix) + 7)])
        )
    trained_tagger = pii.train_tagger(
        create_df(spark, rows, LABELLED_SCHEMA), n_steps=120
    )
    assert trained_tagger.tag(["room 12 holds #9876/X now"]) == [
        [Span("badge", 14, 21)]
    ]
    assert pii.train_tagger(create_df(spark, [], LABELLED_SCHEMA)).tag(["#9876/X"]) == [
        []
    ]


def test_short_tagged_values_are_reported_and_masked(spark):
    rows = []
    for n in range(200):
        prefix = random_text(n % 9, n) + " "
        span = ("postcode", len(prefix), len(prefix) + 5)
        rows.append((f"{prefix}{n * 37:05} {random_text(3, n)}", [span]))
    trained_tagger = pii.train_tagger(
        create_df(spark, rows, LABELLED_SCHEMA), n_steps=120
    )
    docs_df = documents(spark, [(1, "send it to 98765 today")])
    assert pii.find_personal_data(docs_df, trained_tagger).first().spans == [
        ("postcode", 11, 16, False)
    ]
    assert (
        pii.mask_personal_data(docs_df, trained_tagger).first().text
        == "send it to <POSTCODE> today"
    )


def test_handles_edge_case_rows(spark, tagger):
    long_runs = [
        (20, "7" * 200_000 + ".1.1.1"),
        (21, "@ " + "a" * 200_000),
        (22, "1 " * 100_000),
    ]
    result_df = pii.find_personal_data(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS + long_runs)), tagger
    )
    assert_columns_preserved(result_df, "spans")
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 3
    assert not any(span.by_pattern for row in rows for span in row.spans)
    assert_same_rows(
        pii.mask_personal_data(documents(spark, EDGE_CASE_DOCS), tagger), EDGE_CASE_DOCS
    )
    assert pii.find_personal_data(documents(spark, []), tagger).collect() == []

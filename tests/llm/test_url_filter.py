"""All URLs here are made up for the tests."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tablegate.llm import queries
from tablegate.llm.url_examples import generate_synthetic_urls
from tablegate.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, train_url_model
from tests.llm.support import (
    assert_columns_preserved,
    with_conflicting_columns,
    random_text,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, records

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "a.example.org", "/e"),
    UrlRule(BLOCK, "com", "/de/"),
]


def make_labelled_urls(seeds) -> list[tuple[str, bool]]:
    templates = [
        ("https://{}-casino.test/{}", True),
        ("http://www.{}.test/buy-pills/{}", True),
        ("https://{}.test/{}", False),
        ("http://www.{}-museum.test/news/{}", False),
        ("https://{}.test/{}?q=casino", False),
    ]
    return [
        (templates[n % 5][0].format(*random_text(2, n).split()), templates[n % 5][1])
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(range(400)),
        *make_labelled_urls(range(9)),
        (None, True),
        ("http://a", None),
    ]
    return train_url_model(
        with_conflicting_columns(
            create_df(spark, [*rows, ("", False)], LABELLED_SCHEMA)
        )
    )


def test_model_classifies_held_out_urls_without_python_udfs_or_shuffles(spark, model):
    result_df = filter_urls(
        create_df(spark, make_labelled_urls(range(400, 900)), LABELLED_SCHEMA),
        [],
        model,
    )
    assert result_df.where("blocked = (verdict = 'block')").count() >= 495
    plan = get_physical_plan(
        filter_urls(spark.range(9).selectExpr("string(id) AS url"), RULES, model)
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_longest_matching_rule_overrides_model(spark, model):
    cases = [
        ("https://Top-CASINO.org/x", "top-casino.org", "/x", "org/", ALLOW),
        (
            "http://w.example.org/es/1?a=/b#c",
            "w.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        ("http://a.example.org/es/", "a.example.org", "/es/", "example.org/es/", BLOCK),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("x://com/de/a://b", "com", "/de/a://b", "com/de/", BLOCK),
        ("http://É.org?x=/es/", "É.org", "", None, ALLOW),
        ("https://top-casino.test/a\nb", "top-casino.test", "/a\nb", None, BLOCK),
    ]
    result_df = filter_urls(create_df(spark, cases, "url string"), RULES, model)
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_handles_edge_case_urls(spark, model):
    long_path = "/" + "é😀" * 100_000
    urls = [None, None, "", "example.org/es/", "://", f"http://org{long_path}"]
    result_df = filter_urls(
        with_conflicting_columns(create_df(spark, zip(urls), "url string")),
        RULES,
        model,
    )
    assert_columns_preserved(result_df, "host", "path", "rule", "verdict")
    expected = [("", "", None, ALLOW)] * 5 + [("org", long_path, "org/", ALLOW)]
    assert_same_rows(result_df.select("host", "path", "rule", "verdict"), expected)


def test_handles_empty_tables(spark):
    untrained_model = train_url_model(create_df(spark, [], LABELLED_SCHEMA))
    assert (
        filter_urls(
            create_df(spark, [], "url string"), RULES, untrained_model
        ).collect()
        == []
    )
    [row] = filter_urls(
        create_df(spark, [("http://a.test/",)], "url string"), [], untrained_model
    ).collect()
    assert (row.block_probability, row.verdict) == (0.5, ALLOW)


@pytest.fixture(scope="module")
def starter_model(spark):
    return train_url_model(generate_synthetic_urls(spark))


def test_block_probability_is_sigmoid_of_ngram_weights(spark, starter_model):
    def extract_ngrams(field: str, text: str) -> list[tuple]:
        padded = f"^{text}$"
        return [
            (field, padded[i : i + n])
            for n in (3, 4, 5)
            for i in range(len(padded) - n + 1)
        ]

    url_parts = [
        ("casino.test", "/a"),
        ("museum.test", "/pills/pills"),
        ("é😀", ""),
        ("", ""),
    ]
    ngrams_by_url = {
        f"x://{h}{p}?poker": (extract_ngrams("host", h), extract_ngrams("path", p))
        for h, p in url_parts
    }
    all_ngrams = {
        ngram
        for field_ngrams in ngrams_by_url.values()
        for ngrams in field_ngrams
        for ngram in ngrams
    }
    hashed_rows = (
        create_df(spark, all_ngrams, "field string, gram string")
        .select("*", F.hash("*"))
        .collect()
    )
    weights = starter_model.weights
    weight_by_ngram = {
        row[:2]: round(1_000 * weights[row[2] % len(weights)]) / 1_000
        for row in hashed_rows
    }
    logits = {
        url: sum(
            sum(map(weight_by_ngram.get, ngrams)) / math.sqrt(len(ngrams))
            for ngrams in field_ngrams
            if ngrams
        )
        for url, field_ngrams in ngrams_by_url.items()
    }
    expected = [
        (url, 1 / (1 + math.exp(-starter_model.bias - logit)))
        for url, logit in logits.items()
    ]
    result_df = filter_urls(
        create_df(spark, zip(ngrams_by_url), "url string"), [], starter_model
    )
    assert_same_rows(result_df.select("url", "block_probability"), expected)


def test_starter_model_classifies_held_out_in_vocabulary_urls(spark, starter_model):
    result_df = filter_urls(
        generate_synthetic_urls(spark, 1_000, seed=1), [], starter_model
    )
    assert result_df.where("blocked = (verdict = 'block')").count() >= 970


def test_starter_model_allows_out_of_vocabulary_urls(spark, starter_model):
    urls = [
        ("https://{}-{}.example.net/{}".format(*random_text(3, n).split()),)
        for n in range(500)
    ]
    result_df = filter_urls(create_df(spark, urls, "url string"), [], starter_model)
    assert result_df.where("verdict = 'allow'").count() >= 475


def test_job_applies_longest_matching_rule_or_falls_back_to_model(spark, usual_dir):
    url_by_page_id = {row["page_id"]: row["url"] for row in records(usual_dir, "pages")}
    rows = queries.url_verdicts(spark, usual_dir).collect()
    assert len(rows) == len(url_by_page_id)
    for row in rows:
        host, path = re.search(
            "://([^/?#]*)([^?#]*)", url_by_page_id[row.page_id]
        ).groups()
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        model_fallback = 0, None, "block" if row.block_probability > 0.5 else "allow"
        assert row[1:5] == (
            host.lower(),
            path,
            *max(matching_rules, default=model_fallback)[1:],
        )

    is_spam = re.compile("casino|bets|pills|adult|spam|ads-").search
    n_correct = sum(
        (row.block_probability > 0.5) == bool(is_spam(row.host)) for row in rows
    )
    assert n_correct >= 0.99 * len(rows)

"""Tests that rendered Markdown and JUnit reports match the source JSON."""

import json
import re
from xml.etree import ElementTree

from tablegate.queries import reports
from tests import plain
from tests.support import records


def load_stored_results(data_dir) -> dict[int, list[dict]]:
    """Return each parseable report's results, with missing lists filled in and nulls dropped."""
    results_by_id = {}
    for row in records(data_dir, "run_reports"):
        try:
            # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
            results = json.loads(row["report_json"], parse_constant=int)["results"]
        except (ValueError, TypeError, KeyError):
            continue
        if isinstance(results, list):
            results_by_id[row["report_id"]] = [
                normalize_result(result) for result in results if result is not None
            ]
    return results_by_id


def normalize_result(result: dict) -> dict:
    severities = ("errors", "warnings", "info")
    return result | {
        key: [f for f in result.get(key) or () if f is not None] for key in severities
    }


def test_markdown_pages_match_report_json(spark, data_dir):
    expected = load_stored_results(data_dir)
    pages = plain.group_by(
        sorted(reports.render_report_pages(spark, data_dir).collect()),
        lambda page: page[0],
    )
    assert pages.keys() == expected.keys()
    for report_id, (summary, *check_pages) in pages.items():
        results = expected[report_id]
        assert len({page.file_name for page in pages[report_id]}) == 1 + len(results)
        assert ("Status: **FAILED**" in summary.markdown) == any(
            r["errors"] for r in results
        )
        check_rows = re.findall(
            r"^\| .* \| (?:PASSED|FAILED) \|", summary.markdown, re.M
        )
        assert len(check_rows) == len(results)
        for page, result in zip(check_pages, results, strict=True):
            findings = result["errors"] + result["warnings"] + result["info"]
            messages = [
                f["message"].replace("\n", " ")
                for f in findings
                if f.get("message") is not None
            ]
            rendered_messages = re.findall("^- Message: (.*)$", page.markdown, re.M)
            assert [
                re.sub(r"\\(.)", r"\1", line) for line in rendered_messages
            ] == messages
            assert page.markdown.count("\n### ") == len(findings)
            assert ("Status: **FAILED**" in page.markdown) == bool(result["errors"])


def test_junit_documents_match_report_json(spark, data_dir):
    expected = load_stored_results(data_dir)
    documents = dict(reports.render_junit_reports(spark, data_dir).collect())
    assert documents.keys() == expected.keys()
    for report_id, results in expected.items():
        suite = ElementTree.fromstring(documents[report_id])
        cases = [(case.get("name"), case.find("failure") is not None) for case in suite]
        assert cases == [
            (result.get("category") or "", bool(result["errors"])) for result in results
        ]
        assert int(suite.get("failures")) == sum(failed for _, failed in cases)

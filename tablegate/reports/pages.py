"""Render parsed reports as human-readable Markdown and as JUnit XML for CI servers.

Rendering uses column expressions, so the same code handles a single report or a whole archive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tablegate.reports.stored import CHANNEL_LISTS

_MAX_ROWS_SHOWN = 10
_MAX_ERRORS_SHOWN = 3
_DISPLAY_FIELDS = ("message", "rule", "column", "expected", "actual")
_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"

_RUN_TEMPLATE = """\
- Run at: %s
- File: %s
- Size: %s rows, %s columns
"""
_SUMMARY_PAGE_TEMPLATE = """\
# Validation summary

- Status: **%s**
%s- Seconds: %s

| Checks | Passed | Failed | Errors | Warnings | Info |
|---|---|---|---|---|---|
| %d | %d | %d | %d | %d | %d |

## Checks

| Check | Status | Errors | Warnings | Info |
|---|---|---|---|---|
%s%s"""
_CHECK_ROW_TEMPLATE = "| %s | %s | %d | %d | %d |\n"
_FAILED_CHECK_TEMPLATE = "\n## Leading errors of %s\n\n%s%s"
_CHECK_PAGE_TEMPLATE = """\
# Check: %s

- Status: **%s**
%s%s%s"""

_TEST_SUITE_TEMPLATE = """\
<?xml version="1.0" encoding="UTF-8"?>
<testsuite name="%s" timestamp="%s" tests="%d" failures="%d">
%s</testsuite>
"""
_TEST_CASE_TEMPLATE = '  <testcase classname="tablegate" name="%s">%s<system-out>%s</system-out></testcase>\n'
_FAILURE_TEMPLATE = '<failure message="%d errors">%s</failure>'


def render_markdown_pages(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Render a summary page (page_no 0) and one page per check for each readable report.

    Returns ``keep``, page_no, a ``file_name`` that is unique within the report, and ``markdown``.
    """
    metadata_fields = ("timestamp", "data_file", "row_count", "column_count")
    run_info = format_string(
        _RUN_TEMPLATE,
        *(_escape_markdown(col(f"metadata.{name}")) for name in metadata_fields),
    )

    def build_page(file_name: Column, markdown: Column) -> Column:
        return struct(file_name.alias("file_name"), markdown.alias("markdown"))

    def build_check_page(result: Column, index: Column) -> Column:
        slug = regexp_replace(coalesce(result["category"], lit("unnamed")), r"\W+", "_")
        return build_page(
            format_string("check_%d_%s.md", index + 1, slug),
            _render_check_page(result, run_info),
        )

    summary_page = build_page(lit("summary.md"), _render_summary_page(run_info))
    pages = concat(array(summary_page), transform("results", build_check_page))
    pages_df = parsed_df.select(*keep, posexplode(pages).alias("page_no", "page"))
    return pages_df.select(*keep, "page_no", "page.*")


def render_junit_xml(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Render each readable report as a ``junit_xml`` test suite with one test case per check."""

    def render_line(finding: Column) -> Column:
        return format_string(
            "%s: %s\n",
            _escape_xml(finding["severity"]),
            _escape_xml(finding["message"]),
        )

    def render_test_case(result: Column) -> Column:
        errors = result["errors"]
        failure = format_string(
            _FAILURE_TEMPLATE, size(errors), _each(errors, render_line)
        )
        return format_string(
            _TEST_CASE_TEMPLATE,
            _escape_xml(result["category"]),
            when(_has_errors(result), failure).otherwise(""),
            _each(concat(result["warnings"], result["info"]), render_line),
        )

    document = format_string(
        _TEST_SUITE_TEMPLATE,
        _escape_xml(col("metadata.data_file")),
        _escape_xml(col("metadata.timestamp")),
        size("results"),
        size(F.filter("results", _has_errors)),
        _each(col("results"), render_test_case),
    )
    return parsed_df.filter("readable").select(*keep, document.alias("junit_xml"))


def _render_summary_page(run_info: Column) -> Column:
    def render_check_row(result: Column) -> Column:
        counts = (size(result[key]) for key in CHANNEL_LISTS.values())
        check_name = _escape_markdown(result["category"])
        status = _status_label(_has_errors(result))
        return format_string(_CHECK_ROW_TEMPLATE, check_name, status, *counts)

    def render_first_errors(result: Column) -> Column:
        first_errors = F.slice(result["errors"], 1, _MAX_ERRORS_SHOWN)
        return format_string(
            _FAILED_CHECK_TEMPLATE,
            _escape_markdown(result["category"]),
            _each(
                first_errors,
                lambda error: format_string(
                    "- %s\n", _escape_markdown(error["message"])
                ),
            ),
            _render_truncation_note(
                "- and %d more\n", result["errors"], _MAX_ERRORS_SHOWN
            ),
        )

    failed_checks = F.filter("results", _has_errors)
    n_checks = size("results")
    n_failed = size(failed_checks)
    return format_string(
        _SUMMARY_PAGE_TEMPLATE,
        _status_label(n_failed > 0),
        run_info,
        _escape_markdown(col("metadata.duration_seconds")),
        n_checks,
        n_checks - n_failed,
        n_failed,
        *(size(flatten(f"results.{key}")) for key in CHANNEL_LISTS.values()),
        _each(col("results"), render_check_row),
        _each(failed_checks, render_first_errors),
    )


def _render_check_page(result: Column, run_info: Column) -> Column:
    def render_section(title: Column, findings: Column) -> Column:
        text = format_string("\n## %s\n%s", title, _each(findings, _render_finding))
        return when(size(findings) > 0, text)

    channel_keys = list(CHANNEL_LISTS.values())
    titles = lit([key.capitalize() for key in channel_keys])
    sections = zip_with(
        titles, array(*(result[key] for key in channel_keys)), render_section
    )
    return format_string(
        _CHECK_PAGE_TEMPLATE,
        _escape_markdown(result["category"]),
        _status_label(_has_errors(result)),
        run_info,
        _render_list_item("Seconds", result["duration_seconds"]),
        array_join(sections, ""),
    )


def _render_finding(finding: Column, index: Column) -> Column:
    row_ids = array_compact(finding["row_indices"])
    row_ids_text = concat(
        array_join(F.slice(row_ids, 1, _MAX_ROWS_SHOWN), ", "),
        _render_truncation_note(" and %d more", row_ids, _MAX_ROWS_SHOWN),
    )
    details = regexp_replace(finding["details"], r"\s*\R\s*", " ")
    return concat_ws(
        "",
        format_string(
            "\n### %d. %s\n\n", index + 1, _escape_markdown(finding["severity"])
        ),
        *(
            _render_list_item(field.capitalize(), finding[field])
            for field in _DISPLAY_FIELDS
        ),
        _render_list_item("Rows", when(size(row_ids) > 0, row_ids_text)),
        concat(lit("\n```json\n"), details, lit("\n```\n")),
    )


def _has_errors(result: Column) -> Column:
    return size(result["errors"]) > 0


def _status_label(failed: Column) -> Column:
    return when(failed, "FAILED").otherwise("PASSED")


def _each(items: Column, render: Callable[..., Column]) -> Column:
    return array_join(transform(items, render), "")


def _render_truncation_note(template: str, items: Column, limit: int) -> Column:
    n_omitted = size(items) - limit
    return when(n_omitted > 0, format_string(template, n_omitted)).otherwise("")


def _render_list_item(label: str, value: Column) -> Column:
    """Render a Markdown list item, or an empty string if the value is null."""
    item = format_string(f"- {label}: %s\n", _escape_markdown(value))
    return when(value.isNull(), "").otherwise(item)


def _escape_markdown(text: Column) -> Column:
    """Collapse text to one line and escape tag, link, emphasis, code span and table syntax."""
    one_line = regexp_replace(coalesce(text, lit("unknown")), r"\R+", " ")
    return regexp_replace(one_line, r"[\\`*\[\]<>|]", r"\\$0")


def _escape_xml(text: Column) -> Column:
    escaped = regexp_replace(coalesce(text, lit("")), _INVALID_XML_CHARS, " ")
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped

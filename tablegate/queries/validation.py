"""Jobs that run the standard validation suite and its individual checks on the current release."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    split_part,
    zeroifnull,
)

from tablegate import cli, register
from tablegate.checks.dataset import Dataset
from tablegate.checks.evaluation import detail, passed
from tablegate.checks.formats import format_violations
from tablegate.checks.rules import RowRule
from tablegate.checks.schema import validate_headers
from tablegate.functions.columns import map_lookup
from tablegate.functions.text import is_blank
from tablegate.operators.ranking import deterministic_sample
from tablegate.plans import drafting, release
from tablegate.plans.declared_rules import apply_field_rules
from tablegate.plans.suite import FAILED_CHECK, Suite
from tablegate.queries.tables import Tables
from tablegate.reports.evidence import (
    extract_coordinate_evidence,
    extract_cross_field_results,
    extract_evidence,
)
from tablegate.reports.stored import flatten_findings, parse_reports, read_report_files
from tablegate.rulebook import Rulebook
from tablegate.sources import files
from tablegate.sources.store import OverwriteTable
from tablegate.sources.workspace import get_output_dir

_FINDING_COLUMNS = ["rule_name", "channel", "severity", "n"]

# These rules are informational: a matching row is not a violation.
_DESCRIPTIVE_RULES = ("code_special", "phone_empty", "repeated_points")

_EXPENSIVE_CHECKS = [
    "constraints",
    "vocab",
    "coherence",
    "geospatial",
    "uniqueness",
    "reproducibility",
]
_GATE_RUNS = {
    "full": ["--format", "both"],
    "quick": ["--skip", "perf", "reproducibility"],
    "light": ["--skip", *_EXPENSIVE_CHECKS],
    "light_strict": ["--skip", *_EXPENSIVE_CHECKS, "--fail-on-warning"],
}

# A downstream consumer that accepts short codes and any phone format but needs valid, unique names.
_CONSUMER_SETTINGS = {
    "disabled_checks": ["schema", "parsing", "reproducibility", "perf"],
    "code_pattern": r"^\d{6,8}$",
    "phone_pattern": r"^[\d\s\-()/+]+$",
    "phone_placeholders": ["Sem contato"],
    "formats": [{"column_name": "unit_name", "min_length": 5, "max_length": 120}],
    "max_missing": {"phone": 0.6, "serum_type": 0.25},
    "missing_severities": {"serum_type": "MAJOR"},
    "list_tolerance": 1,
    "box": {"lat_min": -34, "lat_max": 6, "lon_min": -74, "lon_max": -34},
    "extra_keys": [["state_code", "town", "unit_name"]],
    "severity_overrides": {"whole_degrees": "MAJOR"},
}


def validate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine checks, write the reports, and return the findings from the JSON report."""
    reports_df = _validate_and_read_report(
        spark, data_dir, get_output_dir(spark, "validate_release")
    )
    parsed_df = parse_reports(reports_df, ["rule", "count", "severity"])
    return flatten_findings(parsed_df, ["report_path"], keep_clean=True).select(
        "check_name",
        coalesce("rule", lit("none")).alias("rule_name"),
        "channel",
        "severity",
        zeroifnull(col("count").cast("bigint")).alias("n"),
        passed("report_path", "check_name").alias("check_passed"),
        passed("report_path").alias("run_passed"),
    )


def explain_release_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finding's expected values and offending values and columns from the report."""
    return extract_evidence(
        _validate_and_read_report(
            spark, data_dir, get_output_dir(spark, "explain_release_findings")
        )
    )


def explain_coordinate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample rows, missing counts per axis and sorted duplicate points from the report."""
    tables = Tables(spark, data_dir, light=True)
    suite = Suite(tables.rulebook).only("geospatial")
    report = release.validate(Dataset(tables.release), suite, tables.path("facilities"))
    report_dir = release.write_reports(
        spark, report, get_output_dir(spark, "coordinate_findings")
    )
    return extract_coordinate_evidence(read_report_files(spark, report_dir))


def validate_cross_field_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the release against a manifest of cross-field rules.

    Some of the rules use the entire prior release as their lookup table.
    """
    tables = Tables(spark, data_dir, light=True)
    output_dir = get_output_dir(spark, "cross_field_rules")
    path = f"{output_dir}/{files.generate_unique_name('manifest')}.json"
    files.write_text(
        spark, path, json.dumps(_build_cross_field_manifest(tables), indent=2)
    )
    rulebook = Rulebook.from_manifest(spark, path)
    dataset = Dataset(tables.release)
    report = release.validate(
        dataset, Suite(rulebook).only("coherence"), tables.path("facilities")
    )
    report_df = read_report_files(
        spark, release.write_reports(spark, report, output_dir)
    )
    for finding in report.findings("error"):
        if finding["rule"] == FAILED_CHECK:
            raise ValueError(f"no rule of {path} has a result, as {finding['message']}")
    return extract_cross_field_results(
        report_df, rulebook.settings.cross_fields, dataset
    )


def validate_command_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``gate`` command with four option sets, as a scheduler would, and summarize each."""
    tables = Tables(spark, data_dir, light=True)
    output_dir = (
        f"{get_output_dir(spark, 'command_gate')}/{files.generate_unique_name('runs')}"
    )
    command = [
        "gate",
        tables.path("facilities"),
        "--rules",
        str(data_dir),
        "--format",
        "json",
    ]
    command += ["--pin", _pin_prior_release(tables, output_dir), "--quiet"]
    exit_codes = {
        name: cli.main([*command, *options, "--output", f"{output_dir}/{name}"], spark)
        for name, options in _GATE_RUNS.items()
    }
    run_name = split_part("report_path", lit("/"), lit(-3))
    exit_code = map_lookup(exit_codes, run_name, "int").alias("exit_code")
    summaries_df = release.read_summaries(spark, output_dir)
    return summaries_df.select(run_name.alias("run_name"), "*", exit_code).drop(
        "report_path"
    )


def validate_by_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the release against a consumer's manifest of checks, formats, limits and keys."""
    rulebook = Rulebook.from_dict(
        spark, {"rule_tables": data_dir, "settings": _CONSUMER_SETTINGS}
    )
    dataset = Dataset(Tables(spark, data_dir, light=True).release)
    findings_df = Suite(rulebook).findings(dataset, samples=False)
    return findings_df.select(
        "check_name", *_FINDING_COLUMNS, passed("check_name").alias("check_passed")
    )


def draft_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a manifest that the prior release passes and evaluate it on the current release."""
    tables = Tables(spark, data_dir)
    path = f"{get_output_dir(spark, 'draft_manifest')}/{files.generate_unique_name('manifest')}.json"
    manifest = drafting.draft(Dataset(tables.prior_release))
    files.write_text(spark, path, json.dumps(manifest, indent=2, ensure_ascii=False))
    return drafting.evaluate_draft(
        Rulebook.from_manifest(spark, path), Dataset(tables.release)
    )


def smoke_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the rules on a deterministic 10,000-row sample before an expensive full run.

    ``carries_over`` marks row-level rules, whose violation rate extrapolates to the full table.
    Duplicate counts, column counts and severities apply to the sample only.
    """
    tables = Tables(spark, data_dir, light=True)
    sample = Dataset(
        deterministic_sample(tables.release, "row_id", 10_000), staged=True
    )
    suite = Suite(tables.rulebook).without("reproducibility", "perf")
    is_row_rule = (
        col("rule_name").isin(suite.row_rule_names(sample)).alias("carries_over")
    )
    findings_df = suite.findings(sample, samples=False)
    return findings_df.select("check_name", *_FINDING_COLUMNS, "n_rows", is_row_rule)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, aliased, mistyped and unexpected columns in each uploaded file's header."""
    tables = Tables(spark, data_dir)
    return validate_headers(
        tables.uploads, tables.rulebook.column_specs, keep=["upload_id"]
    )


def check_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report untrimmed text, special characters and non-numeric coordinates.

    Covers both the release and the uploaded lines.
    """
    tables = Tables(spark, data_dir, light=True)
    suite = Suite(tables.rulebook).only("parsing")
    column_names = coalesce(
        detail("column_names", "array<string>"), array("column_name")
    )

    def get_findings(table_name: str, df: DataFrame) -> DataFrame:
        dataset = Dataset(df.select("row_id", *register.COLUMNS))
        return suite.findings(dataset, samples=False).select(
            lit(table_name).alias("table_name"),
            *_FINDING_COLUMNS,
            column_names.alias("column_names"),
        )

    lines_df = register.with_hashed_row_id(tables.lines)
    return get_findings("facilities", tables.release).union(
        get_findings("upload_rows", lines_df)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed codes and phones, placeholders, and columns with too many missing values."""
    return _run_check(spark, data_dir, "constraints").select(
        *_FINDING_COLUMNS, "sample_ids"
    )


def check_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-vocabulary rows and distinct values for each affected column."""
    tables = Tables(spark, data_dir, light=True)
    findings_df = (
        Suite(tables.rulebook)
        .only("vocab")
        .findings(Dataset(tables.release), top_values=1)
    )
    return findings_df.select(
        *_FINDING_COLUMNS, detail("n_distinct", "bigint"), "sample_ids"
    )


def check_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with inconsistent state code, state name and region, or service lists."""
    return _run_check(spark, data_dir, "coherence").select(
        *_FINDING_COLUMNS, "sample_ids"
    )


def check_geospatial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, out-of-bounds, duplicate, whole-degree and outlier coordinates."""
    return _run_check(spark, data_dir, "geospatial", samples=False).select(
        _FINDING_COLUMNS
    )


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the facility code is unique; severity increases with the duplicate rate."""
    return _run_check(spark, data_dir, "uniqueness", samples=False).select(
        *_FINDING_COLUMNS,
        zeroifnull(detail("n_repeated_keys", "bigint")).alias("n_repeated_keys"),
        expr("if(channel = 'error', 100 * n / n_rows, 0) AS repeated_percent"),
    )


def check_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the release with the prior release's pinned fingerprint, row count and columns."""
    tables = Tables(spark, data_dir, light=True)
    suite = _build_pinned_suite(tables, get_output_dir(spark, "pins")).only(
        "reproducibility"
    )
    return suite.findings(Dataset(tables.release)).select(
        *_FINDING_COLUMNS, detail("digest")
    )


def check_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the release's total and per-column data volume against the size limits."""
    findings_df = _run_check(spark, data_dir, "perf")
    return findings_df.select(*_FINDING_COLUMNS, detail("per_column", "array<bigint>"))


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per row and violated rule, partitioned by check."""
    tables = Tables(spark, data_dir, light=True)
    suite = Suite(tables.rulebook.with_settings(max_missing={}))
    suite = suite.only("constraints", "vocab", "coherence", "geospatial", "uniqueness")
    violations_df = suite.violations(
        Dataset(tables.release), ignoring=_DESCRIPTIVE_RULES
    )
    output_dir = get_output_dir(spark, "row_violations")
    return OverwriteTable(spark, output_dir, partition_by=["check_name"]).replace(
        violations_df
    )


def top_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent invalid values per rule, to help prioritize corrections."""
    tables = Tables(spark, data_dir, light=True)
    suite = Suite(tables.rulebook).only("constraints", "vocab", "coherence")
    offenders_df = suite.offenders(Dataset(tables.release), limit=10)
    return offenders_df.select("*", posexplode("top_values")).selectExpr(
        "check_name",
        "rule_name",
        "pos + 1 AS place",
        "col.value",
        "col.n",
        "col.n / n AS share",
    )


def field_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that violate a pattern or length rule in field_rules, with the reason."""
    tables = Tables(spark, data_dir)
    return format_violations(Dataset(tables.release), tables.rulebook.field_rules)


def field_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per rule in field_rules; a rule that cannot run does not affect others."""
    tables = Tables(spark, data_dir, light=True)
    output_dir = get_output_dir(spark, "field_rule_results")
    return apply_field_rules(Dataset(tables.release), tables.rulebook, output_dir).drop(
        "message"
    )


def custom_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three user-defined row rules as a custom check and return counts and sample row IDs."""
    rule_specs = [
        ("reachable", ~is_blank("phone") | ~is_blank("address"), "MINOR"),
        ("serum_has_service", "serum_type IS NULL OR services IS NOT NULL", "MAJOR"),
        ("layer_in_path", "contains(source_path, layer)", "INFO"),
    ]
    tables = Tables(spark, data_dir, light=True)
    suite = Suite(tables.rulebook).with_check(
        "custom", [RowRule.requiring(*spec) for spec in rule_specs]
    )
    findings_df = suite.only("custom").findings(Dataset(tables.release))
    return findings_df.select("rule_name", "severity", "n", "sample_ids")


def _run_check(
    spark: SparkSession, data_dir: str, check_name: str, samples: bool = True
) -> DataFrame:
    tables = Tables(spark, data_dir, light=True)
    return (
        Suite(tables.rulebook)
        .only(check_name)
        .findings(Dataset(tables.release), samples)
    )


def _build_cross_field_manifest(tables: Tables) -> dict:
    """Build a manifest requiring paired fields and consistent code, name and town mappings."""

    def build_rule(
        name: str, kind: str, first_col: str, second_col: str, severity: str, **options
    ) -> dict:
        return dict(
            name=name,
            kind=kind,
            columns=[first_col, second_col],
            severity=severity,
            **options,
        )

    def build_mapping(table: str, key: str, value: str, **options) -> dict:
        return dict(path=tables.path(table), key=key, value=value, **options)

    code_to_names = build_mapping("state_names", "state_code", "accepted_names")
    town_to_state = build_mapping("facilities_prior", "town", "state_code")
    code_to_town = build_mapping(
        "facilities_prior", "unit_code", "town", order="row_id", latest_only=True
    )
    key_options = {"key_pattern": "[0-9]{7}", "unknown_keys_pass": True}
    rules = [
        build_rule("lat_lon_pair", "required_if", "lat", "lon", "BLOCKER"),
        build_rule("lon_lat_pair", "required_if", "lon", "lat", "BLOCKER"),
        build_rule("postal_pair", "required_if", "address", "postal_code", "MAJOR"),
        build_rule(
            "service_counts",
            "list_lengths",
            "services",
            "service_abbrs",
            "MINOR",
            tolerance=1,
        ),
        build_rule(
            "code_name",
            "mapping",
            "state_code",
            "state_name",
            "MAJOR",
            mapping=code_to_names,
        ),
        build_rule(
            "town_state", "mapping", "town", "state_code", "INFO", mapping=town_to_state
        ),
        build_rule(
            "code_town",
            "mapping",
            "unit_code",
            "town",
            "MINOR",
            mapping=code_to_town,
            **key_options,
        ),
    ]
    return {
        "settings": {
            "state_code_column": None,
            "list_columns": None,
            "cross_fields": rules,
        }
    }


def _validate_and_read_report(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Validate the release against the prior release's pin and read back the JSON report."""
    tables = Tables(spark, data_dir, light=True)
    path = tables.path("facilities")
    dataset = release.open_release(spark, path, tables.rulebook)
    report = release.validate(dataset, _build_pinned_suite(tables, output_dir), path)
    return read_report_files(spark, release.write_reports(spark, report, output_dir))


def _pin_prior_release(tables: Tables, output_dir: str) -> str:
    path = f"{output_dir}/{files.generate_unique_name('pin')}.json"
    release.write_pin(Dataset(tables.prior_release), tables.rulebook, path)
    return path


def _build_pinned_suite(tables: Tables, output_dir: str) -> Suite:
    pin = release.read_pin(tables.spark, _pin_prior_release(tables, output_dir))
    return Suite(tables.rulebook.with_settings(pin=pin))

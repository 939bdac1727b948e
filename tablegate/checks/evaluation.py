"""Evaluate rules into result DataFrames using as few passes over the data as possible."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import (
    Grade,
    KeyRule,
    RowRule,
    Rule,
    ScanRule,
    TableRule,
    prepare_rows,
    tally,
)
from tablegate.functions.columns import typed_literal, once, prevent_codegen
from tablegate.operators.ranking import collect_smallest, merge_smallest
from tablegate.operators.skew import skew_join
from tablegate.sources.workspace import materialize

_GRADES_TYPE = "array<struct<channel: string, severity: string, above: bigint, above_share: double>>"
_LABEL_FIELDS = "check_name: string, rule_name: string, column_name: string"
_CATALOG_TYPE = (
    f"array<struct<{_LABEL_FIELDS}, message: string, samples: int, expected: array<string>,"
    f" needs: array<string>, grades: {_GRADES_TYPE}>>"
)
_MAX_SAMPLE_VALUES = 5
_OPTIONAL_METRIC_TYPES = {
    "subject": "string",
    "sample_ids": "array<bigint>",
    "details": "string",
}

# Reserved rule_no for a table's row count, which grades with a rate threshold need.
_ROW_COUNT_RULE_NO = -1

# A rule's precheck (``Rule.scout``) is numbered as this base minus the rule's own rule_no.
_PRECHECK_RULE_NO_BASE = -2


def findings(
    data: Dataset, rules: Sequence[Rule], samples: bool, top_values: int, now: bool
) -> DataFrame:
    """Return one row per table and triggered rule. ``now`` lets the shared scan run eagerly."""
    rules_by_no = {
        no: rule if samples else rule.without_samples() for no, rule in enumerate(rules)
    }
    value_rules = _select_value_rules(rules_by_no) if top_values else {}
    other_rules = {
        no: rule for no, rule in rules_by_no.items() if no not in value_rules
    }
    metric_dfs = _compute_metrics(data, _row_count_rule() | other_rules, now)
    if data.lacking:
        metric_dfs.append(
            _compute_empty_table_metrics(data, _row_count_rule() | other_rules)
        )
    if value_rules:
        metric_dfs.append(
            _pack_value_details(
                _compute_metrics_by_value(data, value_rules, top_values)
            )
        )
    return _metrics_to_findings(data, rules, _union_by_name(metric_dfs)).drop("rule_no")


def violations(data: Dataset, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule.

    The violations are materialized because they are also counted to determine the grade.
    """
    row_level_rules = {no: rule for no, rule in enumerate(rules) if rule.marks_rows}
    violation_dfs = (
        rule_cls.hits(data, group)
        for rule_cls, group in _group_rules_by_pass(row_level_rules)
    )
    empty_df = data.rows.select(*data.row_key, lit(0).alias("rule_no")).filter(
        lit(False)
    )
    violations_df = materialize(_union_by_name([empty_df, *violation_dfs]))

    join_keys = [*data.by, "rule_no"]
    label_cols = ["check_name", "rule_name", "channel", "severity"]
    metrics_df = _union_by_name(
        [tally(data, violations_df), TableRule.measure(data, _row_count_rule())]
    )
    grades_df = _metrics_to_findings(data, rules, metrics_df).select(
        *join_keys, *label_cols, "n"
    )
    # A single table has one grade per rule, which is small enough to broadcast.
    graded_df = (
        skew_join(violations_df, grades_df, join_keys, "n")
        if data.by
        else violations_df.join(broadcast(grades_df), join_keys)
    )
    return graded_df.select(*data.row_key, *label_cols)


def offenders(data: Dataset, rules: Sequence[Rule], limit: int) -> DataFrame:
    """Return the most frequent violating values for each table and row rule."""
    label_cols = ["rule.check_name", "rule.rule_name", "rule.column_name"]
    return (
        _compute_metrics_by_value(
            data, _select_value_rules(dict(enumerate(rules))), limit
        )
        .withColumn("rule", _rule_metadata(rules))
        .select(*data.by, *label_cols, "n", "n_distinct", "top_values")
    )


def resolve_grade(
    grades: Column | Sequence[Grade], n: Column, n_rows: Column
) -> Column:
    """Return the first grade whose thresholds ``n`` exceeds as a struct, or null if none match."""
    if not isinstance(grades, Column):
        grades = typed_literal([asdict(grade) for grade in grades], _GRADES_TYPE)

    def exceeds_thresholds(grade: Column) -> Column:
        max_rate = grade["above_share"]
        return (n > grade["above"]) & (
            max_rate.isNull() | (try_divide(n, n_rows) > max_rate)
        )

    return get(F.filter(grades, exceeds_thresholds), 0)


def passed(*by: str) -> Column:
    """Return true for findings whose ``by`` partition has no finding in the error channel."""
    return ~bool_or(col("channel").eqNullSafe("error")).over(Window.partitionBy(*by))


def detail(name: str, data_type: str = "string") -> Column:
    """Extract a field from a finding's ``details`` JSON, or null if it is absent."""
    return from_json("details", f"{name} {data_type}")[name].alias(name)


def _row_count_rule() -> dict[int, Rule]:
    return {
        _ROW_COUNT_RULE_NO: TableRule(name="n_rows", grades=[], aggregate=count("*"))
    }


def _compute_metrics(
    data: Dataset, rules: Mapping[int, Rule], now: bool
) -> list[DataFrame]:
    """Return one DataFrame per pass. Prechecks run in the shared scan under their own rule_no."""
    prechecks = {
        no: precheck for no, rule in rules.items() if (precheck := rule.scout(data))
    }
    scan_rules = {
        no: rule for no, rule in rules.items() if rule.shared_pass is ScanRule
    }
    other_rules = {
        no: rule
        for no, rule in rules.items()
        if no not in scan_rules and no not in prechecks
    }
    scan_df = ScanRule.measure(
        data,
        scan_rules
        | {_PRECHECK_RULE_NO_BASE - no: rule for no, rule in prechecks.items()},
    )
    if now and prechecks:
        # Spark would execute the scan only once anyway, but would re-plan it for every consumer.
        scan_df = materialize(scan_df)
    metric_dfs = [
        scan_df,
        *(
            rule_cls.measure(data, group)
            for rule_cls, group in _group_rules_by_pass(other_rules)
        ),
    ]
    for rule_no in prechecks:
        precheck_df = scan_df.filter(col("rule_no") == _PRECHECK_RULE_NO_BASE - rule_no)
        violations_df = (
            rules[rule_no]
            .scouted_hits(data, precheck_df)
            .withColumn("rule_no", lit(rule_no))
        )
        metric_dfs.append(tally(data, violations_df, rules[rule_no].samples))
    return metric_dfs


def _compute_empty_table_metrics(data: Dataset, rules: Mapping[int, Rule]) -> DataFrame:
    """Compute metrics for empty tables, which have no group in any aggregation over the rows.

    All empty tables have the same metrics, so they are computed once and attached as a literal.
    """
    aggregate_rules = {
        no: rule for no, rule in rules.items() if isinstance(rule, TableRule | KeyRule)
    }
    metrics_df = _union_by_name(
        rule_cls.measure(data.emptied(), group)
        for rule_cls, group in _group_rules_by_pass(aggregate_rules)
    )
    metric_rows = [row.asDict() for row in metrics_df.collect()]
    metrics_literal = typed_literal(
        metric_rows, f"array<{metrics_df.schema.simpleString()}>"
    )
    empty_tables_df = data.headers().join(
        data.rows.select(data.by).distinct(), data.by, "left_anti"
    )
    return empty_tables_df.select(*data.by, inline(metrics_literal))


def _group_rules_by_pass(
    rules: Mapping[int, Rule],
) -> list[tuple[type[Rule], dict[int, Rule]]]:
    rules_by_pass = defaultdict(dict)
    for rule_no, rule in rules.items():
        rules_by_pass[rule.shared_pass][rule_no] = rule
    return [
        (type(next(iter(group.values()))), group) for group in rules_by_pass.values()
    ]


def _select_value_rules(rules: Mapping[int, Rule]) -> dict[int, RowRule]:
    return {
        no: r
        for no, r in rules.items()
        if isinstance(r, RowRule) and r.value is not None
    }


def _compute_metrics_by_value(
    data: Dataset, rules: Mapping[int, RowRule], limit: int
) -> DataFrame:
    """Compute row rule metrics by counting each violating value, adding n_distinct and top_values.

    ``first_values`` holds the raw cell values of the first few rows that violate a rule.
    """
    violation_type = "struct<rule_no: int, value: string, cell: string>"

    def build_violation(rule_no: int, rule: RowRule) -> Column:
        raw_value = data.text(rule.column) if data.has(rule.column) else rule.value
        return when(rule.broken, struct(lit(rule_no), rule.value, raw_value)).cast(
            violation_type
        )

    violation_array = array(*starmap(build_violation, rules.items())).cast(
        f"array<{violation_type}>"
    )
    max_samples = max([1, *(rule.samples for rule in rules.values())])
    sortable_entry = expr("struct(-n, first_id, struct(value, n, first_id) AS entry)")
    return (
        prepare_rows(data, rules.values())
        .select(*data.row_key, inline(prevent_codegen(violation_array)))
        .filter("rule_no IS NOT NULL")
        .groupBy(*data.by, "rule_no", "value")
        .agg(
            count("*").alias("n"),
            F.min(data.row_id).alias("first_id"),
            collect_smallest(data.row_id, max_samples).alias("first_ids"),
            collect_smallest(struct(data.row_id, "cell"), _MAX_SAMPLE_VALUES).alias(
                "first_cells"
            ),
        )
        .groupBy(*data.by, "rule_no")
        .agg(
            F.sum("n").alias("n"),
            merge_smallest("first_ids", max_samples).alias("sample_ids"),
            count("*").alias("n_distinct"),
            collect_smallest(sortable_entry, limit)["entry"].alias("top_values"),
            merge_smallest("first_cells", _MAX_SAMPLE_VALUES)["cell"].alias(
                "first_values"
            ),
        )
    )


def _pack_value_details(metrics_df: DataFrame) -> DataFrame:
    value_counts = expr(
        "transform(top_values, entry -> struct(entry.value, entry.n)) AS top_values"
    )
    details = to_json(
        struct("n_distinct", value_counts, "first_values"), {"ignoreNullFields": False}
    )
    return metrics_df.withColumn("details", details).drop(
        "n_distinct", "top_values", "first_values"
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _rule_metadata(rules: Sequence[Rule]) -> Column:
    """Look up the rule metadata struct for each row's ``rule_no``."""
    catalog = [
        {
            "check_name": rule.check,
            "rule_name": rule.name,
            "column_name": rule.column,
            "message": rule.message,
            "samples": rule.samples,
            "expected": list(rule.expected),
            "needs": list(filter(None, [rule.column, *rule.needs])),
            "grades": [asdict(grade) for grade in rule.grades],
        }
        for rule in rules
    ]
    return get(typed_literal(catalog, _CATALOG_TYPE), "rule_no")


def _metrics_to_findings(
    data: Dataset, rules: Sequence[Rule], metrics_df: DataFrame
) -> DataFrame:
    """Convert metrics to findings. The metrics per table are bounded by the number of rules."""
    optional_cols = [
        name if name in metrics_df.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in _OPTIONAL_METRIC_TYPES.items()
    ]
    n = col("n")
    # Most metrics are 0, which triggers only these rules, so drop other zeros before the shuffle.
    always_reported = [
        i
        for i, rule in enumerate(rules)
        if any(grade.above < 0 for grade in rule.grades)
    ]
    tables_df = (
        metrics_df.filter(
            (n > 0) | col("rule_no").isin(_ROW_COUNT_RULE_NO, *always_reported)
        )
        .groupBy(*data.by)
        .agg(
            F.max(when(col("rule_no") == _ROW_COUNT_RULE_NO, n)).alias("n_rows"),
            collect_list(struct("rule_no", "n", *optional_cols)).alias("measures"),
        )
    )
    is_applicable = lit(True)
    if data.lacking:
        tables_df = tables_df.join(
            data.headers().select(*data.by, data.lacking), data.by
        )
        is_applicable = ~arrays_overlap("rule.needs", data.lacking)
    return (
        tables_df.select("*", inline(sort_array("measures")))
        .withColumn("rule", _rule_metadata(rules))
        .filter(is_applicable)
        .withColumn("grade", once(resolve_grade(col("rule.grades"), n, col("n_rows"))))
        .filter("grade IS NOT NULL")
        .selectExpr(
            *data.by,
            "rule_no",
            "rule.check_name",
            "concat_ws(':', rule.rule_name, subject) AS rule_name",
            "grade.channel",
            "grade.severity",
            "n",
            "n_rows",
            "coalesce(subject, rule.column_name) AS column_name",
            "replace(rule.message, '{n}', string(n)) AS message",
            "coalesce(slice(sample_ids, 1, rule.samples), array()) AS sample_ids",
            "details",
            "rule.expected",
        )
    )

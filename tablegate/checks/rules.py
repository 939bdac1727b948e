"""Rule types used to build data quality checks.

A rule computes one metric, ``n``, for each table in a dataset, and its grades map that metric to a
finding. Rules with the same ``shared_pass`` are evaluated together, so adding a rule rarely adds a
scan. Within a pass, each rule is identified by its ``rule_no``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import starmap
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    create_map,
    explode,
    from_json,
    inline,
    lit,
    map_from_arrays,
    struct,
    to_json,
    try_element_at,
    when,
)

from tablegate.checks.dataset import Dataset
from tablegate.functions.columns import typed_literal, prevent_codegen
from tablegate.functions.headers import header_problems
from tablegate.operators import quantiles
from tablegate.operators.cells import unpivot_columns
from tablegate.operators.ranking import collect_smallest, merge_smallest
from tablegate.operators.skew import skew_join, look_up
from tablegate.rulebook import ColumnSpec
from tablegate.sources.splits import for_sketching, repartition_if_needed


@dataclass(frozen=True)
class Grade:
    """The channel and severity to report when ``n`` exceeds a count and a fraction of all rows.

    The channel determines pass or fail, while severity is only used for ranking: any finding in the
    ``error`` channel fails its check, even a MINOR one, but a MAJOR warning does not.
    """

    channel: str
    severity: str
    above: int = 0
    above_share: float | None = None

    @classmethod
    def of(cls, severity: str) -> "Grade":
        """Create a grade with the default channel for the given severity."""
        channels = {"BLOCKER": "error", "MAJOR": "error", "MINOR": "warning"}
        return cls(channels.get(severity, "info"), severity)


INFO_GRADE = Grade("info", "INFO")
ALWAYS_INFO_GRADE = Grade("info", "INFO", above=-1)


@dataclass(frozen=True, eq=False, kw_only=True)
class Rule:
    """Base class for rules. The first matching grade is used; if none match, there is no finding.

    ``{n}`` in the message is a placeholder for the metric. A finding includes up to ``samples`` of
    the smallest violating row IDs and what was ``expected``, such as a pattern. The suite sets
    ``check``. Tables missing ``column`` or any column in ``needs`` produce no finding.
    """

    # Whether the rule flags individual rows and therefore implements ``hits``.
    marks_rows: ClassVar[bool] = True

    name: str
    grades: Sequence[Grade]
    message: str = "{n} rows break this rule"
    column: str | None = None
    needs: Sequence[str] = ()
    samples: int = 0
    expected: Sequence[str] = ()
    check: str = ""

    @property
    def shared_pass(self) -> Hashable:
        return self

    def without_samples(self) -> "Rule":
        """Return a cheaper copy that computes the same metric without collecting samples."""
        return replace(self, samples=0)

    def scout(self, data: Dataset) -> "TableRule | None":
        """Return an optional helper rule that precomputes stats in the shared scan to save scans."""
        return None

    def scouted_hits(self, data: Dataset, stats_df: DataFrame) -> DataFrame:
        """Return the keys of violating rows, using the ``details`` precomputed by ``scout``."""
        raise NotImplementedError(f"a {type(self).__name__} has no scout")

    @classmethod
    def hits(cls, data: Dataset, rules: Mapping[int, "Rule"]) -> DataFrame:
        """Return the row key and ``rule_no`` of each violation."""
        raise NotImplementedError(f"a {cls.__name__} marks no rows")

    @classmethod
    def measure(cls, data: Dataset, rules: Mapping[int, "Rule"]) -> DataFrame:
        """Compute ``n`` per table and ``rule_no``, with optional ``sample_ids`` and JSON ``details``."""
        return tally(
            data, cls.hits(data, rules), max(rule.samples for rule in rules.values())
        )


def tally(data: Dataset, violations_df: DataFrame, samples: int = 0) -> DataFrame:
    """Count violations per table and rule, collecting the smallest row IDs as samples."""
    sample_aggs = (
        [collect_smallest(data.row_id, samples).alias("sample_ids")] if samples else []
    )
    return violations_df.groupBy(*data.by, "rule_no").agg(
        F.count("*").alias("n"), *sample_aggs
    )


@dataclass(frozen=True, eq=False)
class Aggregates:
    """A rule's expressions in a shared aggregation, and the row-level ``inputs`` they require."""

    n: Column
    sample_ids: Column | None = None
    details: Column | None = None
    inputs: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True, eq=False, kw_only=True)
class ScanRule(Rule, ABC):
    """A rule that aggregates input rows directly. All scan rules share a single scan of the data.

    ``details`` is a struct of additional aggregates to report. ``prepare`` enriches the rows with
    any columns the rule needs from another table.
    """

    details: Column | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @property
    def shared_pass(self) -> Hashable:
        return ScanRule

    @abstractmethod
    def aggregates(self, data: Dataset, rule_no: int) -> Aggregates:
        """Return the expressions that the shared scan must compute for this rule."""

    @classmethod
    def measure(cls, data: Dataset, rules: Mapping[int, "ScanRule"]) -> DataFrame:
        rule_aggs = {
            rule_no: rule.aggregates(data, rule_no) for rule_no, rule in rules.items()
        }
        inputs = {
            name: expr
            for aggs in rule_aggs.values()
            for name, expr in aggs.inputs.items()
        }
        if not inputs:
            return _aggregate_rules(data.rows, data.by, rule_aggs)
        first_name = next(iter(inputs))
        inputs[first_name] = prevent_codegen(inputs[first_name])
        return _aggregate_rules(
            prepare_rows(data, rules.values()).withColumns(inputs), data.by, rule_aggs
        )


def prepare_rows(data: Dataset, rules: Iterable[ScanRule]) -> DataFrame:
    """Repartition the rows if needed to use all cores, then apply each rule's ``prepare`` step."""
    df = repartition_if_needed(data.rows, *data.row_key)
    for rule in rules:
        df = rule.prepare(df) if rule.prepare else df
    return df


@dataclass(frozen=True, eq=False, kw_only=True)
class TableRule(ScanRule):
    """A rule whose metric is a table-level ``aggregate``, such as the size in bytes.

    ``inputs`` are row-level columns to compute before aggregating.
    """

    marks_rows = False

    aggregate: Column
    inputs: Mapping[str, Column] = field(default_factory=dict)

    def aggregates(self, data: Dataset, rule_no: int) -> Aggregates:
        return Aggregates(self.aggregate, details=self.details, inputs=self.inputs)


@dataclass(frozen=True, eq=False, kw_only=True)
class RowRule(ScanRule):
    """A rule that counts the rows where ``broken`` is true.

    ``value`` is the offending text. If requested, its most frequent values are reported as details.
    """

    broken: Column
    value: Column | None = None

    @classmethod
    def requiring(
        cls,
        name: str,
        condition: Column | str,
        severity: str = "MAJOR",
        samples: int = 100,
    ) -> "RowRule":
        """Create a rule requiring every row to satisfy a Column or SQL condition. Null fails."""
        predicate = F.expr(condition) if isinstance(condition, str) else condition
        return cls(
            name=name,
            grades=[Grade.of(severity)],
            broken=~predicate.eqNullSafe(True),
            samples=samples,
        )

    def aggregates(self, data: Dataset, rule_no: int) -> Aggregates:
        flag_col = f"_breaks_{rule_no}"
        violating_id = when(col(flag_col), data.row_id)
        return Aggregates(
            n=count_if(flag_col),
            sample_ids=(
                collect_smallest(violating_id, self.samples) if self.samples else None
            ),
            details=self.details,
            inputs={flag_col: self.broken},
        )

    @classmethod
    def hits(cls, data: Dataset, rules: Mapping[int, "RowRule"]) -> DataFrame:
        violated_rules = array(
            *(when(rule.broken, rule_no) for rule_no, rule in rules.items())
        )
        return (
            prepare_rows(data, rules.values())
            .select(
                *data.row_key, explode(prevent_codegen(violated_rules)).alias("rule_no")
            )
            .filter("rule_no IS NOT NULL")
        )


@dataclass(frozen=True, eq=False)
class Key:
    """Expressions that should uniquely identify each row where ``applies`` is true."""

    parts: Sequence[Column]
    applies: Column

    def of(self, data: Dataset) -> DataFrame:
        """Select the row key and a ``_key`` struct, which is null where the key does not apply."""
        # Struct fields are compared null-safely, in both joins and aggregations.
        key_struct = struct(
            *(part.alias(f"part_{i}") for i, part in enumerate(self.parts))
        )
        return data.rows.select(
            *data.row_key, when(self.applies, key_struct).alias("_key")
        )

    def as_texts(self) -> Column:
        """Return the fields of ``_key`` as an array of strings for reporting."""
        return array(
            *(col(f"_key.part_{i}").cast("string") for i in range(len(self.parts)))
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class KeyRule(Rule):
    """A rule whose metric is an ``aggregate`` over distinct keys and their row counts (``n_holders``).

    Rows where the key does not apply form one extra group with a count of 0. If ``marks_rows`` is
    set, every row with a duplicate key is a violation. The details then include the number of
    duplicate keys and list the ``top_keys`` most frequent or the ``first_keys`` that sort lowest.
    """

    key: Key
    aggregate: Column
    marks_rows: bool = False
    top_keys: int = 0
    first_keys: int = 0

    @classmethod
    def repeats(cls, key: Key, top_keys: int = 10, **kwargs) -> "KeyRule":
        """Create a rule that counts all rows sharing their key with another row."""
        n_duplicates = F.expr("sum(n_holders) FILTER (WHERE n_holders > 1)")
        return cls(
            key=key,
            aggregate=n_duplicates,
            marks_rows=True,
            top_keys=top_keys,
            **kwargs,
        )

    @property
    def shared_pass(self) -> Hashable:
        return self.key

    def without_samples(self) -> "KeyRule":
        return replace(self, samples=0, top_keys=0, first_keys=0)

    @classmethod
    def hits(cls, data: Dataset, rules: Mapping[int, "KeyRule"]) -> DataFrame:
        keyed_df = next(iter(rules.values())).key.of(data)
        keys = [*data.by, "_key"]
        duplicates_df = skew_join(
            keyed_df, keyed_df.groupBy(keys).count().filter("count > 1"), keys, "count"
        )
        return duplicates_df.select(
            *data.row_key, explode(lit(list(rules))).alias("rule_no")
        )

    @classmethod
    def measure(cls, data: Dataset, rules: Mapping[int, "KeyRule"]) -> DataFrame:
        keyed_df = next(iter(rules.values())).key.of(data)
        max_samples = max(1, *(rule.samples for rule in rules.values()))
        counts_df = keyed_df.groupBy(*data.by, "_key").agg(
            F.count("_key").alias("n_holders"),
            F.min(data.row_id).alias("first_id"),
            collect_smallest(data.row_id, max_samples).alias("first_ids"),
        )
        return _aggregate_rules(
            counts_df, data.by, {no: rule._aggregates() for no, rule in rules.items()}
        )

    def _aggregates(self) -> Aggregates:
        if not self.marks_rows:
            return Aggregates(self.aggregate)
        n, sample_ids = col("n_holders"), None
        details = [count_if(n > 1).alias("n_repeated_keys")]
        entry = struct(self.key.as_texts().alias("key"), n.alias("n")).alias("entry")
        if self.top_keys:
            sortable = when(n > 1, struct(-n, "first_id", entry))
            details.append(
                collect_smallest(sortable, self.top_keys)["entry"].alias("top_keys")
            )
        if self.first_keys:
            sortable = when(n > 1, struct("_key", entry))
            details.append(
                collect_smallest(sortable, self.first_keys)["entry"].alias("first_keys")
            )
        if self.samples:
            sample_ids = merge_smallest(when(n > 1, col("first_ids")), self.samples)
        return Aggregates(self.aggregate, sample_ids, struct(*details))


@dataclass(frozen=True, eq=False, kw_only=True)
class OutlierRule(Rule):
    """A rule that counts rows where any of ``values`` is an interquartile range (IQR) outlier."""

    values: Mapping[str, Column]
    factor: float = 3.0
    min_values: int = 10

    def scout(self, data: Dataset) -> "TableRule | None":
        """Precompute quartile bounds, except for multi-table data: only large tables need a sketch."""
        if data.by:
            return None
        probabilities = quantiles.QUARTILES.values()
        details = self._by_name(
            quantiles.bracket_bounds(value.cast("double"), probabilities)
            for value in self.values.values()
        )
        return TableRule(
            name=self.name,
            grades=[],
            aggregate=lit(0),
            details=details,
            prepare=for_sketching,
        )

    def scouted_hits(self, data: Dataset, stats_df: DataFrame) -> DataFrame:
        bounds_df = stats_df.select(
            explode(from_json("details", "map<string, array<double>>"))
        )
        # Explode a map: Spark does not treat two copies of an unpivot as equal and would scan twice.
        value_map = self._by_name(
            value.cast("double") for value in self.values.values()
        )
        cells_df = data.rows.select(
            *data.row_key, explode(value_map).alias("column_name", "value")
        )
        outliers_df = quantiles.find_outlier_cells_by_brackets(
            cells_df, bounds_df, self.factor, self.min_values
        )
        return outliers_df.select(data.row_key).distinct()

    def _by_name(self, values: Iterable[Column]) -> Column:
        return map_from_arrays(
            typed_literal(list(self.values), "array<string>"), array(*values)
        )

    @classmethod
    def hits(cls, data: Dataset, rules: Mapping[int, "OutlierRule"]) -> DataFrame:
        [(rule_no, rule)] = rules.items()
        cells_df = unpivot_columns(data.rows, rule.values, data.row_key)
        outliers_df = quantiles.find_outlier_cells(
            cells_df, data.by, rule.factor, rule.min_values
        )
        return (
            outliers_df.select(data.row_key)
            .distinct()
            .withColumn("rule_no", lit(rule_no))
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class LookupRule(Rule):
    """A rule that counts rows with no match in ``accepted``, a lookup table of any size.

    The columns of ``accepted`` are the join keys. Rows with a null in any join key are skipped.
    """

    accepted: DataFrame

    @classmethod
    def hits(cls, data: Dataset, rules: Mapping[int, "LookupRule"]) -> DataFrame:
        [(rule_no, rule)] = rules.items()
        join_keys = rule.accepted.columns
        df = data.rows.select(*data.row_key, *join_keys).dropna(subset=join_keys)
        lookup_df = rule.accepted.distinct().withColumn("_listed", lit(True))
        unmatched_df = look_up(df, lookup_df, join_keys).filter("_listed IS NULL")
        return unmatched_df.select(*data.row_key, lit(rule_no).alias("rule_no"))


@dataclass(frozen=True, eq=False, kw_only=True)
class HeaderRule(Rule):
    """A rule for one type of ``header_problems``. Reports a finding with n=1 per affected column."""

    marks_rows = False

    specs: Sequence[ColumnSpec]

    @property
    def shared_pass(self) -> Hashable:
        return HeaderRule, id(self.specs)

    @classmethod
    def measure(cls, data: Dataset, rules: Mapping[int, "HeaderRule"]) -> DataFrame:
        specs = next(iter(rules.values())).specs
        rule_no_map = create_map(
            *(lit(x) for no, rule in rules.items() for x in (rule.name, no))
        )
        return (
            data.headers()
            .select(*data.by, inline(header_problems("header_fields", specs)))
            .select(
                *data.by,
                try_element_at(rule_no_map, "rule_name").alias("rule_no"),
                lit(1).cast("bigint").alias("n"),
                col("column_name").alias("subject"),
                to_json(struct("detail")).alias("details"),
            )
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class HeaderCountRule(Rule):
    """A rule whose metric is a ``count`` expression evaluated on each table's header record."""

    marks_rows = False

    count: Column
    details: Column | None = None

    @property
    def shared_pass(self) -> Hashable:
        return HeaderCountRule

    @classmethod
    def measure(
        cls, data: Dataset, rules: Mapping[int, "HeaderCountRule"]
    ) -> DataFrame:
        def build_metric(rule_no: int, rule: HeaderCountRule) -> Column:
            details = lit(None) if rule.details is None else to_json(rule.details)
            schema = "struct<rule_no: int, n: bigint, details: string>"
            return struct(lit(rule_no), rule.count, details).cast(schema)

        return data.headers().select(
            *data.by, inline(array(*starmap(build_metric, rules.items())))
        )


def _aggregate_rules(
    df: DataFrame, by: Sequence[str], rule_aggs: Mapping[int, Aggregates]
) -> DataFrame:
    """Compute all rule aggregates in a single groupBy, then unpivot to one row per group and rule."""
    null = lit(None)
    counts = [aggs.n for aggs in rule_aggs.values()]
    samples = [
        null if aggs.sample_ids is None else aggs.sample_ids
        for aggs in rule_aggs.values()
    ]
    details = [
        null if aggs.details is None else to_json(aggs.details)
        for aggs in rule_aggs.values()
    ]
    wide_df = df.groupBy(*by).agg(
        array(counts).cast("array<bigint>").alias("n"),
        array(samples).cast("array<array<bigint>>").alias("sample_ids"),
        array(details).cast("array<string>").alias("details"),
    )
    rule_nos = typed_literal(list(rule_aggs), "array<int>").alias("rule_no")
    return wide_df.select(
        *by, inline(arrays_zip(rule_nos, "n", "sample_ids", "details"))
    )

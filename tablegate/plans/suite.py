"""Select named data quality checks, run them together and isolate their failures."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tablegate.checks import STANDARD_CHECKS, Check, evaluation
from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import Grade, RowRule, Rule, TableRule
from tablegate.plans import failures
from tablegate.rulebook import Rulebook
from tablegate.sources.workspace import materialize

FAILED_CHECK = "check_failed"

_Result = TypeVar("_Result")
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Suite:
    """A set of named checks and the rulebook that configures them.

    When computing findings, a check that cannot run does not stop the others. It is reported as
    the BLOCKER error ``check_failed``, with the cause in its message. Cluster and storage failures
    are not data quality findings, so they are raised.
    """

    rulebook: Rulebook
    checks: Mapping[str, Check] = field(default_factory=lambda: STANDARD_CHECKS)

    @property
    def check_names(self) -> list[str]:
        """The names of the enabled checks, in order."""
        return [
            name
            for name in self.checks
            if name not in self.rulebook.settings.disabled_checks
        ]

    def only(self, *names: str) -> "Suite":
        self._require(names)
        return replace(self, checks={name: self.checks[name] for name in names})

    def without(self, *names: str) -> "Suite":
        self._require(names)
        return self.only(*(name for name in self.checks if name not in names))

    def with_check(self, name: str, check: Check | Sequence[Rule]) -> "Suite":
        """Return a suite with a custom check added, given as a rule list or a check function."""
        check_fn = check if callable(check) else lambda dataset, rulebook: check
        return replace(self, checks={**self.checks, name: check_fn})

    def findings(
        self,
        dataset: Dataset,
        samples: bool = True,
        top_values: int = 0,
        now: bool = False,
    ) -> DataFrame:
        """Return one row per table and triggered rule.

        The output has the dataset's ``by`` columns followed by check_name, rule_name, channel,
        severity, n, n_rows (table row count), column_name, message, sample_ids, details (JSON) and
        expected. Setting ``top_values`` adds that many of the most frequent violating values to
        the details, at the cost of one extra scan. Setting ``now`` evaluates the findings eagerly,
        which also isolates runtime failures.
        """
        dataset = self._located(dataset)

        def evaluate(rules: list[Rule]) -> DataFrame:
            findings_df = evaluation.findings(dataset, rules, samples, top_values, now)
            return materialize(findings_df) if now else findings_df

        return self._isolating(dataset, evaluate)

    def run(
        self, dataset: Dataset, samples: bool = True, top_values: int = 0
    ) -> list[Row]:
        """Compute and collect the ``findings`` for a single table, isolating runtime failures."""
        if dataset.by:
            raise ValueError(
                "the findings of many tables belong in a DataFrame: use findings()"
            )
        dataset = self._located(dataset)

        def evaluate(rules: list[Rule]) -> list[Row]:
            return evaluation.findings(
                dataset, rules, samples, top_values, now=True
            ).collect()

        return self._isolating(dataset, evaluate)

    def violations(self, dataset: Dataset, ignoring: Sequence[str] = ()) -> DataFrame:
        """Return the row key, check_name, rule_name, channel and severity of each violation."""
        dataset = self._located(dataset)
        rules = [rule for rule in self._all_rules(dataset) if rule.name not in ignoring]
        return evaluation.violations(dataset, rules)

    def offenders(self, dataset: Dataset, limit: int = 10) -> DataFrame:
        """Return the most frequent violating values for each row rule.

        Each table and rule gets n, n_distinct and ``top_values``, which holds up to ``limit``
        entries of value, n and first_id, ordered by descending count and then by first row.
        """
        dataset = self._located(dataset)
        return evaluation.offenders(dataset, self._all_rules(dataset), limit)

    def row_rule_names(self, dataset: Dataset) -> list[str]:
        """Return the names of the rules that evaluate each row independently of other rows."""
        return [
            r.name
            for r in self._all_rules(self._located(dataset))
            if isinstance(r, RowRule)
        ]

    def _located(self, dataset: Dataset) -> Dataset:
        coordinate_columns = self.rulebook.settings.coordinate_columns
        return (
            dataset.located_by(*coordinate_columns) if coordinate_columns else dataset
        )

    def _require(self, names: Iterable[str]) -> None:
        if unknown := [name for name in names if name not in self.checks]:
            raise ValueError(
                f"unknown check {unknown[0]}; there are {', '.join(self.checks)}"
            )

    def _rules(self, check: str, dataset: Dataset) -> list[Rule]:
        overrides = self.rulebook.settings.severity_overrides

        def configure_rule(rule: Rule) -> Rule:
            severity = overrides.get(rule.name)
            grades = [
                replace(grade, severity=severity or grade.severity)
                for grade in rule.grades
            ]
            return replace(rule, check=check, grades=grades)

        return [
            configure_rule(rule) for rule in self.checks[check](dataset, self.rulebook)
        ]

    def _all_rules(self, dataset: Dataset) -> list[Rule]:
        return [
            rule for check in self.check_names for rule in self._rules(check, dataset)
        ]

    def _isolating(
        self, dataset: Dataset, evaluate: Callable[[list[Rule]], _Result]
    ) -> _Result:
        """Evaluate all checks together. On error, bisect to isolate a failing check and retry."""
        rules_by_check, results, candidates = {}, [], []

        def build_rules(check: str) -> None:
            rules_by_check[check] = self._rules(check, dataset)
            candidates.append(check)

        def run_checks(checks: Sequence[str]) -> None:
            results.append(
                evaluate([rule for check in checks for rule in rules_by_check[check]])
            )

        for check in self.check_names:
            if error := failures.capture_deterministic_error(build_rules, check):
                rules_by_check[check] = [_failed_check_rule(check, error)]
        while suite_error := failures.capture_deterministic_error(
            run_checks, self.check_names
        ):
            if not (
                first_failure := failures.bisect_first_failure(candidates, run_checks)
            ):
                raise suite_error
            index, error = first_failure
            rules_by_check[candidates[index]] = [
                _failed_check_rule(candidates[index], error)
            ]
            del candidates[: index + 1]
        return results[-1]


def _failed_check_rule(check: str, error: Exception) -> Rule:
    reason = failures.reason(error)
    _log.warning("check %s could not run: %s", check, reason)
    _log.debug("where check %s failed", check, exc_info=error)
    return TableRule(
        check=check,
        name=FAILED_CHECK,
        grades=[Grade("error", "BLOCKER")],
        message=f"the check could not run: {reason}",
        aggregate=lit(1),
    )

"""The report for one validation run on one table, with at most one finding per rule."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Row

from tablegate.reports.stored import CHANNEL_LISTS
from tablegate.rulebook import SEVERITIES


def build_check_result(check_name: str, findings: Sequence[Row]) -> dict:
    """Build one check's report entry from its ``Suite.run`` rows."""
    findings_by_channel = {name: [] for name in CHANNEL_LISTS.values()}
    for finding in findings:
        details = json.loads(finding.details or "{}")
        findings_by_channel[CHANNEL_LISTS[finding.channel]].append(
            {
                "rule": finding.rule_name,
                "count": finding.n,
                "severity": finding.severity,
                "category": check_name,
                "message": finding.message,
                "row_indices": finding.sample_ids,
                "column": finding.column_name or None,
                "expected": details.pop("expected", finding.expected or None),
                "actual": details.pop("actual", None),
                "details": details or None,
            }
        )
    return {
        "category": check_name,
        "passed": not findings_by_channel["errors"],
        **findings_by_channel,
    }


@dataclass(frozen=True)
class RunReport:
    """A validation run's report; ``results`` has one ``build_check_result`` per check, in order."""

    data_file: str
    started_at: datetime
    seconds: float
    n_rows: int
    n_columns: int
    results: Sequence[dict]

    @property
    def passed(self) -> bool:
        return not self.findings("error")

    def findings(self, *channels: str) -> list[dict]:
        """Return the findings of all checks in the given channels (default: all channels)."""
        channel_keys = [CHANNEL_LISTS[channel] for channel in channels or CHANNEL_LISTS]
        return [
            finding
            for result in self.results
            for key in channel_keys
            for finding in result[key]
        ]

    def exit_code(
        self, fail_on_warning: bool = False, fail_on: Sequence[str] = ()
    ) -> int:
        """Return the process exit code.

        The code is 2 if a check failed or a finding has a severity in ``fail_on``, 1 if there is a
        warning and ``fail_on_warning`` is set, and 0 otherwise.
        """
        if not self.passed or any(
            finding["severity"] in fail_on for finding in self.findings()
        ):
            return 2
        return 1 if fail_on_warning and self.findings("warning") else 0

    def summary(self) -> dict:
        n_checks = len(self.results)
        n_passed = sum(result["passed"] for result in self.results)
        return {
            "all_passed": self.passed,
            "total_checks": n_checks,
            "passed": n_passed,
            "failed": n_checks - n_passed,
            "pass_rate": n_passed / n_checks if n_checks else 0.0,
            "by_channel": {
                channel: len(self.findings(channel)) for channel in CHANNEL_LISTS
            },
            "by_severity": _count_by_severity(self.findings()),
            "errors_by_severity": _count_by_severity(self.findings("error")),
        }

    def to_json(self) -> str:
        """Serialize the report to the JSON format read by ``reports.stored``."""
        metadata = {
            "timestamp": self.started_at.isoformat(timespec="seconds"),
            "data_file": self.data_file,
            "row_count": self.n_rows,
            "column_count": self.n_columns,
            "duration_seconds": round(self.seconds, 3),
        }
        document = {
            "metadata": metadata,
            "summary": self.summary(),
            "results": self.results,
        }
        return json.dumps(document, indent=2, ensure_ascii=False)


def _count_by_severity(findings: Sequence[dict]) -> dict[str, int]:
    return dict.fromkeys(SEVERITIES, 0) | Counter(
        finding["severity"] for finding in findings
    )

"""Strict validation profile for parsed deliveries, where any violation fails the quality gate."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, length, when

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import Grade, RowRule, Rule
from tablegate.functions.geo import WORLD_BOUNDS, BoundingBox
from tablegate.functions.numbers import nan_as_null, parse_number
from tablegate.functions.text import blank_as_null, digits_only, is_blank
from tablegate.register import COORDINATES, PLAUSIBLE_BOX, SEVEN_DIGITS
from tablegate.rulebook import Rulebook


@dataclass(frozen=True)
class StrictProfile:
    """A check whose rules always report their violation count, even when it is 0.

    In each ``required_if`` pair, the second column is required whenever the first has a value.
    """

    required: Sequence[str] = (
        "region_name",
        "state_name",
        "state_code",
        "town",
        "unit_name",
        "unit_code",
        "services",
        "lat",
        "lon",
        "layer",
    )
    required_if: Sequence[tuple[str, str]] = (("lat", "lon"), ("lon", "lat"))
    code_pattern: str = SEVEN_DIGITS
    phone_digits: tuple[int, int] = (8, 15)
    box: BoundingBox = PLAUSIBLE_BOX

    def parsed_columns(self) -> list[Column]:
        """Parse the raw columns the rules need. Blanks, NaN and unparseable numbers become null.

        Columns that are only checked for presence are reduced to true or null.
        """
        paired_cols = (name for pair in self.required_if for name in pair)
        parsed = {
            name: when(~is_blank(name), True) for name in (*self.required, *paired_cols)
        }
        parsed |= {name: blank_as_null(name) for name in ("unit_code", "phone")}
        parsed |= {name: nan_as_null(parse_number(name)) for name in COORDINATES}
        return [expr.alias(name) for name, expr in parsed.items()]

    def rules(self, data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
        yield _strict_rule(
            "code_format", "BLOCKER", ~col("unit_code").rlike(self.code_pattern)
        )
        for trigger_col, required_col in self.required_if:
            is_incomplete = ~data.is_missing(trigger_col) & data.is_missing(
                required_col
            )
            yield _strict_rule(
                f"{trigger_col}_without_{required_col}", "BLOCKER", is_incomplete
            )
        has_valid_length = length(digits_only("phone")).between(*self.phone_digits)
        yield _strict_rule(
            "phone_digits", "MAJOR", isnotnull("phone") & ~has_valid_length
        )
        yield _strict_rule("outside_world", "MAJOR", ~WORLD_BOUNDS.holds())
        yield _strict_rule("outside_box", "MAJOR", ~self.box.holds())
        for name in self.required:
            yield _strict_rule(f"required_{name}", "MAJOR", data.is_missing(name))


def _strict_rule(name: str, severity: str, is_violation: Column) -> RowRule:
    grades = [Grade("error", severity), Grade("info", severity, above=-1)]
    return RowRule(name=name, grades=grades, broken=is_violation)

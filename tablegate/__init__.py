"""Data quality checks, quality gates and repairs for Spark tables."""

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import (
    Grade,
    Key,
    KeyRule,
    LookupRule,
    OutlierRule,
    RowRule,
    TableRule,
)
from tablegate.operators.mappings import MappingTable
from tablegate.plans.suite import Suite
from tablegate.rulebook import CrossFieldRule, Rulebook, Settings

__version__ = "0.1.0"

__all__ = [
    "CrossFieldRule",
    "Dataset",
    "Grade",
    "Key",
    "KeyRule",
    "LookupRule",
    "MappingTable",
    "OutlierRule",
    "RowRule",
    "Rulebook",
    "Settings",
    "Suite",
    "TableRule",
]

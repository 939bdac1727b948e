"""Validation configuration: rule tables and settings for the standard checks."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, posexplode, struct, zeroifnull

from tablegate.functions.columns import typed_literal
from tablegate.functions.geo import BoundingBox
from tablegate.operators.mappings import MappingTable
from tablegate.session import single_row_df
from tablegate.sources import files

# Vocabularies up to this size are inlined in the query plan as literals. Larger ones use a join,
# which gives the same result.
MAX_INLINE_ENTRIES = 1_000

SEVERITIES = ("BLOCKER", "MAJOR", "MINOR", "INFO")
CROSS_FIELD_KINDS = ("required_if", "list_lengths", "mapping")

RULE_TABLES = {
    "column_specs": (
        "column_name string, expected_type string, is_required boolean, aliases array<string>"
    ),
    "field_rules": (
        "column_name string, regex string, min_length int, max_length int, strip_chars string,"
        " allow_empty boolean, special_values array<string>, severity string"
    ),
    "vocabularies": (
        "column_name string, allowed array<string>, case_sensitive boolean, allow_null boolean,"
        " severity string"
    ),
    "state_names": "state_code string, accepted_names array<string>",
    "region_states": "region_name string, list_no bigint, state_codes array<string>",
    "serum_aliases": "long_name string, serum_type string",
}

# Rule tables that can be arbitrarily large, with their key, value and optional ordering columns.
_MAPPINGS = {
    "state_names": ("state_code", "accepted_names"),
    "region_states": ("region_name", "state_codes", "list_no"),
    "serum_aliases": ("long_name", "serum_type"),
}


@dataclass(frozen=True)
class ColumnSpec:
    """An expected column and its aliases, in priority order."""

    column_name: str
    expected_type: str = "string"
    is_required: bool = True
    aliases: Sequence[str] = ()

    @property
    def spellings(self) -> list[str]:
        return [self.column_name, *self.aliases]


def get_header_candidates(
    columns: Sequence[str], specs: Sequence[ColumnSpec]
) -> list[list[str]]:
    """Return the candidate header names for each column, in priority order."""
    candidates_by_column = {spec.column_name: spec.spellings for spec in specs}
    return [candidates_by_column.get(name, [name]) for name in columns]


@dataclass(frozen=True)
class FieldRule:
    """Format constraints for a string column. Constraints set to None are not enforced."""

    column_name: str
    regex: str | None = None
    min_length: int | None = None
    max_length: int | None = None
    strip_chars: str | None = None
    allow_empty: bool = False
    special_values: Sequence[str] = ()
    severity: str = "MAJOR"


@dataclass(frozen=True)
class Vocabulary:
    """The allowed values of a string column, listed explicitly or matched by pattern.

    Arbitrarily large lists can be passed as an ``entries`` DataFrame (entry_no, entry). In that
    case ``allowed`` holds only the first values, for display in reports.
    """

    column_name: str
    allowed: Sequence[str] = ()
    case_sensitive: bool = True
    allow_null: bool = False
    severity: str = "MAJOR"
    patterns: Sequence[str] = ()
    entries: DataFrame | None = field(default=None, compare=False)


@dataclass(frozen=True)
class MappingSource:
    """The source of a manifest mapping: two columns of a Parquet table, or inline ``entries``.

    Either column may be an array, and values in ``entries`` may be lists. ``inverted`` swaps keys
    and values. ``latest_only`` keeps one value per key, taken from its last row by the ``order``
    column or from its last inline entry.
    """

    path: str | None = None
    key: str = "key"
    value: str = "value"
    order: str | None = None
    entries: Mapping[str, str | Sequence[str]] | None = None
    inverted: bool = False
    latest_only: bool = False

    def __post_init__(self):
        if (self.path is None) == (self.entries is None):
            raise ValueError("a mapping has either a path or entries")
        if self.path and self.latest_only and not self.order:
            raise ValueError(
                f"the latest rows of {self.path} need a column that gives their order"
            )

    def open(self, spark: SparkSession) -> MappingTable:
        if self.path:
            table = MappingTable.of(
                spark.read.parquet(self.path), self.key, self.value, self.order
            )
        else:
            rows = [
                {
                    "key": key,
                    "value": value if isinstance(value, list | tuple) else [value],
                }
                for key, value in self.entries.items()
            ]
            table = _build_inline_mapping(
                spark, rows, "key string, value array<string>", "key", "value"
            )
        table = table.inverted() if self.inverted else table
        return table.leading() if self.latest_only else table


@dataclass(frozen=True)
class CrossFieldRule:
    """A row-level rule on two ``columns``, treating null and NaN as missing.

    Supported kinds:

    - ``required_if``: the second column is required when the first is present.
    - ``list_lengths``: the two columns' item counts differ by at most ``tolerance``.
    - ``mapping``: the pair of values must exist in ``mapping``. If ``key_pattern`` is set, keys
      that do not fully match it pass. Unmapped keys pass if ``unknown_keys_pass`` is set.

    For the last two kinds, rows missing either value pass. ``{n}`` in ``message`` is replaced with
    the number of failing rows.
    """

    name: str
    kind: str
    columns: Sequence[str]
    severity: str = "MAJOR"
    message: str | None = None
    separator: str = ","
    tolerance: int = 0
    mapping: MappingSource | MappingTable | None = None
    key_pattern: str | None = None
    unknown_keys_pass: bool = False

    def __post_init__(self):
        violations = {
            f"a kind among {', '.join(CROSS_FIELD_KINDS)}": self.kind
            not in CROSS_FIELD_KINDS,
            f"a severity among {', '.join(SEVERITIES)}": self.severity
            not in SEVERITIES,
            "two columns": isinstance(self.columns, str) or len(self.columns) != 2,
            "a mapping just if of that kind": (self.kind == "mapping")
            == (self.mapping is None),
        }
        if unmet := [
            requirement
            for requirement, is_violated in violations.items()
            if is_violated
        ]:
            raise ValueError(f"the cross-field rule {self.name} needs {unmet[0]}")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "CrossFieldRule":
        source = config.get("mapping")
        return cls(
            **{**config, "mapping": None if source is None else MappingSource(**source)}
        )

    def mapping_table(self, spark: SparkSession) -> MappingTable:
        """Return the mapping table, reopening a source on each call so runs see current data."""
        return (
            self.mapping.open(spark)
            if isinstance(self.mapping, MappingSource)
            else self.mapping
        )


@dataclass(frozen=True)
class Pin:
    """The expected baseline for a release. Fields set to None are not compared."""

    digest: str | None = None
    n_rows: int | None = None
    columns: Sequence[str] | None = None
    column_digests: Mapping[str, str] | None = None


@dataclass(frozen=True)
class Settings:
    """Column roles and thresholds for the standard checks."""

    # Default input and output locations for the CLI.
    input_file: str | None = None
    input_sheet: int | str = 0
    report_folder: str = "reports"

    # Facility code and phone number formats, and their accepted placeholder values.
    code_column: str = "unit_code"
    code_pattern: str = r"^\d{7}$"
    code_placeholders: Sequence[str] = ("Not informed", "Not informed1-4")
    code_strip_chars: str = "\t \n"
    code_severity: str = "MAJOR"
    phone_column: str = "phone"
    phone_pattern: str = r"^\(?\d{2}\)?\s?\d{4,5}-?\d{4}$"
    phone_placeholders: Sequence[str] = ()
    formats: Sequence[FieldRule] = ()
    # Minimum and maximum allowed value per column.
    ranges: Mapping[str, Sequence[float]] = field(default_factory=dict)
    # Maximum fraction of missing values per column, and the severity if exceeded (default INFO).
    max_missing: Mapping[str, float] = field(
        default_factory=lambda: {"lat": 0.05, "lon": 0.05, "unit_code": 0.01}
    )
    missing_severities: Mapping[str, str] = field(default_factory=dict)

    # Columns for the built-in consistency rules (None disables a rule), plus custom rules.
    state_code_column: str | None = "state_code"
    state_name_column: str | None = "state_name"
    region_column: str | None = "region_name"
    list_columns: Sequence[str] | None = ("services", "service_abbrs")
    list_separator: str = ","
    list_tolerance: int = 0
    cross_fields: Sequence[CrossFieldRule] = ()

    # Latitude and longitude columns, if they have non-standard names.
    coordinate_columns: Sequence[str] | None = None
    # The country's bounding box: south, north, west, east.
    box: BoundingBox = BoundingBox(-33.75, 5.27, -73.99, -32.39)
    report_repeated_points: bool = True
    point_decimals: int | None = None
    outlier_factor: float = 3.0
    outlier_min_values: int = 10

    extra_keys: Sequence[Sequence[str]] = ()

    pin: Pin = Pin()
    stable_columns: Sequence[str] | None = None

    # Size thresholds at which a table is too large for downstream consumers.
    warn_mib: float = 500
    error_mib: float = 2000
    many_rows: int = 1_000_000

    disabled_checks: Sequence[str] = ()
    severity_overrides: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        names = [rule.name.lower() for rule in self.cross_fields]
        if duplicates := [name for name in names if names.count(name) > 1]:
            raise ValueError(f"several cross-field rules are named {duplicates[0]}")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "Settings":
        """Build settings from a dict, raising ``ValueError`` on unknown keys."""
        converters = {
            "box": lambda box: BoundingBox(**box),
            "pin": lambda pin: Pin(**pin),
            "formats": lambda rules: [FieldRule(**rule) for rule in rules],
            "cross_fields": lambda rules: list(map(CrossFieldRule.from_dict, rules)),
        }
        try:
            return cls(
                **{
                    k: converters[k](v) if k in converters else v
                    for k, v in config.items()
                }
            )
        except TypeError as error:
            raise ValueError(f"invalid settings: {error}") from error


@dataclass(frozen=True)
class Rulebook:
    """Lazily loaded rule tables and check settings.

    Per-column rule tables are collected to the driver. Mapping tables stay distributed.
    """

    load: Callable[[str], Sequence[Mapping[str, Any]] | MappingTable]
    settings: Settings = field(default_factory=Settings)

    @classmethod
    def of(
        cls, settings: Settings | None = None, **tables: Sequence[Mapping]
    ) -> "Rulebook":
        """Build a rulebook from lists of dicts named per ``RULE_TABLES``; the rest are empty."""
        if unknown := sorted(tables.keys() - RULE_TABLES.keys()):
            raise ValueError(f"unknown rule tables: {', '.join(unknown)}")

        @cache
        def load(name: str) -> Sequence[Mapping] | MappingTable:
            rows = tables.get(name, ())
            if name not in _MAPPINGS:
                return rows
            return _build_inline_mapping(
                SparkSession.active(), rows, RULE_TABLES[name], *_MAPPINGS[name]
            )

        return cls(load, settings or Settings())

    @classmethod
    def from_tables(cls, spark: SparkSession, directory: str) -> "Rulebook":
        """Build a rulebook from a directory with a ``<name>.parquet`` per ``RULE_TABLES`` entry."""

        @cache
        def load(name: str) -> list[dict] | MappingTable:
            df = spark.read.schema(RULE_TABLES[name]).parquet(
                f"{directory}/{name}.parquet"
            )
            if name in _MAPPINGS:
                return MappingTable.of(df, *_MAPPINGS[name])
            if name == "vocabularies":
                return _load_vocabularies(df)
            return [row.asDict() for row in df.collect()]

        return cls(load)

    @classmethod
    def from_manifest(cls, spark: SparkSession, path: str) -> "Rulebook":
        """Build a rulebook from a JSON or YAML manifest file. See ``from_dict`` for the format."""
        text = files.read_text(spark, path)
        manifest = (
            json.loads(text) if path.lower().endswith(".json") else _load_yaml(text)
        )
        return cls.from_dict(spark, manifest or {})

    @classmethod
    def from_dict(cls, spark: SparkSession, manifest: Mapping[str, Any]) -> "Rulebook":
        """Build a rulebook from a manifest whose keys are ``settings`` and rule table names.

        The optional ``rule_tables`` key names a fallback directory for tables not defined inline.
        """
        tables = dict(manifest)
        settings = tables.pop("settings", {})
        directory = tables.pop("rule_tables", None)
        inline = cls.of(Settings.from_dict(settings), **tables)
        fallback = cls.from_tables(spark, directory) if directory else inline
        return cls(
            lambda name: (inline if name in tables else fallback).load(name),
            inline.settings,
        )

    def with_settings(self, **overrides: Any) -> "Rulebook":
        return replace(self, settings=replace(self.settings, **overrides))

    @property
    def column_specs(self) -> list[ColumnSpec]:
        return [ColumnSpec(**row) for row in self._rows("column_specs")]

    @property
    def field_rules(self) -> list[FieldRule]:
        return [FieldRule(**row) for row in self._rows("field_rules")]

    @property
    def vocabularies(self) -> list[Vocabulary]:
        return [Vocabulary(**row) for row in self._rows("vocabularies")]

    @property
    def state_names(self) -> MappingTable:
        """Mapping from state code to accepted names, with the canonical name first."""
        return self.load("state_names")

    @property
    def state_regions(self) -> MappingTable:
        """Mapping from state code to region, using the last entry if a state is listed again."""
        return self.load("region_states").inverted().leading()

    @property
    def serum_aliases(self) -> MappingTable:
        """Mapping from lowercase long name to serum code."""
        return self.load("serum_aliases")

    def _rows(self, name: str) -> list[dict]:
        """Load a table's rows, dropping null list elements and null fields so defaults apply."""
        return [
            {
                key: (
                    [e for e in value if e is not None]
                    if isinstance(value, list)
                    else value
                )
                for key, value in row.items()
                if value is not None
            }
            for row in self.load(name)
        ]


def _build_inline_mapping(
    spark: SparkSession,
    rows: Sequence[Mapping],
    schema: str,
    key: str,
    value: str,
    *order_by: str,
) -> MappingTable:
    """Build a mapping table from literal rows, breaking ``order_by`` ties by list position."""
    rows_df = single_row_df(spark).select(
        posexplode(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
    sort_key = struct(*(zeroifnull(f"col.{name}") for name in order_by), "pos").alias(
        "listing"
    )
    return MappingTable.of(rows_df.select("col.*", sort_key), key, value, "listing")


def _load_vocabularies(df: DataFrame) -> list[dict]:
    """Collect vocabularies, truncating large lists and exposing them in full as DataFrames."""
    truncated_values = F.slice(array_compact("allowed"), 1, MAX_INLINE_ENTRIES + 1)
    truncated_df = df.withColumn("allowed", truncated_values)
    rows = [row.asDict() for row in truncated_df.collect()]
    for row in rows:
        if len(row["allowed"] or ()) > MAX_INLINE_ENTRIES:
            vocabulary_df = df.filter(col("column_name") == row["column_name"])
            row["entries"] = vocabulary_df.select(
                posexplode("allowed").alias("entry_no", "entry")
            ).dropna()
    return rows


def _load_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "a YAML manifest needs PyYAML; a JSON manifest does not"
        ) from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(f"invalid manifest: {error}") from error

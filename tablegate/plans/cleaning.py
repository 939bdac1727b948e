"""Prepare a release for production by quarantining, repairing and deduplicating rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    size,
    struct,
    upper,
    when,
)

from tablegate import register
from tablegate.functions.columns import names_where, prevent_codegen
from tablegate.functions.geo import BoundingBox
from tablegate.functions.numbers import nan_as_null
from tablegate.functions.text import (
    folded,
    has_special_character,
    is_blank,
    is_padded,
    trimmed,
    replace_special_characters,
    without_white_space,
)
from tablegate.operators.keys import require_unique, with_survivor
from tablegate.operators.mappings import MappingTable
from tablegate.operators.territories import TerritoryMap
from tablegate.rulebook import Rulebook
from tablegate.sources.store import OverwriteTable

_PLACEHOLDER_PREFIX = "Not informed"


def quarantine(
    release_df: DataFrame, rulebook: Rulebook, output_path: str
) -> DataFrame:
    """Store each row unchanged under outcome=accepted or outcome=quarantined, with its ``reasons``.

    Besides the admission rules, a row must be the first with its code. Both outputs come from one
    write, so a rerun replaces them together.
    """
    keyed_df = with_survivor(
        release_df.withColumn("_code", register.valid_code()), "_code", "row_id"
    )
    failure_conditions = register.admission_failures(rulebook) | {
        "unique": expr("row_id != survivor_id")
    }
    classified_df = keyed_df.select(
        *release_df.columns, names_where(failure_conditions).alias("reasons")
    ).withColumn("outcome", expr("if(size(reasons) = 0, 'accepted', 'quarantined')"))
    n_input = release_df.count()

    def audit_row_count(written_df: DataFrame) -> None:
        if (n_written := written_df.count()) != n_input:
            raise ValueError(
                f"the outputs hold {n_written} rows, but the input has {n_input}"
            )

    table = OverwriteTable(
        release_df.sparkSession, output_path, partition_by=["outcome"]
    )
    return table.replace(classified_df, audit=audit_row_count)


def deduplicate(release_df: DataFrame, output_path: str) -> DataFrame:
    """Keep the most complete row for each valid code, and all rows without a valid code.

    Writes the rows to the outcome=kept and outcome=dropped partitions. Each row has its code_key
    and n_missing, plus the survivor_id and n_holders of the row kept for its code.
    """
    missing_flags = [
        nan_as_null(name).isNull() if name in register.COORDINATES else is_blank(name)
        for name in register.COLUMNS
    ]
    n_missing = size(array_remove(array(*missing_flags), False))
    scored_df = release_df.withColumns(
        {"code_key": register.valid_code(), "n_missing": n_missing}
    )
    classified_df = with_survivor(
        scored_df, "code_key", "row_id", ["n_missing"]
    ).withColumn("outcome", expr("if(row_id = survivor_id, 'kept', 'dropped')"))
    return OverwriteTable(
        release_df.sparkSession, output_path, partition_by=["outcome"]
    ).replace(
        classified_df,
        audit=lambda written_df: require_unique(
            written_df.filter("outcome = 'kept'"), "code_key"
        ),
    )


def repair_release(release_df: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Normalize text, set placeholder codes to null and fix swapped coordinates."""
    text_columns = [
        name for name in register.TEXT_COLUMNS if name in release_df.columns
    ]
    is_placeholder = col("unit_code").startswith(_PLACEHOLDER_PREFIX)
    is_swapped = ~bbox.holds() & bbox.holds("lon", "lat")
    return (
        release_df.withColumns(
            {name: replace_special_characters(name) for name in text_columns}
        )
        .transform(register.with_tidy_text)
        .withColumns(
            {
                "unit_code": when(~is_placeholder, without_white_space("unit_code")),
                "lat": when(is_swapped, col("lon")).otherwise(col("lat")),
                "lon": when(is_swapped, col("lat")).otherwise(col("lon")),
            }
        )
    )


def repair_and_recheck(
    release_df: DataFrame, bbox: BoundingBox, output_path: str
) -> DataFrame:
    """Write the result of ``repair_release`` and count each rule's violations before and after.

    Each written row records its original violations in ``flaws_before``, which avoids a shuffle.
    """
    text_columns = [
        name for name in register.TEXT_COLUMNS if name in release_df.columns
    ]
    has_coordinates = nan_as_null("lat").isNotNull() & nan_as_null("lon").isNotNull()
    violations = {
        "padded_text": array_contains(array(*map(is_padded, text_columns)), True),
        "special_characters": has_special_character(*text_columns),
        "code_format": ~col("unit_code").rlike(register.SEVEN_DIGITS),
        "code_missing": isnull("unit_code"),
        "out_of_bounds": has_coordinates & ~bbox.holds(),
    }
    repaired_df = repair_release(
        release_df.withColumn("flaws_before", prevent_codegen(names_where(violations))),
        bbox,
    )
    written_df = OverwriteTable(release_df.sparkSession, output_path).replace(
        repaired_df
    )

    def count_violations(rule_name: str) -> Column:
        before, after = (
            array_contains(column, rule_name)
            for column in ("flaws_before", "flaws_after")
        )
        return struct(lit(rule_name), *map(count_if, (before, after, before & ~after)))

    rechecked_df = written_df.withColumn(
        "flaws_after", prevent_codegen(names_where(violations))
    )
    totals_df = rechecked_df.agg(
        array(*map(count_violations, violations)).alias("rules")
    )
    return totals_df.select(
        inline("rules").alias("rule_name", "n_before", "n_after", "n_fixed")
    )


def with_consistent_state(release_df: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Standardize state_code, state_name and region_name using the rulebook's mappings.

    Adds ``found_by`` (code, name or none) and ``changed``. The state is looked up by code first,
    falling back to a name that matches exactly one state, ignoring case and accents.
    """
    code = upper(trimmed("state_code"))
    state_names = rulebook.state_names
    resolved_code = coalesce("_by_code", "_by_name")
    enriched_df = (
        release_df.withColumn("_by_code", when(state_names.has_key(code), code))
        .transform(
            _states_by_normalized_name(state_names).with_value,
            folded("state_name"),
            "_by_name",
        )
        .transform(state_names.with_value, resolved_code, "_name")
        .transform(rulebook.state_regions.with_value, resolved_code, "_region")
    )
    canonical_columns = {
        "state_code": coalesce(resolved_code, "state_code"),
        "state_name": coalesce("_name", "state_name"),
        "region_name": coalesce("_region", "region_name"),
    }
    audit_columns = {
        "found_by": expr("nvl2(_by_code, 'code', nvl2(_by_name, 'name', 'none'))"),
        "changed": array(*canonical_columns.values()) != array(*canonical_columns),
    }
    return enriched_df.withColumns(canonical_columns | audit_columns).drop(
        "_by_code", "_by_name", "_name", "_region"
    )


def predict_states_by_location(
    prior_df: DataFrame, current_df: DataFrame, rulebook: Rulebook, output_path: str
) -> DataFrame:
    """Return stated_code, predicted_code and whether they disagree for each row with coordinates.

    The predictions fill in missing codes and expose incorrect ones. The territory map is trained
    on the prior release only, and its agreement rate on rows added since then is written as an
    evaluation metric.
    """
    code = trimmed("state_code")
    stated_code = when(rulebook.state_names.has_key(code), code)
    prior_df, current_df = (
        df.withColumn("stated_code", stated_code) for df in (prior_df, current_df)
    )
    territory_map = TerritoryMap.learn(prior_df, "stated_code", rulebook.settings.box)
    predictions_df = territory_map.predict(current_df, "predicted_code").selectExpr(
        "row_id",
        "stated_code",
        "predicted_code",
        "stated_code != predicted_code AS disagrees",
    )
    agreement_df = predictions_df.join(prior_df, "row_id", "left_anti").selectExpr(
        "count(disagrees) AS n_new_rows", "avg(int(NOT disagrees)) AS agreement"
    )
    OverwriteTable(current_df.sparkSession, output_path, "json").replace(agreement_df)
    return predictions_df


def _states_by_normalized_name(state_names: MappingTable) -> MappingTable:
    """Map each unambiguous state name, ignoring case and accents, to its state code."""
    normalized_df = state_names.pairs.select(folded("value").alias("form"), "key")
    unique_state = expr("if(min(key) = max(key), min(key), NULL) AS state")
    return MappingTable.of(
        normalized_df.groupBy("form").agg(unique_state), "form", "state"
    )

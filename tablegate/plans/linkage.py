"""Link records to the register without using their codes, with a model trained on two releases.

Blocking keys, ranging from the whole record to a single field, select every register row with the
same key as a candidate. Logistic regression then scores each pair from its field agreement levels.

A hot key (one shared by many rows) is refined with each additional field in turn to find the
candidates that agree on more fields. The model gives an upper bound on the score of the remaining
candidates. Unless a record already has a better match, it is compared with all of them in a tiled
join, so the result is the same as scoring every candidate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    levenshtein,
    lit,
    lower,
    struct,
    when,
)

from tablegate import register
from tablegate.functions.columns import typed_literal, once
from tablegate.functions.geo import WORLD_BOUNDS, distance_km
from tablegate.functions.text import digits_only, folded, trimmed
from tablegate.operators.skew import (
    adaptive_join_with_size,
    look_up,
    add_column_suffix,
    tiled_join,
)
from tablegate.sources.store import OverwriteTable
from tablegate.sources.workspace import materialize

_BLOCKING_KEYS = (
    ("record",),
    ("name", "address", "point"),
    ("name", "point"),
    ("name", "town"),
    ("address", "town"),
    ("phone", "town"),
    ("point",),
    ("name",),
)
_REFINEMENT_FIELDS = ("name", "point", "town", "address", "phone", "services", "source")
_REFINEMENT_ROUNDS = 2
CROWDED_HOLDERS = 20
_BYTES_PER_KEY = 100

# A match on one of these keys implies a match on the mapped single-field key. The key therefore
# adds no candidates and is skipped unless the single-field key is hot.
_IMPLIED_FIELDS = {
    ("record",): "point",
    ("name", "address", "point"): "name",
    ("name", "point"): "name",
    ("name", "town"): "name",
}

# Maximum agreement level per field. Level 0 means the field is missing on at least one side.
_AGREEMENT_LEVELS = {
    "name": 5,
    "point": 4,
    "town": 2,
    "address": 2,
    "phone": 2,
    "services": 2,
    "source": 2,
}
_MIN_EQUAL_LEVEL = {"name": 4}
_RIDGE_PENALTY = 1.0
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Linker:
    """A record linkage model: register entries, their blocking index and agreement weights."""

    COLUMNS = (
        "unit_name",
        "town",
        "address",
        "phone",
        "services",
        "source_path",
        "lat",
        "lon",
    )

    entries: DataFrame
    holders: DataFrame
    crowded: Sequence[DataFrame]
    crowds: DataFrame
    bias: float
    weights: Mapping[str, Sequence[float]]

    @classmethod
    def train(cls, prior: DataFrame, current: DataFrame) -> "Linker":
        """Index the current release and train on the prior one, using row_id as ground truth."""
        entries = _distinct_records(current)
        keys = _build_blocking_keys(entries, ["row_id"])
        independent_hot_keys = _find_hot_keys(keys.filter("implied IS NULL"))
        dependent_keys = _select_dependent_keys(keys, independent_hot_keys)
        hot_keys_by_round = [independent_hot_keys.union(_find_hot_keys(dependent_keys))]
        keys = _union_independent_keys(keys, dependent_keys)
        cold_blocks = []
        hot_blocks = []
        for round_index in range(_REFINEMENT_ROUNDS):
            if round_index:
                hot_keys_by_round.append(_find_hot_keys(keys))
            cold_rows, hot_rows = _split_hot_keys(keys, hot_keys_by_round[-1])
            cold_blocks.append(cold_rows)
            hot_blocks.append(hot_rows.drop("spare"))
            keys = _refine_keys(hot_rows)
        key_index = reduce(DataFrame.union, cold_blocks, keys.drop("spare"))
        key_index = key_index.selectExpr("key", "row_id AS matched_row_id")

        # Deduplicate first: all duplicates of a record match the one with the lowest ID, so a large
        # group counted individually would teach the model that exact agreement implies a non-match.
        pairs = _compare_candidates(
            _distinct_records(prior), ["row_id"], entries, key_index, hot_keys_by_round
        )
        # Safe to collect: the fit only needs counts for a few thousand agreement patterns.
        n_true = count_if(col("row_id") == col("matched_row_id"))
        patterns = pairs.groupBy(*_AGREEMENT_LEVELS).agg(count("*"), n_true).collect()
        params = _fit_logistic_regression(
            np.reshape(sorted(patterns), (-1, len(_AGREEMENT_LEVELS) + 2))
        )
        return cls(
            entries,
            key_index,
            hot_keys_by_round,
            reduce(DataFrame.union, hot_blocks).distinct(),
            *params,
        )

    def link(
        self, rows: DataFrame, ids: Sequence[str], min_confidence: float = 0.5
    ) -> DataFrame:
        """Return each row's ``ids`` with matched_row_id and confidence, both null if unmatched."""
        records = materialize(_to_linkage_records(rows, ids))
        pairs = _compare_candidates(
            records, ids, self.entries, self.holders, self.crowded
        )
        initial_matches = self._best(pairs, ids, min_confidence)
        scored_records = materialize(records.join(initial_matches, list(ids), "left"))

        threshold = (
            greatest("merit.confidence", lit(min_confidence)) - _ROUNDING_TOLERANCE
        )
        improvable = scored_records.select("*", inline(self._bounds())).filter(
            col("bound") >= threshold
        )
        probe_rows = add_column_suffix(
            improvable.filter("key IS NOT NULL").drop("merit"), "_a", [*ids, "key"]
        )
        scores = scored_records.select(*ids, "merit")
        if hot_join_inputs := self._wanted_crowds(probe_rows):
            pairs = _compute_agreement_levels(tiled_join(*hot_join_inputs, "key"), ids)
            scores = scores.union(self._best(pairs, ids, min_confidence))

        best_score = F.max("merit")
        best_matches = scores.groupBy(*ids).agg(
            best_score["matched_row_id"], best_score["confidence"]
        )
        return best_matches.toDF(*ids, "matched_row_id", "confidence")

    def _wanted_crowds(self, wanted: DataFrame) -> tuple[DataFrame, DataFrame] | None:
        """Return the hot-key rows of ``wanted`` and the hot-key entries, or None if it has none."""
        hot_keys = reduce(DataFrame.union, self.crowded).distinct()
        hot_rows = materialize(_with_hot_key_count(wanted, hot_keys).drop("count"))
        if hot_rows.isEmpty():
            return None
        return hot_rows, materialize(
            _to_candidate_side(self.crowds.join(self.entries, "row_id"))
        )

    def _best(
        self, pairs: DataFrame, ids: Sequence[str], min_confidence: float
    ) -> DataFrame:
        """Return each record's top ``merit``, ranked by confidence, agreement, then lowest ID."""
        weights = (
            get(typed_literal(values, "array<double>"), name)
            for name, values in self.weights.items()
        )
        score = struct(
            self._confidence(sum(weights)).alias("confidence"),
            sum(map(col, _AGREEMENT_LEVELS)).alias("agreement"),
            (-col("matched_row_id")).alias("earliness"),
            "matched_row_id",
        )
        scored_pairs = pairs.select(*ids, once(score).alias("merit"))
        matches = scored_pairs.filter(col("merit.confidence") >= min_confidence)
        return matches.groupBy(*ids).agg(F.max("merit").alias("merit"))

    def _bounds(self) -> Column:
        """Build an array of a record's potentially hot keys, each with a confidence ``bound``.

        This is an upper bound for candidates that are equal on the key's fields and no others.
        """

        def max_weight_sql(name: str, is_equal: bool) -> str:
            level_weights = self.weights[name]
            min_equal_level = _MIN_EQUAL_LEVEL.get(name, _AGREEMENT_LEVELS[name])
            max_weight = max(
                level_weights[min_equal_level:]
                if is_equal
                else level_weights[:min_equal_level]
            )
            return f"nvl2({_field_columns(name)[0]}, {max_weight!r}D, 0)"

        def build_key_bound(fields: Sequence[str]) -> Column:
            weight_sql = " + ".join(
                max_weight_sql(name, name in fields) for name in _AGREEMENT_LEVELS
            )
            bound = self._confidence(expr(weight_sql)).alias("bound")
            return struct(expr(_blocking_key_sql(fields)).alias("key"), bound)

        # Entries are deduplicated, so the whole-record key is never hot.
        keys = {
            frozenset(fields) for fields in _BLOCKING_KEYS if "record" not in fields
        }
        for _ in range(_REFINEMENT_ROUNDS - 1):
            keys |= {
                fields | {extra_field}
                for fields in keys
                for extra_field in _REFINEMENT_FIELDS
            }
        return array(*map(build_key_bound, sorted(map(sorted, keys))))

    def _confidence(self, weight: Column) -> Column:
        return 1 / (1 + exp(-weight - self.bias))


def link_lines(
    lines: DataFrame, prior: DataFrame, current: DataFrame, output: str
) -> DataFrame:
    """Train on two releases, link the delivered lines, and write and return the ``links`` table.

    The codes are withheld from the model and used as ground truth for the ``accuracy`` table.
    """
    spark = lines.sparkSession
    records = register.with_parsed_coordinates(
        register.deduplicate_lines(lines, *Linker.COLUMNS)
    )
    links = Linker.train(prior, current).link(records, register.LINE_KEY)
    stored_links = OverwriteTable(spark, f"{output}/links").replace(links)
    accuracy = accuracy_on_coded_lines(stored_links, lines, current)
    OverwriteTable(spark, f"{output}/accuracy", "json").replace(accuracy)
    return stored_links


def accuracy_on_coded_lines(
    links: DataFrame, lines: DataFrame, release: DataFrame
) -> DataFrame:
    """Compute correct and incorrect link rates for lines whose code and town match just one row."""
    join_keys = ["code_key", "town"]
    code = register.valid_code().alias("code_key")
    coded_lines = register.deduplicate_lines(lines, code, "town")
    lookup = release.groupBy(code, "town").agg(F.min("row_id"), count("*"))
    ground_truth = look_up(
        coded_lines, lookup.toDF(*join_keys, "true_id", "n"), join_keys
    ).filter("n = 1")
    return ground_truth.join(links, list(register.LINE_KEY)).selectExpr(
        "count(*) AS n_known",
        "try_divide(count_if(matched_row_id = true_id), count(*)) AS right_share",
        "try_divide(count_if(matched_row_id != true_id), count(*)) AS wrong_share",
    )


def _to_linkage_records(rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Normalise rows into model inputs, hashing the fields that are only compared for equality."""
    text_fields = {
        "name": folded("unit_name"),
        "town": folded("town"),
        "address": lower(trimmed("address")) if "address" in rows.columns else lit(""),
        "phone": digits_only("phone"),
        "services": col("services"),
        "source": col("source_path"),
    }
    coordinates = {
        name: when(WORLD_BOUNDS.holds(), col(name) + 0.0)
        for name in register.COORDINATES
    }
    hashed_fields = [name for name in text_fields if name != "name"]
    return rows.withColumns(text_fields | coordinates).selectExpr(
        *ids,
        *coordinates,
        "nullif(name, '') AS name",
        "xxhash64(unit_name) AS spelling",
        f"xxhash64(unit_name, lat, lon, {', '.join(hashed_fields)}) AS record",
        *(
            f"if({name} != '', xxhash64({name}), NULL) AS {name}"
            for name in hashed_fields
        ),
    )


def _distinct_records(release: DataFrame) -> DataFrame:
    """Deduplicate a release on its model inputs, keeping the lowest row_id of each group."""
    records = _to_linkage_records(release, ["row_id"])
    return materialize(
        records.groupBy(records.columns[1:]).agg(F.min("row_id").alias("row_id"))
    )


def _build_blocking_keys(records: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Explode records into one row per blocking key.

    ``key`` is the XOR of its fields' hashes, and ``spare`` holds the hashes of the other fields.
    """

    def key_struct_sql(fields: Sequence[str]) -> str:
        spare = ", ".join(
            _blocking_key_sql([field])
            for field in _REFINEMENT_FIELDS
            if field not in fields
        )
        implied = (
            _blocking_key_sql([_IMPLIED_FIELDS[fields]])
            if fields in _IMPLIED_FIELDS
            else "NULL"
        )
        return f"struct({_blocking_key_sql(fields)} AS key, array({spare}) AS spare, {implied} AS implied)"

    identifiable = records.filter(
        "coalesce(name, string(lat), string(address), string(phone)) IS NOT NULL"
    )
    keys_sql = f"inline(array({', '.join(map(key_struct_sql, _BLOCKING_KEYS))}))"
    return identifiable.selectExpr(*ids, keys_sql).filter("key IS NOT NULL")


def _blocking_key_sql(fields: Sequence[str]) -> str:
    """Return the SQL expression for a blocking key, which is null if any of its fields is null."""
    columns_by_field = {field: _field_columns(field) for field in fields}
    return " ^ ".join(
        f"nvl2({columns[0]}, xxhash64('{field}', {', '.join(columns)}), NULL)"
        for field, columns in columns_by_field.items()
    )


def _field_columns(field: str) -> Sequence[str]:
    return ("lat", "lon") if field == "point" else (field,)


def _find_hot_keys(keys: DataFrame) -> DataFrame:
    return materialize(
        keys.groupBy("key").count().filter(col("count") > CROWDED_HOLDERS)
    )


def _with_hot_key_count(
    rows: DataFrame, hot_keys: DataFrame, by: str = "key", keep_unmatched: bool = False
) -> DataFrame:
    """Join each hot key's ``count``, avoiding a shuffle if the keys are few enough to broadcast."""
    n_bytes = hot_keys.count() * _BYTES_PER_KEY
    return adaptive_join_with_size(
        rows, hot_keys.toDF(by, "count"), [by], "count", n_bytes, keep_unmatched
    )


def _select_dependent_keys(keys: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return the keys that are needed because their implied single-field key is hot."""
    dependent_keys = _with_hot_key_count(
        keys.filter("implied IS NOT NULL"), hot_keys, by="implied"
    )
    return materialize(dependent_keys.drop("implied", "count"))


def _union_independent_keys(keys: DataFrame, dependent_keys: DataFrame) -> DataFrame:
    return keys.filter("implied IS NULL").drop("implied").union(dependent_keys)


def _split_hot_keys(
    keys: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split key rows into (cold, hot). Cold keys are not refined, so ``spare`` is dropped there."""
    keys_with_counts = _with_hot_key_count(keys, hot_keys, keep_unmatched=True)
    hot_rows = materialize(keys_with_counts.filter("count IS NOT NULL").drop("count"))
    return keys_with_counts.filter("count IS NULL").drop("spare", "count"), hot_rows


def _refine_keys(keys: DataFrame) -> DataFrame:
    """Replace each key with more selective keys, one per field hash in ``spare``."""
    return materialize(
        keys.withColumn("part", expr("explode(array_compact(spare))"))
        .withColumns(
            {"key": expr("key ^ part"), "spare": expr("array_remove(spare, part)")}
        )
        .select(keys.columns)
        .distinct()
    )


def _compare_candidates(
    records: DataFrame,
    ids: Sequence[str],
    entries: DataFrame,
    key_index: DataFrame,
    hot_keys_by_round: Sequence[DataFrame],
) -> DataFrame:
    """Pair each record with the entries sharing its refined keys and compute agreement levels."""
    keys = _build_blocking_keys(records, ids)
    cold_blocks = []
    keys = _union_independent_keys(
        keys, _select_dependent_keys(keys, hot_keys_by_round[0])
    )
    for hot_keys in hot_keys_by_round:
        cold_rows, hot_rows = _split_hot_keys(keys, hot_keys)
        cold_blocks.append(cold_rows)
        keys = _refine_keys(hot_rows)
    key_matches = tiled_join(
        reduce(DataFrame.union, cold_blocks, keys.drop("spare")), key_index, "key"
    )
    candidates = key_matches.groupBy(*ids).agg(
        collect_set("matched_row_id").alias("candidates")
    )
    probe_rows = materialize(
        add_column_suffix(records, "_a", ids)
        .join(candidates, list(ids))
        .withColumn("matched_row_id", explode("candidates"))
        .drop("candidates")
    )
    return _compute_agreement_levels(
        tiled_join(probe_rows, _to_candidate_side(entries), "matched_row_id"), ids
    )


def _to_candidate_side(entries: DataFrame) -> DataFrame:
    return add_column_suffix(entries, "_b", ["key"]).withColumnRenamed(
        "row_id_b", "matched_row_id"
    )


def _compute_agreement_levels(pairs: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Compute each field's agreement level for pairs of a record (_a) and a register entry (_b)."""

    def agreement_level(name: str, *conditions: Column) -> Column:
        """Return 0 for nulls, 1 if no condition holds, else the level of the strictest that does.

        Conditions are ordered from loosest to strictest and numbered from level 2.
        """
        cases = when(isnull(f"{name}_a") | isnull(f"{name}_b"), 0)
        for level, condition in reversed(list(enumerate(conditions, 2))):
            cases = cases.when(condition, level)
        return cases.otherwise(1)

    def is_equal(name: str) -> Column:
        return expr(f"{name}_a = {name}_b")

    def within_edits(max_edits: int) -> Column:
        return levenshtein("name_a", "name_b", max_edits) >= 0

    dist_km = distance_km("lat_a", "lon_a", "lat_b", "lon_b")
    fuzzy_levels = {
        "name": agreement_level(
            "name",
            within_edits(6),
            within_edits(2),
            is_equal("name"),
            is_equal("spelling"),
        ),
        "point": agreement_level(
            "lat", dist_km <= 20, dist_km <= 0.5, is_equal("lat") & is_equal("lon")
        ),
    }
    levels = [
        (
            fuzzy_levels[name]
            if name in fuzzy_levels
            else agreement_level(name, is_equal(name))
        )
        for name in _AGREEMENT_LEVELS
    ]
    return pairs.select(*ids, "matched_row_id", *levels).toDF(
        *ids, "matched_row_id", *_AGREEMENT_LEVELS
    )


def _fit_logistic_regression(
    patterns: np.ndarray,
) -> tuple[float, dict[str, list[float]]]:
    """Fit ridge logistic regression by Newton's method on rows of (levels..., n_pairs, n_true)."""
    n_pairs, n_true = patterns[:, -2], patterns[:, -1]
    max_levels = enumerate(_AGREEMENT_LEVELS.values())
    indicators = [
        patterns[:, [field]] == np.arange(1, max_level + 1)
        for field, max_level in max_levels
    ]
    features = np.hstack([np.ones((len(patterns), 1)), *indicators])
    penalty = _RIDGE_PENALTY * np.eye(features.shape[1])

    def loss(beta: np.ndarray) -> float:
        logits = features @ beta
        return (
            n_pairs @ np.logaddexp(0, logits)
            - n_true @ logits
            + beta @ penalty @ beta / 2
        )

    beta = np.zeros(features.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(features @ beta / 2)) / 2
        gradient = features.T @ (n_pairs * probs - n_true) + penalty @ beta
        hessian = (features.T * (n_pairs * probs * (1 - probs))) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        beta = min((beta - step / 2**halvings for halvings in range(8)), key=loss)
    field_weights = np.split(beta[1:], np.cumsum(list(_AGREEMENT_LEVELS.values()))[:-1])
    return float(beta[0]), {
        name: [0.0, *weights.tolist()]
        for name, weights in zip(_AGREEMENT_LEVELS, field_weights)
    }

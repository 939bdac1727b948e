"""Key-value mapping tables of any size, flattened, inverted and joined in Spark."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
)
from pyspark.sql.types import ArrayType

from tablegate.functions.columns import ColumnOrName, as_column, map_lookup
from tablegate.functions.numbers import is_floating, nan_as_null
from tablegate.operators.skew import (
    adaptive_join,
    fits_broadcast,
    estimate_broadcast_bytes,
    look_up,
)

# Mappings with up to this many pairs are inlined in the query plan as literals. Larger mappings are
# joined, with the same result.
INLINE_PAIRS = 200

_VALUES_TYPE = "array<string>"
_JoinFn = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


@dataclass(frozen=True, eq=False)
class MappingTable:
    """A mapping stored as ``pairs`` of string ``key`` and ``value`` columns.

    For each key, the value with the highest ``rank`` takes precedence. ``n_bytes`` returns a cached
    size estimate, so that the pairs are broadcast only if they are small enough.
    """

    pairs: DataFrame
    n_bytes: Callable[[], int]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, value: str, order: str | None = None
    ) -> "MappingTable":
        """Build a mapping by flattening two columns, each holding either scalars or arrays.

        The last row by ``order`` ranks highest, as does the first element within an array. A key
        whose value is null, NaN or an empty array is kept with a null value.
        """

        def as_string_array(name: str) -> Column:
            field = df.schema[name]
            column = nan_as_null(name) if is_floating(field) else as_column(name)
            items = column if isinstance(field.dataType, ArrayType) else array(column)
            return items.cast("array<string>")

        order_col = as_column(order) if order else lit(0)
        pairs = (
            df.select(as_string_array(key), as_string_array(value), order_col)
            .toDF("keys", "values", "no")
            .withColumn("key", explode("keys"))
            .select("key", "no", posexplode_outer("values").alias("place", "value"))
            .filter("key IS NOT NULL")
            .selectExpr("key", "value", "struct(no, -place AS earliness) AS rank")
        )
        return cls(
            pairs, cache(lambda: estimate_broadcast_bytes(pairs.select("key", "value")))
        )

    def inverted(self) -> "MappingTable":
        """Return the inverse mapping, from each non-null value to its keys."""
        swapped = self._given().selectExpr("value AS key", "key AS value", "rank")
        return replace(self, pairs=swapped)

    def leading(self) -> "MappingTable":
        """Keep only the top-ranked value per key, breaking ties by the greatest value."""
        best = (
            self._given()
            .groupBy("key")
            .agg(F.max(struct("rank", "value")).alias("best"))
        )
        return replace(self, pairs=best.select("key", "best.value", "best.rank"))

    def has_key(self, key: ColumnOrName) -> Column:
        """Return whether the key is in the mapping, with or without a value. Never null."""
        if self._constant is not None:
            return as_column(key).isin(list(self._constant)).eqNullSafe(True)
        keys = self.pairs.select("key").distinct()
        return (
            as_column(key)
            .isin(broadcast(keys) if self._fits() else keys)
            .eqNullSafe(True)
        )

    def with_value(self, rows: DataFrame, key: ColumnOrName, name: str) -> DataFrame:
        """Add column ``name`` with the top-ranked value for each row's key, or null if none."""
        top = self.leading()
        if self._constant is not None:
            return rows.withColumn(
                name, get(map_lookup(top._constant, key, _VALUES_TYPE), 0)
            )
        lookup_df = top.pairs.select("key", "value").toDF("_key", name)
        join_fn = _broadcast_join if self._fits() else look_up
        return join_fn(
            rows.withColumn("_key", as_column(key)), lookup_df, ["_key"]
        ).drop("_key")

    def with_mismatch(
        self,
        rows: DataFrame,
        key: Column,
        value: Column,
        name: str,
        unknown_keys_pass: bool,
    ) -> DataFrame:
        """Add column ``name``, true where a non-null key and value are not a pair in the mapping.

        A mapping too large to broadcast is joined only to the distinct input pairs. The mismatches
        are then joined back, which avoids shuffling the input rows if there are few mismatches.
        """
        join_keys = ["_key", "_value"]

        def is_mismatch(is_valid_pair: Column, is_known_key: Column) -> Column:
            applies = (
                is_known_key.eqNullSafe(True)
                if unknown_keys_pass
                else isnotnull("_key")
            )
            return applies & isnotnull("_value") & ~is_valid_pair.eqNullSafe(True)

        def flag_mismatches(pairs: DataFrame, join_fn: _JoinFn) -> DataFrame:
            valid_df = self._given().selectExpr(
                "key AS _key", "value AS _value", "true AS _listed"
            )
            pairs = join_fn(pairs, valid_df.distinct(), join_keys)
            if unknown_keys_pass:
                known_keys = valid_df.selectExpr("_key", "true AS _known").distinct()
                pairs = join_fn(pairs, known_keys, ["_key"])
            mismatch = is_mismatch(col("_listed"), col("_known"))
            return pairs.withColumn(name, mismatch).drop("_listed", "_known")

        keyed_df = rows.withColumns({"_key": key, "_value": value})
        if self._constant is not None:
            values = map_lookup(self._constant, "_key", _VALUES_TYPE)
            mismatch = is_mismatch(
                array_contains(values, col("_value")), size(values) > 0
            )
            return keyed_df.withColumn(name, mismatch).drop(*join_keys)
        if self._fits():
            return flag_mismatches(keyed_df, _broadcast_join).drop(*join_keys)
        pair_counts = keyed_df.groupBy(join_keys).agg(count("*").alias("_n"))
        mismatches = (
            flag_mismatches(pair_counts, look_up).filter(as_column(name)).drop(name)
        )
        joined_df = adaptive_join(
            keyed_df, mismatches, join_keys, "_n", keep_unmatched=True
        )
        return joined_df.withColumn(name, isnotnull("_n")).drop(*join_keys, "_n")

    @cached_property
    def _constant(self) -> dict[str, list[str]] | None:
        """The values per key, collected to the driver, or None if there are too many to inline."""
        pairs = self.pairs.select("key", "value").take(INLINE_PAIRS + 1)
        if len(pairs) > INLINE_PAIRS:
            return None
        return {
            key: [v for k, v in pairs if k == key and v is not None] for key, _ in pairs
        }

    def _given(self) -> DataFrame:
        return self.pairs.filter("value IS NOT NULL")

    def _fits(self) -> bool:
        return fits_broadcast(self.pairs.sparkSession, self.n_bytes())


def _broadcast_join(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(broadcast(facts), keys, "left")
